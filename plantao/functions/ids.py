"""Deterministic row ids for rows the sync creates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def natural_id(*cols: Column) -> Column:
    """A UUID-shaped id derived from a natural key.

    Replaying a run gives the same id, so retries and restarts never mint a
    second id for one key.
    """
    h = F.sha2(F.concat_ws("\u001f", *cols), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
