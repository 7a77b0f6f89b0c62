"""Audits of landed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DAY = 86400


def lag_seconds(start, end):
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def late_landings(runs: DataFrame) -> DataFrame:
    """Extracts that landed after a newer extract of the same slug.

    A newer extract s counts for r when fetched(s) > fetched(r) and
    landed(s) < landed(r).  Then the spans between fetching and landing of the
    two overlap, whichever came first in either, so pairs are sought among
    extracts that share a day of their spans and counted on the first such day.
    """
    r = runs.select("run_id", "slug", "fetched_at", "landed_at")
    first, last = (F.floor(F.unix_timestamp(f("fetched_at", "landed_at")) / _DAY) for f in (F.least, F.greatest))
    spans = r.withColumn("_first", first).withColumn("_day", F.explode(F.sequence(first, last)))
    other = spans.select("slug", "_day", F.col("_first").alias("_s_first"),
                         F.col("fetched_at").alias("_s_f"), F.col("landed_at").alias("_s_l"))
    pairs = (spans.join(other, ["slug", "_day"])
             .filter((F.col("_s_f") > F.col("fetched_at")) & (F.col("_s_l") < F.col("landed_at"))
                     & (F.col("_day") == F.greatest("_first", "_s_first"))))
    counted = pairs.groupBy("run_id").agg(F.count("*").alias("newer_before"))
    return (r.join(counted, "run_id")
            .select("run_id", "slug", "fetched_at", "landed_at",
                    lag_seconds(F.col("fetched_at"), F.col("landed_at")).alias("lag_seconds"),
                    "newer_before"))
