"""Small expression combinators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, which is evaluated once.

    Filters pushed below a projection inline its expressions, so a rule
    that reads another rule's result several times would copy it into the
    generated code each time.  Binding it to a lambda variable keeps one copy.
    """
    return F.get(F.transform(F.array(value), body), 0)
