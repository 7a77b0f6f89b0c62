"""Building small feed records and grids inside tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from plantao.operators import procedures as ops


def records(spark, payloads):
    """Records with rec/record columns from JSON texts, positioned in one extract."""
    rows = [("r1", "t", 1, i, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "run_id string, slug string, page_no int, pos int, record string")
    return df.withColumn("rec", F.parse_json("record"))


def derived(spark, payloads):
    return ops.with_derived(records(spark, payloads)).orderBy("pos")


def pages_frame(spark, rows):
    """Feed page rows (run_id, page_no, body) with fixed times and slug."""
    t = dt.datetime(2026, 10, 2, 12, 0)
    data = [(r, "t", p, t, t, b if isinstance(b, str) else json.dumps(b)) for r, p, b in rows]
    return spark.createDataFrame(
        data, "run_id string, slug string, page_no int, fetched_at timestamp, landed_at timestamp, body string")


def page(run, number, day, records, total):
    """A landed feed page of made-up procedures, ``records`` being pairs of number and status."""
    at = dt.datetime(2026, 10, day)
    data = [{"id": f"p{i}", "date": "05/10/2026", "situation": status} for i, status in records]
    return run, "made-up", number, at, at, json.dumps({"total": total, "data": data})
