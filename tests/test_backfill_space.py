"""The backfill and the sync jobs carry whole records only where a table needs them."""

import json
import os

import pytest
from pyspark.sql import functions as F

from plantao.operators.merge import last_writes
from plantao.schemas import COMPANIES, FEED_PAGES, PROCEDURES
from plantao.sources.feed import records_at


@pytest.fixture
def folder(spark, tmp_path):
    """A tenant whose three extracts carry 200 procedures, made up for the test; only the last one changes them."""
    rows = []
    for run in range(1, 4):
        data = [{"id": i, "date": "01/10/2026", "situation": "realizado" if run == 3 else "agendado", "obs": "x" * 2000}
                for i in range(200)]
        rows.append((f"r{run}", "a", 1, f"2026-10-0{run} 12:00:00", json.dumps({"total": 200, "data": data})))
    pages = spark.createDataFrame(rows, "run_id string, slug string, page_no int, at string, body string")
    at = F.col("at").cast("timestamp")
    (pages.withColumns({"fetched_at": at, "landed_at": at}).select(*FEED_PAGES.names)
     .write.parquet(f"{tmp_path}/feed_pages.parquet"))
    (spark.sql("select 'c1' id, 'a' slug, 'A' name, timestamp'2026-01-01' created_at").select(*COMPANIES.names)
     .write.parquet(f"{tmp_path}/companies.parquet"))
    spark.createDataFrame([], PROCEDURES).write.parquet(f"{tmp_path}/procedures.parquet")
    return str(tmp_path)


def _checkpointed(spark) -> int:
    """Bytes of all checkpoints that the session has written and not removed."""
    top = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(top) if "/rdd-" in d for f in names)


def test_last_writes_and_records_at_their_places(spark, folder):
    stored = spark.createDataFrame([], PROCEDURES)
    kept = spark.sql("""select 'c1' company_id, '7' external_id, * from values
        ('h1', 'r1', 1, 7, timestamp'2026-10-01'), ('h2', 'r2', 1, 7, timestamp'2026-10-02'),
        ('h2', 'r3', 1, 7, timestamp'2026-10-03') as t(sync_hash, run_id, page_no, pos, fetched_at)""")
    places = last_writes(stored, kept).select("run_id", "page_no", "pos")
    assert places.collect() == [("r2", 1, 7)]
    found = records_at(spark.read.parquet(f"{folder}/feed_pages.parquet"), places).select("run_id", "pos", "record").first()
    assert (found.run_id, found.pos, json.loads(found.record)["id"]) == ("r2", 7, 7)
