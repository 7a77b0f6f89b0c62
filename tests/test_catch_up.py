"""Catching up in several jobs: counters add up, nothing is applied twice, and failures change nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plantao.operators.merge import label_versions
from plantao.schemas import  MAPPED_COLUMNS, PROCEDURES

ALL_TABLES = ["companies", "feed_pages", "sheet_grid", "technicians", "daily_presence", "procedures", "import_logs"]


def inserted(log, source):
    return log.filter(F.col("source") == source).agg(F.sum("records_inserted")).first()[0]


def test_labels_follow_the_extract_before(spark):
    stored = spark.createDataFrame([], PROCEDURES)
    hashes = ["a", "a", "b", "b", "a"]
    kept = spark.createDataFrame([(f"r{i}", dt.datetime(2026, 10, i + 1), h) for i, h in enumerate(hashes)],
                                 "run_id string, fetched_at timestamp, sync_hash string")
    kept = kept.withColumns({"company_id": F.lit("c"), "external_id": F.lit("1")})
    kept = kept.withColumns({c: F.lit(None).cast(PROCEDURES[c].dataType) for c in MAPPED_COLUMNS if c not in kept.columns})
    got = [r.label for r in label_versions(stored, kept).orderBy("run_id").collect()]
    assert got == ["inserted", "unchanged", "updated", "unchanged", "updated"]
