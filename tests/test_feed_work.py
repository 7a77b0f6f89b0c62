"""The work of reading records is done once per record and spread evenly."""

import re

from pyspark.sql import functions as F

from plantao.functions.feed_fields import CHECKED_PATHS, FINGERPRINT_FIELDS
from plantao.functions.variant import extract
from plantao.operators.merge import WATCHED_COLUMNS
from plantao.plans.feed import Feed
from plantao.sources.feed import parse_pages, records_at, scan_members
from tests.helpers import pages_frame


def test_pages_stay_spread_over_tasks(spark):
    pages = spark.range(40).select(
        (F.col("id") % 3).cast("string").alias("run_id"), F.lit("s").alias("slug"), F.col("id").cast("int").alias("page_no"),
        F.lit("2026-01-01").cast("timestamp").alias("fetched_at"), F.lit('{"data": []}').alias("body"))
    assert parse_pages(pages).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_filters_do_not_read_members_again(spark):
    texts = spark.range(1).select(F.format_string('{"id": "%s", "classification": {"name": "x"}}', "id").alias("text"))
    records = texts.select(F.parse_json("text").alias("rec"))
    found = extract(records, "rec", ["id", "classification.name"]).filter(F.col("_s_id") == "0")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "variant_get" in line]
    assert found.select("_k_id", "_s_id", "_s_classification__name").first() == ("STRING", "0", "x")


def test_deciding_on_writes_reads_only_the_members_behind_the_fingerprint(spark):
    # Made-up records: two copies of one, one changed in the next extract, one without an id.
    first = [{"id": 1, "bed": 7, "technician1": "Zoé"}, {"id": 1, "bed": 8}, {"id": "2", "date": "05/10/2026"}, {"bed": 1}]
    feed = Feed(spark, "", pages=pages_frame(spark, [
        ("r1", 1, {"total": 4, "data": first}), ("r2", 1, {"total": 1, "data": [{"id": 2, "situation": "realizado"}]})]))
    feed.companies = spark.createDataFrame([("c", "t")], "id string, slug string")
    read = {c for df in (feed.versions, feed.checked) for c in
            re.findall(r"_k_(\w+?)#", df._jdf.queryExecution().optimizedPlan().toString())}
    assert read == {*CHECKED_PATHS, *FINGERPRINT_FIELDS}
    same = ["run_id", "company_id", "external_id", "page_no", "pos", "fetched_at", "copies", "sync_hash", *WATCHED_COLUMNS]
    versions = feed.versions.select(same).orderBy("run_id", "pos").collect()
    assert [(r.run_id, r.external_id, r.pos, r.copies) for r in versions] == [("r1", "1", 1, 2), ("r1", "2", 2, 1), ("r2", "2", 0, 1)]
    assert versions == feed.kept.select(same).orderBy("run_id", "pos").collect()


def test_members_are_taken_from_the_page_without_copying_records(spark):
    # Made-up elements: objects, one of them empty, and values that are no objects.
    pages = pages_frame(spark, [("r", 1, {"total": 6, "data": [{"id": 1, "x": 2}, {}, "text", None, [1], {"id": None}]})])
    members = scan_members(pages, ("id", "classification.name"))
    assert "array<variant>" not in members._jdf.queryExecution().optimizedPlan().toString()
    found = extract(members, "rec", ["id"]).orderBy("pos")
    assert [(r.pos, r.rec is None, r._k_id, r._s_id) for r in found.collect()] == [
        (0, False, "BIGINT", "1"), (1, False, None, None), (2, True, None, None), (3, True, None, None),
        (4, True, None, None), (5, False, "VOID", None)]
    places = spark.createDataFrame([("r", 1, 0), ("r", 1, 2)], "run_id string, page_no int, pos int")
    assert [r.record for r in records_at(pages, places).orderBy("pos").collect()] == ['{"id":1,"x":2}', '"text"']
