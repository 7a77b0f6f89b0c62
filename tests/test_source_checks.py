"""Days to fetch again, contradicted rows, double bookings and the research extract, on rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantao.plans import reports, research

EXTRACT = "company_id string, run_id string, fetched_at timestamp, as_of date, complete boolean"


def extract(run, month, day, complete=True, company="c"):
    return (company, run, dt.datetime(2026, month, day, 15), dt.date(2026, month, day), complete)


SESSION = "company_id string, external_id string, hospital_name string, procedure_date date, start_time string, " \
          "duration_min int, " + ", ".join(f"{s} string" for s in reports.SLOTS)


def session(ident, hospital, day, start, minutes, *names):
    return ("c", ident, hospital, dt.date(2026, 10, day), start, minutes, *names, *[None] * (8 - len(names)))


def test_double_bookings(spark):
    rows = [session("1", "North", 1, "22:00", 240, "Ana", "ana "), session("2", "South", 2, "01:00", 120, "ANA"),
            session("3", "north ", 1, "23:00", 60, "Ana"), session("4", "South", 2, "03:00", 60, "Ana"),
            session("5", "", 1, "22:00", 240, "Ana"), session("6", "South", 1, "21:00", 300, "Bia", ""),
            session("7", "West", 1, "21:30", 300, "Bia")]
    got = reports.double_bookings(spark.createDataFrame(rows, SESSION))
    assert dict(got.dtypes)["overlap_start"] == "timestamp_ntz"
    assert sorted(tuple(r) for r in got.collect()) == [
        ("c", "ANA", "1", "2", "North", "South", dt.datetime(2026, 10, 2, 1), 60),
        ("c", "BIA", "6", "7", "South", "West", dt.datetime(2026, 10, 1, 21, 30), 270)]


def test_patient_keys(spark):
    # Made-up patients and secrets.
    names = [("a", "José Lima"), ("a", " JOSÉ   lima"), ("a", "Jose Lima"), ("b", "José Lima"), ("a", " "), ("a", None)]
    df = spark.createDataFrame(names, "company_id string, patient_name string")
    for c in research.PUBLISHED[1:]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    keys = [r.patient_key for r in research.without_identities(df, "made-up secret").collect()]
    assert keys[0] == keys[1] and len(set(keys[:4])) == 3 and keys[4:] == [None, None]
    assert keys == [r.patient_key for r in research.without_identities(df, "made-up secret").collect()]
    assert not set(keys[:4]) & {r.patient_key for r in research.without_identities(df, "another").collect()}
    plan = research.without_identities(df, "made-up secret")._jdf.queryExecution().toString()
    assert "made-up secret" not in plan
    with pytest.raises(ValueError):
        research.without_identities(df, "")


def test_research_extract_keeps_every_procedure(spark, sf001):
    out = research.research_extract(spark, sf001, "made-up secret")
    assert out.columns == ["company_id", "patient_key", *research.PUBLISHED[1:]]
    assert out.count() == reports.synced(spark, sf001).count()
