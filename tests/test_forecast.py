"""The session forecast: a hand-worked case, and its error on the tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plantao.plans.forecast import expected_sessions, session_demand_forecast
from plantao.plans.reports import synced


def test_weekdays_are_drawn_towards_the_average(spark):
    today = dt.date(2026, 11, 29)   # a Sunday
    mondays = [today - dt.timedelta(days=6 + 7 * i) for i in range(8)]
    rows = [("c", "H", day) for day in mondays for _ in range(3)] + [("c", "gone", today - dt.timedelta(days=56)),
            ("c", None, today), ("c", "H", today + dt.timedelta(days=1))]
    got = expected_sessions(spark.createDataFrame(rows, "company_id string, hospital_name string, procedure_date date"), today)
    got = {(r.hospital_name, (r.date - today).days): round(r.expected, 4) for r in got.collect()}
    # 24 sessions in 56 days: 12 of them, as if spread over 28 weeks, join the eight weeks of each weekday.
    assert got == {("H", i): 1.0 if i in (1, 8) else 0.3333 for i in range(1, 15)}


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_error_is_no_worse_than_the_daily_average(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    rows = session_demand_forecast(spark, root).collect()
    first = min(r.date for r in rows)
    done = synced(spark, root).filter("lower(trim(status)) = 'realizado' and hospital_name is not null")
    counts = {(r.company_id, r.hospital_name, r.procedure_date): r["count"] for r in done.filter(
        F.col("procedure_date") >= first - dt.timedelta(days=56)).groupBy("company_id", "hospital_name", "procedure_date").count().collect()}

    def average(company, hospital):
        return sum(counts.get((company, hospital, first - dt.timedelta(days=i)), 0) for i in range(1, 57)) / 56
    errors = [(counts.get((r.company_id, r.hospital_name, r.date), 0) - r.expected) ** 2 for r in rows]
    plain = [(counts.get((r.company_id, r.hospital_name, r.date), 0) - average(r.company_id, r.hospital_name)) ** 2 for r in rows]
    assert sum(errors) <= 1.05 ** 2 * sum(plain)
