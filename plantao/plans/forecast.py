"""Forecast of dialysis sessions, so that staff can be planned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantao.functions.clock import local_date
from plantao.functions.text import strip
from plantao.plans.reports import synced
from plantao.sources.tables import Tables

PAST_DAYS = 56
DAYS_AHEAD = 14
# Sessions that a hospital's overall average counts for beside those seen on one weekday.
AVERAGE_SESSIONS = 12


def expected_sessions(sessions: DataFrame, today: dt.date) -> DataFrame:
    """Sessions expected per hospital on each of the days after ``today``.

    ``sessions`` has company_id, hospital_name and procedure_date of sessions that
    took place.  A day's forecast is the average of its weekday over the last
    eight weeks, drawn towards the hospital's average over all days: eight days
    with few sessions say little.  Hospitals without a session in those
    weeks have no forecast.
    """
    first = today - dt.timedelta(days=PAST_DAYS - 1)
    past = sessions.filter(F.col("hospital_name").isNotNull() & F.col("procedure_date").between(F.lit(first), F.lit(today)))
    hospital = ["company_id", "hospital_name"]
    weekday = past.groupBy(*hospital, F.weekday("procedure_date").alias("_weekday")).agg(F.count("*").alias("_sessions"))
    daily = past.groupBy(*hospital).agg((F.count("*") / PAST_DAYS).alias("_daily"))
    days = F.sequence(F.lit(today + dt.timedelta(days=1)), F.lit(today + dt.timedelta(days=DAYS_AHEAD)))
    ahead = daily.select("*", F.explode(days).alias("date")).withColumn("_weekday", F.weekday("date"))
    mean = (F.coalesce("_sessions", F.lit(0)) + AVERAGE_SESSIONS) / (PAST_DAYS // 7 + AVERAGE_SESSIONS / F.col("_daily"))
    return ahead.join(weekday, [*hospital, "_weekday"], "left").select(*hospital, "date", mean.alias("expected"))


def session_demand_forecast(spark: SparkSession, root: str, today: dt.date | None = None) -> DataFrame:
    """Each hospital's expected sessions per day for two weeks after ``today``.

    By default that is two weeks before the last extract, so that the forecast can be checked.
    """
    if today is None:
        last = Tables(spark, root).feed_pages.agg(local_date(F.max("fetched_at"))).first()[0]
        today = (last or dt.date.today()) - dt.timedelta(days=DAYS_AHEAD)
    done = F.lower(strip(F.col("status"))) == "realizado"
    return expected_sessions(synced(spark, root).filter(done), today)
