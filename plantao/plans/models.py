"""Learned and statistical queries: suspension risk, absence forecast, punch anomalies."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantao.functions.clock import clock_minutes, local_date
from plantao.functions.text import strip
from plantao.operators import procedures as ops
from plantao.plans.attendance import Timesheets
from plantao.plans.feed import Feed
from plantao.session import work_dir

SCHEDULED = "agendado"
CATEGORICAL = ["hospital_name", "procedure_type", "access_type", "work_shift", "classification",
               "weekday"]


def procedure_lifecycles(spark: SparkSession, root: str) -> DataFrame:
    """Per key: the first sighting's fields and status, and the last sighting's status.

    Sightings are the kept record of each extract carrying the key, ordered
    by fetched_at then run_id.
    """
    kept = Feed(spark, root).kept
    w = Window.partitionBy(*ops.KEY).orderBy("fetched_at", "run_id")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    status = F.lower(strip(F.col("status")))
    return (kept.withColumn("_n", F.row_number().over(w))
            .withColumn("final_status", F.last(status).over(whole))
            .withColumn("sightings", F.count("*").over(whole))
            .filter("_n = 1")
            .withColumn("first_status", status)
            .withColumn("first_seen", F.col("fetched_at"))
            .withColumn("weekday", F.date_format("procedure_date", "E"))
            .withColumn("lead_days", F.coalesce(F.datediff(
                "procedure_date", local_date(F.col("fetched_at"))),
                F.lit(0)).cast("double")))


def suspension_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a procedure first seen as scheduled ends suspended.

    A logistic regression (Spark ML) is fitted on procedures first seen as
    scheduled whose last sighting is final (realised, suspended or
    interrupted), over hashed hospital, type, access, shift, classification
    and weekday plus the days between first sighting and the procedure date.
    Every procedure first seen as scheduled is scored; without both outcomes
    to learn from, the risk is null.
    """
    work_dir(spark)
    life = procedure_lifecycles(spark, root).filter(F.col("first_status") == SCHEDULED)
    for c in CATEGORICAL:
        life = life.withColumn(c, F.when(F.col(c).isNull(), F.lit("<null>"))
                               .when(F.col(c) == "", F.lit("<empty>")).otherwise(F.col(c)))
    # The fit makes several passes; cut the lineage once in the shared folder.
    life = life.select(*ops.KEY, "first_seen", "procedure_date", "final_status", "lead_days",
                       *CATEGORICAL).checkpoint()
    closed = life.filter(F.col("final_status").isin(*ops.CLOSED_STATUSES)).withColumn(
        "label", (F.col("final_status") == "suspenso").cast("double"))
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, "lead_days"], outputCol="features", numFeatures=1 << 14)
    outcomes = closed.agg(F.min("label"), F.max("label")).first()
    if outcomes[0] == outcomes[1]:
        scored = life.withColumn("suspension_risk", F.lit(None).cast("double"))
    else:
        model = LogisticRegression(regParam=0.05, maxIter=50).fit(hasher.transform(closed))
        scored = model.transform(hasher.transform(life)).withColumn(
            "suspension_risk", vector_to_array("probability")[1])
    return scored.select(
        *ops.KEY, "first_seen", "procedure_date", "hospital_name", "procedure_type",
        F.when(F.col("final_status").isin(*ops.CLOSED_STATUSES), F.col("final_status"))
        .alias("final_status"),
        "suspension_risk")


def absence_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's expected missed shifts and leave days per tenant and department.

    The month is the one after the tenant's latest.  Every past month counts
    with its rates per recorded day of missed shifts (falta) and leave days
    (ferias, afastado), half as much for each month of age; the forecast is
    the weighted mean rate times the days of the month.
    """
    p = Timesheets(spark, root).merged()
    grp = ["company_id", "departamento"]
    monthly = (p.groupBy(*grp, F.trunc("date", "month").alias("month"))
               .agg(F.count_distinct("date").alias("days"),
                    F.count_if(F.col("status") == "falta").alias("faltas"),
                    F.count_if(F.col("status").isin("ferias", "afastado")).alias("leave"),
                    F.count_distinct("technician_id").alias("technicians")))
    latest = p.groupBy("company_id").agg(F.trunc(F.max("date"), "month").alias("_latest"))
    weight = F.pow(F.lit(0.5), F.months_between("_latest", "month"))
    nxt = F.add_months("_latest", 1)
    days_next = F.dayofmonth(F.last_day(nxt))
    def expected(count: str) -> Column:
        return F.sum(weight * F.col(count) / F.col("days")) / F.sum(weight) * F.first(days_next)
    return (monthly.join(latest, "company_id").groupBy(*grp)
            .agg(F.first(nxt).alias("month"), expected("faltas").alias("expected_faltas"),
                 expected("leave").alias("expected_leave_days"),
                 F.max_by("technicians", "month").alias("technicians"), F.count("*").alias("history_months")))


def punch_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    """Days whose entry time or overtime is far from the technician's own habit.

    Overlapping exports repeat days; the winning row of each technician, date
    and shift counts.  Entry times are compared around the clock, so 23:50 and
    00:10 are 20 minutes apart: the usual entry is the median distance from
    the circular mean.  A day is flagged when its entry is more than
    max(60, 4 * 1.4826 * MAD) minutes from the usual one, or its overtime
    exceeds the median by max(120, 4 * 1.4826 * MAD).  ``days`` tells how many
    present days of the technician stand behind the judgement.
    """
    t = Timesheets(spark, root)
    key = ["technician_id", "date", "shift"]
    newest = Window.partitionBy(*key).orderBy(F.col("file").desc(), F.col("row_no").desc())
    days = (t.resolved.withColumn("_r", F.row_number().over(newest)).filter("_r = 1 and status = 'presente'")
            .withColumn("entry_min", clock_minutes(F.col("entrada")))
            .withColumn("extra", F.coalesce(F.col("extra_min"), F.lit(0))))
    who = ["company_id", "nome"]
    turn = F.col("entry_min") * (2 * math.pi / 1440)
    def around(minutes: Column) -> Column:
        """A difference of clock times, from -720 up to 720 minutes."""
        return F.pmod(minutes + 720, F.lit(1440)) - 720
    centre = days.groupBy(*who).agg(F.count("*").alias("days"), F.percentile_approx("extra", 0.5, 1000).alias("extra_med"),
                                    (F.atan2(F.avg(F.sin(turn)), F.avg(F.cos(turn))) * (1440 / (2 * math.pi)))
                                    .alias("_mean"))
    dev = days.join(centre, who).withColumn("_off", around(F.col("entry_min") - F.col("_mean")))
    usual = dev.groupBy(*who).agg(F.percentile_approx("_off", 0.5, 1000).alias("_shift"))
    dev = (dev.join(usual, who)
           .withColumn("entry_med", F.pmod(F.round(F.col("_mean") + F.col("_shift")), F.lit(1440)).cast("int"))
           .withColumn("_de", F.abs(around(F.col("entry_min") - F.col("entry_med"))))
           .withColumn("_dx", F.abs(F.col("extra") - F.col("extra_med"))))
    mad = dev.groupBy(*who).agg(F.percentile_approx("_de", 0.5, 1000).alias("entry_mad"),
                                F.percentile_approx("_dx", 0.5, 1000).alias("extra_mad"))
    scored = (dev.join(mad, who)
              .withColumn("entry_limit", F.greatest(F.lit(60.0), 4 * 1.4826 * F.col("entry_mad")))
              .withColumn("extra_limit", F.greatest(F.lit(120.0), 4 * 1.4826 * F.col("extra_mad")))
              .withColumn("entry_flag", F.coalesce(F.col("_de") > F.col("entry_limit"), F.lit(False)))
              .withColumn("extra_flag", (F.col("extra") - F.col("extra_med")) > F.col("extra_limit")))
    reason = F.concat_ws(",", F.when(F.col("entry_flag"), F.lit("entry_time")),
                         F.when(F.col("extra_flag"), F.lit("overtime")))
    return (scored.filter(F.col("entry_flag") | F.col("extra_flag"))
            .select(*who, "file", "row_no", "date", "entrada", "extra_min",
                    F.col("entry_med").alias("usual_entry_min"), "entry_limit",
                    (F.col("_de") / F.col("entry_limit")).alias("entry_score"),
                    reason.alias("reason"), "days"))
