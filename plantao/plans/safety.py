"""Safety of staff and patients: rests that are too short, and patients who followed an isolated one on a machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantao.functions.text import name_key, strip
from plantao.plans.reports import clock_text_minutes, merged_presence, synced

LEAST_REST = 11 * 60
EXPOSED_DAYS = 14


def _minute(date: Column, clock: Column) -> Column:
    """Minutes since 1970 of a local date and a minute of the day."""
    return F.unix_date(date).cast("long") * 1440 + clock


def _local_time(minute: Column) -> Column:
    day = F.date_from_unix_date(F.floor(minute / 1440).cast("int"))
    return day.cast("timestamp_ntz") + F.make_dt_interval(mins=F.pmod(minute, F.lit(1440)).cast("int"))


def rests_below(presence: DataFrame, least: int = LEAST_REST) -> DataFrame:
    """Work periods that start less than ``least`` minutes after an earlier one of the same technician ended.

    ``presence`` has company_id, technician_id, name, date, shift, status, entrada
    and saida.  A period whose exit clock precedes its entry ends the next day.
    The latest end of all earlier periods counts, not that of the last one.
    """
    start, end = clock_text_minutes("entrada"), clock_text_minutes("saida")
    worked = (F.col("status") == "presente") & F.col("name").isNotNull() & start.isNotNull() & end.isNotNull()
    periods = (presence.filter(worked)
               .withColumn("_start", _minute(F.col("date"), start))
               .withColumn("_end", _minute(F.col("date"), end) + F.when(end < start, 1440).otherwise(0)))
    earlier = Window.partitionBy("technician_id").orderBy("_start").rangeBetween(Window.unboundedPreceding, -1)
    rest = F.col("_start") - F.col("_previous")
    return periods.withColumn("_previous", F.max("_end").over(earlier)).filter(rest < least).select(
        "company_id", "name", "date", "shift", _local_time(F.col("_previous")).alias("previous_end"),
        _local_time(F.col("_start")).alias("started_at"), rest.cast("int").alias("rest_min"))


def short_rests(spark: SparkSession, root: str) -> DataFrame:
    """Technicians who clocked in again less than eleven hours after an earlier shift ended."""
    return rests_below(merged_presence(spark, root))


def exposures(procedures: DataFrame, days: int = EXPOSED_DAYS) -> DataFrame:
    """Sessions on a machine after another patient's session in isolation, with the last such session.

    The last isolated session may be the patient's own.  Then the last one of
    anybody else counts: the one before the current run of isolated sessions of
    one patient.
    """
    raw = F.try_parse_json("raw_data")
    machine = F.when(F.schema_of_variant(F.try_variant_get(raw, "$.maquina", "variant")) == "STRING",
                     F.try_variant_get(raw, "$.maquina", "string"))
    done = F.lower(strip(F.col("status"))) == "realizado"
    sessions = (procedures.filter(done & F.col("procedure_date").isNotNull() & F.col("hospital_name").isNotNull())
                .select("company_id", "hospital_name", machine.alias("maquina"),
                        name_key(F.col("patient_name")).alias("_patient"),
                        "procedure_date", F.coalesce(clock_text_minutes("start_time"), F.lit(0)).alias("_start"), "external_id",
                        (F.lower(strip(F.col("localization"))) == "isolamento").alias("_isolated"))
                .filter("maquina <> '' and _patient <> ''"))
    machine = Window.partitionBy("company_id", "hospital_name", "maquina")
    in_order = machine.orderBy("procedure_date", "_start", "external_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    source = F.struct("_patient", "procedure_date", "external_id")
    sessions = sessions.withColumn("_last", F.last(F.when(F.col("_isolated"), source), ignorenulls=True).over(before))
    another = F.col("_last._patient") != F.col("_patient")
    sessions = sessions.withColumn("_run_after", F.when(F.col("_isolated") & another, F.col("_last")))
    other = F.last("_run_after", ignorenulls=True).over(before)
    exposed = sessions.withColumn("_source", F.when(another, F.col("_last")).otherwise(other))
    since = F.datediff("procedure_date", F.col("_source.procedure_date"))
    return exposed.filter(since <= days).select(
        "company_id", "external_id", "maquina", F.col("_source.external_id").alias("source_external_id"),
        since.alias("days"))


def machine_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Patients dialysed on a machine within two weeks after another patient in isolation."""
    return exposures(synced(spark, root))
