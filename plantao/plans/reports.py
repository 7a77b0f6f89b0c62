"""Report queries over synced procedures, merged presence and the run log.

Synced procedures are the stored table after replaying every landed extract
in fetched_at order (the table the streaming sync converges to); merged
presence is the stored daily presence after every timesheet file, with
names from the merged technician dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantao.functions.clock import clock_minutes
from plantao.functions.text import name_key, strip
from plantao.operators import procedures as ops
from plantao.operators.components import connected_components
from plantao.operators.tenant import stamp_tenant
from plantao.plans.attendance import Timesheets
from plantao.plans.feed import Feed
from plantao.session import work_dir
from plantao.sources.tables import Tables

SLOTS = [f"technician{i}" for i in range(1, 9)]


def synced(spark: SparkSession, root: str) -> DataFrame:
    return Feed(spark, root).backfilled()


def merged_presence(spark: SparkSession, root: str) -> DataFrame:
    return Timesheets(spark, root).named_presence()


def _norm_status(c: str = "status") -> Column:
    return F.lower(strip(F.col(c)))


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def clock_text_minutes(c: str) -> Column:
    """Minutes of an H:MM or HH:MM clock (hour 0-23, minute 0-59), else NULL."""
    t = strip(F.col(c))
    m = F.regexp_extract(t, r"^([0-9]{1,2}):([0-9]{2})$", 0)
    h = F.regexp_extract(t, r"^([0-9]{1,2}):", 1).try_cast("int")
    mi = F.regexp_extract(t, r":([0-9]{2})$", 1).try_cast("int")
    return F.when((m != "") & h.between(0, 23) & mi.between(0, 59), h * 60 + mi)


# ---------------------------------------------------------------- procedures


def procedure_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Per key: extracts carrying it, distinct fingerprints, changes, first and last sighting."""
    kept = Feed(spark, root).kept
    w = Window.partitionBy(*ops.KEY).orderBy("fetched_at", "run_id")
    prev = F.lag("sync_hash").over(w)
    return (kept.withColumn("_changed", (prev.isNotNull() & (prev != F.col("sync_hash"))).cast("int"))
            .groupBy(*ops.KEY)
            .agg(F.count("*").alias("extracts"), F.count_distinct("sync_hash").alias("versions"),
                 F.sum("_changed").cast("bigint").alias("changes"),
                 F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes between consecutive extracts of each key, per tenant."""
    kept = Feed(spark, root).kept
    w = Window.partitionBy(*ops.KEY).orderBy("fetched_at", "run_id")
    t = (kept.withColumn("from_status", F.lag("status").over(w))
         .withColumn("_n", F.row_number().over(w))
         .filter((F.col("_n") > 1) & ~F.col("from_status").eqNullSafe(F.col("status"))))
    return (t.groupBy("company_id", "from_status", F.col("status").alias("to_status"))
            .agg(F.count("*").alias("transitions"),
                 F.count_distinct("external_id").alias("procedures")))


def suspension_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly outcomes per hospital: total, realised, suspended, interrupted, suspension rate."""
    s = synced(spark, root).filter(F.col("procedure_date").isNotNull())
    st = _norm_status()
    return (s.groupBy("company_id", "hospital_name", _month("procedure_date").alias("month"))
            .agg(F.count("*").alias("total"), F.count_if(st == "realizado").alias("realized"),
                 F.count_if(st == "suspenso").alias("suspended"),
                 F.count_if(st == "interrompido").alias("interrupted"))
            .withColumn("suspension_rate", F.col("suspended") / F.col("total")))


def _slots(df: DataFrame) -> DataFrame:
    """One row per procedure and technician slot with a non-empty name key."""
    arr = F.array(*[F.struct(F.lit(i + 1).alias("slot"), F.col(c).alias("name"))
                    for i, c in enumerate(SLOTS)])
    return (df.select("*", F.explode(arr).alias("_s"))
            .select("*", F.col("_s.slot").alias("slot"), name_key(F.col("_s.name")).alias("name_key"))
            .drop("_s").filter(F.col("name_key").isNotNull() & (F.col("name_key") != "")))


def _realised(spark: SparkSession, root: str) -> DataFrame:
    return synced(spark, root).filter((_norm_status() == "realizado")
                                      & F.col("procedure_date").isNotNull())


def technician_workload(spark: SparkSession, root: str) -> DataFrame:
    """Realised procedures per technician name key and day."""
    slots = _slots(_realised(spark, root)).select(*ops.KEY, "procedure_date", "name_key").distinct()
    return (slots.groupBy("company_id", "name_key", "procedure_date")
            .agg(F.count("*").alias("procedures")))


def hospital_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    s = synced(spark, root).filter(F.col("procedure_date").isNotNull())
    return (s.groupBy("company_id", "hospital_name", "procedure_date", "work_shift")
            .agg(F.count("*").alias("procedures"),
                 F.count_if(_norm_status() == "suspenso").alias("suspended")))


def _durations(spark: SparkSession, root: str) -> DataFrame:
    s = synced(spark, root)
    d = clock_text_minutes("end_time") - clock_text_minutes("start_time")
    return s.withColumn("duration_min", F.when(d < 0, d + 1440).otherwise(d).cast("int"))


def procedure_duration(spark: SparkSession, root: str) -> DataFrame:
    return _durations(spark, root).select(*ops.KEY, "start_time", "end_time", "duration_min")


def double_bookings(sessions: DataFrame) -> DataFrame:
    """Pairs of sessions in different hospitals that name one technician at the same time.

    ``sessions`` has the procedure's columns and duration_min.  Sessions meet on the
    days they touch, so only a technician's sessions of one day are compared, and
    a pair counts on the day its overlap starts.
    """
    sessions = sessions.withColumn("_hospital", name_key(F.col("hospital_name"))).filter(
        (F.col("_hospital") != "") & (F.col("duration_min") > 0))
    begin = F.unix_date("procedure_date") * 1440 + clock_text_minutes("start_time")
    named = (_slots(sessions.withColumn("_begin", begin))
             .select(*ops.KEY, "name_key", "hospital_name", "_hospital", "_begin",
                     (F.col("_begin") + F.col("duration_min")).alias("_end")).distinct())
    days = F.sequence(F.floor(F.col("_begin") / 1440), F.floor((F.col("_end") - 1) / 1440))
    named = named.withColumn("_day", F.explode(days)).checkpoint()
    a, b = named.alias("a"), named.alias("b")
    start = F.greatest("a._begin", "b._begin")
    shared = F.least("a._end", "b._end") - start
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("company_id", "name_key", "_day")]
    pairs = a.join(b, [*same, F.col("a.external_id") < F.col("b.external_id"),
                       F.col("a._hospital") != F.col("b._hospital"), shared > 0,
                       F.floor(start / 1440) == F.col("a._day")])
    midnight = F.date_from_unix_date(F.col("a._day").cast("int")).cast("timestamp_ntz")
    return pairs.select(
        "a.company_id", "a.name_key", F.col("a.external_id").alias("external_id_a"),
        F.col("b.external_id").alias("external_id_b"), F.col("a.hospital_name").alias("hospital_a"),
        F.col("b.hospital_name").alias("hospital_b"),
        (midnight + F.make_dt_interval(mins=(start % 1440).cast("int"))).alias("overlap_start"),
        shared.cast("int").alias("overlap_min"))


def technician_double_booking(spark: SparkSession, root: str) -> DataFrame:
    """Technicians named on realised procedures that ran at the same time in different hospitals."""
    work_dir(spark)
    return double_bookings(_durations(spark, root).filter(
        (_norm_status() == "realizado") & F.col("procedure_date").isNotNull()))


def start_delay(spark: SparkSession, root: str) -> DataFrame:
    s = synced(spark, root)
    delay = clock_text_minutes("start_time") - clock_text_minutes("estimated_start")
    d = s.withColumn("_delay", delay).filter(F.col("_delay").isNotNull()
                                             & F.col("procedure_date").isNotNull())
    return (d.groupBy("company_id", "hospital_name", _month("procedure_date").alias("month"))
            .agg(F.count("*").alias("n"), F.avg("_delay").alias("avg_delay_min"),
                 F.max("_delay").cast("int").alias("max_delay_min"),
                 F.count_if(F.col("_delay") > 15).alias("late")))


def procedure_type_mix(spark: SparkSession, root: str) -> DataFrame:
    s = synced(spark, root).filter(F.col("procedure_date").isNotNull())
    g = (s.groupBy("company_id", _month("procedure_date").alias("month"), "procedure_type",
                   "classification").agg(F.count("*").alias("n")))
    w = Window.partitionBy("company_id", "month")
    return g.withColumn("share", F.col("n") / F.sum("n").over(w))


def staff_presence_match(spark: SparkSession, root: str) -> DataFrame:
    """Whether technicians named on realised procedures were clocked in present that day."""
    slots = _slots(_realised(spark, root))
    t = Timesheets(spark, root)
    dim = t.dimension().select(F.col("id").alias("technician_id"), "company_id",
                               name_key(F.col("name")).alias("name_key"))
    known = dim.select("company_id", "name_key").distinct().withColumn("known", F.lit(True))
    present = (t.merged().filter(F.col("status") == "presente").select("technician_id", "date")
               .join(dim, "technician_id")
               .select("company_id", "name_key", F.col("date").alias("procedure_date"))
               .distinct().withColumn("present", F.lit(True)))
    return (slots.join(known, ["company_id", "name_key"], "left")
            .join(present, ["company_id", "name_key", "procedure_date"], "left")
            .select(*ops.KEY, "slot", "name_key", F.coalesce("known", F.lit(False)).alias("known"),
                    F.coalesce("present", F.lit(False)).alias("present")))


def workload_presence_gap(spark: SparkSession, root: str) -> DataFrame:
    procs = (_realised(spark, root).groupBy("company_id", F.col("procedure_date").alias("date"))
             .agg(F.count("*").alias("procedures")))
    present = (Timesheets(spark, root).merged().filter(F.col("status") == "presente")
               .groupBy("company_id", "date").agg(F.count_distinct("technician_id").alias("present")))
    j = procs.join(present, ["company_id", "date"], "full")
    return j.select("company_id", "date", F.coalesce("procedures", F.lit(0)).alias("procedures"),
                    F.coalesce("present", F.lit(0)).alias("present"),
                    F.when(F.col("present") > 0, F.col("procedures") / F.col("present"))
                    .cast("double").alias("per_technician"))


def distinct_patients_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients per hospital and month (HyperLogLog++, 1% rsd)."""
    s = (synced(spark, root).withColumn("_p", name_key(F.col("patient_name")))
         .filter((F.col("_p") != "") & F.col("procedure_date").isNotNull()))
    return (s.groupBy("company_id", "hospital_name", _month("procedure_date").alias("month"))
            .agg(F.approx_count_distinct("_p", 0.01).alias("patients")))


def procedure_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    d = _durations(spark, root).filter(F.col("duration_min").isNotNull())
    q = F.percentile_approx("duration_min", [0.5, 0.9], 10000)
    return (d.groupBy("company_id", "procedure_type")
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("company_id", "procedure_type", "n", F.col("_q")[0].cast("int").alias("p50_min"),
                    F.col("_q")[1].cast("int").alias("p90_min")))


def landing_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from plantao.operators.audits import lag_seconds
    runs = ops.run_times(Tables(spark, root).feed_pages).withColumn(
        "lag", lag_seconds(F.col("fetched_at"), F.col("landed_at")))
    q = F.percentile_approx("lag", [0.5, 0.95], 10000)
    return (runs.groupBy("slug").agg(F.count("*").alias("n"), q.alias("_q"), F.max("lag").alias("max_s"))
            .select("slug", "n", F.col("_q")[0].cast("bigint").alias("p50_s"),
                    F.col("_q")[1].cast("bigint").alias("p95_s"), F.col("max_s").cast("bigint")))


def frequent_technicians_approx(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most assigned technician name keys per tenant.

    Counts are exact: the per-key count is a partial aggregation, so only one
    row per (tenant, key) is shuffled, and the top-k is a window per tenant
    over those counts.
    """
    a = _slots(_realised(spark, root)).select(*ops.KEY, "name_key").distinct()
    counts = a.groupBy("company_id", "name_key").agg(F.count("*").alias("assignments"))
    w = Window.partitionBy("company_id").orderBy(F.col("assignments").desc(), "name_key")
    return (counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
            .select("company_id", "name_key", "assignments"))


# ------------------------------------------------------------------ run log


def sync_health(spark: SparkSession, root: str) -> DataFrame:
    logs = Tables(spark, root).import_logs
    w = Window.partitionBy("company_id", "source").orderBy("started_at", "log_id")
    prev_start = F.lag("started_at").over(w)
    prev_next = F.lag("expected_next_run").over(w)
    g = (logs.withColumn("_gap", (F.unix_micros("started_at") - F.unix_micros(prev_start)) / 6e7)
         .withColumn("_late", F.coalesce(
             F.col("started_at") > prev_next + F.expr("INTERVAL 15 MINUTES"), F.lit(False))))
    return (g.groupBy("company_id", "source")
            .agg(F.count("*").alias("runs"), F.count_if(F.col("status") == "error").alias("errors"),
                 F.max(F.when(F.col("status") == "success", F.col("finished_at"))).alias("last_success"),
                 F.max("_gap").cast("double").alias("max_gap_min"),
                 F.count_if("_late").alias("late_runs"))
            .withColumn("error_rate", F.col("errors") / F.col("runs"))
            .select("company_id", "source", "runs", "errors", "error_rate", "last_success",
                    "max_gap_min", "late_runs"))


# ---------------------------------------------------------------- attendance


def monthly_hours(spark: SparkSession, root: str) -> DataFrame:
    p = merged_presence(spark, root)
    s = F.col("status")
    return (p.groupBy("company_id", "name", _month("date").alias("month"))
            .agg(F.count_if(s == "presente").alias("days_present"),
                 F.coalesce(F.sum("horas_trabalhadas_min"), F.lit(0)).cast("bigint").alias("worked_min"),
                 F.coalesce(F.sum("extra_min"), F.lit(0)).cast("bigint").alias("extra_min"),
                 F.count_if(s == "falta").alias("faltas"), F.count_if(s == "folga").alias("folgas"),
                 F.count_if(s == "ferias").alias("ferias"), F.count_if(s == "afastado").alias("afastados"),
                 F.count_if(s == "ausente").alias("ausentes")))


def overtime_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    p = merged_presence(spark, root)
    totals = (p.groupBy("company_id", _month("date").alias("month"), "name")
              .agg(F.coalesce(F.sum("extra_min"), F.lit(0)).cast("bigint").alias("extra_min"))
              .filter(F.col("extra_min") > 0))
    w = Window.partitionBy("company_id", "month").orderBy(F.col("extra_min").desc(), "name")
    return (totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("company_id", "month", "rank", "name", "extra_min"))


# Statuses of a day the technician was expected to work.
ROSTERED_STATUSES = ("presente", "falta", "ausente")


def attendance_rate(presence: DataFrame) -> DataFrame:
    """Per tenant, technician and month: rostered days, present days and their ratio.

    A day is rostered when any of its rows has a status the technician was
    expected to work on (present, absence without leave, no punch); days off,
    holidays and leave are not rostered.  A day counts once even with a day
    and a night row.  The rate is NULL for months with no rostered day.
    """
    s = F.col("status")
    return (presence.groupBy("company_id", "technician_id", _month("date").alias("month"))
            .agg(F.max("name").alias("name"),
                 F.count_distinct(F.when(s.isin(*ROSTERED_STATUSES), F.col("date")))
                 .alias("rostered_days"),
                 F.count_distinct(F.when(s == "presente", F.col("date"))).alias("present_days"))
            .withColumn("attendance_rate",
                        F.when(F.col("rostered_days") > 0,
                               F.round(F.col("present_days") / F.col("rostered_days"), 4))))


def technician_attendance_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly attendance rate per technician over the merged presence table."""
    return attendance_rate(merged_presence(spark, root))


def absence_report(spark: SparkSession, root: str) -> DataFrame:
    p = merged_presence(spark, root)
    return (p.groupBy("company_id", "departamento", _month("date").alias("month"), "status")
            .agg(F.count("*").alias("days"), F.count_distinct("technician_id").alias("technicians")))


def shift_coverage(spark: SparkSession, root: str) -> DataFrame:
    p = merged_presence(spark, root)
    return (p.groupBy("company_id", "departamento", "date", "shift")
            .agg(F.count_distinct("technician_id").alias("rostered"),
                 F.count_distinct(F.when(F.col("status") == "presente", F.col("technician_id")))
                 .alias("present")))


def presence_calendar(spark: SparkSession, root: str) -> DataFrame:
    p = merged_presence(spark, root)
    per_day = (p.groupBy("company_id", "name", _month("date").alias("month"),
                         F.dayofmonth("date").alias("day"))
               .agg(F.concat_ws("|", F.max(F.when(F.col("shift") == "dia", F.col("status"))),
                                F.max(F.when(F.col("shift") == "noite", F.col("status")))).alias("v")))
    days = list(range(1, 32))
    wide = per_day.groupBy("company_id", "name", "month").pivot("day", days).agg(F.first("v"))
    return wide.select("company_id", "name", "month",
                       *[F.col(str(d)).alias(f"d{d:02d}") for d in days])


def presence_shift_conflicts(spark: SparkSession, root: str) -> DataFrame:
    p = merged_presence(spark, root)

    def of(shift: str, c: str) -> Column:
        return F.max(F.when(F.col("shift") == shift, F.col(c)))
    return (p.groupBy("company_id", "name", "date")
            .agg(of("dia", "status").alias("dia_status"), of("noite", "status").alias("noite_status"),
                 of("dia", "fonte").alias("dia_fonte"), of("noite", "fonte").alias("noite_fonte"),
                 F.count_if(F.col("shift") == "dia").alias("_d"),
                 F.count_if(F.col("shift") == "noite").alias("_n"))
            .filter((F.col("_d") > 0) & (F.col("_n") > 0)).drop("_d", "_n"))


def overnight_zero_minutes(spark: SparkSession, root: str) -> DataFrame:
    p = merged_presence(spark, root).filter(
        (F.col("status") == "presente") & F.col("entrada").isNotNull() & F.col("saida").isNotNull())
    e, s = clock_minutes(F.col("entrada")), clock_minutes(F.col("saida"))
    return (p.filter(s < e).select(
        "company_id", "name", "date", "shift", "entrada", "saida", "horas_trabalhadas_min",
        F.greatest(F.lit(0), s + 1440 - e - 60).cast("int").alias("lost_min")))


def longest_work_streak(spark: SparkSession, root: str) -> DataFrame:
    days = (merged_presence(spark, root).filter(F.col("status") == "presente")
            .select("company_id", "name", "date").distinct())
    who = ["company_id", "name"]
    w = Window.partitionBy(*who).orderBy("date")
    runs = (days.withColumn("_grp", F.date_sub("date", F.row_number().over(w)))
            .groupBy(*who, "_grp").agg(F.count("*").alias("_len"), F.min("date").alias("_start")))
    best = Window.partitionBy(*who).orderBy(F.col("_len").desc(), "_start")
    total = Window.partitionBy(*who)
    return (runs.withColumn("present_days", F.sum("_len").over(total).cast("bigint"))
            .withColumn("_r", F.row_number().over(best)).filter("_r = 1")
            .select(*who, F.col("_len").cast("int").alias("streak_days"),
                    F.col("_start").alias("streak_start"), "present_days"))


def _resolved_blocks(t: Timesheets, kept_only: bool = True) -> DataFrame:
    blocks = t.kept_blocks if kept_only else t.headers
    return stamp_tenant(blocks, t.tables.companies).filter(F.col("company_id").isNotNull())


def same_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    b = _resolved_blocks(Timesheets(spark, root))
    return (b.groupBy("company_id", "nome")
            .agg(F.array_sort(F.collect_set("matricula")).alias("matriculas"),
                 F.count("*").alias("blocks"))
            .filter(F.size("matriculas") > 1))


def technician_name_variants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root).technicians.withColumn("name_key", name_key(F.col("name")))
    w = Window.partitionBy("company_id", "name_key")
    return (t.withColumn("_n", F.count("*").over(w)).filter(F.col("_n") > 1)
            .select("id", "company_id", "name_key", "name"))


def department_moves(spark: SparkSession, root: str) -> DataFrame:
    t = Timesheets(spark, root)
    b = _resolved_blocks(t, kept_only=False).filter(F.col("nome") != "")
    kept = t.kept_blocks.select("file", "block_row").withColumn("_kept", F.lit(True))
    b = b.join(kept, ["file", "block_row"], "left")
    return (b.groupBy("company_id", "nome")
            .agg(F.array_sort(F.collect_set("departamento")).alias("departments"),
                 F.count_distinct("departamento").alias("_d"),
                 F.max(F.col("departamento").isNull().cast("int")).alias("_null"),
                 F.count("*").alias("blocks"), F.count_if(F.col("_kept").isNotNull()).alias("kept_blocks"))
            .filter(F.col("_d") + F.col("_null") > 1)
            .select("company_id", "nome", "departments", "blocks", "kept_blocks"))


def timesheet_corrections(spark: SparkSession, root: str) -> DataFrame:
    facts = Timesheets(spark, root).resolved
    key = ["company_id", "nome", "date"]
    value = F.struct("status", "entrada", "saida", "horas_trabalhadas_min", "extra_min", "shift")
    return (facts.groupBy(*key)
            .agg(F.count_distinct("file").alias("files"), F.count_distinct(value).alias("versions"),
                 F.max("file").alias("last_file"),
                 F.max_by("status", F.struct("file", "row_no")).alias("last_status"))
            .filter((F.col("files") > 1) & (F.col("versions") > 1)))


def technician_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of names and employee numbers per tenant."""
    b = _resolved_blocks(Timesheets(spark, root))
    edges = (b.filter(F.col("matricula").isNotNull() & (F.col("matricula") != ""))
             .select("company_id", "nome", "matricula").distinct())
    names = b.select("company_id", "nome").distinct()
    labels = connected_components(names, edges)
    comp = ["company_id", "cluster"]
    sizes = (labels.groupBy(*comp).agg(F.count("*").alias("names")))
    numbers = (edges.join(labels, ["company_id", "nome"]).groupBy(*comp)
               .agg(F.count_distinct("matricula").alias("numbers")))
    return (labels.join(sizes, comp).join(numbers, comp, "left")
            .select("company_id", "nome", "cluster", "names",
                    F.coalesce("numbers", F.lit(0)).cast("bigint").alias("numbers")))
