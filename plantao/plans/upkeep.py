"""Upkeep of the stored tables: partitions worth rewriting, and technicians stored under several spellings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantao.functions.text import name_key
from plantao.operators.runlog import SHEET_SOURCE
from plantao.plans.attendance import Timesheets
from plantao.plans.sync import logged_run
from plantao.schemas import PRESENCE_COLUMNS
from plantao.session import state_dir
from plantao.sources import store
from plantao.sources.tables import Tables

SMALL_BYTES = 32 * 1024 * 1024


def stored_table_compaction(spark: SparkSession, root: str, small_bytes: int = SMALL_BYTES) -> DataFrame:
    """Stored partitions in which small and superseded files are more than half of all files.

    A partition with one current file is left out: rewriting it gains nothing.
    """
    old = F.col("superseded_at").isNotNull()

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("size_bytes"))), F.lit(0))
    parts = Tables(spark, root).stored_files.groupBy("table_name", "partition").agg(
        F.count("*").alias("files"), F.count_if(~old & (F.col("size_bytes") < small_bytes)).alias("small_files"),
        F.count_if(old).alias("superseded_files"), total(~old).alias("current_bytes"), total(old).alias("superseded_bytes"))
    return parts.filter("2 * (small_files + superseded_files) > files and not (files = 1 and superseded_files = 0)")


def same_people(technicians: DataFrame, presence: DataFrame) -> DataFrame:
    """Technicians to merge into another spelling of their name: id, company_id, name, kept_id, kept_name.

    Of a tenant's technicians with one name key, the one last present stays
    (ties: the first name), so that the next timesheet finds that name.
    """
    last = presence.groupBy(F.col("technician_id").alias("id")).agg(F.max("date").alias("_last"))
    people = (technicians.withColumn("_key", name_key(F.col("name"))).filter("_key <> ''").join(last, "id", "left"))
    recent = F.coalesce(F.unix_date("_last"), F.lit(-(1 << 30)))
    stays = people.groupBy("company_id", "_key").agg(
        F.min(F.struct((-recent).alias("_order"), "name", "id")).alias("_stays"), F.count("*").alias("_n")).filter("_n > 1")
    return people.join(stays, ["company_id", "_key"]).filter(F.col("id") != F.col("_stays.id")).select(
        "id", "company_id", "name", F.col("_stays.id").alias("kept_id"), F.col("_stays.name").alias("kept_name"))


def pass_on_presence(presence: DataFrame, merges: DataFrame) -> DataFrame:
    """Presence with its ``owner`` after the merges, and whether the row is ``kept``.

    Where rows then share date and shift, the owner's own stays, else that of the first name.
    """
    moved = presence.join(merges.select(F.col("id").alias("technician_id"), "kept_id", "name"), "technician_id", "left")
    owned = moved.withColumn("owner", F.coalesce("kept_id", "technician_id"))
    first = Window.partitionBy("owner", "date", "shift").orderBy(F.col("kept_id").isNotNull(), "name")
    return owned.withColumn("kept", F.row_number().over(first) == 1)


def technician_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge technicians stored under several spellings of one name; one row per spelling removed.

    Both tables are written as one version, which becomes current when complete.
    A later merge goes on from it.
    """
    folder = state_dir(spark, "technician_merge", root)

    def body(version: str, started: dt.datetime) -> DataFrame:
        sheets, target = Timesheets(spark, root), f"{folder}/v={version}"
        technicians, presence = sheets.dimension().checkpoint(), sheets.merged().checkpoint()
        merges = same_people(technicians, presence).checkpoint()
        owned = pass_on_presence(presence, merges).checkpoint()
        technicians.join(merges, "id", "left_anti").write.parquet(f"{target}/technicians")
        (owned.filter("kept").withColumn("technician_id", F.col("owner")).select(*PRESENCE_COLUMNS)
         .write.parquet(f"{target}/daily_presence"))
        store.commit(spark, target)
        rows = owned.filter("kept_id is not null").groupBy(F.col("technician_id").alias("id")).agg(
            F.count_if("kept").alias("moved"), F.count_if(~F.col("kept")).alias("dropped"))
        return merges.join(rows, "id", "left").select(
            "company_id", "name", "kept_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("moved", "dropped")])
    return logged_run(spark, folder, SHEET_SOURCE, body)
