"""Technician dimension and daily presence facts from parsed timesheet days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantao.functions.ids import natural_id
from plantao.schemas import PRESENCE_COLUMNS

FACT_KEY = ["technician_id", "date", "shift"]
SOURCE = "secullum"


def technician_id() -> F.Column:
    """Id a new (company_id, name) gets; the same for every day and every run."""
    return natural_id(F.col("company_id"), F.col("nome"))


def technician_upsert(dimension: DataFrame, days: DataFrame) -> DataFrame:
    """The dimension plus one row per unseen exact (company_id, name) of resolved days."""
    names = (days.filter(F.col("company_id").isNotNull())
             .select("company_id", "nome").distinct())
    new = (names.join(dimension.select("company_id", F.col("name").alias("nome")),
                      ["company_id", "nome"], "left_anti")
           .select(technician_id().alias("id"), "company_id", F.col("nome").alias("name")))
    return dimension.select("id", "company_id", "name").unionByName(new)


def technician_resolve(days: DataFrame, dimension: DataFrame) -> DataFrame:
    """Resolved days with ``known`` and the technician id of their exact name."""
    dim = dimension.select("company_id", F.col("name").alias("nome"), F.col("id").alias("_id"))
    return (days.filter(F.col("company_id").isNotNull())
            .join(dim, ["company_id", "nome"], "left")
            .withColumn("known", F.col("_id").isNotNull())
            .withColumn("technician_id", F.coalesce(F.col("_id"), technician_id()))
            .drop("_id"))


def presence_facts(resolved: DataFrame, *extra: str) -> DataFrame:
    """The 13-column daily presence fact of each resolved day, keyed by file and row_no."""
    return resolved.select(*extra,
        "file", "row_no", "technician_id", "date", "shift", "company_id", "status",
        "entrada", "saida", "horas_trabalhadas_min", "extra_min", "matricula", "departamento",
        F.lit(SOURCE).alias("fonte"), F.lit(None).cast("string").alias("registered_by"))


def presence_classify(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """Per file and (company_id, nome, date, shift): inserted or updated, and copies."""
    keys = stored.select(*FACT_KEY).distinct().withColumn("_stored", F.lit(True))
    grouped = (facts.join(keys, FACT_KEY, "left")
               .groupBy("file", "company_id", "nome", "date", "shift")
               .agg(F.max(F.col("known") & F.coalesce(F.col("_stored"), F.lit(False))).alias("_upd"),
                    F.count("*").cast("int").alias("copies")))
    return grouped.select("file", "company_id", "nome", "date", "shift",
                          F.when(F.col("_upd"), F.lit("updated")).otherwise(F.lit("inserted"))
                          .alias("label"), "copies")


def label_in_order(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """Per file and fact key: inserted if neither ``stored`` nor an earlier file has it, else updated; and copies."""
    keys = stored.select(*FACT_KEY).distinct().withColumn("_stored", F.lit(True))
    earlier = F.lag("file").over(Window.partitionBy(*FACT_KEY).orderBy("file"))
    return (facts.groupBy("file", *FACT_KEY).agg(F.count("*").cast("int").alias("copies"))
            .withColumn("_earlier", earlier).join(keys, FACT_KEY, "left")
            .select("file", *FACT_KEY, F.when(F.coalesce("_stored", F.col("_earlier").isNotNull()), "updated")
                    .otherwise("inserted").alias("label"), "copies"))


def unresolved_days(days: DataFrame) -> DataFrame:
    """Parsed days to set aside because their tenant does not resolve."""
    return days.filter(F.col("company_id").isNull()).select("file", "row_no", "slug", F.lit("tenant").alias("reason"))


def latest_facts(facts: DataFrame) -> DataFrame:
    """Per key the fact with the greatest (file, row_no)."""
    w = Window.partitionBy(*FACT_KEY).orderBy(F.col("file").desc(), F.col("row_no").desc())
    return facts.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def merge_by_source(stored: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored presence and incoming facts, both with file and row_no; the latest of each key stays.

    Facts of an older file therefore do not replace those of a newer one,
    whichever comes in first.  A file that comes in again replaces its own.
    """
    columns = [*PRESENCE_COLUMNS, "file", "row_no"]
    both = stored.select(*columns, F.lit(0).alias("_new")).unionByName(facts.select(*columns, F.lit(1).alias("_new")))
    latest = Window.partitionBy(*FACT_KEY).orderBy(
        F.col("file").desc_nulls_last(), F.col("row_no").desc(), F.col("_new").desc())
    return both.withColumn("_r", F.row_number().over(latest)).filter("_r = 1").select(*columns)


def presence_upsert(stored: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored presence with every incoming fact written over its key.

    Per key the latest fact replaces the stored row entirely; other stored rows stay.
    """
    winners = latest_facts(facts).select(*PRESENCE_COLUMNS)
    kept = stored.select(*PRESENCE_COLUMNS).join(winners.select(*FACT_KEY), FACT_KEY, "left_anti")
    return kept.unionByName(winners)


def presence_stats(grid: DataFrame, days: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per file: fetched, inserted, updated, unchanged (0), errors and duplicates."""
    files = grid.groupBy("file").agg(F.min("slug").alias("slug"))
    per_day = (days.groupBy("file")
               .agg(F.count("*").alias("fetched"),
                    F.count_if(F.col("company_id").isNull()).alias("errors")))
    per_key = (labelled.groupBy("file")
               .agg(F.count_if(F.col("label") == "inserted").alias("inserted"),
                    F.count_if(F.col("label") == "updated").alias("updated"),
                    F.sum(F.col("copies") - 1).alias("duplicates")))

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return (files.join(per_day, "file", "left").join(per_key, "file", "left")
            .select("file", "slug", zero("fetched").alias("fetched"),
                    zero("inserted").alias("inserted"), zero("updated").alias("updated"),
                    F.lit(0).cast("bigint").alias("unchanged"), zero("errors").alias("errors"),
                    zero("duplicates").alias("duplicates")))
