"""Resolving landed tenant slugs to company ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slug_matches(companies: DataFrame) -> DataFrame:
    """slug, matches (companies with exactly that slug) and company_id when unique."""
    return (companies.groupBy("slug")
            .agg(F.count("*").cast("int").alias("matches"), F.min("id").alias("_id"))
            .withColumn("company_id", F.when(F.col("matches") == 1, F.col("_id")))
            .drop("_id"))


def tenant_lookup(slugs: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per distinct slug: matches and the company id when exactly one matches."""
    distinct = slugs.select("slug").distinct()
    return (distinct.join(slug_matches(companies), "slug", "left")
            .select("slug", F.coalesce("matches", F.lit(0)).cast("int").alias("matches"),
                    "company_id"))


def stamp_tenant(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Add company_id (NULL unless the row's slug resolves to exactly one company)."""
    resolved = slug_matches(companies).filter("matches = 1").select("slug", "company_id")
    return rows.join(resolved, "slug", "left")
