"""Procedure-feed queries: one function of (spark, data folder) per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantao.functions import feed_fields as ff
from plantao.functions.clock import local_date
from plantao.functions.variant import extract, field, is_array, is_object
from plantao.operators import procedures as ops
from plantao.operators.audits import late_landings as _late_landings
from plantao.operators.tenant import slug_matches, tenant_lookup as _tenant_lookup
from plantao.plans.feed import Feed
from plantao.sources import feed as feed_source
from plantao.sources.tables import Tables

POSITION = ops.POSITION


def feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Records of each extract's kept pages, one row per data element."""
    r = Feed(spark, root).records
    return r.select("run_id", "slug", "page_no", "pos", "fetched_at", "record")


def page_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Per extract: pages and records the paged scan keeps, total and completeness."""
    return feed_source.page_cutoff(Tables(spark, root).feed_pages).select(
        "run_id", "slug", "fetched_at", "pages_kept", "records_kept", "total", "complete")


def tenant_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every landed slug with its number of matching companies and the unique id."""
    t = Tables(spark, root)
    slugs = t.feed_pages.select("slug").unionByName(t.sheet_grid.select("slug"))
    return _tenant_lookup(slugs, t.companies)


def reject_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed records that cannot be synced, with the first reason that applies."""
    return ops.rejects(Feed(spark, root).classified)


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Per extract and key: the position of the last copy and the number of copies."""
    return Feed(spark, root).kept.select("run_id", "company_id", "external_id", "page_no",
                                         "pos", "copies")


def existing_state(spark: SparkSession, root: str) -> DataFrame:
    """Stored state of the procedures any extract mentions."""
    f = Feed(spark, root)
    return ops.existing_state(f.stored, f.kept)


def change_detection(spark: SparkSession, root: str) -> DataFrame:
    """Each extract's keys labelled inserted, updated or unchanged against the stored table."""
    return Feed(spark, root).labelled().select("run_id", "company_id", "external_id", "label",
                                               "sync_hash")


def procedure_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counters per extract: fetched, inserted, updated, unchanged, errors, duplicates."""
    f = Feed(spark, root)
    return ops.procedure_stats(f.pages, f.checked, f.labelled())


def sync_window(spark: SparkSession, root: str) -> DataFrame:
    """Whether each accepted record's date falls in its extract's requested window."""
    c = Feed(spark, root).classified.filter(F.col("reason").isNull())
    as_of = local_date(F.col("fetched_at"))
    return (c.withColumn("as_of", as_of)
            .select(*POSITION, "as_of", "procedure_date",
                    F.col("procedure_date").between(F.trunc("as_of", "month"),
                                                    F.date_add("as_of", 2)).alias("in_window")))


def ordered_page(spark: SparkSession, root: str, slug: str = "utn", page: int = 2,
                 length: int = 500) -> DataFrame:
    """Page ``page`` of a tenant's stored procedures, newest date first, ties by id."""
    t = Tables(spark, root)
    company = slug_matches(t.companies).filter((F.col("slug") == slug) & (F.col("matches") == 1))
    rows = t.procedures.join(company.select("company_id"), "company_id", "left_semi")
    order = [F.col("procedure_date").desc_nulls_last(), F.col("external_id").asc()]
    return rows_between(rows.select("external_id", "procedure_date", "status"), order,
                        (page - 1) * length + 1, page * length).select("rank", "external_id", "procedure_date", "status")


def rows_between(rows: DataFrame, order: list, first: int, last: int) -> DataFrame:
    """The rows ranked ``first`` to ``last`` (from 1) in a total order, with their ``rank``.

    All tasks sort a range of the rows each.  The ranges' row counts tell which
    of them hold the wanted ranks, so no task sees more than its own range,
    however deep the page lies.
    """
    # The id holds the number of the range above bit 33 and the row's place in it below.
    placed = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33).alias("part")
    wanted, rank, before = F.lit(False), F.lit(None).cast("long"), 0
    for r in sorted(placed.groupBy(part).count().collect()):
        start = r.part << 33
        if before < last and before + r["count"] >= first:
            here = F.col("_at").between(start + max(first - before - 1, 0), start + min(last - before, r["count"]) - 1)
            wanted, rank = wanted | here, F.when(here, F.col("_at") - start + before + 1).otherwise(rank)
        before += r["count"]
    return placed.filter(wanted).withColumn("rank", rank).drop("_at")


def _objects(spark: SparkSession, root: str) -> DataFrame:
    return Feed(spark, root).objects


def normalize_date(spark: SparkSession, root: str) -> DataFrame:
    """The date as year-month-day text and as a typed date."""
    return _objects(spark, root).select(*POSITION, "date_text", "procedure_date")


def normalize_datetime(spark: SparkSession, root: str) -> DataFrame:
    """The prescription time as year-month-day text with seconds and a local timestamp."""
    return _objects(spark, root).select(*POSITION, "datetime_text", "prescription_date")


def row_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """MD5 fingerprint of the 13 watched raw fields."""
    return _objects(spark, root).select(*POSITION, ff.fingerprint().alias("sync_hash"))


def unwrap_classification(spark: SparkSession, root: str) -> DataFrame:
    """Classification name from an object, or the value itself."""
    return _objects(spark, root).select(*POSITION, ff.classification().alias("classification"))


def procedure_shift(spark: SparkSession, root: str) -> DataFrame:
    """Given work shift, or day/night inferred from the start hour."""
    return _objects(spark, root).select(*POSITION, ops.shift().alias("work_shift"))


def coerce_fields(spark: SparkSession, root: str) -> DataFrame:
    """Forced-text ids, sheet and bed, and the two truth flags."""
    cols = ops.coerced()
    return _objects(spark, root).select(
        *POSITION, *[cols[c].alias(c) for c in
                     ("external_id", "external_sheet", "bed", "patient_new", "validated")])


def procedure_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records as the procedure rows the sync writes."""
    from plantao.schemas import MAPPED_COLUMNS
    return Feed(spark, root).mapped.select(*POSITION, *MAPPED_COLUMNS)


def procedure_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stored procedures after each tenant's latest extract."""
    return Feed(spark, root).upserted()


def procedure_backfill_table(spark: SparkSession, root: str) -> DataFrame:
    """Stored procedures after every landed extract in fetched_at order."""
    return Feed(spark, root).backfilled()


def procedure_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per procedure key, each version the extracts write, with the extract that wrote it."""
    from plantao.operators.merge import version_history
    f = Feed(spark, root)
    return version_history(f.stored, f.versions)


def stored_hash_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows whose fingerprint is missing or does not match their raw record."""
    p = Tables(spark, root).procedures.withColumn("_rv", F.try_parse_json("raw_data"))
    p = extract(p, "_rv", ff.FINGERPRINT_FIELDS)
    bad_raw = ~is_object(F.col("_rv"))
    computed = F.when(~bad_raw, ff.fingerprint())
    issue = (F.when(bad_raw, F.lit("bad_raw"))
             .when(F.col("sync_hash").isNull(), F.lit("null_hash"))
             .when(F.col("sync_hash") != F.col("computed_hash"), F.lit("stale_hash")))
    return (p.withColumn("computed_hash", computed)
            .withColumn("issue", issue)
            .filter(F.col("issue").isNotNull())
            .select("company_id", "external_id", F.col("sync_hash").alias("stored_hash"),
                    "computed_hash", "issue"))


def extract_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per extract: repeated, missing and unreadable pages, and truncation."""
    pages = Tables(spark, root).feed_pages
    v = F.try_parse_json("body")
    shaped = is_object(v) & is_array(field(v, "data"))
    per_page = (pages.groupBy("run_id", "page_no")
                .agg(F.min("slug").alias("slug"), F.count("*").alias("rows"),
                     F.max(shaped.cast("int")).alias("shaped")))
    counts = (per_page.groupBy("run_id")
              .agg(F.min("slug").alias("slug"),
                   F.sum("rows").cast("bigint").alias("page_rows"),
                   F.count("*").alias("distinct_pages"),
                   F.count_if(F.col("page_no") >= 1).alias("_numbered"),
                   F.greatest(F.max("page_no"), F.lit(0)).alias("_last"),
                   F.count_if(F.col("shaped") == 0).alias("invalid_pages")))
    cut = feed_source.page_cutoff(pages).select("run_id", "pages_kept", "complete")
    return (counts.join(cut, "run_id", "left").select(
        "run_id", "slug", "page_rows",
        (F.col("page_rows") - F.col("distinct_pages")).alias("repeated_rows"),
        "distinct_pages",
        (F.col("_last") - F.col("_numbered")).cast("bigint").alias("missing_pages"),
        F.col("invalid_pages").cast("bigint").alias("invalid_pages"), "pages_kept", "complete"))


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Extracts that landed after a newer extract of the same tenant."""
    return _late_landings(ops.run_times(Tables(spark, root).feed_pages))


def stale_open_procedures(spark: SparkSession, root: str) -> DataFrame:
    """Keys last reported open whose date is more than two days past."""
    f = Feed(spark, root)
    w = Window.partitionBy("company_id", "external_id").orderBy(
        F.col("fetched_at").desc(), F.col("run_id").desc())
    last = f.kept.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    tenant_now = (f.runs.filter(F.col("company_id").isNotNull()).groupBy("company_id")
                  .agg(local_date(F.max("fetched_at")).alias("_today")))
    return (last.join(tenant_now, "company_id")
            .filter(~ops.is_closed(F.col("status")) | F.col("status").isNull())
            .filter(F.col("procedure_date") < F.date_sub("_today", 2))
            .select("company_id", "external_id", "procedure_date",
                    F.col("status").alias("last_status"), F.col("fetched_at").alias("last_seen"),
                    F.col("run_id").alias("last_run_id")))
