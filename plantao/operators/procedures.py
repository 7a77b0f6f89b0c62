"""Feed records to procedure rows: validation, mapping, dedup and change detection.

Each extract is handled on its own.  Records carry their source position
(run_id, page_no, pos), which orders copies of a key inside an extract; the
extract's fetched_at orders extracts of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from plantao.functions import feed_fields as ff
from plantao.functions.text import strip
from plantao.functions.variant import (
    extract, is_object, json_text, member, raw_text, truthy)
from plantao.operators.tenant import stamp_tenant
from plantao.schemas import MAPPED_COLUMNS

KEY = ["company_id", "external_id"]
POSITION = ["run_id", "page_no", "pos"]

# Feed keys renamed on the way to the procedures table.
RENAMED = {
    "hospital": "hospital_name",
    "patient": "patient_name",
    "proc": "procedure_type",
    "access": "access_type",
    "start": "start_time",
    "end": "end_time",
    "situation": "status",
}

# Feed keys stored under their own name.
SAME_NAME = (
    "doctor", "technician1", "technician2", "technician3", "technician4",
    "technician5", "technician6", "technician7", "technician8",
    "localization", "estimated_start", "suspended_reason", "interrupted", "agreement",
)

# Statuses after which a procedure no longer changes.
CLOSED_STATUSES = ("realizado", "suspenso", "interrompido")

REJECT_REASONS = ("not_object", "tenant", "missing_id", "bad_date", "bad_prescription_date")


def _f(key: str):
    return member(key)


def with_members(records: DataFrame, paths: tuple[str, ...] = ff.FEED_PATHS) -> DataFrame:
    """Extract the record members ``paths``, by default all that the sync reads (see ``variant.extract``)."""
    return extract(records, "rec", paths)


def with_derived(records: DataFrame, paths: tuple[str, ...] = ff.FEED_PATHS) -> DataFrame:
    """Extract the members and add the normalised dates and their typed values."""
    return (with_members(records, paths)
            .withColumn("date_text", ff.date_text(_f("date")))
            .withColumn("procedure_date", ff.to_date_ymd(F.col("date_text")))
            .withColumn("datetime_text", ff.datetime_text(_f("prescription_date")))
            .withColumn("prescription_date", ff.to_local_timestamp(F.col("datetime_text"))))


def classify_records(records: DataFrame, companies: DataFrame | None,
                     paths: tuple[str, ...] = ff.FEED_PATHS) -> DataFrame:
    """Scanned records with company_id, the derived dates and ``reason`` (NULL if accepted).

    The first reason that applies wins: not_object, tenant, missing_id,
    bad_date, bad_prescription_date.  A missing or blank date is no reason.
    Without ``companies`` the records must already carry company_id.
    ``paths`` are the members to extract, ``feed_fields.CHECKED_PATHS`` at least.
    ``rec`` is a VARIANT, or a struct of those members that is NULL if the record is no object.
    """
    stamped = records if companies is None else stamp_tenant(records, companies)
    r = with_derived(stamped, paths)
    whole = isinstance(records.schema["rec"].dataType, VariantType)
    reason = (
        F.when(~is_object(F.col("rec")) if whole else F.col("rec").isNull(), F.lit("not_object"))
        .when(F.col("company_id").isNull(), F.lit("tenant"))
        .when(ff.missing_id(_f("id")), F.lit("missing_id"))
        .when((F.col("date_text") != "") & F.col("procedure_date").isNull(), F.lit("bad_date"))
        .when((F.col("datetime_text") != "") & F.col("prescription_date").isNull(),
              F.lit("bad_prescription_date"))
    )
    return r.withColumn("reason", reason)


def rejects(classified: DataFrame) -> DataFrame:
    """Quarantined records with their reason.

    Their text is made from ``rec`` here, so that accepted records need none.
    """
    return (classified.filter(F.col("reason").isNotNull())
            .select(*POSITION, "reason", F.to_json("rec").alias("record")))


def coerced() -> dict[str, Column]:
    """Forced-text ids and truth flags."""
    return {
        "external_id": raw_text(_f("id")),
        "external_sheet": raw_text(_f("sheet")),
        "bed": raw_text(_f("bed")),
        "patient_new": truthy(_f("new_patient")),
        "validated": truthy(_f("validated")),
    }


def shift() -> Column:
    return ff.procedure_shift(_f("work_shift"), _f("start"), _f("estimated_start"))


def mapped_columns() -> dict[str, Column]:
    """Every procedures column the sync writes, except company_id and the dates."""
    cols = coerced()
    for src, dst in RENAMED.items():
        cols[dst] = json_text(_f(src))
    for name in SAME_NAME:
        cols[name] = json_text(_f(name))
    cols["classification"] = ff.classification()
    cols["work_shift"] = shift()
    cols["sync_hash"] = ff.fingerprint()
    cols["raw_data"] = F.col("record")
    return cols


def map_procedures(classified: DataFrame, keep: tuple[str, ...] = (), columns: list[str] = MAPPED_COLUMNS) -> DataFrame:
    """Accepted records as procedure rows, keyed by source position.

    Keeps fetched_at for ordering extracts, and the columns ``keep``; the
    remaining ``columns`` follow the procedures table.
    """
    accepted = classified.filter(F.col("reason").isNull())
    cols = mapped_columns()
    select = [F.col(c) for c in ("run_id", "slug", "page_no", "pos", "fetched_at", *keep)]
    for name in columns:
        if name in cols:
            select.append(cols[name].alias(name))
        else:
            select.append(F.col(name))
    return accepted.select(*select)


def latest_per_key(mapped: DataFrame) -> DataFrame:
    """The last record per (run_id, company_id, external_id), with the copy count.

    The data is hash-partitioned on the procedure key first, so the window
    here and the later join to the stored table share one shuffle.  The
    window sorts by that key first, so a procedure's records lie together.
    """
    w = Window.partitionBy(*KEY, "run_id")
    ordered = w.orderBy(F.col("page_no").desc(), F.col("pos").desc())
    return (mapped.repartition(*KEY)
            .withColumn("copies", F.count("*").over(w).cast("int"))
            .withColumn("_rank", F.row_number().over(ordered))
            .filter("_rank = 1").drop("_rank"))


def existing_state(stored: DataFrame, kept: DataFrame) -> DataFrame:
    """Stored rows whose key appears in at least one extract."""
    keys = kept.select(*KEY)
    return (stored.join(keys, KEY, "left_semi")
            .select(*KEY, "id", "sync_hash", "status"))


def change_detection(kept: DataFrame, stored: DataFrame) -> DataFrame:
    """Label each extract's keys inserted, updated or unchanged by fingerprint."""
    state = stored.select(*KEY, F.col("sync_hash").alias("_stored_hash"), F.lit(True).alias("_known"))
    label = (F.when(F.col("_known").isNull(), F.lit("inserted"))
             .when(F.col("_stored_hash").isNull()
                   | (F.col("_stored_hash") != F.col("sync_hash")), F.lit("updated"))
             .otherwise(F.lit("unchanged")))
    return (kept.join(state, KEY, "left")
            .withColumn("label", label)
            .drop("_stored_hash", "_known"))


def procedure_stats(pages: DataFrame, classified: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per extract: fetched, inserted, updated, unchanged, errors and duplicates.

    fetched = inserted + updated + unchanged + errors + duplicates.  Extracts
    with no kept page count zeros.
    """
    runs = pages.groupBy("run_id").agg(F.min("slug").alias("slug"))
    per_record = (classified.groupBy("run_id")
                  .agg(F.count("*").alias("fetched"),
                       F.count_if(F.col("reason").isNotNull()).alias("errors")))
    per_key = (labelled.groupBy("run_id")
               .agg(F.count_if(F.col("label") == "inserted").alias("inserted"),
                    F.count_if(F.col("label") == "updated").alias("updated"),
                    F.count_if(F.col("label") == "unchanged").alias("unchanged"),
                    F.count("*").alias("_keys")))
    out = runs.join(per_record, "run_id", "left").join(per_key, "run_id", "left")
    return out.select(
        "run_id", "slug", _zero("fetched").alias("fetched"), _zero("inserted").alias("inserted"),
        _zero("updated").alias("updated"), _zero("unchanged").alias("unchanged"),
        _zero("errors").alias("errors"),
        (_zero("fetched") - _zero("errors") - _zero("_keys")).alias("duplicates"))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def latest_extracts(runs: DataFrame) -> DataFrame:
    """Per tenant, the extract with the greatest fetched_at (ties: greatest run_id).

    ``runs`` has one row per extract with company_id and fetched_at.
    An aggregate, not a window: the greatest (fetched_at, run_id) pair is
    combined map-side, so a tenant with most of the extracts is not one task.
    """
    latest = F.max(F.struct(F.col("fetched_at").isNotNull().alias("_has"), "fetched_at", "run_id"))
    return (runs.filter(F.col("company_id").isNotNull())
            .groupBy("company_id").agg(latest.alias("_l"))
            .select("company_id", F.col("_l.run_id").alias("run_id")))


def run_times(pages: DataFrame) -> DataFrame:
    """Per extract: slug, smallest fetched_at and smallest landed_at."""
    return (pages.groupBy("run_id")
            .agg(F.min("slug").alias("slug"), F.min("fetched_at").alias("fetched_at"),
                 F.min("landed_at").alias("landed_at")))


def is_closed(status: Column) -> Column:
    return F.lower(strip(status)).isin(*CLOSED_STATUSES)
