"""Merging extracts into the stored procedures table.

Parquet has no MERGE, so a merge is a function from the stored snapshot and
the incoming rows to the next snapshot, written to a new path.

Applying extracts one after another in fetched_at order writes a key's kept
record when the key is new, its stored hash is null, or its fingerprint
differs from the row as last written.  When a record is skipped its hash
equals the last written one, so "the row as last written" always has the
hash of the key's previous version.  The whole sequence of upserts is
therefore one window per key: ``lag`` of the fingerprint decides which
versions are written, and the last written version is the final row.  No
loop over extracts is needed and the result does not depend on the order in
which extracts arrive.

A key's window holds its stored row and at most one record per extract
that carried it (records are deduplicated per extract and key first), so
its size is bounded by the number of polls that covered the procedure's
date, not by the size of the tenant or of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantao.functions.ids import natural_id
from plantao.schemas import MAPPED_COLUMNS, PROCEDURE_TABLE_COLUMNS

KEY = ["company_id", "external_id"]
PAYLOAD = [c for c in MAPPED_COLUMNS if c not in KEY]
_EPOCH = "0001-01-01 00:00:00"


def _versions(stored: DataFrame, kept: DataFrame, payload: list[str] = PAYLOAD) -> DataFrame:
    """Stored rows and incoming records of each key in write order, flagged ``_written``.

    ``_seq`` is 0 for the stored row and 1 for incoming records, ``_at`` and
    ``_run`` are the incoming record's fetched_at and run id.
    """
    # Both sides hash-partitioned by the key: the union keeps that
    # partitioning, so the per-key window needs no further shuffle.
    base = stored.repartition(*KEY).select(
        *KEY, *payload, "id", "created_at", "updated_at",
        F.lit(0).alias("_seq"), F.lit(_EPOCH).cast("timestamp").alias("_at"),
        F.lit("").alias("_run"))
    incoming = kept.repartition(*KEY).select(
        *KEY, *payload,
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(1).alias("_seq"), F.col("fetched_at").alias("_at"), F.col("run_id").alias("_run"))

    in_order = Window.partitionBy(*KEY).orderBy("_seq", "_at", "_run")
    prev_hash = F.lag("sync_hash").over(in_order)
    written = (F.col("_seq") == 0) | prev_hash.isNull() | (prev_hash != F.col("sync_hash"))
    return (base.unionByName(incoming)
            .withColumn("_prev_hash", prev_hash)
            .withColumn("_written", written))


def apply_to_touched(stored: DataFrame, kept: DataFrame) -> DataFrame:
    """``apply_extracts`` where only stored rows of incoming keys enter the window.

    Stored rows of other keys pass through a semi and an anti join against
    the incoming keys, which adaptive execution broadcasts when they are
    small, so a daily extract does not shuffle the whole stored table.  The
    keys and the fold each read ``kept``, so callers pass records that are
    persisted or written already.
    """
    keys = kept.select(*KEY).distinct()
    untouched = stored.join(keys, KEY, "left_anti").select(*PROCEDURE_TABLE_COLUMNS)
    return untouched.unionByName(apply_extracts(stored.join(keys, KEY, "left_semi"), kept))


def apply_extracts(stored: DataFrame, kept: DataFrame) -> DataFrame:
    """The procedures table after applying every extract of ``kept`` in fetched_at order.

    ``kept`` holds one mapped record per (run_id, key) with its fetched_at.
    Stored rows whose key never appears pass through unchanged.  Written
    rows keep the stored id and created_at; new keys get an id derived from
    the key and created_at of their first write; updated_at is the
    fetched_at of the last write.
    """
    return _last_versions(stored, kept, PAYLOAD).select(*PROCEDURE_TABLE_COLUMNS)


def last_writes(stored: DataFrame, kept: DataFrame) -> DataFrame:
    """Where to find the record that each key's row ends up with, for keys that an extract writes.

    Returns the place (run_id, page_no, pos) and the row's id, created_at and
    updated_at.  Deciding that takes a record's fingerprint, not its content, so
    the many records that never reach the table are not carried along.
    """
    places = ["run_id", "page_no", "pos"]
    base = stored.select(*KEY, "sync_hash", "id", "created_at", "updated_at", F.lit(None).cast("string").alias("run_id"),
                         *[F.lit(None).cast("int").alias(c) for c in places[1:]])
    return (_last_versions(base, kept, ["sync_hash", *places]).filter(F.col("run_id").isNotNull())
            .select(*KEY, *places, "id", "created_at", "updated_at"))


def _last_versions(stored: DataFrame, kept: DataFrame, payload: list[str]) -> DataFrame:
    by_key = Window.partitionBy(*KEY)
    order = F.struct("_seq", "_at", "_run")
    versions = (_versions(stored, kept, payload)
                .withColumn("_final", F.max(F.when(F.col("_written"), order)).over(by_key))
                .withColumn("_stored_id", F.max(F.when(F.col("_seq") == 0, F.col("id"))).over(by_key))
                .withColumn("_stored_created",
                            F.max(F.when(F.col("_seq") == 0, F.col("created_at"))).over(by_key))
                .withColumn("_first_write",
                            F.min(F.when(F.col("_written") & (F.col("_seq") == 1), F.col("_at")))
                            .over(by_key)))
    final = versions.filter(order.eqNullSafe(F.col("_final")))
    from_feed = F.col("_seq") == 1
    return final.select(
        F.coalesce("_stored_id", natural_id(*[F.col(k) for k in KEY])).alias("id"),
        *KEY, *payload,
        F.when(from_feed, F.coalesce("_stored_created", "_first_write"))
        .otherwise(F.col("created_at")).alias("created_at"),
        F.when(from_feed, F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"))


def label_versions(stored: DataFrame, kept: DataFrame) -> DataFrame:
    """Label each incoming record by what it changes in the table that the extract before it left.

    Returns run_id, the key and ``label``: inserted, updated or unchanged.
    """
    first = F.row_number().over(Window.partitionBy(*KEY).orderBy("_seq", "_at", "_run")) == 1
    label = F.when(first, "inserted").when(F.col("_written"), "updated").otherwise("unchanged")
    return (_versions(stored, kept).withColumn("label", label).filter("_seq = 1")
            .select(F.col("_run").alias("run_id"), *KEY, "label"))


# Mapped columns whose raw fields make up the fingerprint.
WATCHED_COLUMNS = [
    "bed", "end_time", "localization", "status", "start_time",
    *[f"technician{i}" for i in range(1, 9)],
]


def version_history(stored: DataFrame, kept: DataFrame) -> DataFrame:
    """Every version the extracts write, per key, with the extract that wrote it.

    One row per written incoming record: the key, ``version_no`` (1 for the
    first write from the feed), run_id and fetched_at of the extract,
    ``change`` ('new' when the key had no stored row and this is its first
    write, 'changed' otherwise), ``previous_hash`` (the fingerprint it
    replaced; NULL for new keys and stored rows without one), ``sync_hash``
    and the watched columns.  Records equal to the last written version are
    not versions.  The rows come from the same per-key window as the merge.
    """
    by_key = Window.partitionBy(*KEY)
    written = (_versions(stored, kept, ["sync_hash", *WATCHED_COLUMNS])
               .withColumn("_has_stored", F.max((F.col("_seq") == 0).cast("int")).over(by_key) == 1)
               .filter((F.col("_seq") == 1) & F.col("_written")))
    numbered = written.withColumn(
        "version_no", F.row_number().over(by_key.orderBy("_at", "_run")).cast("int"))
    change = F.when(~F.col("_has_stored") & (F.col("version_no") == 1), F.lit("new")) \
        .otherwise(F.lit("changed"))
    return numbered.select(
        *KEY, "version_no", F.col("_run").alias("run_id"), F.col("_at").alias("fetched_at"),
        change.alias("change"), F.col("_prev_hash").alias("previous_hash"), "sync_hash",
        *WATCHED_COLUMNS)
