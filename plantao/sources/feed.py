"""Landed pages of the procedure feed.

An extract (``run_id``) is one poll of a tenant's source, landed as numbered
pages.  A page body is ``{"total": n, "data": [record, ...]}``.  The scan
walks each extract's pages in number order and stops the way a paged client
does: at a missing, unreadable or empty page, after a short page, or once the
records read reach the first page's ``total``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantao.functions.variant import field, is_integer, members_type

PAGE_SIZE = 500


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per (run_id, page_no), the body parsed into VARIANT ``v``.

    Rows without a run or page number belong to no walk and are left out.
    Repeated rows of a page are identical, so any one copy stands for it.
    Rows spread over tasks by (run_id, page_no), so a large extract is not
    gathered into one task, and the parse runs after that shuffle, on all
    tasks.  Every column is read below the shuffle so that the plans which
    derive page facts and the plans which read bodies share one exchange.
    The number of partitions is fixed: bodies shrink to a small part when they
    are shuffled, so partitions merged by that size would be few and uneven for
    the work that their records take.
    """
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = Window.partitionBy("run_id", "page_no").orderBy("fetched_at", "slug", "body")
    return (pages
            .filter(F.col("run_id").isNotNull() & F.col("page_no").isNotNull())
            .select("run_id", "slug", "page_no", "fetched_at", "body")
            .repartition(partitions, "run_id", "page_no")
            .withColumn("_copy", F.row_number().over(once))
            .filter(F.col("_copy") == 1)
            .select("run_id", "slug", "page_no", "fetched_at",
                    F.try_parse_json("body").alias("v")))


def page_facts(parsed: DataFrame) -> DataFrame:
    """The small per-page facts the cutoff needs: element count, validity, page total."""
    # Elements are counted, not read; a body that is no object has no data.
    n = F.coalesce(F.size(F.try_variant_get("v", "$.data", "array<struct<>>")), F.lit(0))
    return parsed.select(
        "run_id", "slug", "page_no", "fetched_at",
        n.alias("n"),
        (n > 0).alias("valid"),
        F.when(is_integer(field(F.col("v"), "total")),
               F.try_variant_get(F.col("v"), "$.total", "bigint")).alias("page_total"))


def _raw_facts(pages: DataFrame) -> DataFrame:
    """Page facts of every numbered landed row, taken where the row is read."""
    numbered = pages.filter(F.col("run_id").isNotNull() & F.col("page_no").isNotNull())
    return page_facts(numbered.select("run_id", "slug", "page_no", "fetched_at",
                                      F.try_parse_json("body").alias("v")))


def mark_pages(facts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add ``total`` (page 1's integer total, NULL otherwise), ``kept`` and ``ends`` to page facts.

    ``ends`` marks the page at which the walk stops by its rules, rather than for want of the next page.

    Repeated facts of a page (from repeated identical rows) count once.

    The walk is a set of window functions over one partitioning by run_id.
    Only the facts of a page (a few dozen bytes) go through that window, never
    its body, so even an extract with millions of pages sorts in memory-sized
    runs.
    """
    by_run = Window.partitionBy("run_id").orderBy("page_no")
    upto_here = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_here = by_run.rowsBetween(Window.unboundedPreceding, -1)
    whole_run = Window.partitionBy("run_id")

    p = (facts.filter("page_no >= 1")
         .withColumn("_copy", F.coalesce(F.lag("page_no").over(by_run) == F.col("page_no"),
                                         F.lit(False)))
         .filter(~F.col("_copy")).drop("_copy")
         .withColumn("total", F.max(F.when(F.col("page_no") == 1, F.col("page_total")))
                     .over(whole_run))
         .withColumn("_in_sequence", F.col("page_no") == F.row_number().over(by_run))
         .withColumn("_broken", F.max(~F.col("valid") | ~F.col("_in_sequence")).over(upto_here))
         .withColumn("_read", F.sum("n").over(upto_here))
         .withColumn("_stop", (F.col("n") < page_size)
                     | (F.col("_read") >= F.coalesce(F.col("total"), F.lit(0))))
         .withColumn("_stopped", F.coalesce(F.max("_stop").over(before_here), F.lit(False)))
         .withColumn("kept", ~F.col("_broken") & ~F.col("_stopped"))
         .withColumn("ends", F.col("_in_sequence") & ~F.col("_stopped") & (~F.col("valid") | F.col("_stop")))
         )
    return p.drop("page_total", "_in_sequence", "_broken", "_read", "_stop", "_stopped")


def finished_runs(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Extracts of which every page that a scan reads has landed: run_id.

    Pages that land later change nothing about them.
    """
    return mark_pages(_raw_facts(pages), page_size).filter("ends").select("run_id").distinct()


def page_cutoff(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per extract: pages and records kept, the announced total, completeness.

    Bodies are parsed where they are read and only their facts are shuffled.
    """
    marked = mark_pages(_raw_facts(pages), page_size)
    return (marked.groupBy("run_id")
            .agg(F.min("slug").alias("slug"),
                 F.min("fetched_at").alias("fetched_at"),
                 F.count_if("kept").cast("int").alias("pages_kept"),
                 F.coalesce(F.sum(F.when(F.col("kept"), F.col("n"))), F.lit(0))
                 .cast("bigint").alias("records_kept"),
                 F.max("total").alias("total"))
            .withColumn("complete", F.col("records_kept") >= F.col("total")))


def scan_records(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per element of each kept page, in arrival order.

    Columns: run_id, slug, page_no, fetched_at, pos (0-based index in data),
    rec (the element as VARIANT) and record (the element as JSON text).
    Nothing is trimmed or deduplicated.  The kept flags come from the page
    facts, walked per extract without bodies, and are joined back to the
    parsed bodies on (run_id, page_no), the key the bodies are already
    partitioned by, so bodies cross the network once.
    """
    return _elements(pages, page_size, "variant").withColumn("record", F.to_json("rec"))


def scan_members(pages: DataFrame, paths: tuple[str, ...], page_size: int = PAGE_SIZE) -> DataFrame:
    """``scan_records`` for those who need some members only: ``rec`` is a struct of them, and there is no text.

    They are taken from the page at once, so records are not copied out of it
    whole.  ``rec`` is NULL for an element that is no object.
    """
    return _elements(pages, page_size, members_type(paths))


def _elements(pages: DataFrame, page_size: int, as_type: str) -> DataFrame:
    parsed = parse_pages(pages)
    kept = mark_pages(page_facts(parsed), page_size).filter("kept").select("run_id", "page_no")
    return (parsed.join(kept, ["run_id", "page_no"], "left_semi")
            .select("run_id", "slug", "page_no", "fetched_at",
                    F.posexplode(F.try_variant_get("v", "$.data", f"array<{as_type}>")).alias("pos", "rec")))


def records_at(pages: DataFrame, places: DataFrame) -> DataFrame:
    """The records at chosen ``places`` (run_id, page_no, pos), as ``scan_records`` gives them.

    Further columns of ``places`` stay beside their record.  Other records of a
    page are not looked at, and whole pages meet their places, so no record is
    shuffled.
    """
    own = [c for c in places.columns if c not in ("run_id", "page_no")]
    wanted = places.groupBy("run_id", "page_no").agg(F.collect_list(F.struct(*own)).alias("_places"))
    found = parse_pages(pages).join(wanted, ["run_id", "page_no"])

    def element(pos: Column) -> Column:
        return F.try_variant_get("v", F.concat(F.lit("$.data["), pos, F.lit("]")), "variant")
    return (found.select("run_id", "slug", "page_no", "fetched_at", F.inline(F.transform("_places", lambda p: F.struct(
        *[p[c].alias(c) for c in own], element(p["pos"]).alias("rec")))))
            .withColumn("record", F.to_json("rec")))
