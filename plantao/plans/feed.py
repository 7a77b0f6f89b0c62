"""Derived views of one data folder's feed: records, rejects, mapped and kept rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantao.functions import feed_fields as ff
from plantao.operators import procedures as ops
from plantao.operators.merge import KEY, WATCHED_COLUMNS, last_writes
from plantao.operators.tenant import stamp_tenant
from plantao.schemas import PROCEDURE_TABLE_COLUMNS
from plantao.session import work_dir
from plantao.sources import feed
from plantao.sources.tables import Tables


class Feed:
    """The procedure feed of one folder and everything derived from it.

    Each property is a lazy DataFrame; nothing runs until an action.
    """

    def __init__(self, spark: SparkSession, root: str, pages: DataFrame | None = None,
                 stored: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self._pages = pages
        self._stored = stored

    @cached_property
    def pages(self) -> DataFrame:
        return self._pages if self._pages is not None else self.tables.feed_pages

    @cached_property
    def stored(self) -> DataFrame:
        return self._stored if self._stored is not None else self.tables.procedures

    @cached_property
    def companies(self) -> DataFrame:
        return self.tables.companies

    @cached_property
    def records(self) -> DataFrame:
        return feed.scan_records(self.pages)

    @cached_property
    def classified(self) -> DataFrame:
        return ops.classify_records(self.records, self.companies)

    @cached_property
    def objects(self) -> DataFrame:
        """Object records only, with their derived dates."""
        from plantao.functions.variant import is_object
        return ops.with_derived(self.records.filter(is_object(F.col("rec"))))

    @cached_property
    def mapped(self) -> DataFrame:
        return ops.map_procedures(self.classified)

    @cached_property
    def kept(self) -> DataFrame:
        return ops.latest_per_key(self.mapped)

    @cached_property
    def checked(self) -> DataFrame:
        """``classified`` for those who ask for the reason only: no other member is read."""
        return ops.classify_records(feed.scan_members(self.pages, ff.CHECKED_PATHS), self.companies, ff.CHECKED_PATHS)

    @cached_property
    def versions(self) -> DataFrame:
        """``kept`` with the fingerprint and the columns behind it only.

        That is what decides on a write.  Reading half of the members takes half the time.
        """
        paths = (*ff.CHECKED_PATHS, *ff.FINGERPRINT_FIELDS)
        records = ops.classify_records(feed.scan_members(self.pages, paths), self.companies, paths)
        return ops.latest_per_key(ops.map_procedures(records, columns=[*KEY, "sync_hash", *WATCHED_COLUMNS]))

    @cached_property
    def runs(self) -> DataFrame:
        """One row per extract: slug, company_id (resolved or NULL), fetched_at, landed_at."""
        return stamp_tenant(ops.run_times(self.pages), self.companies)

    @cached_property
    def latest_runs(self) -> DataFrame:
        return ops.latest_extracts(self.runs)

    def only(self, runs: DataFrame) -> Feed:
        """The same feed with the pages of some extracts only, chosen before any page is parsed."""
        pages = self.pages.join(runs.select("run_id").distinct(), "run_id", "left_semi")
        return Feed(self.spark, self.root, pages=pages, stored=self.stored)

    def labelled(self) -> DataFrame:
        return ops.change_detection(self.versions, self.stored)

    def upserted(self) -> DataFrame:
        """Stored table after each tenant's latest extract."""
        return self.only(self.latest_runs).backfilled()

    def backfilled(self) -> DataFrame:
        """Stored table after every extract, in fetched_at order.

        The fingerprints decide which records the table ends up with; only those are mapped.
        """
        work_dir(self.spark)
        writes = last_writes(self.stored, self.versions).checkpoint()
        written = self.mapped_at(writes.drop(*KEY))
        untouched = self.stored.join(writes.select(*KEY), KEY, "left_anti")
        return untouched.select(*PROCEDURE_TABLE_COLUMNS).unionByName(written.select(*PROCEDURE_TABLE_COLUMNS))

    def mapped_at(self, places: DataFrame) -> DataFrame:
        """Accepted records at some places (run_id, page_no, pos) as procedure rows, with the other columns of ``places``."""
        records = ops.classify_records(feed.records_at(self.pages, places), self.companies)
        return ops.map_procedures(records, tuple(c for c in places.columns if c not in ops.POSITION))
