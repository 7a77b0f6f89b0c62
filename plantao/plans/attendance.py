"""Attendance queries: one function of (spark, data folder) per query."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantao.functions import clock as ck
from plantao.operators import presence as pr
from plantao.operators import timesheet as ts
from plantao.operators.tenant import stamp_tenant
from plantao.sources.tables import Tables


class Timesheets:
    """The timesheet grids of one folder and everything derived from them."""

    def __init__(self, spark: SparkSession, root: str, grid: DataFrame | None = None,
                 technicians: DataFrame | None = None, presence: DataFrame | None = None):
        self.tables = Tables(spark, root)
        self._grid = grid
        self._technicians = technicians
        self._presence = presence

    @cached_property
    def grid(self) -> DataFrame:
        return self._grid if self._grid is not None else self.tables.sheet_grid

    @cached_property
    def technicians(self) -> DataFrame:
        return self._technicians if self._technicians is not None else self.tables.technicians

    @cached_property
    def presence(self) -> DataFrame:
        return self._presence if self._presence is not None else self.tables.daily_presence

    @cached_property
    def marked(self) -> DataFrame:
        return ts.mark_blocks(self.grid)

    @cached_property
    def headers(self) -> DataFrame:
        return ts.header_fields(self.marked)

    @cached_property
    def kept_blocks(self) -> DataFrame:
        return ts.department_filter(self.headers)

    @cached_property
    def days(self) -> DataFrame:
        """Day rows of kept blocks with block fields and derived values."""
        d = ts.day_rows(self.marked, self.kept_blocks).join(self.kept_blocks.drop("slug"), ts.BLOCK)
        return ts.derive(d)

    @cached_property
    def parsed(self) -> DataFrame:
        """Parsed days with the file's resolved tenant (NULL when unresolved)."""
        return stamp_tenant(self.days, self.tables.companies)

    @cached_property
    def resolved(self) -> DataFrame:
        return pr.technician_resolve(self.parsed, self.technicians)

    @cached_property
    def facts(self) -> DataFrame:
        return pr.presence_facts(self.resolved)

    def dimension(self) -> DataFrame:
        return pr.technician_upsert(self.technicians, self.parsed)

    def labelled(self) -> DataFrame:
        return pr.presence_classify(pr.presence_facts(self.resolved, "nome", "known"), self.presence)

    def merged(self) -> DataFrame:
        return pr.presence_upsert(self.presence, self.facts)

    def named_presence(self) -> DataFrame:
        """Merged presence with each technician's name from the merged dimension."""
        dim = self.dimension().select(F.col("id").alias("technician_id"), "name")
        return self.merged().join(dim, "technician_id", "left")


def report_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Per day row: its block's first day row and first header row."""
    return ts.report_blocks(Timesheets(spark, root).marked)


def header_fields(spark: SparkSession, root: str) -> DataFrame:
    """Name, employee number, job title and department of each block."""
    return Timesheets(spark, root).headers.drop("slug")


def department_filter(spark: SparkSession, root: str) -> DataFrame:
    """Blocks with a name and one of the target nursing departments."""
    return Timesheets(spark, root).kept_blocks.drop("slug")


def day_rows(spark: SparkSession, root: str) -> DataFrame:
    """Dated punch records of kept blocks."""
    d = ts.day_rows(Timesheets(spark, root).marked, Timesheets(spark, root).kept_blocks)
    return d.select("file", "row_no", "date", "ent1_text",
                    *[f"{n}_s" for n in ts.PUNCH_CELLS])


def duration_to_clock(spark: SparkSession, root: str) -> DataFrame:
    """Clock of each duration punch at cells 1, 2, 4 and 6."""
    t = Timesheets(spark, root)
    d = ts.day_rows(t.marked, t.kept_blocks)
    cells = F.array(*[F.struct(F.lit(i).alias("cell"), F.col(f"{n}_s").alias("s"))
                      for n, i in (("ent1", 1), ("sai1", 2), ("sai2", 4), ("sai3", 6))])
    return (d.select("file", "row_no", F.explode(cells).alias("c"))
            .filter(F.col("c.s").isNotNull())
            .select("file", "row_no", F.col("c.cell").alias("cell"), ck.clock(F.col("c.s")).alias("clock")))


def _derived(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return Timesheets(spark, root).days.select("file", "row_no", *cols)


def attendance_status(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root, "status")


def punch_bounds(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root, "entrada", "saida")


def worked_minutes(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root, "horas_trabalhadas_min")


def overtime_minutes(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root, "extra_min")


def presence_shift(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root, "shift")


def technician_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Each resolved parsed day with its technician id."""
    return Timesheets(spark, root).resolved.select(
        "file", "row_no", "company_id", "nome", "known", "technician_id")


def presence_mapping(spark: SparkSession, root: str) -> DataFrame:
    """The daily presence fact of each resolved parsed day."""
    return Timesheets(spark, root).facts


def presence_classify(spark: SparkSession, root: str) -> DataFrame:
    return Timesheets(spark, root).labelled()


def presence_upsert(spark: SparkSession, root: str) -> DataFrame:
    return Timesheets(spark, root).merged()


def presence_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Timesheets(spark, root)
    return pr.presence_stats(t.grid, t.parsed, t.labelled())
