"""Timesheet grids to daily attendance rows.

A sheet is a run of rows per employee: header rows with labelled cells, a
column title row, one row per day and a totals row.  A block is a maximal
run of non-day rows plus the run of day rows right after it; its header is
the last 10 of those non-day rows.  Rows are ordered by row_no within a
file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantao.functions import clock as ck
from plantao.functions.text import strip

HEADER_ROWS = 10

# Consecutive row numbers scanned together when splitting sheets into blocks.
BUCKET_ROWS = 4096

# Departments whose employees are synced.
TARGET_DEPARTMENTS = (
    "Téc. Enfermagem R1 Dia",
    "Téc. Enfermagem R1 Noite",
    "Téc. Enfermagem R2 Dia",
    "Téc. Enfermagem R2 Noite",
)

# Header labels: case-sensitive substrings of a text cell.
LABELS = {
    "nome": ("Nome",),
    "matricula": ("Identificador", "Matrícula"),
    "funcao": ("Fun",),
    "departamento": ("Departamento",),
}

# 0-based positions of the punch cells in a day row.
PUNCH_CELLS = {"ent1": 1, "sai1": 2, "sai2": 4, "sai3": 6, "ex50": 8, "ex100": 9, "exnot": 10}

BLOCK = ["file", "block_row"]


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def mark_blocks(grid: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Every distinct grid row with is_day, block_no, block_row, header_from and is_header.

    Block numbers are a running count of block starts per file.  To keep a
    very large file from landing in one task, rows are cut into buckets of
    ``bucket_rows`` consecutive row numbers: each bucket is scanned on its
    own, a one-row-per-bucket summary carries the previous bucket's last row
    kind and the count of earlier block starts, and only that summary is
    ordered per file.  Header and first-day lookups are then windows per
    block, which is bounded by one employee's rows.
    """
    first = _cell(0)
    is_day = F.coalesce((first.kind == "text")
                        & strip(first.text).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}"), F.lit(False))
    in_bucket = Window.partitionBy("file", "_bucket").orderBy("row_no")
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (grid.withColumn("_bucket", F.floor(F.col("row_no") / bucket_rows))
            .withColumn("_copy", F.coalesce(F.lag("row_no").over(in_bucket) == F.col("row_no"),
                                            F.lit(False)))
            .filter(~F.col("_copy")).drop("_copy")
            .withColumn("is_day", is_day))
    rows = (rows.withColumn("_prev_local", F.lag("is_day").over(in_bucket))
            .withColumn("_inner_new", (F.col("_prev_local").isNotNull() & ~F.col("is_day")
                                       & F.col("_prev_local")).cast("int")))
    summary = (rows.groupBy("file", "_bucket")
               .agg(F.min_by("is_day", "row_no").alias("_first_day"),
                    F.max_by("is_day", "row_no").alias("_last_day"),
                    F.sum("_inner_new").alias("_inner")))
    by_bucket = Window.partitionBy("file").orderBy("_bucket")
    summary = (summary.withColumn("_prev_last", F.lag("_last_day").over(by_bucket))
               .withColumn("_starts", F.col("_inner") + (
                   F.col("_prev_last").isNull()
                   | (~F.col("_first_day") & F.col("_prev_last"))).cast("int"))
               .withColumn("_offset", F.coalesce(F.sum("_starts").over(
                   by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("file", "_bucket", "_prev_last", "_offset"))
    g = rows.join(summary, ["file", "_bucket"])
    prev_day = F.coalesce(F.col("_prev_local"), F.col("_prev_last"))
    g = (g.withColumn("_new", (prev_day.isNull() | (~F.col("is_day") & prev_day)).cast("int"))
         .withColumn("block_no", F.col("_offset") + F.sum("_new").over(upto)))
    block = Window.partitionBy("file", "block_no")
    from_end = Window.partitionBy("file", "block_no", "is_day").orderBy(F.col("row_no").desc())
    g = (g.withColumn("_from_end", F.row_number().over(from_end))
         .withColumn("is_header", ~F.col("is_day") & (F.col("_from_end") <= HEADER_ROWS))
         .withColumn("block_row", F.min(F.when(F.col("is_day"), F.col("row_no"))).over(block))
         .withColumn("header_from", F.min(F.when(F.col("is_header"), F.col("row_no"))).over(block)))
    return g.drop("_bucket", "_prev_local", "_inner_new", "_prev_last", "_offset", "_new",
                  "_from_end")


def report_blocks(marked: DataFrame) -> DataFrame:
    return (marked.filter("is_day")
            .select("file", "row_no", "block_row", "header_from"))


def _label_value(labels: tuple[str, ...]) -> tuple[Column, Column]:
    """(has_label, value) of a row's first text cell containing one of ``labels``.

    With a ':' the value is the stripped text after the first ':', even when
    empty; otherwise the next cell's stripped text, or NULL when that cell is
    absent, empty, an empty text or the number 0.
    """
    def matches(c):
        hit = None
        for lab in labels:
            h = F.coalesce(c.text.contains(lab), F.lit(False))
            hit = h if hit is None else (hit | h)
        return (c.kind == "text") & hit
    idx = F.array_position(F.transform(F.col("cells"), matches), True)
    cell = F.get(F.col("cells"), (idx - 1).cast("int"))
    nxt = F.get(F.col("cells"), idx.cast("int"))
    nxt_empty = (nxt.isNull() | (nxt.kind == "empty")
                 | ((nxt.kind == "text") & F.coalesce(nxt.text == "", F.lit(True)))
                 | ((nxt.kind == "number")
                    & F.coalesce(nxt.text.try_cast("double") == 0, F.lit(False))))
    after_colon = strip(F.regexp_extract(cell.text, r"(?s)^[^:]*:(.*)$", 1))
    value = (F.when(cell.text.contains(":"), after_colon)
             .when(~nxt_empty, strip(nxt.text)))
    has = idx > 0
    return has, F.when(has, value)


def header_fields(marked: DataFrame) -> DataFrame:
    """One row per block with header rows: file, block_row, nome, matricula, funcao, departamento.

    nome is the first non-null value top to bottom; the other fields come
    from the last row holding their label, even when its value is NULL.
    """
    rows = marked.filter("is_header AND block_row IS NOT NULL")
    cols = {}
    for name, labels in LABELS.items():
        has, value = _label_value(labels)
        cols[f"_has_{name}"] = has
        cols[f"_val_{name}"] = value
    rows = rows.withColumns(cols)
    aggs = [F.expr("min_by(_val_nome, row_no) FILTER (WHERE _val_nome IS NOT NULL)").alias("nome")]
    for name in ("matricula", "funcao", "departamento"):
        aggs.append(F.expr(f"max_by(_val_{name}, row_no) FILTER (WHERE _has_{name})").alias(name))
    return (rows.groupBy("slug", *BLOCK).agg(*aggs)
            .select("slug", *BLOCK, "nome", "matricula", "funcao", "departamento"))


def department_filter(headers: DataFrame,
                      departments: tuple[str, ...] = TARGET_DEPARTMENTS) -> DataFrame:
    return headers.filter((F.col("nome") != "") & F.col("departamento").isin(*departments))


def day_rows(marked: DataFrame, kept_blocks: DataFrame) -> DataFrame:
    """Dated punch records of kept blocks; impossible dates are skipped."""
    day_text = F.substring(strip(_cell(0).text), 1, 10)
    days = (marked.filter("is_day")
            .join(kept_blocks.select(*BLOCK), BLOCK, "left_semi")
            .withColumn("date", F.try_to_date(day_text, "dd/MM/yyyy"))
            .filter(F.col("date").isNotNull()))
    cols = {"ent1_text": F.when(_cell(1).kind == "text", _cell(1).text),
            "_ent1_kind": _cell(1).kind}
    for name, i in PUNCH_CELLS.items():
        cols[f"{name}_s"] = F.when(_cell(i).kind == "duration", _cell(i).seconds)
    return days.withColumns(cols)


def derive(days: DataFrame) -> DataFrame:
    """Status, entry and exit clocks, worked and overtime minutes, and shift."""
    st = ck.status(F.col("_ent1_kind"), F.col("ent1_text"))
    entrada = F.when(F.col("status") == "presente", ck.clock(F.col("ent1_s")))
    saida = F.coalesce(ck.clock(F.col("sai3_s")), ck.clock(F.col("sai2_s")), ck.clock(F.col("sai1_s")))
    worked = F.when(
        (F.col("status") == "presente") & F.col("entrada").isNotNull() & F.col("saida").isNotNull(),
        F.greatest(F.lit(0), ck.clock_minutes(F.col("saida")) - ck.clock_minutes(F.col("entrada"))
                   - ck.LUNCH_BREAK_MIN)).cast("int")
    extra = (ck.overtime_part(F.col("ex50_s")) + ck.overtime_part(F.col("ex100_s"))
             + ck.overtime_part(F.col("exnot_s")))
    night = ((F.col("entrada").isNotNull()
              & (F.substring("entrada", 1, 2).cast("int") >= ck.NIGHT_FROM_HOUR))
             | F.coalesce(F.col("departamento").contains("Noite"), F.lit(False)))
    return (days.withColumn("status", st)
            .withColumn("entrada", entrada)
            .withColumn("saida", saida)
            .withColumn("horas_trabalhadas_min", worked)
            .withColumn("extra_min", F.nullif(extra, F.lit(0)).cast("int"))
            .withColumn("shift", F.when(night, F.lit("noite")).otherwise(F.lit("dia"))))
