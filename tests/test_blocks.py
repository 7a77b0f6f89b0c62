"""Block splitting across bucket boundaries and the sheet layout cases."""

import os

import pytest

from plantao.operators import timesheet as ts
from plantao.sources.tables import Tables


def _blocks(marked):
    return {(r.file, r.row_no): (r.block_row, r.header_from)
            for r in ts.report_blocks(marked).collect()}


@pytest.mark.parametrize("bucket", [1, 3, 7, 64])
def test_small_buckets_give_the_same_blocks(spark, data_dir, bucket):
    grid = Tables(spark, os.path.join(data_dir, "odd")).sheet_grid
    assert _blocks(ts.mark_blocks(grid, bucket)) == _blocks(ts.mark_blocks(grid))


def _grid(spark, rows):
    """A one-file grid from lists of cell texts; made up for the test."""
    data = []
    for i, cells in enumerate(rows, start=1):
        data.append(("t", "f.xlsx", i, [{"kind": "text" if c else "empty", "text": c or None,
                                          "seconds": None} for c in cells]))
    return spark.createDataFrame(data, "slug string, file string, row_no int, "
                                       "cells array<struct<kind:string,text:string,seconds:bigint>>")


def test_layout_cases(spark):
    rows = [["01/10/2026"],                     # day rows at the start: no header
            ["Título"], ["Nome", "Ana"], ["Departamento", "Téc. Enfermagem R1 Dia"],
            ["02/10/2026 - Qui"], ["31/02/2026"], ["03/10/2026"],
            [""],                               # a blank row ends the block
            ["04/10/2026"]]
    marked = ts.mark_blocks(_grid(spark, rows), bucket_rows=2)
    got = _blocks(marked)
    assert got[("f.xlsx", 1)] == (1, None)
    assert got[("f.xlsx", 5)] == (5, 2) and got[("f.xlsx", 7)] == (5, 2)
    assert got[("f.xlsx", 9)] == (9, 8)
    heads = {r.block_row: (r.nome, r.departamento) for r in ts.header_fields(marked).collect()}
    assert heads[5] == ("Ana", "Téc. Enfermagem R1 Dia")
    days = ts.day_rows(marked, ts.department_filter(ts.header_fields(marked)))
    assert sorted(r.row_no for r in days.collect()) == [5, 7]
