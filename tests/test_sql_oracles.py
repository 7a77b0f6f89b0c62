"""Queries that SQL can state, compared with DuckDB running that SQL."""

import datetime as dt
import math
import os

import duckdb
import pytest

import plantao.plans.procedures as P
import plantao.plans.reports as R
from plantao.plans import upkeep

SQL_DIR = os.path.join(os.path.dirname(P.__file__), "sql")
TABLES = ["companies", "feed_pages", "sheet_grid", "technicians", "import_logs", "procedures",
          "daily_presence", "stored_files"]
QUERIES = {
    "tenant_lookup": P.tenant_lookup,
    "late_landings": P.late_landings,
    "page_cutoff": P.page_cutoff,
    "extract_audit": P.extract_audit,
    "stored_table_compaction": upkeep.stored_table_compaction,
    "sync_health": R.sync_health,
    "technician_name_variants": R.technician_name_variants,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def test_extract_audit_on_broken_extracts(spark, tmp_path):
    import json
    import pyarrow as pa
    import pyarrow.parquet as pq

    def page(n, total=None):
        return json.dumps({"total": total, "data": [{"id": i} for i in range(n)]})
    # Made-up landed pages: a gap, a repeated page, unreadable and misshapen
    # bodies, an empty page and an extract without page 1.
    rows = [
        ("a", 1, page(500, 1200)), ("a", 2, page(500)), ("a", 4, page(10)),
        ("b", 1, page(500, 900)), ("b", 1, page(500, 900)), ("b", 2, "{not json"),
        ("c", 1, '{"data": {"x": 1}}'), ("c", 2, "[1, 2]"), ("c", 3, page(0)),
        ("d", 3, page(5, 5)),
        ("e", 1, page(3, 3)),
    ]
    t = dt.datetime(2026, 10, 2, 12, 0)
    table = pa.table({
        "run_id": [r for r, _, _ in rows], "slug": ["t"] * len(rows),
        "page_no": pa.array([p for _, p, _ in rows], pa.int32()),
        "fetched_at": [t] * len(rows), "landed_at": [t] * len(rows),
        "body": [b for _, _, b in rows]})
    pq.write_table(table, str(tmp_path / "feed_pages.parquet"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW feed_pages AS SELECT * FROM read_parquet('{tmp_path}/feed_pages.parquet')")
    with open(os.path.join(SQL_DIR, "extract_audit.sql")) as fh:
        rel = con.execute(fh.read())
    cols = [d[0] for d in rel.description]
    want = sorted(rel.fetchall())
    got = sorted(tuple(r) for r in P.extract_audit(spark, str(tmp_path)).select(*cols).collect())
    assert got == want
    by_run = {r[0]: r for r in got}
    assert by_run["a"][5] == 1 and by_run["b"][3] == 1 and by_run["c"][6] == 2
    assert by_run["d"][5] == 2 and by_run["d"][7] == 0
