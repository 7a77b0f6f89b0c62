"""Page cutoff vectors, next-run times and identity clusters on small built inputs."""

import datetime as dt

from plantao.operators.components import connected_components
from plantao.sources.feed import page_cutoff
from tests.helpers import pages_frame


def _page(n, total=None, with_total=True):
    body = {"data": [{"id": i} for i in range(n)]}
    if with_total:
        body["total"] = total
    return body


def test_page_cutoff_vectors(spark):
    rows = [
        ("a", 1, _page(2, 5)), ("a", 2, _page(2)), ("a", 3, _page(1)),
        ("b", 1, _page(2, 3)), ("b", 2, _page(2)), ("b", 3, _page(2)),
        ("c", 1, _page(2, 5)), ("c", 2, _page(1)), ("c", 3, _page(2)),
        ("d", 1, _page(2, 6)), ("d", 2, "[1, 2]"), ("d", 3, _page(2)),
        ("e", 1, _page(2, with_total=False)), ("e", 2, _page(2)),
        ("f", 2, _page(2, 4)),
        ("g", 1, _page(2, 9)), ("g", 1, _page(2, 9)), ("g", 3, _page(2)),
    ]
    got = {r.run_id: (r.pages_kept, r.records_kept, r.total, r.complete)
           for r in page_cutoff(pages_frame(spark, rows), page_size=2).collect()}
    assert got == {
        "a": (3, 5, 5, True),
        "b": (2, 4, 3, True),
        "c": (2, 3, 5, False),
        "d": (1, 2, 6, False),
        "e": (1, 2, None, None),
        "f": (0, 0, None, None),
        "g": (1, 2, 9, False),
    }


def _union_find(edges, names):
    parent = {("n", n): ("n", n) for n in names}
    for n, m in edges:
        parent.setdefault(("m", m), ("m", m))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for n, m in edges:
        parent[find(("n", n))] = find(("m", m))
    groups = {}
    for n in names:
        groups.setdefault(find(("n", n)), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_long_chain(spark):
    # Made-up names and numbers: a chain n00-m0-n01-m1-...-n29 plus two singletons.
    names = [f"n{i:02d}" for i in range(30)] + ["x", "y"]
    edges = [(f"n{i:02d}", f"m{i}") for i in range(29)] + [(f"n{i + 1:02d}", f"m{i}") for i in range(29)]
    edges.append(("y", "q"))
    names_df = spark.createDataFrame([("c", n) for n in names], "company_id string, nome string")
    edges_df = spark.createDataFrame([("c", n, m) for n, m in edges],
                                     "company_id string, nome string, matricula string")
    got = {r.nome: r.cluster for r in connected_components(names_df, edges_df).collect()}
    assert got == _union_find(edges, names)


def test_connected_components_reversed_long_chain(spark):
    # Made-up names and numbers: a 120-name chain whose smallest name sits at
    # the far end, plus a star around one shared number.
    chain = [f"z{119 - i:03d}" for i in range(120)]
    edges = [(chain[i], f"k{i}") for i in range(119)] + [(chain[i + 1], f"k{i}") for i in range(119)]
    edges += [(f"s{i}", "hub") for i in range(5)]
    names = chain + [f"s{i}" for i in range(5)]
    names_df = spark.createDataFrame([("c", n) for n in names], "company_id string, nome string")
    edges_df = spark.createDataFrame([("c", n, m) for n, m in edges],
                                     "company_id string, nome string, matricula string")
    got = {r.nome: r.cluster for r in connected_components(names_df, edges_df).collect()}
    assert got == _union_find(edges, names)


def test_attendance_rate(spark):
    from plantao.plans.reports import attendance_rate
    d = dt.date
    rows = [
        # Made-up presence rows: a day and a night row on one date, a null
        # status, a month of days off only, and two tenants sharing an id.
        ("c1", "t1", "Ana", d(2026, 10, 1), "presente"),
        ("c1", "t1", "Ana", d(2026, 10, 1), "falta"),
        ("c1", "t1", "Ana", d(2026, 10, 2), "falta"),
        ("c1", "t1", "Ana", d(2026, 10, 3), "folga"),
        ("c1", "t1", "Ana", d(2026, 10, 4), None),
        ("c1", "t1", "Ana", d(2026, 10, 5), "ausente"),
        ("c1", "t1", "Ana", d(2026, 11, 1), "ferias"),
        ("c2", "t1", "Ana B", d(2026, 10, 1), "presente"),
        ("c1", "t2", None, d(2026, 10, 9), "presente"),
        ("c1", "t2", None, d(2026, 10, 9), "presente"),
    ]
    df = spark.createDataFrame(
        rows, "company_id string, technician_id string, name string, date date, status string")
    got = {(r.company_id, r.technician_id, r.month): (r.name, r.rostered_days, r.present_days,
                                                      r.attendance_rate)
           for r in attendance_rate(df).collect()}
    assert got == {
        ("c1", "t1", d(2026, 10, 1)): ("Ana", 3, 1, 0.3333),
        ("c1", "t1", d(2026, 11, 1)): ("Ana", 0, 0, None),
        ("c2", "t1", d(2026, 10, 1)): ("Ana B", 1, 1, 1.0),
        ("c1", "t2", d(2026, 10, 1)): (None, 1, 1, 1.0),
    }


def test_latest_extracts_ties_and_missing_times(spark):
    from plantao.operators.procedures import latest_extracts
    t = dt.datetime(2026, 10, 2, 12, 0)
    rows = [("c1", "r1", t), ("c1", "r3", t), ("c1", "r2", t - dt.timedelta(days=1)),
            ("c1", "r9", None), ("c2", "r5", None), ("c2", "r4", None), (None, "r0", t)]
    df = spark.createDataFrame(rows, "company_id string, run_id string, fetched_at timestamp")
    got = {r.company_id: r.run_id for r in latest_extracts(df).collect()}
    assert got == {"c1": "r3", "c2": "r5"}


def test_unnumbered_pages_are_outside_every_walk(spark):
    from plantao.sources.feed import scan_records
    rows = [("a", 1, _page(2, 3)), ("a", None, _page(2)), ("a", 2, _page(1)),
            (None, 1, _page(2, 2))]
    pages = pages_frame(spark, rows)
    cut = {r.run_id: (r.pages_kept, r.records_kept) for r in page_cutoff(pages, page_size=2).collect()}
    assert cut == {"a": (2, 3)}
    scanned = scan_records(pages, page_size=2).groupBy("run_id").count().collect()
    assert {r.run_id: r["count"] for r in scanned} == {"a": 3}


def test_touched_keys_merge_equals_full_merge(spark):
    from plantao.operators.merge import apply_extracts, apply_to_touched
    from plantao.schemas import MAPPED_COLUMNS, PROCEDURES
    t = dt.datetime(2026, 10, 2, 12, 0)

    def stored_row(cid, ext, h, rid):
        row = {c: None for c in PROCEDURES.fieldNames()}
        row.update(id=rid, company_id=cid, external_id=ext, sync_hash=h, created_at=t, updated_at=t)
        return row

    def kept_row(run, at, cid, ext, h):
        row = {c: None for c in MAPPED_COLUMNS}
        row.update(company_id=cid, external_id=ext, sync_hash=h, run_id=run, fetched_at=at)
        return row
    # Made-up rows: a repeated stored key, a stored row without a key, a
    # stored key no extract carries, and keys new, changed and unchanged.
    stored = spark.createDataFrame(
        [stored_row("c", "1", "h1", "a"), stored_row("c", "1", "h1", "b"),
         stored_row(None, None, "hx", "x"), stored_row("c", "2", "h2", "c"),
         stored_row("c", "3", None, "d")], PROCEDURES)
    kept_schema = "run_id string, fetched_at timestamp, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in PROCEDURES.fields if f.name in MAPPED_COLUMNS)
    kept = spark.createDataFrame(
        [kept_row("r1", t, "c", "1", "h9"), kept_row("r1", t, "c", "3", "h3"),
         kept_row("r2", t + dt.timedelta(days=1), "c", "1", "h9"),
         kept_row("r2", t + dt.timedelta(days=1), "c", "4", "h4")], kept_schema)
    full = apply_extracts(stored, kept)
    split = apply_to_touched(stored, kept)
    assert sorted(map(tuple, full.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)
    assert split.count() == 5
