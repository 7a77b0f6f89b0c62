"""What a procedure sync decides, on a small made-up folder with results worked out by hand."""

import datetime as dt
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from plantao.plans import procedures
from plantao.schemas import COMPANIES, DAILY_PRESENCE, FEED_PAGES, PROCEDURES, SHEET_GRID, TECHNICIANS

UTC = dt.timezone.utc
OLDER, NEWER = dt.datetime(2026, 10, 4, 12, tzinfo=UTC), dt.datetime(2026, 10, 5, 12, tzinfo=UTC)
FULL = {
    "id": 7, "sheet": 12, "bed": None, "hospital": "Hospital Inventado", "doctor": "Dra. Inventada", "patient": "Paciente A",
    "proc": "HD", "localization": "UTI", "access": "FAV", "situation": "realizado", "suspended_reason": None,
    "technician1": "Ana", "technician8": "Zé", "date": "05/10/2026", "prescription_date": "05/10/2026 06:30",
    "start": "07:00", "end": "11:00", "classification": {"name": "Crônico"}, "new_patient": "N", "validated": 0}


def watched(**fields):
    """The fingerprint's text, written out."""
    keys = ["bed", "end", "localization", "situation", "start", *[f"technician{i}" for i in range(1, 9)]]
    return hashlib.md5(("{" + ", ".join(f'"{k}": "{fields.get(k, "")}"' for k in keys) + "}").encode()).hexdigest()


FULL_HASH = watched(bed="None", end="11:00", localization="UTI", situation="realizado", start="07:00",
                    technician1="Ana", technician8="Z\\u00e9")
NEWEST = [
    FULL,
    {"id": "1", "situation": "agendado", "doctor": "new", "date": "06/10/2026"},    # only the doctor differs: unchanged
    {"id": "2", "situation": "agendado", "date": "07/10/2026"},                     # replaced by its second copy
    {"id": "3", "situation": "agendado", "date": "30/09/2026"},                     # stored without a fingerprint
    "no object", {"situation": "agendado"}, {"id": "  "}, {"id": "4", "date": "31/11/2026"},
    {"id": "5", "prescription_date": "05/10/2026 10:30:15"},
    {"id": "2", "situation": "suspenso", "date": "08/10/2026"},
]
OLDEST = [{"id": "1", "situation": "realizado"}]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("values") / "data")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    def page(run, slug, number, at, records, total):
        return run, slug, number, at, at, json.dumps({"total": total, "data": records})

    def stored(company, key, fingerprint, status="agendado", day=1):
        row = dict.fromkeys(PROCEDURES.names)
        return row | {"id": f"id-{company}-{key}", "company_id": company, "external_id": key, "sync_hash": fingerprint,
                      "status": status, "doctor": "old", "procedure_date": dt.date(2026, 9, day),
                      "created_at": OLDER - dt.timedelta(days=60), "updated_at": OLDER - dt.timedelta(days=30)}
    write("companies", [("c1", "a", "A", OLDER), ("c2", "b", "B", OLDER), ("c3", "twice", "C", OLDER),
                        ("c4", "twice", "D", OLDER)], COMPANIES)
    write("feed_pages", [page("new", "a", 1, NEWER, NEWEST, 10), page("old", "a", 1, OLDER, OLDEST, 1),
                         page("lost", "twice", 1, NEWER, [{"id": "1"}], 1), page("lost", "twice", 2, NEWER, [], 1)], FEED_PAGES)
    write("procedures", [stored("c1", "1", watched(situation="agendado")), stored("c1", "2", watched(situation="agendado"), day=2),
                         stored("c1", "3", None, day=2), stored("c1", "absent", "x", day=3), stored("c2", "7", "x")], PROCEDURES)
    write("sheet_grid", [("nobody", "f", 1, [])], SHEET_GRID)
    write("technicians", [], TECHNICIANS)
    write("daily_presence", [], DAILY_PRESENCE)
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_scan_and_tenants(spark, root):
    scanned = procedures.feed_scan(spark, root).collect()
    assert sorted((r.run_id, r.page_no, r.pos) for r in scanned) == sorted(
        [("new", 1, i) for i in range(10)] + [("old", 1, 0), ("lost", 1, 0)])
    assert json.loads(next(r.record for r in scanned if (r.run_id, r.pos) == ("new", 0))) == FULL
    assert rows(procedures.tenant_lookup(spark, root)) == [("a", 1, "c1"), ("nobody", 0, None), ("twice", 2, None)]


def test_rejects_and_copies(spark, root):
    assert rows(procedures.reject_rows(spark, root), "run_id", "pos", "reason") == [
        ("lost", 0, "tenant"), ("new", 4, "not_object"), ("new", 5, "missing_id"), ("new", 6, "missing_id"),
        ("new", 7, "bad_date"), ("new", 8, "bad_prescription_date")]
    assert rows(procedures.latest_per_key(spark, root)) == [
        ("new", "c1", "1", 1, 1, 1), ("new", "c1", "2", 1, 9, 2), ("new", "c1", "3", 1, 3, 1), ("new", "c1", "7", 1, 0, 1),
        ("old", "c1", "1", 1, 0, 1)]


def test_window(spark, root):
    """On 5 October the source is asked for 1 to 7 October."""
    got = {r.pos: r.in_window for r in procedures.sync_window(spark, root).filter("run_id = 'new'").collect()}
    assert got == {0: True, 1: True, 2: True, 3: False, 9: False}


def test_labels_and_counters(spark, root):
    assert rows(procedures.existing_state(spark, root), "external_id", "id", "status") == [
        (key, f"id-c1-{key}", "agendado") for key in "123"]
    assert rows(procedures.change_detection(spark, root), "run_id", "external_id", "label") == [
        ("new", "1", "unchanged"), ("new", "2", "updated"), ("new", "3", "updated"), ("new", "7", "inserted"),
        ("old", "1", "updated")]
    # fetched, inserted, updated, unchanged, errors, duplicates
    assert rows(procedures.procedure_stats(spark, root)) == [
        ("lost", "twice", 1, 0, 0, 0, 1, 0), ("new", "a", 10, 1, 2, 1, 5, 1), ("old", "a", 1, 0, 1, 0, 0, 0)]


def test_mapping_of_all_columns(spark, root):
    row = procedures.procedure_mapping(spark, root).filter("external_id = '7'").first().asDict()
    assert json.loads(row.pop("raw_data")) == FULL
    assert row == {
        "run_id": "new", "page_no": 1, "pos": 0, "company_id": "c1", "external_id": "7", "external_sheet": "12",
        "hospital_name": "Hospital Inventado", "doctor": "Dra. Inventada", "technician1": "Ana", "technician2": "",
        "technician3": "", "technician4": "", "technician5": "", "technician6": "", "technician7": "", "technician8": "Zé",
        "patient_name": "Paciente A", "patient_new": True, "procedure_date": dt.date(2026, 10, 5),
        "prescription_date": dt.datetime(2026, 10, 5, 6, 30), "classification": "Crônico", "procedure_type": "HD",
        "localization": "UTI", "bed": "None", "access_type": "FAV", "work_shift": "dia", "start_time": "07:00",
        "end_time": "11:00", "estimated_start": "", "status": "realizado", "suspended_reason": None, "interrupted": "",
        "agreement": "", "validated": False, "sync_hash": FULL_HASH}


SYNCED = [("1", "agendado", "old"), ("2", "suspenso", ""), ("3", "agendado", ""), ("7", "realizado", "Dra. Inventada"),
          ("7", "agendado", "old"), ("absent", "agendado", "old")]


@pytest.mark.parametrize("job", [procedures.procedure_upsert])
def test_upsert_writes_new_and_changed_rows(spark, root, job):
    table = job(spark, root)
    assert rows(table, "external_id", "status", "doctor") == sorted(SYNCED)
    changed = {r.external_id: r for r in table.filter("company_id = 'c1'").collect()}
    created, updated = ({k: getattr(r, c).astimezone(UTC) for k, r in changed.items()} for c in ("created_at", "updated_at"))
    assert changed["2"].id == "id-c1-2" and created["2"] == OLDER - dt.timedelta(days=60) and updated["2"] == NEWER
    assert created["7"] == updated["7"] == NEWER and updated["1"] == OLDER - dt.timedelta(days=30)


def test_pages_newest_first(spark, root):
    assert rows(procedures.ordered_page(spark, root, "a", 1, 3)) == [
        (1, "absent", dt.date(2026, 9, 3), "agendado"), (2, "2", dt.date(2026, 9, 2), "agendado"),
        (3, "3", dt.date(2026, 9, 2), "agendado")]
    assert rows(procedures.ordered_page(spark, root, "a", 2, 3)) == [(4, "1", dt.date(2026, 9, 1), "agendado")]
    assert rows(procedures.ordered_page(spark, root, "a", 3, 3)) == rows(procedures.ordered_page(spark, root, "twice", 1, 3)) == []


def test_ranks_run_across_tasks(spark):
    with_parts = spark.range(0, 5000, 1, 8).withColumn("v", F.xxhash64("id"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = procedures.rows_between(with_parts, ["v"], 1200, 3900).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    ordered = [r.id for r in with_parts.orderBy("v").collect()]
    assert sorted((r["rank"], r.id) for r in got) == list(enumerate(ordered, 1))[1199:3900]
