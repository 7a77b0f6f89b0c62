"""What a day in a timesheet is worth and where it goes, on made-up sheets with results worked out by hand."""

import datetime as dt

import pytest

from plantao.plans import attendance
from plantao.schemas import COMPANIES, DAILY_PRESENCE, FEED_PAGES, PROCEDURES, SHEET_GRID, TECHNICIANS

DAY_SHIFT, NIGHT_SHIFT = "Téc. Enfermagem R1 Dia", "Téc. Enfermagem R1 Noite"
# First entry or keyword, three exits, three overtime cells; then status, entry, exit, minutes, overtime and shift.
DAYS = [
    (["07:00", "12:00", "19:00"], ("presente", "07:00", "19:00", 660, None, "dia")),
    (["19:00", "07:00"], ("presente", "19:00", "07:00", 0, None, "noite")),
    (["19:00", "31:00"], ("presente", "19:00", "07:00", 0, None, "noite")),
    (["00:00", "06:00"], ("presente", "00:00", "06:00", 300, None, "dia")),
    (["08:00", "08:30"], ("presente", "08:00", "08:30", 0, None, "dia")),
    (["18:00"], ("presente", "18:00", None, None, None, "noite")),
    (["08:00", "12:00", "17:00", "-00:05", "00:30:59", "01:00:59", "-00:15"], ("presente", "08:00", "17:00", 480, 90, "dia")),
    (["-00:10", "12:00"], ("presente", None, "12:00", None, None, "dia")),
    ([" folga ", "12:00", None, None, "01:00"], ("folga", None, "12:00", None, 60, "dia")),
    (["FALTA"], ("falta", None, None, None, None, "dia")),
    (["Férias"], ("ferias", None, None, None, None, "dia")),
    (["INSS"], ("afastado", None, None, None, None, "dia")),
    (["'07:00"], ("ausente", None, None, None, None, "dia")),
]


def cell(value):
    """A duration cell for clock text, a text cell for other text or where a quote says so."""
    if value is None:
        return "empty", None, None
    digits = value.lstrip("-").split(":")
    if all(d.isdigit() for d in digits):
        seconds = sum(int(d) * unit for d, unit in zip(digits, (3600, 60, 1)))
        return "duration", value, -seconds if value.startswith("-") else seconds
    return "text", value.lstrip("'"), None


def block(name, department, days):
    """An employee's rows; ``days`` holds date texts and punches."""
    rows = [[f"Nome: {name}"], ["Matrícula: 12"], ["Função: Técnica"], [f"Departamento: {department}"]]
    for date, (ent, *others) in days:
        exits, overtime = (others + [None] * 6)[:3], (others + [None] * 6)[3:6]
        rows.append([f"'{date}", ent, exits[0], None, exits[1], None, exits[2], None, *overtime])
    return [*rows, ["Totais"], [None]]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("presence") / "data")
    month = [(f"{i:02d}/10/2026 - Qua", punches) for i, (punches, _) in enumerate(DAYS, 1)]
    sheets = {
        ("a", "1.xlsx"): [*block("Ana", DAY_SHIFT, month), *block("Bia", NIGHT_SHIFT, [("01/10/2026", ["07:00", "12:00"])]),
                          *block("Caio", "Recepção", [("01/10/2026", ["07:00"])])],
        ("a", "2.xlsx"): block("Ana", DAY_SHIFT, [("01/10/2026", ["FALTA"]), ("31/02/2026", ["07:00"]),
                                                  ("14/10/2026", ["07:00"]), ("14/10/2026", ["08:00"])]),
        ("nobody", "3.xlsx"): block("Ana", DAY_SHIFT, [("01/10/2026", ["07:00"])]),
    }
    grid = [(slug, file, i, [cell(v) for v in row]) for (slug, file), rows in sheets.items() for i, row in enumerate(rows, 1)]
    at = dt.datetime(2026, 1, 1)

    def stored(day, **fields):
        row = dict.fromkeys(DAILY_PRESENCE.names)
        return row | {"technician_id": "id-ana", "date": dt.date(2026, 10, day), "shift": "dia", "company_id": "c1",
                      "status": "folga", "fonte": "manual"} | fields
    for name, rows, schema in [
            ("companies", [("c1", "a", "A", at)], COMPANIES), ("sheet_grid", grid, SHEET_GRID),
            ("technicians", [("id-ana", "c1", "Ana"), ("id-old", "c1", "Bia ")], TECHNICIANS),
            ("daily_presence", [stored(1, registered_by="u"), stored(2), stored(31)], DAILY_PRESENCE),
            ("feed_pages", [], FEED_PAGES), ("procedures", [], PROCEDURES)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_what_a_day_is_worth(spark, root):
    parts = [attendance.attendance_status, attendance.punch_bounds, attendance.worked_minutes, attendance.overtime_minutes,
             attendance.presence_shift]
    day = parts[0](spark, root)
    for part in parts[1:]:
        day = day.join(part(spark, root), ["file", "row_no"])
    got = {(r.file, r.row_no): tuple(r)[2:] for r in day.collect()}
    assert [got["1.xlsx", 5 + i] for i in range(len(DAYS))] == [expected for _, expected in DAYS]
    night = len(DAYS) + 11
    assert got["1.xlsx", night] == ("presente", "07:00", "12:00", 240, None, "noite")
    assert len(got) == len(DAYS) + 1 + 3 + 1


def test_clocks_wrap_at_midnight(spark, root):
    got = {(r.row_no, r.cell): r.clock for r in attendance.duration_to_clock(spark, root).filter("file = '1.xlsx'").collect()}
    assert (got[5, 1], got[5, 2], got[5, 4], got[7, 2], got[8, 1]) == ("07:00", "12:00", "19:00", "07:00", "00:00")
    assert got[11, 6] is None and got[12, 1] is None


def test_mapping_and_labels(spark, root):
    fact = attendance.presence_mapping(spark, root).filter("file = '1.xlsx' and row_no = 5").first().asDict()
    assert fact == {"file": "1.xlsx", "row_no": 5, "technician_id": "id-ana", "date": dt.date(2026, 10, 1), "shift": "dia",
                    "company_id": "c1", "status": "presente", "entrada": "07:00", "saida": "19:00",
                    "horas_trabalhadas_min": 660, "extra_min": None, "matricula": "12", "departamento": DAY_SHIFT,
                    "fonte": "secullum", "registered_by": None}
    labels = {(r.file, r.nome, r.date.day, r.shift): (r.label, r.copies)
              for r in attendance.presence_classify(spark, root).collect()}
    # The second day is stored for the day shift only, and the sheet has it as a night.
    assert labels["1.xlsx", "Ana", 1, "dia"] == labels["2.xlsx", "Ana", 1, "dia"] == ("updated", 1)
    assert labels["1.xlsx", "Ana", 2, "noite"] == ("inserted", 1) and labels["2.xlsx", "Ana", 14, "dia"] == ("inserted", 2)
    # fetched, inserted, updated, unchanged, errors, duplicates
    assert rows(attendance.presence_stats(spark, root), "*") == [
        ("1.xlsx", "a", 14, 13, 1, 0, 0, 0), ("2.xlsx", "a", 3, 1, 1, 0, 0, 1), ("3.xlsx", "nobody", 1, 0, 0, 0, 1, 0)]
