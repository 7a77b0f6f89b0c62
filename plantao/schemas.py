"""Fixed schemas of the landed inputs and stored tables.

Inputs are always read with these schemas, never inferred, so a file with a
drifted layout fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType)

_TYPES = {
    "STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(),
    "BOOLEAN": BooleanType(), "DATE": DateType(), "TIMESTAMP": TimestampType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}

CELL = StructType([StructField("kind", StringType()), StructField("text", StringType()),
                   StructField("seconds", LongType())])


def _schema(ddl: str) -> StructType:
    """A flat schema from 'name TYPE, ...' text; the grid's cell array is the one nested type."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        data_type = ArrayType(CELL) if type_name == "CELLS" else _TYPES[type_name]
        fields.append(StructField(name, data_type))
    return StructType(fields)

_TECHNICIAN_SLOTS = ", ".join(f"technician{i} STRING" for i in range(1, 9))

FEED_PAGES = _schema(
    "run_id STRING, slug STRING, page_no INT, fetched_at TIMESTAMP, "
    "landed_at TIMESTAMP, body STRING")

SHEET_GRID = _schema(
    "slug STRING, file STRING, row_no INT, "
    "cells CELLS")

COMPANIES = _schema(
    "id STRING, slug STRING, name STRING, created_at TIMESTAMP")

# Columns the procedure sync writes, in table order after ``id``.
PROCEDURE_COLUMNS_DDL = (
    "company_id STRING, external_id STRING, external_sheet STRING, "
    f"hospital_name STRING, doctor STRING, {_TECHNICIAN_SLOTS}, "
    "patient_name STRING, patient_new BOOLEAN, procedure_date DATE, "
    "prescription_date TIMESTAMP_NTZ, classification STRING, procedure_type STRING, "
    "localization STRING, bed STRING, access_type STRING, work_shift STRING, "
    "start_time STRING, end_time STRING, estimated_start STRING, status STRING, "
    "suspended_reason STRING, interrupted STRING, agreement STRING, "
    "validated BOOLEAN, sync_hash STRING, raw_data STRING")

PROCEDURES = _schema(
    f"id STRING, {PROCEDURE_COLUMNS_DDL}, created_at TIMESTAMP, updated_at TIMESTAMP")

MAPPED_COLUMNS = [f.name for f in _schema(PROCEDURE_COLUMNS_DDL).fields]
PROCEDURE_TABLE_COLUMNS = [f.name for f in PROCEDURES.fields]

TECHNICIANS = _schema("id STRING, company_id STRING, name STRING")

DAILY_PRESENCE = _schema(
    "technician_id STRING, date DATE, shift STRING, company_id STRING, status STRING, "
    "entrada STRING, saida STRING, horas_trabalhadas_min INT, extra_min INT, "
    "matricula STRING, departamento STRING, fonte STRING, registered_by STRING")
PRESENCE_COLUMNS = [f.name for f in DAILY_PRESENCE.fields]

# Presence with the timesheet row that each day comes from; both are null or 0 for days stored before.
SOURCED_PRESENCE = StructType([
    *DAILY_PRESENCE.fields, StructField("file", StringType()), StructField("row_no", IntegerType())])

IMPORT_LOGS = _schema(
    "log_id BIGINT, company_id STRING, source STRING, started_at TIMESTAMP, "
    "finished_at TIMESTAMP, status STRING, records_fetched BIGINT, "
    "records_inserted BIGINT, records_updated BIGINT, records_unchanged BIGINT, "
    "error_detail STRING, expected_next_run TIMESTAMP")

STORED_FILES = _schema(
    "file_id BIGINT, table_name STRING, partition STRING, path STRING, size_bytes BIGINT, "
    "written_at TIMESTAMP, superseded_at TIMESTAMP")

# Run log rows this package appends: the stored columns plus the run id and
# the error and duplicate counters.
RUN_LOG = _schema(
    "import_id STRING, company_id STRING, source STRING, status STRING, "
    "records_fetched BIGINT, records_inserted BIGINT, records_updated BIGINT, "
    "records_unchanged BIGINT, records_errors BIGINT, records_duplicates BIGINT, "
    "error_detail STRING, started_at TIMESTAMP, finished_at TIMESTAMP, "
    "expected_next_run TIMESTAMP")

TABLES = {
    "feed_pages": FEED_PAGES,
    "sheet_grid": SHEET_GRID,
    "companies": COMPANIES,
    "procedures": PROCEDURES,
    "technicians": TECHNICIANS,
    "daily_presence": DAILY_PRESENCE,
    "import_logs": IMPORT_LOGS,
    "stored_files": STORED_FILES,
}
