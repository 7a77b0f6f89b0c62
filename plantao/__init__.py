"""Spark jobs for incremental procedure ingestion and timesheet attendance.

The package reads landed feed pages and timesheet cell grids, normalises them
into typed tables, detects new and changed records by fingerprint, merges
them into keyed tables and derives daily attendance, with a raw archive and a
run log.  Every operator is a DataFrame transformation on the public Spark
API; sources and sinks are the only modules that do I/O.
"""

__version__ = "0.1.0"
