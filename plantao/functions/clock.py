"""Punch cells: durations to clock times and the attendance status rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantao.functions.text import strip

# Upper-cased first-cell keywords and the status each gives.
STATUS_KEYWORDS = {
    "FOLGA": "folga",
    "FALTA": "falta",
    "FÉRIAS": "ferias",
    "FERIAS": "ferias",
    "INSS": "afastado",
    "AFASTADO": "afastado",
}

LUNCH_BREAK_MIN = 60
NIGHT_FROM_HOUR = 18


def clock(seconds: Column) -> Column:
    """'HH:MM' time of day of a duration, wrapping at 24 h; NULL when negative."""
    hh = F.lpad(((F.floor(seconds / 3600)) % 24).cast("string"), 2, "0")
    mm = F.lpad(F.floor((seconds % 3600) / 60).cast("string"), 2, "0")
    return F.when(seconds >= 0, F.concat(hh, F.lit(":"), mm))


def clock_minutes(hhmm: Column) -> Column:
    """Minutes since midnight of an 'HH:MM' clock."""
    return (F.substring(hhmm, 1, 2).cast("int") * 60 + F.substring(hhmm, 4, 2).cast("int"))


def status(first_kind: Column, first_text: Column) -> Column:
    """Attendance status from the first punch cell."""
    word = F.upper(strip(first_text))
    expr = F.when(first_kind == "duration", F.lit("presente"))
    for key, value in STATUS_KEYWORDS.items():
        expr = expr.when((first_kind == "text") & (word == key), F.lit(value))
    return expr.otherwise(F.lit("ausente"))


def overtime_part(seconds: Column) -> Column:
    return F.coalesce(F.greatest(F.lit(0), F.floor(seconds / 60)), F.lit(0))


# The tenants' clocks are three hours behind UTC all year.
LOCAL_OFFSET_SECONDS = -3 * 3600


def local_date(instant: Column) -> Column:
    """Local calendar date of an instant, whatever the session's time zone."""
    days = F.floor((F.unix_seconds(instant) + LOCAL_OFFSET_SECONDS) / 86400)
    return F.date_from_unix_date(days.cast("int"))


def local_hour(instant: Column) -> Column:
    """Local hour (0 to 23) of an instant, whatever the session's time zone."""
    return F.pmod(F.floor((F.unix_seconds(instant) + LOCAL_OFFSET_SECONDS) / 3600), F.lit(24)).cast("int")
