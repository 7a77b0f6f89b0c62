"""Field rules of the procedure feed: dates, shift, classification and fingerprint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantao.functions.exprs import let
from plantao.functions.text import ascii_json, json_quoted, strip
from plantao.functions.variant import Member, is_object_member, json_text, member, raw_text, truthy

# Every record member the sync reads; classification.name is the nested name.
FEED_PATHS = (
    "id", "sheet", "bed", "hospital", "doctor", "patient", "proc", "localization",
    "access", "situation", "suspended_reason", "interrupted", "agreement", "work_shift",
    "technician1", "technician2", "technician3", "technician4",
    "technician5", "technician6", "technician7", "technician8",
    "date", "prescription_date", "start", "end", "estimated_start",
    "classification", "classification.name", "new_patient", "validated",
)

# The 13 raw fields whose change makes a stored procedure "updated", in the
# sorted key order of the hashed JSON text.
FINGERPRINT_FIELDS = (
    "bed", "end", "localization", "situation", "start",
    "technician1", "technician2", "technician3", "technician4",
    "technician5", "technician6", "technician7", "technician8",
)

# Members that decide whether a record is accepted.
CHECKED_PATHS = ("id", "date", "prescription_date")


def date_text(v: Member) -> Column:
    """Day/month/year text reordered to year-month-day; other text stripped.

    Falsy values give NULL.  Exactly three "/" parts a/b/c become c-b-a,
    without padding or validation.
    """
    text = strip(raw_text(v))
    return F.when(truthy(v), F.regexp_replace(text, r"\A([^/]*)/([^/]*)/([^/]*)\z", "$3-$2-$1"))


def to_date_ymd(text: Column) -> Column:
    """A real date written as year-month-day with a four-digit year, else NULL."""
    return F.regexp_extract(text, r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", 0).try_cast("date")


def datetime_text(v: Member) -> Column:
    """Day/month/year [hour:minute] reordered to year-month-day with ':00' appended.

    Text without "/" passes through stripped.  The date token needs at least
    three "/" parts; the time token defaults to 00:00.  Seconds already
    present are not detected, so '10:30:15' becomes '10:30:15:00'.
    """
    def rebuild(text: Column) -> Column:
        # Of a text that has a time, the appended one is cut off again.
        rebuilt = F.regexp_replace(F.concat(text, F.lit(" 00:00")),
                                   r"(?s)\A([^/ ]*)/([^/ ]*)/([^/ ]*)(?:/[^ ]*)? ([^ ]*).*\z", "$3-$2-$1 $4:00")
        return F.when(~text.contains("/"), text).when(text.rlike(r"\A[^/ ]*/[^/ ]*/"), rebuilt)
    return F.when(truthy(v), let(strip(raw_text(v)), rebuild))


def to_local_timestamp(text: Column) -> Column:
    """A real local time 'y-M-d H:mm[:ss]' (space or T between), else NULL."""
    shaped = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?\z"
    return F.regexp_extract(text, shaped, 0).try_cast("timestamp_ntz")


def classification() -> Column:
    """The ``name`` member of an object classification, else the value itself."""
    return F.when(is_object_member(member("classification")),
                  json_text(member("classification.name"))).otherwise(
        json_text(member("classification")))


def procedure_shift(work_shift: Member, start: Member, estimated_start: Member) -> Column:
    """A truthy given shift wins; otherwise infer it from the start hour.

    The hour is the integer before the first ':' of start (or estimated_start
    when start is falsy).  7 to 18 is 'dia', any other integer 'noite', and
    text that is not an integer gives NULL without falling back.
    """
    has_start = truthy(start)
    has_estimate = truthy(estimated_start)
    chosen = F.when(has_start, raw_text(start)).when(has_estimate, raw_text(estimated_start))
    head = strip(F.substring_index(chosen, ":", 1))
    is_int = head.rlike(r"^[+-]?[0-9]+$")
    hour = head.try_cast("bigint")
    inferred = F.when(is_int, F.when(hour.between(7, 18), F.lit("dia")).otherwise(F.lit("noite")))
    return (F.when(truthy(work_shift), json_text(work_shift))
            .when(has_start | has_estimate, inferred)
            .otherwise(json_text(work_shift)))


def fingerprint(fields: tuple[str, ...] = FINGERPRINT_FIELDS) -> Column:
    """MD5 of the watched raw fields as sorted-key JSON text with ', ' and ': ' separators."""
    members = [F.concat(F.lit(f'"{key}": '), json_quoted(raw_text(member(key)))) for key in fields]
    return F.md5(ascii_json(F.concat(F.lit("{"), F.concat_ws(", ", *members), F.lit("}"))))


def missing_id(v: Member) -> Column:
    """True when the record has no usable id: missing, null or blank text."""
    return v.kind.isNull() | (v.kind == "VOID") | ((v.kind == "STRING") & (strip(v.text) == ""))
