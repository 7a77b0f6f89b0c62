"""Text helpers: white-space stripping, name keys and JSON string escaping."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from plantao.functions.exprs import let

# What Python's str.strip() removes: Unicode white space plus the four ASCII
# separators U+001C..U+001F.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def strip(col: Column) -> Column:
    """Remove leading and trailing white space the way Python's str.strip() does."""
    return F.btrim(col, F.lit(WHITE_SPACE))


@pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    # Each different name once: a batch repeats the same few technicians.
    seen = {v: unicodedata.normalize("NFC", v) for v in s.dropna().unique()}
    return s.map(seen)


def nfc(col: Column) -> Column:
    """Unicode NFC form; Python normalises each Arrow batch."""
    return _nfc(col)


def name_key(col: Column) -> Column:
    """Matching key for person names: NFC, trimmed, white space collapsed, upper case."""
    collapsed = F.regexp_replace(strip(nfc(col)), r"(?U)[\s\x1c-\x1f]+", " ")
    return F.upper(collapsed)


# Control characters that Python's json.dumps writes with a letter.
_SHORT_ESCAPES = {"\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}


def json_quoted(col: Column) -> Column:
    """Text between quotes, with its own quotes and backslashes escaped."""
    escaped = F.replace(F.replace(col, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def ascii_json(json: Column) -> Column:
    """JSON text with ASCII characters only, like Python's json.dumps writes it.

    Everything but printable ASCII is rewritten per UTF-16 code unit, so
    characters outside the basic plane become surrogate pairs, and units
    lowercase \\uXXXX.  Each different character is replaced once in the whole
    text, as a record repeats the same few accented letters.
    """
    def escape(text: Column, c: Column) -> Column:
        return F.replace(text, c, _escaped(c))
    return let(json, lambda t: F.reduce(
        F.array_distinct(F.regexp_extract_all(t, F.lit("[^ -~]"), 0)), t, escape))


def json_string(col: Column) -> Column:
    """Quote text as a JSON string with ASCII-only output, like Python's json.dumps."""
    return ascii_json(json_quoted(col))


def _escaped(c: Column) -> Column:
    units = F.lower(F.hex(F.encode(c, "UTF-16BE")))
    # Letters of the basic plane are one unit, their code point, which is cheaper to get.
    one = F.lower(F.lpad(F.hex(F.ascii(c)), 4, "0"))
    expr = (F.when((c >= "\u007f") & (F.octet_length(c) < 4), F.concat(F.lit("\\u"), one))
            .when(c >= "\u007f", F.regexp_replace(units, "(.{4})", r"\\u$1")))
    for char, escape in _SHORT_ESCAPES.items():
        expr = expr.when(c == char, F.lit(escape))
    return expr.otherwise(F.concat(F.lit("\\u"), units))
