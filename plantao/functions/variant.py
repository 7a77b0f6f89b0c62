"""Reading schemaless JSON records held as VARIANT.

A feed record is one JSON object; any key may be missing or null and the two
cases mean different things.  ``extract`` pulls each wanted member out once,
as two plain columns: its type name (NULL when missing, VOID for a JSON
null) and its text (string content for text, JSON text otherwise).  The
rules below read only those columns, which keeps the generated code small
and evaluates each JSON path once per record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


@dataclass(frozen=True)
class Member:
    """Column references of one extracted JSON member."""

    name: str

    @property
    def kind(self) -> Column:
        return F.col(f"_k_{self.name}")

    @property
    def text(self) -> Column:
        return F.col(f"_s_{self.name}")


def column_name(path: str) -> str:
    return path.replace(".", "__")


def member(path: str) -> Member:
    return Member(column_name(path))


def members_type(paths: tuple[str, ...] | list[str]) -> str:
    """The type of an object of which only the top-level members of ``paths`` are taken."""
    return f"struct<{', '.join(f'`{name}` variant' for name in dict.fromkeys(path.split('.')[0] for path in paths))}>"


def extract(df: DataFrame, rec: str, paths: tuple[str, ...] | list[str]) -> DataFrame:
    """Add kind and text columns for each JSON path (``a`` or ``a.b``) of ``rec``.

    All of them are made in one step per record, which ``inline`` keeps apart from
    the rules that read them: filters and projections do not repeat it, and its
    code does not grow with the number of members.  ``rec`` may have been taken as
    ``members_type`` already.
    """
    whole = F.col(rec)
    if isinstance(df.schema[rec].dataType, VariantType):
        whole = F.try_variant_get(whole, "$", members_type(paths))

    def members(r: Column) -> Column:
        out = []
        for path in paths:
            name, _, inner = path.partition(".")
            v = field(r[name], inner) if inner else r[name]
            out += [F.schema_of_variant(v).alias(f"_k_{column_name(path)}"),
                    F.try_variant_get(v, "$", "string").alias(f"_s_{column_name(path)}")]
        return F.struct(*out)
    return df.select("*", F.inline(F.transform(F.array(whole), members)))


def drop_members(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_k_", "_s_"))])


def is_object(v: Column) -> Column:
    """Whether a VARIANT column holds a JSON object.

    Only an object converts to a struct without fields, which looks at none of its members.
    """
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).isin(*_INTEGER_KINDS), F.lit(False))


def field(rec: Column, key: str) -> Column:
    """The member ``key`` of an object variant; SQL NULL when missing."""
    return F.try_variant_get(rec, f"$.{key}", "variant")


def raw_text(m: Member) -> Column:
    """Python ``str()`` of a member with the sync's defaults.

    Missing gives "", null gives "None", booleans "True"/"False", integers
    their digits and text itself.
    """
    return (F.when(m.kind.isNull(), F.lit(""))
            .when(m.kind == "VOID", F.lit("None"))
            .when(m.kind == "BOOLEAN",
                  F.when(m.text == "true", F.lit("True")).otherwise(F.lit("False")))
            .otherwise(m.text))


def json_text(m: Member) -> Column:
    """Text of a pass-through member: missing "", null NULL, text as is, others as JSON."""
    return (F.when(m.kind.isNull(), F.lit(""))
            .when(m.kind == "VOID", F.lit(None).cast("string"))
            .otherwise(m.text))


def truthy(m: Member) -> Column:
    """Python truthiness: missing, null, "", 0, false, [] and {} are false."""
    k = m.kind
    return (F.when(k.isNull() | (k == "VOID"), F.lit(False))
            .when(k == "BOOLEAN", m.text == "true")
            .when(k == "STRING", F.length(m.text) > 0)
            .when(k.startswith("ARRAY"), m.text != "[]")
            .when(k.startswith("OBJECT"), m.text != "{}")
            .otherwise(F.coalesce(m.text.try_cast("double") != 0, F.lit(True))))


def is_object_member(m: Member) -> Column:
    return F.coalesce(m.kind.startswith("OBJECT"), F.lit(False))
