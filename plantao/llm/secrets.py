"""Find secrets in text: assigned passwords and tokens, access keys, and random-looking strings.

Three patterns state what is always a secret.  Every other long run of letters
and digits is a candidate: a window slides over it, and each step updates the
window's Shannon entropy from the counts of the character that enters and of
the one that leaves.  Random strings reach the entropy that their character
class allows, words and names do not.  An allow-list suppresses well-known
harmless forms, such as UUIDs and placeholders.

Everything is DataFrame expressions; documents without a match are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantao.functions.exprs import let

# Kinds in the order in which equal starts are listed.  Looks ahead and behind only save time.
PATTERNS = {
    "assign": r"""(?=[PpSsTtAa])(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{24,}+",
}
ENTROPY = "entropy"
KINDS = [*PATTERNS, ENTROPY]

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
# Bits that a window must reach, per character class.  Nineteen in twenty random strings do.
LEAST_BITS = {"hexadecimal": 3.1, "one letter case and digits": 3.6, "both letter cases and digits": 3.85}
ALLOWED = [
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|placeholder|change_?me|your[_-]",
    r"(?i)abcdefgh|0123456789",
]


def _least_bits(hit: Column) -> Column:
    """The class's threshold; null for candidates without a digit or without a letter, which are words or numbers."""
    return (F.when(~hit.rlike("[0-9]") | ~hit.rlike("[A-Za-z]"), None)
            .when(hit.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), LEAST_BITS["hexadecimal"])
            .when(hit.rlike("[a-z]") & hit.rlike("[A-Z]"), LEAST_BITS["both letter cases and digits"])
            .otherwise(LEAST_BITS["one letter case and digits"]))


def looks_random(hit: Column, least: Column) -> Column:
    """Whether any window of ``hit`` has an entropy of ``least`` bits or more."""
    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def count(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def step(state: Column, char: Column) -> Column:
        # The sum of n * log2(n) over the window's characters changes for two of them only.
        full = F.length(state["window"]) >= WINDOW
        old = F.when(full, F.substring(state["window"], 1, 1)).otherwise("")
        n_old = F.when(full, count(state["window"], old)).otherwise(0)
        rest = F.when(full, F.substring(state["window"], 2, WINDOW)).otherwise(state["window"])
        return let(F.struct(rest.alias("rest"), count(rest, char).alias("n"), n_old.alias("n_old")), lambda s: let(
            state["sum"] - weight(s["n_old"]) + weight(s["n_old"] - 1) + weight(s["n"] + 1) - weight(s["n"]),
            lambda total: F.struct(
                F.concat(s["rest"], char).alias("window"), total.alias("sum"),
                F.when(F.length(s["rest"]) == WINDOW - 1, F.least(state["lowest"], total))
                .otherwise(state["lowest"]).alias("lowest"))))

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("lowest"))
    lowest = F.aggregate(F.split(hit, ""), start, step, lambda s: s["lowest"])
    return F.log2(F.lit(float(WINDOW))) - lowest / WINDOW >= least


def _is_secret(kind: str, hit: Column, allowed: Sequence[str]) -> Column:
    if kind == "assign":
        return F.length(F.regexp_extract(hit, PATTERNS[kind], 1)) >= 6
    if kind == "access":
        return F.length(hit) >= 20
    if kind == "hex":
        return F.lit(True)
    known = F.lit(False)
    for form in allowed:
        known = known | hit.rlike(form)
    return let(F.when(~known, _least_bits(hit)),
               lambda least: F.when(least.isNull(), False).otherwise(looks_random(hit, least)))


def _matches(text: Column, kind: str, pattern: str, allowed: Sequence[str]) -> Column:
    """Per match its kind and number, the characters since the match before it, its length and verdict."""
    def one(piece: Column, hit: Column) -> Column:
        return F.struct(F.length(piece).alias("gap"), F.length(hit).alias("size"),
                        F.when(hit.isNotNull(), _is_secret(kind, hit, allowed)).alias("secret"))
    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) > 0, F.zip_with(F.split(text, pattern, -1), hits, one)))
    numbered = F.transform(found, lambda s, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("number"), s["gap"].alias("gap"), s["size"].alias("size"),
        s["secret"].alias("secret")))
    empty = F.array().cast("array<struct<kind: int, number: int, gap: int, size: int, secret: boolean>>")
    return F.coalesce(F.filter(numbered, lambda s: s["size"].isNotNull()), empty)


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """doc_id and the secrets in every whole text, one row per document.

    ``spans`` holds kind, start and end (characters from 0, end exclusive), by
    start and then kind as listed in KINDS.  Spans of one kind do not overlap;
    an entropy span may cover the same characters as another kind's.  ``allowed``
    lists patterns of harmless candidates and concerns the entropy kind only.
    A null or empty text has no spans; repeated and null ids keep their own rows.
    Only doc_id and text are read, whatever other columns there are.
    """
    text = F.coalesce("text", F.lit(""))
    searches = [*PATTERNS.items(), (ENTROPY, CANDIDATE)]
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("_row"), F.concat(
        *[_matches(text, kind, pattern, allowed) for kind, pattern in searches]).alias("found")).checkpoint()
    so_far = Window.partitionBy("_row", "kind").orderBy("number")
    placed = (found.filter(F.exists("found", lambda s: s["secret"])).select("_row", F.inline("found"))
              .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).filter("secret"))
    spans = placed.groupBy("_row").agg(F.sort_array(F.collect_list(
        F.struct((F.col("end") - F.col("size")).alias("start"), "kind", "end"))).alias("_spans"))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform("_spans", lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", "_row").join(spans, "_row", "left").select("doc_id", F.coalesce(
        named, F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")).alias("spans"))
