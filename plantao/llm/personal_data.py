"""Find and mask personal data: email and IP addresses, card and phone numbers.

Patterns propose spans, and so do the gazetteer and the words before a span:
numbers after a word like "call" or with a known calling code after 00, and
addresses that spell out their @.  Four labelers then vote on each: the kind's own
check (digits, ranges, checksum), a gazetteer of known domains and prefixes,
the words before the span, and its shape.  Expectation maximisation over the
votes of all spans estimates how reliable each labeler is for each kind, and
the resulting probabilities train a logistic span classifier.  A span counts
if it passes its kind's check or the classifier is sure of it.

Everything that touches text or spans is DataFrame expressions.  The driver
sees only counts per combination of votes, whose number is fixed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantao.functions.exprs import let

# Possessive repeats and the looks behind keep the scan linear in very long runs of one kind of
# character; they match exactly where the plain patterns would.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

DOMAINS = ["com", "org", "net", "edu", "gov", "io", "info", "biz", "de", "fr", "es", "uk", "br", "pt", "it", "eu"]
CALLING_CODES = ["1", "33", "34", "39", "44", "49", "55", "61", "81", "86", "91", "351", "353"]
CUES = {
    "email": "mail|contact|write|correo|courriel|schreib",
    "ip": r"\bip\b|host|address|server|login|visitor",
    "card": "card|visa|master|amex|credit|tarjeta|carte|karte",
    "phone": "phone|call|tel|fax|mobile|whatsapp|telefon",
}
_NUMBER = r"[0-9](?:[ ().-]{0,2}[0-9]){6,14}+(?![ ().-]{0,2}[0-9])"
# Spans that the gazetteer or the words before them propose.  None overlaps a match of the same kind in PATTERNS.
PROPOSED = {
    "phone": r"(?=[(0-9])(?:(?<=(?i:\b(?:" + CUES["phone"] + r")[^0-9+\]\n]{0,12}))\(?" + _NUMBER
             + r"|(?<![0-9+][ ().-]{0,9})(?=00(?:" + "|".join(CALLING_CODES) + "))" + _NUMBER + ")",
    "email": r"(?<![A-Za-z0-9._%+@-])[A-Za-z0-9._%+-]++ ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
             r"(?!\.*+[@_%+])",
}
# Kind and pattern of all searches, and texts of which one must occur for a match.
SEARCHES = [*PATTERNS.items(), *PROPOSED.items()]
NEEDS = {PATTERNS["email"]: ["@"], PATTERNS["phone"]: ["+"], PROPOSED["email"]: ["(at)", "[at]"]}
FOREIGN_CUES = r"isbn|version|order|invoice|\bref|serial|\bid\b|\bv$"
CONTEXT_CHARS = 24
LABELERS = 4


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number's check digit is right: every second digit from the end counts double."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def passes_check(kind: str, hit: Column) -> Column:
    """The kind's own test of a match."""
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3)
                        & (F.substring(part, -3, 3).cast("int") <= 255))
    if kind == "card":
        return let(_digits(hit), lambda d: (F.length(d) <= 19) & _luhn(F.substring(d, 1, 19)))
    if kind == "phone":
        return F.length(_digits(hit)).between(9, 15)
    return F.lit(True)


def _can_match(text: Column, pattern: str) -> Column:
    return reduce(or_, [F.contains(text, F.lit(need)) for need in NEEDS.get(pattern, [""])])


def _votes(kind: str, pattern: str, hit: Column, before: Column) -> Column:
    """The labelers' votes as text: y (personal), n (not) or - (abstains) each.

    The kind's own check abstains on spans that its pattern does not match.
    """
    said = F.when(before.rlike(f"(?i){FOREIGN_CUES}"), "n").when(before.rlike(f"(?i){CUES[kind]}"), "y").otherwise("-")
    if pattern == PROPOSED.get(kind):
        known = {"email": F.lower(F.substring_index(hit, ".", -1)).isin(DOMAINS),
                 "phone": hit.rlike(r"^\(?(?:0[0-9]|[2-9][0-9]{2}\)?[ .-])")}[kind]
        # Dates, IP addresses and amounts are no phone numbers.
        other = {"email": F.lit(False), "phone": hit.rlike(
            r"^(?:[0-9]{4}([.-])[0-9]{2}\1[0-9]{2}\b.*|[0-9]{1,2}([.-])[0-9]{1,2}\2[0-9]{4}\b.*"
            r"|[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9]{1,3}(?:\.[0-9]{3})+)$")}[kind]
        grouped = {"email": hit.rlike("[A-Za-z]{2,}$"), "phone": hit.rlike(r"[0-9][ ().-]+[0-9]{2,}")}[kind]
        return F.concat(F.lit("-"), F.when(other, "n").when(known, "y").otherwise("-"), said,
                        F.when(other, "n").when(grouped, "y").otherwise("-"))
    known = {
        "email": F.when(F.lower(F.substring_index(hit, ".", -1)).isin(DOMAINS), "y").otherwise("-"),
        "ip": F.when(hit.rlike(r"^(?:0|127|2[4-9][0-9])\."), "n").otherwise("-"),
        "card": F.when(hit.rlike("^(?:4|5[1-5]|2[2-7]|3[47]|6)"), "y").otherwise("n"),
        "phone": F.when(hit.rlike(r"^\+(?:" + "|".join(CALLING_CODES) + ")(?![0-9]{12})"), "y").otherwise("-"),
    }[kind]
    shape = {
        "email": F.when(hit.rlike(r"^[^@]{1,64}@.*[A-Za-z]{2,}$"), "y").otherwise("n"),
        "ip": F.when(hit.rlike(r"(?:^|\.)0[0-9]"), "n").otherwise("-"),
        "card": F.when(hit.rlike(r"^(?:[0-9]{13,16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})$"), "y").otherwise("n"),
        "phone": F.when(hit.rlike(r"[0-9][ ().-]+[0-9]{2,}"), "y").otherwise("-"),
    }[kind]
    return F.concat(F.when(passes_check(kind, hit), "y").otherwise("n"), known, said, shape)


def _pieces(text: Column, pattern: str, body) -> Column:
    """``body(piece, hit)`` for every match of a pattern and the text since the match before it, and the rest."""
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) > 0, F.zip_with(F.split(text, pattern, -1), hits, body)))


def _proposals(docs: DataFrame) -> DataFrame:
    """One row per document: an array of search, number, gap before, length, and votes of its matches."""
    text = F.coalesce("text", F.lit(""))

    def of(order: int, kind: str, pattern: str) -> Column:
        def one(piece: Column, hit: Column) -> Column:
            return F.struct(F.lit(order).alias("search"), F.length(piece).alias("gap"), F.length(hit).alias("size"),
                            _votes(kind, pattern, hit, F.right(piece, F.lit(CONTEXT_CHARS))).alias("votes"))
        found = F.filter(_pieces(text, pattern, one), lambda s: s["size"].isNotNull())
        found = F.transform(found, lambda s, i: F.struct(i.alias("number"), s["search"].alias("search"),
                                                         s["gap"].alias("gap"), s["size"].alias("size"),
                                                         s["votes"].alias("votes")))
        if pattern in NEEDS:
            found = F.when(_can_match(text, pattern), found)
        return F.coalesce(found, F.array().cast("array<struct<number: int, search: int, gap: int, size: int, votes: string>>"))

    return docs.select("doc_id", F.monotonically_increasing_id().alias("_row"),
                       F.concat(*[of(i, *search) for i, search in enumerate(SEARCHES)]).alias("found"))


def estimate_reliabilities(counts: list[tuple[int, str, int]], rounds: int = 30) -> dict[tuple[int, str], float]:
    """Probability that a span is personal, per kind and combination of votes."""
    chance = {(kind, votes): (votes.count("y") + 1) / (votes.count("y") + votes.count("n") + 2)
              for kind, votes, _ in counts}
    for _ in range(rounds):
        mass = defaultdict(lambda: 1.0)
        for kind, votes, n in counts:
            for truth, share in ((1, chance[kind, votes]), (0, 1 - chance[kind, votes])):
                mass[kind, truth] += n * share
                for labeler, vote in enumerate(votes):
                    mass[kind, truth, labeler, vote] += n * share
        for kind, votes, _ in counts:
            odds = math.log(mass[kind, 1] / mass[kind, 0]) + sum(
                math.log(mass[kind, 1, i, v] / (mass[kind, 1] + 2)) - math.log(mass[kind, 0, i, v] / (mass[kind, 0] + 2))
                for i, v in enumerate(votes))
            chance[kind, votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def train_classifier(counts: list[tuple[int, str, int]], chance: dict, rounds: int = 300) -> dict:
    """Weights of a logistic classifier over kind and votes, fitted to the estimated probabilities."""
    weights, total = defaultdict(float), sum(n for *_, n in counts) or 1
    for _ in range(rounds):
        slope = defaultdict(float)
        for kind, votes, n in counts:
            names = [(kind, -1, "")] + [(kind, i, v) for i, v in enumerate(votes)]
            miss = chance[kind, votes] - 1 / (1 + math.exp(-sum(weights[k] for k in names)))
            for k in names:
                slope[k] += n / total * miss
        for k, s in slope.items():
            weights[k] += 2.0 * s - 0.0005 * weights[k]
    return dict(weights)


def fit_spans(proposals: DataFrame, sure: float = 0.9) -> list[list[str]]:
    """Per search the combinations of votes that the trained classifier accepts.

    Spans of PROPOSED have no check of their own, so one vote against them is enough to leave them out.
    """
    counts = [(r.search, r.votes, r["count"]) for r in
              proposals.select(F.inline("found")).groupBy("search", "votes").count().collect()]
    chance, weights = estimate_reliabilities(counts), {}
    # Proposals are few beside the matches of PATTERNS, so each of their searches is trained by itself.
    for group in [range(len(PATTERNS)), *([i] for i in range(len(PATTERNS), len(SEARCHES)))]:
        weights |= train_classifier([c for c in counts if c[0] in group], chance)
    def score(kind, votes):
        return sum(weights.get(k, 0.0) for k in [(kind, -1, "")] + [(kind, i, v) for i, v in enumerate(votes)])
    return [sorted(v for k, v, _ in counts if k == kind and score(k, v) >= math.log(sure / (1 - sure))
                   and (kind < len(PATTERNS) or "n" not in v))
            for kind in range(len(SEARCHES))]


def _accepted(votes: Column, allowed: list[str]) -> Column:
    return votes.startswith("y") | votes.isin(allowed)


def find_personal_data(docs: DataFrame, sure: float = 0.9) -> DataFrame:
    """doc_id and the spans of personal data in every whole text.

    ``spans`` holds kind, start, end (characters from 0, end exclusive) and
    checked (the kind's own test passed), by start and then kind as listed in
    PATTERNS.  Matches of one kind do not overlap.  A null text has none.
    Only doc_id and text are read.
    """
    proposals = _proposals(docs).checkpoint()
    allowed = fit_spans(proposals, sure)
    kept = F.lit(False)
    for search, votes in enumerate(allowed):
        kept = F.when(F.col("search") == search, _accepted(F.col("votes"), votes)).otherwise(kept)
    so_far = Window.partitionBy("_row", "search").orderBy("number")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    names = F.array(*map(F.lit, PATTERNS))
    kind = F.get(F.array(*[F.lit(list(PATTERNS).index(name)) for name, _ in SEARCHES]), F.col("search")).alias("kind")
    spans = (proposals.filter(F.size("found") > 0).select("_row", F.inline("found")).withColumn("end", end)
             .filter(kept).groupBy("_row").agg(F.sort_array(F.collect_list(F.struct(
                 (F.col("end") - F.col("size")).alias("start"), kind, "end",
                 F.col("votes").startswith("y").alias("checked")))).alias("_spans")))
    named = F.transform("_spans", lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"),
                                                     s["end"].alias("end"), s["checked"].alias("checked")))
    return (proposals.select("doc_id", "_row").join(spans, "_row", "left").select("doc_id", F.coalesce(
        named, F.array().cast("array<struct<kind: string, start: bigint, end: bigint, checked: boolean>>")).alias("spans")))


def _masked(kind: str, pattern: str, allowed: list[str]):
    def piece_and_mask(piece: Column, hit: Column) -> Column:
        is_span = _accepted(_votes(kind, pattern, hit, F.right(piece, F.lit(CONTEXT_CHARS))), allowed)
        return F.concat(piece, F.when(hit.isNull(), "").when(is_span, f"[{kind.upper()}]").otherwise(hit))
    return piece_and_mask


def mask_personal_data(docs: DataFrame, sure: float = 0.9) -> DataFrame:
    """The documents with every found span replaced by its kind, like ``[EMAIL]``.

    All columns stay; n_chars, where there is one, follows the new text.
    Kinds are masked one after the other, so overlapping spans leave nothing.
    """
    for (kind, pattern), allowed in zip(SEARCHES, fit_spans(_proposals(docs), sure)):
        text = F.coalesce(F.array_join(_pieces(F.col("text"), pattern, _masked(kind, pattern, allowed)), ""), "text")
        if pattern in NEEDS:
            text = F.when(_can_match(F.col("text"), pattern), text).otherwise(F.col("text"))
        docs = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs
