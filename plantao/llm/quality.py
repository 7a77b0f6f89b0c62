"""Judge text quality by weighing rules that vote, not by demanding that all pass.

Some rules look for a fault and vote bad where they find it, others for a trait
of ordinary prose and vote good; otherwise they abstain.  Expectation
maximisation over the votes of all documents estimates how often each rule
speaks up on good and on bad text.  The votes of a document, each weighed by
that ratio, give the posterior probability of good text, which decides.  A fault
that also turns up in otherwise good text thus weighs little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantao.llm.textops import (
    PIECE_BYTES,
    WHITE_SPACE,
    by_key,
    byte_codes,
    gram_hashes,
    hash_segments,
    mix,
    text_bytes,
    text_groups,
    with_row_key,
)

SYMBOLS = "#*$%&|<>"
_WORDS = byte_codes(WHITE_SPACE, fold_case=False)
_LINES = byte_codes("\n", fold_case=False)


def _marks(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)], dtype=np.int64)


# What single bytes count towards; a code point is counted at its first byte.
_BYTE_COUNTS = {
    "word_chars": _marks(lambda b: b & 0xC0 != 0x80 and chr(b) not in WHITE_SPACE),
    "n_symbols": _marks(lambda b: chr(b) in SYMBOLS),
    "n_capitals": _marks(lambda b: 65 <= b <= 90),
    "n_small": _marks(lambda b: 97 <= b <= 122),
    "n_shouts": _marks(lambda b: chr(b) in "!?"),
    # First bytes of kana and Chinese characters, which are written without spaces.
    "n_unspaced": _marks(lambda b: 0xE3 <= b <= 0xE9),
}
MEASURES = ["n_words", *_BYTE_COUNTS, "n_lines", "n_dup_lines", "n_repeat_words"]


def _byte_totals(data, bounds, marks):
    """Sum of a mark over the bytes of each text; a long text is summed in pieces."""
    if len(bounds) == 2:
        return np.array([sum(int(marks[data[a:min(a + PIECE_BYTES, bounds[1])]].sum())
                             for a in range(bounds[0], bounds[1], PIECE_BYTES))])
    sums = np.concatenate([[0], np.cumsum(marks[data[bounds[0]:bounds[-1]]])])
    return np.diff(sums[bounds - bounds[0]])


def _measure(data, bounds):
    """All measures of a few texts."""
    n = len(bounds) - 1
    words, owner, starts = hash_segments(data, bounds, _WORDS)
    lines, line_owner, line_starts = hash_segments(data, bounds, _LINES)
    next_word = np.append(starts, bounds[-1])[np.searchsorted(starts, line_starts)]
    filled = next_word < np.append(line_starts[1:], bounds[-1])
    lines, line_owner = lines[filled], line_owner[filled]
    n_lines = np.bincount(line_owner, minlength=n)
    _, first = np.unique(mix(lines + mix(line_owner.astype(np.uint64))), return_index=True)
    inside = owner[2:] == owner[:-2]
    grams = mix(gram_hashes(words, 3) + mix(owner[:max(0, len(owner) - 2)].astype(np.uint64)))[inside]
    _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
    at = np.flatnonzero(inside)[times[which] > 1]
    repeated = np.zeros(len(words), dtype=bool)
    for i in range(3):
        repeated[at + i] = True
    return {"n_words": np.bincount(owner, minlength=n),
            **{name: _byte_totals(data, bounds, marks) for name, marks in _BYTE_COUNTS.items()},
            "n_lines": n_lines, "n_dup_lines": n_lines - np.bincount(line_owner[first], minlength=n),
            "n_repeat_words": np.bincount(owner[repeated], minlength=n)}


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of MEASURES of every whole text; null counts as empty.

    Words are runs of non-white-space characters.  n_repeat_words counts the
    words inside three-word windows that occur twice or more in the text,
    n_dup_lines the lines with a word that equal an earlier line.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for first, last in text_groups(bounds):
                measured = _measure(data, bounds[first:last + 1])
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(first, last - first),
                                       **{k: pa.array(v.astype(np.int64)) for k, v in measured.items()}})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))


# Each rule votes bad (b) or good (g) where its condition holds.
RULES = {
    "long_words": ("b", "word_chars > 14 * n_words"),
    "symbols": ("b", "n_symbols > 0.2 * n_words"),
    "shouting": ("b", "n_shouts > 0.3 * n_words"),
    "capitals": ("b", "n_capitals > 0.6 * (n_capitals + n_small)"),
    "repeated_lines": ("b", "n_dup_lines > 0.6 * n_lines"),
    "repeated_words": ("b", "n_repeat_words > 0.4 * n_words"),
    "usual_words": ("g", "word_chars >= 3 * n_words and word_chars <= 7 * n_words"),
    "few_symbols": ("g", "n_symbols <= 0.05 * n_words and n_shouts <= 0.1 * n_words"),
    "sentences": ("g", "n_capitals > 0 and n_capitals <= 0.2 * (n_capitals + n_small)"),
    "variety": ("g", "n_repeat_words <= 0.1 * n_words and n_dup_lines <= 0.2 * n_lines"),
}


def rule_votes(rules: dict = RULES) -> Column:
    """The votes of all rules as text, one of g (good), b (bad) and - (abstains) per rule."""
    return F.concat(*[F.when(F.expr(test), vote).otherwise("-") for vote, test in rules.values()])


# How often a rule is taken to vote good on good and bad text, and bad on both, before any text is seen.
PRIOR_RATES = {"g": (0.8, 0.4), "b": (0.05, 0.5)}


def estimate_posteriors(patterns: pd.DataFrame, rounds: int = 50) -> pd.DataFrame:
    """Probability of good text for each pattern of votes, by expectation maximisation.

    ``patterns`` has votes and count.  It starts from a count of votes in which
    a bad one weighs three good ones.  Each round estimates how often every rule
    votes on good and on bad text, and from votes and abstentions alike which
    texts are good.  In the end only votes count, so that missing a trait of good
    text is no fault; good and bad are taken to be equally likely beforehand.
    """
    if patterns.empty:
        return patterns.assign(quality=[])
    votes = np.array([list(v) for v in patterns["votes"]])
    cast = np.concatenate([votes == "g", votes == "b"], axis=1).astype(float)
    prior = np.repeat([PRIOR_RATES["g"], PRIOR_RATES["b"]], votes.shape[1], axis=0).T
    weight = patterns["count"].to_numpy(dtype=float)

    def chance(odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    good = chance((votes == "g").sum(axis=1) - 3.0 * (votes == "b").sum(axis=1))
    for _ in range(rounds):
        rates = [np.clip(((weight * share) @ cast + 2 * known) / ((weight * share).sum() + 2), 0.01, 0.99)
                 for share, known in zip((good, 1 - good), prior)]
        spoke, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        good = chance(cast @ spoke + (1 - cast) @ silent)
    # A bad vote may count for nothing, but never for a text, nor a good vote against it.
    means_good = np.arange(len(spoke)) < votes.shape[1]
    return patterns.assign(quality=chance(cast @ np.where(means_good, np.maximum(spoke, 0), np.minimum(spoke, 0))))


def judge_quality(docs: DataFrame, threshold: float = 0.5, any_script: bool = False) -> DataFrame:
    """The measures of every document with votes, quality (0 to 1) and kept.

    A document is kept if its quality reaches ``threshold`` and it passes two
    plain limits: at least 50 words, and at most half of them repeated
    (``base_failed`` otherwise).  Only doc_id and text are read.  The
    estimation reads counts per pattern of votes, at most two to the number
    of rules, gathered over all documents.  With ``any_script`` two characters
    of a script without spaces count as a word.
    """
    measured = text_measures(docs)
    if any_script:
        measured = measured.withColumn("n_words", F.col("n_words") + F.floor(F.col("n_unspaced") / 2))
    measured = measured.withColumn("votes", rule_votes()).checkpoint()
    posteriors = estimate_posteriors(measured.groupBy("votes").count().toPandas())
    spark = docs.sparkSession
    table = spark.createDataFrame(posteriors[["votes", "quality"]], "votes string, quality double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.join(F.broadcast(table), "votes").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents judged good, in any script, with all their columns; ids may be null or repeat."""
    kept = judge_quality(by_key(docs), threshold, any_script=True).filter("kept").select(F.col("doc_id").alias("_key"))
    return with_row_key(docs).join(kept.distinct(), "_key", "left_semi").select(*docs.columns)
