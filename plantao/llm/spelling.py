"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

Each word ends in a terminator and is written in all its rotations.  For words
u = a·x·b and v = a·y·b the rotation that starts after the edited letter begins
with b$a in both, and for v = a·b it is b$a itself.  So among the sorted
rotations every edit is a range with a common beginning that skips the edited
letter only.  A range holds at most one word per letter of the alphabet and one
without it, however many words there are, and every two near words meet in
exactly one range.

A word's form is its most frequent near word, if that is frequent enough to be
the right spelling, and following forms leads to the root of the group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERMINATOR = "$"
# Beginnings of more letters are written as digests, so that long words take space by their length, not its square.
TEXT_LETTERS = 64
MEMBER = "range string, id long, n long, skips boolean, first boolean"


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """word and n of all runs of letters in whole texts, with A-Z in lower case (null text: none)."""
    runs = docs.select(F.explode(F.regexp_extract_all(
        "text", F.lit(f"{LETTERS}{{{min_letters},}}+"), F.lit(0))).alias("run")).groupBy("run").count()
    return (runs.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("count").alias("n"))
            .filter(F.col("n") >= min_count))


def _digest_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ranges of long words, named by digests of the letters before and after the edit."""
    def beginnings(letters) -> list[bytes]:
        running, out = hashlib.blake2b(digest_size=16), []
        out.append(running.digest())
        for letter in letters:
            running.update(letter.encode())
            out.append(running.digest())
        return out

    for batch in batches:
        for word, key, n in zip(*(batch[c].to_pylist() for c in ("word", "id", "n"))):
            before, after, size = beginnings(word), beginnings(reversed(word)), len(word)
            whole = [(before[i] + after[size - i]).hex() for i in range(size + 1)]
            skip = [(before[i] + after[size - i - 1]).hex() for i in range(size)] if size > TEXT_LETTERS + 1 else []
            first = [i == 0 or word[i - 1] != word[i] for i in range(len(skip))]
            count = len(whole) + len(skip)
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole + skip), pa.array([key] * count), pa.array([n] * count),
                 pa.array([False] * len(whole) + [True] * len(skip)), pa.array([False] * len(whole) + first)],
                names=["range", "id", "n", "skips", "first"])


def _ranges(words: DataFrame) -> DataFrame:
    """Every word in every range it belongs to, as MEMBER.

    ``skips`` tells whether the word has a letter at the edited place.
    ``first`` is false where that letter repeats the one before it, since
    deleting either gives the same word.
    """
    size, at = F.length("word"), F.col("at")
    before = F.substr("word", F.lit(1), at)
    whole = F.struct(F.concat(F.substr("word", at + 1), F.lit(TERMINATOR), before).alias("range"),
                     F.lit(False).alias("skips"), F.lit(False).alias("first"))
    first = (at == 0) | (F.substr("word", at, F.lit(1)) != F.substr("word", at + 1, F.lit(1)))
    skip = F.struct(F.concat(F.substr("word", at + 2), F.lit(TERMINATOR), before).alias("range"),
                    F.lit(True).alias("skips"), first.alias("first"))
    spelled = (words.filter(size <= TEXT_LETTERS + 1).select("*", F.explode(F.sequence(F.lit(0), size)).alias("at"))
               .select("id", "n", F.inline(F.filter(
                   F.array(F.when(size <= TEXT_LETTERS, whole), F.when(at < size, skip)), lambda m: m.isNotNull()))))
    digested = words.filter(size > TEXT_LETTERS).select("word", "id", "n").mapInArrow(_digest_ranges, MEMBER)
    return spelled.select("range", "id", "n", "skips", "first").union(digested)


def near_words(words: DataFrame) -> DataFrame:
    """For every id with near words their number ``n_near`` and the most frequent one, ``best`` (n, minus id)."""
    members = F.collect_list(F.struct("n", (-F.col("id")).alias("key"), "skips", "first"))
    groups = _ranges(words).groupBy("range").agg(members.alias("all")).filter(F.size("all") > 1)

    def meet(one, other):
        # A word with the letter and the one without it meet where the letter is the first of its repeats.
        return (one["key"] != other["key"]) & ((one["skips"] & other["skips"]) | one["first"] | other["first"])

    def neighbours(one):
        near = F.filter("all", lambda other: meet(one, other))
        return F.struct((-one["key"]).alias("id"), F.size(near).alias("near"), F.array_max(
            F.transform(near, lambda o: F.struct(o["n"].alias("n"), o["key"].alias("key")))).alias("best"))
    return (groups.select(F.inline(F.transform("all", neighbours))).filter("near > 0")
            .groupBy("id").agg(F.sum("near").alias("n_near"), F.max("best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that every ``id`` with a form leads to: id, root.

    Forms are ever more frequent, so there are no circles, and each round
    doubles the steps taken.
    """
    links = forms.select("id", F.col("form_id").alias("root")).checkpoint()
    while True:
        ahead = links.select(F.col("id").alias("root"), F.col("root").alias("_next"))
        links = links.join(ahead, "root", "left").select(
            "id", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        if links.filter("_moved").isEmpty():
            return links.drop("_moved")
        links = links.drop("_moved")


def group_spellings(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word of the documents with its form and root: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters with A-Z in lower case, of ``min_letters``
    or more, that occur ``min_count`` times or more.  Its form is the near word
    that occurs most often (ties: the first in code-point order), if ``ratio``
    times as often as the word itself; else form and form_n are null and, where
    nothing leads further, the word is its own root.  Only text is read: null and
    empty texts have no words, and repeated rows count each time.
    """
    # Ids follow the order of the words, so the smaller id is the first word.
    words = count_words(docs, min_letters, min_count).orderBy("word").select(
        F.monotonically_increasing_id().alias("id"), "word", "n").checkpoint()
    found = words.join(near_words(words), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.key")).alias("form_id")).checkpoint()
    forms = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    roots = (_roots(found.filter("form_id is not null")).join(
        words.select(F.col("id").alias("root"), F.col("word").alias("_root")), "root").select("id", "_root"))
    return found.join(forms, "form_id", "left").join(roots, "id", "left").select(
        "word", "form", F.coalesce("_root", "word").alias("root"), "n", "n_near", "form_n")
