"""Find benchmark passages in documents by winnowed fingerprints.

A window is ``window`` consecutive words of a benchmark item (a shorter item
is one window).  Both sides keep, of the ``gram``-word hashes inside each
window, only the smallest: equal windows keep the same one, so no shared
window is missed.  A document fingerprint that the benchmark may hold is then
extended to the whole windows around it, and those meet the benchmark's
windows in a join on the hash of all their words.

The benchmark's hashes reach the tasks as a bit filter of fixed size, so
nothing broadcast grows with the benchmark or the documents; a fuller filter
only lets more candidates through to the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantao.llm.textops import (
    PUNCTUATION,
    by_key,
    byte_codes,
    gram_hashes,
    hash_segments,
    sliding_argmin,
    text_bytes,
    text_groups,
    with_row_key,
)

# A filter has 16 bits for every hash, but no more than these; beyond that it lets more windows through to the join.
MOST_FILTER_BITS = 28
_WORDS = byte_codes(PUNCTUATION)


def _kept_grams(words, owner, window, gram):
    """Winnowed grams: (position of the gram, its hash) for each window of one text, distinct."""
    grams = gram_hashes(words, gram)
    picks = sliding_argmin(grams, window - gram + 1)
    inside = owner[:len(picks)] == owner[window - 1:window - 1 + len(picks)]
    at = np.unique(picks[inside])
    return at, grams[at]


def _windows_around(at, owner, n_words, window, gram):
    """Starts of all windows of one text that contain a gram at one of the positions."""
    starts = np.unique((at[:, None] - np.arange(window - gram + 1)[None, :]).ravel())
    starts = starts[(starts >= 0) & (starts + window <= n_words)]
    return starts[owner[starts] == owner[starts + window - 1]]


def _item_rows(window: int, gram: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            words, owner, _ = hash_segments(data, bounds, _WORDS)
            counts = np.bincount(owner, minlength=batch.num_rows)
            starts = np.arange(max(0, len(words) - window + 1))
            starts = starts[owner[starts] == owner[starts + window - 1]] if len(starts) else starts
            found = [(owner[starts], np.full(len(starts), window), gram_hashes(words, window)[starts], False)]
            at, kept = _kept_grams(words, owner, window, gram)
            found.append((owner[at], np.full(len(at), window), kept, True))
            first = np.concatenate([[0], np.cumsum(counts)])
            for length in range(1, window):
                short = np.flatnonzero(counts == length)
                found.append((short, np.full(len(short), length), gram_hashes(words, length)[first[short]], False))
            for text, length, value, is_gram in found:
                yield pa.record_batch({
                    "item_id": batch.column("item_id").take(pa.array(text)),
                    "words": pa.array(length.astype(np.int32)), "hash": pa.array(value.view(np.int64)),
                    "is_gram": pa.array(np.full(len(text), is_gram))})
    return rows


def _bit_filter(hashes: DataFrame) -> np.ndarray:
    """A bit per possible ending of a hash, 32 to a number."""
    size = min(MOST_FILTER_BITS, max(10, (16 * hashes.count()).bit_length()))
    slot = F.expr(f"hash & {(1 << size) - 1}")
    words = (hashes.groupBy(F.shiftright(slot, 5).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 31 as int))")).alias("bits")).toPandas())
    out = np.zeros(1 << (size - 5), dtype=np.uint32)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return out


def _may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & np.uint64(32 * len(bits) - 1)
    return (bits[(slot >> np.uint64(5)).astype(np.int64)] >> (slot & np.uint64(31)).astype(np.uint32)) & 1 == 1


def _document_rows(window: int, gram: int, short: list[int], filters):
    """Per document its word count and the windows that the benchmark may hold."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams_held, windows_held = filters.value
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for first, last in text_groups(bounds):
                words, owner, _ = hash_segments(data, bounds[first:last + 1], _WORDS)
                counts = np.bincount(owner, minlength=last - first)
                begins = np.concatenate([[0], np.cumsum(counts)])
                at, kept = _kept_grams(words, owner, window, gram)
                at = at[_may_hold(grams_held, kept)]
                starts = _windows_around(at, owner, len(words), window, gram)
                found = [(starts, window)]
                found += [(np.arange(max(0, len(words) - n + 1)), n) for n in short]
                text, start, length, value = [], [], [], []
                for position, n in found:
                    position = position[owner[position] == owner[position + n - 1]]
                    hashes = gram_hashes(words, n)[position]
                    held = _may_hold(windows_held, hashes)
                    text.append(owner[position[held]])
                    start.append(position[held] - begins[owner[position[held]]])
                    length.append(np.full(int(held.sum()), n))
                    value.append(hashes[held])
                text = np.concatenate(text)
                order = np.argsort(text, kind="stable")
                hits = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(start)[order].astype(np.int64)),
                     pa.array(np.concatenate(length)[order].astype(np.int32)),
                     pa.array(np.concatenate(value)[order].view(np.int64))], ["start", "words", "hash"])
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=last - first))])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, last - first),
                    "n_words": pa.array(counts.astype(np.int64)),
                    "windows": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), hits)})
    return rows


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """Per document the words inside benchmark windows and the items they come from.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Returns doc_id, n_words, n_hit (words inside any
    occurring window), n_items and item_ids (sorted as strings).  Null and
    wordless texts have no words and no hits; wordless items have no window;
    repeated items count once.  An item without an id marks words but is not
    listed.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").mapInArrow(
        _item_rows(window, gram),
        f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, words int, hash long, is_gram boolean",
    ).distinct().checkpoint()
    windows = items.filter(~F.col("is_gram")).drop("is_gram")
    short = [r.words for r in windows.select("words").filter(F.col("words") < window).distinct().collect()]
    filters = spark.sparkContext.broadcast((_bit_filter(items.filter("is_gram")), _bit_filter(windows)))
    scanned = docs.select("doc_id", "text").mapInArrow(
        _document_rows(window, gram, sorted(short), filters),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "windows array<struct<start: long, words: int, hash: long>>").checkpoint()
    candidates = scanned.filter(F.size("windows") > 0).select("doc_id", F.inline("windows"))
    found = candidates.join(windows.select("words", "hash").distinct(), ["words", "hash"], "left_semi")
    covered = (found.select("doc_id", F.explode(F.expr("sequence(start, start + words - 1)")).alias("word"))
               .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    listed = (found.select("doc_id", "words", "hash").distinct().join(windows, ["words", "hash"])
              .filter(F.col("item_id").isNotNull()).select("doc_id", F.col("item_id").cast("string").alias("item"))
              .distinct().groupBy("doc_id").agg(F.sort_array(F.collect_list("item")).alias("item_ids")))
    return (scanned.select("doc_id", "n_words").join(covered, "doc_id", "left").join(listed, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns; ids may be null or repeat."""
    hits = benchmark_hits(by_key(docs), benchmark, window, gram).filter("n_hit > 0").select(F.col("doc_id").alias("_key"))
    return with_row_key(docs).join(hits, "_key", "left_anti").select(*docs.columns)
