"""Remove text that repeats earlier text, byte for byte, anywhere in the corpus.

A byte goes if a string of ``length`` bytes covers it that also starts
earlier: in a document with a smaller id, or further up in the same one.

Sorting every suffix of the corpus is not needed for that.  Windows are told
apart by hashes at sampled positions: each ``length``-byte window is represented by the sampled
position inside it (its smallest hash of GRAM bytes, the same one in equal
windows).  Consecutive windows with one representative form a run, about one
per 35 bytes.  Runs are brought together by Spark's external sort: of runs with
the same whole text, all but the first are repeats.  A run that shares only its
sampled gram with another text is divided and compared again, first in blocks
of BLOCK windows and then window by window.  A block is its windows' common
core and the few bytes to either side, so the last step needs no text.

At each step a batch settles what it can see alone before the shuffle: of one text it
sends its first run, of one gram two runs.  A passage that stands in every
document thus reaches a sort task a few times per batch, not per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantao.llm.textops import (
    RangeHashes,
    byte_codes,
    mix,
    powers,
    sliding_argmin,
    text_bytes,
    text_pieces,
)

GRAM = 32
BLOCK = 8
_BYTES = byte_codes(fold_case=False)


def _byte_grams(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from every position, by doubling."""
    values, span = _BYTES[data], 1
    while span < GRAM and len(values) > span:
        values = values[:-span] * powers(np.uint64(0xD6E8FEB86659FD93), span + 1)[-1] + values[span:]
        span *= 2
    return mix(values) if span == GRAM else values[:0]


def _runs(data, ends, length):
    """Runs of windows with one representative: start, number of windows, bytes before it, its hash, the text's."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    grams = _byte_grams(data)
    picks = sliding_argmin(grams, length - GRAM + 1)
    picks[np.repeat(ends, np.diff(ends, prepend=0))[:len(picks)] - np.arange(len(picks)) < length] = -1
    cuts = np.flatnonzero(np.diff(picks, prepend=-2))
    sizes = np.diff(cuts, append=len(picks))
    inside = picks[cuts] >= 0
    start, size = cuts[inside], sizes[inside]
    texts = RangeHashes(data, _BYTES).of(start, start + size + length - 1)
    return start, size, picks[start] - start, grams[picks[start]], texts


def _later(doc, start, text):
    """Which entries have the same text as an earlier entry of the batch."""
    order = np.lexsort((start, doc, text))
    same = text[order][1:] == text[order][:-1]
    firsts = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(order)), 0))
    first = order[firsts]
    out = np.zeros(len(order), dtype=bool)
    out[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return out


# What is known of a run before the shuffle.
_COMPARE, _REPEATED, _UNSURE = 0, 1, 2
_ROW = "doc_id long, start long, windows int, gram long, text long, state int"


def _rows(doc, start, size, gram, text, state, **more):
    """An Arrow batch of runs; repeats that touch each other become one row.

    Runs that need no comparison get keys of their own, so they spread evenly.
    """
    order = np.flatnonzero(state == _REPEATED)
    order = order[np.lexsort((start[order], doc[order]))]
    d, s, e = doc[order], start[order], start[order] + size[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (d[1:] != d[:-1]) | (s[1:] > e[:-1])
    at = np.flatnonzero(new)
    taken = np.concatenate([np.flatnonzero(state != _REPEATED), order[at]])
    size, known, doc, start = size[taken], state[taken], doc[taken], start[taken]
    if len(at):
        size[-len(at):] = np.maximum.reduceat(e, at) - s[at]
    own = mix(mix(doc.astype(np.uint64)) + start.astype(np.uint64))
    return pa.record_batch({
        "doc_id": pa.array(doc), "start": pa.array(start), "windows": pa.array(size.astype(np.int32)),
        "gram": pa.array(np.where(known == _COMPARE, gram[taken], own).view(np.int64)),
        "text": pa.array(text[taken].view(np.int64)), "state": pa.array(known.astype(np.int32)),
        **{name: pa.array(values[taken]) for name, values in more.items()}})


def _crowded(gram, state):
    """Runs still to compare whose gram two other such runs of the batch have: these two speak for all."""
    at = np.flatnonzero(state == _COMPARE)
    order = at[np.argsort(gram[at], kind="stable")]
    out = np.zeros(len(gram), dtype=bool)
    out[order[2:]] = gram[order[2:]] == gram[order[:-2]]
    return out


def _settled(doc, start, gram, text):
    """What a batch can tell of its runs by itself."""
    state = np.where(_later(doc, start, mix(gram) + text), _REPEATED, _COMPARE)
    state[_crowded(gram, state)] = _UNSURE
    return state


def _find_runs(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            data, bounds = text_bytes(batch.column("text"))
            found = []
            for first, last, low, high in text_pieces(bounds, length - 1):
                ends = np.minimum(bounds[first + 1:last + 1], high) - low
                start, size, before, gram, text = _runs(data[low:high], ends, length)
                owner = first + np.searchsorted(ends, start, side="right")
                found.append((ids[owner], start + low - bounds[owner], size, before, gram, text))
            if found:
                doc, start, size, before, gram, text = map(np.concatenate, zip(*found))
                yield _rows(doc, start, size, gram, text, _settled(doc, start, gram, text),
                            before=before.astype(np.int32))
    return rows


def _side(data, edge, step, count):
    """Up to BLOCK - 1 bytes beside a core as one number, the nearest lowest; ``count`` of them are needed."""
    out = np.zeros(len(edge), np.uint64)
    for i in range(BLOCK - 1):
        inside = count > i
        out[inside] |= data[edge[inside] + step * i].astype(np.uint64) << np.uint64(8 * i)
    return out


def _find_blocks(length: int):
    """Divide the listed runs of each text into blocks, counted from the representative."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            data, bounds = text_bytes(batch.column("text"))
            runs = batch.column("runs")
            start, size, before = (runs.flatten().field(i).to_numpy() for i in range(3))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(runs.offsets.to_numpy()))
            nearest, farthest = before - size + 1, before
            blocks = farthest // BLOCK - nearest // BLOCK + 1
            which = np.repeat(np.arange(len(size)), blocks)
            block = (nearest // BLOCK)[which] + _count_up(blocks)
            low = np.maximum(nearest[which] - block * BLOCK, 0)
            high = np.minimum(farthest[which] - block * BLOCK, BLOCK - 1)
            core = bounds[owner[which]] + (start + before)[which] - block * BLOCK
            order = np.argsort(core, kind="stable")
            core, low, high, owner = core[order], low[order], high[order], owner[which][order]
            size = length - BLOCK + 1
            gram = np.zeros(len(core), np.uint64)
            for _, _, first, last in text_pieces(bounds, length):
                a, b = np.searchsorted(core, [first, last - size + 1])
                if b > a:
                    at = core[a:b] - first
                    gram[a:b] = RangeHashes(data[first:last], _BYTES).of(at, at + size)
            left, right = _side(data, core - 1, -1, high), _side(data, core + size, 1, BLOCK - 1 - low)
            doc, start = ids[owner], core - high - bounds[owner]
            text = mix(mix(left + low.astype(np.uint64)) + right)
            yield _rows(doc, start, high - low + 1, gram, text, _settled(doc, start, gram, text),
                        core=gram.view(np.int64), left=left.view(np.int64), right=right.view(np.int64),
                        low=low.astype(np.int32))
    return rows


def _find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of blocks: a core with some bytes to the left and the rest to the right."""
    for batch in batches:
        doc, start, size, core, left, right, low = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        which, step = np.repeat(np.arange(len(size)), size), _count_up(size)
        on_left = (low + size - 1)[which] - step
        def nearest(side, count):
            return side.view(np.uint64)[which] & ((np.uint64(1) << (8 * count).astype(np.uint64)) - np.uint64(1))
        gram = mix(core.view(np.uint64)[which] + mix(nearest(left, on_left) + np.uint64(1)))
        text = mix(nearest(right, BLOCK - 1 - on_left) * np.uint64(BLOCK) + on_left.astype(np.uint64))
        gram = mix(gram + text)
        doc, start = doc[which], start[which] + step
        state = np.where(_later(doc, start, gram), _REPEATED, _COMPARE)
        yield _rows(doc, start, np.ones(len(start), np.int64), gram, text, state)


def _count_up(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _cut(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            runs = batch.column("runs")
            offsets = runs.offsets.to_numpy()
            flat = runs.flatten()
            starts, sizes = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            offsets = offsets - offsets[0]
            removed, spans, kept = [], [], []
            for i in range(batch.num_rows):
                text = data[bounds[i]:bounds[i + 1]]
                order = np.argsort(starts[offsets[i]:offsets[i + 1]], kind="stable") + offsets[i]
                pieces, at, gone, n = [], 0, 0, 0
                last = None
                for s, e in zip(starts[order].tolist(), (starts[order] + sizes[order] + length - 1).tolist()):
                    if last is None or s > last:
                        n += 1
                        pieces.append(text[at:s])
                    gone += max(0, e - max(s, at))
                    at = last = max(at, e)
                pieces.append(text[at:])
                removed.append(gone)
                spans.append(n)
                kept.append(b"".join(p.tobytes() for p in pieces))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(np.diff(bounds)),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary())})
    return rows


def _compared(runs: DataFrame) -> DataFrame:
    """Settle the runs: repeated, unsure (another text shares the gram), or neither."""
    here = F.struct("doc_id", "start")
    same_text = Window.partitionBy("gram", "text")
    others = F.count("*").over(Window.partitionBy("gram")) > F.col("_alike")
    return (runs.repartition("gram").withColumn("_first", F.min(here).over(same_text))
            .withColumn("_alike", F.count("*").over(same_text))
            .withColumn("repeated", (F.col("state") == _REPEATED) | (here > F.col("_first")))
            .withColumn("unsure", ~F.col("repeated") & ((F.col("state") == _UNSURE) | others)))


def _with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Every text with the list of its runs."""
    listed = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "before")).alias("runs"))
    none = F.array().cast("array<struct<start: bigint, windows: int, before: int>>")
    return texts.join(listed, "doc_id", "left").withColumn("runs", F.coalesce("runs", none))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts earlier.

    ``docs`` needs an integer doc_id and text; other columns are ignored.
    Texts are compared as UTF-8 bytes, as they came in, and matches never
    cross documents.  Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept (the remaining bytes; a cut may fall inside a
    character).  A null text is empty.  Rows that repeat a doc_id are one
    document given twice and do not remove each other.
    """
    texts = docs.select("doc_id", "text")
    runs = (_compared(texts.mapInArrow(_find_runs(length), f"{_ROW}, before int")).filter("repeated or unsure")
            .select("doc_id", "start", "windows", "before", "repeated").checkpoint())
    blocks = _compared(_with_runs(texts, runs.filter("not repeated")).mapInArrow(
        _find_blocks(length), f"{_ROW}, core long, left long, right long, low int"))
    windows = _compared(blocks.filter("unsure").select("doc_id", "start", "windows", "core", "left", "right", "low")
                        .mapInArrow(_find_windows, _ROW))
    repeated = runs.filter("repeated").drop("repeated")
    for found in (blocks, windows):
        repeated = repeated.union(found.filter("repeated").select("doc_id", "start", "windows", F.lit(0)))
    return _with_runs(texts, repeated).mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
