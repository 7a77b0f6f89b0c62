"""Vectorised helpers over whole Arrow batches of texts, and over numpy hashes.

Texts stay as one UTF-8 byte buffer with offsets, as Arrow delivers them, so
a task holds a batch once and never a Python object per word.  Work arrays
cover about a megabyte of text at a time, whatever the length of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {}


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with ``_key``, which tells them apart even where ids are null or repeat.

    Equal keys mean equal id and text.  A key is never null, and documents with
    an id come first in its order.
    """
    return docs.withColumn("_key", F.struct(
        F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("text")))


def by_key(docs: DataFrame) -> DataFrame:
    """Texts with their key in place of the id, for operators that report per doc_id."""
    return with_row_key(docs).select(F.col("_key").alias("doc_id"), "text")


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_codes(separators: str = "", fold_case: bool = True) -> np.ndarray:
    """A 64-bit code per byte; separators get 0, and A-Z the codes of a-z if folded."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[[ord(c) for c in separators]] = 0
    return codes


# Characters that separate words: white space only, or all ASCII but letters and digits.
WHITE_SPACE = " \t\n\v\f\r"
PUNCTUATION = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def powers(base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[int(base)] = np.multiply.accumulate(steps)
    return have[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts (null: an empty text)."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if column.null_count:
        return text_bytes(column.fill_null(""))
    return raw, bounds


def text_groups(bounds: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes together, one text at least."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def hash_segments(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash every maximal run of non-separator bytes of some texts.

    Returns the hashes in order, the index of the text each belongs to and
    the byte at which each starts.
    Runs never cross texts.  A text longer than a piece is cut at separators.
    """
    hashes, begins_at = [], []
    start, end = int(bounds[0]), int(bounds[-1])
    while start < end:
        stop = min(start + PIECE_BYTES, end)
        part = codes[data[start:stop]]
        if stop < end:
            gaps = np.flatnonzero(part == 0)
            if len(gaps):
                stop = start + int(gaps[-1]) + 1
                part = part[:stop - start]
            else:
                more = np.flatnonzero(codes[data[stop:end]] == 0)
                stop = stop + int(more[0]) + 1 if len(more) else end
                part = codes[data[start:stop]]
        filled = part != 0
        begins = filled.copy()
        begins[1:] &= ~filled[:-1]
        cuts = bounds[(bounds > start) & (bounds < stop)] - start
        begins[cuts] = filled[cuts]
        at = np.flatnonzero(begins)
        if len(at):
            sums = np.add.reduceat(part * powers(_BASE, len(part)), at)
            hashes.append(mix(sums * powers(_BASE_INVERSE, len(part))[at]))
            begins_at.append(at + start)
        start = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.concatenate(begins_at)
    return np.concatenate(hashes), np.searchsorted(bounds, starts, side="right") - 1, starts


def gram_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive hashes, by its first position."""
    size = len(items) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(size, n, dtype=np.uint64)
    for i in range(n):
        total = total * _BASE + items[i:i + size]
    return mix(total)


def text_pieces(bounds: np.ndarray, overlap: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut a batch of texts into pieces of about a megabyte: (first text, last, first byte, last).

    A piece holds several whole texts, or a part of one long text together
    with the ``overlap`` bytes after it.
    """
    for first, last in text_groups(bounds):
        low, end = int(bounds[first]), int(bounds[last])
        while last == first + 1 and end - low > PIECE_BYTES + overlap:
            yield first, last, low, low + PIECE_BYTES + overlap
            low += PIECE_BYTES
        yield first, last, low, end


# Bits of a sliding window's key that hold the position; the same everywhere, so that
# equal texts get equal choices wherever they stand.
_POSITION_BITS = np.uint64(28)


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in every window of ``width`` values.

    The upper 36 bits of a value decide; the leftmost of equals is taken.
    """
    size = len(values) - width + 1
    if size <= 0:
        return np.zeros(0, np.int64)
    keys = ((values >> _POSITION_BITS) << _POSITION_BITS) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    if span < width:
        keys = np.minimum(keys[:size], keys[width - span:width - span + size])
    return (keys[:size] & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)


class RangeHashes:
    """Hashes of any byte ranges of one piece of text, from one running sum."""

    def __init__(self, data: np.ndarray, codes: np.ndarray):
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(codes[data] * powers(_BASE, len(data)))])
        self.inverse = powers(_BASE_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))
