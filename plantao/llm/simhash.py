"""Near duplicates by SimHash fingerprints and vantage-point partitioning.

Distinct fingerprints are dealt to shards by vantage-point trees.  Each level of
a tree has one vantage point, a fingerprint of the corpus, and splits at the
median Hamming distance to it.  Close pairs that a boundary parts would have to
be looked for on both sides, and copies for that multiply with depth.  So the
64 bits are cut into ``max_bits`` + 1 parts with one tree each, which measures
distance on its part alone: a pair within ``max_bits`` agrees wholly on some
part, is equally far from every vantage point there, and is never parted.
Inside a shard the triangle inequality on the full distance to a vantage point
prunes most comparisons.

A shard reports one link per fingerprint to its local group, never all pairs.
Near copies of one text can crowd a shard that no vantage point splits.  Those
fingerprints are linked through the values one bit away from them instead:
two of them share such a value exactly if at most two bits differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantao.llm.components import connected_components
from plantao.llm.textops import by_key, text_bytes, with_row_key

SHARD_ROWS = 2048
CROWDED_ROWS = 16384
COMPARED_AT_ONCE = 1 << 21
_HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: bit by bit, whether over half of its shingles' XXH64 values have it set."""
    words = text.lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    ones, total = np.zeros(64, np.int64), len(words) - shingle + 1
    for at in range(0, total, _HASHES_AT_ONCE):
        part = words[at:at + _HASHES_AT_ONCE + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the 64-bit fingerprint of every text; no words: zero.

    Words are runs of non-white-space bytes with A-Z lower-cased; a text with
    fewer words than ``shingle`` is hashed whole.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            values = [text_fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(values, pa.int64())})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, fingerprint long")


def _bit_parts(n: int) -> list[int]:
    """Masks of n disjoint parts of the 64 bits, interleaved."""
    return [sum(1 << bit for bit in range(part, 64, n)) for part in range(n)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _dealt(points: list[int], masks: list[int], medians: list[list[int]]):
    """Deal every fingerprint to one shard of each tree."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for tree, mask in enumerate(masks):
                shard = np.full(len(values), tree, np.int64)
                for point, median in zip(points, medians[tree]):
                    away = np.bitwise_count((values ^ np.uint64(point % (1 << 64))) & np.uint64(mask))
                    shard = 2 * shard + (away > median)
                yield pa.record_batch({"tree": pa.array(np.full(len(values), tree, np.int32)),
                                       "shard": pa.array(shard), "fingerprint": batch.column("fingerprint")})
    return rows


def _join_groups(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of linked members; a group is named by its smallest member."""
    while True:
        a, b = group[left], group[right]
        apart = a != b
        if not apart.any():
            return group
        left, right = left[apart], right[apart]
        np.minimum.at(group, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(group, group[group]):
            group = group[group]


def _shard_links(max_bits: int):
    """Link every fingerprint of a shard to the smallest one of its local group."""
    def links(frame: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(frame["fingerprint"].to_numpy()).view(np.uint64)
        away = np.bitwise_count(values ^ values[0]).astype(np.int64)
        order = np.argsort(away, kind="stable")
        edges = np.searchsorted(away[order], np.arange(66 + max_bits))
        group = np.arange(len(values))
        for d in np.unique(away):
            near = order[edges[d]:edges[d + max_bits + 1]]
            rows = order[edges[d]:edges[d + 1]]
            step = max(1, COMPARED_AT_ONCE // len(near))
            for at in range(0, len(rows), step):
                part = rows[at:at + step]
                i, j = np.nonzero(np.bitwise_count(values[part][:, None] ^ values[near][None, :]) <= max_bits)
                group = _join_groups(group, part[i], near[j])
        linked = group != np.arange(len(values))
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[group[linked]].view(np.int64)})
    return links


def close_links(values: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links a, b that connect all distinct fingerprints at most ``max_bits`` (1 or 2) apart.

    The links span the same groups as all close pairs do, but a group of n
    fingerprints has about n links.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    count = values.count()
    depth = max(0, math.ceil(math.log(max(1, count) / SHARD_ROWS) / math.log(1 / 0.6)))
    points = [r.fingerprint for r in values.orderBy(F.xxhash64("fingerprint")).limit(depth).collect()]
    masks = _bit_parts(max_bits + 1)
    away = [F.percentile_approx(F.bit_count((F.col("fingerprint").bitwiseXOR(F.lit(p))).bitwiseAND(F.lit(_signed(m)))),
                                0.5).alias(f"_{t}_{i}") for t, m in enumerate(masks) for i, p in enumerate(points)]
    medians = list(values.agg(*away).first()) if points and count else []
    medians = [medians[t * len(points):(t + 1) * len(points)] for t in range(len(masks))]
    shards = values.mapInArrow(_dealt(points, masks, medians), "tree int, shard long, fingerprint long")
    key = ["tree", "shard"]
    crowded = shards.groupBy(key).count().filter(F.col("count") > CROWDED_ROWS).select(key).checkpoint()
    links = (shards.join(crowded, key, "left_anti").groupBy(key)
             .applyInPandas(_shard_links(max_bits), "a long, b long"))
    if crowded.isEmpty():
        return links
    dense = shards.join(crowded, key, "left_semi").select("fingerprint").distinct()
    flipped = [F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)]
    if max_bits == 2:
        keys = F.array(F.col("fingerprint"), *flipped)
        near = dense.select("fingerprint", F.explode(keys).alias("_value"), F.lit(0).alias("_bit"))
    else:
        keys = F.array(*[F.struct(F.least("fingerprint", f).alias("_value"), F.lit(i).alias("_bit"))
                         for i, f in enumerate(flipped)])
        near = dense.select("fingerprint", F.inline(keys))
    first = near.groupBy("_value", "_bit").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("_b"))
    close = (near.join(first.filter("a <> _b"), ["_value", "_bit"]).filter("fingerprint <> a")
             .select("a", F.col("fingerprint").alias("b")).distinct())
    return links.unionByName(close)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints link at ``max_bits`` or fewer differing bits.

    Returns doc_id, fingerprint and component_id, the smallest doc_id
    reachable over links.  Null, empty and wordless texts have fingerprint
    zero and link like any other.  Equal texts share one fingerprint, which
    is compared once however many documents carry it.
    """
    found = fingerprints(docs, shingle).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")).checkpoint()
    groups = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    first = (distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("component")))
    of_group = first.groupBy("component").agg(F.min("_first").alias("component_id"))
    ids = first.join(of_group, "component").select("fingerprint", "component_id")
    return found.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all its columns.

    Documents without an id are kept only where no other of their group has one.
    """
    groups = near_duplicates(by_key(docs), shingle, max_bits)
    keep = groups.filter(F.col("doc_id") == F.col("component_id")).groupBy(F.col("doc_id").alias("_key")).agg(
        F.count("*").alias("_copies")).checkpoint()
    kept = with_row_key(docs).join(keep.select("_key"), "_key", "left_semi")
    if not keep.filter("_copies > 1").isEmpty():
        kept = kept.dropDuplicates(["_key"])
    return kept.select(*docs.columns)
