"""Mine hard negatives: rows of other labels that are similar to an anchor, but less than its positives.

The rows are dealt into shards of bounded size, and each task grows a multiway
tree over its shard.  A node has some split rows; every other row belongs to
the nearest one, so hyperplanes part the subtrees.  Each split row stores the
smallest and largest distance to every subtree.  A window of wanted scores is a
ring around the anchor, and a subtree whose distances to any split row cannot
meet that ring is skipped.  What remains ends in leaves, which are compared
exactly, so the result is that of a full comparison.

Scores are inner products.  One extra component gives all rows the same length,
which turns an inner product into a distance that obeys the triangle inequality.

Anchors stream through the tasks in batches; each shard returns its best few
per anchor and window, and those are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VALUES = 1 << 23   # components of all rows of a shard together
LEAF_ROWS = 512
WAYS = 16
FOUND = "anchor_id long, slot int, score long, vec_id long"


class WindowTree:
    """A multiway hyperplane tree that finds the highest scores within windows.

    ``longest`` is the largest squared length of any row.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, longest
        self.extra = np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64), 0))
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        splits = rows[np.linspace(0, len(rows) - 1, WAYS).astype(np.int64)]
        products = self.vectors[rows] @ self.vectors[splits].T + np.outer(self.extra[rows], self.extra[splits])
        apart = np.sqrt(np.maximum(2 * self.longest - 2 * products, 0))
        nearest = apart.argmin(axis=1)
        parts = [np.flatnonzero(nearest == way) for way in range(WAYS)]
        # Copies of one row cannot be parted; they become one large leaf.
        if max(map(len, parts)) > 0.9 * len(rows):
            return rows
        return splits, [(apart[part].min(axis=0), apart[part].max(axis=0), self._grow(rows[part]))
                        for part in parts if len(part)]

    def search(self, ids, labels, vectors, lows, highs, same_label: bool, best: int) -> tuple[np.ndarray, ...]:
        """The ``best`` highest scores of every anchor in each of its windows: anchor, window, score, row.

        ``lows`` and ``highs`` bound the windows, one column per window.
        Equal scores go by smaller id.  Only rows of the anchor's own label
        count, or only those of others; an anchor never finds itself.
        """
        return _Search(self, ids, labels, vectors, lows.copy(), highs, same_label, best).run()


class _Search:
    def __init__(self, tree, ids, labels, vectors, lows, highs, same_label, best):
        self.tree, self.ids, self.labels, self.vectors = tree, ids, labels, vectors
        self.lows, self.highs, self.same_label, self.best = lows, highs, same_label, best
        # Squared distance of an anchor to a row is this minus twice their score.
        self.base = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64) + tree.longest
        self.slack = 1e-4 * np.sqrt(tree.longest) + 1e-9
        self.held = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        self.new, self.waiting = [], 0

    def run(self) -> tuple[np.ndarray, ...]:
        self._visit(self.tree.root, np.flatnonzero((self.lows <= self.highs).any(axis=1)))
        self._keep_best()
        group, score, row = self.held
        return group // self.lows.shape[1], group % self.lows.shape[1], score, row

    def _visit(self, node, anchors: np.ndarray) -> None:
        if not len(anchors):
            return
        if isinstance(node, np.ndarray):
            for at in range(0, len(node), LEAF_ROWS):
                self._compare(node[at:at + LEAF_ROWS], anchors)
            return
        splits, children = node
        products = self.vectors[anchors] @ self.tree.vectors[splits].T
        away = np.sqrt(np.maximum(self.base[anchors, None] - 2 * products, 0))
        inner = np.sqrt(np.maximum(self.base[anchors] - 2 * self.highs[anchors].max(axis=1), 0))[:, None] - self.slack
        for nearest, farthest, child in children:
            # Lower bounds rise while better rows are found, so the outer ring shrinks.
            lowest = self.lows[anchors].min(axis=1)
            outer = np.sqrt(np.maximum(self.base[anchors] - 2 * lowest, 0))[:, None] + self.slack
            meets = (nearest - away <= outer) & (away - farthest <= outer) & (away + farthest >= inner)
            self._visit(child, anchors[meets.all(axis=1)])

    def _compare(self, rows: np.ndarray, anchors: np.ndarray) -> None:
        tree = self.tree
        scores = self.vectors[anchors] @ tree.vectors[rows].T
        low, high = self.lows[anchors].min(axis=1), self.highs[anchors].max(axis=1)
        a, r = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
        score, a, r = scores[a, r], anchors[a], rows[r]
        fits = ((self.labels[a] == tree.labels[r]) == self.same_label) & (self.ids[a] != tree.ids[r])
        score, a, r = score[fits], a[fits], r[fits]
        slots = self.lows.shape[1]
        for slot in range(slots):
            inside = (score >= self.lows[a, slot]) & (score <= self.highs[a, slot])
            self.new.append((a[inside] * slots + slot, score[inside].astype(np.float64), r[inside]))
            self.waiting += len(self.new[-1][0])
        if self.waiting > len(self.held[0]) + 10_000:
            self._keep_best()

    def _keep_best(self) -> None:
        group, score, row = (np.concatenate(parts) for parts in zip(self.held, *self.new))
        order = np.lexsort((self.tree.ids[row], -score, group))
        group, score, row = group[order], score[order], row[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        full = group[rank == self.best - 1]
        self.lows.flat[full] = np.maximum(self.lows.flat[full], score[rank == self.best - 1])
        kept = rank < self.best
        self.held, self.new, self.waiting = (group[kept], score[kept], row[kept]), [], 0


def _matrix(column: pa.Array, width: int, dtype) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _search_shard(width: int, longest: float, slots: int, same_label: bool, best: int):
    """A task: its rows come first and make the tree, then its anchors stream through."""
    dtype = np.float32 if longest < 1 << 24 else np.float64   # exact for whole numbers up to here

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, tree = [], None
        for batch in batches:
            is_anchor = batch["is_anchor"].to_numpy(zero_copy_only=False)
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            vectors = _matrix(batch["vector"], width, dtype)
            if tree is None:
                parts.append((ids[~is_anchor], labels[~is_anchor], vectors[~is_anchor]))
            if not is_anchor.any():
                continue
            if tree is None:
                own_ids, own_labels, own_vectors = (np.concatenate(p) for p in zip(*parts))
                once = np.unique(own_ids, return_index=True)[1]
                tree, parts = WindowTree(own_ids[once], own_labels[once], own_vectors[once], longest), []
            lows, highs = (_matrix(batch[name], slots, np.float64)[is_anchor] for name in ("lows", "highs"))
            anchor, slot, score, row = tree.search(ids[is_anchor], labels[is_anchor], vectors[is_anchor],
                                                   lows, highs, same_label, best)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[is_anchor][anchor]), pa.array(slot.astype(np.int32)), pa.array(score.astype(np.int64)),
                 pa.array(tree.ids[row])], names=["anchor_id", "slot", "score", "vec_id"])
    return run


def _search(rows: DataFrame, anchors: DataFrame, sizes, slots: int, same_label: bool, best: int) -> DataFrame:
    """The ``best`` rows of all shards per anchor and window, as FOUND, with their ``rank``."""
    shards = -(-sizes.n * max(sizes.width, 1) // SHARD_VALUES)
    none = F.array().cast("array<double>")
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                        F.lit(False).alias("is_anchor"), "vec_id", "label", "vector",
                        none.alias("lows"), none.alias("highs"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                           F.lit(True).alias("is_anchor"), "vec_id", "label", "vector", "lows", "highs")
    found = (dealt.union(asked).repartitionById(shards, "shard")
             .sortWithinPartitions("is_anchor", "vec_id", "label", "vector")
             .mapInArrow(_search_shard(sizes.width, sizes.longest, slots, same_label, best), FOUND))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its positives, the most similar rows of other labels below a share of that score.

    ``rows`` has vec_id, label (both whole numbers) and embedding.  Components
    are multiplied by ``scale`` and rounded down, and scores are inner products
    of these whole numbers, exact as long as no squared length reaches 2^53.  An
    anchor's positives are its most similar other rows of the same label.  Their
    negatives score from ``low_percent`` to ``high_percent`` of the positive's
    score.  Equal scores go by smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows take no part if their id, label, vector or any
    component is null, or a component is not finite.  Missing components of
    shorter vectors count as zero.  Of rows with equal ids the one of smallest
    label and then vector takes part.  Other columns are ignored.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        is_anchor.alias("_anchor"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sizes = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"),
                     F.max(length).alias("longest")).first()
    if not sizes.n:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    first = F.min(F.struct("label", "vector")).alias("_first")
    anchors = rows.filter("_anchor").groupBy("vec_id").agg(first).select("vec_id", "_first.*").checkpoint()

    everything = [F.array(F.lit(bound)).alias(name) for name, bound in
                  (("lows", float("-inf")), ("highs", float("inf")))]
    pairs = _search(rows, anchors.select("*", *everything), sizes, 1, True, positives).select(
        F.col("anchor_id"), (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")).checkpoint()

    def share(percent: int, up: bool) -> Column:
        """A whole percentage of the score, rounded up or down to a whole number without loss."""
        part = F.col("positive_score") * percent
        return (part + F.pmod(-part, F.lit(100)) if up else part - F.pmod(part, F.lit(100))) / 100
    windows = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(
        F.struct("slot", share(low_percent, True).alias("low"), share(high_percent, False).alias("high")))).alias("_w"))

    # Anchors with fewer positives leave their last windows empty.
    def bounds(name: str, unused: float) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(positives - 1)),
                           lambda i: F.coalesce(F.get("_w", i)[name], F.lit(unused)))
    asked = anchors.join(windows, "vec_id").select(
        "vec_id", "label", "vector", bounds("low", float("inf")).alias("lows"),
        bounds("high", float("-inf")).alias("highs"))
    found = _search(rows, asked, sizes, positives, False, negatives)
    return found.join(pairs, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
