"""Mix sources for training: temperature weights, realised as a budgeted stream.

A source's weight is its share of tokens to the power of an exponent between
0 (all sources alike) and 1 (as they are).  The exponent is found by
bisection: the largest one whose mixture still has the wanted entropy, raised
if a small source would have to repeat more often than allowed.  The weights
then become numbers of passes over each source within a token budget: whole
passes, and for the rest a part of the source in shuffled order.  Every block
of the resulting stream holds the sources in their proportions, permuted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Documents of all sources per bucket of the shuffled order.
BUCKET_DOCS = 2_000
STEPS = 4
PARTS = 64


def token_count(text: Column) -> Column:
    """Words of a text, as runs of non-white-space characters; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def _at(sources: DataFrame, exponents: list[float], budget: Column) -> list:
    """Entropy share and highest number of passes of the mixture for several exponents, in one job."""
    sources = sources.select("share", "tokens", F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
    power = F.pow("share", F.col("exponent"))
    sums = sources.groupBy("exponent").agg(
        F.sum(power).alias("total"), F.sum(power * F.col("exponent") * F.log("share")).alias("logs"),
        F.max(power / F.col("tokens")).alias("most"), F.count("*").alias("n"))
    entropy = (F.log("total") - F.col("logs") / F.col("total")) / F.greatest(F.log("n"), F.lit(1e-12))
    return sums.select("exponent", F.when(F.col("n") == 1, 1.0).otherwise(entropy).alias("entropy"),
                       (F.col("most") / F.col("total") * budget).alias("passes")).orderBy("exponent").collect()


def temperature_exponent(sources: DataFrame, budget: int, entropy: float, max_passes: float) -> float:
    """The largest exponent from 0 to 1 that reaches ``entropy``, or the smallest within ``max_passes``.

    Entropy is relative to equal shares (1 is most even).  It falls and the
    need to repeat falls as the exponent grows; the limit on passes wins.
    Each job tests 64 points of the interval that is left.
    """
    def search(fits, low_side: bool) -> float:
        low, high = 0.0, 1.0
        for _ in range(STEPS):
            points = [low + (high - low) * i / PARTS for i in range(PARTS + 1)]
            good = [fits(r) for r in _at(sources, points, F.lit(budget))]
            if low_side:
                last = max((i for i, g in enumerate(good) if g), default=0)
                low, high = points[last], points[min(last + 1, PARTS)]
            else:
                first = min((i for i, g in enumerate(good) if g), default=PARTS)
                low, high = points[max(first - 1, 0)], points[first]
        return low if low_side else high
    even = search(lambda r: r.entropy >= entropy, True)
    return max(even, search(lambda r: r.passes <= max_passes, False))


def _fitting(sizes: Column, space: Column) -> Column:
    """Whether each size still fits after those before it that did."""
    def add(state: Column, size: Column) -> Column:
        fits = size <= state["left"]
        return F.struct(F.when(fits, state["left"] - size).otherwise(state["left"]).alias("left"),
                        F.concat(state["fits"], F.array(fits)).alias("fits"))
    start = F.struct(space.alias("left"), F.array().cast("array<boolean>").alias("fits"))
    return F.aggregate(sizes, start, add, lambda state: state["fits"])


def mix_sources(docs: DataFrame, budget: int | None = None, entropy: float = 0.95, max_passes: float = 4.0,
                block_tokens: int = 1_000_000, seed: int = 17, carry: Sequence[str] = ()) -> DataFrame:
    """The training stream: one row per document and pass, in blocks.

    ``docs`` needs doc_id, text and source; a null source is a source of its
    own, and documents without an id take part like any other.  ``budget`` is in
    words, defaults to all words of ``docs``, and is not used up where that would
    take more than ``max_passes`` over everything.
    Returns doc_id, source, n_tokens, pass (from 0), block, position (the order
    within a block) and the columns named by ``carry``.  Documents without words
    carry no tokens and are left out.  A source's last, partial pass takes its
    documents in shuffled order, and skips those too long for what is left of
    its share, until that is filled.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    docs = (docs.select("doc_id", "source", token_count(F.col("text")).alias("n_tokens"), u.alias("_u"),
                        *[F.col(c).alias(f"_carried_{c}") for c in carry]).filter("n_tokens > 0")
            .withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
            .checkpoint())
    sources = docs.groupBy("_source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("_docs"))
    total, n_docs = (x or 0 for x in sources.agg(F.sum("tokens"), F.sum("_docs")).first())
    sources = sources.withColumn("share", F.col("tokens") / float(max(total, 1))).checkpoint()
    budget = min(total if budget is None else budget, int(total * max_passes))
    exponent = temperature_exponent(sources, budget, entropy, max_passes) if total else 1.0
    power = F.pow("share", F.lit(exponent))
    norm = sources.agg(F.sum(power)).first()[0] or 1.0
    # Whole passes over each source, and the tokens that are left for a part of it.
    target = power / norm * budget
    sources = sources.select("_source", "tokens", target.alias("_target"), F.floor(target / F.col("tokens")).alias("_whole"))
    sources = sources.withColumn("_left", F.col("_target") - F.col("_whole") * F.col("tokens")).checkpoint()

    # Tokens of a source up to each document in shuffled order: within buckets, after the sums of earlier
    # buckets; of all its documents, and of those short enough for what is left.  Documents meet their
    # source's figures by bucket, so that a large source is not one task.
    key = ["_source", "_bucket"]
    docs = docs.withColumn("_bucket", F.floor(F.col("_u") * math.ceil(n_docs / BUCKET_DOCS)))
    sums = docs.groupBy(*key).agg(F.sum("n_tokens").alias("_sum")).join(sources, "_source").checkpoint()
    docs = docs.join(sums.select(*key, "_left"), key)
    short = F.when(F.col("n_tokens") <= F.col("_left"), F.col("n_tokens"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))
    buckets = sums.join(docs.groupBy(*key).agg(F.coalesce(F.sum(short), F.lit(0)).alias("_short")), key)
    # Only the bucket in which a source's share fills up is gathered, about BUCKET_DOCS lengths at most.
    buckets = buckets.withColumn("_before", before("_sum")).withColumn("_short_before", before("_short")).withColumn(
        "_space", F.col("_left") - F.col("_short_before")).checkpoint()
    filling = (F.col("_space") > 0) & (F.col("_short") > F.col("_space"))
    lengths = (docs.filter(short.isNotNull()).join(buckets.filter(filling).select(*key, "_space"), key)
               .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("_u", "doc_id", "n_tokens"))).alias("_all"),
                                  F.first("_space").alias("_space")))
    fitting = lengths.select(*key, _fitting(F.transform("_all", lambda d: d["n_tokens"]), F.col("_space")).alias("_fits"))
    buckets = buckets.drop("_left", "_sum").join(fitting, key, "left")
    inside = Window.partitionBy(*key).orderBy("_u", "doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    docs = docs.join(buckets, key).withColumns({
        "_end": F.col("_before") + F.sum("n_tokens").over(inside),
        "_short_end": F.col("_short_before") + F.sum(short).over(inside),
        "_number": F.count(short).over(inside).cast("int")})
    extra = short.isNotNull() & F.coalesce(F.get("_fits", F.col("_number") - 1), F.col("_short") <= F.col("_space"))

    # A whole pass p puts a document's last token at p * tokens + _end of its source's stream.
    passes = F.col("_whole") + F.when(extra, 1).otherwise(0)
    stream = docs.filter(passes > 0).select("*", F.explode(F.sequence(F.lit(0).cast("long"), passes - 1)).alias("pass"))
    end = F.when(F.col("pass") < F.col("_whole"), F.col("_end")).otherwise(F.least("_short_end", "_left"))
    done = (F.col("pass") * F.col("tokens") + end) / F.col("_target")
    blocks = max(1, math.ceil(budget / block_tokens))
    return stream.select(
        "doc_id", "source", "n_tokens", "pass",
        F.least(F.floor(done * blocks), F.lit(blocks - 1)).cast("long").alias("block"),
        F.xxhash64(F.lit(seed), "pass", "_u").alias("position"), *[F.col(f"_carried_{c}").alias(c) for c in carry])
