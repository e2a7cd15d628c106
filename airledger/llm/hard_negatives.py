"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are exact integer inner products. Components are scaled to whole numbers, whose matrices are
multiplied modulo a few small primes in float32: with residues of at most 125 in size every sum of
1,024 products stays below 2**24 and is exact. The Chinese remainder theorem then gives the signed
scores. As many primes are used as the longest two vectors of a block need.

Anchors and rows are dealt into blocks, and each pair of blocks is multiplied in a task of its own.
Only the best few rows of every block leave it; windows choose among them. The first pass finds the
positives, the second one the negatives within the limits that the positives' scores set.

Defined cases: rows without id, label or vector, with an empty vector, or with null or non-finite
components take no part, nor do vectors so long that a score could exceed 64 bits (a squared length
of 2**61 or more after scaling); vectors of different dimension are never compared; rows that share
a ``vec_id`` are one row, by the first of its labels and vectors in order.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import cut_lineage

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative scores between these percentages of the positive's score.
LOWEST, HIGHEST = 30, 90
ROW_BLOCK, ANCHOR_BLOCK = 20_000, 2_000
AT_ONCE = 64   # anchors of a block scored together

PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)   # their product exceeds 2**64
_EXACT = 1024


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two int64 matrices, by residues; each must fit 63 bits."""
    longest = [math.sqrt(float((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0))) for x in (a, b)]
    bound = int(longest[0] * longest[1] * (1 + 1e-9)) + 1
    value, modulus = np.zeros((len(a), len(b)), np.uint64), 1   # the score plus ``bound``, which is never negative
    for p in PRIMES:
        x, y = (((m + p // 2) % p - p // 2).astype(np.float32) for m in (a, b))
        product = np.zeros(value.shape, np.int64)
        for k in range(0, a.shape[1], _EXACT):
            product += (x[:, k:k + _EXACT] @ y[:, k:k + _EXACT].T).astype(np.int64)
        digit = (product + bound % p - (value % np.uint64(p)).astype(np.int64)) * pow(modulus, -1, p) % p
        value += digit.astype(np.uint64) * np.uint64(modulus % 2**64)
        modulus *= p
        if modulus > 2 * bound:
            break
    return (value - np.uint64(bound)).view(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores among the masked ones, ties by smaller id."""
    at = np.flatnonzero(among)
    if len(at) > n:
        at = at[scores[at] >= np.partition(scores[at], len(at) - n)[len(at) - n]]
    return at[np.lexsort((ids[at], -scores[at]))][:n]


def _scored(anchors: pd.DataFrame, rows: pd.DataFrame):
    """Each anchor with its scores for all ``rows``."""
    if len(anchors) and len(rows):
        x, y = (np.stack(side["units"].to_numpy()) for side in (anchors, rows))
        for k in range(0, len(x), AT_ONCE):
            yield from zip(anchors.iloc[k:k + AT_ONCE].itertuples(), exact_scores(x[k:k + AT_ONCE], y))


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    ids, labels, found = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), []
    for anchor, scores in _scored(anchors, rows):
        best = _best(scores, ids, (labels == anchor.label) & (ids != anchor.vec_id), POSITIVES)
        found += zip([anchor.vec_id] * len(best), ids[best], scores[best])
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    ids, labels, found = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), []
    for anchor, scores in _scored(anchors, rows):
        other = labels != anchor.label
        for positive in anchor.positives:
            score = int(positive["positive_score"])
            low, high = -(-LOWEST * score // 100), HIGHEST * score // 100
            best = _best(scores, ids, other & (scores >= low) & (scores <= high), NEGATIVES)
            found += zip([anchor.vec_id] * len(best), [positive["positive_id"]] * len(best), [score] * len(best), ids[best], scores[best])
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of the rows of ``vectors (vec_id, label, embedding)`` that ``is_anchor`` selects.

    An anchor's positives are the ``POSITIVES`` best rows of its label. One row per anchor,
    positive and negative: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, at most ``NEGATIVES`` for each positive.
    """
    value = F.col("embedding")
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                            value.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
        & F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & (F.aggregate(value, F.lit(0.0), lambda s, v: s + (v * SCALE) * (v * SCALE)) < 2.0**61))
    usable = usable.select("vec_id", "label", F.transform(value, lambda v: F.floor(v * SCALE).cast("long")).alias("units"))
    usable = cut_lineage(usable.groupBy("vec_id").agg(F.min(F.struct("label", "units")).alias("first"))
                         .select("vec_id", "first.*", F.size("first.units").alias("dims")))
    sizes = usable.agg(F.count("*"), F.count_if(is_anchor)).first()
    row_blocks, anchor_blocks = (max(1, math.ceil(n / size)) for n, size in zip(sizes, (ROW_BLOCK, ANCHOR_BLOCK)))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    rows = usable.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    pair = ["dims", "row_block", "anchor_block"]

    def multiplied(anchors: DataFrame, function, schema: str) -> DataFrame:
        dealt = anchors.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks))
        return dealt.groupBy(*pair).cogroup(rows.groupBy(*pair)).applyInPandas(function, schema)

    anchors = usable.where(is_anchor).select(*[F.col(c).alias(c) for c in usable.columns])   # apart from ``rows``
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (multiplied(anchors, _positives, "anchor_id long, positive_id long, positive_score long")
                 .withColumn("place", F.row_number().over(order)).where(F.col("place") <= POSITIVES)
                 .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    found = multiplied(anchors.join(cut_lineage(positives), "vec_id"), _negatives,
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
