"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its ``NEAREST`` closest reference points (pivots) and stored in the
list of each of them. Vectors meeting in a list are candidates when they share at least
``SHARED`` pivots; candidates are verified by their cosine in double precision. Pivots are
drawn by hash from the vectors, about the square root of their number, so lists stay short as
the table grows; every vector is indexed. A drawn vector closer than ``APART`` to a pivot is
skipped: otherwise a large cluster supplies many pivots, and its members, each with other
nearest ones, rarely meet. Vectors that leave too few pivots, as they all point much the same
way, share one list.

Long lists are cut into blocks of about ``BLOCK`` vectors, and pairs of blocks are compared in
separate tasks. Of each comparison only link counts and a spanning set of links leave the task.

Defined cases: a vector that is null, of length zero, or holds null, NaN or infinite components
links with nothing, nor do vectors of different dimension; equal vectors are compared once and
count as links of each other; rows that share a ``vec_id`` are one vector, by the first of its
values in order; rows without ``vec_id`` are returned unlinked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.components import components
from ..session import cut_lineage
from .links import smallest_reached

COSINE = 0.95
NEAREST, SHARED = 6, 2
APART = 0.8   # cosine
BLOCK = 1000


def _rows(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_numpy()).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)   # huge and tiny components keep their direction
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _spread(points: np.ndarray) -> np.ndarray:
    """The points in order, without those closer than ``APART`` to one before them that stays."""
    kept, n = np.empty_like(points), 0
    for point in points:
        if not (kept[:n] @ point > APART).any():
            kept[n] = point
            n += 1
    return kept[:n]


def _lists(distinct: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """``(vec_id, copies, embedding, nearest)``: each vector with its sorted nearest pivots."""
    shared = distinct.sparkSession.sparkContext.broadcast(pivots)   # about sqrt(n) vectors

    def nearest(batches):
        for x in batches:
            for size, part in x.groupby(x["embedding"].str.len()):
                points = shared.value.get(size)
                if points is None or len(points) < 2 * NEAREST:   # a rare dimension or direction: one list for all
                    found = np.zeros((len(part), 1), np.int32)
                else:
                    found = np.sort(np.argpartition(-_rows(part["embedding"]) @ points.T, NEAREST, axis=1)[:, :NEAREST])
                yield part.assign(nearest=list(found.astype(np.int32)))

    return distinct.mapInPandas(nearest, "vec_id long, copies long, embedding array<double>, nearest array<int>")


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Links inside one pair of blocks: per vector their number and the smallest vector it reaches."""
    pivot, one, two = int(group["pivot"].iloc[0]), int(group["one"].iloc[0]), int(group["two"].iloc[0])
    x, ids, block = _rows(group["embedding"]), group["vec_id"].to_numpy(), group["block"].to_numpy()
    near = np.stack(group["nearest"].to_numpy())
    names, place = np.unique(near, return_inverse=True)
    member = np.zeros((len(x), len(names)), np.float32)
    np.put_along_axis(member, place.reshape(near.shape), 1, axis=1)
    earlier = member[:, names < pivot]
    # A pair is judged in the list of the first pivot it shares, and in one pair of blocks.
    linked = (x @ x.T >= COSINE) & (member @ member.T >= min(SHARED, near.shape[1])) & (earlier @ earlier.T == 0)
    if one != two:
        linked &= block[:, None] != block[None, :]
    np.fill_diagonal(linked, False)
    links = linked @ group["copies"].to_numpy().astype(np.float64)
    held = np.flatnonzero(links > 0)
    return pd.DataFrame({"vec_id": ids[held], "links": links[held].astype(np.int64),
                         "root": smallest_reached(linked, ids)[held]})


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """Per row of ``vectors (vec_id, embedding)``: ``n_links``, ``component_id`` and ``kept``."""
    value = F.col("embedding")
    finite = F.forall(value, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.cast("array<double>").alias("embedding"))
              .where(F.col("vec_id").isNotNull() & value.isNotNull() & finite & F.exists(value, lambda v: v != 0))
              .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    usable = cut_lineage(usable)
    distinct = cut_lineage(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                           .select("vec_id", "copies", "embedding"))
    wanted = max(128, int(distinct.count() ** 0.5))
    drawn = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("embedding").toPandas()
    pivots = {int(size): _spread(_rows(part["embedding"])) for size, part in drawn.groupby(drawn["embedding"].str.len())}
    indexed = cut_lineage(_lists(distinct, pivots))

    listed = indexed.select("*", F.size("embedding").alias("dims"), F.explode("nearest").alias("pivot"))
    lengths = F.broadcast(listed.groupBy("dims", "pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    listed = listed.join(lengths, ["dims", "pivot"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    # A vector of block b takes part in the pairs of blocks (b, other) and (other, b).
    dealt = listed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "dims", "pivot", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
        "block", "vec_id", "copies", "embedding", "nearest")
    found = cut_lineage(dealt.groupBy("dims", "pivot", "one", "two").applyInPandas(_compare, "vec_id long, links long, root long"))

    same = usable.join(distinct.where("copies > 1").select("embedding", F.col("vec_id").alias("first")), "embedding")
    copies = cut_lineage(same.select("vec_id", "first"))
    part = cut_lineage(components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))
                                  .union(copies.select("vec_id", "first"))))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    counted = distinct.join(links, "vec_id", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    named = copies.join(counted.withColumnRenamed("vec_id", "first"), "first").select("vec_id", "links").union(
        counted.join(copies, "vec_id", "left_anti"))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(named, "vec_id", "left")
            .join(part.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept")))


def embedding_links(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of the ``embeddings`` table."""
    return linked_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
