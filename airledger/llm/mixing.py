"""Mix sources to target weights, in blocks of words.

The words of each source, in document order, are packed into blocks of ``BLOCK`` words. Every
output shard draws from a multinomial distribution how many of its slots each source fills,
with what is still owed to the sources as weights, so that the totals meet the targets. The
``n``-th slot of a source takes the block at place ``n`` of a pseudorandom permutation of that
source's blocks; a second and third pass over the source begin when one is used up. Blocks and
slots meet in a join on (source, block).

Defined cases: a null text has no words; a null source is a source of its own, last in order; a
table without words gives an empty mix; rows that repeat an id within a source, or have none,
each supply their own stretch of text. The number of sources must be small enough to list on the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from ..session import cut_lineage
from .words import cut, over_texts

BLOCK = 128
SHARD = 1 << 16      # slots of an output shard: about 8 million words
SHARDS_A_TASK = 4
MOST_REPEATS = 3
WEIGHTS = (5.0, 2.0, 1.0)
_u = np.uint64


def targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Shares of ``sum(sizes)`` by weight; none above ``MOST_REPEATS`` sizes, the excess reshared."""
    out, free, left = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n > 0}, float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > MOST_REPEATS * sizes[i]}
        for i in full or free:
            out[i] = float(MOST_REPEATS * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(out[i] for i in full)
        free -= full
    return out


def permuted(place: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The image of ``place`` under a pseudorandom permutation of ``range(size)`` for each key.

    Four Feistel rounds permute the next power of four; places outside the range go round again.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(_u)
    mask = (_u(1) << half) - _u(1)
    x, size, key = place.astype(_u), size.astype(_u), key.astype(_u)
    todo = np.ones(len(x), bool)
    while todo.any():
        h, m = half[todo], mask[todo]
        left, right = x[todo] >> h, x[todo] & m
        for turn in range(4):
            mixed = (right + key[todo] * _u(0x9E3779B97F4A7C15) + _u(turn + 1)) * _u(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> _u(29))) * _u(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> _u(33)) & m)
        x[todo] = (left << h) | right
        todo = x >= size
    return x.astype(np.int64)


def draws(owed: np.ndarray, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For each source, how many of its ``owed`` draws go to earlier shards and how many to this one.

    The shards are halved until one is left. Each time a multinomial draw splits what is owed between
    the halves, so any shard can be drawn alone and all of them together use up every source.
    """
    low, high = 0, -(-int(owed.sum()) // SHARD)
    before = np.zeros_like(owed)
    while high - low > 1:
        middle = (low + high) // 2
        slots = (middle - low) * SHARD
        left = np.minimum(np.random.default_rng((seed, low, high)).multinomial(slots, owed / owed.sum()), owed)
        for s in np.argsort(left - owed, kind="stable"):   # where a source had less than it drew, the fullest fill in
            left[s] += min(slots - int(left.sum()), int(owed[s] - left[s]))
        if shard < middle:
            owed, high = left, middle
        else:
            before, owed, low = before + left, owed - left, middle
    return before, owed


class Mix:
    """A planned mix of ``docs (doc_id, text, source)``.

    ``documents`` has one row per document with its place in its source, ``sources`` the sizes
    and targets, ``slots`` the drawn blocks ``(shard, source_no, draw, block)``.
    """

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 11):
        spark = docs.sparkSession
        # Ids can repeat or be null; the hash of the text tells such rows apart.
        self.docs = docs = docs.select("doc_id", "text", "source", F.xxhash64("text").alias("hash"))

        def count(batch):
            first = cut(batch.column("text")).first
            return pa.record_batch({"doc_id": batch.column("doc_id"), "source": batch.column("source"),
                                    "hash": batch.column("hash"), "size": pa.array(np.diff(first), pa.int64())})

        sized = cut_lineage(over_texts(docs, count, "doc_id long, source string, hash long, size long",
                                       ("doc_id", "text", "source", "hash")))   # dealing rows by range reads them twice
        # Runs of documents in source and id order; a large source spreads over many runs.
        sized = cut_lineage(sized.repartitionByRange("source", "doc_id", "size", "hash").select(
            "*", F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("row")))
        runs = sorted(sized.groupBy("source", "run").agg(F.sum("size").alias("size")).collect(),
                      key=lambda r: (r.source is None, r.source or "", r.run))
        names = list(dict.fromkeys(r.source for r in runs))
        sizes = [sum(r.size for r in runs if r.source == name) for name in names]
        goals = targets(sizes, [weights[i % len(weights)] for i in range(len(names))])
        blocks = np.array([-(-n // BLOCK) for n in sizes], np.int64)
        owed = np.array([min(round(g / n * b), MOST_REPEATS * b) if n else 0
                         for g, n, b in zip(goals, sizes, blocks.tolist())], np.int64)
        starts, before = [], {name: 0 for name in names}
        for r in runs:
            starts.append((r.run, names.index(r.source), r.source, before[r.source], sizes[names.index(r.source)],
                           goals[names.index(r.source)]))
            before[r.source] += r.size
        starts = spark.createDataFrame(starts, "run int, source_no int, source string, before long, source_size long, target double")
        so_far = Window.partitionBy("run", "source").orderBy("doc_id", "size", "hash", "row").rowsBetween(Window.unboundedPreceding, -1)
        # One row per source and run, so the table is as small as the number of partitions.
        self.documents = sized.withColumn("inside", F.coalesce(F.sum("size").over(so_far), F.lit(0))).join(
            F.broadcast(starts.withColumnRenamed("run", "r").withColumnRenamed("source", "s")),
            (F.col("run") == F.col("r")) & F.col("source").eqNullSafe(F.col("s"))).select(
            "row", "doc_id", "source", "hash", "source_no", "size", "source_size", "target",
            (F.col("before") + F.col("inside")).alias("offset"))

        def fill(batches):
            for shard in (int(n) for batch in batches for n in batch["id"]):
                before, drawn = draws(owed, shard, seed)
                source = np.repeat(np.arange(len(owed)), drawn)
                n = np.concatenate([np.arange(a, a + k) for a, k in zip(before, drawn)])
                yield pd.DataFrame({"shard": shard, "source_no": source, "draw": n,
                                    "block": permuted(n % blocks[source], blocks[source], source + seed)})

        shards = -(-int(owed.sum()) // SHARD)
        self.slots = spark.range(0, shards, 1, max(1, -(-shards // SHARDS_A_TASK))).mapInPandas(
            fill, "shard long, source_no int, draw long, block long")

    def pieces(self) -> DataFrame:
        """The part of each document in each block: ``(row, source_no, block, start, words)``."""
        begin, end = F.col("offset"), F.col("offset") + F.col("size")
        low, high = F.greatest(F.col("block") * BLOCK, begin), F.least((F.col("block") + 1) * BLOCK, end)
        return self.documents.where("size > 0").withColumn("block", F.explode(F.sequence(
            F.floor(begin / BLOCK), F.floor((end - 1) / BLOCK)))).select(
            "row", "doc_id", "source_no", "block", (low - begin).alias("start"), (high - low).alias("words"))

    def taken(self) -> DataFrame:
        """Per document: its size, its source's size and target, and how many of its words the mix takes."""
        times = self.slots.groupBy("source_no", "block").agg(F.count("*").alias("times"))
        used = self.pieces().join(times, ["source_no", "block"]).groupBy("row").agg(
            F.sum(F.col("words") * F.col("times")).alias("taken"))
        return self.documents.join(used, "row", "left").select(
            "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))

    def texts(self) -> DataFrame:
        """The mix itself: one row per slot with its ``shard``, ``source``, ``doc_ids`` and ``text``."""
        where = self.documents.where("size > 0").select(
            F.col("doc_id").alias("id"), F.col("source").alias("from"), F.col("hash").alias("text_hash"), "source_no", "offset")

        def cut_blocks(batch):
            rows = {"source_no": [], "block": [], "doc_id": [], "part": []}
            for doc_id, text, source, offset in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "source_no", "offset"))):
                words, at = (text or "").encode().split(), 0
                while at < len(words):
                    block = (offset + at) // BLOCK
                    stop = (block + 1) * BLOCK - offset
                    for name, value in zip(rows, (source, block, doc_id, b" ".join(words[at:stop]).decode())):
                        rows[name].append(value)
                    at = stop
            return pa.record_batch([pa.array(rows["source_no"], pa.int32()), pa.array(rows["block"], pa.int64()),
                                    pa.array(rows["doc_id"], pa.int64()), pa.array(rows["part"], pa.string())], names=list(rows))

        # Equal rows are one text here, which goes to the offsets of all of them.
        placed = self.docs.groupBy("doc_id", "source", "hash").agg(F.first("text").alias("text")).join(
            where, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("from")) & (F.col("hash") == F.col("text_hash")))
        parts = over_texts(placed, cut_blocks, "source_no int, block long, doc_id long, part string",
                           ("doc_id", "text", "source_no", "offset"))
        # A block holds at most BLOCK words, so at most BLOCK parts.
        blocks = parts.groupBy("source_no", "block").agg(F.array_sort(F.collect_list(F.struct("doc_id", "part"))).alias("parts"))
        names = F.broadcast(self.documents.select("source_no", "source").distinct())   # one row per source
        return self.slots.join(blocks, ["source_no", "block"]).join(names, "source_no").select(
            "shard", "draw", "source", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.part", " ").alias("text"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each of the ``documents`` a mix of all sources takes."""
    return Mix(spark.read.parquet(f"{base}/documents.parquet")).taken()
