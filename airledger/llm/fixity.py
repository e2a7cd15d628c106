"""Fixity audit of archive replicas with Merkle trees over record offsets.

Each replica of a WARC file is a tree: leaves are the hashes of its records, the lowest nodes
cover fixed ranges of byte offsets, and every node above covers ``FAN`` ranges in order, up to
one root per file. Equal roots prove equal replicas. Where roots differ, only the children of
mismatching nodes are compared, level by level, down to the records that differ.

A range of ``RANGE`` bytes holds a bounded number of distinct offsets, and records repeated at
one offset are folded first, so no node gathers more than that. Defined cases: a record without
file or offset belongs to file ``''`` or offset -1; null content hashes as empty; a record found
in one replica only is ``missing`` or ``extra``; empty replicas match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..session import cut_lineage

RANGE = 1 << 18
FAN = 16


def warc_record(uri: Column, payload: Column) -> Column:
    """The bytes of a WARC 1.0 resource record, with the blank lines that end it."""
    body = F.coalesce(payload, F.lit("")).cast("binary")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def record_hashes(records: DataFrame) -> DataFrame:
    """Leaves ``(file, at, hash)`` of the records ``(file, offset, content)`` of one replica."""
    return (records.select(F.coalesce("file", F.lit("")).alias("file"), F.coalesce("offset", F.lit(-1)).cast("long").alias("at"),
                           F.sha2(F.coalesce(F.col("content").cast("binary"), F.lit(b"")), 256).alias("hash"))
            .groupBy("file", "at", "hash").agg(F.count("*").alias("n"))
            .groupBy("file", "at").agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.sum("n").alias("n"),
                                       F.bit_xor(F.xxhash64("hash", "n")).alias("all"))
            # A single record stands as its own hash; repeats at one offset are hashed together.
            .select("file", "at", F.when(F.col("n") == 1, F.col("low")).otherwise(
                F.sha2(F.concat_ws("\n", "low", "high", "n", "all"), 256)).alias("hash")))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    children = F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))), lambda x: F.concat_ws(" ", x["at"], x["hash"]))
    return cut_lineage(nodes.groupBy("file", F.floor(F.col("at") / width).alias("range")).agg(
        F.sha2(F.array_join(children, "\n"), 256).alias("hash")).select("file", F.col("range").alias("at"), "hash"))


def merkle_levels(leaves: DataFrame, last: int) -> list[DataFrame]:
    """The tree of every file up to offset ``last``: leaves first, roots (one row per file) last."""
    levels, top, width = [cut_lineage(leaves)], last, RANGE
    while top > 0 or len(levels) < 2:
        levels.append(_parents(levels[-1], width))
        top, width = top // width, FAN
    return levels


def compare_replicas(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """``(file, offset, status)`` of every record in which two replicas differ: ``changed``,
    ``missing`` (only in ``ours``) or ``extra`` (only in ``theirs``)."""
    last = max(x.agg(F.max("offset")).first()[0] or 0 for x in (ours, theirs))
    one, two = (merkle_levels(record_hashes(x), last) for x in (ours, theirs))
    suspects = None
    for level in range(len(one) - 1, -1, -1):
        a, b = one[level], two[level]
        if suspects is not None:
            parent = F.floor(F.col("at") / (RANGE if level == 0 else FAN))
            a, b = (x.withColumn("parent", parent).join(suspects, ["file", "parent"], "left_semi").drop("parent") for x in (a, b))
        found = a.withColumnRenamed("hash", "ours").join(b.withColumnRenamed("hash", "theirs"), ["file", "at"], "full").where(
            "not ours <=> theirs")
        if level == 0:
            return found.select("file", F.col("at").alias("offset"), F.when(F.col("theirs").isNull(), "missing").when(
                F.col("ours").isNull(), "extra").otherwise("changed").alias("status"))
        suspects = cut_lineage(found.select("file", F.col("at").alias("parent")))
