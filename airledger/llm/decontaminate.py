"""Test items hidden inside documents: size-partitioned MinHash containment search.

An item leaks into a document when the document holds at least 0.8 of the item's distinct
five-word shingles. Every minhash of an item is one of its own shingles, and a document that
contains a share ``c`` of the item holds each of them with probability ``c``, however long the
document is. Items are partitioned by size; each partition has its own signature length: one
more than the shingles an item of that size may miss (then no leak escapes), up to 16 (then one
escapes with probability below 1e-11). Documents holding a signature value are candidates, and
their exact containment is computed from all shingles.

Only DataFrame expressions run here. Defined cases: null and empty texts contain nothing; an
item of one to four words is a single shingle of that length; of rows sharing a ``doc_id`` or
``item_id`` each counts, and a result names the id once with the highest containment; documents
without ``doc_id`` are told apart by their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import broadcast_if_small, cut_lineage

SHINGLE = 5
CONTAINMENT = 0.8
LONGEST_SIGNATURE = 16


def _words(text: str) -> Column:
    """Lower-cased words, punctuation ignored."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _grams(length: Column) -> Column:
    """64-bit hashes of the runs of ``length`` words; none where there are fewer words."""
    grams = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.xxhash64(F.slice("words", i, length)))
    return F.when(F.size("words") >= length, grams)


def with_shingles(df: DataFrame, short: list[int] = (), text: str = "text") -> DataFrame:
    """Replace the text by the hashes of its five-word shingles, and of those of the lengths ``short``."""
    grams = _grams(F.lit(SHINGLE))
    if short:
        grams = F.concat(*(F.coalesce(_grams(F.lit(n)), F.array().cast("array<bigint>")) for n in (SHINGLE, *short)))
    return df.withColumn("words", _words(text)).withColumn("shingles", grams).drop("words", text)


def _key(docs: DataFrame) -> Column:
    """What tells documents apart: the id, or a hash of the text where there is none."""
    return F.coalesce(docs["doc_id"].cast("long").cast("string"), F.concat(F.lit("text "), F.xxhash64(docs["text"].cast("string")).cast("string")))


def _signature_length(size: Column) -> Column:
    return F.least(F.floor((1 - CONTAINMENT) * size + 1e-9) + 1, F.lit(LONGEST_SIGNATURE)).cast("int")


def _leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(key, doc_id, item_id, containment)`` for every document that leaks an item."""
    texts = docs.select(_key(docs).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    grams = cut_lineage(items.select("item_id", _words("text").alias("words")).where(F.size("words") > 0)
                        .withColumn("length", F.least(F.size("words"), F.lit(SHINGLE)))
                        .select("item_id", "length", F.array_distinct(_grams(F.col("length"))).alias("shingles"))
                        .withColumn("size", F.size("shingles"))
                        .withColumn("item", F.xxhash64("item_id", "shingles")))
    short = sorted(r.length for r in grams.where(F.col("length") < SHINGLE).select("length").distinct().collect())   # at most four
    # MinHash order: a second hash of the shingle; the signature is the start of that order.
    order = F.transform("shingles", lambda s: F.struct(F.xxhash64(s, F.lit("order")).alias("rank"), s.alias("s")))
    signature = grams.select("item", F.explode(F.slice(F.array_sort(order), F.lit(1), _signature_length(F.col("size"))))
                             .alias("e")).select(F.col("e.s").alias("shingle"), "item")
    # Not explode(): the filter it implies would cut the words anew for every shingle.
    found = with_shingles(texts.select("key", "text"), short).select("key", F.explode_outer("shingles").alias("shingle"))
    candidates = cut_lineage(found.join(broadcast_if_small(signature), "shingle").select("key", "item").distinct())

    wanted = candidates.groupBy("key").agg(F.collect_set("item").alias("items"))
    held = with_shingles(texts.join(wanted, "key"), short).select(
        "key", "doc_id", F.explode("items").alias("item"), F.array_distinct("shingles").alias("held"))
    common = F.size(F.array_intersect("held", "shingles")) / F.col("size")
    return (held.join(broadcast_if_small(grams), "item").withColumn("containment", common)
            .where(F.col("containment") >= CONTAINMENT).select("key", "doc_id", "item_id", "containment"))


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every document that leaks an item."""
    return _leaks(docs, items).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that leak an item."""
    leaking = _leaks(docs, items).select(F.col("key").alias("leaking_key")).distinct()
    return docs.join(leaking, _key(docs) == F.col("leaking_key"), "left_anti")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Leaks of the ``benchmark`` items into the ``documents`` table."""
    return leaked_items(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
