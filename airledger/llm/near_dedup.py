"""Near-duplicate documents by weighted MinHash signatures (DartMinHash) and banded joining.

A document is the multiset of its five-word shingles (words folded to lower case, punctuation
ignored); two documents are near copies when their weighted Jaccard similarity is 0.8 or more.
Darts are thrown by hash into the region ``[0, weight) x [0, rank limit)`` of every shingle,
so equal shingles of two documents receive equal darts; each signature coordinate keeps the
dart of lowest rank. Signatures then agree in a coordinate with probability equal to the
similarity. Documents sharing a band of coordinates are candidates.

A bucket of documents that share a band never turns into all its pairs. Its members are first
compared with one leader, by their whole signatures and, where the estimate leaves any doubt, by
their shingles. Only buckets that still hold documents of different classes are then searched, in
blocks, by the shingles; one class of any size is left out. Of a pair of blocks only the classes
that turned out connected leave the task.

Defined cases: a document of one to four words is one shingle; texts without words but not
null are copies of each other; a null text is its own class; rows that share a ``doc_id`` are
one document; rows without ``doc_id`` are copies only when their texts are equal.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.components import components
from ..session import cut_lineage, stored_table
from .links import smallest_reached
from .words import Words, cut, lists, mix, over_texts, signed, span_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 48, 6   # a pair at 0.8 shares no band with probability 5e-7
# Five standard deviations of the similarity that a signature estimates at the threshold.
DOUBT = 5 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / (BANDS * ROWS))
BLOCK = 1000
COLUMNS = 4096   # shingles of a pair of blocks compared at once

_u = np.uint64
# Chances of at most 0, 1, 2... darts in a cell, as parts of 2**64.
_POISSON = (np.cumsum([math.exp(-1) / math.factorial(j) for j in range(12)]) * 2.0 ** 64).astype(_u)


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates for a weighted set of 64-bit elements; weights are positive.

    Each unit cell of an element's region gets a Poisson(1) number of darts, all derived from
    hashes of the element and the cell. The rank limit gives each coordinate about
    ``ln(size) + 2`` darts; it doubles in the rare case that one stays empty.
    """
    limit = size * (math.log(size) + 2) / weights.sum()
    columns = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(elements)), columns)
    column = np.arange(len(element)) - np.repeat(np.cumsum(columns) - columns, columns)
    uneven = bool((columns != weights).any())
    cell = mix(elements[element] + mix(column.astype(_u) + _u(1)))
    while True:
        rows = np.arange(math.ceil(limit), dtype=_u)
        seeds = mix(cell[:, None] ^ mix(rows + _u(0x51ED27))[None, :]).ravel()
        darts = np.searchsorted(_POISSON, seeds)
        at = np.repeat(np.arange(len(seeds)), darts)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
        place = mix(seeds[at] + (nth.astype(_u) + _u(1)) * _u(0x2545F4914F6CDD1D))
        # 32 bits for the place along the rank, 16 for that along the weight, 16 for the coordinate
        rank = (at % len(rows)).astype(_u) << _u(32) | place >> _u(32)
        hit = rank < _u(limit * 2 ** 32)
        if uneven:
            owner = at // len(rows)
            hit &= column[owner] + (place >> _u(16) & _u(0xFFFF)) * 2.0 ** -16 < weights[element[owner]]
        found = np.sort((((place & _u(0xFFFF)) % _u(size)) << _u(48) | rank)[hit])
        lowest = np.flatnonzero(np.diff(found >> _u(48), prepend=_u(size)))
        if len(lowest) == size:
            return found[lowest]   # a dart is told by its coordinate and rank
        limit *= 2


def _shingles(words: Words) -> list[np.ndarray]:
    """Shingle hashes of every text, repeats included; a text of one to four words is one shingle."""
    at, hashes = words.windows(SHINGLE)
    first = np.searchsorted(at, words.first)
    short = span_hashes(words.hash, words.first[:-1], words.first[1:])
    return [hashes[a:b] if b > a else short[i:i + (words.first[i + 1] > words.first[i])]
            for i, (a, b) in enumerate(zip(first, first[1:]))]


def _signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Two hashes of each text's words, its band values, and one byte per signature coordinate."""
    words = cut(batch.column("text"), folded=True)
    shingles = _shingles(words)
    whole = span_hashes(words.hash, words.first[:-1], words.first[1:])
    check = span_hashes(mix(words.hash ^ _u(0xABCDEF)), words.first[:-1], words.first[1:])
    start = np.arange(BANDS) * ROWS
    bands, counts, sketches = [np.zeros(0, _u)], [0], []
    for found in shingles:
        if len(found):
            shingle, times = np.unique(found, return_counts=True)
            signature = dart_signature(shingle, times.astype(np.float64), BANDS * ROWS)
            bands.append(span_hashes(signature, start, start + ROWS))
            sketches.append(signature.astype(np.uint8).tobytes())
        else:
            sketches.append(b"")
        counts.append(BANDS if len(found) else 0)
    null = batch.column("text").is_null()
    return pa.record_batch({
        "doc_id": batch.column("doc_id"),
        "text_a": pa.array(signed(whole), mask=null.to_numpy(zero_copy_only=False)),
        "text_b": pa.array(signed(check)),
        "bands": lists(signed(np.concatenate(bands)), np.cumsum(counts)),
        "sketch": pa.array(sketches, pa.binary()),
    })


def _estimate(equal: np.ndarray) -> np.ndarray:
    """Similarity by the number of equal signature bytes, of which 1 in 256 is equal by chance."""
    return (equal / (BANDS * ROWS) - 1 / 256) / (1 - 1 / 256)


def _sketched(batches):
    """``(a, b, sure)`` for the pairs ``(a, b, x, y)`` whose sketches x and y may belong to near copies."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1) for c in "xy")
        near = _estimate((x == y).sum(axis=1)) if len(batch) else np.zeros(0)
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "sure": pa.array(near >= SIMILARITY + DOUBT)}
                              ).filter(pa.array(near >= SIMILARITY - DOUBT))


def _similar(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The pairs ``(a, b, text, other)`` whose texts reach the similarity, by all their shingles."""
    linked = []
    for x, y in zip(*(_shingles(cut(batch.column(c), folded=True)) for c in ("text", "other"))):
        (x, n), (y, m) = np.unique(x, return_counts=True), np.unique(y, return_counts=True)
        _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        common = np.minimum(n[i], m[j]).sum()
        linked.append(bool(common >= SIMILARITY * (n.sum() + m.sum() - common)))
    return batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` among the pairs ``(a, b, sure)``; texts are read for the doubtful ones only."""
    read = (pairs.where("not sure").select("a", "b").distinct()
            .join(texts.select(F.col("doc_id").alias("a"), "text"), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b"))
    return pairs.where("sure").select("a", "b").union(over_texts(read, _similar, "a long, b long", ("a", "b", "text", "other")))


def _elements(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The shingles of each text as a set: the second copy of a shingle is another element than the first."""
    found = [np.sort(x) for x in _shingles(cut(batch.column("text"), folded=True))]
    copy = [np.arange(len(x)) - np.searchsorted(x, x) for x in found]
    each = [mix(x + n.astype(_u) * _u(0x2545F4914F6CDD1D)) for x, n in zip(found, copy)]
    return pa.record_batch({"doc_id": batch.column("doc_id"), "elements": lists(
        signed(np.concatenate([np.zeros(0, _u), *each])), np.cumsum([0, *map(len, each)]))})


def _in_common(elements: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Number of common elements of every member of ``one`` with every member of ``two``."""
    names, column, times = np.unique(np.concatenate(elements), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(elements)), [len(x) for x in elements])
    met = np.flatnonzero(times[column] > 1)   # the others are in one text only
    met = met[np.argsort(column[met], kind="stable")]
    row, column = row[met], np.unique(column[met], return_inverse=True)[1]
    common = np.zeros((len(one), len(two)), np.float32)   # exact below 2**24
    for low in range(0, column.max(initial=-1) + 1, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        held = np.zeros((len(elements), COLUMNS), np.float32)
        held[row[part], column[part] - low] = 1
        common += held[one] @ held[two].T
    return common.astype(np.float64)


def _between_classes(group: pd.DataFrame) -> pd.DataFrame:
    """``(a, b)``: classes that links inside one pair of blocks connect, each with the smallest class it reaches."""
    block, elements = group["block"].to_numpy(), group["elements"].tolist()
    names, of = np.unique(group["class"].to_numpy(), return_inverse=True)
    one, two = (np.flatnonzero(block == group[c].iloc[0]) for c in ("one", "two"))
    common, size = _in_common(elements, one, two), np.array([len(x) for x in elements])
    i, j = np.nonzero((common >= SIMILARITY * (size[one][:, None] + size[two] - common)) & (of[one][:, None] != of[two]))
    linked = np.zeros((len(names), len(names)), bool)
    linked[of[one[i]], of[two[j]]] = linked[of[two[j]], of[one[i]]] = True
    root = smallest_reached(linked, names)
    return pd.DataFrame({"a": names, "b": root})[root != names]


def _mixed_buckets(buckets: DataFrame, part: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join the different classes of ``part`` sharing a bucket.

    The largest class of a bucket is compared with the other members only, never with itself.
    """
    rows = stored_table(buckets.join(part.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("class")), "buckets")
    mixed = (rows.groupBy("bucket", "class").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(20)")).alias("sum"))
             .groupBy("bucket").agg(F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("n"), F.sum("sum").alias("members"))
             .where("n > main.n").dropDuplicates(["n", "members"])   # buckets of the same documents are searched once
             .select("bucket", F.col("main.class").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("others"),
                     F.ceil(F.col("main.n") / BLOCK).alias("mains")))
    # Blocks of other members come first; each meets every block, those of the main class meet only them.
    place = F.xxhash64("doc_id", "bucket")
    is_main = F.col("class") == F.col("main")
    dealt = (rows.join(cut_lineage(mixed), "bucket").withColumn("block", F.when(
        is_main, F.col("others") + F.pmod(place, "mains")).otherwise(F.pmod(place, "others")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(is_main, F.col("others")).otherwise(
            F.col("others") + F.col("mains")) - 1)))
        .select("bucket", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "doc_id", "class"))
    dealt = cut_lineage(dealt)
    elements = over_texts(texts.join(dealt.select("doc_id").distinct(), "doc_id"), _elements, "doc_id long, elements array<long>")
    return cut_lineage(dealt.join(elements, "doc_id").groupBy("bucket", "one", "two")
                       .applyInPandas(_between_classes, "a long, b long").distinct())


def _components_of_texts(copies: DataFrame, texts: DataFrame) -> DataFrame:
    """``(id, component)`` of all near copies among the different texts ``(doc_id, bands, sketch)``."""
    banded = copies.select("doc_id", F.posexplode("bands").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("bucket"), "doc_id")
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    buckets = stored_table(banded.join(shared.where("leader < last").drop("last"), "bucket"), "buckets")
    sketches = copies.select("doc_id", "sketch")
    led = (buckets.where("doc_id <> leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
           .join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("x")), "a")
           .join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("y")), "b"))
    pairs = cut_lineage(led.mapInArrow(_sketched, "a long, b long, sure boolean"))
    part = cut_lineage(components(_verified(pairs, texts)))
    # The leader of a bucket has met all its members.
    more = _mixed_buckets(buckets.where("n > 2 and doc_id <> leader").select("bucket", "doc_id"), part, texts)
    return components(part.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its ``class_id`` (smallest id of the class) and
    ``kept`` (true for the document that represents the class).

    Equal texts are folded to their smallest id first, so a text repeated a million times is
    compared once.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = cut_lineage(over_texts(docs, _signatures, "doc_id long, text_a long, text_b long, bands array<long>, sketch binary"))
    named = signatures.where("doc_id is not null")
    copies = stored_table(named.where("text_a is not null").groupBy("text_a", "text_b").agg(
        F.min(F.struct("doc_id", "bands", "sketch")).alias("first")).select("text_a", "text_b", "first.*"), "texts")
    part = _components_of_texts(copies, docs.where("doc_id is not null"))
    same = named.join(copies.select("text_a", "text_b", F.col("doc_id").alias("first")), ["text_a", "text_b"])
    repeated = same.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    part = cut_lineage(components(part.select(F.col("id").alias("a"), F.col("component").alias("b")).union(repeated))
                       .withColumnRenamed("id", "doc_id"))
    return signatures.select("doc_id").join(part, "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, all columns kept."""
    removed = near_duplicate_classes(docs).where("not kept").select("doc_id")
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return (docs.join(removed, "doc_id", "left_anti").select(*docs.columns, unnamed.alias("__unnamed"))
            .dropDuplicates(["doc_id", "__unnamed"]).drop("__unnamed"))


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return near_duplicate_classes(spark.read.parquet(f"{base}/documents.parquet"))
