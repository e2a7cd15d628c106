"""Remove repeated passages: every 20-word window that occurs earlier in the corpus goes.

A word is removed when some window covering it also starts earlier (in a document of smaller
id, or earlier in the same one). Windows are compared by 96 bits of Rabin-Karp hashes and
counted with Spark aggregations; overlapping repeated windows merge into maximal intervals.

Most windows are unique, so they are screened first. The smallest hash among a window's
8-word runs is its anchor; equal windows have equal anchors, at different places. Only windows
whose anchor occurs at two places or more are counted, about a seventh of the positions carry
an anchor, and no repeat can be missed.

Defined cases: a null text has no words; a document without id keeps all its words and makes
no other text a repeat; rows that share a ``doc_id`` do not make each other repeats.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import cut_lineage, scratch_table
from .words import Words, cut, lists, mix, over_texts, signed, span_hashes

WINDOW = 20
ANCHOR = 8
_u = np.uint64


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, the anchor of each window, and a mask of the words where anchors begin."""
    starts, _ = words.windows(WINDOW)
    runs = np.full(len(words.hash), np.iinfo(np.uint64).max)
    at, hashes = words.windows(ANCHOR)
    runs[at] = hashes
    span = WINDOW - ANCHOR + 1
    least = runs[starts]
    for j in range(1, span):
        np.minimum(least, runs[starts + j], out=least)
    chosen = np.zeros(len(runs), bool)
    for j in range(span):
        chosen[starts[runs[starts + j] == least] + j] = True
    return starts, least, np.where(chosen, runs, _u(0))


def _anchor_lists(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = cut(batch.column("text"))
    _, _, runs = _anchors(words)
    at = np.flatnonzero(runs)
    return pa.record_batch({"doc_id": batch.column("doc_id"),
                            "anchors": lists(signed(runs[at]), np.searchsorted(at, words.first))})


def _windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row per window whose anchor is among the row's ``repeated`` ones; ``again`` tells that
    the window occurs earlier in the same document."""
    words = cut(batch.column("text"))
    starts, anchor, _ = _anchors(words)
    repeated = batch.column("repeated")
    text = np.searchsorted(words.first, starts, side="right") - 1
    first = np.searchsorted(text, np.arange(len(batch) + 1))
    wanted = np.zeros(len(starts), bool)
    for i in range(len(batch)):
        mine = slice(first[i], first[i + 1])
        wanted[mine] = np.isin(signed(anchor[mine]), repeated[i].values.to_numpy(zero_copy_only=False))
    starts, text = starts[wanted], text[wanted]
    hash_a = span_hashes(words.hash, starts, starts + WINDOW)
    hash_b = (span_hashes(mix(words.hash ^ _u(0xABCDEF)), starts, starts + WINDOW) >> _u(32)).astype(np.uint32).view(np.int32)
    order = np.lexsort((starts, hash_b, hash_a, text))   # equal windows of a document side by side, the first one first
    again = np.zeros(len(order), bool)
    again[order[1:]] = np.logical_and.reduce([x[order[1:]] == x[order[:-1]] for x in (text, hash_a, hash_b)])
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    return pa.record_batch({
        "doc_id": pa.array(ids[text], pa.int64()),
        "start": pa.array(starts - words.first[text], pa.int32()),
        "hash_a": pa.array(signed(hash_a)), "hash_b": pa.array(hash_b), "again": pa.array(again),
    })


def _kept(batch: pa.RecordBatch) -> pa.RecordBatch:
    total, removed, kept, spans = [], [], [], []
    for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts")):
        words = (text or "").encode().split()   # bytes split at exactly the six separators
        total.append(len(words))
        if not starts.is_valid:
            kept.append(b" ".join(words))
            removed.append(0)
            spans.append([])
            continue
        edges = np.zeros(len(words) + 1, np.int64)
        at = np.unique(starts.values.to_numpy(zero_copy_only=False))
        at = at[at + WINDOW <= len(words)]
        np.add.at(edges, at, 1)
        np.add.at(edges, at + WINDOW, -1)
        gone = np.cumsum(edges)[:-1] > 0
        turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        spans.append([{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)])
        removed.append(int(gone.sum()))
        kept.append(b" ".join(compress(words, ~gone)))
    return pa.record_batch({
        "doc_id": batch.column("doc_id"), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
        "text": pa.array([x.decode() for x in kept], pa.string()),
        "removed": pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))})


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, the kept words as ``text`` and
    the ``removed`` intervals as word positions."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = docs.where("doc_id is not null")
    with scratch_table(over_texts(named, _anchor_lists, "doc_id long, anchors array<long>"), "anchors") as anchors:
        each = anchors.select("doc_id", F.explode("anchors").alias("anchor"))
        repeated = cut_lineage(each.groupBy("anchor").count().where("count > 1").select("anchor"))
        wanted = cut_lineage(each.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("repeated")))
    windows = over_texts(named.join(wanted, "doc_id"), _windows, "doc_id long, start int, hash_a long, hash_b int, again boolean",
                         ("doc_id", "text", "repeated"))
    with scratch_table(windows, "windows") as windows:
        once = windows.where("not again").drop("again")
        first = cut_lineage(once.groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                            .where("first < last").drop("last"))
        later = cut_lineage(once.join(first, ["hash_a", "hash_b"]).where("doc_id > first").select("doc_id", "start")
                            .union(windows.where("again").select("doc_id", "start")).groupBy("doc_id").agg(F.collect_set("start").alias("starts")))
    return over_texts(docs.join(later, "doc_id", "left"), _kept, "doc_id long, n_words long, n_removed long, "
                      "text string, removed array<struct<start:int,end:int>>", ("doc_id", "text", "starts"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each of the ``documents``: word counts and a digest of the kept words."""
    return without_repeats(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
