"""Remove repeated strings: every byte covered by a 200-byte string that occurs twice goes.

Repeats are read off suffix arrays. One array over a whole corpus fits no machine, so suffixes are
dealt by content: the *anchor* of a 200-byte string is its 50-byte substring of lowest hash, the
leftmost one on ties. Equal strings have equal anchors at the same place, so a suffix only needs to
be sorted among those with the same anchor. Consecutive suffixes with one anchor lie in one short
segment of text, and equal segments, as copied documents have them, are folded before anything is
sorted: a segment that occurs twice is a repeat as a whole.

The different segments of one anchor form an enhanced suffix array: sorted suffixes and the lengths
of their common prefixes. A scan with a stack finds its intervals of common prefixes, which nest as
a tree. An interval whose suffixes are preceded by different bytes is a maximal repeat and is
returned with all its occurrences; the others are covered by one that starts a byte earlier.

A widely shared passage has different words around it each time and thus any number of different
segments for one anchor. Beyond ``SORTED_SEGMENTS`` they are cut into their 200-byte strings,
each a segment of its own, and folded like the rest, so no task has to gather them.

Defined cases: a null text is empty; repeated rows (same ``doc_id`` and text) are one document;
documents without ``doc_id`` are told apart by their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import cut_lineage, scratch_table
from .words import small_batches, span_hashes

LENGTH = 200
ANCHOR = 50
SORTED_SEGMENTS = 1000
PIECE = 1 << 20          # bytes searched for anchors at once
TASK_BYTES = 2_000_000   # segments sorted in one group
_PLACE = ["doc_id", "version"]
_PLACE_BITS = np.uint64((1 << 24) - 1)


def _segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, size, anchor hash and content hash of the segments of ``data``; ``ends[i]`` is the end
    of the text that holds byte ``i``."""
    strings = len(data) - LENGTH + 1
    if strings <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    values = data.astype(np.uint64) + np.uint64(1)
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(values, places, places + ANCHOR)
    least = hashes & ~_PLACE_BITS | places.astype(np.uint64)
    span, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:strings], least[span - width:span - width + strings])
    inside = np.flatnonzero(places[:strings] + LENGTH <= ends[:strings])
    anchor = (least[inside] & _PLACE_BITS).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(inside)) - 1
    start, end = inside[first], inside[last[:len(first)]] + LENGTH
    return start, end - start, hashes[anchor[first]], span_hashes(values, start, end)


def _segment_rows(batches):
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        for low in range(int(offsets[0]), int(offsets[-1]), PIECE):
            part = data[low:min(low + PIECE + LENGTH - 1, int(offsets[-1]))]
            text = np.repeat(np.arange(len(texts)), np.diff(np.clip(offsets, low, low + len(part))))
            start, size, anchor, content = _segments(part, offsets[text + 1] - low)
            row = text[start]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), batch.column("version").take(pa.array(row)),
                 pa.array((start + low - offsets[row]).astype(np.int32)), pa.array(size.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                [*_PLACE, "start", "size", "anchor", "content"])


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, or 0 if it is shorter than ``LENGTH``."""
    if a[:LENGTH] != b[:LENGTH]:
        return 0
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def maximal_repeats(segments: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """``(length, [(segment, start), ...])`` of every maximal repeat of ``LENGTH`` bytes or more.

    A repeat may lie inside a longer one as long as it also occurs elsewhere.
    """
    suffixes = sorted((text[at:], i, at) for i, text in enumerate(segments) for at in range(len(text) - LENGTH + 1))
    before = [segments[i][at - 1] if at else -1 - i for _, i, at in suffixes]   # the start of a segment is unlike any byte
    turns = np.cumsum([0] + [x != y for x, y in zip(before, before[1:])]).tolist()
    open_intervals: list[tuple[int, int]] = []   # common prefix and first suffix, the shortest prefix first
    for k in range(1, len(suffixes) + 1):
        shared = _common(suffixes[k - 1][0], suffixes[k][0]) if k < len(suffixes) else 0
        low = k - 1
        while open_intervals and open_intervals[-1][0] > shared:
            length, low = open_intervals.pop()
            if turns[k - 1] > turns[low]:
                yield length, [suffix[1:] for suffix in suffixes[low:k]]
        if shared and (not open_intervals or open_intervals[-1][0] < shared):
            open_intervals.append((shared, low))


def _sorted_segments(group: pd.DataFrame) -> pd.DataFrame:
    """The parts ``(doc_id, version, start, size)`` that repeats cover in segments of equal anchor.

    Repeats nest and overlap, so the occurrences in one segment are joined before they leave the task.
    """
    rows, starts, sizes = [], [], []
    for _, same in group.groupby("anchor").indices.items():
        for length, found in maximal_repeats([group["text"].iat[i] for i in same]):
            rows += [same[i] for i, _ in found]
            starts += [at for _, at in found]
            sizes += [length] * len(found)
    rows, starts, sizes = (np.array(x, np.int64) for x in (rows, starts, sizes))
    # Segments are laid end to end, each with a gap after it.
    base = np.cumsum(group["size"].to_numpy(np.int64) + 1) - group["size"].to_numpy(np.int64)
    order = np.argsort(base[rows] + starts)
    rows, starts, ends = rows[order], starts[order], (starts + sizes)[order]
    reach = np.maximum.accumulate(base[rows] + ends)
    first = np.flatnonzero(np.append(True, base[rows[1:]] + starts[1:] > reach[:-1])[:len(rows)])
    last = np.append(first[1:], len(rows))[:len(first)] - 1
    found = group.iloc[rows[first]]
    return pd.DataFrame({"doc_id": found["doc_id"].to_numpy(), "version": found["version"].to_numpy(),
                         "start": (found["start"].to_numpy() + starts[first]).astype(np.int32),
                         "size": (reach[last] - base[rows[first]] - starts[first]).astype(np.int32)})


def repeat_occurrences(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, start, size)``: what maximal repeats cover in the texts ``(doc_id, version, text)``.

    ``text`` is binary; every byte that a repeated ``LENGTH``-byte string covers lies in some row.
    """
    place = F.struct(*_PLACE, "start", "size")
    row = ["anchor", "content", *_PLACE, "start", "size"]
    segments = docs.mapInArrow(_segment_rows, "doc_id long, version long, start int, size int, anchor long, content long")
    with scratch_table(segments, "segments") as segments:
        again = segments.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
        segments = cut_lineage(segments.join(again, "anchor").select(*row))
    different = cut_lineage(segments.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max(place).alias("last")))
    rivals = different.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    to_sort = cut_lineage(different.join(rivals, "anchor").select("anchor", "rivals", "first.*").join(docs, _PLACE)
                          .select("anchor", "rivals", *_PLACE, "start", "size", F.expr("substring(text, start + 1, size)").alias("text"))
                          .dropDuplicates(["anchor", *_PLACE, "start"]))

    few = F.col("rivals") <= SORTED_SEGMENTS
    groups = max(1, math.ceil((to_sort.where(few).agg(F.sum("size")).first()[0] or 0) / TASK_BYTES))
    sorted_repeats = (to_sort.where(few).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)))
                      .applyInPandas(_sorted_segments, "doc_id long, version long, start int, size int"))

    string = F.expr(f"substring(text, at + 1, {LENGTH})")
    strings = cut_lineage(to_sort.where(~few).withColumn("at", F.explode(F.sequence(F.lit(0), F.col("size") - LENGTH))).select(
        F.xxhash64(string).alias("anchor"), F.xxhash64(string, F.lit(1)).alias("content"), *_PLACE,
        (F.col("start") + F.col("at")).alias("start"), F.lit(LENGTH).alias("size")))
    twice = different.where("first <> last").select("anchor", "content").union(
        strings.groupBy("anchor", "content").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "content"))
    whole = twice.join(segments.union(strings), ["anchor", "content"]).select(*_PLACE, "start", "size")
    return whole.union(sorted_repeats)


def _kept(batches):
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch.column("text"), batch.column("found")):
            data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_buffer()) else np.zeros(0, np.uint8)
            if not found.is_valid:
                kept.append(data.tobytes())
                spans.append([])
                continue
            start, size = (found.values.field(c).to_numpy() for c in ("start", "size"))
            edges = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + size, minlength=len(data) + 1)
            gone = np.cumsum(edges)[:-1] > 0
            turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            spans.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(t.as_buffer()) for t in batch.column("text")], pa.int64()), pa.array(kept, pa.binary()),
             pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))], ["doc_id", "n_bytes", "kept", "removed"])


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, the ``kept`` bytes and the ``removed`` spans.

    ``kept`` is binary, as a span may end inside a character.
    """
    small_batches(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    named = docs.select(F.col("doc_id").cast("long").alias("id"), text.alias("text"))
    texts = named.select("id", F.coalesce("id", F.lit(-1)).alias("doc_id"), F.xxhash64("text", F.col("id").isNull()).alias("version"), "text")
    found = repeat_occurrences(texts.drop("id")).groupBy(*_PLACE).agg(F.collect_set(F.struct("start", "size")).alias("found"))
    return texts.join(cut_lineage(found), _PLACE, "left").select("id", "text", "found").mapInArrow(
        _kept, "doc_id long, n_bytes long, kept binary, removed array<struct<start:int,end:int>>")


def documents_without_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each of the ``documents``: byte counts and a digest of the kept bytes."""
    return without_repeated_bytes(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
