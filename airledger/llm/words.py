"""Words and word-window hashes of Arrow text batches, computed with whole-array arithmetic.

Texts are cut at the byte level: a word is a maximal run of bytes other than space and
``\\t \\n \\v \\f \\r``. ``folded`` cuts also at ASCII punctuation and lower-cases ASCII letters,
so that two texts differing only in those compare equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 2_000_000
# Rows per Arrow batch for long texts: keeps a batch of 100 kB texts near 50 MB.
BATCH_ROWS = 512

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_tables = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_PUNCTUATION = _SPACE.copy()
_PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES * 5 // 4), base)
            steps[0] = 1
            _tables[name] = np.cumprod(steps)
    return _tables["up"], _tables["down"]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash (modulo 2**64) of ``values[start:end]`` for every span, by prefix sums."""
    up, down = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray      # bytes of all texts
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    hash: np.ndarray      # 64-bit hash of each word
    first: np.ndarray     # index of each text's first word, and the number of words

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of ``n`` words inside one text."""
        count = np.diff(self.first)
        inside = np.arange(len(self.hash)) < np.repeat(self.first[1:] - n + 1, count)
        at = np.flatnonzero(inside)
        return at, span_hashes(self.hash, at, at + n)


def cut(texts: pa.Array, folded: bool = False) -> Words:
    """Cut the texts of one Arrow string array into words; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    low, high = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[low:high]
    offsets = offsets - low
    gap = (_PUNCTUATION if folded else _SPACE)[data]
    data = _FOLD[data] if folded else data
    begins = ~gap
    begins[1:] &= gap[:-1] | False
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = ~gap[edges]
    stops = ~gap
    stops[:-1] &= gap[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    stops[last] = ~gap[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, start, end, span_hashes(data.astype(np.uint64) + np.uint64(1), start, end),
                 np.searchsorted(start, offsets))


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES`` of text each."""
    column = batch.column(text).cast(pa.large_string()).fill_null("")
    sizes = np.diff(np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]) \
        if len(column) else np.zeros(0, np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
    for a, b in zip(bounds, bounds[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """An Arrow list column: row ``i`` holds ``values[first[i]:first[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of at most ``BATCH_ROWS`` rows, as some are very long, and
    remove the shuffle files of each query when it ends, as operators run several in a row."""
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def over_texts(docs: DataFrame, function, schema: str, columns: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Apply ``function(batch slice) -> RecordBatch`` to the named columns of all rows."""
    small_batches(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                yield function(part)

    return docs.select(*columns).mapInArrow(run, schema)
