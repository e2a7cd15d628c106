"""Document quality by a linear classifier on naive-Bayes-scaled n-gram indicators.

Features are the distinct byte n-grams (3 and 5 bytes) and the word pairs of a text, hashed to
2**17 places; runs that repeat one word count as the same few features whatever the word. Each
indicator is scaled by the log ratio of its frequency in good and in bad documents; a linear
model with hinge loss is fitted on the scaled vectors by dual coordinate descent, and a logistic
curve fitted on documents left out of that turns margins into probabilities.

Fitting uses at most ``TRAINING_ROWS`` labelled documents (chosen by hash, half of them per
label where there are enough); scoring covers every document. Defined cases: null and empty
texts get the score of a text without features; rows without a label, or with conflicting
labels for one ``doc_id``, are not learned from; without labels of both kinds every score is
the share of good labels, or 0.5 without any.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .words import _powers, cut, mix, over_texts

TRAINING_ROWS = 3_000
THRESHOLD = 0.3
PLACES = 1 << 17
_u = np.uint64


def _features(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Sorted distinct feature places of every text."""
    words = cut(batch.column("text"))
    up, _ = _powers(8)
    data = words.data.astype(_u) + _u(1)
    grams = []
    for n in (3, 5):
        rolled = np.zeros(max(0, len(data) - n + 1), _u)
        for j in range(n):
            rolled += data[j: len(data) - n + 1 + j] * up[j]
        grams.append(mix(rolled + _u(n)) >> _u(47))
    pair_at, pairs = words.windows(2)
    pairs = mix(pairs) >> _u(47)
    # Runs of one word are features of their own, whatever the word: twice, three times, more.
    again = words.hash[pair_at] == words.hash[pair_at + 1]
    twice = again & np.append(again[1:], False)
    pairs[again], pairs[twice], pairs[twice & np.append(twice[1:], False)] = 0, 1, 2
    texts = batch.column("text").cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    bounds = bounds - bounds[0]
    pair_first = np.searchsorted(pair_at, words.first)
    seen, out = np.zeros(PLACES, bool), []
    for i in range(len(batch)):
        for n, gram in zip((3, 5), grams):
            seen[gram[bounds[i]: max(bounds[i], bounds[i + 1] - n + 1)]] = True
        seen[pairs[pair_first[i]: pair_first[i + 1]]] = True
        places = np.flatnonzero(seen)
        seen[places] = False
        out.append(places.astype(np.int32))
    return out


def _fit(vectors: list[np.ndarray], labels: np.ndarray, passes: int = 12, cost: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights per place and the bias: log-count ratios times a hinge-loss model of them."""
    counts = np.ones((2, PLACES))
    for places, label in zip(vectors, labels):
        counts[label, places] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scaled = []
    for places in vectors:   # unit length, so that long documents do not dominate
        x = ratio[places]
        scaled.append((x / max(np.sqrt(x @ x), 1e-9)).astype(np.float32))
    sign = np.where(labels == 1, 1.0, -1.0)
    share = np.bincount(labels, minlength=2) / len(labels)
    bound = cost / (2 * share[labels])
    weights, bias, alpha, order = np.zeros(PLACES), 0.0, np.zeros(len(labels)), np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(labels)):
            places, x = vectors[i], scaled[i]
            slope = sign[i] * (weights[places] @ x + bias) - 1
            new = min(max(alpha[i] - slope / 2, 0.0), bound[i])   # |x|^2 + 1 for the bias is 2
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[places] += step * x
                bias += step
                alpha[i] = new
    return np.stack([weights * ratio, ratio * ratio]), bias


def _margin(model: tuple[np.ndarray, float], places: np.ndarray) -> float:
    (weights, squares), bias = model
    return weights[places].sum() / max(np.sqrt(squares[places].sum()), 1e-9) + bias


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability curve, by Newton steps with a small penalty."""
    x, w = np.stack([margins, np.ones_like(margins)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - labels) + 1e-3 * w)
    return float(w[0]), float(w[1])


def train(docs: DataFrame, labels: DataFrame) -> tuple:
    """Fit on a bounded sample of the documents that ``labels (doc_id, quality)`` marks 0 or 1."""
    marked = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("high"))
              .where("label = high").select("doc_id", F.col("label").cast("int").alias("label")))
    chosen = None
    for label in (0, 1):
        part = marked.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS // 2)
        chosen = part if chosen is None else chosen.union(part)

    def vectors(batch):
        return pa.record_batch({"label": batch.column("label"), "doc_id": batch.column("doc_id"),
                                "places": pa.array([x.tobytes() for x in _features(batch)], pa.binary())})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")   # at most TRAINING_ROWS ids
    rows = sorted((r.doc_id, r.label, bytes(r.places)) for r in over_texts(
        sample, vectors, "label int, doc_id long, places binary", ("doc_id", "text", "label")).collect())
    y = np.array([r[1] for r in rows], np.int64)
    if len(set(y.tolist())) < 2:
        return None, float(y.mean()) if len(y) else 0.5
    x = [np.frombuffer(r[2], np.int32) for r in rows]
    del rows
    fold = np.random.default_rng(3).permutation(len(y)) % 4 == 0
    if len(set(y[~fold].tolist())) < 2 or len(set(y[fold].tolist())) < 2:
        fold[:] = False
    model = _fit([v for v, f in zip(x, fold) if not f], y[~fold])
    judged = fold if fold.any() else ~fold
    share = marked.agg(F.avg("label")).first()[0]
    slope, offset = _logistic(np.array([_margin(model, v) for v, f in zip(x, judged) if f]), y[judged])
    # The sample holds the labels in other shares than the labelled documents do.
    offset += float(np.log(share / (1 - share)) - np.log(y[judged].mean() / (1 - y[judged].mean())))
    return (model[0].astype(np.float32), model[1]), (slope, offset)


def score(docs: DataFrame, model: tuple) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: the probability that it is a good document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)   # 2 x 2**17 numbers

    def scores(batch):
        margin, curve = shared.value
        if margin is None:
            out = np.full(len(batch), curve)
        else:
            z = np.array([_margin(margin, v) for v in _features(batch)], np.float64)
            out = 1 / (1 + np.exp(-np.clip(curve[0] * z + curve[1], -30, 30)))
        return pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(out, pa.float64())})

    return over_texts(docs, scores, "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score reaches the threshold, with their columns.

    Judged row by row where the texts are, without moving them.
    """
    model = train(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batch):
        margin, curve = shared.value
        if margin is None:
            return batch if curve >= THRESHOLD else batch.slice(0, 0)
        z = np.array([_margin(margin, v) for v in _features(batch)], np.float64)
        return batch.filter(pa.array(curve[0] * z + curve[1] >= np.log(THRESHOLD / (1 - THRESHOLD)), pa.bool_()))

    return over_texts(docs, keep, docs.schema, tuple(docs.columns))


def _held_out(doc_id: str = "doc_id"):
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score the ``documents`` table; a fifth of the labels, by hash of the id, is never learned from."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{base}/labels.parquet").where(~_held_out()))
    return score(docs, model).select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
