"""Source differences, hard negatives and repeated strings against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from airledger.llm import byte_repeats, divergence, hard_negatives

SCHEMA = "doc_id long, text string, lang string, source string, rank int, n int, value string, term string"


def table(spark, rows):
    """Documents ``(text, lang, source)`` with columns whose names clash with those used inside."""
    return spark.createDataFrame([(i, *row, 1, None, "v", "t") for i, row in enumerate(rows)], SCHEMA)


def some_words(rng, vocabulary, n):
    return [vocabulary[min(int(rng.paretovariate(0.7)), len(vocabulary)) - 1] for _ in range(n)]


def expected_divergence(rows):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 30]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}
        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(p[s][t] - q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, 50)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def test_source_divergence_against_plain_python(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéßXY", k=rng.randint(1, 6))) for _ in range(400)]
    rows = [(rng.choice([" ", "-", "7"]).join(some_words(rng, vocabulary[k % 5:], rng.randint(0, 120))), lang, f"s{k % 5}")
            for lang in ("en", None) for k in range(150)]
    rows += [(None, "en", "s0"), ("", "en", "quiet"), ("alone", "xx", None), ("12 34", "xx", "s1"), ("Ünter  " * 40, "en", None)]
    got = divergence.source_divergence(table(spark, rows)).collect()
    assert {tuple(r) for r in got} == expected_divergence(rows)
    assert len(got) == len(set(got)) and sum(r.part == "term" for r in got) > 100
    assert divergence.source_divergence(table(spark, rows).limit(0)).count() == 0


def test_scores_by_residues_are_exact():
    rng = np.random.default_rng(1)
    for size, dims in ((3, 5), (300, 64), (10**5, 3000), (2**26, 700), (2**30, 1)):
        a, b = (rng.integers(-size, size, (7, dims)) for _ in range(2))
        expected = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
        assert hard_negatives.exact_scores(a, b).tolist() == expected
    assert hard_negatives.exact_scores(np.zeros((1, 2), np.int64), np.zeros((1, 2), np.int64)).tolist() == [[0]]


def test_hard_negatives_against_plain_python(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(i % 6 if i % 5 else rng.integers(6)), (centres[i % 6] + rng.normal(size=8) * 0.4).tolist()) for i in range(500)]
    rows += [(500 + i, i % 3, rows[10][2]) for i in range(60)]   # one vector many times
    odd = [(600, None, [1.0] * 8), (610, 1, None), (620, 1, [float("nan")] * 8), (630, 2, [None] * 8), (640, 1, [1e300] * 8),
           (650, 1, [1.0, 2.0]), (None, 1, [1.0] * 8), (660, 1, []), (670, 77, [0.5] * 8), (680, 1, [float("inf")] * 8)]
    vectors = spark.createDataFrame([(*r, 5) for r in rows + odd + rows[:20]], "vec_id long, label int, embedding array<double>, rank int")
    units = {i: [math.floor(256 * x) for x in v] for i, _, v in rows + [odd[5], odd[8]]}
    labels = {i: label for i, label, _ in rows + [odd[5], odd[8]]}
    expected = set()
    for a in (i for i in units if i % 10 == 0):
        scores = {i: sum(x * y for x, y in zip(units[a], u)) for i, u in units.items() if len(u) == len(units[a])}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in ranked if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            expected |= {(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(fit)}
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert set(got) == expected and len(got) == len(expected) > 1000
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def expected_bytes(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for i, d in enumerate(data):
        gone = [False] * len(d)
        for at in range(len(d) - 199):
            if seen[d[at:at + 200]] > 1:
                gone[at:at + 200] = [True] * 200
        spans = sum(now and not before for before, now in zip([False] + gone, gone))
        yield i, len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()


def test_repeated_strings_against_plain_python(spark, monkeypatch):
    rng = random.Random(8)
    def prose(n):
        return "".join(rng.choices("abcdefgh é", k=n))
    shared, short = prose(900), prose(199)
    texts = [prose(300) + shared + prose(200), shared[100:700] + prose(40), prose(90) + shared[350:] + prose(3), None, "", "a" * 1500,
             "x" * 199, "y" * 200, "z" * 201, short + "1" + prose(400), short + "2", prose(5000), "ab" * 300 + prose(250) + "ab" * 110]
    texts += [prose(rng.randint(0, 80)) + shared[200:460] + prose(rng.randint(0, 80)) for _ in range(60)]   # one passage, other words around it
    texts += [texts[0], texts[11][:2500] + "!" + texts[11][2500:]]
    rows = [(t, "en", "s") for t in texts]
    expected = sorted(expected_bytes(texts))
    for limit, piece in ((1000, 1 << 20), (5, 700)):   # suffix arrays; then segments cut into strings, and texts into pieces
        monkeypatch.setattr(byte_repeats, "SORTED_SEGMENTS", limit)
        monkeypatch.setattr(byte_repeats, "PIECE", piece)
        left = byte_repeats.without_repeated_bytes(table(spark, rows))
        got = sorted((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), hashlib.sha256(r.kept).hexdigest())
                     for r in left.collect())
        assert got == expected
    once = table(spark, rows[11:12])
    assert [len(r.removed) for r in byte_repeats.without_repeated_bytes(once.union(once)).collect()] == [0, 0]
    unnamed = table(spark, [rows[0]] * 2 + rows[11:12]).withColumn("doc_id", F.lit(None))
    assert sorted(len(r.removed) for r in byte_repeats.without_repeated_bytes(unnamed).collect()) == [0, 0, 0]
    assert byte_repeats.without_repeated_bytes(once.limit(0)).count() == 0


def test_maximal_repeats_have_all_occurrences():
    rng = random.Random(4)
    core, more = (bytes(rng.choices(range(97, 123), k=n)) for n in (220, 30))
    segments = [b"1" + core + b"2", b"3" + core + more + b"4", b"5" + core + more + b"6", b"7" + core[1:] + b"8"]
    found = {length: sorted(where) for length, where in byte_repeats.maximal_repeats(segments)}
    assert found == {250: [(1, 1), (2, 1)], 220: [(0, 1), (1, 1), (2, 1)], 219: [(0, 2), (1, 2), (2, 2), (3, 1)]}


def test_repeats_in_a_segment_leave_as_joined_parts():
    rng = random.Random(4)
    core, more, gap = (bytes(rng.choices(range(97, 123), k=n)) for n in (220, 30, 90))
    texts = [b"1" + core + b"2", b"3" + core + more + b"4" + gap + core, b"5" + core + more + b"6"]
    group = pd.DataFrame({"anchor": 1, "doc_id": [7, 8, 9], "version": 0, "start": [10, 20, 30], "size": [len(t) for t in texts], "text": texts})
    found = byte_repeats._sorted_segments(group).sort_values(["doc_id", "start"])
    assert found[["doc_id", "start", "size"]].values.tolist() == [[7, 11, 220], [8, 21, 250], [8, 21 + 250 + 1 + 90, 220], [9, 31, 250]]
    assert len(byte_repeats._sorted_segments(group.head(1))) == 0


def test_terms_are_cut_alike_in_pieces(monkeypatch):
    text = "Ein Wört, zwei WÖRTER; x1y  déjà-vu\n".encode() * 9
    monkeypatch.setattr(divergence, "PIECE", 7)
    terms = [t for piece in divergence._terms(text) for t in piece]
    assert terms == re.findall(rb"[a-z\x80-\xff]+", text.replace(b"W", b"w").replace(b"E", b"e").replace(b"R", b"r").replace(b"T", b"t"))
