"""Find credentials in texts, with a random forest that removes false positives.

A pattern proposes long strings of credential characters, and the whole value that follows a
credential's name and ``=`` or ``:``, whatever its length and characters. A random forest trained
on labelled findings then judges each by its length, its character transitions (how often the kind of
character changes, and how usual its letter pairs are in the corpus), the share of it that
dictionary words cover, whether it is part of a path or address, and how many of the words around it
are dictionary words, as in running text. Credential names among these are left out, because the
training labels come from them.
Letter pairs and the dictionary (the most frequent words) are counted over all documents.

Values generated from the corpus's words and from random characters join the labelled findings, so
that the forest also knows passwords, keys and plain values of kinds that the corpus labels nowhere.

Training uses at most ``TRAINING_FINDINGS`` labelled findings, up to half of them of each kind,
chosen by hash after equal ones are folded. Defined cases:
null and empty texts hold no finding; repeated rows repeat their findings; findings may overlap, and masking
replaces what overlapping secrets cover by one mask.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import cut_lineage
from .words import over_texts

CANDIDATE = re.compile(r"[A-Za-z0-9+/=_.@\-]{16,}")
# Also inside longer names, such as DB_PASSWORD, clientSecret and secret_key_base.
CREDENTIAL_NAME = re.compile(r"(?i)(?:token|secret|passwd|password|passphrase|(?:api|access|private)[_-]?key|credential)s?"
                             r"(?:[_-][\w-]{0,40}|key|id|value|\d{1,4})?(?![^\W_])")
# Training labels where nobody has labelled findings by hand: a quoted value assigned to a credential's
# name and a key of a known format are secrets, and what stands near no such name is not.
ASSIGNED = re.compile(CREDENTIAL_NAME.pattern + r"""[\\"'\]]*\s*[:=]+>?\s*["']$""")
KNOWN_KEY = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_\w{36}|github_pat_\w{22}|glpat-[\w-]{20}|xox[abeoprs]-[\w-]{10}"
                       r"|AIza[\w-]{35}|[srp]k_(?:live|test)_\w{16}|sk-[\w-]{20}|eyJ[\w-]{8,}\.eyJ[\w-]{8,}")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*")
SEPARATOR = re.compile(r"[:=]+>?")
NAME_BEFORE = re.compile(CREDENTIAL_NAME.pattern + r"""[\\"'\]]*\s*$""")
VALUE = re.compile(r"""\s*(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)')|[^\S\n]*(\S+)""")
TRAINING_FINDINGS = 20_000
DICTIONARY_WORDS = 5_000
EXAMPLES = 5_000
FEATURES = ("length", "changes", "rare_pairs", "dictionary", "path", "digits", "words_before", "words_after")
WORD = re.compile(r"[^\W\d_]+")
NEIGHBOURS, REACH = 3, 60   # words on each side, within so many characters
MASK = "<secret>"


def corpus_language(docs: DataFrame) -> tuple[frozenset[str], np.ndarray]:
    """The most frequent words of four to twelve letters, and log frequencies of byte pairs."""
    def count(batch):
        pairs, words = np.zeros(65536, np.int64), Counter()
        for text in batch.column("text").to_pylist():
            if text:
                data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.int64)
                pairs += np.bincount(data[:-1] * 256 + data[1:], minlength=65536)
                words.update(text.lower().split())
        at = np.flatnonzero(pairs)
        kept = [(w, n) for w, n in words.items() if 4 <= len(w) <= 12 and w.isalpha()]
        return pa.record_batch({"pair": pa.array([*at.tolist(), *[-1] * len(kept)], pa.int32()),
                                "word": pa.array([*[None] * len(at), *(w for w, _ in kept)], pa.string()),
                                "n": pa.array([*pairs[at].tolist(), *(n for _, n in kept)], pa.int64())})

    counted = cut_lineage(over_texts(docs, count, "pair int, word string, n long", ("text",)).groupBy("pair", "word").agg(F.sum("n").alias("n")))
    top = counted.where("pair < 0").orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).select("word").collect()
    pairs = np.ones(65536)
    for row in counted.where("pair >= 0").collect():   # at most 65536
        pairs[row.pair] += row.n
    return frozenset(row.word for row in top), np.log(pairs / pairs.sum()).astype(np.float32)


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every string in ``text`` that may be a secret, in order."""
    found = {m.span() for m in CANDIDATE.finditer(text)}
    for m in SEPARATOR.finditer(text):
        if NAME_BEFORE.search(text[max(0, m.start() - 80):m.start()]) and (value := VALUE.match(text, m.end())):
            found.add(value.span(value.lastindex))
    return sorted(found)


def _running_text(around: list[str], words: frozenset[str]) -> float:
    """Share of dictionary words among neighbouring words other than credential names."""
    around = [w for w in around if not CREDENTIAL_NAME.search(w)]
    return sum(w.lower() in words for w in around) / max(1, len(around))


def _describe(text: str, start: int, end: int, words: frozenset[str], pairs: np.ndarray) -> list[float]:
    value = text[start:end]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in value]
    lower, covered, i = value.lower(), 0, 0
    while i < len(lower) - 3:
        n = next((n for n in range(min(12, len(lower) - i), 3, -1) if lower[i:i + n] in words), 0)
        covered, i = covered + n, i + (n or 1)
    data = np.frombuffer(lower.encode(), np.uint8).astype(np.int64)
    return [float(len(value)), sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value),
            -float(pairs[data[:-1] * 256 + data[1:]].mean()) if len(data) > 1 else 0.0, covered / len(value),
            float(value.count("/") + value.count(".") + value.count("@") + (text[max(0, start - 1):start] in ("/", "\\"))),
            kinds.count("d") / len(value),
            _running_text(WORD.findall(text[max(0, start - REACH):start])[-NEIGHBOURS:], words),
            _running_text(WORD.findall(text[end:end + REACH])[:NEIGHBOURS], words)]


def _labels(text: str, found: list[tuple[int, int]]) -> list[int | None]:
    """1 for findings that are secrets by name or format, 0 for those without a sign of it, else None."""
    keys = [m.span() for m in PRIVATE_KEY.finditer(text)]
    out = []
    for start, end in found:
        before = text[max(0, start - 80):start]
        if ASSIGNED.search(before) or KNOWN_KEY.search(text, start, end) or any(a < end and start < b for a, b in keys):
            out.append(1)
        else:   # a value near a credential's name but not assigned to it, or joined to the name, stays open
            out.append(None if CREDENTIAL_NAME.search(text, max(0, start - 40), end) else 0)
    return out


def examples(language: tuple) -> list[tuple[list[float], float]]:
    """``(features, label)`` of generated values: random and altered-word secrets, and plain values."""
    rng, words = random.Random(7), sorted(language[0]) or ["value"]
    low, up, digits, signs = string.ascii_lowercase, string.ascii_uppercase, string.digits, "!#$%&*+-?@^_"
    kinds = (low + up + digits, low + up + digits + signs, low + digits, up + digits, "0123456789abcdef", low + up + digits + "+/")
    made = []
    for i in range(EXAMPLES // 5):
        word, other, number = rng.choice(words), rng.choice(words), str(rng.randrange(10 ** rng.randint(1, 4)))
        altered = "".join({"a": "4", "e": "3", "o": "0", "i": "1", "s": "$"}.get(c, c) if rng.random() < 0.5 else c for c in word)
        made += [("".join(rng.choices(kinds[i % len(kinds)], k=rng.randint(6, 64))), 1.0),
                 (rng.choice((word + number + other, altered.title() + rng.choice(signs) + number,
                              altered + rng.choice(signs) + other + rng.choice(signs) + number)), 1.0),
                 (rng.choice((word, word[:rng.randint(1, 4)], word.title() + rng.choice(("", ".", ",")))), 0.0),
                 (rng.choice((number, word + "_" + other, f"{word}.{other}()", f"{word}({other})", f"<{word}>", f"${{{word}}}")), 0.0),
                 (rng.choice((f"//www.{word}.com/{other}/{word}.html", f"{word}.{other}{number}@{other}.example.com",
                              f"/{word}/{other}/{number}", f"{word}-{other}-{word}")), 0.0)]

    def around() -> str:   # running text, code or nothing, whatever the value is
        return rng.choice(("", " ".join(rng.choices(words, k=NEIGHBOURS)), " ".join("".join(rng.choices(low, k=5)) for _ in range(NEIGHBOURS))))

    found = []
    for value, label in made:
        before, after = around() + " ", " " + around()
        found.append((_describe(before + value + after, len(before), len(before) + len(value), *language), label))
    return found


def findings(docs: DataFrame, language: tuple) -> DataFrame:
    """``(doc_id, start, length, features, label)`` for every candidate of every text.

    ``label`` is 1 or 0 where name or format tell whether the candidate is a secret.
    """
    shared = docs.sparkSession.sparkContext.broadcast(language)

    def scan(batch):
        out = {"doc_id": [], "start": [], "length": [], "features": [], "label": []}
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            found = candidates(text or "")
            for (start, end), label in zip(found, _labels(text or "", found)):
                row = (doc_id, start, end - start, _describe(text, start, end, *shared.value), label)
                for name, value in zip(out, row):
                    out[name].append(value)
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.float64()), pa.int32())
        return pa.record_batch([pa.array(v, k) for v, k in zip(out.values(), kinds)], names=list(out))

    return over_texts(docs, scan, "doc_id long, start int, length int, features array<double>, label int")


def train(labelled: DataFrame, more: list[tuple] = ()) -> list[tuple] | None:
    """Fit the forest on ``(features, label)`` and ``more`` such rows; each tree becomes arrays that tasks can follow."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import array_to_vector

    folded = cut_lineage(labelled.where("label is not null").select("features", F.col("label").cast("double").alias("label")).distinct())
    rows = [row for label in (0, 1) for row in folded.where(F.col("label") == label).orderBy(
        F.xxhash64("features"), "features").limit(TRAINING_FINDINGS // 2).collect()]
    rows = [*map(tuple, rows), *more]
    if len({label for _, label in rows}) < 2:
        return None
    sample = labelled.sparkSession.createDataFrame(rows, "features array<double>, label double")
    forest = RandomForestClassifier(numTrees=20, maxDepth=8, seed=5).fit(
        sample.select(array_to_vector("features").alias("features"), "label"))

    def follow(node, out):
        at = len(out)
        if node.subtreeDepth() == 0:
            stats = node.impurityStats().stats()
            out.append((-1, 0.0, 0, 0, stats[1] / (stats[0] + stats[1])))
            return at
        out.append(None)
        left, right = follow(node.leftChild(), out), follow(node.rightChild(), out)
        out[at] = (node.split().featureIndex(), node.split().threshold(), left, right, 0.0)
        return at

    trees = []
    for tree in forest.trees:
        nodes: list = []
        follow(tree._call_java("rootNode"), nodes)
        trees.append(nodes)
    return trees


def probability(features: list[float], trees: list | None) -> float:
    """Mean over the trees of the share of secrets in the leaf that the features reach."""
    if trees is None:
        return 1.0
    total = 0.0
    for nodes in trees:
        at = nodes[0]
        while at[0] >= 0:
            at = nodes[at[2] if features[at[0]] <= at[1] else at[3]]
        total += at[4]
    return total / len(trees)


def fitted(docs: DataFrame) -> tuple:
    """Language statistics and a forest for ``docs``, labelled by credential names and key formats.

    The forest does not see the names, so that it also finds secrets elsewhere.
    """
    language = corpus_language(docs)
    return language, train(findings(docs, language).select("features", "label"), examples(language))


def secrets(docs: DataFrame, model: tuple | None = None) -> DataFrame:
    """``(doc_id, start, length, probability, secret)`` for every candidate of every text."""
    language, trees = model or fitted(docs)
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def judge(batches):
        for batch in batches:
            p = [probability(x, shared.value) for x in batch.column("features").to_pylist()]
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "start", "length")), pa.array(p, pa.float64()),
                                   pa.array([x >= 0.5 for x in p], pa.bool_())],
                                  names=["doc_id", "start", "length", "probability", "secret"])

    return findings(docs, language).mapInArrow(judge, "doc_id long, start int, length int, probability double, secret boolean")


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by ``<secret>``; a column ``n_chars`` follows the text."""
    language, trees = fitted(docs)
    shared, columns = docs.sparkSession.sparkContext.broadcast((language, trees)), docs.columns

    def mask(batch):
        (words, pairs), forest = shared.value
        texts = []
        for text in batch.column("text").to_pylist():
            parts, done = [], 0
            for start, end in candidates(text or ""):
                if probability(_describe(text, start, end, words, pairs), forest) >= 0.5:
                    if start >= done:
                        parts += [text[done:start], MASK]
                    done = max(done, end)
            texts.append("".join([*parts, text[done:]]) if parts else text)
        new = {"text": pa.array(texts, pa.string())}
        if "n_chars" in columns:
            new["n_chars"] = pa.array([None if a is None and b is None else len(a or "") for a, b in zip(
                texts, batch.column("n_chars").to_pylist())], batch.schema.field("n_chars").type)
        return pa.record_batch([new.get(c, batch.column(i)) for i, c in enumerate(columns)], names=columns)

    return over_texts(docs, mask, docs.schema, tuple(columns))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Candidates in the ``documents`` table with the forest's judgement."""
    return secrets(spark.read.parquet(f"{base}/documents.parquet"))
