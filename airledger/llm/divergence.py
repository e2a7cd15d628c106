"""How far the sources of a corpus differ in their words, and by which words.

Within a language every term is a row of counts, one per source. ``p`` is a term's smoothed share
of a source's words in parts of 10**9, in whole numbers. Two sources differ by the sum of
``abs(p - q)`` over all kept terms, most of which one or both of them never use. So the sum starts
from the value that holds if neither used any term, every term that a source uses corrects it, and
terms that both use correct it once more.

These last corrections come from a frequent-pattern tree: the terms' rows, ordered by source and
without zeros, are its paths, and terms that start with the same counts share nodes. A node stands
for all terms below it, so each node and ancestor correct their pair of sources once, however many
terms pass through both. The tree is a table with one row per node.

Defined cases: null texts, languages and sources count as empty strings; a source without kept
terms has the smoothed shares of zero counts; a language without kept terms has differences of 0.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..session import cut_lineage
from .words import small_batches

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
# Distinct (group, term) pairs that a task adds up before it hands them to Spark.
HELD_TERMS = 300_000

PIECE = 1 << 20   # bytes of a text that are cut into terms at once

# A-Z lower-cased, and a space for every byte that belongs to no term.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, n long, documents long"


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, piece by piece."""
    text, start = text.translate(_TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _term_counts(batches):
    """Occurrences and documents of every term, added up per task; term '' counts the documents."""
    def flush():
        rows = [(lang, source, term.decode(), n, documents[lang, source][term])
                for (lang, source), terms in counts.items() for term, n in terms.items()]
        counts.clear()
        documents.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 5, [pa.string()] * 3 + [pa.int64()] * 2)], ["lang", "source", "term", "n", "documents"])

    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            group, different = (lang.as_py(), source.as_py()), {b""}
            for terms in _terms(text.as_py()):
                counts[group].update(terms)
                different.update(terms)
            counts[group][b""] = 0
            documents[group].update(different)
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield flush()
    yield flush()


def _share(n, total, terms) -> Column:
    """``1 + floor(10**9 * (n + 5) / (total + 5 * terms))`` without rounding or overflow."""
    n, total, terms = (F.coalesce(F.col(x) if isinstance(x, str) else x, F.lit(0)).cast("decimal(20,0)") for x in (n, total, terms))
    part = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    whole = F.greatest(total + terms * SMOOTHING, F.lit(1).cast("decimal(30,0)"))
    return F.lit(1).cast("long") + ((part - part % whole) / whole).cast("long")


def _shared_terms(used: DataFrame) -> DataFrame:
    """``(lang, a, b, more)``: corrections for terms that both sources ``a < b`` use."""
    item = F.struct("source", "p", "unused")
    paths = (used.groupBy("lang", "term").agg(F.sort_array(F.collect_list(item)).alias("path"))
             .groupBy("lang", "path").agg(F.count("*").alias("terms")).where(F.size("path") > 1))
    nodes = (paths.withColumn("depth", F.explode(F.sequence(F.lit(2), F.size("path"))))
             .groupBy("lang", F.slice("path", 1, F.col("depth")).alias("path")).agg(F.sum("terms").alias("terms")))
    met = nodes.select("lang", "terms", F.element_at("path", -1).alias("b"),
                       F.explode(F.slice("path", 1, F.size("path") - 1)).alias("a"))
    a, b = F.col("a"), F.col("b")
    more = (F.abs(a.p - b.p) - F.abs(a.p - b.unused) - F.abs(a.unused - b.p) + F.abs(a.unused - b.unused))
    return met.groupBy("lang", a.source.alias("a"), b.source.alias("b")).agg(F.sum(F.col("terms") * more).alias("more"))


def _pairs(groups: DataFrame, used: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the difference of every two sources of a language."""
    other = groups.select("lang", F.col("source").alias("b"), F.col("unused").alias("other"))
    start = (groups.withColumnRenamed("source", "a").join(other, "lang").where("a < b")
             .select("lang", "a", "b", (F.col("terms") * F.abs(F.col("unused") - F.col("other"))).alias("more")))
    # Terms of equal count in a source correct its differences alike.
    alike = used.groupBy("lang", F.col("source").alias("a"), "p", "unused").agg(F.count("*").alias("n"))
    one = (alike.join(other, "lang").where("a <> b").groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
           .agg(F.sum(F.col("n") * (F.abs(F.col("p") - F.col("other")) - F.abs(F.col("unused") - F.col("other")))).alias("more")))
    total = (start.unionByName(one).unionByName(_shared_terms(used)).groupBy("lang", "a", "b").agg(F.sum("more").alias("value")))
    return total.select("lang", F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("row"), "value").select("lang", "row.*", "value")


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks the other sources by difference, the farthest first; part ``term`` holds the
    ``TOP_TERMS`` terms that the source uses more than its language does. Only terms in at least
    ``MIN_DOCUMENTS`` documents of a language take part.
    """
    small_batches(docs.sparkSession)
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                         F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    counted = cut_lineage(filled.mapInArrow(_term_counts, _COUNTS).groupBy("lang", "source", "term")
                          .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    kept = (counted.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
            .where(F.col("documents") >= MIN_DOCUMENTS).drop("documents"))
    used = cut_lineage(counted.where("term <> ''").drop("documents").join(kept, ["lang", "term"]))
    langs = used.dropDuplicates(["lang", "term"]).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = cut_lineage(counted.where("term = ''").select("lang", "source")
                         .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                         .join(langs, "lang", "left").withColumn("unused", _share(F.lit(0), "total", "terms"))
                         .withColumn("terms", F.coalesce("terms", F.lit(0))))
    used = cut_lineage(used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "unused", _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q")))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (used.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                        (F.col("p") - F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= TOP_TERMS))
    pairs = _pairs(groups, used).select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn(
        "rank", F.row_number().over(by_value))
    return pairs.union(terms)


def document_sources(spark: SparkSession, base: str) -> DataFrame:
    """Differences between the sources of the ``documents`` table."""
    return source_divergence(spark.read.parquet(f"{base}/documents.parquet"))
