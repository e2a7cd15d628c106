"""URL rules kept in a Bloom filter cascade: exact answers without joining the rule list.

A url offers one key for each of its host's parent domains with each start of its path that a
rule uses the length of. All keys that the corpus offers are the universe. Level 0 of the
cascade is a Bloom filter of the listed keys; level 1 holds the universe's keys that level 0
accepts wrongly; level 2 the listed keys that level 1 accepts wrongly; and so on until none is
left. The first level that lacks a key settles it: an odd one means listed. For keys of the
universe the answer is exact.

Only DataFrame expressions run over urls and keys. The filters go to the tasks as constants;
their size follows the rule list, which is checked against ``MOST_RULES``.

Defined cases: a null url, or one without ``://``, has an empty host and path and fits no rule;
an unmatched url is allowed; a url keeps its row however often it repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import cut_lineage

MOST_RULES = 1_000_000
HASHES = 6
BITS_PER_KEY = 10
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))


@dataclass
class Level:
    """One Bloom filter: ``data`` holds ``8 * len(data)`` bits."""

    data: bytes
    number: int

    def holds(self, key: Column) -> Column:
        return F.forall(F.transform(_places(key, self.number, 8 * len(self.data)), self._bit), lambda bit: bit == 1)

    def _bit(self, place: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.lit(bytearray(self.data)), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
        return F.call_function("getbit", byte.cast("int"), (place % 8).cast("int"))


def _places(key: Column, number: int, bits: int) -> Column:
    return F.array(*(F.pmod(F.xxhash64(key, F.lit(number * HASHES + i)), F.lit(bits)) for i in range(HASHES)))


def _level(keys: DataFrame, number: int, count: int) -> Level:
    """The Bloom filter of ``count`` keys, its bytes put together by Spark."""
    size = max(64, -(-count * BITS_PER_KEY // 8))
    places = keys.select(F.explode(_places(F.col("key"), number, 8 * size)).alias("place")).distinct()
    data = bytearray(size)
    for row in places.groupBy(F.floor(F.col("place") / 8).alias("byte")).agg(
            F.sum(F.expr("shiftleft(1, cast(place % 8 as int))")).alias("value")).toLocalIterator():
        data[row.byte] = row.value
    return Level(bytes(data), number)


def cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell the ``listed`` keys from all others of the ``universe`` (column ``key``)."""
    sides = [cut_lineage(listed.select("key").distinct()), cut_lineage(universe.select("key").distinct().join(
        F.broadcast(listed.select("key")), "key", "left_anti"))]   # the list is checked to be short
    levels: list[Level] = []
    while (count := sides[0].count()) or not levels:
        levels.append(_level(sides[0], len(levels), count))
        sides = [cut_lineage(sides[1].where(levels[-1].holds(F.col("key")))), sides[0]]
    return levels


def member(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the universe is listed."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        answer = F.when(~level.holds(key), F.lit(level.number % 2 == 1)).otherwise(answer)
    return answer


def _parts(url: Column) -> tuple[Column, Column]:
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def judged_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages (page_id, url)`` with ``host``, ``path``, the fitting ``rule`` and the ``verdict``.

    ``rules`` has ``host``, ``path`` (with its leading slash) and ``verdict``. A rule fits its
    host and all subdomains when the path starts with the rule's; the longest wins.
    """
    rules = cut_lineage(rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("key"), "host", "path", "verdict").dropDuplicates(["key"]))
    if rules.count() > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules")
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    host, path = _parts(F.col("url"))
    urls = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*(F.substring("path", 1, n) for n in sorted(lengths, reverse=True))) if lengths else F.array()
    keys = F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p)))))
    universe = urls.select("host", "path").distinct().select(F.explode(keys).alias("key"))
    found = {}
    for verdict in ("allow", "block"):
        found[verdict] = cascade(rules.where(F.col("verdict") == verdict), universe)
    offered = urls.withColumn("keys", keys)
    hits = F.transform(F.filter("keys", lambda k: member(k, found["allow"]) | member(k, found["block"])),
                       lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"),
                                          F.when(member(k, found["block"]), "block").otherwise("allow").alias("verdict")))
    return offered.withColumn("best", F.array_max(hits)).select(
        "page_id", "host", "path",
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge the urls of the ``pages`` table by the built-in rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judged_urls(spark.read.parquet(f"{base}/pages.parquet"), rules)
