"""Per-place statistics for all time and each calendar month.

The exact route goes through a histogram: rows are counted per place, month and index
value. That rollup is tiny (at most one row per distinct value per place-month), folds a
hot place before any shuffle, gives the all-time figures without a second scan, and
yields nearest-rank percentiles, means and shares exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from .. import config
from ..functions.geo import with_geohash
from ..functions.timefns import month_key, month_label
from ..session import cut_lineage

STAT_COLUMNS = ["timeframe", "latitude", "longitude", "geohash", "p50_aqi", "p10_aqi", "p01_aqi", "avg_aqi",
                "share_ge80", "point_count", "sort_key"]
SKETCH_SIZE = 1000   # values that a quantile sketch keeps at its lowest level
METRIC_COLUMNS = ["p50_aqi", "p10_aqi", "p01_aqi", "avg_aqi", "share_ge80", "point_count", "sort_key"]


def valid_values(readings: DataFrame) -> DataFrame:
    """Rows that count towards statistics: both coordinates and a non-null index value."""
    return readings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                          & F.col("aqi").isNotNull())


def month_histogram(readings: DataFrame) -> DataFrame:
    """Rows per place, month start and index value: ``latitude, longitude, month_start, aqi, n``."""
    return (valid_values(readings)
            .groupBy("latitude", "longitude", F.date_trunc("month", "datetime").alias("month_start"), "aqi")
            .agg(F.count(F.lit(1)).alias("n")))


def aqi_histogram(readings: DataFrame) -> DataFrame:
    """The compact rollup behind the statistics: rows per place, ``YYYY-MM`` month and value."""
    return month_histogram(readings).select("latitude", "longitude", month_key("month_start").alias("month"),
                                            "aqi", F.col("n").alias("readings"))


def sort_key(p50: Column, p10: Column, p01: Column, avg: Column, count: Column) -> Column:
    """Ranking key: the percentiles, the mean rounded half away from zero and the capped count
    packed into one 64-bit number, minus a penalty for places with too few values."""
    def z(c):
        return F.coalesce(c.cast("long"), F.lit(0).cast("long"))

    n = z(count)
    parts = [F.try_multiply(z(p50), F.lit(10**8)), F.try_multiply(z(p10), F.lit(10**6)), F.try_multiply(z(p01), F.lit(10**4)),
             F.try_multiply(F.round(F.coalesce(avg, F.lit(0.0)), 0).try_cast("long"), F.lit(100)),
             F.least(n, F.lit(99).cast("long")),
             F.when(n < config.CONFIDENCE_MIN_POINTS, F.lit(-config.LOW_CONFIDENCE_PENALTY)).otherwise(F.lit(0))]
    # A place with an outsize value has no key instead of failing the whole job.
    return reduce(F.try_add, parts).cast("long")


def _rank_target(k: int, n: Column) -> Column:
    # ceil(k * n / 100) in integers: the nearest-rank position of percentile k.
    return F.floor((n * k + 99) / 100).cast("long")


def stats_from_histogram(hist: DataFrame) -> DataFrame:
    """Statistics per timeframe and place from ``month_histogram`` rows.

    Each histogram row feeds its month and ``All Time``. Per group the value counts are
    sorted once and scanned once for the three nearest-rank percentiles.
    """
    expanded = hist.select("latitude", "longitude", "aqi", "n",
                           F.explode(F.array(month_label("month_start"), F.lit(config.ALL_TIME))).alias("timeframe"))
    grouped = expanded.groupBy("timeframe", "latitude", "longitude").agg(
        F.array_sort(F.collect_list(F.struct("aqi", "n"))).alias("h"),
        F.sum("n").alias("point_count"),
        F.sum(F.col("aqi").cast("decimal(20,0)") * F.col("n")).alias("total"),   # an outsize value must not overflow
        F.sum(F.when(F.col("aqi") >= config.EXCELLENT_THRESHOLD, F.col("n")).otherwise(0)).alias("excellent"))
    n = F.col("point_count")
    t50, t10, t01 = _rank_target(50, n), _rank_target(10, n), _rank_target(1, n)
    init = F.struct(F.lit(0).cast("long").alias("cum"), F.lit(None).cast("long").alias("p50"),
                    F.lit(None).cast("long").alias("p10"), F.lit(None).cast("long").alias("p01"))

    def step(acc, e):
        cum = acc["cum"] + e["n"]
        return F.struct(cum.alias("cum"),
                        F.coalesce(acc["p50"], F.when(cum >= t50, e["aqi"])).alias("p50"),
                        F.coalesce(acc["p10"], F.when(cum >= t10, e["aqi"])).alias("p10"),
                        F.coalesce(acc["p01"], F.when(cum >= t01, e["aqi"])).alias("p01"))

    scanned = grouped.select("timeframe", "latitude", "longitude", "point_count", "total", "excellent",
                             F.aggregate("h", init, step).alias("q"))
    avg = F.col("total").cast("double") / n.cast("double")
    share = F.col("excellent").cast("double") / n.cast("double")
    return with_geohash(scanned).select(
        "timeframe", "latitude", "longitude", "geohash",
        F.col("q.p50").alias("p50_aqi"), F.col("q.p10").alias("p10_aqi"), F.col("q.p01").alias("p01_aqi"),
        avg.alias("avg_aqi"), share.alias("share_ge80"), n.cast("long").alias("point_count"),
        sort_key(F.col("q.p50"), F.col("q.p10"), F.col("q.p01"), avg, n).alias("sort_key"))


def location_stats(readings: DataFrame) -> DataFrame:
    """Exact statistics per timeframe ('All Time' and each month) and exact place."""
    return stats_from_histogram(month_histogram(readings))


def approx_location_stats(readings: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """The same statistics with sketch percentiles, for tables too large for exact ones.

    Readings are folded once, into a quantile sketch per place and month; the sketches of a
    place are then merged for ``All Time``. Places with at most ``size`` values get their exact
    percentiles, for others the rank is off by about ``2 / size`` of their values. Mean, share
    and count stay exact.
    """
    months = cut_lineage(valid_values(readings).groupBy(
        "latitude", "longitude", F.date_trunc("month", "datetime").alias("month_start")).agg(
        F.kll_sketch_agg_bigint("aqi", F.lit(size)).alias("sketch"),
        F.count(F.lit(1)).alias("point_count"),
        F.sum(F.col("aqi").cast("decimal(20,0)")).alias("total"),
        F.count_if(F.col("aqi") >= config.EXCELLENT_THRESHOLD).alias("excellent")))
    whole = months.groupBy("latitude", "longitude").agg(
        F.kll_merge_agg_bigint("sketch", F.lit(size)).alias("sketch"),
        *[F.sum(c).alias(c) for c in ("point_count", "total", "excellent")])
    both = months.withColumn("timeframe", month_label("month_start")).drop("month_start").unionByName(
        whole.withColumn("timeframe", F.lit(config.ALL_TIME)))
    ranks = F.array(F.lit(0.5), F.lit(0.1), F.lit(0.01))
    read = both.withColumn("q", F.kll_sketch_get_quantile_bigint("sketch", ranks)).drop("sketch")
    p50, p10, p01 = (F.get("q", F.lit(i)) for i in range(3))
    n = F.col("point_count")
    avg = F.col("total").cast("double") / n.cast("double")
    return with_geohash(read).select(
        "timeframe", "latitude", "longitude", "geohash",
        p50.alias("p50_aqi"), p10.alias("p10_aqi"), p01.alias("p01_aqi"), avg.alias("avg_aqi"),
        (F.col("excellent").cast("double") / n.cast("double")).alias("share_ge80"), n.cast("long").alias("point_count"),
        sort_key(p50, p10, p01, avg, n).alias("sort_key"))


def timeframe_catalogue(stats: DataFrame) -> DataFrame:
    """Timeframes in display order (plain string order: months, then 'All Time').

    There is one row per calendar month plus one, so the global ordering is tiny.
    """
    per = stats.groupBy("timeframe").agg(F.count(F.lit(1)).alias("places"))
    order = Window.orderBy("timeframe")
    return per.select((F.row_number().over(order) - 1).cast("int").alias("position"), "timeframe", "places")


def published_metrics(stats: DataFrame) -> DataFrame:
    """Statistics as published: mean rounded half to even at 2 places, share at 4."""
    return stats.select(
        "timeframe", "latitude", "longitude", "p50_aqi", "p10_aqi", "p01_aqi",
        (F.rint(F.col("avg_aqi") * 100.0) / 100.0).alias("avg_aqi"),
        (F.rint(F.col("share_ge80") * 10000.0) / 10000.0).alias("share_ge80"),
        "point_count", "sort_key")


def map_locations(stats: DataFrame) -> DataFrame:
    """One row per place: a map from timeframe to its seven published metrics.

    Readings without a time count for ``All Time`` only.
    """
    pub = published_metrics(stats).where(F.col("timeframe").isNotNull())
    entry = F.struct(F.col("timeframe"), F.struct(*METRIC_COLUMNS))
    return (pub.groupBy("latitude", "longitude")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("stats")))


def manifest(stats: DataFrame, generated_at: Column, version: str = config.DOCUMENT_VERSION) -> DataFrame:
    """The one-row manifest: version, generation time, timeframes in string order, place count."""
    return stats.agg(
        F.sort_array(F.collect_set("timeframe")).alias("timeframes"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("location_count")).select(
        F.lit(version).alias("version"), generated_at.cast("timestamp").alias("generated_at"), "timeframes",
        F.col("location_count").cast("long").alias("location_count"))
