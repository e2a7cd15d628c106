"""Data-quality reports over the grid and the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from .. import config
from ..functions.coerce import coordinate_check
from ..functions.geo import round_binary
from ..functions.timefns import month_key, utc
from ..session import broadcast_if_small

KEY = list(config.KEY)


def duplicate_grid_points(grid: DataFrame) -> DataFrame:
    """Rounded points listed on two or more usable grid lines."""
    lines = grid.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "loc_idx", "latitude", "longitude", round_binary(F.col("latitude")).alias("lat5"),
        round_binary(F.col("longitude")).alias("lon5"))
    return (lines.groupBy("lat5", "lon5").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("variants"),
        F.sort_array(F.collect_list("loc_idx")).alias("loc_idxs"))
        .where(F.col("lines") >= 2))


def duplicate_reading_keys(readings: DataFrame) -> DataFrame:
    """Keys stored more than once, with copies, distinct rows and value disagreement.

    The copies of a key are sorted by value and numbered, equal ones alike, so the last number is
    that of distinct rows. Every reading moves once for all counts.
    """
    key = Window.partitionBy(*KEY)
    by_row = key.orderBy("aqi", "aqi_code", "category")
    whole = by_row.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = readings.select(
        *KEY, F.col("aqi").isNull().alias("no_aqi"), F.count(F.lit(1)).over(whole).alias("copies"),
        F.dense_rank().over(by_row).cast("long").alias("row_no"),
        F.dense_rank().over(key.orderBy("aqi")).cast("long").alias("aqi_no"))
    return (numbered.where(F.col("copies") >= 2).groupBy(*KEY).agg(
        F.max("copies").alias("copies"), F.max("row_no").alias("distinct_rows"),
        (F.max("aqi_no") - F.max(F.col("no_aqi").cast("long"))).alias("distinct_aqi"),   # null is not a value
        F.bool_or("no_aqi").alias("has_null_aqi")))


def place_counts(readings: DataFrame) -> DataFrame:
    """Rows, first and last hour per exact stored place."""
    return readings.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("readings"), F.min("datetime").alias("first_hour"),
        F.max("datetime").alias("last_hour"))


def split_places(readings: DataFrame) -> DataFrame:
    """Rounded points stored under two or more exact coordinate pairs."""
    places = place_counts(readings).select("latitude", "longitude", "readings",
                                           round_binary(F.col("latitude")).alias("lat5"),
                                           round_binary(F.col("longitude")).alias("lon5"))
    return (places.groupBy("lat5", "lon5").agg(
        F.count(F.lit(1)).alias("places"), F.sum("readings").alias("readings"),
        F.max("readings").alias("main"))
        .where(F.col("places") >= 2)
        .select("lat5", "lon5", "places", "readings",
                (F.col("main").cast("double") / F.col("readings").cast("double")).alias("main_share")))


def grid_orphan_readings(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """Stored places matching no grid line, exactly or after rounding to 5 decimals."""
    places = place_counts(readings)
    lines = grid.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    exact = lines.select("latitude", "longitude").distinct()
    rounded = lines.select(round_binary(F.col("latitude")).alias("lat5"),
                           round_binary(F.col("longitude")).alias("lon5")).distinct()
    tagged = places.select("*", round_binary(F.col("latitude")).alias("lat5"),
                           round_binary(F.col("longitude")).alias("lon5"))
    return (tagged.join(broadcast_if_small(exact), ["latitude", "longitude"], "left_anti")
            .join(broadcast_if_small(rounded), ["lat5", "lon5"], "left_anti")
            .select("latitude", "longitude", "readings", "first_hour", "last_hour"))


def scale_mix_report(readings: DataFrame) -> DataFrame:
    """Per place and month: rows on the preferred index, on other scales, and without a code."""
    code = F.col("aqi_code")
    agg = readings.groupBy("latitude", "longitude", month_key("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(code == config.PREFERRED_CODE).alias("preferred"),
        F.count_if(code.isNotNull() & (code != config.PREFERRED_CODE)).alias("other"),
        F.count_if(code.isNull()).alias("no_code"),
        F.sort_array(F.collect_set("aqi_code")).alias("codes"))
    return agg.withColumn("mixed", F.size("codes") > 1)


def month_layout(readings: DataFrame) -> DataFrame:
    """What each month partition of the readings table holds."""
    return readings.groupBy(month_key("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("aqi").isNull()).alias("null_aqi"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("places"),
        F.min("datetime").alias("first_hour"), F.max("datetime").alias("last_hour"))


def period_readings(readings: DataFrame, start, end) -> DataFrame:
    """Stored rows with ``start <= datetime <= end``, unchanged.

    The time filter reaches the Parquet scan; on a month-partitioned table the matching
    month predicate prunes partitions too.
    """
    from ..sinks.store import READING_COLUMNS, restrict_months
    start, end = utc(start), utc(end)
    rows = restrict_months(readings, start, end)
    rows = rows.where((F.col("datetime") >= F.lit(start)) & (F.col("datetime") <= F.lit(end)))
    return rows.select(*READING_COLUMNS)


def coord_text_validation(inputs: DataFrame) -> DataFrame:
    """Coordinate text typed by users, parsed into a point or refused with a reason."""
    return inputs.select("input_id", coordinate_check("coord_text").alias("c")).select(
        "input_id", "c.latitude", "c.longitude", "c.status")
