"""Stretches of consecutive hours with poor air."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .. import config

PLACE = list(config.PLACE)


def _numbered(rows: DataFrame, group: list[str], new_run: Column) -> DataFrame:
    """Number the runs of each group: ``run`` grows by one where ``new_run`` holds."""
    order = Window.partitionBy(*group).orderBy("start_hour")
    return (rows.withColumn("previous", F.lag("last_hour").over(order))
            .withColumn("run", F.sum(F.when(new_run, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0))))


def poor_air_episodes(readings: DataFrame, threshold: int = config.POOR_AIR_BELOW) -> DataFrame:
    """Every longest run of successive hours whose value on the preferred scale is below ``threshold``.

    An hour's value is the lowest of its rows, so repeated rows fold away before anything else
    moves. Runs are first found within a place's months and then joined where one ends and the
    next begins at a month's turn, so the hours of one place are never sorted in one task.
    """
    hours = (readings.where(F.col("aqi").isNotNull() & (F.col("aqi_code") == config.PREFERRED_CODE))
             .groupBy(*PLACE, F.date_trunc("hour", "datetime").alias("start_hour")).agg(F.min("aqi").alias("aqi"))
             .where(F.col("aqi") < threshold))
    apart = F.coalesce(F.col("start_hour") != F.col("previous") + F.expr("INTERVAL 1 HOUR"), F.lit(True))

    month = [*PLACE, "month"]
    single = hours.select(*PLACE, F.date_trunc("month", "start_hour").alias("month"), "start_hour",
                          F.col("start_hour").alias("last_hour"), "aqi")
    total = F.sum(F.col("aqi").cast("decimal(20,0)"))   # an outsize value must not overflow
    within = _numbered(single, month, apart).groupBy(*month, "run").agg(
        F.min("start_hour").alias("start_hour"), F.max("last_hour").alias("last_hour"), F.count("*").alias("hours"),
        F.min("aqi").alias("min_aqi"), total.alias("total"))
    return (_numbered(within.drop("run"), PLACE, apart).groupBy(*PLACE, "run")
            .agg(F.min("start_hour").alias("start_hour"), F.max("last_hour").alias("last_hour"), F.sum("hours").alias("hours"),
                 F.min("min_aqi").alias("min_aqi"), F.sum("total").alias("total"))
            .select(*PLACE, "start_hour", "last_hour", "hours", "min_aqi",
                    (F.col("total").cast("double") / F.col("hours")).alias("avg_aqi")))
