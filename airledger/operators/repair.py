"""Rewriting the readings table: one scale throughout, one row per place and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .. import config
from ..functions.coerce import fractional_aqi, integral_aqi
from ..functions.geo import round_binary
from ..session import broadcast_if_small, cut_lineage
from . import archive

FALLBACK_CODE = "local_epa"


def paired_values(raw: DataFrame, from_code: str = FALLBACK_CODE, to_code: str = config.PREFERRED_CODE) -> DataFrame:
    """``(from_value, to_value, n)``: how often archived hours report both scales with these values."""
    def value(indexes: Column, code: str) -> Column:
        text = F.get(F.filter(indexes, lambda i: i["code"] == code), 0)["aqi"]
        return F.when(~F.coalesce(fractional_aqi(text), F.lit(False)), integral_aqi(text))

    def pair(hour: Column) -> list[Column]:
        return [value(hour["indexes"], from_code).alias("from_value"), value(hour["indexes"], to_code).alias("to_value")]

    both = F.filter("entries", lambda e: e["datetime"].isNotNull() & e["from_value"].isNotNull() & e["to_value"].isNotNull())
    return (archive.loadable_objects(raw, more=pair).select(F.explode(both).alias("hour"))
            .groupBy("hour.from_value", "hour.to_value").agg(F.count("*").alias("n")))


def conversion_table(pairs: DataFrame) -> DataFrame:
    """``(from_value, to_value, pairs)``: the lower median of the values that went with each ``from_value``."""
    each = Window.partitionBy("from_value")
    rising = each.orderBy("to_value").rowsBetween(Window.unboundedPreceding, 0)
    return (pairs.select("from_value", "to_value", F.sum("n").over(rising).alias("so_far"), F.sum("n").over(each).alias("pairs"))
            .where("2 * so_far >= pairs").groupBy("from_value").agg(F.min("to_value").alias("to_value"), F.first("pairs").alias("pairs")))


def converted_readings(readings: DataFrame, conversion: DataFrame, from_code: str = FALLBACK_CODE,
                       to_code: str = config.PREFERRED_CODE) -> DataFrame:
    """All readings, those on the ``from_code`` scale converted, with a ``converted`` flag.

    A value without pairs converts like the nearest value that has some, the lower one on a tie.
    """
    on_scale = (F.col("aqi_code") == from_code) & F.col("aqi").isNotNull()
    known = conversion.select(F.col("from_value").alias("value"), F.struct("from_value", "to_value").alias("known"))
    wanted = readings.where(on_scale).select(F.col("aqi").alias("value")).distinct().withColumn("known", F.lit(None).cast(known.schema["known"].dataType))
    # One row per index value in use, a few hundred however many readings there are.
    below, above = (Window.orderBy(order, F.col("known").isNull()).rowsBetween(Window.unboundedPreceding, 0)
                    for order in (F.asc("value"), F.desc("value")))
    near = known.union(wanted).select("value", "known", F.last("known", True).over(below).alias("low"), F.last("known", True).over(above).alias("high"))

    def away(side: str) -> Column:
        return F.abs(F.col("value").cast("decimal(20,0)") - F.col(side)["from_value"])

    use_high = F.col("low").isNull() | F.coalesce(away("high") < away("low"), F.lit(False))
    lookup = near.where("known is null").select(F.col("value").alias("aqi"), F.when(use_high, F.col("high")).otherwise(F.col("low"))["to_value"].alias("new"),
                                                F.lit(from_code).alias("aqi_code")).where("new is not null")
    done = F.col("new").isNotNull()
    return readings.join(broadcast_if_small(cut_lineage(lookup)), ["aqi", "aqi_code"], "left").select(
        "latitude", "longitude", "datetime", F.coalesce("new", "aqi").alias("aqi"),
        F.when(done, F.lit(to_code)).otherwise(F.col("aqi_code")).alias("aqi_code"),
        F.when(~done, F.col("category")).alias("category"), done.alias("converted"))


def repaired_readings(readings: DataFrame, raw: DataFrame, precision: int = config.COORD_DECIMALS) -> DataFrame:
    """One row per rounded place and hour of ``readings``, with the number of rows it stands for.

    Value, code and category come together from one stored or archived row: one with a value, then
    one on the preferred scale, a stored one, the newest archived one, the lowest value.
    """
    archived = archive.flatten_hours(raw).withColumn("stored", F.lit(0))
    rows = readings.withColumn("generation", F.lit(None).cast("long")).withColumn("stored", F.lit(1)).unionByName(archived)
    by_text = [part for c in ("aqi_code", "category") for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    order = F.struct(F.col("aqi").isNull().alias("empty"), (~F.col("aqi_code").eqNullSafe(config.PREFERRED_CODE)).alias("other_scale"),
                     (1 - F.col("stored")).alias("archived"), (-F.col("generation")).alias("age"), F.col("aqi"), *by_text)
    # Adding 0.0 turns a negative zero into a plain one.
    place = [(round_binary(c, precision) + 0.0).alias(c) for c in config.PLACE]
    return (rows.groupBy(*place, "datetime").agg(F.min(order).alias("best"), F.sum("stored").alias("stored_rows")).where("stored_rows > 0")
            .select(*config.KEY, "best.aqi", "best.aqi_code", "best.category", "stored_rows"))
