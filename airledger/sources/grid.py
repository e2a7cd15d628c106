"""Importing the location file: a headed CSV of latitude and longitude, one point per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .. import schemas
from ..session import cut_lineage


def with_line_index(df: DataFrame) -> DataFrame:
    """Add ``loc_idx``: the 0-based position of each row in file order, across all splits.

    Spark packs file splits into tasks by size, not by position, so the order comes from
    each row's file path and split offset (``_metadata``) and its position inside the split.
    The tagged rows are checkpointed so positions are fixed, and each split's offset comes
    from a small table of per-split counts.
    """
    tagged = cut_lineage(df.select("*", F.col("_metadata.file_path").alias("_file"),
                                   F.col("_metadata.file_block_start").alias("_block"),
                                   F.monotonically_increasing_id().alias("_mid")))
    splits = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (tagged.join(F.broadcast(splits), ["_file", "_block"])
            .withColumn("loc_idx", (F.col("_before") + F.col("_mid") - F.col("_first")).cast("long"))
            .drop("_file", "_block", "_mid", "_first", "_before"))


def read_location_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the location file (CSV with a header) as ``loc_idx, latitude, longitude``.

    Blank or non-numeric coordinates read as null; every line is kept.
    """
    raw = spark.read.schema(schemas.LOCATION_CSV).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return with_line_index(raw).select("loc_idx", "latitude", "longitude")
