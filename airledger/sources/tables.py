"""Read the stored tables of a dataset folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import ensure_utc


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Tables whose rows are parsed with heavy per-row work (JSON bodies).
PARSED_TABLES = ("raw_responses",)


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a plain file scan over all cores when it yields fewer tasks than cores.

    A large table has many files and splits, so this only acts on small inputs such as a
    single big row group, where one task would otherwise do all the parsing. Called on a
    bare scan, the partition count comes from the file listing without running anything.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` (``{base}/{name}.parquet``) with its declared schema.

    Declaring the schema keeps types stable whatever the files say and lets column pruning
    and filter pushdown reach the Parquet scan.
    """
    ensure_utc(spark)
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))
    return spread_scan(df) if name in PARSED_TABLES else df


class Tables:
    """Lazy accessors for the tables of one dataset folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
