"""Reading a raw-response archive kept as files, one JSON answer per object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as an archive row: ``generation, object_name, fetched_at, payload``.

    ``object_name`` is the path below ``root`` (``raw_responses/{period}/{lat}_{lon}.json``),
    the payload is the whole file as text, and the modification time stands in for the fetch
    time and the generation (microseconds), as a store holding one version per name
    provides. Names of any suffix are listed; replay reads only ``.json`` names.
    """
    jvm_root = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_root.getFileSystem(spark._jsc.hadoopConfiguration())
    root_path = fs.makeQualified(jvm_root).toUri().getPath().rstrip("/") + "/"
    files = (spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(root)
             .select(F.col("value").alias("payload"), F.col("_metadata.file_path").alias("uri"),
                     F.col("_metadata.file_modification_time").alias("fetched_at")))
    path = F.regexp_replace("uri", r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    name = F.when(path.startswith(root_path), F.substring(path, len(root_path) + 1, 1 << 20)).otherwise(path)
    from .tables import spread_scan
    return spread_scan(files).select(F.unix_micros("fetched_at").alias("generation"), name.alias("object_name"),
                                     "fetched_at", "payload")
