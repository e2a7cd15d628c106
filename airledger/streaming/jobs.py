"""Structured Streaming jobs: continuous archive ingest, incremental statistics, lookup monitor.

Every job keeps its progress in a checkpoint folder and writes each micro-batch to
folders named after the batch id with overwrite semantics, so a batch replayed after a
failure replaces its own output instead of adding to it. No watermark is set: late rows
(an old month loaded by a backfill, a delayed attempt) are always counted, and the state
is bounded by the data's natural keys (values per place, requests), not by time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import config, schemas
from ..operators import archive, merge, replay, stats
from ..session import cut_lineage, delete_folder, ensure_utc
from ..sinks.mapdoc import write_map_document
from ..sinks.store import append_readings, names_in, read_readings

PLACE = ["latitude", "longitude"]
NO_MONTH = -2**63   # stands for the month of readings without a time
STATS_SCHEMA = ("timeframe string, latitude double, longitude double, geohash string, p50_aqi long, p10_aqi long, "
                "p01_aqi long, avg_aqi double, share_ge80 double, point_count long, sort_key long")
REQUEST_STATE_SCHEMA = ("run_id long, status int, request_id long, attempts long, first_at timestamp, "
                        "last_at timestamp, batch long")


def stream_path(spark: SparkSession, path: str) -> str:
    """The file stream source watches folders; a single file is watched through a glob."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def _run(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything the micro-batches wrote under ``path`` (``batch=N`` folders)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# ------------------------------------------------------------------ archive ingest

INGEST_LOG_SCHEMA = ("latitude double, longitude double, datetime timestamp, aqi long, aqi_code string, "
                     "category string, generation long, batch long")


def archive_ingest(spark: SparkSession, source: str, readings: str, log: str, quarantine: str,
                   checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True,
                   baseline: DataFrame | None = None):
    """Ingest archive versions as they land in ``source`` (Parquet files of the archive table).

    Each micro-batch parses every version it holds, drops keys that were stored before the
    stream, keeps the lowest generation and first hour per key and records them in ``log``.
    Keys no other batch has inserted are appended to the readings table under the load
    ``archive-stream-<batch>``; a batch that runs again after a failure replaces its own rows.
    Where versions of a key arrive out of order, the insert-only readings table keeps the first
    to arrive and ``ingested_rows`` gives the lowest generation. Rejected objects and hours go to
    ``quarantine``. A restart resumes after the last committed batch. ``baseline`` holds
    readings stored outside ``readings`` (an older snapshot) whose keys also count as stored.
    """
    ensure_utc(spark)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = cut_lineage(archive.loadable_objects(batch, newest_only=False).drop("payload"))
        archive.quarantine(parsed).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        load = f"archive-stream-{batch_id}"
        stored = read_readings(spark, readings, without_loads="archive-stream-%")
        if baseline is not None:
            stored = stored.unionByName(baseline.select(*stored.columns))
        found = cut_lineage(replay.first_occurrence(merge.new_records(archive.flatten_records(parsed), stored)))
        found.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")
        append_readings(merge.new_records(found, read_readings(spark, readings, without_loads=load)), readings, load_id=load)

    writer = (_stream(spark, source, schemas.RAW_RESPONSES, files_per_trigger).writeStream
              .foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def ingested_rows(spark: SparkSession, log: str) -> DataFrame:
    """Rows the archive ingest inserted, with the generation that supplied each."""
    rows = _batches(spark, log, INGEST_LOG_SCHEMA).drop("batch")
    rest = [c for c in rows.columns if c not in config.KEY]
    return rows.groupBy(*config.KEY).agg(F.min_by(F.struct(*rest), "generation").alias("first")).select(
        *[c if c in config.KEY else f"first.{c}" for c in rows.columns])


# ------------------------------------------------------------------ incremental statistics

def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal rows of each batch as one with their number, so that a hot place sends few rows on."""
    for batch in batches:
        counted = pa.table(batch).group_by(batch.schema.names).aggregate([([], "count_all")])
        yield from counted.rename_columns([*batch.schema.names, "n"]).combine_chunks().to_batches()


def _add_to_place(place: tuple, arrived: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
    """Add new value counts to the histogram held for one place, and return all of it."""
    months, values, counts = held.get if held.exists else ([], [], [])
    total = Counter(dict(zip(zip(months, values), counts)))
    for part in arrived:
        for month, value, n in zip(part["month"].tolist(), part["aqi"].tolist(), part["n"].tolist()):
            total[month, value] += n
    months, values = map(list, zip(*total))
    counts = list(total.values())
    held.update((months, values, counts))
    yield pd.DataFrame({"latitude": place[0], "longitude": place[1], "month": months, "aqi": values, "n": counts})


def stats_refresh(spark: SparkSession, source: str, state: str, map_document: str, checkpoint: str,
                  files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the per-place statistics current as readings arrive, without rescanning history.

    The stream holds a value histogram per place, bounded by distinct values and not by rows.
    A micro-batch returns the histograms of the places it touched and only their statistics are
    computed. The others are taken over from the version before, the result is stored under
    ``state`` as the version of this batch, and the map document is published from it. A batch
    that runs again after a failure starts from the same histograms and the same version. Each
    run removes versions it wrote itself once two newer ones exist.
    """
    ensure_utc(spark)
    cells = stats.valid_values(_stream(spark, source, schemas.READINGS_LOOSE, files_per_trigger)).select(
        *[(F.col(c) + F.lit(0.0)).alias(c) for c in PLACE],   # -0.0 is the same place as 0.0
        F.coalesce(F.unix_seconds(F.date_trunc("month", "datetime")), F.lit(NO_MONTH)).alias("month"), "aqi")
    hist = cells.mapInArrow(_folded, "latitude double, longitude double, month long, aqi long, n long").groupBy(*PLACE).applyInPandasWithState(
        _add_to_place, "latitude double, longitude double, month long, aqi long, n long",
        "months array<long>, aqi array<long>, n array<long>", "update", GroupStateTimeout.NoTimeout)
    written: list[tuple[str, str]] = []

    def per_batch(touched: DataFrame, batch_id: int) -> None:
        month = F.timestamp_seconds(F.nullif("month", F.lit(NO_MONTH)))
        fresh = cut_lineage(stats.stats_from_histogram(touched.select(*PLACE, month.alias("month_start"), "aqi", "n")))
        kept = current_stats(spark, state, before=batch_id).join(fresh.select(*PLACE).distinct(), PLACE, "left_anti")
        version = f"{state}/{batch_id:010d}"
        fresh.unionByName(kept).write.mode("overwrite").parquet(version)
        now = spark.read.schema(STATS_SCHEMA).parquet(version)
        document = write_map_document(stats.map_locations(now), stats.manifest(now, F.current_timestamp()), map_document)
        written.append((version, document))
        if len(written) > 2:
            for folder in written.pop(0):
                delete_folder(spark, folder)

    writer = (hist.writeStream.outputMode("update").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def current_stats(spark: SparkSession, state: str, before: int | None = None) -> DataFrame:
    """The statistics as of the last micro-batch of ``stats_refresh``, or of the last one before a batch."""
    versions = [name for name in names_in(spark, state) if before is None or int(name) < before]
    if not versions:
        return spark.createDataFrame([], STATS_SCHEMA)
    return spark.read.schema(STATS_SCHEMA).parquet(f"{state}/{versions[-1]}")


# ------------------------------------------------------------------ lookup monitor

def lookup_monitor(spark: SparkSession, source: str, state: str, checkpoint: str,
                   files_per_trigger: int | None = None, available_now: bool = True):
    """Count lookup attempts per run, status and request as the attempt log streams in.

    Distinct requests cannot be counted by a streaming aggregate directly, so the state is
    kept per request (attempts, first and last time) and rolled up per run and status when
    read. Late attempts update their request's totals whenever they arrive.
    """
    ensure_utc(spark)
    attempts = _stream(spark, source, schemas.LOOKUP_ATTEMPTS, files_per_trigger)
    per_request = attempts.groupBy("run_id", "status", "request_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("attempted_at").alias("first_at"),
        F.max("attempted_at").alias("last_at"))

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{state}/batch={batch_id}")

    writer = (per_request.writeStream.outputMode("update").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def monitor_report(spark: SparkSession, state: str) -> DataFrame:
    """Attempts, distinct requests and first and last times per run and status."""
    cells = _batches(spark, state, REQUEST_STATE_SCHEMA)
    latest = cells.groupBy("run_id", "status", "request_id").agg(
        F.max_by(F.struct("attempts", "first_at", "last_at"), "batch").alias("s"))
    return latest.groupBy("run_id", "status").agg(
        F.sum("s.attempts").alias("attempts"), F.count(F.lit(1)).alias("requests"),
        F.min("s.first_at").alias("first_at"), F.max("s.last_at").alias("last_at"))

