"""End-to-end jobs with durable effects: refresh, replay, merge, weekly ingest, month backfill.

Each job is three lazy plans with durable output between them (answers to archive,
archive to readings, readings to document). New rows are materialised in the shared
checkpoint folder before they are appended, so the append and its count agree and a lost
executor recomputes nothing that was already decided. The readings table is an
append-only Parquet table partitioned by month; one writer at a time is assumed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .. import config
from ..functions.timefns import request_stamp, utc
from ..operators import archive, lookup, merge, planning, repair, replay, stats
from ..session import cut_lineage, ensure_utc
from ..sinks.mapdoc import write_map_document
from ..sinks.store import append_readings, folder_exists, read_readings, write_archive, write_locations, write_quarantine
from ..sources.grid import read_location_csv


@dataclass
class Store:
    """Where a deployment keeps its tables (any Hadoop-compatible folder URLs)."""

    readings: str
    map_document: str
    quarantine: str
    archive: str | None = None


def import_grid(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Import the location file once: each line keeps its position as ``loc_idx``, with
    rounded point, rotation group and a validity status. Later runs read this table, so
    positions never change when the file is re-read with other splits."""
    typed = planning.grid_import(read_location_csv(spark, csv_path))
    write_locations(typed, out_path)
    return spark.read.parquet(out_path)


def resolve_archive(spark: SparkSession, raw: DataFrame, out_path: str) -> None:
    """Write the current version of every object, partitioned by period folder, payloads verbatim."""
    write_archive(archive.current_versions(raw), out_path)


def refresh_map(spark: SparkSession, store: Store, generated_at: _dt.datetime | None = None,
                baseline: DataFrame | None = None) -> DataFrame:
    """Recompute statistics from the whole readings table and replace the published document.

    ``baseline`` adds readings kept outside the store. Returns the statistics table. This is the
    stand-alone refresh entry point.
    """
    ensure_utc(spark)
    readings = _stored(spark, store, baseline)
    st = cut_lineage(stats.location_stats(readings))
    when = F.lit(generated_at) if generated_at else F.current_timestamp()
    write_map_document(stats.map_locations(st), stats.manifest(st, when), store.map_document)
    return st


def _stored(spark: SparkSession, store: Store, baseline: DataFrame | None) -> DataFrame:
    own = read_readings(spark, store.readings)
    return own if baseline is None else own.unionByName(baseline)


def refetch_failed(spark: SparkSession, store: Store, attempts: DataFrame, send: Callable[[DataFrame], DataFrame],
                   now: _dt.datetime, baseline: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Send every request of the attempt log that never succeeded once more, and load what arrives.

    ``send`` answers a table of requests: ``lookup.fetch_requests`` with a live service, or
    ``lookup.recorded_answers``. Answers are archived before they are parsed, each on its own,
    as two periods can share a start and thus an object name. New readings are appended in one
    merge and the map is refreshed. Returns the inserted readings and the requests that failed
    again, with their last status; running it again inserts nothing.
    """
    ensure_utc(spark)
    if store.archive is None:
        raise ValueError("an archive folder is required to ingest answers")
    answers = cut_lineage(send(lookup.failed_requests(attempts)))
    written = archive_answers(answers, store.archive, now)
    records = archive.flatten_records(archive.loadable_objects(written, newest_only=False))
    fresh = cut_lineage(merge.new_records(records, _stored(spark, store, baseline)).select(*archive.RECORD_COLUMNS))
    append_readings(fresh, store.readings)
    refresh_map(spark, store, baseline=baseline)
    return fresh, answers.where("status is null or status <> 200").drop("payload")


def harmonise_scales(spark: SparkSession, readings: DataFrame, raw: DataFrame, target: Store, conversion_path: str) -> DataFrame:
    """Write ``readings`` with one scale throughout as a new table, and refresh its map.

    The conversion learned from the archive is stored at ``conversion_path``; the old table stays
    as it is. Returns the new rows with their ``converted`` flag.
    """
    ensure_utc(spark)
    repair.conversion_table(repair.paired_values(raw)).write.mode("overwrite").parquet(conversion_path)
    rows = cut_lineage(repair.converted_readings(readings, spark.read.parquet(conversion_path)))
    append_readings(rows, target.readings, load_id="harmonised")
    refresh_map(spark, target)
    return rows


def repair_readings(spark: SparkSession, readings: DataFrame, raw: DataFrame, target: Store) -> DataFrame:
    """Write ``readings`` with one row per rounded place and hour as a new table, and refresh its map.

    The old table stays as it is. Returns the new rows with the number of rows each stands for.
    """
    ensure_utc(spark)
    rows = cut_lineage(repair.repaired_readings(readings, raw))
    append_readings(rows, target.readings, load_id="repaired")
    refresh_map(spark, target)
    return rows


def merge_batches(spark: SparkSession, store: Store, batches: DataFrame, dedupe: bool = False) -> int:
    """Merge staged record batches in order, insert-only; rejects go to the quarantine.

    Running it again with the same batches inserts nothing. Returns the inserted count.
    """
    ensure_utc(spark)
    typed = merge.typed_records(batches)
    rejects = typed.where(F.col("status") != "ok").select(
        F.col("batch_id").alias("generation"), F.lit(None).cast("string").alias("object_name"),
        F.lit(None).cast("int").alias("hour"), F.col("status").alias("reason"))
    write_quarantine(rejects, store.quarantine)
    rows = merge.ordered_merge(typed, read_readings(spark, store.readings, with_month=True))
    if dedupe:
        rows = merge.dedupe_by_key(rows)
    return append_readings(rows, store.readings)


def replay_archive(spark: SparkSession, store: Store, raw: DataFrame, prefix: str,
                   generated_at: _dt.datetime | None = None) -> dict:
    """Replay archived answers under ``prefix`` into the readings table.

    Rejected objects and hours are quarantined with a reason; new keys are appended; the
    map is refreshed only if at least one record parsed. A prefix matching nothing changes
    nothing, and a second run inserts nothing.
    """
    ensure_utc(spark)
    parsed = cut_lineage(archive.loadable_objects(replay.with_prefix(raw, prefix)).drop("payload"))
    objects = parsed.count()
    if objects == 0:
        return {"objects": 0, "records": 0, "inserted": 0, "refreshed": False}
    write_quarantine(archive.quarantine(parsed), store.quarantine)
    records = archive.flatten_records(parsed)
    parsed_count = records.count()
    fresh = merge.new_records(records, read_readings(spark, store.readings, with_month=True)).select(
        *archive.RECORD_COLUMNS)
    inserted = append_readings(fresh, store.readings)
    refreshed = parsed_count > 0
    if refreshed:
        refresh_map(spark, store, generated_at)
    return {"objects": objects, "records": parsed_count, "inserted": inserted, "refreshed": refreshed}


def archive_answers(answers: DataFrame, path: str, fetched_at: _dt.datetime) -> DataFrame:
    """Append successful answers to the archive table (one version per answer).

    Generations count up from the write time in microseconds, or from the highest one archived so
    far if that is later. So no two answers share one, even of jobs started at the same time, and
    the newest version of a name stands. Returns the archived rows.
    """
    fetched_at, spark = utc(fetched_at), answers.sparkSession
    stamp = int(fetched_at.timestamp() * 1_000_000)
    if folder_exists(spark, path):
        highest = spark.read.schema("generation long").parquet(path).agg(F.max("generation")).first()[0]
        stamp = max(stamp, (highest or 0) + 1)
    ok = cut_lineage(answers.where(F.col("status") == 200).select(
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"),
        "object_name", F.lit(fetched_at).cast("timestamp").alias("fetched_at"), "payload"))
    # Rows before each partition: a table as short as the number of partitions.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ok.groupBy("part").agg(F.count("*").alias("n"), F.min("row").alias("first")).select(
        "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ok = ok.join(F.broadcast(parts), "part").select(
        (F.lit(stamp) + F.col("before") + F.col("row") - F.col("first")).alias("generation"), "object_name", "fetched_at", "payload")
    ok = cut_lineage(ok)
    ok.write.mode("append").parquet(path)
    return ok


def ingest_answers(spark: SparkSession, store: Store, requests: DataFrame,
                   fetch: Callable[[float, float, str, str], tuple[int, str]], now: _dt.datetime,
                   policy: config.RetryPolicy) -> dict:
    """Fetch, archive, parse from the archive and merge.

    Returns the load audit: requests sent, answers fetched and archived, requests that
    failed, records parsed and rows inserted.
    """
    if store.archive is None:
        raise ValueError("an archive folder is required to ingest answers")
    answers = cut_lineage(lookup.fetch_requests(
        requests, fetch, policy.attempts, policy.first_delay, policy.longest_delay))
    written = archive_answers(answers, store.archive, now)
    records = cut_lineage(replay.answered_records(requests, written))
    fresh = merge.new_records(records, read_readings(spark, store.readings, with_month=True))
    inserted = append_readings(fresh.select(*archive.RECORD_COLUMNS), store.readings)
    sent = answers.count()
    fetched = written.count()
    return {"requests": sent, "fetched": fetched, "failed": sent - fetched, "records": records.count(),
            "inserted": inserted}


def weekly_ingest(spark: SparkSession, store: Store, grid: DataFrame, now: _dt.datetime,
                  fetch: Callable[[float, float, str, str], tuple[int, str]]) -> dict:
    """One weekly rotation: a quarter of the grid, the month-end window, archive, merge,
    then always refresh the map. Returns the load audit of ``ingest_answers``."""
    ensure_utc(spark)
    run = spark.createDataFrame([(0, "weekly", utc(now))], "run_id long, run_kind string, started_at timestamp")
    requests = lookup.weekly_requests(run, grid).repartition(config.LOOKUP_TASKS, "request_id")
    audit = ingest_answers(spark, store, requests, fetch, now, config.WEEKLY_RETRIES)
    refresh_map(spark, store)
    return audit


def month_backfill(spark: SparkSession, store: Store, grid: DataFrame, month: str, now: _dt.datetime,
                   fetch: Callable[[float, float, str, str], tuple[int, str]]) -> dict:
    """Backfill one month in 7-day pages, skipping complete place-pages; requests go out
    in batches of 1,000 in file order, answers are archived, merged once, then the map is
    refreshed. A malformed month fails before any work. Returns the load audit, with the
    place-pages skipped as complete."""
    ensure_utc(spark)
    planning.check_month(month)
    stored = read_readings(spark, store.readings)
    pending = cut_lineage(planning.pending_requests(grid, stored, month))
    requests = pending.select(
        (F.col("page").cast("long") * F.lit(1 << 40) + F.col("loc_idx")).alias("request_id"), "page", "batch",
        "latitude", "longitude", request_stamp("start_time").alias("start_time"),
        request_stamp("end_time").alias("end_time"), "object_name")
    # Each batch of 1,000 lines of a page is one unit of work for the lookup.
    requests = requests.repartition(config.LOOKUP_TASKS, "page", "batch")
    audit = ingest_answers(spark, store, requests, fetch, now, config.BACKFILL_RETRIES)
    planned = planning.request_plan(grid, month).count()
    audit["skipped"] = planned - audit["requests"]
    refresh_map(spark, store)
    return audit
