"""Named reports over a dataset folder: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is a folder holding the stored tables as ``{base}/{table}.parquet``. Jobs that
write (refresh, replay, ingest, backfill) live in ``airledger.plans``; the functions here
compute what those jobs would return or report, without changing stored data, except for
the document round trip and the streaming runs, which write only to a fresh folder under
the session's checkpoint root.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import config
from .operators import archive, stats
from .session import cut_lineage, scratch_path
from .sources.tables import Tables


# ------------------------------------------------------------------ statistics and ranking

def location_stats(spark: SparkSession, base: str) -> DataFrame:
    """Exact per-place statistics, all time and per month, with geohash and sort key."""
    return stats.location_stats(Tables(spark, base).hourly_readings)


def approx_location_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-place statistics with sketch percentiles, for very large tables."""
    return stats.approx_location_stats(Tables(spark, base).hourly_readings)


def aqi_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Rows per place, month and index value: the rollup exact statistics derive from."""
    return stats.aqi_histogram(Tables(spark, base).hourly_readings)


def timeframe_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """The timeframes the map offers, in display order, with their place counts."""
    return stats.timeframe_catalogue(location_stats(spark, base))


def geohash_tags(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct stored place with its 7-character geohash and row count."""
    from .functions.geo import with_geohash
    readings = Tables(spark, base).hourly_readings
    places = readings.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("readings"))
    return with_geohash(places).select("latitude", "longitude", "geohash", "readings")


# ------------------------------------------------------------------ the published map

def map_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The map document's place records: per place, timeframe -> published metrics."""
    return stats.map_locations(location_stats(spark, base))


def map_manifest(spark: SparkSession, base: str, generated_at: _dt.datetime | None = None) -> DataFrame:
    """The manifest published with the document; ``generated_at`` defaults to now."""
    when = F.lit(generated_at) if generated_at is not None else F.current_timestamp()
    return stats.manifest(location_stats(spark, base), when)


# ------------------------------------------------------------------ the raw archive

def archive_listing(spark: SparkSession, base: str) -> DataFrame:
    """Every archived version with its encoded period and point, newest flag and parse status."""
    return archive.archive_listing(Tables(spark, base).raw_responses)


def latest_archive_objects(spark: SparkSession, base: str) -> DataFrame:
    """One current version per object name, as an overwriting object store holds it."""
    return archive.latest_archive_objects(Tables(spark, base).raw_responses)


def flatten_hours(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings of the current archive, one per usable hour."""
    return archive.flatten_hours(Tables(spark, base).raw_responses)


def archive_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Current objects and hours a replay cannot load, with the reason."""
    return archive.archive_rejects(Tables(spark, base).raw_responses)


def archive_folder_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per period folder: objects, versions, empty and broken bodies, usable hours."""
    return archive.archive_folder_summary(Tables(spark, base).raw_responses)


def archive_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Reading keys that several current objects supply with different values."""
    return archive.archive_key_conflicts(Tables(spark, base).raw_responses)


# ------------------------------------------------------------------ staging and merge

def typed_records(spark: SparkSession, base: str) -> DataFrame:
    """Staged records coerced to the readings schema, with a status for rows to reject."""
    from .operators import merge
    return merge.typed_records(Tables(spark, base).reading_batches)


def batch_merge(spark: SparkSession, base: str) -> DataFrame:
    """Rows the ordered, insert-only merge of all staged batches inserts, with their batch."""
    from .operators import merge
    t = Tables(spark, base)
    return merge.ordered_merge(merge.typed_records(t.reading_batches), t.hourly_readings)


def batch_merge_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """As ``batch_merge`` with at most one inserted row per new key."""
    from .operators import merge
    return merge.dedupe_by_key(batch_merge(spark, base))


def merge_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per staged batch: records, rejected, already stored and inserted."""
    from .operators import merge
    t = Tables(spark, base)
    return merge.merge_counts(merge.typed_records(t.reading_batches), t.hourly_readings)


# ------------------------------------------------------------------ grid and planning

DEFAULT_MONTH = "2025-07"


def duplicate_grid_points(spark: SparkSession, base: str) -> DataFrame:
    """Rounded points listed on several grid lines."""
    from .operators import quality
    return quality.duplicate_grid_points(Tables(spark, base).grid_points)


def latest_weekly_run(spark: SparkSession, base: str) -> int:
    """The most recent weekly run of the run log (the default run of weekly reports)."""
    runs = Tables(spark, base).job_runs.where(F.col("run_kind") == "weekly")
    row = runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).select("run_id").first()
    if row is None:
        raise ValueError("the run log holds no weekly run")
    return int(row.run_id)


def period_readings(spark: SparkSession, base: str,
                    start: _dt.datetime = _dt.datetime(2025, 7, 25, 23, 59, 59),
                    end: _dt.datetime = _dt.datetime(2025, 7, 31, 23, 59, 59)) -> DataFrame:
    """Stored readings inside a request period, both ends inclusive (UTC)."""
    from .operators import quality
    return quality.period_readings(Tables(spark, base).hourly_readings, start, end)


# ------------------------------------------------------------------ the lookup log

def lookup_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """One outcome per lookup request under the retry policy."""
    from .operators import lookup
    return lookup.lookup_outcomes(Tables(spark, base).lookup_attempts)


def lookup_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run: requests by outcome, attempts, retries and throttled attempts."""
    from .operators import lookup
    t = Tables(spark, base)
    return lookup.lookup_run_summary(t.lookup_attempts, t.job_runs)


def lookup_archive_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Every fetched request checked against the archive object it should have written."""
    from .operators import lookup
    t = Tables(spark, base)
    return lookup.lookup_archive_reconcile(t.lookup_attempts, t.raw_responses)


def stale_weekly_requests(spark: SparkSession, base: str) -> DataFrame:
    """Per weekly request: hours of its window already past when first sent."""
    from .operators import lookup
    t = Tables(spark, base)
    return lookup.stale_weekly_requests(t.lookup_attempts, t.job_runs)


# ------------------------------------------------------------------ data quality

def duplicate_reading_keys(spark: SparkSession, base: str) -> DataFrame:
    """Reading keys stored more than once, with copies and disagreement."""
    from .operators import quality
    return quality.duplicate_reading_keys(Tables(spark, base).hourly_readings)


def split_places(spark: SparkSession, base: str) -> DataFrame:
    """Rounded points stored under several exact coordinate pairs."""
    from .operators import quality
    return quality.split_places(Tables(spark, base).hourly_readings)


def grid_orphan_readings(spark: SparkSession, base: str) -> DataFrame:
    """Stored places that match no grid line, exactly or rounded."""
    from .operators import quality
    t = Tables(spark, base)
    return quality.grid_orphan_readings(t.hourly_readings, t.grid_points)


def scale_mix_report(spark: SparkSession, base: str) -> DataFrame:
    """Per place and month: preferred-index rows versus other scales mixed into statistics."""
    from .operators import quality
    return quality.scale_mix_report(Tables(spark, base).hourly_readings)


def coord_text_validation(spark: SparkSession, base: str) -> DataFrame:
    """Coordinate text typed by users, validated into a point or a reason."""
    from .operators import quality
    return quality.coord_text_validation(Tables(spark, base).coord_inputs)


# ------------------------------------------------------------------ loads from the archive

DEFAULT_PREFIX = "raw_responses/2025-03-"


def archive_replay(spark: SparkSession, base: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Readings a replay of the archive under ``prefix`` inserts into the readings table."""
    from .operators import replay
    t = Tables(spark, base)
    return replay.replay_rows(t.raw_responses, t.hourly_readings, prefix)


def load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per replay run of the run log: objects, rejects, records and rows it would insert."""
    from .operators import replay
    t = Tables(spark, base)
    return replay.load_audit(t.job_runs, t.raw_responses, t.hourly_readings)


def rebuild_readings_from_archive(spark: SparkSession, base: str) -> DataFrame:
    """A readings table rebuilt from every archived version in write order."""
    from .operators import replay
    return replay.rebuild_readings(Tables(spark, base).raw_responses)


def null_repair_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Stored all-null keys for which the current archive holds a number."""
    from .operators import replay
    t = Tables(spark, base)
    return replay.null_repair_candidates(t.hourly_readings, t.raw_responses)


def stored_vs_archive(spark: SparkSession, base: str) -> DataFrame:
    """Keys whose current archived value or code matches no stored copy."""
    from .operators import replay
    t = Tables(spark, base)
    return replay.stored_vs_archive(t.hourly_readings, t.raw_responses)


def weekly_ingest(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Readings one weekly run merges when its requests are answered from the archive
    (default: the latest weekly run)."""
    from .operators import replay
    t = Tables(spark, base)
    rid = latest_weekly_run(spark, base) if run_id is None else run_id
    return replay.weekly_ingest_rows(t.job_runs, t.grid_points, t.raw_responses, t.hourly_readings, rid)


def month_backfill(spark: SparkSession, base: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Readings a month backfill merges when its pending requests are answered from the archive."""
    from .operators import replay
    t = Tables(spark, base)
    return replay.month_backfill_rows(t.grid_points, t.raw_responses, t.hourly_readings, month)


def _scratch_store(spark: SparkSession, name: str):
    """A store in a fresh folder, for jobs whose results a report returns."""
    from .plans.jobs import Store
    root = scratch_path(spark, name)
    return Store(f"{root}/readings", f"{root}/map", f"{root}/quarantine", f"{root}/archive")


def live_lookup_fetch(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Send one weekly run's requests to the recorded lookup service, archive the answers, and
    return every request with its last status, the calls it took and the body."""
    from .operators import lookup
    from .plans.jobs import archive_answers
    t = Tables(spark, base)
    run = t.job_runs.where(F.col("run_id") == (latest_weekly_run(spark, base) if run_id is None else run_id))
    answers = cut_lineage(lookup.recorded_answers(lookup.weekly_requests(run, t.grid_points), t.service_answers))
    archive_answers(answers, _scratch_store(spark, "lookup").archive, _dt.datetime.now(_dt.timezone.utc))
    return answers


def refetch_failed_lookups(spark: SparkSession, base: str) -> DataFrame:
    """Readings gained by sending every request that never succeeded once more, to the recorded service."""
    from .operators import lookup
    from .plans import jobs
    t = Tables(spark, base)
    inserted, _ = jobs.refetch_failed(
        spark, _scratch_store(spark, "refetch"), t.lookup_attempts,
        lambda requests: lookup.recorded_answers(requests, t.service_answers, config.BACKFILL_RETRIES.attempts),
        _dt.datetime.now(_dt.timezone.utc), baseline=t.hourly_readings)
    return inserted


def harmonise_scales(spark: SparkSession, base: str) -> DataFrame:
    """All readings on the preferred scale, those of the fallback scale converted as the archive teaches."""
    from .plans import jobs
    t, store = Tables(spark, base), _scratch_store(spark, "harmonised")
    return jobs.harmonise_scales(spark, t.hourly_readings, t.raw_responses, store, f"{store.archive}/conversion")


def repair_readings(spark: SparkSession, base: str) -> DataFrame:
    """The readings with split places joined, one row per place and hour, and gaps filled from the archive."""
    from .plans import jobs
    t = Tables(spark, base)
    return jobs.repair_readings(spark, t.hourly_readings, t.raw_responses, _scratch_store(spark, "repaired"))


def poor_air_episodes(spark: SparkSession, base: str, threshold: int = config.POOR_AIR_BELOW) -> DataFrame:
    """Every stretch of consecutive hours with poor air, with its length and its worst and mean value."""
    from .operators import episodes
    return episodes.poor_air_episodes(Tables(spark, base).hourly_readings, threshold)


# ------------------------------------------------------------------ streaming runs

def archive_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the archive table through the continuous ingest (one run to completion) and
    return the rows it inserted, each with the generation that supplied it."""
    from .sources.tables import table_path
    from .streaming import jobs
    root = scratch_path(spark, "archive-ingest")
    jobs.archive_ingest(spark, table_path(base, "raw_responses"), f"{root}/readings", f"{root}/log",
                        f"{root}/quarantine", f"{root}/checkpoint", baseline=Tables(spark, base).hourly_readings)
    return jobs.ingested_rows(spark, f"{root}/log")


def incremental_stats_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Stream the readings table through the incremental statistics and return the result."""
    from .sources.tables import table_path
    from .streaming import jobs
    root = scratch_path(spark, "stats-stream")
    jobs.stats_refresh(spark, table_path(base, "hourly_readings"), f"{root}/state", f"{root}/map",
                       f"{root}/checkpoint")
    return jobs.current_stats(spark, f"{root}/state")


def lookup_stream_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Stream the attempt log through the monitor and return attempts per run and status."""
    from .sources.tables import table_path
    from .streaming import jobs
    root = scratch_path(spark, "lookup-monitor")
    jobs.lookup_monitor(spark, table_path(base, "lookup_attempts"), f"{root}/state", f"{root}/checkpoint")
    return jobs.monitor_report(spark, f"{root}/state")
