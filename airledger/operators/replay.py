"""Turning archived answers into readings: replay, rebuild, weekly and backfill loads, and
the comparisons between stored readings and the archive.

Each computation returns the rows a job would insert; the jobs in ``airledger.plans``
write them. Object names are matched with prefix filters that reach the Parquet scan, so a
replay of one period folder reads that folder's objects only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .. import config
from ..session import broadcast_if_small, cut_lineage
from . import archive, merge, planning

KEY = list(config.KEY)
READING_COLUMNS = archive.RECORD_COLUMNS


def with_prefix(raw: DataFrame, prefix: str) -> DataFrame:
    """Archive versions whose names start with ``prefix``."""
    return raw.where(F.col("object_name").startswith(prefix))


def replay_rows(raw: DataFrame, stored: DataFrame, prefix: str) -> DataFrame:
    """Readings a replay of ``prefix`` inserts: records of the current objects under the
    prefix whose key is not stored. Records repeated across objects are all kept."""
    records = archive.flatten_records(archive.loadable_objects(with_prefix(raw, prefix)))
    return merge.new_records(records, stored).select(*READING_COLUMNS)


def first_occurrence(records: DataFrame) -> DataFrame:
    """One record per key: the lowest generation, then the first in payload order."""
    order = F.struct("generation", "hour")
    pick = F.min_by(F.struct("aqi", "aqi_code", "category", "generation"), order)
    return records.groupBy(*KEY).agg(pick.alias("r")).select(*KEY, "r.aqi", "r.aqi_code", "r.category",
                                                               "r.generation")


def all_version_records(raw: DataFrame) -> DataFrame:
    """Records of every stored version, not only the newest, in write (generation) order."""
    return archive.flatten_records(archive.loadable_objects(raw, newest_only=False))


def rebuild_readings(raw: DataFrame) -> DataFrame:
    """A readings table rebuilt from the whole archive replayed in generation order: each
    key once, from the lowest generation holding it, the first in payload order."""
    return first_occurrence(all_version_records(raw))


def ingest_new_keys(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """What a continuous ingest of every archive version inserts into ``stored``: each key
    not yet stored once, from the lowest generation, first in payload order."""
    return first_occurrence(merge.new_records(all_version_records(raw), stored))


def object_audit(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Per current ``.json`` object: rejected or not, records, rejected hours, insertable rows."""
    parsed = archive.loadable_objects(raw)
    records = archive.flatten_records(parsed)
    inserted = (merge.new_records(records, stored).groupBy("generation")
                .agg(F.count(F.lit(1)).alias("inserted")))
    rejected_hours = F.size(F.filter(F.col("entries"), lambda e: e["reason"].isNotNull()))
    per = parsed.select(
        "generation", "object_name",
        F.col("status").isin("bad_name", "bad_json").cast("long").alias("rejected_objects"),
        F.when(F.col("status") == "ok", F.col("hours")).otherwise(0).cast("long").alias("records"),
        F.when(F.col("status").isin("ok", "no_hours"), F.coalesce(rejected_hours, F.lit(0)))
        .otherwise(0).cast("long").alias("rejected_hours"))
    return per.join(inserted, "generation", "left").withColumn("inserted", F.coalesce("inserted", F.lit(0)))


def load_audit(runs: DataFrame, raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Per replay run, each evaluated alone: objects matched, rejected, records, rejected
    hours and rows it would insert. Every object is counted once for each length that a prefix
    has, under the start of its name, so prefixes match by equality and no object meets a run.
    Names have at most 1,024 characters, which bounds the lengths."""
    replays = runs.where(F.col("run_kind") == "replay").select("run_id", F.col("archive_prefix").alias("prefix"))
    lengths = [n for n, in replays.select(F.length("prefix")).distinct().dropna().collect()]
    held = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("object_name"))
    started = object_audit(raw, stored).withColumn("length", F.explode(held))
    sums = started.groupBy(F.expr("left(object_name, length)").alias("prefix")).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("rejected_objects").alias("rejected_objects"),
        F.sum("records").alias("records"), F.sum("rejected_hours").alias("rejected_hours"),
        F.sum("inserted").alias("inserted"))
    return replays.join(sums, "prefix", "left").select(
        "run_id", "prefix", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                              for c in ("objects", "rejected_objects", "records", "rejected_hours", "inserted")])


def answered_records(requests: DataFrame, raw: DataFrame, folder_prefix: str | None = None) -> DataFrame:
    """Records answering each request row: the newest archive object of its name, parsed.

    Only versions of requested names are read and parsed (a semi join on the name, with
    the names broadcast when their count is proven small). A request listed twice gets its
    object's records twice; a request without an object is a failed lookup and yields
    nothing. The request names are materialised once because they feed two joins.
    """
    names = cut_lineage(requests.select("object_name"))
    source = with_prefix(raw, folder_prefix) if folder_prefix else raw
    wanted = source.join(broadcast_if_small(names.distinct()), "object_name", "left_semi")
    records = archive.flatten_records(archive.loadable_objects(wanted))
    return names.join(records, "object_name").select(*READING_COLUMNS)


def weekly_ingest_rows(runs: DataFrame, grid: DataFrame, raw: DataFrame, stored: DataFrame,
                       run_id: int) -> DataFrame:
    """Readings one weekly run merges: its group's requests answered from the archive,
    minus keys already stored; not deduplicated."""
    requests = planning.weekly_request_plan(runs, grid, run_id)
    return merge.new_records(answered_records(requests, raw, config.ARCHIVE_ROOT), stored)


def month_backfill_rows(grid: DataFrame, raw: DataFrame, stored: DataFrame, month: str) -> DataFrame:
    """Readings a month backfill merges: pending requests of every page answered from the
    archive, pooled and merged once against the stored keys."""
    planning.check_month(month)
    requests = planning.pending_requests(grid, stored, month)
    return merge.new_records(answered_records(requests, raw, f"{config.ARCHIVE_ROOT}{month}-"), stored)


def null_repair_candidates(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored keys whose rows all have a null value while the current archive holds a number."""
    nulls = (stored.groupBy(*KEY).agg(F.count(F.lit(1)).alias("stored_rows"),
                                      F.bool_and(F.col("aqi").isNull()).alias("all_null"))
             .where("all_null").drop("all_null"))
    records = archive.flatten_records(archive.loadable_objects(raw)).where(F.col("aqi").isNotNull())
    best = records.groupBy(*KEY).agg(F.max_by(F.struct("aqi", "generation"),
                                              F.struct(F.col("generation"), -F.col("hour"))).alias("r"))
    return nulls.join(best, KEY).select(*KEY, "stored_rows", F.col("r.aqi").alias("archive_aqi"),
                                        F.col("r.generation").alias("generation"))


def stored_vs_archive(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Keys in both where the current archive's value or code matches no stored copy.

    Stored copies are folded per key first (value and code sets are tiny), so the join with
    the archive is one row to one row whatever the number of copies of a hot key.
    """
    records = archive.flatten_records(archive.loadable_objects(raw))
    latest = records.groupBy(*KEY).agg(F.max_by(F.struct("aqi", "aqi_code", "generation"),
                                                F.struct(F.col("generation"), -F.col("hour"))).alias("r"))
    latest = latest.select(*KEY, F.col("r.aqi").alias("archive_aqi"), F.col("r.aqi_code").alias("archive_code"),
                           F.col("r.generation").alias("generation"))
    copies = stored.groupBy(*KEY).agg(
        F.min("aqi").alias("stored_min"), F.max("aqi").alias("stored_max"),
        F.collect_set("aqi").alias("aqis"), F.bool_or(F.col("aqi").isNull()).alias("null_aqi"),
        F.collect_set("aqi_code").alias("codes"), F.bool_or(F.col("aqi_code").isNull()).alias("null_code"))
    aqi_match = F.when(F.col("archive_aqi").isNull(), F.col("null_aqi")).otherwise(
        F.array_contains("aqis", F.col("archive_aqi")))
    code_match = F.when(F.col("archive_code").isNull(), F.col("null_code")).otherwise(
        F.array_contains("codes", F.col("archive_code")))
    return (copies.join(latest, KEY).where(~aqi_match | ~code_match)
            .select(*KEY, "stored_min", "stored_max", "archive_aqi", "archive_code", "generation"))
