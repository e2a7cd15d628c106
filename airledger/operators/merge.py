"""Typed staging records and the idempotent insert-only merge into the readings table.

Batches merge in increasing ``batch_id``, each against the table grown by the earlier
ones. That sequential rule has a closed form used here instead of a loop over batches:
a record is inserted exactly when its key is not stored and its batch is the first batch
holding that key. Stored rows are never updated, so a stored null is never repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .. import config
from ..functions.coerce import fractional_aqi, integral_aqi, parse_instant
from ..session import broadcast_if_small, cut_lineage

KEY = list(config.KEY)
READING_COLUMNS = ["latitude", "longitude", "datetime", "aqi", "aqi_code", "category"]


def typed_records(batches: DataFrame) -> DataFrame:
    """Coerce staged text records to the readings schema and mark the ones to reject.

    ``status``: 'missing_key' (a null coordinate, checked first), 'bad_datetime' (text that
    is not an ISO-8601 instant with a zone), 'fractional_aqi' (a non-integral number), else
    'ok'. Codes and categories are copied as they are.
    """
    instant = parse_instant(F.col("datetime"))
    status = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("missing_key"))
              .when(instant.isNull(), F.lit("bad_datetime"))
              .when(fractional_aqi(F.col("aqi")), F.lit("fractional_aqi"))
              .otherwise(F.lit("ok")))
    return batches.select("batch_id", "latitude", "longitude", instant.alias("datetime"),
                          integral_aqi(F.col("aqi")).alias("aqi"), "aqi_code", "category", status.alias("status"))


def stored_keys_among(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct keys of ``candidates`` that ``stored`` already holds.

    Only the candidates' time range of the stored table is read. The candidate keys are
    usually far fewer than the stored rows; when a count proves it, they are broadcast and
    the stored rows are only scanned and probed, never shuffled.
    """
    keys = candidates.select(*KEY).distinct()
    lo, hi, count = keys.agg(F.min(F.unix_micros("datetime")), F.max(F.unix_micros("datetime")),
                             F.count(F.lit(1))).first()
    if not count:
        return stored.select(*KEY).limit(0)
    # Only stored rows inside the candidates' time range can match: the range reaches the
    # Parquet scan and, on the month-partitioned table, prunes month partitions.
    start, end = F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi))
    window = stored.where(F.col("datetime").between(start, end))
    if "month" in stored.columns:
        window = window.where(F.col("month").between(F.date_format(start, "yyyy-MM"), F.date_format(end, "yyyy-MM")))
    side = F.broadcast(keys) if count <= config.BROADCAST_ROW_LIMIT else keys
    return window.select(*KEY).join(side, KEY, "left_semi").distinct()


def new_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Records whose key the stored table does not hold; repeats are all kept.

    The records are materialised first: they are read for their time range, for their keys
    and for the result, and parsing an archive three times costs more than storing it once.
    """
    records = cut_lineage(records)
    return records.join(stored_keys_among(stored, records), KEY, "left_anti")


def ordered_merge(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows the ordered merge inserts: new keys, from the first batch that holds each.

    ``records`` are typed rows with ``batch_id``; only status 'ok' rows take part.
    """
    ok = records.where(F.col("status") == "ok") if "status" in records.columns else records
    # Materialised once: it feeds both the first-batch aggregate and the join back to it.
    fresh = cut_lineage(new_records(ok, stored))
    first = fresh.groupBy(*KEY).agg(F.min("batch_id").alias("first_batch"))
    # One row per new key: broadcast when proven small, so a hot key's many records are
    # probed where they lie instead of being shuffled into one task.
    return (fresh.join(broadcast_if_small(first), KEY).where(F.col("batch_id") == F.col("first_batch"))
            .select("batch_id", *READING_COLUMNS))


def dedupe_by_key(rows: DataFrame) -> DataFrame:
    """One row per key, chosen deterministically among equal-key rows of the same batch."""
    others = [c for c in rows.columns if c not in KEY]
    pick = F.min_by(F.struct(*others), F.struct(*others))
    return rows.groupBy(*KEY).agg(pick.alias("r")).select(*KEY, "r.*").select(*rows.columns)


def merge_counts(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Per batch: records arrived, rejected, already stored before the batch, and inserted."""
    inserted = ordered_merge(records, stored).groupBy("batch_id").agg(F.count(F.lit(1)).alias("inserted"))
    arrived = records.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") != "ok").alias("rejected"),
        F.count_if(F.col("status") == "ok").alias("ok"))
    return (arrived.join(inserted, "batch_id", "left")
            .select("batch_id", "records", "rejected",
                    (F.col("ok") - F.coalesce("inserted", F.lit(0))).alias("existing"),
                    F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted")))
