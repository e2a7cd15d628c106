"""The raw response archive: object names, versions, parsing and flattening into readings.

An archive row is one stored version of an object ``raw_responses/{period}/{lat}_{lon}.json``
whose payload is the lookup service's JSON answer. The newest version of a name is what an
overwriting object store holds. Coordinates come from the name, never from the body.

Parsing is one projection per object: ``try_parse_json`` reads the payload once, the hours
are extracted with their declared types and every hour is checked and coerced with
higher-order functions, so flattening is a plain ``inline`` of the kept hours.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from .. import config, schemas
from ..functions.coerce import fractional_aqi, integral_aqi, parse_instant
from ..session import broadcast_if_small

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_FOLDER_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}-[0-9]{2}-[0-9]{2}Z$"

RECORD_COLUMNS = ["latitude", "longitude", "datetime", "aqi", "aqi_code", "category"]


def describe_names(raw: DataFrame) -> DataFrame:
    """Add what an object's name encodes: folder, period start and coordinates.

    ``name_ok`` is true when the last segment minus ``.json`` splits on ``_`` into exactly
    two decimal numbers, which become ``name_lat`` and ``name_lon``.
    """
    name = F.col("object_name")
    last = F.regexp_extract(name, r"[^/]*$", 0)
    stem = F.regexp_replace(last, r"\.json$", "")
    parts = F.split(stem, "_", -1)
    numeric = (F.size(parts) == 2) & F.get(parts, 0).rlike(_DECIMAL) & F.get(parts, 1).rlike(_DECIMAL)
    period = F.regexp_extract(name, r"([^/]*)/[^/]*$", 1)
    return raw.select(
        "*",
        F.regexp_extract(name, r"^(.*/)", 1).alias("folder"),
        F.when(period.rlike(_FOLDER_STAMP),
               F.try_to_timestamp(period, F.lit("yyyy-MM-dd'T'HH-mm-ss'Z'"))).alias("period_start"),
        name.endswith(".json").alias("json_name"),
        numeric.alias("name_ok"),
        F.when(numeric, F.get(parts, 0).cast("double")).alias("name_lat"),
        F.when(numeric, F.get(parts, 1).cast("double")).alias("name_lon"),
    )


def superseded_versions(raw: DataFrame) -> DataFrame:
    """``(object_name, generation)`` of versions that a later one of the same name replaced.

    Only names and generations move here, never payloads. A name rewritten many times
    (a hot point) is folded by partial aggregation before any shuffle.
    """
    names = raw.select("object_name", "generation")
    rewritten = (names.groupBy("object_name")
                 .agg(F.max("generation").alias("latest"), F.count(F.lit(1)).alias("versions"))
                 .where(F.col("versions") > 1))
    return (names.join(rewritten, "object_name")
            .where(F.col("generation") < F.col("latest"))
            .select("object_name", "generation"))


def with_newest_flag(raw: DataFrame) -> DataFrame:
    """Mark each version with ``newest``: true for the highest generation of its name."""
    old = broadcast_if_small(superseded_versions(raw)).select("object_name", "generation", F.lit(False).alias("newest"))
    return raw.join(old, ["object_name", "generation"], "left").withColumn("newest", F.coalesce("newest", F.lit(True)))


def current_versions(raw: DataFrame) -> DataFrame:
    """The newest version of every object name, as an overwriting store holds it."""
    return raw.join(broadcast_if_small(superseded_versions(raw)), ["object_name", "generation"], "left_anti")


def _chosen_index(indexes: Column) -> Column:
    preferred = F.filter(indexes, lambda i: i["code"] == F.lit(config.PREFERRED_CODE))
    return F.coalesce(F.get(preferred, 0), F.get(indexes, 0))


def _hour_entry(h: Column, pos: Column, more: Callable[[Column], list[Column]] | None = None) -> Column:
    """Check and coerce one element of ``hoursInfo``; ``more`` adds fields taken from it."""
    indexes = h["indexes"]
    # A time that is not text is no time: such an hour is skipped, not refused.
    stamp = F.when(F.schema_of_variant(h["dateTime"]) == "STRING", F.try_variant_get(h["dateTime"], "$", "string"))
    usable = (F.coalesce(stamp != F.lit(""), F.lit(False))
              & F.coalesce(F.size(indexes) > 0, F.lit(False)))
    chosen = _chosen_index(indexes)
    instant = parse_instant(stamp)
    reason = (F.when(instant.isNull(), F.lit("bad_datetime"))
              .when(fractional_aqi(chosen["aqi"]), F.lit("fractional_aqi")))
    return F.struct(pos.alias("hour"), usable.alias("usable"), reason.alias("reason"),
                    instant.alias("datetime"), integral_aqi(chosen["aqi"]).alias("aqi"),
                    chosen["code"].alias("aqi_code"), chosen["category"].alias("category"), *(more(h) if more else []))


def parse_payloads(objects: DataFrame, parse_when: Column | None = None,
                   more: Callable[[Column], list[Column]] | None = None) -> DataFrame:
    """Parse the payload of each object once and classify it.

    Adds ``json_ok``, ``entries`` (every usable hour, with a reject ``reason`` or null),
    ``status`` ('not_json', 'bad_name', 'bad_json', 'no_hours' or 'ok', first that applies)
    and ``hours`` (the kept hours, for 'ok' and 'no_hours'). Payloads are parsed only where
    the name is readable, or where ``parse_when`` says; ``more`` adds fields to the entries.
    """
    cond = parse_when if parse_when is not None else (F.col("json_name") & F.col("name_ok"))
    # The parser ignores text after a complete document. As the first of two array elements a
    # payload parses only if it is exactly one document, whatever white space surrounds it.
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(',"#end#"]')))
    with_doc = objects.select("*", F.when(cond, pair).alias("_doc"))
    json_ok = (F.coalesce(F.try_variant_get(F.col("_doc"), "$[1]", "string") == "#end#", F.lit(False))
               & F.try_variant_get(F.col("_doc"), "$[2]", "string").isNull())
    hours = F.when(json_ok, F.try_variant_get(F.col("_doc"), "$[0].hoursInfo", schemas.HOURS_DDL))
    entries = F.filter(F.transform(hours, lambda h, i: _hour_entry(h, i, more)), lambda e: e["usable"])
    parsed = with_doc.select("*", json_ok.alias("json_ok"), entries.alias("entries")).drop("_doc")
    counted = parsed.select(
        "*",
        F.coalesce(F.size(F.filter("entries", lambda e: e["reason"].isNull())), F.lit(0)).alias("_kept"))
    kept = F.col("_kept")
    status = (F.when(~F.col("json_name"), F.lit("not_json"))
              .when(~F.col("name_ok"), F.lit("bad_name"))
              .when(~F.col("json_ok"), F.lit("bad_json"))
              .when(kept <= 0, F.lit("no_hours"))
              .otherwise(F.lit("ok")))
    return counted.select("*", status.alias("status")).select(
        "*", F.when(F.col("status").isin("ok", "no_hours"), F.greatest(kept, F.lit(0)).cast("int")).alias("hours")
    ).drop("_kept")


def loadable_objects(raw: DataFrame, newest_only: bool = True,
                     more: Callable[[Column], list[Column]] | None = None) -> DataFrame:
    """Objects a replay reads: names ending in ``.json``, newest version unless told otherwise."""
    objects = current_versions(raw) if newest_only else raw
    return parse_payloads(describe_names(objects.where(F.col("object_name").endswith(".json"))), more=more)


def flatten_records(parsed: DataFrame) -> DataFrame:
    """One typed reading per kept hour of each accepted object, in payload order.

    Columns: generation, object_name, hour (0-based position in ``hoursInfo``), latitude,
    longitude, datetime, aqi, aqi_code, category. Only accepted objects carry parsed hours,
    so no filter on the parse result is needed (such a filter would be pushed below the
    parse and evaluate it twice).
    """
    kept = F.filter(F.col("entries"), lambda e: e["reason"].isNull())
    return (parsed.select("generation", "object_name", F.col("name_lat").alias("latitude"),
                          F.col("name_lon").alias("longitude"), F.inline(kept))
            .select("generation", "object_name", "hour", "latitude", "longitude", "datetime", "aqi",
                    "aqi_code", "category"))


def hour_rejects(parsed: DataFrame) -> DataFrame:
    """Hours of accepted objects that cannot be loaded, with the reason."""
    bad = F.filter(F.col("entries"), lambda e: e["reason"].isNotNull())
    return (parsed.select("generation", "object_name", F.inline(bad))
            .select("generation", "object_name", "hour", "reason"))


def object_rejects(parsed: DataFrame) -> DataFrame:
    """Objects that cannot be read at all: a bad name or a malformed body."""
    return (parsed.where(F.col("status").isin("bad_name", "bad_json"))
            .select("generation", "object_name", F.lit(None).cast("int").alias("hour"),
                    F.col("status").alias("reason")))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected objects (hour null) and rejected hours, each with its reason."""
    return object_rejects(parsed).unionByName(hour_rejects(parsed))


# ---------------------------------------------------------------------------- reports


def archive_listing(raw: DataFrame) -> DataFrame:
    """Every stored version with what its name encodes, whether it is newest, and its status."""
    parsed = parse_payloads(describe_names(raw)).select(
        "generation", "object_name", "period_start", F.col("name_lat").alias("latitude"),
        F.col("name_lon").alias("longitude"), "status", "hours")
    # The newest flag joins the parsed summary, so payloads never move for it.
    return with_newest_flag(parsed).select("generation", "object_name", "period_start", "latitude", "longitude",
                                           "newest", "status", "hours")


def latest_archive_objects(raw: DataFrame) -> DataFrame:
    """One row per object name: its newest generation and fetch time, version count, first fetch."""
    latest = F.max_by(F.struct("generation", "fetched_at"), "generation")
    return (raw.groupBy("object_name")
            .agg(latest.alias("latest"), F.count(F.lit(1)).alias("versions"),
                 F.min("fetched_at").alias("first_fetched_at"))
            .select("object_name", "latest.generation", "latest.fetched_at", "versions", "first_fetched_at"))


def flatten_hours(raw: DataFrame) -> DataFrame:
    """Typed readings of the current archive: one row per usable, loadable hour."""
    return flatten_records(loadable_objects(raw)).drop("object_name", "hour").select(
        "generation", *RECORD_COLUMNS)


def archive_rejects(raw: DataFrame) -> DataFrame:
    """Rejected current objects and hours that a replay quarantines instead of failing."""
    return quarantine(loadable_objects(raw))


def archive_folder_summary(raw: DataFrame) -> DataFrame:
    """Per period folder: objects, versions, and the state of each name's newest version."""
    folder = F.regexp_extract(F.col("object_name"), r"^(.*/)", 1)
    versions = (raw.groupBy(folder.alias("folder"))
                .agg(F.count_distinct("object_name").alias("objects"), F.count(F.lit(1)).alias("versions")))
    current = parse_payloads(describe_names(current_versions(raw)))
    states = current.groupBy("folder").agg(
        F.count_if(F.col("status") == "no_hours").alias("empty"),
        F.count_if(F.col("status").isin("bad_name", "bad_json")).alias("broken"),
        F.count_if(F.col("status") == "not_json").alias("other"),
        F.sum(F.when(F.col("status") == "ok", F.col("hours")).otherwise(0)).cast("long").alias("hours"))
    return versions.join(states, "folder", "left").select(
        "folder", "objects", "versions", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                          for c in ("empty", "broken", "other", "hours")])


def archive_key_conflicts(raw: DataFrame) -> DataFrame:
    """Reading keys that two or more current objects supply with different values."""
    records = flatten_records(loadable_objects(raw))
    return (records.groupBy(*config.KEY)
            .agg(F.count_distinct("generation").alias("sources"),
                 F.size(F.collect_set(F.struct("aqi", "aqi_code"))).alias("variants"),
                 F.count_distinct("aqi").alias("values"),
                 F.min("aqi").alias("min_aqi"), F.max("aqi").alias("max_aqi"))
            .where((F.col("sources") >= 2) & (F.col("variants") >= 2))
            .select(*config.KEY, "sources", "values", "min_aqi", "max_aqi"))
