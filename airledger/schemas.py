"""Explicit schemas of every table the jobs read or write."""

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, MapType,
                               StringType, StructField, StructType, TimestampType)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


GRID_POINTS = _struct(("loc_idx", LongType()), ("latitude", DoubleType()), ("longitude", DoubleType()))

# The location file as typed by users: a headed CSV with two columns.
LOCATION_CSV = _struct(("latitude", DoubleType()), ("longitude", DoubleType()))

READINGS = StructType([
    StructField("latitude", DoubleType(), False),
    StructField("longitude", DoubleType(), False),
    StructField("datetime", TimestampType(), False),
    StructField("aqi", LongType(), True),
    StructField("aqi_code", StringType(), True),
    StructField("category", StringType(), True),
])

# Same columns, all nullable, for reading tables whose key columns may carry nulls.
READINGS_LOOSE = _struct(("latitude", DoubleType()), ("longitude", DoubleType()), ("datetime", TimestampType()),
                         ("aqi", LongType()), ("aqi_code", StringType()), ("category", StringType()))

RAW_RESPONSES = _struct(("generation", LongType()), ("object_name", StringType()),
                        ("fetched_at", TimestampType()), ("payload", StringType()))

LOOKUP_ATTEMPTS = _struct(("attempt_id", LongType()), ("request_id", LongType()), ("run_id", LongType()),
                          ("latitude", DoubleType()), ("longitude", DoubleType()), ("start_time", StringType()),
                          ("end_time", StringType()), ("attempt", IntegerType()), ("status", IntegerType()),
                          ("attempted_at", TimestampType()), ("detail", StringType()))

READING_BATCHES = _struct(("batch_id", LongType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
                          ("datetime", StringType()), ("aqi", StringType()), ("aqi_code", StringType()),
                          ("category", StringType()))

JOB_RUNS = _struct(("run_id", LongType()), ("run_kind", StringType()), ("started_at", TimestampType()),
                   ("target_month", StringType()), ("archive_prefix", StringType()))

SERVICE_ANSWERS = _struct(("answer_id", LongType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
                          ("start_time", StringType()), ("end_time", StringType()), ("call", IntegerType()),
                          ("status", IntegerType()), ("body", StringType()))

COORD_INPUTS = _struct(("input_id", LongType()), ("entered_at", TimestampType()), ("coord_text", StringType()))

# One response body: hours, each with its indexes. ``aqi`` is kept as text so that numbers,
# quoted numbers and placeholders such as "n/a" can be told apart by the coercion rules.
INDEX = _struct(("code", StringType()), ("aqi", StringType()), ("category", StringType()))
HOUR = _struct(("dateTime", StringType()), ("indexes", ArrayType(INDEX)))
HOURS_DDL = "array<struct<dateTime:variant,indexes:array<struct<code:string,aqi:string,category:string>>>>"

METRICS = _struct(("p50_aqi", LongType()), ("p10_aqi", LongType()), ("p01_aqi", LongType()),
                  ("avg_aqi", DoubleType()), ("share_ge80", DoubleType()), ("point_count", LongType()),
                  ("sort_key", LongType()))

MAP_LOCATION = _struct(("latitude", DoubleType()), ("longitude", DoubleType()),
                       ("stats", MapType(StringType(), METRICS)))

MAP_TILE = _struct(("timeframe", StringType()), ("zoom", IntegerType()), ("x", IntegerType()), ("y", IntegerType()),
                   ("place_no", IntegerType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
                   *[(f.name, f.dataType) for f in METRICS], ("tile_places", LongType()))

MANIFEST = _struct(("version", StringType()), ("generated_at", TimestampType()),
                   ("timeframes", ArrayType(StringType())), ("location_count", LongType()))

STATS = _struct(("timeframe", StringType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
                ("geohash", StringType()), ("p50_aqi", LongType()), ("p10_aqi", LongType()),
                ("p01_aqi", LongType()), ("avg_aqi", DoubleType()), ("share_ge80", DoubleType()),
                ("point_count", LongType()), ("sort_key", LongType()))

TABLES = {
    "grid_points": GRID_POINTS,
    "hourly_readings": READINGS_LOOSE,
    "raw_responses": RAW_RESPONSES,
    "lookup_attempts": LOOKUP_ATTEMPTS,
    "reading_batches": READING_BATCHES,
    "job_runs": JOB_RUNS,
    "coord_inputs": COORD_INPUTS,
    "service_answers": SERVICE_ANSWERS,
}
