"""Streaming jobs end with exactly the batch results, whatever the batching and restarts."""

import os

from pyspark.sql import functions as F

from airledger.operators import replay, stats
from airledger.sources.tables import Tables
from airledger.streaming import jobs

from conftest import data_dir, rows_of


def _land(df, folder, parts, order, tag="part"):
    """Write ``df`` as ``parts`` files in ``order`` so each file is one arrival."""
    rows = df.orderBy(order).collect()
    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"{tag}{i:03d}"))


def test_archive_stream_matches_batch_and_restarts(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    land = str(tmp_path / "land")
    raw = t.raw_responses
    cut = raw.agg(F.percentile_approx("generation", 0.5)).first()[0]
    _land(raw.where(F.col("generation") <= cut), land, 3, "generation", "a")
    root = str(tmp_path / "run")
    args = dict(readings=root + "/readings", log=root + "/log", quarantine=root + "/q",
                checkpoint=root + "/ckpt", files_per_trigger=1, baseline=t.hourly_readings)
    jobs.archive_ingest(spark, land + "/*", **args)
    _land(raw.where(F.col("generation") > cut), land, 3, "generation", "b")
    jobs.archive_ingest(spark, land + "/*", **args)
    cols = ["latitude", "longitude", "datetime", "aqi", "aqi_code", "category", "generation"]
    got = rows_of(jobs.ingested_rows(spark, root + "/log"), cols)
    assert got == rows_of(replay.ingest_new_keys(raw, t.hourly_readings), cols)
    assert len(got) == len({r[:3] for r in got})


def test_stats_stream_touches_only_places_of_the_batch(spark, tmp_path):
    land, root = str(tmp_path / "land"), str(tmp_path / "run")
    schema = "latitude double, longitude double, datetime timestamp, aqi long, aqi_code string, category string"
    first = spark.sql("select 1D latitude, 2D longitude, timestamp'2025-03-01' datetime, 70L aqi, 'c' aqi_code, 'x' category "
                      "union all select 3D, 4D, timestamp'2025-03-01', 50L, 'c', 'x'")
    first.coalesce(1).write.parquet(land + "/a")
    run = lambda: jobs.stats_refresh(spark, land + "/*", root + "/state", root + "/map", root + "/ckpt", files_per_trigger=1)
    run()
    # A mark on the stored version of the untouched place must survive the next batch.
    version = os.path.join(root, "state", sorted(os.listdir(root + "/state"))[-1])
    marked = spark.createDataFrame(jobs.current_stats(spark, root + "/state").withColumn(
        "geohash", F.when(F.col("latitude") == 3, "mark").otherwise(F.col("geohash"))).collect(), jobs.STATS_SCHEMA)
    marked.write.mode("overwrite").parquet(version)
    spark.createDataFrame([(1.0, 2.0, None, 90, "c", "x")], schema).coalesce(1).write.parquet(land + "/b")
    run()
    got = {r.latitude: (r.geohash, r.point_count) for r in jobs.current_stats(spark, root + "/state").where("timeframe = 'All Time'").collect()}
    assert got[3.0] == ("mark", 1) and got[1.0][1] == 2


def test_lookup_monitor_equals_batch(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    land = str(tmp_path / "land")
    _land(t.lookup_attempts, land, 3, "attempt_id")
    root = str(tmp_path / "run")
    jobs.lookup_monitor(spark, land + "/*", root + "/state", root + "/ckpt", files_per_trigger=1)
    got = jobs.monitor_report(spark, root + "/state")
    want = t.lookup_attempts.groupBy("run_id", "status").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("request_id").alias("requests"),
        F.min("attempted_at").alias("first_at"), F.max("attempted_at").alias("last_at"))
    cols = ["run_id", "status", "attempts", "requests", "first_at", "last_at"]
    assert rows_of(got, cols) == rows_of(want, cols)
