"""Jobs with effects: replay twice, refresh round trip, fetch with retries."""

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from airledger.operators import lookup, replay, stats
from airledger.plans import jobs
from airledger.sources.tables import Tables

from conftest import data_dir


def _store(tmp_path):
    return jobs.Store(readings=str(tmp_path / "readings"), map_document=str(tmp_path / "map"),
                      quarantine=str(tmp_path / "quarantine"), archive=str(tmp_path / "archive"))


def test_fetch_with_retries(spark):
    # Made-up service: the first point is throttled once, the second is always refused.
    def fake(lat, lon, start, end):
        fake.calls[(lat, lon)] = fake.calls.get((lat, lon), 0) + 1
        if lat == 1.0:
            return (429, None) if fake.calls[(lat, lon)] == 1 else (200, '{"hoursInfo": []}')
        return 400, None
    fake.calls = {}
    reqs = spark.createDataFrame([(1, 1.0, 2.0, "2025-07-01T00:00:00Z", "2025-07-07T23:59:59Z", "a"),
                                  (2, 3.0, 4.0, "2025-07-01T00:00:00Z", "2025-07-07T23:59:59Z", "b")],
                                 "request_id long, latitude double, longitude double, start_time string, "
                                 "end_time string, object_name string")
    got = {r.request_id: r for r in lookup.fetch_requests(reqs, fake, sleep=lambda s: None).collect()}
    assert (got[1].status, got[1].attempts, got[1].payload) == (200, 2, '{"hoursInfo": []}')
    assert (got[2].status, got[2].attempts, got[2].payload) == (400, 1, None)


def test_import_grid_keeps_line_positions(spark, tmp_path):
    # Made-up location file: a blank latitude, a repeated point, a swapped point.
    lines = ["latitude,longitude"] + [f"{39 + i / 1000:.5f},{-76 - i / 1000:.5f}" for i in range(3000)]
    lines[5] = ",-76.5"
    lines[7] = lines[8]
    lines[9] = "-76.71730,39.12982"
    csv = tmp_path / "points.csv"
    csv.write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        grid = jobs.import_grid(spark, str(csv), str(tmp_path / "grid"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = {r.loc_idx: r for r in grid.collect()}
    assert sorted(rows) == list(range(3000))
    assert rows[4].status == "missing" and rows[4].latitude is None
    assert (rows[6].latitude, rows[6].longitude) == (rows[7].latitude, rows[7].longitude)
    assert rows[8].status == "ok" and rows[8].latitude == -76.7173
    assert rows[2999].latitude == float(lines[3000].split(",")[0])
    assert rows[10].grp == 2


def test_resolve_archive_keeps_current_versions(spark, tmp_path):
    raw = Tables(spark, data_dir("sf0.01")).raw_responses
    out = str(tmp_path / "resolved")
    jobs.resolve_archive(spark, raw, out)
    resolved = spark.read.parquet(out)
    assert resolved.count() == raw.select("object_name").distinct().count()
    latest = {r.object_name: r.generation for r in raw.groupBy("object_name").agg(F.max("generation").alias("generation")).collect()}
    assert {r.object_name: r.generation for r in resolved.collect()} == latest
    assert "period" in resolved.columns
