"""Markers, confidence, repeated grid lines and restarted backfills against plain Python."""

import bisect
import calendar
import datetime as dt
import math
import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from airledger import config, queries
from airledger.operators import stats

from conftest import data_dir


def half_up(x):
    return math.floor(x + 0.5)


def places_by_timeframe(base):
    """Per timeframe (``YYYY-MM`` or ``All Time``) its places in rank order with their figures."""
    values = defaultdict(list)
    rows = pd.read_parquet(f"{base}/hourly_readings.parquet").dropna(subset=["latitude", "longitude", "aqi"])
    for r in rows.itertuples():
        for frame in (r.datetime.strftime("%Y-%m"), "All Time"):
            values[frame, r.latitude, r.longitude].append(int(r.aqi))
    ranked = defaultdict(list)
    for (frame, lat, lon), found in values.items():
        found, n = sorted(found), len(found)
        p50, p10, p01 = (found[(k * n + 99) // 100 - 1] for k in (50, 10, 1))
        key = (p50 * 10**8 + p10 * 10**6 + p01 * 10**4 + half_up(sum(found) / n) * 100 + min(n, 99)
               - (config.LOW_CONFIDENCE_PENALTY if n < 100 else 0))
        share = sum(x >= config.EXCELLENT_THRESHOLD for x in found) / n
        ranked[frame].append((-key, lat, lon, p50, sum(found) / n, share, n))
    return {frame: sorted(places) for frame, places in ranked.items()}


def frame_of(timeframe):
    return timeframe if timeframe == "All Time" else timeframe[:7]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_grid_points(spark, scale):
    lines = defaultdict(list)
    for g in pd.read_parquet(f"{data_dir(scale)}/grid_points.parquet").dropna(subset=["latitude", "longitude"]).itertuples():
        lines[round(g.latitude, 5), round(g.longitude, 5)].append((g.loc_idx, g.latitude, g.longitude))
    want = {point: (len(g), len({x[1:] for x in g}), sorted(x[0] for x in g)) for point, g in lines.items() if len(g) > 1}
    got = {(r.lat5, r.lon5): (r.lines, r.variants, r.loc_idxs)
           for r in queries.duplicate_grid_points(spark, data_dir(scale)).collect()}
    assert want and got == want


def test_sketch_percentiles_of_large_groups(spark):
    rows = spark.range(60_000).select(
        F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"), (F.xxhash64("id") % 100_000).alias("aqi"),
        F.timestamp_seconds(F.lit(1_735_689_600) + F.col("id") * 180).alias("datetime"))
    values = defaultdict(list)
    for r in rows.collect():
        values[r.datetime.strftime("%Y-%m")].append(r.aqi)
        values["All Time"].append(r.aqi)
    got = stats.approx_location_stats(rows).collect()
    assert {frame_of(r.timeframe) for r in got} == set(values)
    for r in got:
        found = sorted(values[frame_of(r.timeframe)])
        assert r.point_count == len(found) and r.avg_aqi == sum(found) / len(found)
        for value, k in ((r.p50_aqi, 50), (r.p10_aqi, 10), (r.p01_aqi, 1)):
            assert abs(bisect.bisect_left(found, value) + 1 - math.ceil(k * len(found) / 100)) <= 0.01 * len(found)
