"""Statistics: exact nearest-rank percentiles, sort key, catalogue, ranking."""

from importlib import resources

import pytest
from pyspark.sql import functions as F

from airledger import queries
from airledger.operators import stats
from airledger.schemas import READINGS_LOOSE

from conftest import duck_rows, rows_of

STAT_COLS = stats.STAT_COLUMNS


def _sql(name):
    return resources.files("airledger.operators").joinpath(name).read_text()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_location_stats_matches_sql(spark, scale):
    from conftest import data_dir
    base = data_dir(scale)
    got = rows_of(queries.location_stats(spark, base), STAT_COLS)
    want = duck_rows(_sql("location_stats.sql"), base, STAT_COLS, ["hourly_readings"])
    assert got == want


def _fixture_readings(spark):
    import datetime as dt
    rows = []
    t0 = dt.datetime(2025, 7, 1)

    def add(lat, values, start=t0):
        for i, v in enumerate(values):
            rows.append((lat, 0.0, start + dt.timedelta(hours=i), v, "uAQI", None))

    add(3.0, [100] * 100)
    add(1.0, list(range(1, 101)))
    add(2.0, [90] * 99)
    add(4.0, [72])
    add(4.0, [73, None], start=dt.datetime(2025, 8, 1))
    add(6.0, [72] * 7 + [73])
    add(5.0, [None])
    return spark.createDataFrame(rows, READINGS_LOOSE)


def test_fixture_statistics(spark):
    st = stats.location_stats(_fixture_readings(spark))
    at = {r.latitude: r for r in st.where(F.col("timeframe") == "All Time").collect()}
    assert sorted(at) == [1.0, 2.0, 3.0, 4.0, 6.0]
    assert (at[3.0].p50_aqi, at[3.0].sort_key) == (100, 10101010099)
    assert (at[1.0].p50_aqi, at[1.0].p10_aqi, at[1.0].p01_aqi, at[1.0].avg_aqi, at[1.0].share_ge80) == (50, 10, 1, 50.5, 0.21)
    assert at[1.0].sort_key == 5010015199
    assert at[2.0].sort_key == -90909090901
    assert at[4.0].sort_key == -92727272698
    assert at[6.0].sort_key == -92727272792 and at[6.0].avg_aqi == 72.125
    monthly = {r.timeframe: r.sort_key for r in st.where(F.col("latitude") == 4.0).collect()}
    assert monthly == {"2025-07 (July)": -92727272799, "2025-08 (August)": -92626262699, "All Time": -92727272698}
    assert st.count() == 11
    cat = [r.timeframe for r in stats.timeframe_catalogue(st).orderBy("position").collect()]
    assert cat == ["2025-07 (July)", "2025-08 (August)", "All Time"]
    pub = {r.latitude: r for r in stats.published_metrics(st).where(F.col("timeframe") == "All Time").collect()}
    assert pub[6.0].avg_aqi == 72.12


def test_laws(spark, sf001):
    st = queries.location_stats(spark, sf001)
    assert st.where(~((F.col("p01_aqi") <= F.col("p10_aqi")) & (F.col("p10_aqi") <= F.col("p50_aqi")))).count() == 0
    at = st.where(F.col("timeframe") == "All Time").select("latitude", "longitude", F.col("point_count").alias("a"))
    mo = (st.where(F.col("timeframe") != "All Time").groupBy("latitude", "longitude")
          .agg(F.sum("point_count").alias("m")))
    assert at.join(mo, ["latitude", "longitude"]).where(F.col("a") != F.col("m")).count() == 0


def test_approx_equals_exact_on_small_groups(spark, sf001):
    exact = queries.location_stats(spark, sf001)
    approx = queries.approx_location_stats(spark, sf001)
    small = exact.where(F.col("point_count") <= 100)
    cols = ["timeframe", "latitude", "longitude", "p50_aqi", "p10_aqi", "p01_aqi", "point_count"]
    assert rows_of(small, cols) == rows_of(approx.where(F.col("point_count") <= 100), cols)


def test_geohash_forms_agree(spark):
    import random
    from airledger.functions.geo import geohash, with_geohash
    random.seed(7)
    pts = [(40.7128, -74.006), (0.0, 0.0), (90.0, 180.0), (-90.0, -180.0), (None, 1.0)] + [
        (round(random.uniform(-90, 90), 5), round(random.uniform(-180, 180), 5)) for _ in range(2000)]
    df = spark.createDataFrame(pts, "latitude double, longitude double")
    rows = with_geohash(df).select("geohash", geohash("latitude", "longitude").alias("g2")).collect()
    assert all(r.geohash == r.g2 for r in rows)
    assert rows[0].geohash == "dr5regw" and rows[2].geohash == "zzzzzzz" and rows[4].geohash is None
