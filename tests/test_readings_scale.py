"""Counting repeated keys, writing partitions and rounding places stay cheap on large tables."""

from __future__ import annotations

import datetime as dt
import random
import re

from airledger import schemas
from airledger.functions.geo import round_binary
from airledger.operators import quality, repair

HOUR = dt.datetime(2025, 1, 31, 23, tzinfo=dt.timezone.utc)


def readings(spark, rows):
    return spark.createDataFrame([(lat, -76.5, HOUR + dt.timedelta(hours=h), aqi, code, None) for lat, h, aqi, code in rows], schemas.READINGS_LOOSE)


def test_repeated_keys_are_counted_without_copying_rows(spark):
    rows = [(39.1, 0, 5, "uAQI"), (39.1, 0, 5, "uAQI"), (39.1, 0, 5, None), (39.1, 0, None, None), (39.1, 1, 5, "uAQI"),
            (0.0, 0, None, "uAQI"), (-0.0, 0, None, "uAQI"), (39.2, 2, 7, "uAQI"), (39.2, 2, 8, "uAQI")]
    found = quality.duplicate_reading_keys(readings(spark, rows))
    got = {(r.latitude, r.copies, r.distinct_rows, r.distinct_aqi, r.has_null_aqi) for r in found.collect()}
    assert got == {(39.1, 4, 3, 1, True), (0.0, 2, 1, 0, True), (39.2, 2, 2, 2, False)}
    assert "Expand" not in found._jdf.queryExecution().toString()


def test_rounding_compiles_to_short_methods(spark, capsys):
    rng = random.Random(5)
    values = [0.0, -0.0, 1e12, -39.1, *(rng.uniform(-180, 180) for _ in range(500)),
              *((rng.randrange(-18000000, 18000000) * 10 + 5) / 1e6 for _ in range(2000)), *(k / 64 for k in range(-640, 640))]
    rounded = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_binary("v").alias("r"))
    assert [r for r in rounded.collect() if r.r != round(r.v, 5)] == []
    spark.range(10).selectExpr("id / 7 as a", "id / 9 as b").select(round_binary("a"), round_binary("b")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000   # the JVM never optimises longer ones


def test_pairs_are_parsed_once(spark):
    raw = spark.createDataFrame([(1, "raw_responses/p/39.1_-76.5.json", HOUR, "{}")], "generation long, object_name string, fetched_at timestamp, payload string")
    plan = repair.paired_values(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Filter .*parse_json", plan)
