"""Edge cases of archive parsing, coercion, page bounds, time zones, generations and lookups."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from airledger import config
from airledger.functions.coerce import fractional_aqi, integral_aqi
from airledger.operators import archive, lookup, quality, stats
from airledger.plans.jobs import archive_answers

HOUR = '{"dateTime": %s, "indexes": [{"code": "uAQI", "aqi": %s, "category": "Good"}]}'
BODY = '{"hoursInfo": [' + HOUR % ('"2025-07-01T00:00:00Z"', "72") + "]}"
RAW = "generation long, object_name string, fetched_at timestamp, payload string"
NAME = "raw_responses/2025-07-01T00-00-00Z/1.0_2.0.json"


def raw(spark, payloads, names=None):
    now = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
    names = names or [NAME.replace("1.0", f"{i}.0") for i in range(len(payloads))]
    return spark.createDataFrame([(i, n, now, p) for i, (p, n) in enumerate(zip(payloads, names))], RAW)


@pytest.mark.parametrize("payload, status", [
    (BODY + "\n", "ok"), ("\t" + BODY + "\t", "ok"), (BODY + BODY, "bad_json"), (BODY + "\n{}", "bad_json"), ("12 abc", "bad_json"),
    (BODY + "," + BODY, "bad_json"), (BODY + ',"#end#"', "bad_json"), ("", "bad_json"), (" ", "bad_json"), ("12", "no_hours"),
    ("[]", "no_hours"), ("{", "bad_json")])
def test_a_payload_is_exactly_one_document(spark, payload, status):
    assert archive.parse_payloads(archive.describe_names(raw(spark, [payload]))).first().status == status


def test_numeric_time_is_skipped_and_exponent_names_are_read(spark):
    body = '{"hoursInfo": [' + HOUR % ("5", "1") + "," + HOUR % ('"2025-07-01T01:00:00Z"', '"72d"') + "]}"
    parsed = archive.loadable_objects(raw(spark, [body], [NAME.replace("1.0", "1e-05")]))
    row = parsed.first()
    assert (row.status, row.name_lat, len(row.entries)) == ("ok", 1e-05, 1) and row.entries[0].aqi is None
    assert archive.quarantine(parsed).count() == 0


def test_numbers_keep_their_digits(spark):
    texts = ["72", "72.0", "72d", "9007199254740993", "1e2", "72.5", "99999999999999999999", "NaN", "", None, " 7 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(integral_aqi("t"), fractional_aqi("t")).collect()
    assert [r[0] for r in rows] == [72, 72, None, 9007199254740993, 100, None, None, None, None, None, 7]
    assert [r[1] for r in rows].index(True) == 5 and sum(r[1] for r in rows) == 1


def test_period_bounds_are_utc_in_any_zone(spark, monkeypatch):
    rows = spark.sql("select 1d latitude, 2d longitude, timestamp'2025-07-26 00:00:00Z' datetime, 1L aqi, 'a' aqi_code, 'b' category")
    monkeypatch.setitem(os.environ, "TZ", "America/New_York")
    time.tzset()
    try:
        assert quality.period_readings(rows, dt.datetime(2025, 7, 26), dt.datetime(2025, 7, 26)).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_refetched_answers_replace_old_ones(spark, tmp_path):
    path, day = str(tmp_path / "archive"), dt.datetime(2025, 8, 1)
    for week in range(2):
        answers = spark.range(200).repartition(100 if week == 0 else 3).select(
            F.lit(200).alias("status"), F.concat(F.lit("n"), "id").alias("object_name"), F.lit(f"week {week}").alias("payload"))
        archive_answers(answers, path, day + dt.timedelta(days=7 * week))
    current = archive.current_versions(spark.read.parquet(path))
    assert current.count() == 200 and current.where("payload <> 'week 1'").isEmpty()
    assert spark.read.parquet(path).select("generation").distinct().count() == 400


def test_lookups_of_a_task_run_at_once(spark):
    requests = spark.range(32).coalesce(1).selectExpr(
        "id as request_id", "1d as latitude", "2d as longitude", "'a' as start_time", "'b' as end_time", "'n' as object_name")

    def slow(lat, lon, start, end):
        time.sleep(0.25)
        return 200, "{}"

    lookup.fetch_requests(requests.limit(1), slow).collect()
    begun = time.time()
    assert lookup.fetch_requests(requests, slow).count() == 32
    assert time.time() - begun < 6   # one after another they take 8 seconds
    assert config.BACKFILL_RETRIES == (10, 5.0, 120.0)
