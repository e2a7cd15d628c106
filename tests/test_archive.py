"""Archive parsing: preferred index, incomplete hours, coercion, bad names and bodies."""

import datetime as dt
import json

from pyspark.sql import functions as F

from airledger.operators import archive
from airledger.schemas import RAW_RESPONSES

# Made-up lookup answers for the test, shaped like the service's responses.
GOOD = {"hoursInfo": [
    {"dateTime": "2025-07-26T00:00:00Z", "indexes": [
        {"code": "local", "aqi": 31, "category": "Fair"}, {"code": "uAQI", "aqi": 72, "category": "Good"}]},
    {"dateTime": "2025-07-26T01:00:00Z", "indexes": [
        {"code": "local", "aqi": 40, "category": "Fair"}, {"code": "uaqi", "aqi": 70, "category": "Good"}]},
    {"dateTime": "2025-07-26T02:00:00Z", "indexes": [{"code": "uAQI", "aqi": "n/a"}]},
    {"dateTime": "2025-07-26T03:00:00Z", "indexes": [{"code": "uAQI", "aqi": 0, "category": "Poor"}]},
    {"dateTime": "2025-07-26T04:00:00Z", "indexes": []},
    {"dateTime": "2025-07-26T05:00:00Z"},
    {"dateTime": "", "indexes": [{"code": "uAQI", "aqi": 50}]},
    {"indexes": [{"code": "uAQI", "aqi": 50}]},
]}
REJECTS = {"hoursInfo": [
    {"dateTime": "soon", "indexes": [{"code": "uAQI", "aqi": 50}]},
    {"dateTime": "2025-07-26T01:00:00Z", "indexes": [{"code": "uAQI", "aqi": 72.5}]},
    {"dateTime": "2025-07-26T02:00:00Z", "indexes": [{"code": "uAQI", "aqi": 72.0}]},
]}
FOLDER = "raw_responses/2025-07-25T23-59-59Z/"


def _raw(spark):
    t = dt.datetime(2025, 8, 1)
    rows = [
        (1, FOLDER + "40.7128_-74.006.json", t, json.dumps(GOOD)),
        (2, FOLDER + "41.0_-74.0.json", t, "{}"),
        (3, FOLDER + "42.0_-74.0.json", t, "{bad"),
        (4, FOLDER + "nocoords.json", t, json.dumps(GOOD)),
        (5, FOLDER + "1_2_3.json", t, json.dumps(GOOD)),
        (6, FOLDER + "a_b.json", t, json.dumps(GOOD)),
        (7, FOLDER + "notes.txt", t, "anything"),
        (8, FOLDER + "43.0_-74.0.json", t, json.dumps(REJECTS)),
        (9, FOLDER + "44.0_-74.0.json", t, json.dumps(GOOD)),
        (10, FOLDER + "44.0_-74.0.json", t + dt.timedelta(days=1), "{}"),
    ]
    return spark.createDataFrame(rows, RAW_RESPONSES)


def test_flatten_fixture(spark):
    got = archive.flatten_hours(_raw(spark)).where(F.col("latitude") == 40.7128).orderBy("datetime").collect()
    assert [(r.datetime.hour, r.aqi, r.aqi_code, r.category) for r in got] == [
        (0, 72, "uAQI", "Good"), (1, 40, "local", "Fair"), (2, None, "uAQI", None), (3, 0, "uAQI", "Poor")]
    assert {r.longitude for r in got} == {-74.006}


def test_newest_version_stands(spark):
    assert archive.flatten_hours(_raw(spark)).where(F.col("latitude") == 44.0).count() == 0
    latest = {r.object_name: r for r in archive.latest_archive_objects(_raw(spark)).collect()}
    assert latest[FOLDER + "44.0_-74.0.json"].generation == 10
    assert latest[FOLDER + "44.0_-74.0.json"].versions == 2


def test_listing_status(spark):
    status = {r.generation: (r.status, r.hours, r.newest) for r in archive.archive_listing(_raw(spark)).collect()}
    assert status[1] == ("ok", 4, True)
    assert status[2] == ("no_hours", 0, True)
    assert status[3][0] == "bad_json"
    assert {status[g][0] for g in (4, 5, 6)} == {"bad_name"}
    assert status[7][0] == "not_json"
    assert status[8] == ("ok", 1, True)
    assert status[9][2] is False and status[10][2] is True


def test_rejects(spark):
    got = sorted((r.generation, r.hour, r.reason) for r in archive.archive_rejects(_raw(spark)).collect())
    assert got == [(3, None, "bad_json"), (4, None, "bad_name"), (5, None, "bad_name"), (6, None, "bad_name"),
                   (8, 0, "bad_datetime"), (8, 1, "fractional_aqi")]
    kept = archive.flatten_hours(_raw(spark)).where(F.col("latitude") == 43.0).collect()
    assert [(r.aqi, r.datetime.hour) for r in kept] == [(72, 2)]


def test_folder_summary(spark):
    (row,) = archive.archive_folder_summary(_raw(spark)).collect()
    assert (row.folder, row.objects, row.versions) == (FOLDER, 9, 10)
    assert (row.empty, row.broken, row.other, row.hours) == (2, 4, 1, 5)


def test_trailing_text_is_bad_json(spark):
    # Made-up payload: a complete object followed by junk.
    raw = spark.createDataFrame([(1, FOLDER + "1.0_2.0.json", dt.datetime(2025, 8, 1), '{"hoursInfo": []} junk')],
                                RAW_RESPONSES)
    assert [r.status for r in archive.archive_listing(raw).collect()] == ["bad_json"]


def test_archive_folder_source(spark, tmp_path):
    from airledger.sources.archive import read_archive_folder
    folder = tmp_path / "store" / "raw_responses" / "2025-07-25T23-59-59Z"
    folder.mkdir(parents=True)
    (folder / "40.7128_-74.006.json").write_text(json.dumps(GOOD))
    (folder / "notes.txt").write_text("not an answer")
    raw = read_archive_folder(spark, str(tmp_path / "store"))
    names = sorted(r.object_name for r in raw.collect())
    assert names == [FOLDER + "40.7128_-74.006.json", FOLDER + "notes.txt"]
    assert archive.flatten_hours(raw).count() == 4
