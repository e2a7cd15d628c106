"""Insert-only merge: never updates, repeatable, exact keys, ordered batches."""

import datetime as dt

import pytest

from airledger.operators import merge
from airledger.schemas import READING_BATCHES, READINGS_LOOSE

T = dt.datetime(2025, 7, 1)
K1, K2, K3 = (1.0, 2.0, T), (1.0, 2.0, T + dt.timedelta(hours=1)), (1.0, 2.0, T + dt.timedelta(hours=2))


def _stored(spark):
    return spark.createDataFrame([(*K1, 50, "uAQI", None), (*K2, None, "uAQI", None)], READINGS_LOOSE)


def _batch(spark, rows):
    data = [(b, lat, lon, ts.strftime("%Y-%m-%dT%H:%M:%SZ"), aqi, "uAQI", None) for b, (lat, lon, ts), aqi in rows]
    return merge.typed_records(spark.createDataFrame(data, READING_BATCHES))


@pytest.mark.parametrize("rows,inserted", [
    ([(1, K1, "99")], 0),
    ([(1, K2, "60")], 0),
    ([(1, K3, "70")], 1),
    ([(1, K3, "70"), (1, K3, "71")], 2),
    ([(1, (1.000001, 2.0, T), "50")], 1),
    ([], 0),
])
def test_merge_cases(spark, rows, inserted):
    assert merge.ordered_merge(_batch(spark, rows), _stored(spark)).count() == inserted


def test_dedupe_keeps_one(spark):
    rows = merge.ordered_merge(_batch(spark, [(1, K3, "70"), (1, K3, "71")]), _stored(spark))
    assert merge.dedupe_by_key(rows).count() == 1


def test_batches_in_order(spark):
    recs = _batch(spark, [(2, K3, "71"), (1, K3, "70"), (3, K3, "72")])
    got = merge.ordered_merge(recs, _stored(spark)).collect()
    assert [(r.batch_id, r.aqi) for r in got] == [(1, 70)]
    counts = {r.batch_id: (r.records, r.rejected, r.existing, r.inserted)
              for r in merge.merge_counts(recs, _stored(spark)).collect()}
    assert counts == {1: (1, 0, 0, 1), 2: (1, 0, 1, 0), 3: (1, 0, 1, 0)}


def test_typed_status(spark):
    data = [(1, 1.0, 2.0, "soon", "5", None, None), (1, None, 2.0, "soon", "5", None, None),
            (1, 1.0, 2.0, "2025-02-30T01:00:00Z", "5", None, None), (1, 1.0, 2.0, "2025-07-01T00:00:00+00:00", "72.5", None, None),
            (1, 1.0, 2.0, "2025-07-01T00:00:00Z", "72.0", None, None), (1, 1.0, 2.0, "2025-07-01T00:00:00Z", "n/a", None, None)]
    got = [(r.status, r.aqi) for r in merge.typed_records(spark.createDataFrame(data, READING_BATCHES)).collect()]
    assert got == [("bad_datetime", 5), ("missing_key", 5), ("bad_datetime", 5), ("fractional_aqi", None),
                   ("ok", 72), ("ok", None)]
