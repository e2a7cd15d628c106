"""Merge and backfill planning against literal, loop-based Python versions."""

import calendar
import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from airledger import queries

from conftest import data_dir


def _key(lat, lon, ts):
    return (float(lat), float(lon), pd.Timestamp(ts).tz_localize(None).to_pydatetime())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ordered_merge_equals_batch_loop(spark, scale):
    base = data_dir(scale)
    typed = queries.typed_records(spark, base).where("status = 'ok'").collect()
    stored = {_key(r.latitude, r.longitude, r.datetime)
              for r in pd.read_parquet(f"{base}/hourly_readings.parquet").itertuples()}
    want = Counter()
    for batch in sorted({r.batch_id for r in typed}):
        rows = [r for r in typed if r.batch_id == batch]
        fresh = [r for r in rows if (r.latitude, r.longitude, r.datetime) not in stored]
        for r in fresh:
            want[(r.batch_id, r.latitude, r.longitude, r.datetime, r.aqi, r.aqi_code, r.category)] += 1
        stored |= {(r.latitude, r.longitude, r.datetime) for r in fresh}
    got = Counter((r.batch_id, r.latitude, r.longitude, r.datetime, r.aqi, r.aqi_code, r.category)
                  for r in queries.batch_merge(spark, base).collect())
    assert got == want
