"""Weekly and month loads against plain Python: plan, archive lookup by name, parse, anti join."""

import calendar
import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from airledger import queries

from conftest import data_dir
from test_archive_bruteforce import _parse


def _newest_payloads(base):
    raw = pd.read_parquet(f"{base}/raw_responses.parquet")
    newest = raw.loc[raw.groupby("object_name")["generation"].idxmax()]
    return dict(zip(newest.object_name, newest.payload))


def _stored_keys(base):
    readings = pd.read_parquet(f"{base}/hourly_readings.parquet")
    return {(r.latitude, r.longitude, r.datetime.tz_localize(None).to_pydatetime()) for r in readings.itertuples()}


def _answer(payloads, name, lat, lon, stored):
    kept = _parse(payloads[name]) if name in payloads else None
    return [(lat, lon, when, aqi, code, cat) for when, aqi, code, cat in (kept or [])
            if (lat, lon, when) not in stored]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_ingest_equals_python(spark, scale):
    base = data_dir(scale)
    runs = pd.read_parquet(f"{base}/job_runs.parquet")
    weekly = runs[runs.run_kind == "weekly"]
    run = weekly.sort_values(["started_at", "run_id"]).iloc[len(weekly) // 2]
    now = run.started_at.tz_convert("UTC").to_pydatetime()
    grp = now.isocalendar()[1] % 4
    last = calendar.monthrange(now.year, now.month)[1]
    start = dt.datetime(now.year, now.month, last, 23, 59, 59) - dt.timedelta(days=6)
    grid = pd.read_parquet(f"{base}/grid_points.parquet")
    payloads, stored = _newest_payloads(base), _stored_keys(base)
    want = Counter()
    for g in grid.itertuples():
        if pd.isna(g.latitude) or pd.isna(g.longitude) or g.loc_idx % 4 != grp:
            continue
        name = f"raw_responses/{start:%Y-%m-%dT%H-%M-%SZ}/{g.latitude!r}_{g.longitude!r}.json"
        want.update(_answer(payloads, name, g.latitude, g.longitude, stored))
    got = Counter((r.latitude, r.longitude, r.datetime, r.aqi, r.aqi_code, r.category)
                  for r in queries.weekly_ingest(spark, base, int(run.run_id)).collect())
    assert got == want
