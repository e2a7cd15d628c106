"""Lookup and planning reports against plain Python over the same tables."""

import calendar
import datetime as dt
import math

import pandas as pd
import pytest

from airledger import queries

from conftest import data_dir


def _utc(ts):
    return ts.tz_convert("UTC").tz_localize(None).to_pydatetime() if ts.tzinfo else ts.to_pydatetime()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stale_weekly_requests(spark, scale):
    base = data_dir(scale)
    att = pd.read_parquet(f"{base}/lookup_attempts.parquet")
    runs = pd.read_parquet(f"{base}/job_runs.parquet")
    weekly = set(runs[runs.run_kind == "weekly"].run_id)
    want = {}
    for rid, g in att[att.run_id.isin(weekly)].groupby("request_id"):
        g = g.sort_values("attempt")
        first = _utc(g.attempted_at.min())
        start = dt.datetime.strptime(g.start_time.dropna().iloc[0], "%Y-%m-%dT%H:%M:%SZ")
        end = dt.datetime.strptime(g.end_time.dropna().iloc[0], "%Y-%m-%dT%H:%M:%SZ")
        h = start.replace(minute=0, second=0, microsecond=0)
        h = h if h >= start else h + dt.timedelta(hours=1)
        window = past = 0
        while h <= end:
            window += 1
            past += h < first
            h += dt.timedelta(hours=1)
        want[rid] = (int(g.run_id.min()), window, past, past == 0)
    got = {r.request_id: (r.run_id, r.window_hours, r.past_hours, r.future)
           for r in queries.stale_weekly_requests(spark, base).collect()}
    assert got == want
