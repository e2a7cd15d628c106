"""Data-quality reports and the load audit against pandas over the same tables."""

from collections import Counter

import pandas as pd
import pytest

from airledger import queries

from conftest import data_dir
from test_archive_bruteforce import _coords, _parse


def _readings(base):
    df = pd.read_parquet(f"{base}/hourly_readings.parquet")
    df["datetime"] = df["datetime"].dt.tz_localize(None)
    df["month"] = df["datetime"].dt.strftime("%Y-%m")
    return df


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_keys_and_split_places(spark, scale):
    base = data_dir(scale)
    df = _readings(base)
    want = {}
    for key, g in df.groupby(["latitude", "longitude", "datetime"]):
        if len(g) >= 2:
            rows = {tuple(None if pd.isna(v) else v for v in r) for r in g[["aqi", "aqi_code", "category"]].itertuples(index=False)}
            want[key] = (len(g), len(rows), g.aqi.dropna().nunique(), bool(g.aqi.isna().any()))
    got = {(r.latitude, r.longitude, r.datetime): (r.copies, r.distinct_rows, r.distinct_aqi, r.has_null_aqi)
           for r in queries.duplicate_reading_keys(spark, base).collect()}
    assert got == want
    places = df.groupby(["latitude", "longitude"]).size()
    rounded = {}
    for (lat, lon), n in places.items():
        rounded.setdefault((round(lat, 5), round(lon, 5)), []).append(n)
    want_split = {k: (len(v), sum(v), max(v) / sum(v)) for k, v in rounded.items() if len(v) >= 2}
    got_split = {(r.lat5, r.lon5): (r.places, r.readings, r.main_share) for r in queries.split_places(spark, base).collect()}
    assert got_split == want_split


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scale_mix_and_orphans(spark, scale):
    base = data_dir(scale)
    df = _readings(base)
    want = {}
    for (lat, lon, month), g in df.groupby(["latitude", "longitude", "month"]):
        codes = sorted(set(g.aqi_code.dropna()))
        want[(lat, lon, month)] = (len(g), int((g.aqi_code == "uAQI").sum()),
                                   int((g.aqi_code.notna() & (g.aqi_code != "uAQI")).sum()),
                                   int(g.aqi_code.isna().sum()), codes, len(codes) > 1)
    got = {(r.latitude, r.longitude, r.month): (r.rows, r.preferred, r.other, r.no_code, list(r.codes), r.mixed)
           for r in queries.scale_mix_report(spark, base).collect()}
    assert got == want
    grid = pd.read_parquet(f"{base}/grid_points.parquet").dropna(subset=["latitude", "longitude"])
    exact = set(zip(grid.latitude, grid.longitude))
    near = {(round(a, 5), round(b, 5)) for a, b in exact}
    want_orphans = {k for k in set(zip(df.latitude, df.longitude))
                    if k not in exact and (round(k[0], 5), round(k[1], 5)) not in near}
    got_orphans = {(r.latitude, r.longitude) for r in queries.grid_orphan_readings(spark, base).collect()}
    assert got_orphans == want_orphans


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_audit(spark, scale):
    base = data_dir(scale)
    raw = pd.read_parquet(f"{base}/raw_responses.parquet")
    newest = raw.loc[raw.groupby("object_name")["generation"].idxmax()]
    df = _readings(base)
    stored = set(zip(df.latitude, df.longitude, df.datetime))
    runs = pd.read_parquet(f"{base}/job_runs.parquet")
    want = {}
    for run in runs[runs.run_kind == "replay"].itertuples():
        prefix = run.archive_prefix
        objs = newest[newest.object_name.str.startswith(prefix) & newest.object_name.str.endswith(".json")] \
            if isinstance(prefix, str) else newest.iloc[0:0]
        counts = Counter()
        for o in objs.itertuples():
            counts["objects"] += 1
            coords = _coords(o.object_name)
            kept = _parse(o.payload) if coords else None
            if coords is None or kept is None:
                counts["rejected"] += 1
                continue
            counts["records"] += len(kept)
            counts["inserted"] += sum((coords[0], coords[1], k[0]) not in stored for k in kept)
        want[run.run_id] = (counts["objects"], counts["rejected"], counts["records"], counts["inserted"])
    got = {r.run_id: (r.objects, r.rejected_objects, r.records, r.inserted) for r in queries.load_audit(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_vs_archive(spark, scale):
    base = data_dir(scale)
    raw = pd.read_parquet(f"{base}/raw_responses.parquet")
    newest = raw.loc[raw.groupby("object_name")["generation"].idxmax()]
    latest = {}
    for o in newest.sort_values("generation").itertuples():
        coords = _coords(o.object_name)
        if not o.object_name.endswith(".json") or coords is None:
            continue
        for when, aqi, code, _ in _parse(o.payload) or []:
            key = (coords[0], coords[1], when)
            if key not in latest or latest[key][2] < o.generation:
                latest[key] = (aqi, code, o.generation)
    df = _readings(base)
    want = {}
    for key, g in df.groupby(["latitude", "longitude", "datetime"]):
        if key not in latest:
            continue
        aqi, code, gen = latest[key]
        aqis = [None if pd.isna(v) else int(v) for v in g.aqi]
        codes = [None if pd.isna(v) else v for v in g.aqi_code]
        if aqi not in aqis or code not in codes:
            vals = [v for v in aqis if v is not None]
            want[key] = (min(vals) if vals else None, max(vals) if vals else None, aqi, code, gen)
    got = {(r.latitude, r.longitude, r.datetime): (r.stored_min, r.stored_max, r.archive_aqi, r.archive_code, r.generation)
           for r in queries.stored_vs_archive(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuild_and_null_repair(spark, scale):
    base = data_dir(scale)
    raw = pd.read_parquet(f"{base}/raw_responses.parquet").sort_values("generation")
    first = {}
    for o in raw.itertuples():
        coords = _coords(o.object_name)
        if not o.object_name.endswith(".json") or coords is None:
            continue
        for when, aqi, code, cat in _parse(o.payload) or []:
            first.setdefault((coords[0], coords[1], when), (aqi, code, cat, o.generation))
    got = {(r.latitude, r.longitude, r.datetime): (r.aqi, r.aqi_code, r.category, r.generation)
           for r in queries.rebuild_readings_from_archive(spark, base).collect()}
    assert got == first
    newest = raw.loc[raw.groupby("object_name")["generation"].idxmax()].sort_values("generation", ascending=False)
    best = {}
    for o in newest.itertuples():
        coords = _coords(o.object_name)
        if not o.object_name.endswith(".json") or coords is None:
            continue
        for when, aqi, _, _ in _parse(o.payload) or []:
            if aqi is not None:
                best.setdefault((coords[0], coords[1], when), (aqi, o.generation))
    df = _readings(base)
    want = {}
    for key, g in df.groupby(["latitude", "longitude", "datetime"]):
        if g.aqi.isna().all() and key in best:
            want[key] = (len(g), *best[key])
    got_nulls = {(r.latitude, r.longitude, r.datetime): (r.stored_rows, r.archive_aqi, r.generation)
                 for r in queries.null_repair_candidates(spark, base).collect()}
    assert got_nulls == want
