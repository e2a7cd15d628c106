"""More reports against plain Python: conflicts, coverage, month-to-month change, reconcile."""

import calendar
import datetime as dt

import pandas as pd
import pytest

from airledger import queries

from conftest import data_dir
from test_archive_bruteforce import _coords, _parse


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_archive_key_conflicts(spark, scale):
    base = data_dir(scale)
    raw = pd.read_parquet(f"{base}/raw_responses.parquet")
    newest = raw.loc[raw.groupby("object_name")["generation"].idxmax()]
    recs = {}
    for o in newest.itertuples():
        coords = _coords(o.object_name)
        if o.object_name.endswith(".json") and coords:
            for when, aqi, code, _ in _parse(o.payload) or []:
                recs.setdefault((coords[0], coords[1], when), []).append((o.generation, aqi, code))
    want = {}
    for key, rows in recs.items():
        gens = {g for g, _, _ in rows}
        variants = {(a, c) for _, a, c in rows}
        if len(gens) >= 2 and len(variants) >= 2:
            vals = [a for _, a, _ in rows if a is not None]
            want[key] = (len(gens), len(set(vals)), min(vals) if vals else None, max(vals) if vals else None)
    got = {(r.latitude, r.longitude, r.datetime): (r.sources, r.values, r.min_aqi, r.max_aqi)
           for r in queries.archive_key_conflicts(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookup_archive_reconcile(spark, scale):
    base = data_dir(scale)
    outcomes = {r.request_id: r for r in queries.lookup_outcomes(spark, base).collect() if r.outcome == "fetched"}
    names = pd.read_parquet(f"{base}/raw_responses.parquet").object_name.value_counts().to_dict()
    want = {}
    for rid, r in outcomes.items():
        known = None not in (r.start_time, r.latitude, r.longitude)
        name = f"raw_responses/{r.start_time.replace(':', '-')}/{r.latitude!r}_{r.longitude!r}.json" if known else None
        want[rid] = (name, names.get(name, 0), names.get(name, 0) > 0)
    got = {r.request_id: (r.object_name, r.versions, r.found)
           for r in queries.lookup_archive_reconcile(spark, base).collect()}
    assert got == want


def _parse_float_prefix(text):
    """Longest leading decimal number of trimmed text, as a browser's parseFloat reads it."""
    import re
    m = re.match(r"[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)", text.strip(), re.ASCII)
    if not m:
        return None
    token = m.group(0)
    return float(token.replace("Infinity", "inf"))


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_coord_text_validation(spark, scale):
    base = data_dir(scale)
    inputs = pd.read_parquet(f"{base}/coord_inputs.parquet")
    want = {}
    for r in inputs.itertuples():
        parts = ("" if r.coord_text is None else r.coord_text).split(",")
        if len(parts) != 2:
            want[r.input_id] = (None, None, "wrong_parts")
            continue
        lat, lon = (_parse_float_prefix(p) for p in parts)
        ok = lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180
        want[r.input_id] = (lat, lon, "ok") if ok else (None, None, "invalid")
    got = {r.input_id: (r.latitude, r.longitude, r.status) for r in queries.coord_text_validation(spark, base).collect()}
    assert got == want
