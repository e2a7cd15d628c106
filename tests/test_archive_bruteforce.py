"""Archive flattening against an independent, row-by-row Python parse of every payload."""

import datetime as dt
import json
import math
import re

import pandas as pd
import pytest

from airledger import queries

from conftest import data_dir

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _coords(name):
    last = name.rsplit("/", 1)[-1]
    stem = last[:-5] if last.endswith(".json") else last
    parts = stem.split("_")
    if len(parts) != 2 or not all(DECIMAL.match(p) for p in parts):
        return None
    return float(parts[0]), float(parts[1])


def _instant(text):
    try:
        value = dt.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    if value.tzinfo is None or not re.match(r"^\d{4}-\d{2}-\d{2}T", text):
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _aqi(value):
    """(value, fractional) of an index value as the loader coerces it."""
    if isinstance(value, bool) or value is None:
        return None, False
    if isinstance(value, str):
        try:
            value = float(value.strip())
        except ValueError:
            return None, False
    if isinstance(value, (int, float)):
        if isinstance(value, float) and not math.isfinite(value):
            return None, False
        if value != math.floor(value):
            return None, True
        return int(value), False
    return None, False


def _parse(payload):
    """None for malformed JSON, else the kept hours of the document."""
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    hours = doc.get("hoursInfo") if isinstance(doc, dict) else None
    kept = []
    for h in hours if isinstance(hours, list) else []:
        if not isinstance(h, dict):
            continue
        stamp, indexes = h.get("dateTime"), h.get("indexes")
        if not isinstance(stamp, str) or stamp == "" or not isinstance(indexes, list) or not indexes:
            continue
        chosen = next((e for e in indexes if isinstance(e, dict) and e.get("code") == "uAQI"), indexes[0])
        chosen = chosen if isinstance(chosen, dict) else {}
        when = _instant(stamp)
        value, fractional = _aqi(chosen.get("aqi"))
        if when is None or fractional:
            continue
        kept.append((when, value, chosen.get("code"), chosen.get("category")))
    return kept


def _expected(base):
    raw = pd.read_parquet(f"{base}/raw_responses.parquet")
    newest = raw.loc[raw.groupby("object_name")["generation"].idxmax()]
    rows, status = [], {}
    for r in raw.itertuples():
        coords = _coords(r.object_name)
        if not r.object_name.endswith(".json"):
            status[r.generation] = "not_json"
        elif coords is None:
            status[r.generation] = "bad_name"
        else:
            kept = _parse(r.payload)
            status[r.generation] = "bad_json" if kept is None else ("ok" if kept else "no_hours")
    for r in newest.itertuples():
        coords = _coords(r.object_name)
        if r.object_name.endswith(".json") and coords and status[r.generation] == "ok":
            rows += [(r.generation, *coords, *k) for k in _parse(r.payload)]
    return sorted(rows, key=repr), status


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_and_status_match_python_parse(spark, scale):
    base = data_dir(scale)
    want_rows, want_status = _expected(base)
    got = queries.flatten_hours(spark, base).collect()
    got_rows = sorted(((r.generation, r.latitude, r.longitude, r.datetime, r.aqi, r.aqi_code, r.category)
                       for r in got), key=repr)
    assert got_rows == want_rows
    got_status = {r.generation: r.status for r in queries.archive_listing(spark, base).collect()}
    assert got_status == want_status
