"""Map tiles and areas of clean air against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from airledger import queries
from airledger.operators.areas import clean_air_areas
from airledger.operators.tiles import map_tiles


def km(a, b):
    (p, q), (r, s) = ([math.radians(v) for v in point] for point in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


def tile_of(lat, lon, zoom):
    n = 2 ** zoom
    x = math.floor(n * (lon + 180) / 360)
    y = math.floor(n * (1 - math.asinh(math.tan(lat * math.pi / 180)) / math.pi) / 2)
    return min(n - 1, max(0, x)), min(n - 1, max(0, y))


def expected_tiles(rows, per_tile):
    """``{(timeframe, zoom, latitude, longitude): (x, y, place_no, tile_places)}``"""
    out = {}
    for zoom in range(8, 13):
        tiles = defaultdict(list)
        for timeframe, lat, lon, key in rows:
            if timeframe is not None and -90 <= lat <= 90 and -180 <= lon <= 180:
                tiles[timeframe, *tile_of(lat, lon, zoom)].append((-(key or 0), lat, lon))
        for (timeframe, x, y), places in tiles.items():
            for no, (_, lat, lon) in enumerate(sorted(places), 1):
                if zoom == 12 or no <= per_tile:
                    out[timeframe, zoom, lat, lon] = x, y, no, len(places)
    return out


def listed(df):
    rows = df.collect()
    found = {(r.timeframe, r.zoom, r.latitude, r.longitude): (r.x, r.y, r.place_no, r.tile_places) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def crowded():
    rng = random.Random(3)
    near = [(40.7 + rng.uniform(-.3, .3), -74 + rng.uniform(-.3, .3)) for _ in range(300)]
    edge = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (86.0, 10.0), (91.0, 0.0), (0.0, 180.5)]
    return [(t, lat, lon, rng.choice([None, 0, 5, 9, -7])) for t in ("2025-01", "All Time", None) for lat, lon in near + edge]


def test_tiles_list_the_best_places(spark, crowded):
    df = spark.createDataFrame(crowded, "timeframe string, latitude double, longitude double, sort_key long")
    assert listed(map_tiles(df, per_tile=4)) == expected_tiles(crowded, 4)
    assert map_tiles(df.limit(0)).count() == 0
    assert tile_of(40.7128, -74.006, 8) == (75, 96)


def expected_areas(places, link_km):
    area = {rank: rank for *_, rank in places}
    changed = True
    near = [(a[2], b[2]) for i, a in enumerate(places) for b in places[:i] if km(a[:2], b[:2]) <= link_km]
    while changed:
        changed = False
        for a, b in near:
            if area[a] != area[b]:
                area[a] = area[b] = min(area[a], area[b])
                changed = True
    sizes = defaultdict(int)
    for root in area.values():
        sizes[root] += 1
    return {(lat, lon): (rank, area[rank], sizes[area[rank]]) for lat, lon, rank in places}


def area_rows(df):
    return {(r.latitude, r.longitude): (r.rank, r.area_rank, r.area_places) for r in df.collect()}


@pytest.mark.parametrize("link_km", [1.0, 3.0])
def test_areas_join_neighbours(spark, link_km):
    rng = random.Random(int(link_km))
    points = {(52 + rng.uniform(0, .15), 13 + rng.uniform(0, .25)) for _ in range(250)}          # some near, some apart
    points |= {(10 + rng.gauss(0, .0005), 20 + i * .0133 + rng.gauss(0, .0005)) for i in range(4) for _ in range(60)}  # crowds
    points |= {(0.0, 50 + i * .0085) for i in range(40)}                                          # a long chain
    points |= {(0.0, 179.999), (0.0, -179.999), (89.999, 0.0), (89.999, 180.0), (-90.0, 5.0)}     # meridian and poles
    ranks = rng.sample(range(1, 10_000), len(points))
    places = [(*p, r) for p, r in zip(sorted(points), ranks)]
    df = spark.createDataFrame([*places, (95.0, 0.0, 10_001)], "latitude double, longitude double, rank int")
    assert area_rows(clean_air_areas(df, link_km)) == expected_areas(places, link_km)
    assert clean_air_areas(df.limit(0), link_km).count() == 0
