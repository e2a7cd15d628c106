"""The nearest of many places for every point on the globe, through a tree of cells.

Points are unit vectors, so the poles and the 180th meridian are places like any other. The cube
around the sphere is cut into 8 x 8 x 8 cells, each of these again, and so on; only cells that
hold places exist. A search starts with the whole cube. At every level a point keeps the cells that
may hold its nearest place: those whose nearest corner could be closer than the farthest place that
some cell is sure to offer. A few cells a level remain, wherever the point lies, so the work does not
depend on how far away or how crowded the nearest places are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import broadcast_if_small, cut_lineage

EARTH_RADIUS_KM = 6371.0088
LEVELS, BITS = 5, 3          # the smallest cells are about 400 m wide
TIE_KM = 1e-6                # places this much farther than the nearest count as equally near


def unit_vector(lat: str, lon: str) -> list[Column]:
    """Columns ``x, y, z`` of the point on a sphere of radius 1."""
    phi, theta = F.radians(lat), F.radians(lon)
    return [(F.cos(phi) * F.cos(theta)).alias("x"), (F.cos(phi) * F.sin(theta)).alias("y"), F.sin(phi).alias("z")]


def _cell(level: int) -> Column:
    """Number of the cell that holds ``(x, y, z)``; the whole cube is cell 0 of level 0."""
    side = 2 ** (BITS * level)
    part = [F.least(F.floor((F.col(c) + 1.0) / 2.0 * side), F.lit(side - 1)).cast("long") for c in "xyz"]
    return (part[0] * side + part[1]) * side + part[2]


def _to_centre(level: int) -> Column:
    """Straight distance from ``(x, y, z)`` to the centre of ``cell``."""
    side = 2 ** (BITS * level)
    part = [F.floor(F.col("cell") / side ** 2), F.floor(F.col("cell") / side) % side, F.col("cell") % side]
    return F.sqrt(reduce(Column.__add__, [F.pow(F.col(c) - ((p + 0.5) * (2.0 / side) - 1.0), 2) for c, p in zip("xyz", part)]))


def great_circle_km(a: str, b: str) -> Column:
    """Great-circle distance of two unit vectors, precise for near and for opposite points."""
    x, y, z = ([F.col(side)[c] for side in (a, b)] for c in "xyz")
    cross = [y[0] * z[1] - z[0] * y[1], z[0] * x[1] - x[0] * z[1], x[0] * y[1] - y[0] * x[1]]
    return F.lit(EARTH_RADIUS_KM) * F.atan2(F.sqrt(reduce(Column.__add__, [c * c for c in cross])),
                                            x[0] * x[1] + y[0] * y[1] + z[0] * z[1])


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """For every distinct point its nearest place: ``latitude, longitude, place_latitude,
    place_longitude, distance_km``.

    Both tables hold ``latitude`` and ``longitude`` in degrees. Of equally near places the one of
    lowest latitude, then longitude, is taken. Without places the result is empty.
    """
    point = ["latitude", "longitude"]
    places = cut_lineage(places.select(F.col("latitude").alias("place_latitude"), F.col("longitude").alias("place_longitude"))
                         .where(F.col("place_latitude").between(-90, 90) & F.col("place_longitude").between(-180, 180)).distinct()
                         .select("*", *unit_vector("place_latitude", "place_longitude")))
    found = points.select(*point).distinct().select(*point, *unit_vector(*point), F.lit(0).cast("long").alias("cell"))
    each = Window.partitionBy(*point)
    for level in range(1, LEVELS + 1):
        cells = places.select(_cell(level - 1).alias("cell"), _cell(level).alias("inner")).distinct()
        reach = 3 ** 0.5 / 2 ** (BITS * level) + 1e-9   # from a cell's centre to its corners, and more than a tie
        found = (found.join(broadcast_if_small(cells), "cell").drop("cell").withColumnRenamed("inner", "cell")
                 .withColumn("far", _to_centre(level)).withColumn("sure", F.min("far").over(each) + reach)
                 .where(F.col("far") - reach <= F.col("sure")).drop("far", "sure"))
    met = found.select(*point, "cell", F.struct("x", "y", "z").alias("here")).join(
        places.select("place_latitude", "place_longitude", F.struct("x", "y", "z").alias("there"), _cell(LEVELS).alias("cell")), "cell")
    near = met.select(*point, "place_latitude", "place_longitude", great_circle_km("here", "there").alias("distance_km"))
    near = near.withColumn("least", F.min("distance_km").over(each)).where(F.col("distance_km") <= F.col("least") + TIE_KM)
    best = F.min(F.struct("place_latitude", "place_longitude", "distance_km"))
    return near.groupBy(*point).agg(best.alias("best")).select(*point, "best.*")


def pin_air_report(pins: DataFrame, stats: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per pin ``(input_id, latitude, longitude)`` the nearest place of ``stats`` and how clean its air is.

    ``stats`` and ``ranks`` hold one timeframe, one row per place.
    """
    place = {"latitude": "place_latitude", "longitude": "place_longitude"}
    known = stats.join(ranks.select("latitude", "longitude", "rank"), ["latitude", "longitude"]).select(
        *[F.col(c).alias(name) for c, name in place.items()], "rank", "p50_aqi", "avg_aqi", "share_ge80", "point_count")
    nearest = nearest_places(pins, stats).withColumn("distance_km", F.round("distance_km", 3))
    return pins.select("input_id", "latitude", "longitude").join(
        nearest.join(known, list(place.values())), ["latitude", "longitude"], "left").select(
        "input_id", "latitude", "longitude", *place.values(), "distance_km", "rank", "p50_aqi", "avg_aqi", "share_ge80", "point_count")
