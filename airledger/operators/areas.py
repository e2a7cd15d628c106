"""Areas of neighbouring places: places joined by any chain of short distances.

The sphere is cut into cubes so small that all places of one are near each other. Each cube is
then a single node, however many places it holds. Two cubes are linked if their nearest places are
near enough; to find out, both are cut into smaller cubes, of which only those stay that may hold
the nearest two. No crowded spot is ever compared place by place.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from .. import config
from ..session import broadcast_if_small, cut_lineage
from .components import components
from .nearest import EARTH_RADIUS_KM, great_circle_km, unit_vector

LEVELS, BITS = 2, 3      # every cube is cut into 8 x 8 x 8, twice
AROUND = 5 ** 3          # a cube and those up to two steps away


def _near_cubes(cubes: DataFrame) -> DataFrame:
    """Pairs ``(a, b, cube_a, cube_b)`` of cubes that may hold near places, each pair once."""
    step = [F.floor(F.col("step") / 25), F.floor(F.col("step") / 5) % 5, F.col("step") % 5]
    beside = F.struct(*[(F.col("cube")[c] + s - 2).alias(c) for c, s in zip("xyz", step)])
    # Steps in the second half of all are the first half's opposites.
    pairs = cubes.withColumn("step", F.explode(F.sequence(F.lit(AROUND // 2 + 1).cast("long"), F.lit(AROUND - 1).cast("long"))))
    return pairs.select(F.col("node").alias("a"), F.col("cube").alias("cube_a"), beside.alias("cube_b")).join(
        cubes.select(F.col("node").alias("b"), F.col("cube").alias("cube_b")), "cube_b")


def _squares(step: int) -> Column:
    """Square of the least (``step`` -1) or greatest (1) distance between two cubes, in their sides."""
    apart = [F.greatest(F.abs(F.col("cube_a")[c] - F.col("cube_b")[c]) + step, F.lit(0)) for c in "xyz"]
    return reduce(Column.__add__, [d * d for d in apart])


def clean_air_areas(places: DataFrame, link_km: float = config.AREA_LINK_KM) -> DataFrame:
    """Every place ``(latitude, longitude, rank)`` with the lowest rank in its area and the area's size.

    Places at most ``link_km`` apart are in one area, and so are places joined by a chain of such
    pairs. Ranks are unique. Places off the globe are left out.
    """
    if link_km <= 0:
        raise ValueError("link_km must be above 0")
    reach = 2 * math.sin(min(link_km / EARTH_RADIUS_KM, math.pi) / 2)     # as a straight line
    smallest = reach * (1 - 1e-6) / math.sqrt(3) / 2 ** (BITS * LEVELS)

    def cube(level: int) -> Column:
        return F.struct(*[F.shiftright(F.floor((F.col(c) + 1) / smallest), BITS * (LEVELS - level)).alias(c) for c in "xyz"])

    placed = places.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    placed = cut_lineage(placed.select("latitude", "longitude", "rank", *unit_vector("latitude", "longitude")).select(
        "latitude", "longitude", "rank", F.struct("x", "y", "z").alias("at"), *[cube(n).alias(f"cube{n}") for n in range(LEVELS + 1)]))
    cubes = cut_lineage(placed.groupBy(F.col("cube0").alias("cube")).agg(F.min("rank").alias("node")))

    pairs, links = _near_cubes(cubes), []
    for level in range(1, LEVELS + 1):
        parts = placed.select(F.col(f"cube{level - 1}").alias("outer"), F.col(f"cube{level}").alias("inner")).distinct()
        for end in ("cube_a", "cube_b"):
            pairs = pairs.join(parts.withColumnRenamed("outer", end), end).drop(end).withColumnRenamed("inner", end)
        enough = (reach / (smallest * 2 ** (BITS * (LEVELS - level)))) ** 2
        pairs = cut_lineage(pairs.withColumn("least", _squares(-1)).withColumn(
            "sure", F.min(_squares(1)).over(Window.partitionBy("a", "b"))).where(
            (F.col("least") <= F.col("sure")) & (F.col("least") <= enough * (1 + 1e-6))))
        is_near = F.col("sure") <= enough * (1 - 1e-6)
        links.append(pairs.where(is_near).select("a", "b"))
        pairs = pairs.where(~is_near).select("a", "b", "cube_a", "cube_b")
    for end in ("a", "b"):
        pairs = pairs.join(placed.select(F.col(f"cube{LEVELS}").alias(f"cube_{end}"), F.col("at").alias(f"at_{end}")), f"cube_{end}")
    links.append(pairs.where(great_circle_km("at_a", "at_b") <= link_km).select("a", "b"))

    joined = components(reduce(DataFrame.union, links)).withColumnRenamed("id", "node")
    areas = cubes.join(joined, "node", "left").select(
        F.col("cube").alias("cube0"), F.coalesce("component", "node").alias("area_rank"))
    found = cut_lineage(placed.join(broadcast_if_small(areas), "cube0").select("latitude", "longitude", "rank", "area_rank"))
    sizes = found.groupBy("area_rank").agg(F.count("*").alias("area_places"))
    return found.join(broadcast_if_small(sizes), "area_rank").select("latitude", "longitude", "rank", "area_rank", "area_places")
