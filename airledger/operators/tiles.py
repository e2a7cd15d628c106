"""The map cut into tiles, each listing the best places in view."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from .. import config
from .ranking import best_first, rank_within


def map_tiles(published: DataFrame, per_tile: int = config.PLACES_PER_TILE,
              zooms: tuple[int, int] = config.TILE_ZOOMS) -> DataFrame:
    """Per timeframe, zoom and tile its places by rank, numbered from 1 as ``place_no``.

    ``published`` holds one row per timeframe and place; other columns are kept. Tiles are numbered
    like web map tiles (Mercator). At the last zoom a tile lists all its places, below it the best
    ``per_tile``; ``tile_places`` counts all. Places off the globe and rows without a timeframe are
    left out.

    Only the last zoom looks at all places, a crowded tile over many tasks. A tile of any other zoom
    finds its best among those that its four parts list.
    """
    if per_tile < 1:
        raise ValueError("a tile must list at least one place")
    first, last = zooms
    side = 2 ** last
    x = F.floor(side * (F.col("longitude") + 180) / 360)
    y = F.floor(side * (1 - F.asinh(F.tan(F.col("latitude") * math.pi / 180)) / math.pi) / 2)
    places = published.where(F.col("timeframe").isNotNull() & F.col("latitude").between(-90, 90)
                             & F.col("longitude").between(-180, 180))
    places = places.select("*", *[F.greatest(F.lit(0), F.least(F.lit(side - 1), v)).cast("int").alias(name)
                                  for name, v in (("x", x), ("y", y))])
    tile = ["timeframe", "x", "y"]
    level = (rank_within(places, tile, best_first(), "place_no", "tile_places", few_groups=False)
             .withColumn("tile_places", F.col("tile_places").cast("long")))
    levels = level.withColumn("zoom", F.lit(last))
    every = Window.partitionBy(*tile)
    for zoom in range(last - 1, first - 1, -1):
        parts = level.where(F.col("place_no") <= per_tile).withColumns(
            {"x": F.shiftright("x", 1), "y": F.shiftright("y", 1)})
        level = parts.withColumns({
            "tile_places": F.sum(F.when(F.col("place_no") == 1, F.col("tile_places"))).over(every),
            "place_no": F.row_number().over(every.orderBy(*best_first()))}).where(F.col("place_no") <= per_tile)
        levels = levels.unionByName(level.withColumn("zoom", F.lit(zoom)))
    return levels
