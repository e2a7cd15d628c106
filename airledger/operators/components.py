"""Connected components of a link table that is never gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import cut_lineage, stored_table


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of the links ``(a, b)``; a component is its smallest id.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are re-attached to the smallest id it sees. Links turn into stars in a
    logarithmic number of passes. Null ends are ignored.
    """
    edges = stored_table(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct(), "links")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        least = cut_lineage(both.groupBy("a").agg(F.min("b").alias("root")))   # apart, so that hubs can be split
        larger = both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.least("a", "root").alias("b")).distinct()
        least = cut_lineage(larger.groupBy("a").agg(F.min("b").alias("root"), F.count("*").alias("n")))
        inner = least.join(least.select(F.col("a").alias("root")), "root", "left_semi")
        if least.where("n > 1").isEmpty() and inner.isEmpty():   # every node hangs on one root
            return least.select(F.col("a").alias("id"), F.col("root").alias("component")).union(
                least.select("root", "root").distinct())
        edges = stored_table(larger.join(least, "a").where("b <> root").select(
            F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", "root")).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
