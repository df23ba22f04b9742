"""Connected components of links between ids, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicant.session import save


def _point_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest id among it and them.

    ``edges`` has ``u > v``.  With ``larger_only`` a node looks at all its neighbours
    and moves the larger ones; otherwise it looks at the smaller ones alone.
    """
    sides = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) \
        if larger_only else edges
    low = sides.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("node"), F.least("u", "m").alias("m"))
    moved = sides.join(low, F.col("u") == F.col("node"))
    if larger_only:
        moved = moved.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            low.select(F.col("node").alias("u"), F.col("m").alias("v")))
    return moved.filter("u > v").distinct()


def components(links: DataFrame, work: str) -> DataFrame:
    """``node, component`` for every id in ``links`` (``a``, ``b``) but the smallest of each component.

    ``component`` is the smallest id that can be reached.  Each pass, stored
    under ``work``, links nodes to smaller ones by partial minima and joins; a
    logarithmic number of passes leaves one star per component.
    """
    edges = save(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .filter("u > v").distinct(), f"{work}/0")
    mark, step = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark, step = now, step + 1
        edges = save(_point_to_smallest(_point_to_smallest(edges, True), False), f"{work}/{step}")
