"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.sources.stage import staged


def _lowest(edges: DataFrame) -> DataFrame:
    """Each end ``u`` of the edges with the lowest of itself and its neighbours."""
    return edges.groupBy("u").agg(F.min("v").alias("v")).select(F.col("u").alias("_u"), F.least("u", "v").alias("low"))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the lowest node of its group, for all nodes in ``links`` (``a``, ``b``).

    In every round all larger neighbours of a node are linked to its lowest one, then
    each node and its lower neighbours to the lowest of these, until each group is a
    star.  Rounds grow with the logarithm of the longest path.  Neighbours are only
    ever summed up by their minimum, so one with a great many is no burden.
    """
    edges = staged(links.filter("a != b").selectExpr("greatest(a, b) AS u", "least(a, b) AS v").distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.selectExpr("v AS u", "u AS v"))
        low = _lowest(both)
        large = both.filter("v > u").join(low, F.col("u") == F.col("_u")).select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = staged(large, "links")
        low = _lowest(large)
        small = large.join(low, F.col("u") == F.col("_u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = staged(small.unionByName(low.select(F.col("_u").alias("u"), F.col("low").alias("v"))).filter("u != v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
