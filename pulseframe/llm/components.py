"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.tables import cut_lineage


def _are_stars(links: DataFrame) -> bool:
    """Whether every node ``u`` has one link, to a node ``v`` that has none of its own."""
    ends = links.select("u", F.lit(1).alias("up")).union(links.select("v", F.lit(0)))
    nodes = ends.groupBy("u").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return nodes.where("ups > 1 or ups = 1 and least = 0").count() == 0


def connected_components(links: DataFrame, files: int | None = None) -> DataFrame:
    """``node, component`` for every node in ``links(u, v)``; the component is its least node.

    Alternates two steps until each component is a star around its least node:
    link each node's larger neighbours to its least neighbour, then each node's
    smaller ones.  Paths shorten by about half each time, and no step gathers a
    component in one place.  Links of a node with itself and repeated links are
    allowed.  Links between the steps are stored in ``files`` files, if given.
    """
    now = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    while True:
        # Each link lies once, from its larger node u to its smaller node v.  So v's least
        # neighbour is the least of those that v itself links to, or v if there is none.
        least = now.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
        large = now.join(least, "v", "left").select("u", F.coalesce("m", "v").alias("v")).distinct()
        # All neighbours are smaller now.  The least one is linked to the node itself.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
                 .distinct())
        now = cut_lineage(small, files)
        if _are_stars(now):
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select("v", "v").distinct())
