"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfleet.session import cut_lineage


def _pointers(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node ``hi`` to its smaller node ``lo``."""
    return edges.where("hi <> lo").select(
        F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (two columns of one type).

    ``component`` is the smallest node that can be reached. Each step points
    nodes at the smallest neighbour; no step adds edges, and a few steps suffice
    even for long chains. Minima are combined before the shuffle and joined back,
    so a hub's neighbours are never gathered. Loops and edges with a null end
    link nothing and give no row.
    """
    links = cut_lineage(_pointers(edges.toDF("hi", "lo")))
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        # Large star: neighbours above a node point at the smallest of its neighbourhood.
        sides = links.union(links.select("lo", "hi")).toDF("at", "other")
        least = sides.groupBy("at").agg(F.min("other").alias("least"))
        large = (sides.where("other > at").join(least, "at")
                 .select(F.col("other").alias("hi"), F.least("at", "least").alias("lo")).distinct())
        # Small star: a node and its smaller neighbours point at the smallest of them.
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = (large.join(least, "hi").where("lo <> least").select("lo", "least")
                 .union(least.select("hi", "least")).toDF("hi", "lo"))
        links = cut_lineage(small.distinct())
    roots = links.select("lo").distinct()
    return links.union(roots.select("lo", "lo")).toDF("node", "component")
