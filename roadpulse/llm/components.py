"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import stored


def _downhill(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller end."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has columns a and b (long). Neighbours are linked to the least
    node around them in alternating rounds until every group is a star around
    its smallest node. Each round only aggregates and joins, and is written to
    the shared folder, so no group is ever gathered in one place. Returns node
    and component; loops and repeated edges don't matter, no edges give no rows.
    """
    edges, seen = stored(_downhill(edges), "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _least(both).select("node", F.least("node", "low").alias("low"))
        up = both.where("b > a").join(low, F.col("a") == F.col("node"))
        edges = _downhill(up.select(F.col("b").alias("a"), F.col("low").alias("b")))
        down = edges.join(_least(edges), F.col("a") == F.col("node"))
        edges = stored(_downhill(down.select("a", F.col("low").alias("b")).unionByName(
            down.select(F.col("b").alias("a"), F.col("low").alias("b")))), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
