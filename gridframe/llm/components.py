"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.common import checkpointed


def _closest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node in ``far``."""
    return edges.groupBy("far").agg(F.min("near").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("near").alias("far"), F.col("far").alias("near")))
    return both.join(_closest(both), "far").where("near > far").select(
        F.col("near").alias("far"), F.least("far", "least").alias("near"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = _closest(edges)
    return edges.join(least, "far").where("near > least").select(
        F.col("near").alias("far"), F.col("least").alias("near")).unionByName(
        least.select("far", F.col("least").alias("near")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("far", "near").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, one: str, other: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node with an edge.

    Large-star and small-star steps alternate until every component is a star
    around its smallest node, which takes about as many rounds as the
    logarithm of the node count.  Minima are aggregated before the shuffle and
    joined back, so a node with very many edges is never gathered in one task.
    Edges with a null end are ignored; an edge from a node to itself makes it
    a component.
    """
    known = edges.select(F.greatest(one, other).alias("far"), F.least(one, other).alias("near")).where(
        F.col(one).isNotNull() & F.col(other).isNotNull()).distinct()
    known = checkpointed(known)
    stars = known.where("far > near")
    before, now = None, _state(stars)
    while now[0] and now != before:
        stars = checkpointed(_small_star(_large_star(stars).distinct()).distinct())
        before, now = now, _state(stars)
    roots = known.select(F.col("near").alias("node")).unionByName(known.select(F.col("far").alias("node"))).distinct()
    return roots.join(stars.select(F.col("far").alias("node"), F.col("near").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
