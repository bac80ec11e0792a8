"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearlytics.llm.common import BROADCAST_ROWS, stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has a link.

    ``links`` has the columns ``a`` and ``b``.  Returns ``node`` and ``root``
    for each node but the roots themselves.  A large-star step links a node's
    larger neighbours to its smallest one, a small-star step its smaller ones;
    both keep components connected, and they end in stars around the roots.
    No step gathers the neighbours of a node: each is a minimum and a join.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = stored(_small_star(_large_star(edges, state[0]), state[0]))


def _lowest(edges: DataFrame, size: int) -> DataFrame:
    """Each node's smallest smaller neighbour; there are at most ``size`` of them."""
    lowest = edges.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
    return F.broadcast(lowest) if size <= BROADCAST_ROWS else lowest


def _large_star(edges: DataFrame, size: int) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest of the node and its neighbours."""
    lowest = _lowest(edges, size)
    return edges.join(lowest, edges["b"] == lowest["hub"], "left").select("a", F.coalesce("low", "b").alias("b"))


def _small_star(edges: DataFrame, size: int) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of these."""
    lowest = _lowest(edges, size)
    joined = edges.join(lowest, edges["a"] == lowest["hub"])
    links = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
    return joined.select(F.inline(links)).where("a <> b").distinct()
