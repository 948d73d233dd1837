"""Connected components of a graph that only ever lives in distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktier.llm.tables import stored


def _towards_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Replace the edges of each node by edges to the smallest node that it sees.

    With ``both_ways`` a node sees all neighbours and moves the larger ones;
    otherwise it sees the smaller ones and moves those and itself.
    """
    seen = edges.select("a", "b")
    if both_ways:
        seen = seen.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = seen.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
    smallest = smallest.select("n", F.least("n", "low").alias("low"))
    joined = seen.join(smallest, F.col("a") == F.col("n"))
    if both_ways:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    moved = joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(smallest.select(F.col("n").alias("a"), F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``) to the smallest node that it reaches: ``node``, ``component``.

    Nodes without an edge to another node don't appear.  Edges are rewired to
    the smallest neighbour, first from larger and then from smaller nodes, until
    each component is a star; the number of turns grows with the logarithm of the
    longest path.  Minima are gathered before each shuffle and joins can split,
    so a node with very many edges doesn't end up in one task.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = stored(_towards_smallest(_towards_smallest(edges, True), False), "links")
