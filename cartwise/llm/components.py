"""Connected components of a graph given as an edge table, without collecting it.

Alternating star contraction: every round relinks each node's neighbours to
the smallest node it sees, first the larger neighbours, then the smaller
ones.  Path lengths shrink geometrically, so a few rounds suffice; every
round works on sums and minima per node (which combine before the shuffle)
and joins, and is written to the shared checkpoint folder, so a lost executor
costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import freeze


def _smallest(edges: DataFrame, key: str, other: str) -> DataFrame:
    return (edges.groupBy(F.col(key).alias("node"))
            .agg(F.min(other).alias("low"))
            .select("node", F.least("node", "low").alias("low")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest(both, "a", "b")
    return (both.where("b > a").join(low, F.col("a") == F.col("node"))
            .select(F.col("low").alias("a"), "b").where("a < b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (edges have a < b)."""
    low = _smallest(edges, "b", "a")
    moved = edges.join(low, F.col("b") == F.col("node")).select(F.col("low").alias("x"),
                                                                F.col("a").alias("y"))
    return (moved.union(low.select(F.col("low").alias("x"), F.col("node").alias("y")))
            .where("x < y").distinct().select(F.col("x").alias("a"), F.col("y").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (columns ``a``, ``b``, bigint).

    ``component`` is the smallest node reachable.  Self-links are ignored,
    and so are rows with a null end; repeated links and either direction are
    fine.  No edges give an empty table.
    """
    edges = freeze(edges.where("a <> b").select(F.least("a", "b").alias("a"),
                                                F.greatest("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        edges = freeze(_small_star(_large_star(edges)), "stars")
        # Contraction has ended when a round leaves the same edges.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)
