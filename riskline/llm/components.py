"""Connected components of a distributed graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b): the smallest node that can be reached.

    Every node moves to that neighbour, or stays, which comes first in a random order; the edges
    follow, and what is left is contracted again in another order. Nodes fall by a constant factor a
    round, so long chains take few rounds. All steps are aggregations and joins, so no node gathers
    its neighbours in one place. Loops and repeated edges do no harm; no edges give no rows.
    """
    edges = stored(edges.where("a <> b").distinct())
    moves = []
    while edges.take(1):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        turn = F.lit(len(moves))
        stay, go = (F.struct(F.xxhash64(c, turn).alias("turn"), F.col(c).alias("to")) for c in ("a", "b"))
        move = stored(both.groupBy("a").agg(F.least(stay, F.min(go)).alias("first")).select(
            F.col("a").alias("node"), F.col("first.to").alias("component")))
        moves.append(move)
        edges = stored(
            edges.join(move.toDF("a", "to_a"), "a").join(move.toDF("b", "to_b"), "b")
            .where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    if not moves:
        return edges.toDF("node", "component")
    found = moves[0]
    for move in moves[1:]:
        found = found.join(move.toDF("component", "next"), "component", "left").select(
            "node", F.coalesce("next", "component").alias("component"))
    # A node may have moved through one that itself moved; the smallest node of each group names it.
    names = found.groupBy("component").agg(F.min("node").alias("least"))
    return found.join(names, "component").select("node", F.least("least", "component").alias("component"))
