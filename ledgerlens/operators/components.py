"""Connected components of an undirected graph held as an edge DataFrame.

Random contraction: in every round each vertex moves onto the neighbour (or
itself) that comes first in the round's order, and the edges between the
vertices that are left form the next, smaller graph.  The first round orders by
id, which settles stars around a smallest id at once; each later round draws its
order anew.  The expected number of vertices then falls by a constant factor a
round whatever the graph looks like, so rounds grow with the logarithm of its
size: a chain of a million links needs some twenty to thirty.  Each round is a
``min`` aggregate, combined before the shuffle so that a hub does not overload
one task, and joins; the driver only learns whether any edge is left.
Afterwards the moves are followed backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex that has an edge to another one; the
    component is the smallest vertex id of its connected group."""
    shared_dir(edges.sparkSession)  # checkpoint() below needs the shared folder
    one_way = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b")
    left = one_way.union(one_way.select("b", "a")).distinct().checkpoint()
    moves = []
    while not left.isEmpty():
        turn = len(moves)
        place = {v: F.xxhash64(v, F.lit(turn)) if turn else F.lit(0).cast("long") for v in "ab"}
        order = F.min(F.struct(place["b"], F.col("b"))).alias("near")
        own = F.struct(place["a"], F.col("a"))
        move = (left.groupBy("a").agg(order)
                .select("a", F.when(F.col("near.b").isNull() | (own < F.col("near")), F.col("a"))
                        .otherwise(F.col("near.b")).alias("to")).checkpoint())
        moves.append(move)
        left = (left.join(move.withColumnRenamed("to", "x"), "a")
                .join(move.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
                .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct().checkpoint())
    if not moves:
        return left.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    ends = moves.pop()
    while moves:
        later = ends.select(F.col("a").alias("to"), F.col("to").alias("end"))
        ends = (moves.pop().join(later, "to", "left")
                .select("a", F.coalesce("end", "to").alias("to")).checkpoint())
    least = ends.groupBy("to").agg(F.min("a").alias("component"))
    return ends.join(least, "to").select(F.col("a").alias("vertex"), "component")
