"""Connected components of a distributed edge table.

Alternates two local rewrites until nothing changes: every node first hands its
smallest neighbour to its larger neighbours, then to its smaller ones.  Each
rewrite is a minimum per node (combined before the shuffle) joined back to the
edges, so long chains shrink exponentially.  The minima are joined from files,
which lets Spark split the edges of a node with very many neighbours over
several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(stored(least, "components"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v")
    least = stored(down.groupBy("u").agg(F.min("v").alias("m")), "components")
    moved = down.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node reachable, the node itself included.
    Null ends, loops and repeated edges are ignored; an edge may be given in
    either direction.  An empty edge table gives an empty result.
    """
    state = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).filter("u <> v").distinct()
    state = stored(state, "components")
    while not state.isEmpty():
        state = stored(_small_star(_large_star(state)).distinct(), "components")
        # Every edge now points to a smaller node.  Once no node has two of them or is pointed to itself, all are done.
        ends = state.select("u", F.lit(1).alias("n"), F.lit(0).alias("target")).unionAll(state.select("v", F.lit(0), F.lit(1)))
        if ends.groupBy("u").agg(F.sum("n").alias("n"), F.max("target").alias("target")).filter("n + target > 1 and n > 0").isEmpty():
            break
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
