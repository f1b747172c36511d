"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (columns ``a``, ``b``) to one ``root`` of its component.

    In each round every node moves to the first of its neighbours and itself,
    in an order that a hash draws anew for the round, and the edges are rewritten
    and made distinct.  As the order has nothing to do with that of the nodes, a
    long chain shrinks by a constant share a round however it is numbered.  Nodes
    with many edges are reduced by partial aggregation; no node's neighbours
    are ever gathered.  Nodes without an edge to another node are not returned.
    """
    left = staged(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "component-edges")
    moves: list[DataFrame] = []
    while not left.isEmpty():
        both = left.unionAll(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = lambda node: F.struct(F.xxhash64(node, F.lit(len(moves))).alias("rank"), F.col(node).alias("node"))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min(ranked("b")).alias("first"))
        near = staged(near.select("node", F.least(ranked("node"), "first").getField("node").alias("root")), "component-moves")
        # One jump further along the way down, which shortens long chains.
        further = near.select(F.col("node").alias("root"), F.col("root").alias("next"))
        move = staged(near.join(further, "root").select("node", F.col("next").alias("root")), "component-moves")
        moves.append(move)
        to_a, to_b = move.toDF("a", "new_a"), move.toDF("b", "new_b")
        left = staged(left.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
                      .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                      .distinct(), "component-edges")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves.pop()
    while moves:
        last = roots.toDF("root", "last")
        roots = moves.pop().join(last, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
