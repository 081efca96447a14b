"""Connected components of a large undirected graph by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.common import stored


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (longs ``a`` and ``b``).

    Two nodes have the same root exactly if a path joins them; which member is
    the root is open.  In each round every node merges into the neighbour with
    the least random rank, itself included, which removes a constant share of the
    nodes whatever the shape of the graph.  Long chains so take a few rounds,
    not one round a link.  Edges are written once a round.
    """
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    roots, turn = None, 0
    while not edges.isEmpty():
        turn += 1

        def ranked(node: str, turn: int = turn) -> F.Column:
            return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("node"))

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = stored(both.groupBy("a").agg(F.min(ranked("b")).alias("near"))
                        .select(F.col("a").alias("node"), F.least("near", ranked("a"))["node"].alias("into")), "merged")
        ends = merged.withColumnsRenamed({"node": "was", "into": "now"})
        if roots is None:
            roots = merged.withColumnRenamed("into", "root")
        else:
            roots = stored(roots.join(ends, F.col("root") == F.col("was"), "left")
                           .select("node", F.coalesce("now", "root").alias("root")), "roots")
        edges = (edges.join(ends, F.col("a") == F.col("was")).select(F.col("now").alias("a"), "b")
                 .join(ends, F.col("b") == F.col("was")).select("a", F.col("now").alias("b"))
                 .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        edges = stored(edges, "edges")
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
