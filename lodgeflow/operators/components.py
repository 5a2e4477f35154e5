"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    `links` has the columns `a` and `b`; links with a null or to the node itself
    count for nothing. Returns (`node`, `component`) with one row per node,
    roots included. In each round every node first passes its smallest neighbour
    on to its larger neighbours, then to its smaller ones, until only stars are
    left. Rounds grow with the logarithm of the number of nodes; each is cut off
    from the one before by a checkpoint in the session's shared folder.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        edges = _to_smaller(_to_larger(edges)).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _to_larger(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(least, "a").select(
        F.col("larger").alias("a"), F.col("least").alias("b")
    ).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    passed = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return passed.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
