"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import written


def _closer(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """One star step: each node's chosen neighbours are linked to the least of them all."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    side = edges.filter("b > a") if keep_larger else edges.union(edges.select("a", F.col("a")).distinct())
    return side.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the least node it reaches.

    Returns node and component. Each round relinks neighbours to a smaller node in two
    steps, large star and small star, until nothing changes; the number of rounds
    grows with the logarithm of the longest chain. A node with many links costs partial
    minima and a join that adaptive execution splits, never one task. Links of a node to
    itself say nothing and are ignored.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = written(edges.distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _closer(both, keep_larger=True).filter("a <> b").distinct()
        edges = written(_closer(large, keep_larger=False).filter("a <> b").distinct(), "links")
