"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import write_and_reread


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (a, b) with the smallest node it is linked to.

    Returns node and component.  Each round hangs all neighbours of a node
    below the smallest of them, first the larger neighbours and then the
    smaller ones, until every component is a star around its smallest node.
    The number of rounds grows with the logarithm of the longest chain.  Each
    round ends in a written table, so a lost executor costs one round at most.
    """
    parents = _written(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")))
    state = None
    while state != (state := _summary(parents)):
        both = parents.unionByName(parents.select(
            F.col("parent").alias("node"), F.col("node").alias("parent")))
        lowest = both.groupBy("node").agg(F.min("parent").alias("low")).select(
            "node", F.least("node", "low").alias("low"))
        raised = both.where("parent > node").join(lowest, "node").select(
            F.col("parent").alias("node"), F.col("low").alias("parent"))
        lowest = raised.groupBy("node").agg(F.min("parent").alias("low"))
        parents = _written(
            raised.join(lowest, "node").where("parent != low")
            .select(F.col("parent").alias("node"), F.col("low").alias("parent"))
            .union(lowest))
    roots = parents.select(F.col("parent").alias("node"), "parent").distinct()
    return parents.union(roots).select("node", F.col("parent").alias("component"))


def _written(parents: DataFrame) -> DataFrame:
    return write_and_reread(parents.distinct(), "components")


def _summary(parents: DataFrame) -> tuple:
    """The number of rows and the sum of their hashes: equal for equal tables."""
    hashed = F.sum(F.xxhash64("node", "parent").cast("decimal(20,0)"))
    return tuple(parents.agg(F.count("*"), hashed).first())
