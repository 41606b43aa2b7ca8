"""Degrees of an adjacency-list graph given as text lines.

Each line is a node followed by its neighbours, separated by single blanks.
A node's degree is the number of tokens after it, summed over its lines:
tokens are counted, not distinct neighbours, and repeated lines count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import rows_at_minimum
from tessera.operators.text import blank_split
from tessera.session import run_folder, write_and_reread


def node_degrees(lines: DataFrame, col: str = "line") -> DataFrame:
    """(node, degree) per distinct first token, summed over its lines."""
    tokens = blank_split(col)
    per_line = lines.select(tokens[0].alias("node"), (F.size(tokens) - 1).cast("long")
                            .alias("degree"))
    return per_line.groupBy("node").agg(F.sum("degree").alias("degree"))


def least_connected(lines: DataFrame, names: DataFrame, col: str = "line",
                    node_id: str = "node_id", name: str = "name") -> DataFrame:
    """Named nodes with the minimum degree over all nodes, ties included.

    The minimum is taken before names are looked up, so minimum-degree
    nodes without a name row drop out and the result may be empty.
    """
    lowest = rows_at_minimum(node_degrees(lines, col), "degree")
    keyed = lowest.select(F.col("node").try_cast("long").alias(node_id), "degree")
    return keyed.join(names.select(node_id, name), node_id, "inner") \
        .select(node_id, name, "degree")


def degrees_of_separation(lines: DataFrame, start: str, col: str = "line") -> DataFrame:
    """(node, degrees) for every node that connections, taken both ways, link
    to ``start``.

    The search moves out one connection at a time and writes each ring of
    nodes.  Neighbours of a ring lie in it or in the ring before or after it,
    so a step compares new nodes with two rings and not with all found ones.
    """
    spark = lines.sparkSession
    tokens = F.array_remove(blank_split(col), "")
    pairs = lines.select(tokens.alias("tokens")).where(F.size("tokens") > 1).select(
        F.col("tokens")[0].alias("a"), F.explode(F.slice("tokens", 2, F.size("tokens"))).alias("b"))
    links = write_and_reread(pairs.union(pairs.select("b", "a")).distinct(), "graph-links")
    out = run_folder(spark, "graph-rings")
    known = lines.where(F.array_contains(blank_split(col), start)).limit(1)
    ring = known.select(F.lit(start).alias("node"), F.lit(0).alias("degrees"))
    before, degrees = ring.limit(0), 0
    while True:
        ring.write.parquet(f"{out}/ring-{degrees}")
        ring = spark.read.schema("node string, degrees int").parquet(f"{out}/ring-{degrees}")
        if ring.isEmpty():
            return spark.read.schema(ring.schema).parquet(f"{out}/ring-*")
        degrees += 1
        found = links.join(ring, links["a"] == ring["node"], "left_semi").select(
            F.col("b").alias("node")).distinct()
        near = ring.union(before).select("node")
        before, ring = ring, found.join(near, "node", "left_anti").withColumn("degrees", F.lit(degrees))
