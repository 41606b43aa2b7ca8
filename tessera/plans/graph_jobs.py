"""Graph degree jobs over adjacency-list lines and node names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import graph as G
from tessera.sources.files import read_delimited, read_lines
from tessera.sources.tables import NODE_NAMES_SCHEMA, load


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Connection count per node of the adjacency-list graph."""
    return G.node_degrees(load(spark, folder, "graph_lines"), "line")


def degrees_of_separation(spark: SparkSession, folder: str, start: str = "1") -> DataFrame:
    """Connections between a chosen node and every node within its reach."""
    return G.degrees_of_separation(load(spark, folder, "graph_lines"), start)


def least_connected(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the nodes with the fewest connections, ties included."""
    return G.least_connected(load(spark, folder, "graph_lines"), load(spark, folder, "node_names"))


def least_connected_from_text(spark: SparkSession, lines_path: str, names_path: str,
                              encoding: str = "UTF-8") -> DataFrame:
    """The same job over text files: adjacency lines, and node names as
    space-separated ``id "name with spaces"`` lines."""
    names = read_delimited(spark, names_path, NODE_NAMES_SCHEMA, sep=" ", encoding=encoding)
    return G.least_connected(read_lines(spark, lines_path, "line"), names)


NODE_DEGREES_SQL = """
SELECT parts[1] AS node, CAST(sum(len(parts) - 1) AS BIGINT) AS degree
FROM (SELECT string_split(line, ' ') AS parts FROM graph_lines)
GROUP BY 1
"""

LEAST_CONNECTED_SQL = f"""
WITH d AS ({NODE_DEGREES_SQL}),
low AS (SELECT * FROM d WHERE degree = (SELECT min(degree) FROM d))
SELECT n.node_id, n.name, low.degree
FROM low JOIN node_names n ON TRY_CAST(low.node AS BIGINT) = n.node_id
"""
