"""Partition-level dataflow: per-partition functions, partition labels,
resizing and layout profiles.

Row placement is a physical detail; callers should rely only on partition
counts and on every row being kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: str) -> DataFrame:
    """Run ``fn`` once per partition, over an iterator of its rows in batches."""
    return df.mapInPandas(fn, schema)


def tag_partitions(df: DataFrame, col: str, name: str = "tagged") -> DataFrame:
    """Label each row ``Partition <index>: <value>``."""
    return df.withColumn(name, F.format_string("Partition %d: %s", F.spark_partition_id(),
                                               F.col(col).cast("string")))


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """Reduce the partition count without a shuffle (never increases it)."""
    return df.coalesce(n)


def repartition_rows(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Shuffle into n partitions, by hash of keys when given."""
    return df.repartition(n, *keys) if keys else df.repartition(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition as (partition, rows)."""
    return df.groupBy(F.spark_partition_id().alias("partition")) \
        .agg(F.count(F.lit(1)).alias("rows"))
