"""Named tables: publish, register without copying, and preview."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def write_version(df: DataFrame, location: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new folder under ``location`` and return its path.
    Earlier versions stay in place for a retention job to remove."""
    path = f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.format(fmt).save(path)
    return path


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Expose existing files under a table name without copying them.

    An existing table is pointed at the new files and is readable throughout;
    its old files stay.  Its columns must be those of the new files.
    """
    if not spark.catalog.tableExists(name):
        return spark.catalog.createTable(name, path=path, source=fmt)
    old, new = spark.table(name).schema, spark.read.format(fmt).load(path).schema
    if old.simpleString() != new.simpleString():
        raise ValueError(f"table {name} has other columns than {path}")
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish_table(df: DataFrame, name: str, location: str, fmt: str = "parquet") -> str:
    """Create table ``name`` with the rows of ``df``, or switch it to them once
    they are all written.  Returns the folder of the new version."""
    path = write_version(df, location, fmt)
    register_table(df.sparkSession, name, path, fmt)
    return path


def preview_table(spark: SparkSession, name: str, n: int = 10,
                  order_by: list[str] | None = None) -> DataFrame:
    """The first n rows of a table, optionally by an ordering."""
    df = spark.table(name)
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)


def row_count(spark: SparkSession, name: str) -> DataFrame:
    """A one-row (table_name, record_count) count of a table."""
    short = name.split(".")[-1]
    return spark.table(name).agg(F.count(F.lit(1)).alias("record_count")) \
        .select(F.lit(short).alias("table_name"), "record_count")
