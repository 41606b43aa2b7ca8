"""Readers and writers for delimited text, text lines and Parquet.

All readers are lazy and PERMISSIVE: a field that does not fit its declared
type becomes null instead of failing the job, extra fields are ignored and
missing ones are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.csv_records import csv_records


def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   header: bool = True) -> DataFrame:
    """CSV with a declared schema; columns bind by position, not by header."""
    return (spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE")
            .option("enforceSchema", True).csv(path))


def read_csv_exact(spark: SparkSession, path: str, schema: StructType,
                   line_end: str = "\n", line_breaks: bool = True) -> DataFrame:
    """CSV with a header line whose fields are kept character for character.
    Quoted fields may hold separators, line breaks and doubled quotes; fields
    with a quote in them must be quoted.  Large files are read by many tasks.
    Without ``line_breaks`` in fields, lines need not be put together first.
    Columns bind by position; empty text is null."""
    if line_breaks:
        records = csv_records(spark, path, line_end)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        rows = records.select(F.from_csv("record", columns, {"escape": '"'}).alias("row")).select("row.*")
    else:
        rows = (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
                .option("lineSep", line_end).option("escape", '"').csv(path))
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in rows.columns])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred column types (one extra pass over the
    data; prefer a declared schema for large inputs)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str,
                   encoding: str = "UTF-8", quote: str = '"', header: bool = False) -> DataFrame:
    """Pipe-, tab- or space-separated text in a given character encoding
    (for example ISO-8859-1); quoted fields may hold the separator."""
    return (spark.read.schema(schema).option("sep", sep).option("encoding", encoding)
            .option("quote", quote).option("header", header).option("mode", "PERMISSIVE")
            .csv(path))


def read_lines(spark: SparkSession, path: str, col: str = "line") -> DataFrame:
    """One row per text line."""
    return spark.read.text(path).withColumnRenamed("value", col)


def make_table(spark: SparkSession, rows_or_range, schema=None,
               partitions: int | None = None) -> DataFrame:
    """A table from an integer range ``(start, end)`` (generated on the
    executors) or from a small list of literal rows."""
    if isinstance(rows_or_range, tuple) and len(rows_or_range) == 2:
        start, end = rows_or_range
        return spark.range(start, end, 1, partitions).withColumnRenamed("id", "value")
    df = spark.createDataFrame(rows_or_range, schema)
    return df.repartition(partitions) if partitions else df


def write_parquet(df: DataFrame, path: str) -> str:
    """Write a new Parquet folder and return its path.  The folder must not
    exist yet: existing data is never deleted.  To replace a table, write a
    new folder and point the table at it (see ``publish_table``)."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_text_lines(df: DataFrame, col: str, path: str) -> str:
    """Write one text line per row into a new folder; returns the path."""
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)
    return path
