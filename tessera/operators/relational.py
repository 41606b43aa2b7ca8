"""Projections, joins, aggregates, sorts and set operations.

Every operator is a thin, lazy composition of DataFrame calls.  Where a
plain formulation would pile one hot key's rows into a single task, the
operator is phrased so that Spark can split or pre-aggregate the work:
aggregates always run partial-then-final, joins against dimensions are left
to adaptive execution (broadcast only below the measured-size threshold,
skewed partitions split otherwise), and a left join of a dimension to a
large fact table is written as an inner join plus an anti join so that the
fact side, not the dimension, is the side that gets split.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols: str | Iterable[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


# --- projections and filters ------------------------------------------------

def project(df: DataFrame, keep: Iterable[str] | None = None,
            rename: dict[str, str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Select, rename and drop columns."""
    if keep is not None:
        df = df.select(*keep)
    if rename:
        df = df.withColumnsRenamed(rename)
    drop = list(drop)
    return df.drop(*drop) if drop else df


def derive_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add or replace columns computed element-wise."""
    return df.withColumns(exprs)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows matching a predicate."""
    return df.where(predicate)


# --- joins -------------------------------------------------------------------

def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Inner equi-join."""
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left outer equi-join."""
    return left.join(right, on, "left")


def without_match(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left rows with no match on the right; left columns only."""
    return left.join(right, on, "left_anti")


def missing_measure(left: DataFrame, right: DataFrame, on, measure: str) -> DataFrame:
    """Left join, keeping rows whose right-side measure is null (unmatched
    left rows, and matched rows that lack the measure)."""
    return left.join(right, on, "left").where(F.col(measure).isNull())


def enforce_foreign_key(fact: DataFrame, dim: DataFrame, key: str,
                        dim_key: Column | None = None) -> DataFrame:
    """Fact rows whose key exists in the dimension; never multiplies rows."""
    keys = dim.select((dim_key if dim_key is not None else F.col(key)).alias(key)).distinct()
    return fact.join(keys, key, "left_semi")


def join_cast_key(left: DataFrame, right: DataFrame, int_key: str, text_key: str,
                  how: str = "inner") -> DataFrame:
    """Join an integer key on the left to a text key on the right by the
    integer's decimal text."""
    return left.join(right, left[int_key].cast("string") == right[text_key], how)


def dimension_left_join(dim: DataFrame, fact: DataFrame, dim_key: Column, fact_key: str,
                        fact_cols: Iterable[str]) -> DataFrame:
    """Every dimension row with each matching fact row, or once with nulls.

    Equal to ``dim LEFT JOIN fact`` but written as an inner join plus the
    unmatched dimension rows, so that a hot fact key can be split by
    adaptive execution instead of landing in one task.
    """
    fact_cols = list(fact_cols)
    keyed = dim.withColumn("_key", dim_key)
    matched = keyed.join(fact.select(F.col(fact_key).alias("_key"), *fact_cols), "_key", "inner")
    fact_keys = fact.select(F.col(fact_key).alias("_key")).distinct()
    unmatched = keyed.join(fact_keys, "_key", "left_anti")
    for c in fact_cols:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(fact.schema[c].dataType))
    return matched.unionByName(unmatched).drop("_key")


def named_totals(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: Column,
                 value: str, total: str, label_cols: Iterable[str]) -> DataFrame:
    """Sum a value per key, then attach labels by an inner join; keys with no
    label and labels with no rows drop out.  Aggregating first shrinks the
    fact side to one row per key before the join."""
    totals = fact.groupBy(fact_key).agg(F.sum(value).alias(total))
    labels = dim.select(dim_key.alias("_key"), *label_cols)
    return labels.join(totals.withColumnRenamed(fact_key, "_key"), "_key", "inner")


def attach_labels(df: DataFrame, names: DataFrame, key: str, label: str,
                  fallback_prefix: str) -> DataFrame:
    """Look up a label per key; keys absent from ``names`` get
    ``fallback_prefix`` followed by the key.  A present-but-null label stays
    null.  ``names`` must have one row per key."""
    lookup = names.select(F.col(key), F.col(label), F.lit(True).alias("_found"))
    out = df.join(lookup, key, "left")
    fallback = F.concat(F.lit(fallback_prefix), F.col(key).cast("string"))
    return out.withColumn(label, F.when(F.col("_found").isNull(), fallback)
                          .otherwise(F.col(label))).drop("_found")


# --- aggregates --------------------------------------------------------------

def total_by_key(df: DataFrame, key: str | list[str], value: str, name: str = "total",
                 sort: bool = True) -> DataFrame:
    """Sum per key, optionally largest first (nulls last)."""
    out = df.groupBy(*_cols(key)).agg(F.sum(value).alias(name))
    return out.orderBy(F.col(name).desc_nulls_last()) if sort else out


def average_by_key(df: DataFrame, key: str | list[str], value: str,
                   name: str = "average") -> DataFrame:
    """Mean per key."""
    return df.groupBy(*_cols(key)).agg(F.avg(value).alias(name))


def count_by_key(df: DataFrame, keys: str | list[str], name: str = "n") -> DataFrame:
    """Occurrences per key."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, keys: str | list[str], name: str = "n") -> DataFrame:
    """Keys seen more than once, with their counts."""
    return count_by_key(df, keys, name).where(F.col(name) > 1)


def singleton_keys(df: DataFrame, keys: str | list[str]) -> DataFrame:
    """Keys seen exactly once."""
    return count_by_key(df, keys, "_n").where(F.col("_n") == 1).drop("_n")


def global_stats(df: DataFrame, col: str) -> DataFrame:
    """Row count, non-null count, mean and minimum of a column in one row."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count(col).alias("n_values"),
                  F.avg(col).alias("mean"), F.min(col).alias("min"))


def pivot_wide(df: DataFrame, index: str, column: str, value: str, values: list,
               anchor=None) -> DataFrame:
    """One column per listed value; repeated cells are summed.  With an
    anchor, only index values that have a row for the anchor value stay."""
    wide = df.groupBy(index).pivot(column, values).agg(F.sum(value))
    if anchor is not None:
        anchored = df.where(F.col(column) == anchor).select(index).distinct()
        wide = wide.join(anchored, index, "left_semi")
    return wide


# --- sorts and top-k -------------------------------------------------------

def sort_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """Global sort; pass columns with explicit null placement."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First k rows of an ordering (a per-partition top-k, then a merge)."""
    return df.orderBy(*order).limit(k)


def last_k(df: DataFrame, order: list[Column], reverse: list[Column], k: int) -> DataFrame:
    """Last k rows of an ordering, in that ordering; ``reverse`` is the same
    ordering reversed."""
    return df.orderBy(*reverse).limit(k).orderBy(*order)


def top_by_total(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """The one key with the largest non-null total (ties broken by key)."""
    totals = df.groupBy(key).agg(F.sum(value).alias(name)).where(F.col(name).isNotNull())
    return totals.orderBy(F.col(name).desc(), F.col(key).asc_nulls_last()).limit(1)


def rows_at_minimum(df: DataFrame, col: str) -> DataFrame:
    """Every row equal to the column's minimum, ties included.  The minimum
    is a scalar subquery, computed once and handed to every task."""
    return df.where(F.col(col) == df.agg(F.min(col)).scalar())


# --- set operations --------------------------------------------------------

def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack same-shaped results, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
