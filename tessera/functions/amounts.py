"""Exact money arithmetic for reports.

Amounts are summed as decimals so that a total does not depend on the order
in which partitions are combined, and are rounded half away from zero only
once, at the end.  A sum also carries a floating-point total, which takes over
in groups with an amount or a total that no decimal can hold (1e28 and more).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(38,10)"


def _sums(exact: Column, near: Column) -> Column:
    """Both totals of a group; no exact one if any amount lacks its decimal."""
    return F.struct(F.when(F.count(exact) == F.count(near), F.try_sum(exact)).alias("exact"),
                    F.sum(near).alias("near"))


def money_sum(name: str) -> Column:
    """Sum of a money column; its totals are null when all amounts are."""
    return _sums(F.col(name).try_cast(MONEY_DECIMAL), F.col(name).cast("double"))


def add_sums(name: str) -> Column:
    """Sum of a column of money sums."""
    return _sums(F.col(f"{name}.exact"), F.col(f"{name}.near"))


def rounded(c: Column, places: int = 2) -> Column:
    """Round half away from zero and return a DOUBLE."""
    return F.round(c, places).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a decimal, null when the denominator is 0
    or null."""
    return F.when(denominator != 0, numerator.cast(MONEY_DECIMAL) / denominator)


def money_total(name: str) -> Column:
    """A money sum as a rounded DOUBLE."""
    return F.coalesce(rounded(F.col(f"{name}.exact")), rounded(F.col(f"{name}.near")))


def money_mean(name: str, count: str) -> Column:
    """A money sum over the number of its amounts, as a rounded DOUBLE."""
    n = F.col(count)
    return F.coalesce(rounded(ratio(F.col(f"{name}.exact"), n)),
                      rounded(F.when(n != 0, F.col(f"{name}.near") / n)))
