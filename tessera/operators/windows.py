"""Window analytics that stay parallel when one key holds many rows.

A window partitioned by a key alone sends all of that key's rows to one
task: a customer or client that holds a third of the data would make one
task do a third of the work.  The operators here split each key's ordered
series into blocks by the leading order column (a date or an hour), do the
row-level work inside ``(key, block)`` partitions, and carry what crosses a
block boundary (the last value, a running sum, the last few rows) through a
small per-block table whose size is bounded by the number of blocks, not
rows.  The results equal those of the plain ``Window.partitionBy(key)``
formulation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import hour_start


def _cols(cols: str | Iterable[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _join_blocks(rows: DataFrame, blocks: DataFrame, on: list[str]) -> DataFrame:
    """Join per-block values back to rows; null keys match null keys."""
    renamed = blocks.select(*[F.col(c).alias(f"_b_{c}") for c in on],
                            *[c for c in blocks.columns if c not in on])
    cond = [rows[c].eqNullSafe(renamed[f"_b_{c}"]) for c in on]
    return rows.join(renamed, cond, "left").drop(*[f"_b_{c}" for c in on])


def top_per_group(df: DataFrame, key: str | list[str], order: list[Column],
                  n: int = 1) -> DataFrame:
    """The first n rows of each group by ``order`` (exactly n on ties; pass a
    tiebreak in ``order`` for a fixed choice).  Spark plans this as a
    partial top-n per input partition before the shuffle."""
    w = Window.partitionBy(*_cols(key)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def running_total(df: DataFrame, key: str | list[str], order: str, value: str,
                  name: str = "running_total") -> DataFrame:
    """Cumulative sum of ``value`` per key up to and including each row's
    ``order`` value; rows that tie on ``order`` share one total (RANGE frame).
    Null when every value so far is null."""
    keys = _cols(key)
    per_block = df.groupBy(*keys, order).agg(F.sum(value).alias("_block_sum"))
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    per_block = per_block.withColumn(name, F.sum("_block_sum").over(w)).drop("_block_sum")
    return _join_blocks(df, per_block, keys + [order])


def previous_value(df: DataFrame, key: str | list[str], block: Column | str,
                   order: list[str], value: str, name: str = "previous") -> DataFrame:
    """The ``value`` of the row just before each row, per key, in the order
    of ``order`` (null on a key's first row).

    ``block`` must be non-decreasing along ``order`` (for example the date
    of an ``order`` that starts with that date); rows are lagged inside
    ``(key, block)`` and a block's first row takes the last value of the
    key's previous block.  The order must be total for a unique answer.
    """
    keys = _cols(key)
    base = df.withColumn("_block", block if isinstance(block, Column) else F.col(block))
    w_in = Window.partitionBy(*keys, "_block").orderBy(*order)
    rows = base.withColumns({name: F.lag(value).over(w_in), "_rn": F.row_number().over(w_in)})
    # The per-block last value is an aggregate of the input, not of the
    # windowed rows, so the window runs once.
    last = base.groupBy(*keys, "_block").agg(
        F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    last = last.withColumn(
        "_prev_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_block")))
    out = _join_blocks(rows, last.drop("_last"), keys + ["_block"])
    out = out.withColumn(name, F.when(F.col("_rn") == 1, F.col("_prev_last"))
                         .otherwise(F.col(name)))
    return out.drop("_block", "_rn", "_prev_last")


def change_from_previous(df: DataFrame, key: str | list[str], block: Column | str,
                         order: list[str], value: str, name: str = "change") -> DataFrame:
    """``value`` minus the previous row's value; null on a key's first row
    and when either is null."""
    out = previous_value(df, key, block, order, value, "_prev")
    return out.withColumn(name, F.col(value) - F.col("_prev")).drop("_prev")


def rolling_average(df: DataFrame, key: str | list[str], block: Column | str,
                    order: list[str], value: str, rows: int = 7,
                    name: str = "rolling_avg") -> DataFrame:
    """Mean of the non-null ``value`` over each row and the ``rows - 1`` rows
    before it, per key in the order of ``order`` (fewer at the start).

    Inside ``(key, block)`` a row frame covers what it can; the rest comes
    from the tails (last ``rows - 1`` values) of the key's previous blocks,
    gathered over at most ``rows - 1`` earlier blocks.
    """
    keys = _cols(key)
    back = rows - 1
    data = df.withColumn("_block", block if isinstance(block, Column) else F.col(block))
    w_in = Window.partitionBy(*keys, "_block").orderBy(*order)
    frame = w_in.rowsBetween(-back, 0)
    whole = Window.partitionBy(*keys, "_block")
    data = data.withColumns({
        "_rn": F.row_number().over(w_in),
        "_in_sum": F.sum(value).over(frame),
        "_in_n": F.count(value).over(frame),
        "_block_rows": F.count(F.lit(1)).over(whole)})
    # Tail of each block: its last `back` rows, oldest first, at most `back`
    # values per block.
    tails = (data.where(F.col("_rn") > F.col("_block_rows") - back)
             .groupBy(*keys, "_block")
             .agg(F.sort_array(F.collect_list(F.struct(F.col("_rn"),
                                                       F.col(value).cast("double").alias("v"))))
                  .alias("_tail")))
    tails = tails.withColumn("_tail", F.transform("_tail", lambda s: s["v"]))
    w_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(-back, -1)
    tails = tails.withColumn("_prev", F.flatten(F.collect_list("_tail").over(w_blocks)))
    out = _join_blocks(data, tails.select(*keys, "_block", "_prev"), keys + ["_block"])
    need = F.greatest(F.lit(0), F.lit(rows) - F.col("_rn"))
    size = F.coalesce(F.size("_prev"), F.lit(0))
    take = F.least(need, size)
    carried = F.when(take > 0, F.slice("_prev", size - take + 1, take)).otherwise(
        F.array().cast("array<double>"))
    carried = F.filter(carried, lambda x: x.isNotNull())
    ext_sum = F.aggregate(carried, F.lit(0.0), lambda acc, x: acc + x)
    total_n = F.col("_in_n") + F.size(carried)
    total = F.coalesce(F.col("_in_sum"), F.lit(0.0)) + ext_sum
    out = out.withColumn(name, F.when(total_n > 0, total / total_n))
    return out.drop("_block", "_rn", "_in_sum", "_in_n", "_block_rows", "_prev")


def cumulative_sum(df: DataFrame, key: str | list[str], block: Column | str,
                   order: list[str], value: str, name: str = "cumulative") -> DataFrame:
    """Sum of ``value`` over each row and all rows before it, per key, in the
    order of ``order`` (a ROWS frame, so ties do not share a total).

    Sums run inside ``(key, block)``; each block adds the total of the key's
    earlier blocks, taken from a per-block table.
    """
    keys = _cols(key)
    base = df.withColumn("_block", block if isinstance(block, Column) else F.col(block))
    w_in = Window.partitionBy(*keys, "_block").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, 0)
    rows = base.withColumn(name, F.sum(value).over(w_in))
    totals = base.groupBy(*keys, "_block").agg(F.sum(value).alias("_block_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.sum("_block_sum").over(earlier))
    out = _join_blocks(rows, totals.drop("_block_sum"), keys + ["_block"])
    # Null only while every value so far is null, as with a plain frame.
    total = F.when(F.col(name).isNull() & F.col("_before").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0)))
    return out.withColumn(name, total).drop("_block", "_before")


def max_before(df: DataFrame, block: Column | str, order: list[str], value: str,
               name: str = "max_before") -> DataFrame:
    """Largest ``value`` over all rows that come earlier in the global order
    of ``order`` (null for the first row), without a single-partition window
    over all rows.

    Rows are grouped into blocks by ``block`` (non-decreasing along the
    order, for example an id range); each block takes a running maximum of
    its own rows, and the maximum of all earlier blocks comes from a table
    with one row per block.
    """
    base = df.withColumn("_block", block if isinstance(block, Column) else F.col(block))
    w_in = Window.partitionBy("_block").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = base.withColumn("_in_max", F.max(value).over(w_in))
    per_block = base.groupBy("_block").agg(F.max(value).alias("_block_max"))
    # One row per block, so this unpartitioned window sees only the blocks.
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("_earlier_max", F.max("_block_max").over(earlier))
    out = _join_blocks(rows, per_block.drop("_block_max"), ["_block"])
    return out.withColumn(name, F.greatest("_in_max", "_earlier_max")) \
        .drop("_block", "_in_max", "_earlier_max")


def session_breaks(df: DataFrame, key: str | list[str], ts: str, tiebreak: list[str],
                   gap_minutes: int = 30, block: Column | None = None,
                   prev_name: str = "prev_ts", flag_name: str = "is_break") -> DataFrame:
    """Previous timestamp per key and a 0/1 flag for a gap of more than
    ``gap_minutes``; a key's first row is flagged 0.  Rows are blocked by
    the hour of ``ts`` unless another block is given."""
    block = block if block is not None else hour_start(ts)
    out = previous_value(df, key, block, [ts, *tiebreak], ts, prev_name)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    return out.withColumn(flag_name, F.when(F.col(ts) - F.col(prev_name) > gap, 1)
                          .otherwise(0).cast("int"))


def sessions(df: DataFrame, key: str | list[str], ts: str, tiebreak: list[str],
             gap_minutes: int = 30) -> DataFrame:
    """One row per session of each key: a new session starts at a gap of more
    than ``gap_minutes``.  Returns the key, session_no (1 for the first),
    started_at, ended_at and rows."""
    keys = _cols(key)
    hour = hour_start(ts)
    marked = session_breaks(df, keys, ts, tiebreak, gap_minutes, prev_name="_prev",
                            flag_name="_break")
    numbered = cumulative_sum(marked, keys, hour, [ts, *tiebreak], "_break", "session_no")
    return numbered.groupBy(*keys, (F.col("session_no") + 1).alias("session_no")).agg(
        F.min(ts).alias("started_at"), F.max(ts).alias("ended_at"),
        F.count(F.lit(1)).alias("rows"))


def share_of_total(df: DataFrame, count_col: str, name: str = "pct") -> DataFrame:
    """Each row's share of the column total in percent, for already
    aggregated rows (the unpartitioned window sees one row per group)."""
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(name, F.col(count_col) * 100.0 / total)
