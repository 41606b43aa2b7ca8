"""Quality checks over the raw exports: missing and rejected values, billed
totals that do not add up, and how long orders take to ship."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import parsing as P
from tessera.operators import cleaning as C
from tessera.operators.relational import union_all
from tessera.plans.field_rules import require_ranges
from tessera.plans.retail import (raw_customers, raw_orders, raw_products, typed_customers,
                                  typed_orders, typed_products)


def column_quality(raw: DataFrame, typed: Callable[[DataFrame], DataFrame],
                   name: str) -> DataFrame:
    """Per column of ``raw``: its rows, its missing values, and the values that
    are present but become null under the rules of ``typed``.  All columns are
    counted in one pass."""
    columns = raw.columns
    both = typed(C.normalize_nulls(raw).withColumn("before", F.struct(*columns)))
    before = {c: F.col("before")[c] for c in columns}
    counts = both.agg(F.count(F.lit(1)).alias("row_count"), *[count for c in columns for count in (
        F.count_if(before[c].isNull()).alias(f"missing {c}"),
        F.count_if(before[c].isNotNull() & F.col(c).isNull()).alias(f"rejected {c}"))])
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "row_count",
        F.col(f"missing {c}").alias("missing_count"),
        F.col(f"rejected {c}").alias("rejected_count")) for c in columns])))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and rejected values of every column of the three raw exports."""
    return union_all(column_quality(raw_customers(spark, folder), typed_customers, "customers"),
                     column_quality(raw_products(spark, folder), typed_products, "products"),
                     column_quality(raw_orders(spark, folder), typed_orders, "orders"))


def amount_mismatches(orders: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Order rows whose total differs from quantity x price less the discount."""
    price = F.col("quantity") * F.col("unit_price")
    expected = price * (100 - F.col("discount_pct").cast("double")) / 100
    return orders.withColumn("expected_amount", expected).where(
        F.abs(F.col("total_amount") - F.col("expected_amount")) > tolerance)


def order_amount_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows whose billed total does not match their own figures."""
    return amount_mismatches(require_ranges(spark, folder))


def days_to_ship(orders: DataFrame) -> DataFrame:
    """Per month of the order date: orders, shipped orders, and the days within
    which half and nine tenths of the shipped ones left.

    Orders are first counted per month and number of days, so the running
    count behind the two figures sees one row per distinct number of days.
    """
    shipped = orders.groupBy("order_id", "order_date").agg(F.min("ship_date").alias("ship_date"))
    days = shipped.groupBy(F.trunc("order_date", "month").cast("date").alias("order_month"),
                           F.date_diff("ship_date", "order_date").alias("days")).agg(
        F.count(F.lit(1)).alias("orders"))
    month = Window.partitionBy("order_month")
    sent = F.when(F.col("days").isNotNull(), F.col("orders"))
    counted = days.withColumns({"sent": F.sum(sent).over(month),
                                "so_far": F.sum(sent).over(month.orderBy("days"))})

    def within(tenths: int) -> F.Column:
        reached = F.col("so_far") * 10 >= F.col("sent") * tenths
        return F.min(F.when(reached, F.col("days")))

    return counted.groupBy("order_month").agg(
        F.sum("orders").alias("order_count"), F.coalesce(F.sum(sent), F.lit(0)).alias("shipped_count"),
        within(5).alias("median_days"), within(9).alias("p90_days"))


def shipping_times(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment per month of the order."""
    orders = C.normalize_nulls(raw_orders(spark, folder).select("order_id", "order_date", "ship_date"))
    dated = orders.withColumns({c: P.parse_date(c) for c in ("order_date", "ship_date")})
    return days_to_ship(dated.withColumn("ship_date", P.later_or_null("order_date", "ship_date"))
                        .dropna(subset=["order_id", "order_date"]))
