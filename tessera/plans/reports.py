"""Retail reports over the cleaned tables.

Revenue is always ``total_amount``: rows where it is null count as orders
but not toward sums or means.  Money is summed exactly and rounded half
away from zero to two places at the end.

Each report first folds the order fact table to one row per join key with a
partial-then-final aggregation, and only then joins the (much smaller)
result to a dimension.  A customer or product that holds a large share of
all orders therefore costs one pre-aggregated row per input partition, not
a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import parsing as P
from tessera.functions.amounts import (add_sums, money_mean, money_sum, money_total, ratio,
                                       rounded)
from tessera.operators import relational as R
from tessera.plans.retail import cleaned_tables, clean_products, raw_products, with_clean_tables

# Stock labels, checked in this order (the critical label holds an em dash).
STOCK_LABELS = [(0, "Out of Stock"), (10, "Critical — Reorder Now"), (50, "Low Stock")]

# Buyer segments by number of orders.
SEGMENT_ONE_TIME = "One-Time Buyer"
SEGMENT_OCCASIONAL = "Occasional Buyer"
SEGMENT_LOYAL = "Loyal Buyer"


def order_totals(orders: DataFrame, key: str | list[str]) -> DataFrame:
    """Per key: order rows, units, exact revenue and the number of amounts."""
    return orders.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("quantity").alias("units"),
        money_sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("n_amounts"))


def _rollup(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Combine per-key order totals into coarser groups."""
    return df.groupBy(key).agg(
        F.sum("n_orders").alias("n_orders"), F.sum("units").alias("units"),
        add_sums("revenue").alias("revenue"), F.sum("n_amounts").alias("n_amounts"))


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per product category, highest revenue first."""
    per_product = order_totals(orders, "product_id")
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    g = _rollup(joined, "category")
    return g.select(
        "category", F.col("n_orders").alias("total_orders"),
        F.col("units").alias("units_sold"),
        money_total("revenue").alias("total_revenue"),
        money_mean("revenue", "n_amounts").alias("avg_order_value"),
    ).orderBy(F.col("total_revenue").desc_nulls_last())


def _customers_with_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer row joined to its orders' totals (customers without
    orders drop out; an id on two customer rows counts for each)."""
    per_customer = order_totals(orders, "customer_id").withColumnRenamed("customer_id", "_key")
    keyed = customers.withColumn("_key", P.key_text("customer_id"))
    return keyed.join(per_customer, "_key", "inner").drop("_key")


def top_customers(customers: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest lifetime spend, with contact details."""
    joined = _customers_with_totals(customers, orders)
    group = ["customer_id", "first_name", "last_name", "email", "country", "loyalty_points"]
    g = joined.groupBy(*group).agg(F.sum("n_orders").alias("order_count"),
                                   add_sums("revenue").alias("revenue"))
    out = g.select(
        "customer_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
        .alias("full_name"), "email", "country", "order_count",
        money_total("revenue").alias("lifetime_spend"), "loyalty_points")
    return R.top_k(out, [F.col("lifetime_spend").desc_nulls_last(), F.col("customer_id")], k)


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per calendar month of the order date."""
    g = order_totals(orders.withColumn("order_month", F.trunc("order_date", "month")),
                     "order_month")
    return g.select("order_month", F.col("n_orders").alias("order_count"),
                    F.col("units").alias("units_sold"),
                    money_total("revenue").alias("monthly_revenue")).orderBy("order_month")


def monthly_revenue_by_status(orders: DataFrame) -> DataFrame:
    """Revenue per month with one column per order status; orders without a
    status count as UNKNOWN.  A cell without amounts is null."""
    status = F.coalesce("order_status", F.lit("UNKNOWN"))
    cells = order_totals(orders.select(
        F.trunc("order_date", "month").alias("order_month"), status.alias("order_status"),
        "quantity", "total_amount"), ["order_month", "order_status"])
    return R.pivot_wide(cells.withColumn("total", money_total("revenue")), "order_month",
                        "order_status", "total", [*P.ORDER_STATUSES, "UNKNOWN"]).orderBy("order_month")


def product_profit(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost and profit per product over orders with an amount,
    losses first; a product without a cost has no profit."""
    sold = order_totals(orders.where(F.col("total_amount").isNotNull()), "product_id")
    joined = sold.join(products.select("product_id", "product_name", "category", "cost"), "product_id")
    revenue = F.coalesce(F.col("revenue.exact").cast("double"), F.col("revenue.near"))
    cost = F.col("cost") * F.col("units")
    return joined.select(
        "product_id", "product_name", "category", F.col("units").alias("units_sold"),
        money_total("revenue").alias("revenue"), rounded(cost).alias("total_cost"),
        rounded(revenue - cost).alias("profit")).orderBy(F.col("profit").asc_nulls_last())


def status_breakdown(orders: DataFrame) -> DataFrame:
    """Order count, share of all orders and value per order status."""
    g = order_totals(orders, "order_status")
    # Share of total over the aggregated rows: one row per status, so the
    # unpartitioned window sees only a handful of rows.
    all_rows = F.sum("n_orders").over(Window.partitionBy())
    return g.select(
        "order_status", F.col("n_orders").alias("order_count"),
        rounded(ratio(F.col("n_orders") * 100, all_rows)).alias("pct_of_total"),
        money_total("revenue").alias("total_value"),
    ).orderBy(F.col("order_count").desc())


def stock_status(stock: str = "stock_quantity") -> F.Column:
    """Reorder label for a stock level; null stock counts as OK."""
    c = F.col(stock)
    label = F.when(c == 0, F.lit(STOCK_LABELS[0][1]))
    for bound, name in STOCK_LABELS[1:]:
        label = label.when(c < bound, F.lit(name))
    return label.otherwise(F.lit("OK"))


def inventory_health(products: DataFrame) -> DataFrame:
    """Every product with its stock level labelled for reordering."""
    return products.select(
        "product_id", "product_name", "category", "brand",
        rounded(F.col("price")).alias("price"), "stock_quantity",
        stock_status().alias("stock_status"),
    ).orderBy(F.col("stock_quantity").asc_nulls_last())


def _by_country(customers: DataFrame, orders: DataFrame, distinct_customers) -> DataFrame:
    joined = _customers_with_totals(customers.select("customer_id", "country"), orders)
    g = joined.groupBy("country").agg(
        distinct_customers(F.col("customer_id")).alias("customer_count"),
        F.sum("n_orders").alias("total_orders"), add_sums("revenue").alias("revenue"),
        F.sum("n_amounts").alias("n_amounts"))
    return g.select(
        "country", "customer_count", "total_orders",
        money_total("revenue").alias("total_revenue"),
        money_mean("revenue", "n_amounts").alias("avg_order_value"),
    ).orderBy(F.col("total_revenue").desc_nulls_last())


def revenue_by_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Buying customers, orders and revenue per customer country."""
    return _by_country(customers, orders, F.count_distinct)


def approx_customers_by_country(customers: DataFrame, orders: DataFrame,
                                lg_config_k: int = 12) -> DataFrame:
    """As ``revenue_by_country``, with buying customers estimated by an HLL
    sketch: exact while a country's sketch is in its small (list) mode and
    within a few percent beyond it, with memory fixed by ``lg_config_k``."""
    def estimate(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))
    return _by_country(customers, orders, estimate)


def buyer_segments(orders: DataFrame) -> DataFrame:
    """Buying customers split into one-time, occasional and loyal buyers."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), money_sum("total_amount").alias("spend"))
    n = F.col("n")
    segment = (F.when(n == 1, F.lit(SEGMENT_ONE_TIME))
               .when(n <= 5, F.lit(SEGMENT_OCCASIONAL)).otherwise(F.lit(SEGMENT_LOYAL)))
    g = per_customer.groupBy(segment.alias("buyer_segment")).agg(
        F.count(F.lit(1)).alias("customer_count"), add_sums("spend").alias("spend"),
        F.count("spend.near").alias("n_spend"))
    return g.select("buyer_segment", "customer_count",
                    money_mean("spend", "n_spend").alias("avg_lifetime_spend")
                    ).orderBy(F.col("customer_count").desc())


def discount_impact(orders: DataFrame) -> DataFrame:
    """Orders, average discount, average order value and revenue per payment
    method; orders without a method are left out."""
    g = orders.where(F.col("payment_method").isNotNull()).groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.col("discount_pct").cast("decimal(20,10)")).alias("discount"),
        F.count("discount_pct").alias("n_discount"),
        money_sum("total_amount").alias("revenue"), F.count("total_amount").alias("n_amounts"))
    return g.select(
        "payment_method", "order_count",
        rounded(ratio(F.col("discount"), F.col("n_discount")), 1).alias("avg_discount_pct"),
        money_mean("revenue", "n_amounts").alias("avg_order_value"),
        money_total("revenue").alias("total_revenue"),
    ).orderBy(F.col("total_revenue").desc_nulls_last())


def reorder_candidates(products: DataFrame, orders: DataFrame, days: int = 90,
                       below: int = 10) -> DataFrame:
    """Products with fewer than ``below`` units in stock, with the units sold
    over the last ``days`` days of orders (ending at the latest order date),
    busiest first.  Orders are first summed per product and day; the latest
    date and the recent totals both come from that small table, and the
    latest date is a scalar subquery."""
    per_day = orders.groupBy("product_id", "order_date").agg(F.sum("quantity").alias("units"))
    latest = per_day.agg(F.max("order_date")).scalar()
    recent = per_day.where(F.col("order_date") > F.date_sub(latest, days)) \
        .groupBy("product_id").agg(F.sum("units").alias("units_sold_recent"))
    low = products.where(F.col("stock_quantity") < below)
    out = low.join(recent, "product_id", "left").select(
        "product_id", "product_name", "category", "stock_quantity",
        stock_status().alias("stock_status"),
        F.coalesce(F.col("units_sold_recent"), F.lit(0)).cast("long").alias("units_sold_90d"))
    return out.orderBy(F.col("units_sold_90d").desc(), F.col("stock_quantity"),
                       F.col("product_id"))


def order_cohorts(orders: DataFrame) -> DataFrame:
    """Retention by first-order month: for each cohort (the month of a
    customer's first order) and each month since then, how many of its
    customers ordered.  Orders are reduced to distinct (customer, month)
    pairs before anything is joined."""
    months = orders.select("customer_id", F.trunc("order_date", "month").alias("month")) \
        .distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(first, "customer_id", "inner")
    since = F.months_between("month", "cohort_month").cast("int")
    return active.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")).orderBy("cohort_month", "months_since")


# ---------------------------------------------------------------------------
# Queries over a folder of raw exports.

def revenue_by_category_query(spark: SparkSession, folder: str) -> DataFrame:
    _, products, orders = cleaned_tables(spark, folder)
    return revenue_by_category(orders, products)


def top_customers_query(spark: SparkSession, folder: str) -> DataFrame:
    customers, _, orders = cleaned_tables(spark, folder)
    return top_customers(customers, orders)


def monthly_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue(cleaned_tables(spark, folder)[2])


def monthly_revenue_by_status_query(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue_by_status(cleaned_tables(spark, folder)[2])


def product_profit_query(spark: SparkSession, folder: str) -> DataFrame:
    _, products, orders = cleaned_tables(spark, folder)
    return product_profit(orders, products)


def status_breakdown_query(spark: SparkSession, folder: str) -> DataFrame:
    return status_breakdown(cleaned_tables(spark, folder)[2])


def inventory_health_query(spark: SparkSession, folder: str) -> DataFrame:
    return inventory_health(clean_products(raw_products(spark, folder)))


def revenue_by_country_query(spark: SparkSession, folder: str) -> DataFrame:
    customers, _, orders = cleaned_tables(spark, folder)
    return revenue_by_country(customers, orders)


def approx_customers_by_country_query(spark: SparkSession, folder: str) -> DataFrame:
    customers, _, orders = cleaned_tables(spark, folder)
    return approx_customers_by_country(customers, orders)


def buyer_segments_query(spark: SparkSession, folder: str) -> DataFrame:
    return buyer_segments(cleaned_tables(spark, folder)[2])


def discount_impact_query(spark: SparkSession, folder: str) -> DataFrame:
    return discount_impact(cleaned_tables(spark, folder)[2])


def order_cohorts_query(spark: SparkSession, folder: str) -> DataFrame:
    return order_cohorts(cleaned_tables(spark, folder)[2])


def reorder_candidates_query(spark: SparkSession, folder: str) -> DataFrame:
    _, products, orders = cleaned_tables(spark, folder)
    return reorder_candidates(products, orders)


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.

_MONEY = "CAST(round(sum(CAST({x} AS DECIMAL(38,10))), 2) AS DOUBLE)"
# A mean of non-negative values rounded half away from zero in exact integer
# arithmetic (units of 1e-10), so no float step decides a rounding boundary.
_MEAN = ("CASE WHEN count({x}) > 0 THEN CAST((2 * CAST(sum(CAST({x} AS DECIMAL(38,10)))"
         " * 10000000000 AS HUGEINT) + count({x}) * (10 ** (10 - {p}))::HUGEINT)"
         " // (2 * count({x}) * (10 ** (10 - {p}))::HUGEINT) AS DOUBLE) / (10 ** {p}) END")

REVENUE_BY_CATEGORY_SQL = with_clean_tables(f"""
SELECT p.category, count(*) AS total_orders, CAST(sum(o.quantity) AS BIGINT) AS units_sold,
       {_MONEY.format(x='o.total_amount')} AS total_revenue,
       {_MEAN.format(x='o.total_amount', p=2)} AS avg_order_value
FROM clean_orders o JOIN clean_products p ON o.product_id = p.product_id
GROUP BY p.category ORDER BY total_revenue DESC NULLS LAST
""")

TOP_CUSTOMERS_SQL = with_clean_tables(f"""
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email, c.country,
       count(*) AS order_count, {_MONEY.format(x='o.total_amount')} AS lifetime_spend,
       c.loyalty_points
FROM clean_customers c JOIN clean_orders o ON CAST(c.customer_id AS VARCHAR) = o.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.email, c.country, c.loyalty_points
ORDER BY lifetime_spend DESC NULLS LAST, c.customer_id LIMIT 10
""")

MONTHLY_REVENUE_SQL = with_clean_tables(f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       {_MONEY.format(x='total_amount')} AS monthly_revenue
FROM clean_orders GROUP BY 1 ORDER BY 1
""")

STATUS_BREAKDOWN_SQL = with_clean_tables(f"""
SELECT order_status, count(*) AS order_count,
       CAST((2 * count(*) * 10000 + (SELECT count(*) FROM clean_orders))
            // (2 * (SELECT count(*) FROM clean_orders)) AS DOUBLE) / 100 AS pct_of_total,
       {_MONEY.format(x='total_amount')} AS total_value
FROM clean_orders GROUP BY order_status ORDER BY order_count DESC
""")

INVENTORY_HEALTH_SQL = with_clean_tables("""
SELECT product_id, product_name, category, brand, round(price, 2) AS price, stock_quantity,
       CASE WHEN stock_quantity = 0 THEN 'Out of Stock'
            WHEN stock_quantity < 10 THEN 'Critical — Reorder Now'
            WHEN stock_quantity < 50 THEN 'Low Stock' ELSE 'OK' END AS stock_status
FROM clean_products ORDER BY stock_quantity ASC NULLS LAST
""")

REVENUE_BY_COUNTRY_SQL = with_clean_tables(f"""
SELECT c.country, count(DISTINCT c.customer_id) AS customer_count, count(*) AS total_orders,
       {_MONEY.format(x='o.total_amount')} AS total_revenue,
       {_MEAN.format(x='o.total_amount', p=2)} AS avg_order_value
FROM clean_customers c JOIN clean_orders o ON CAST(c.customer_id AS VARCHAR) = o.customer_id
GROUP BY c.country ORDER BY total_revenue DESC NULLS LAST
""")

BUYER_SEGMENTS_SQL = with_clean_tables(f"""
SELECT buyer_segment, count(*) AS customer_count,
       {_MEAN.format(x='spend', p=2)} AS avg_lifetime_spend
FROM (SELECT customer_id, sum(CAST(total_amount AS DECIMAL(38,10))) AS spend,
             CASE WHEN count(*) = 1 THEN 'One-Time Buyer'
                  WHEN count(*) <= 5 THEN 'Occasional Buyer' ELSE 'Loyal Buyer' END
               AS buyer_segment
      FROM clean_orders GROUP BY customer_id)
GROUP BY buyer_segment ORDER BY customer_count DESC
""")

DISCOUNT_IMPACT_SQL = with_clean_tables(f"""
SELECT payment_method, count(*) AS order_count,
       {_MEAN.format(x='discount_pct', p=1)} AS avg_discount_pct,
       {_MEAN.format(x='total_amount', p=2)} AS avg_order_value,
       {_MONEY.format(x='total_amount')} AS total_revenue
FROM clean_orders WHERE payment_method IS NOT NULL
GROUP BY payment_method ORDER BY total_revenue DESC NULLS LAST
""")

REORDER_CANDIDATES_SQL = with_clean_tables("""
SELECT p.product_id, p.product_name, p.category, p.stock_quantity,
       CASE WHEN p.stock_quantity = 0 THEN 'Out of Stock' ELSE 'Critical — Reorder Now' END
         AS stock_status,
       CAST(COALESCE(r.units, 0) AS BIGINT) AS units_sold_90d
FROM clean_products p
LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM clean_orders
           WHERE order_date > (SELECT max(order_date) FROM clean_orders) - INTERVAL 90 DAY
           GROUP BY product_id) r ON p.product_id = r.product_id
WHERE p.stock_quantity < 10
ORDER BY units_sold_90d DESC, p.stock_quantity, p.product_id
""")

ORDER_COHORTS_SQL = with_clean_tables("""
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS months_since,
       count(*) AS customers
FROM (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
      FROM clean_orders) m
JOIN (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
      FROM clean_orders GROUP BY customer_id) f ON m.customer_id = f.customer_id
GROUP BY 1, 2 ORDER BY 1, 2
""")
