"""Joins, aggregates and look-ups over the cleaned retail tables.

Customer ids are integers in the customer table and text in the order
table; every join matches the integer's decimal text to the order's text,
so '007' in an order never matches customer 7.  Aggregations over orders
run before any join to a dimension, shrinking the fact side to one row per
key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parsing as P
from tessera.operators import cleaning as C
from tessera.operators import relational as R
from tessera.plans.retail import (CLEAN_CUSTOMERS_SQL, NORMALIZED_ORDERS_SQL,
                                  clean_customers, clean_products,
                                  cleaned_tables, customer_keys, product_keys, raw_customers,
                                  raw_orders, raw_products, with_clean_tables)

_CUSTOMER_NAME = ["first_name", "last_name"]


def customer_order_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned order with its customer's names and country."""
    customers, _, orders = cleaned_tables(spark, folder)
    o = orders.select("order_id", "customer_id", "order_date", "total_amount")
    c = customers.select(P.key_text("customer_id").alias("customer_id"), *_CUSTOMER_NAME,
                         "country")
    return R.join_inner(o, c, "customer_id").select(
        "order_id", "customer_id", "order_date", "total_amount", *_CUSTOMER_NAME, "country")


def customer_orders_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned customer with each of its orders, or once with nulls."""
    customers, _, orders = cleaned_tables(spark, folder)
    c = customers.select("customer_id", *_CUSTOMER_NAME)
    return R.dimension_left_join(c, orders, P.key_text("customer_id"), "customer_id",
                                 ["order_id", "total_amount"])


def customers_with_null_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows whose joined order amount is missing: customers without
    orders, plus one row per order that has no amount."""
    customers, _, orders = cleaned_tables(spark, folder)
    c = customers.select("customer_id", *_CUSTOMER_NAME).withColumn(
        "_key", P.key_text("customer_id"))
    no_amount = orders.where(F.col("total_amount").isNull()) \
        .select(F.col("customer_id").alias("_key"), "order_id")
    matched = c.join(no_amount, "_key", "inner")
    order_keys = orders.select(F.col("customer_id").alias("_key")).distinct()
    unmatched = c.join(order_keys, "_key", "left_anti") \
        .withColumn("order_id", F.lit(None).cast("string"))
    return matched.unionByName(unmatched).select("customer_id", *_CUSTOMER_NAME, "order_id")


def named_spend_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend per customer with the customer's names."""
    customers, _, orders = cleaned_tables(spark, folder)
    out = R.named_totals(orders, customers, "customer_id", P.key_text("customer_id"),
                         "total_amount", "total_spent", ["customer_id", *_CUSTOMER_NAME])
    return out.select("customer_id", *_CUSTOMER_NAME, "total_spent")


def average_order_value_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Mean order amount per product."""
    orders = cleaned_tables(spark, folder)[2]
    return R.average_by_key(orders, "product_id", "total_amount", "average_spend")


def orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Number of cleaned orders per customer id."""
    orders = cleaned_tables(spark, folder)[2]
    return R.count_by_key(orders, "customer_id", "order_count")


def order_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table count, mean and minimum of cleaned order amounts."""
    orders = cleaned_tables(spark, folder)[2]
    return R.global_stats(orders, "total_amount").toDF(
        "n_orders", "n_amounts", "mean_total", "min_total")


def top_spender(spark: SparkSession, folder: str) -> DataFrame:
    """The single customer with the largest total spend."""
    orders = cleaned_tables(spark, folder)[2]
    return R.top_by_total(orders, "customer_id", "total_amount", "total_spent")


def latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most recent cleaned orders, oldest of them first."""
    orders = cleaned_tables(spark, folder)[2] \
        .select("order_id", "customer_id", "order_date", "total_amount")
    asc = [F.col("order_date").asc(), F.col("order_id").asc()]
    desc = [F.col("order_date").desc(), F.col("order_id").desc()]
    return R.last_k(orders, asc, desc, 10)


def lowest_price_products(spark: SparkSession, folder: str) -> DataFrame:
    """All products sold at the lowest price, ties included."""
    products = clean_products(raw_products(spark, folder))
    return R.rows_at_minimum(products, "price").select("product_id", "product_name", "price")


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers that have no cleaned order at all."""
    customers, _, orders = cleaned_tables(spark, folder)
    order_keys = orders.select(F.col("customer_id").alias("_key")).distinct()
    keyed = customers.withColumn("_key", P.key_text("customer_id"))
    return R.without_match(keyed, order_keys, "_key").drop("_key")


def customer_spend_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total amount spent per customer, largest first."""
    orders = cleaned_tables(spark, folder)[2]
    return R.total_by_key(orders, "customer_id", "total_amount", "total_spent", sort=True)


def orders_with_unknown_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine view: normalized raw order rows whose customer or product is
    not among the cleaned dimensions, flagged per side."""
    orders = C.normalize_nulls(raw_orders(spark, folder)) \
        .select("order_id", "customer_id", "product_id")
    ck = customer_keys(clean_customers(raw_customers(spark, folder))) \
        .withColumn("_has_customer", F.lit(True))
    pk = product_keys(clean_products(raw_products(spark, folder))) \
        .withColumn("_has_product", F.lit(True))
    flagged = orders.join(ck, "customer_id", "left").join(pk, "product_id", "left")
    flagged = flagged.withColumns({
        "missing_customer": F.col("_has_customer").isNull(),
        "missing_product": F.col("_has_product").isNull()})
    return flagged.where(F.col("missing_customer") | F.col("missing_product")).select(
        "order_id", "customer_id", "product_id", "missing_customer", "missing_product")


def dedupe_impute_filter(spark: SparkSession, folder: str) -> DataFrame:
    """One customer per (first name, last name, country), missing points
    filled with the mean, missing country 'Unknown', then over 30 points."""
    customers = clean_customers(raw_customers(spark, folder))
    return C.dedupe_impute_filter(customers, ["first_name", "last_name", "country"],
                                  "loyalty_points", {"country": "Unknown"},
                                  F.col("loyalty_points") > 30)


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids that occur on more than one raw row, with how often."""
    orders = C.normalize_nulls(raw_orders(spark, folder)).select("order_id")
    return R.duplicate_keys(orders, "order_id", "n")


def singleton_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Email addresses used by exactly one cleaned customer row."""
    customers = clean_customers(raw_customers(spark, folder))
    return R.singleton_keys(customers.select("email"), "email")


def distinct_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order export with exact repeated rows removed."""
    return raw_orders(spark, folder).distinct()


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.

CUSTOMER_ORDER_JOIN_SQL = with_clean_tables("""
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, c.first_name, c.last_name,
       c.country
FROM clean_orders o JOIN clean_customers c ON CAST(c.customer_id AS VARCHAR) = o.customer_id
""")

CUSTOMER_ORDERS_LEFT_SQL = with_clean_tables("""
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.total_amount
FROM clean_customers c LEFT JOIN clean_orders o ON CAST(c.customer_id AS VARCHAR) = o.customer_id
""")

CUSTOMERS_WITH_NULL_SPEND_SQL = with_clean_tables("""
SELECT c.customer_id, c.first_name, c.last_name, o.order_id
FROM clean_customers c LEFT JOIN clean_orders o ON CAST(c.customer_id AS VARCHAR) = o.customer_id
WHERE o.total_amount IS NULL
""")

NAMED_SPEND_TOTALS_SQL = with_clean_tables("""
SELECT c.customer_id, c.first_name, c.last_name, t.total_spent
FROM (SELECT customer_id, sum(total_amount) AS total_spent FROM clean_orders GROUP BY 1) t
JOIN clean_customers c ON CAST(c.customer_id AS VARCHAR) = t.customer_id
""")

AVERAGE_ORDER_VALUE_BY_PRODUCT_SQL = with_clean_tables("""
SELECT product_id, avg(total_amount) AS average_spend FROM clean_orders GROUP BY product_id
""")

ORDERS_PER_CUSTOMER_SQL = with_clean_tables("""
SELECT customer_id, count(*) AS order_count FROM clean_orders GROUP BY customer_id
""")

ORDER_VALUE_STATS_SQL = with_clean_tables("""
SELECT count(*) AS n_orders, count(total_amount) AS n_amounts, avg(total_amount) AS mean_total,
       min(total_amount) AS min_total
FROM clean_orders
""")

TOP_SPENDER_SQL = with_clean_tables("""
SELECT customer_id, sum(total_amount) AS total_spent FROM clean_orders GROUP BY customer_id
HAVING sum(total_amount) IS NOT NULL
ORDER BY total_spent DESC, customer_id LIMIT 1
""")

LATEST_ORDERS_SQL = with_clean_tables("""
SELECT * FROM (
  SELECT order_id, customer_id, order_date, total_amount FROM clean_orders
  ORDER BY order_date DESC, order_id DESC LIMIT 10)
ORDER BY order_date, order_id
""")

LOWEST_PRICE_PRODUCTS_SQL = with_clean_tables("""
SELECT product_id, product_name, price FROM clean_products
WHERE price = (SELECT min(price) FROM clean_products)
""")

CUSTOMERS_WITHOUT_ORDERS_SQL = with_clean_tables("""
SELECT * FROM clean_customers c
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o
                  WHERE o.customer_id = CAST(c.customer_id AS VARCHAR))
""")

CUSTOMER_SPEND_TOTALS_SQL = with_clean_tables("""
SELECT customer_id, sum(total_amount) AS total_spent FROM clean_orders GROUP BY customer_id
ORDER BY total_spent DESC NULLS LAST
""")

ORDERS_WITH_UNKNOWN_KEYS_SQL = f"""
WITH n AS ({NORMALIZED_ORDERS_SQL}),
cc AS ({CLEAN_CUSTOMERS_SQL}),
cp AS ({with_clean_tables('SELECT * FROM clean_products')}),
flags AS (
  SELECT order_id, customer_id, product_id,
         customer_id IS NULL OR customer_id NOT IN (SELECT CAST(customer_id AS VARCHAR) FROM cc)
           AS missing_customer,
         product_id IS NULL OR product_id NOT IN (SELECT product_id FROM cp) AS missing_product
  FROM n)
SELECT * FROM flags WHERE missing_customer OR missing_product
"""

DEDUPE_IMPUTE_FILTER_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL}),
d AS (SELECT * EXCLUDE rn_ FROM (
        SELECT *, row_number() OVER (PARTITION BY first_name, last_name, country
          ORDER BY customer_id ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST,
                   signup_date ASC NULLS LAST, state ASC NULLS LAST,
                   postal_code ASC NULLS LAST, is_active ASC NULLS LAST,
                   loyalty_points ASC NULLS LAST) AS rn_ FROM c) WHERE rn_ = 1),
f AS (SELECT customer_id, first_name, last_name, email, phone, signup_date,
             COALESCE(country, 'Unknown') AS country, state, postal_code, is_active,
             COALESCE(loyalty_points, CAST(trunc((SELECT avg(loyalty_points) FROM d)) AS INTEGER))
               AS loyalty_points
      FROM d)
SELECT * FROM f WHERE loyalty_points > 30
"""

DUPLICATE_ORDER_IDS_SQL = f"""
SELECT order_id, count(*) AS n FROM ({NORMALIZED_ORDERS_SQL}) GROUP BY order_id HAVING count(*) > 1
"""

SINGLETON_EMAILS_SQL = f"""
SELECT email FROM ({CLEAN_CUSTOMERS_SQL}) GROUP BY email HAVING count(*) = 1
"""

DISTINCT_RAW_ORDERS_SQL = "SELECT DISTINCT * FROM raw_orders"
