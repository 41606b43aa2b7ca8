"""One job per cleaning rule, run over a whole raw export.

Each job shows a rule's input text next to its result, so that a data team
can review what the rule does to every row of the current export.  The
rules are the ones that ``tessera.plans.retail`` chains into the cleaning
pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parsing as P
from tessera.operators import cleaning as C
from tessera.plans import duckdb_rules as D
from tessera.plans.retail import (CUSTOMER_REQUIRED, NORMALIZED_CUSTOMERS_SQL,
                                  NORMALIZED_ORDERS_SQL, NORMALIZED_PRODUCTS_SQL,
                                  CLEAN_CUSTOMERS_SQL, clean_customers, raw_customers,
                                  raw_orders, raw_products)


def _beside(df: DataFrame, key: str, col: str, text_name: str) -> DataFrame:
    """Key, the normalized text of a column under another name, and the column."""
    return df.select(key, F.col(col).alias(text_name), col)


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers with blanks trimmed and null spellings turned into nulls."""
    return C.normalize_nulls(raw_customers(spark, folder))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Signup date text next to the date read from it."""
    df = _beside(C.normalize_nulls(raw_customers(spark, folder)),
                 "customer_id", "signup_date", "date_text")
    return C.parse_dates(df, "signup_date")


def parse_booleans(spark: SparkSession, folder: str) -> DataFrame:
    """Active-flag text next to the boolean read from it."""
    df = _beside(C.normalize_nulls(raw_customers(spark, folder)),
                 "customer_id", "is_active", "flag_text")
    return C.parse_booleans(df, "is_active")


def parse_money(spark: SparkSession, folder: str) -> DataFrame:
    """Price (decimal comma allowed) and cost text next to their amounts."""
    p = C.normalize_nulls(raw_products(spark, folder))
    df = p.select("product_id", F.col("price").alias("price_text"), "price",
                  F.col("cost").alias("cost_text"), "cost")
    return C.parse_money(C.parse_money(df, "price", decimal_comma=True), "cost")


def cast_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity text next to the integer read from it."""
    df = _beside(C.normalize_nulls(raw_orders(spark, folder)), "order_id", "quantity",
                 "quantity_text")
    return C.cast_lenient(df, {"quantity": "int"})


def parse_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight text next to the kilograms read from it."""
    df = _beside(C.normalize_nulls(raw_products(spark, folder)), "product_id", "weight_kg",
                 "weight_text")
    return C.parse_measures(df, "weight_kg")


def clean_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Email text next to the validated, lower-cased address."""
    df = _beside(C.normalize_nulls(raw_customers(spark, folder)), "customer_id", "email",
                 "email_text")
    return C.clean_emails(df, "email")


def clean_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Phone text next to its digits when their count is plausible."""
    df = _beside(C.normalize_nulls(raw_customers(spark, folder)), "customer_id", "phone",
                 "phone_text")
    return C.clean_phones(df, "phone")


def map_country_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Country text next to the country with US spellings unified."""
    df = _beside(C.normalize_nulls(raw_customers(spark, folder)), "customer_id", "country",
                 "country_text")
    return C.map_aliases(df, "country", P.COUNTRY_ALIASES)


def standardize_product_text(spark: SparkSession, folder: str) -> DataFrame:
    """Product names unquoted and title-cased; categories and brands title-cased."""
    p = C.normalize_nulls(raw_products(spark, folder))
    p = p.select("product_id", "product_name", "category", "brand")
    return C.standardize_text(p, title=["category", "brand"], strip_quotes=["product_name"])


def require_product_id_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Product id text next to the id when it is P plus digits."""
    p = C.normalize_nulls(raw_products(spark, folder))
    df = p.select(F.col("product_id").alias("product_id_text"), "product_id")
    return C.require_pattern(df, "product_id", P.PRODUCT_ID_PATTERN)


def require_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status text next to the upper-cased status when it is a known one."""
    df = _beside(C.normalize_nulls(raw_orders(spark, folder)), "order_id", "order_status",
                 "status_text")
    df = C.standardize_text(df, upper=["order_status"])
    return C.require_values(df, "order_status", P.ORDER_STATUSES)


def require_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Order quantities, prices, totals and discounts, null when out of range."""
    o = C.normalize_nulls(raw_orders(spark, folder))
    o = o.select("order_id", "quantity", "unit_price", "discount_pct", "total_amount")
    o = C.cast_lenient(o, {"quantity": "int", "discount_pct": "float"})
    o = C.parse_money(o, ["unit_price", "total_amount"])
    o = C.require_range(o, "quantity", lo=0, lo_inclusive=False)
    o = C.require_range(o, "unit_price", lo=0)
    o = C.require_range(o, "total_amount", lo=0)
    return C.require_range(o, "discount_pct", lo=0, hi=100)


def clamp_negative_points(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty point text next to the points, negatives raised to zero."""
    df = _beside(C.normalize_nulls(raw_customers(spark, folder)), "customer_id",
                 "loyalty_points", "points_text")
    return C.clamp_min(C.cast_lenient(df, {"loyalty_points": "int"}), "loyalty_points", 0)


def require_ship_after_order(spark: SparkSession, folder: str) -> DataFrame:
    """Order and ship dates, with ship dates before the order date nulled."""
    o = C.normalize_nulls(raw_orders(spark, folder)).select("order_id", "order_date", "ship_date")
    return C.require_date_order(C.parse_dates(o, ["order_date", "ship_date"]),
                                "order_date", "ship_date")


def drop_incomplete_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized raw customers that have every required field."""
    return C.drop_incomplete(C.normalize_nulls(raw_customers(spark, folder)), CUSTOMER_REQUIRED)


def fill_mean_points(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers with missing points filled by the mean balance."""
    return C.fill_mean(clean_customers(raw_customers(spark, folder)), "loyalty_points")


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.

NORMALIZE_NULLS_SQL = NORMALIZED_CUSTOMERS_SQL

PARSE_DATES_SQL = (f"SELECT customer_id, signup_date AS date_text, "
                   f"{D.parse_date('signup_date')} AS signup_date "
                   f"FROM ({NORMALIZED_CUSTOMERS_SQL})")

PARSE_BOOLEANS_SQL = (f"SELECT customer_id, is_active AS flag_text, "
                      f"{D.parse_boolean('is_active')} AS is_active "
                      f"FROM ({NORMALIZED_CUSTOMERS_SQL})")

PARSE_MONEY_SQL = (f"SELECT product_id, price AS price_text, "
                   f"{D.parse_money('price', decimal_comma=True)} AS price, "
                   f"cost AS cost_text, {D.parse_money('cost')} AS cost "
                   f"FROM ({NORMALIZED_PRODUCTS_SQL})")

CAST_QUANTITIES_SQL = (f"SELECT order_id, quantity AS quantity_text, "
                       f"{D.parse_int('quantity')} AS quantity FROM ({NORMALIZED_ORDERS_SQL})")

PARSE_WEIGHTS_SQL = (f"SELECT product_id, weight_kg AS weight_text, "
                     f"{D.parse_weight('weight_kg')} AS weight_kg FROM ({NORMALIZED_PRODUCTS_SQL})")

CLEAN_EMAILS_SQL = (f"SELECT customer_id, email AS email_text, {D.clean_email('email')} AS email "
                    f"FROM ({NORMALIZED_CUSTOMERS_SQL})")

CLEAN_PHONES_SQL = (f"SELECT customer_id, phone AS phone_text, {D.clean_phone('phone')} AS phone "
                    f"FROM ({NORMALIZED_CUSTOMERS_SQL})")

MAP_COUNTRY_ALIASES_SQL = (f"SELECT customer_id, country AS country_text, "
                           f"{D.map_country('country')} AS country FROM ({NORMALIZED_CUSTOMERS_SQL})")

STANDARDIZE_PRODUCT_TEXT_SQL = (
    f"SELECT product_id, {D.title_case('product_name', strip_quotes=True)} AS product_name, "
    f"{D.title_case('category')} AS category, {D.title_case('brand')} AS brand "
    f"FROM ({NORMALIZED_PRODUCTS_SQL})")

REQUIRE_PRODUCT_ID_PATTERN_SQL = (
    f"SELECT product_id AS product_id_text, CASE WHEN regexp_full_match(product_id, 'P[0-9]+') "
    f"THEN product_id END AS product_id FROM ({NORMALIZED_PRODUCTS_SQL})")

REQUIRE_ORDER_STATUS_SQL = (f"SELECT order_id, order_status AS status_text, "
                            f"{D.order_status('order_status')} AS order_status "
                            f"FROM ({NORMALIZED_ORDERS_SQL})")

REQUIRE_RANGES_SQL = f"""
SELECT order_id,
       CASE WHEN {D.parse_int('quantity')} > 0 THEN {D.parse_int('quantity')} END AS quantity,
       CASE WHEN {D.parse_money('unit_price')} >= 0 THEN {D.parse_money('unit_price')} END
         AS unit_price,
       CASE WHEN CAST({D.parse_number('discount_pct')} AS FLOAT) BETWEEN 0 AND 100
            THEN CAST({D.parse_number('discount_pct')} AS FLOAT) END AS discount_pct,
       CASE WHEN {D.parse_money('total_amount')} >= 0 THEN {D.parse_money('total_amount')} END
         AS total_amount
FROM ({NORMALIZED_ORDERS_SQL})
"""

CLAMP_NEGATIVE_POINTS_SQL = f"""
SELECT customer_id, loyalty_points AS points_text,
       CASE WHEN {D.parse_int('loyalty_points')} < 0 THEN 0
            ELSE {D.parse_int('loyalty_points')} END AS loyalty_points
FROM ({NORMALIZED_CUSTOMERS_SQL})
"""

REQUIRE_SHIP_AFTER_ORDER_SQL = f"""
SELECT order_id, od AS order_date,
       CASE WHEN od IS NOT NULL AND sd >= od THEN sd END AS ship_date
FROM (SELECT order_id, {D.parse_date('order_date')} AS od, {D.parse_date('ship_date')} AS sd
      FROM ({NORMALIZED_ORDERS_SQL}))
"""

DROP_INCOMPLETE_CUSTOMERS_SQL = (
    f"SELECT * FROM ({NORMALIZED_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL "
    f"AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL "
    f"AND signup_date IS NOT NULL")

FILL_MEAN_POINTS_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL})
SELECT customer_id, first_name, last_name, email, phone, signup_date, country, state,
       postal_code, is_active,
       COALESCE(loyalty_points, CAST(trunc((SELECT avg(loyalty_points) FROM c)) AS INTEGER))
         AS loyalty_points
FROM c
"""
