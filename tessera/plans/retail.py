"""Cleaning of the shop's three raw exports into typed, key-checked tables.

``clean_customers``, ``clean_products`` and ``clean_orders`` apply the
cleaning rules in a fixed order (the order matters: deduplication runs on
raw text before ids are cast).  They are lazy and deterministic: the copy of
a repeated key that survives is always the same one, so a dimension that is
recomputed inside a larger plan yields the very rows it yielded before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parsing as P
from tessera.operators import cleaning as C
from tessera.plans import duckdb_rules as D
from tessera.sources.tables import (RAW_CUSTOMERS_SCHEMA, RAW_ORDERS_SCHEMA,
                                    RAW_PRODUCTS_SCHEMA, load_by_position)

CUSTOMER_REQUIRED = ["customer_id", "first_name", "last_name", "email", "signup_date"]
PRODUCT_REQUIRED = ["product_id", "product_name", "category", "price"]
ORDER_REQUIRED = ["order_id", "customer_id", "product_id", "order_date", "quantity"]


def clean_customers(raw: DataFrame) -> DataFrame:
    """Typed customers: null tokens, one row per raw id text, int id, valid
    email/phone/date/flag/points, and all required fields present."""
    c = typed_customers(C.deduplicate(C.normalize_nulls(raw), "customer_id"))
    return C.drop_incomplete(c, CUSTOMER_REQUIRED)


def typed_customers(normalized: DataFrame) -> DataFrame:
    """Per-row customer rules applied to normalized raw customers."""
    c = normalized.withColumns({
        "customer_id": P.parse_int("customer_id"),
        "email": P.clean_email("email"),
        "phone": P.clean_phone("phone"),
        "signup_date": P.parse_date("signup_date"),
        "country": P.map_values("country", P.COUNTRY_ALIASES),
        "state": F.upper("state"),
        "is_active": P.parse_boolean("is_active"),
        "loyalty_points": P.parse_int("loyalty_points"),
    })
    # Checks on parsed values run in their own projection, which Spark keeps
    # separate so that each parsed value is computed once.
    return C.clamp_min(c, "loyalty_points", 0)


def clean_products(raw: DataFrame) -> DataFrame:
    """Typed products with valid ids, tidy names, parsed money, stock, weight,
    dates and flags; the product id is unique."""
    p = typed_products(C.deduplicate(C.normalize_nulls(raw), "product_id"))
    return C.drop_incomplete(p, PRODUCT_REQUIRED)


def typed_products(normalized: DataFrame) -> DataFrame:
    """Per-row product rules applied to normalized raw products."""
    p = normalized.withColumns({
        "product_id": P.require_pattern("product_id", P.PRODUCT_ID_PATTERN),
        "product_name": P.title_case("product_name", strip_quotes=True),
        "category": P.title_case("category"),
        "brand": P.title_case("brand"),
        "price": P.parse_money("price", decimal_comma=True),
        "cost": P.parse_money("cost"),
        "stock_quantity": P.parse_int("stock_quantity"),
        "weight_kg": P.parse_weight("weight_kg"),
        "created_date": P.parse_date("created_date"),
        "is_active": P.parse_boolean("is_active"),
    })
    return p.withColumns({
        "price": P.require_range("price", lo=0),
        "cost": P.require_range("cost", lo=0),
        "stock_quantity": P.clamp_min("stock_quantity", 0),
        "weight_kg": P.require_range("weight_kg", lo=0),
    })


def typed_orders(normalized: DataFrame) -> DataFrame:
    """Per-row order rules (dates, amounts, discount, status, method) applied
    to normalized raw orders; no deduplication and no key check."""
    o = normalized.withColumns({
        "order_date": P.parse_date("order_date"),
        "ship_date": P.parse_date("ship_date"),
        "quantity": P.parse_int("quantity"),
        "unit_price": P.parse_money("unit_price"),
        "total_amount": P.parse_money("total_amount"),
        "discount_pct": P.parse_number("discount_pct").cast("float"),
        "order_status": F.upper("order_status"),
        "payment_method": P.title_case("payment_method"),
    })
    return o.withColumns({
        "ship_date": P.later_or_null("order_date", "ship_date"),
        "quantity": P.require_range("quantity", lo=0, lo_inclusive=False),
        "unit_price": P.require_range("unit_price", lo=0),
        "total_amount": P.require_range("total_amount", lo=0),
        "discount_pct": P.require_range("discount_pct", 0, 100),
        "order_status": P.require_values("order_status", P.ORDER_STATUSES),
    })


def customer_keys(customers: DataFrame) -> DataFrame:
    """Distinct customer ids of a cleaned customer table as decimal text."""
    return customers.select(P.key_text("customer_id").alias("customer_id")).distinct()


def product_keys(products: DataFrame) -> DataFrame:
    """Distinct product ids of a cleaned product table."""
    return products.select("product_id").distinct()


def check_order_keys(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Keep orders whose customer and product exist; never multiplies rows.

    Semi joins against the distinct key sets.  Spark broadcasts a key set
    only when its measured size is under the broadcast threshold; otherwise
    it shuffles, and adaptive execution splits a hot customer's partition.
    """
    return (orders.join(customer_keys(customers), "customer_id", "left_semi")
                  .join(product_keys(products), "product_id", "left_semi"))


def clean_orders(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Typed order facts whose customer and product keys exist in the cleaned
    dimensions; one row per order id."""
    o = C.deduplicate(C.normalize_nulls(raw), "order_id")
    o = check_order_keys(typed_orders(o), customers, products)
    o = C.drop_incomplete(o, ORDER_REQUIRED)
    first = ["product_id", "customer_id", "order_id"]
    return o.select(*first, *[c for c in RAW_ORDERS_SCHEMA.names if c not in first])


# ---------------------------------------------------------------------------
# Loading helpers over a folder of Parquet tables.

def raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    return load_by_position(spark, folder, "raw_customers", RAW_CUSTOMERS_SCHEMA)


def raw_products(spark: SparkSession, folder: str) -> DataFrame:
    return load_by_position(spark, folder, "raw_products", RAW_PRODUCTS_SCHEMA)


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return load_by_position(spark, folder, "raw_orders", RAW_ORDERS_SCHEMA)


def cleaned_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean customers, products and orders of a folder of raw exports."""
    customers = clean_customers(raw_customers(spark, folder))
    products = clean_products(raw_products(spark, folder))
    orders = clean_orders(raw_orders(spark, folder), customers, products)
    return customers, products, orders


def clean_customers_query(spark: SparkSession, folder: str) -> DataFrame:
    return clean_customers(raw_customers(spark, folder))


def clean_products_query(spark: SparkSession, folder: str) -> DataFrame:
    return clean_products(raw_products(spark, folder))


def clean_orders_query(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_tables(spark, folder)[2]


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the raw tables.

_RAW_CUSTOMER_COLS = RAW_CUSTOMERS_SCHEMA.names
_RAW_PRODUCT_COLS = RAW_PRODUCTS_SCHEMA.names
_RAW_ORDER_COLS = RAW_ORDERS_SCHEMA.names


def _normalized(table: str, cols: list[str]) -> str:
    return "SELECT " + ", ".join(f"{D.null_tokens(c)} AS {c}" for c in cols) + f" FROM {table}"


NORMALIZED_CUSTOMERS_SQL = _normalized("raw_customers", _RAW_CUSTOMER_COLS)
NORMALIZED_PRODUCTS_SQL = _normalized("raw_products", _RAW_PRODUCT_COLS)
NORMALIZED_ORDERS_SQL = _normalized("raw_orders", _RAW_ORDER_COLS)

CLEAN_CUSTOMERS_SQL = f"""
WITH norm AS ({NORMALIZED_CUSTOMERS_SQL}),
dedup AS ({D.survivor('norm', 'customer_id', _RAW_CUSTOMER_COLS)}),
typed AS (
  SELECT {D.parse_int('customer_id')} AS customer_id, first_name, last_name,
         {D.clean_email('email')} AS email, {D.clean_phone('phone')} AS phone,
         {D.parse_date('signup_date')} AS signup_date, {D.map_country('country')} AS country,
         upper(state) AS state, postal_code, {D.parse_boolean('is_active')} AS is_active,
         CASE WHEN {D.parse_int('loyalty_points')} < 0 THEN 0
              ELSE {D.parse_int('loyalty_points')} END AS loyalty_points
  FROM dedup)
SELECT * FROM typed
WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND email IS NOT NULL AND signup_date IS NOT NULL
"""

CLEAN_PRODUCTS_SQL = f"""
WITH norm AS ({NORMALIZED_PRODUCTS_SQL}),
dedup AS ({D.survivor('norm', 'product_id', _RAW_PRODUCT_COLS)}),
parsed AS (
  SELECT CASE WHEN regexp_full_match(product_id, 'P[0-9]+') THEN product_id END AS product_id,
         {D.title_case('product_name', strip_quotes=True)} AS product_name,
         {D.title_case('category')} AS category, {D.title_case('brand')} AS brand,
         {D.parse_money('price', decimal_comma=True)} AS price,
         {D.parse_money('cost')} AS cost,
         {D.parse_int('stock_quantity')} AS stock_quantity,
         {D.parse_weight('weight_kg')} AS weight_kg,
         {D.parse_date('created_date')} AS created_date,
         {D.parse_boolean('is_active')} AS is_active
  FROM dedup),
typed AS (
  SELECT product_id, product_name, category, brand,
         CASE WHEN price >= 0 THEN price END AS price,
         CASE WHEN cost >= 0 THEN cost END AS cost,
         CASE WHEN stock_quantity < 0 THEN 0 ELSE stock_quantity END AS stock_quantity,
         CASE WHEN weight_kg >= 0 THEN weight_kg END AS weight_kg,
         created_date, is_active
  FROM parsed)
SELECT * FROM typed
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
  AND price IS NOT NULL
"""

TYPED_ORDERS_SQL_TEMPLATE = """
SELECT order_id, customer_id, product_id, order_date,
       CASE WHEN order_date IS NOT NULL AND ship_date >= order_date THEN ship_date END AS ship_date,
       quantity, unit_price, discount_pct, total_amount, payment_method, order_status
FROM (
  SELECT order_id, customer_id, product_id,
         {order_date} AS order_date, {ship_date} AS ship_date,
         CASE WHEN {quantity} > 0 THEN {quantity} END AS quantity,
         CASE WHEN {unit_price} >= 0 THEN {unit_price} END AS unit_price,
         CASE WHEN CAST({discount} AS FLOAT) BETWEEN 0 AND 100
              THEN CAST({discount} AS FLOAT) END AS discount_pct,
         CASE WHEN {total} >= 0 THEN {total} END AS total_amount,
         {payment} AS payment_method, {status} AS order_status
  FROM __source__)
""".format(order_date=D.parse_date("order_date"), ship_date=D.parse_date("ship_date"),
           quantity=D.parse_int("quantity"), unit_price=D.parse_money("unit_price"),
           discount=D.parse_number("discount_pct"), total=D.parse_money("total_amount"),
           payment=D.title_case("payment_method"), status=D.order_status("order_status"))

CLEAN_ORDERS_SQL = f"""
WITH norm AS ({NORMALIZED_ORDERS_SQL}),
dedup AS ({D.survivor('norm', 'order_id', _RAW_ORDER_COLS)}),
typed AS ({TYPED_ORDERS_SQL_TEMPLATE.replace('__source__', 'dedup')}),
cc AS ({CLEAN_CUSTOMERS_SQL}),
cp AS ({CLEAN_PRODUCTS_SQL})
SELECT product_id, customer_id, order_id, order_date, ship_date, quantity, unit_price,
       discount_pct, total_amount, payment_method, order_status
FROM typed
WHERE customer_id IN (SELECT CAST(customer_id AS VARCHAR) FROM cc)
  AND product_id IN (SELECT product_id FROM cp)
  AND order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND order_date IS NOT NULL AND quantity IS NOT NULL
"""


def with_clean_tables(select_sql: str) -> str:
    """Prefix a statement with CTEs named clean_customers, clean_products and
    clean_orders."""
    return (f"WITH clean_customers AS ({CLEAN_CUSTOMERS_SQL}),\n"
            f"clean_products AS ({CLEAN_PRODUCTS_SQL}),\n"
            f"clean_orders AS ({CLEAN_ORDERS_SQL})\n{select_sql}")
