"""Per-customer series over cleaned orders, per-category leaders, and
session breaks in the posted-event log.

Orders are ordered per customer by order date, then order id; events per
client by receive time, then post id.  All series are computed with the
block-split window operators, so a customer or client holding a large
share of the rows is spread over its dates or hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import windows as W
from tessera.plans.retail import clean_products, cleaned_tables, raw_products, with_clean_tables
from tessera.sources.tables import EVENT_POSTS_SCHEMA, load

_ORDER_COLS = ["order_id", "customer_id", "order_date", "total_amount"]
_ORDER = ["order_date", "order_id"]


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_tables(spark, folder)[2].select(*_ORDER_COLS)


def running_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's cumulative spend up to and including each order date."""
    out = W.running_total(_orders(spark, folder), "customer_id", "order_date", "total_amount",
                          "running_total")
    return out.select(*_ORDER_COLS, "running_total")


def previous_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """For each order, the amount of the same customer's previous order."""
    out = W.previous_value(_orders(spark, folder), "customer_id", "order_date", _ORDER,
                           "total_amount", "prev_amount")
    return out.select(*_ORDER_COLS, "prev_amount")


def order_value_change(spark: SparkSession, folder: str) -> DataFrame:
    """For each order, the change in amount from the customer's previous order."""
    out = W.change_from_previous(_orders(spark, folder), "customer_id", "order_date", _ORDER,
                                 "total_amount", "change")
    return out.select(*_ORDER_COLS, "change")


def rolling_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean amount of each order and the customer's six orders before it."""
    out = W.rolling_average(_orders(spark, folder), "customer_id", "order_date", _ORDER,
                            "total_amount", 7, "rolling_avg")
    return out.select(*_ORDER_COLS, "rolling_avg")


def top_product_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The most expensive product of each category, exactly one per category
    (ties go to the smallest product id)."""
    products = clean_products(raw_products(spark, folder)) \
        .select("category", "product_id", "product_name", "price")
    return W.top_per_group(products, "category",
                           [F.col("price").desc(), F.col("product_id").asc()], 1)


def session_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Event posts flagged when they come more than 30 minutes after the same
    client's previous post (posts without a client form one group)."""
    posts = load(spark, folder, "event_posts", EVENT_POSTS_SCHEMA) \
        .select("post_id", "client_id", "received_at")
    out = W.session_breaks(posts, "client_id", "received_at", ["post_id"], 30,
                           prev_name="prev_received_at", flag_name="is_break")
    return out.select("post_id", "client_id", "received_at", "prev_received_at", "is_break")


def event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per client session of the event log: a session ends when the
    client's next post comes more than 30 minutes later.  Posts without a
    client form one group; redelivered copies count as posts."""
    posts = load(spark, folder, "event_posts", EVENT_POSTS_SCHEMA) \
        .select("post_id", "client_id", "received_at")
    out = W.sessions(posts, "client_id", "received_at", ["post_id"], 30)
    return out.select("client_id", F.col("session_no").cast("long").alias("session_no"),
                      "started_at", "ended_at", F.col("rows").alias("posts"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.

RUNNING_SPEND_SQL = with_clean_tables("""
SELECT order_id, customer_id, order_date, total_amount,
       sum(total_amount) OVER (PARTITION BY customer_id ORDER BY order_date
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM clean_orders
""")

PREVIOUS_ORDER_VALUE_SQL = with_clean_tables("""
SELECT order_id, customer_id, order_date, total_amount,
       lag(total_amount) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)
         AS prev_amount
FROM clean_orders
""")

ORDER_VALUE_CHANGE_SQL = with_clean_tables("""
SELECT order_id, customer_id, order_date, total_amount,
       total_amount - lag(total_amount) OVER (PARTITION BY customer_id
                                              ORDER BY order_date, order_id) AS change
FROM clean_orders
""")

ROLLING_ORDER_VALUE_SQL = with_clean_tables("""
SELECT order_id, customer_id, order_date, total_amount,
       avg(total_amount) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
                               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg
FROM clean_orders
""")

TOP_PRODUCT_PER_CATEGORY_SQL = with_clean_tables("""
SELECT category, product_id, product_name, price FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY price DESC, product_id) AS rn
  FROM clean_products) WHERE rn = 1
""")

SESSION_BREAKS_SQL = """
SELECT post_id, client_id, received_at, prev_received_at,
       CAST(CASE WHEN received_at - prev_received_at > INTERVAL 30 MINUTE THEN 1 ELSE 0 END
            AS INTEGER) AS is_break
FROM (SELECT post_id, client_id, received_at,
             lag(received_at) OVER (PARTITION BY client_id ORDER BY received_at, post_id)
               AS prev_received_at
      FROM event_posts)
"""

EVENT_SESSIONS_SQL = f"""
SELECT client_id, CAST(session_no AS BIGINT) AS session_no, min(received_at) AS started_at,
       max(received_at) AS ended_at, count(*) AS posts
FROM (SELECT *, 1 + sum(is_break) OVER (PARTITION BY client_id ORDER BY received_at, post_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                  AS session_no
      FROM ({SESSION_BREAKS_SQL}))
GROUP BY client_id, session_no
"""
