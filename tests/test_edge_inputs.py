"""Empty and all-null inputs flow through every stage without errors."""

from tessera.operators import graph as G
from tessera.operators import similarity as S
from tessera.operators import text as T
from tessera.operators import windows as W
from tessera.plans import publish, reports, retail
from tessera.sources.tables import (RAW_CUSTOMERS_SCHEMA, RAW_ORDERS_SCHEMA, RAW_PRODUCTS_SCHEMA,
                                    RATINGS_SCHEMA)


def _raw(spark, rows):
    return {
        "customers": spark.createDataFrame(rows(11), RAW_CUSTOMERS_SCHEMA),
        "products": spark.createDataFrame(rows(10), RAW_PRODUCTS_SCHEMA),
        "orders": spark.createDataFrame(rows(11), RAW_ORDERS_SCHEMA),
    }


def _run_all(raw):
    customers = retail.clean_customers(raw["customers"])
    products = retail.clean_products(raw["products"])
    orders = retail.clean_orders(raw["orders"], customers, products)
    outputs = [customers, products, orders,
               reports.revenue_by_category(orders, products),
               reports.top_customers(customers, orders),
               reports.monthly_revenue(orders), reports.status_breakdown(orders),
               reports.inventory_health(products), reports.revenue_by_country(customers, orders),
               reports.buyer_segments(orders), reports.discount_impact(orders),
               W.rolling_average(orders, "customer_id", "order_date", ["order_date", "order_id"],
                                 "total_amount"),
               W.running_total(orders, "customer_id", "order_date", "total_amount")]
    return [df.count() for df in outputs]


def test_empty_tables(spark):
    assert _run_all(_raw(spark, lambda n: [])) == [0] * 13


def test_all_null_rows(spark):
    counts = _run_all(_raw(spark, lambda n: [tuple([None] * n)] * 3))
    # Every row lacks its required fields, so nothing survives cleaning.
    assert counts[:3] == [0, 0, 0]


def test_empty_ratings_lines_and_logs(spark):
    ratings = spark.createDataFrame([], RATINGS_SCHEMA)
    assert S.item_cosine(ratings).count() == 0
    lines = spark.createDataFrame([], "line string")
    names = spark.createDataFrame([], "node_id long, name string")
    assert G.least_connected(lines, names).count() == 0
    assert T.word_counts(lines, "line").count() == 0


def test_audit_of_empty_tables(spark, scratch):
    raw = _raw(spark, lambda n: [])
    result = publish.retail_pipeline(raw, "empty_test", f"{scratch}/published")
    assert sorted(tuple(r) for r in result.counts.collect()) == \
        [("customers", 0, 0), ("orders", 0, 0), ("products", 0, 0)]
