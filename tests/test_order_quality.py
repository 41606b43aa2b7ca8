"""Quality checks, shipping times and profit, on rows worked out by hand."""

import datetime

from tessera.plans import order_quality, reports
from tessera.plans.retail import typed_customers, typed_orders
from tessera.sources.tables import RAW_CUSTOMERS_SCHEMA, RAW_ORDERS_SCHEMA


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_missing_and_rejected_values_are_told_apart(spark):
    # Made-up orders: an unreadable date, a ship date before its order, a bad status, null text.
    rows = [("a", "1", "P1", "2024-02-30", "2024-03-01", "0", "$5", "101", "-1", "card", "lost"),
            ("a", "1", "P1", "2024-03-05", "2024-03-01", "2", "5", "10", "9", None, "shipped"),
            (None, "x", " ", "2024-03-05", "2024-03-05", "2.5", "n", "", "9", "N/A", "SHIPPED")]
    raw = spark.createDataFrame(rows, RAW_ORDERS_SCHEMA)
    found = {r[1]: r[2:] for r in _rows(order_quality.column_quality(raw, typed_orders, "orders"))}
    assert list(found) == RAW_ORDERS_SCHEMA.names
    assert found["order_id"] == (3, 1, 0) and found["product_id"] == (3, 1, 0)
    assert found["order_date"] == (3, 0, 1) and found["ship_date"] == (3, 0, 2)
    assert found["quantity"] == (3, 0, 1) and found["discount_pct"] == (3, 1, 1)
    assert found["total_amount"] == (3, 0, 1) and found["order_status"] == (3, 0, 1)
    empty = spark.createDataFrame([], RAW_CUSTOMERS_SCHEMA)
    quality = _rows(order_quality.column_quality(empty, typed_customers, "customers"))
    assert len(quality) == 11 and all(r[2:] == (0, 0, 0) for r in quality)


def test_totals_that_do_not_add_up(spark):
    orders = spark.createDataFrame(
        [("a", 2, 10.0, 10.0, 18.0), ("b", 2, 10.0, 10.0, 18.02), ("b", 2, 10.0, 10.0, 18.02),
         (None, 1, 3.0, 0.0, 2.5), ("d", None, 3.0, 0.0, 9.0)],
        "order_id string, quantity int, unit_price double, discount_pct float, total_amount double")
    assert [r[0] for r in _rows(order_quality.amount_mismatches(orders))] == ["b", "b", None]


def test_days_until_half_and_nine_tenths_are_shipped(spark):
    first = datetime.date(2024, 1, 31)
    rows = [(f"o{i}", first, first + datetime.timedelta(days=i)) for i in range(10)]
    rows += [rows[3], ("o3", first, None), ("late", first, None), ("may", datetime.date(2024, 5, 1), None)]
    orders = spark.createDataFrame(rows, "order_id string, order_date date, ship_date date")
    assert sorted(_rows(order_quality.days_to_ship(orders))) == [
        (datetime.date(2024, 1, 1), 11, 10, 4, 8), (datetime.date(2024, 5, 1), 1, 0, None, None)]


def test_revenue_by_status_and_profit(spark):
    june = datetime.date(2024, 6, 3)
    orders = spark.createDataFrame(
        [("P1", june, 2, 10.005, "SHIPPED"), ("P1", june, 1, None, "PENDING"), ("P2", june, 4, 1.0, None),
         ("P3", june, 1, 5.0, "SHIPPED")],
        "product_id string, order_date date, quantity int, total_amount double, order_status string")
    [month] = reports.monthly_revenue_by_status(orders).collect()
    assert month.asDict() == {
        "order_month": datetime.date(2024, 6, 1), "PENDING": None, "PROCESSING": None, "SHIPPED": 15.01,
        "DELIVERED": None, "CANCELLED": None, "RETURNED": None, "UNKNOWN": 1.0}
    products = spark.createDataFrame(
        [("P1", "Top", "Toys", 1.5), ("P2", "Book", "Books", 2.0), ("P3", "Pen", "Books", None)],
        "product_id string, product_name string, category string, cost double")
    assert _rows(reports.product_profit(orders, products)) == [
        ("P2", "Book", "Books", 4, 1.0, 8.0, -7.0), ("P1", "Top", "Toys", 2, 10.01, 3.0, 7.01),
        ("P3", "Pen", "Books", 1, 5.0, None, None)]
