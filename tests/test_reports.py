"""Report rows worked out by hand."""

import datetime

import pytest

from tessera.plans import reports

ORDER = ("product_id string, customer_id string, order_id string, order_date date, quantity int, "
         "discount_pct float, total_amount double, payment_method string, order_status string")


def _orders(spark, extra=()):
    may, june = datetime.date(2024, 5, 31), datetime.date(2024, 6, 1)
    return spark.createDataFrame([
        ("P1", "7", "a", may, 2, 0.0, 10.005, "card", "Shipped"),
        ("P1", "7", "b", june, 1, 10.0, None, "card", "Shipped"),
        ("P2", "8", "c", june, None, None, 0.1, None, "Returned"),
        ("P2", "8", "d", june, 4, 5.0, 0.2, "cash", "Shipped"), *extra], ORDER)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_reports_of_four_orders(spark):
    orders = _orders(spark)
    products = spark.createDataFrame([("P1", "Toys"), ("P2", "Books")],
                                     "product_id string, category string")
    # Half cents round away from zero; a missing amount counts as an order only.
    assert _rows(reports.revenue_by_category(orders, products)) == [
        ("Toys", 2, 3, 10.01, 10.01), ("Books", 2, 4, 0.3, 0.15)]
    assert _rows(reports.monthly_revenue(orders)) == [
        (datetime.date(2024, 5, 1), 1, 2, 10.01), (datetime.date(2024, 6, 1), 3, 5, 0.3)]
    assert _rows(reports.status_breakdown(orders)) == [
        ("Shipped", 3, 75.0, 10.21), ("Returned", 1, 25.0, 0.1)]
    assert _rows(reports.buyer_segments(orders)) == [("Occasional Buyer", 2, 5.15)]
    assert _rows(reports.discount_impact(orders)) == [
        ("card", 2, 5.0, 10.01, 10.01), ("cash", 1, 5.0, 0.2, 0.2)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_an_amount_beyond_decimals_leaves_other_groups_exact(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        huge = ("P1", "9", "e", datetime.date(2024, 5, 2), 1, 0.0, 1e30, "card", "Shipped")
        months = _rows(reports.monthly_revenue(_orders(spark, [huge])))
        assert [r[3] for r in months] == [1e30, 0.3]
        assert _rows(reports.buyer_segments(_orders(spark, [huge])))[1][2] == 1e30
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
