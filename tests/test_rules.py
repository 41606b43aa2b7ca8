"""Per-value cleaning rules on hand-picked dirty values."""

import datetime

import pytest
from pyspark.sql import functions as F

from tessera.functions import parsing as P
from tessera.operators import cleaning as C


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r.y for r in df.select("i", fn(F.col("x")).alias("y")).orderBy("i").collect()]


def test_null_tokens(spark):
    got = apply(spark, P.null_tokens, [" x ", " N/A ", "na", "", "NA", "Null", "NAN", "\tx ", None])
    assert got == ["x", None, None, None, "NA", "Null", "NAN", "\tx", None]


def test_parse_date(spark):
    d = datetime.date
    got = apply(spark, P.parse_date, [
        "2022-11-05", "2022/11/05", "11-05-2022", "11/05/2022", "25-12-2022", "25/12/2022",
        "2022-02-30", "2022-1-5", "03-04-2023", "2022-11-05 10:00", "2022-11-05\t", None])
    assert got == [d(2022, 11, 5)] * 4 + [d(2022, 12, 25), None, None, None, d(2023, 3, 4),
                                         None, None, None]


def test_parse_boolean(spark):
    got = apply(spark, P.parse_boolean, ["yes", "Y", "1", "No", "false", "0", "maybe", "T",
                                          "Yes\t", None])
    assert got == [True, True, True, False, False, False, None, None, None, None]


def test_parse_money(spark):
    vals = ["$2,500.75", "1,250", "19,90", "1.234,56", "-5.00", "free", " 7 ", "1e2", "NaN",
            "12..5", None]
    assert apply(spark, lambda c: P.parse_money(c, decimal_comma=True), vals) == \
        [2500.75, 1250.0, 19.9, None, -5.0, None, 7.0, 100.0, None, None, None]
    assert apply(spark, P.parse_money, vals)[2] is None


def test_parse_int(spark):
    got = apply(spark, P.parse_int, ["007", "3.9", "-0.5", "2.0", "XYZ", "1e2", "1,000",
                                      "2147483648", "-2147483648", " 5\t", "+4", "3.", None])
    assert got == [7, 3, 0, 2, None, None, None, None, -2147483648, 5, 4, None, None]


def test_parse_weight(spark):
    got = apply(spark, P.parse_weight, ["2.5kg", "2.5 kg", "-2.5", "1,5", "?", "1.2.3", None])
    assert got == [2.5, 2.5, 2.5, 15.0, None, None, None]


def test_clean_email(spark):
    got = apply(spark, P.clean_email, ["Ana@Example.COM", "a@@b.com", "a@b", "a.b.com",
                                        "a@b.com\t", "ü@b.com", "a@b.com x", None])
    assert got == ["ana@example.com"] + [None] * 7


def test_clean_phone(spark):
    got = apply(spark, P.clean_phone, ["(555) 010-2030", "123456789", "1234567890123456",
                                        "+1 555 010 2030", None])
    assert got == ["5550102030", None, None, "15550102030", None]


def test_country_aliases(spark):
    got = apply(spark, lambda c: P.map_values(c, P.COUNTRY_ALIASES),
                ["US", "U.S.A.", "United States", "us", "USA\t", "Canada", None])
    assert got == ["USA", "USA", "USA", "us", "USA\t", "Canada", None]


def test_title_case(spark):
    got = apply(spark, lambda c: P.title_case(c, strip_quotes=True),
                ['"usb-c HUB"', "usb-c 4K TV", "a  b", "ñandú grande", None])
    assert got == ["Usb-c Hub", "Usb-c 4k Tv", "A  B", "Ñandú Grande", None]


def test_patterns_and_lists(spark):
    assert apply(spark, lambda c: P.require_pattern(c, P.PRODUCT_ID_PATTERN),
                 ["P12", "P007", "p12", "P", "P-12", "BADID", "P12\t"]) == \
        ["P12", "P007", None, None, None, None, None]
    assert apply(spark, lambda c: P.require_values(F.upper(c), P.ORDER_STATUSES),
                 ["shipped", "CANCELED", "lost", "Delivered"]) == \
        ["SHIPPED", None, None, "DELIVERED"]


def test_ranges_and_clamp(spark):
    assert apply(spark, lambda c: P.require_range(c, lo=0, lo_inclusive=False),
                 [0, 1, -1, None], "int") == [None, 1, None, None]
    assert apply(spark, lambda c: P.require_range(c, 0, 100), [0.0, 100.0, 100.5, -5.0],
                 "double") == [0.0, 100.0, None, None]
    assert apply(spark, lambda c: P.clamp_min(c, 0), [-5, 3, None], "int") == [0, 3, None]


def test_date_order(spark):
    d = datetime.date
    df = spark.createDataFrame([(d(2024, 1, 2), d(2024, 1, 2)), (d(2024, 1, 2), d(2024, 1, 1)),
                                (None, d(2024, 1, 1)), (d(2024, 1, 1), None)], "a date, b date")
    got = [r.b for r in C.require_date_order(df, "a", "b").collect()]
    assert got == [d(2024, 1, 2), None, None, None]


def test_rules_hold_with_ansi_on_and_off(spark):
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        assert apply(spark, P.parse_int, ["XYZ", "3.9"]) == [None, 3]
        assert apply(spark, P.parse_date, ["2022-02-30"]) == [None]
    spark.conf.set("spark.sql.ansi.enabled", "true")


def test_fill_mean_truncates_and_keeps_all_null(spark):
    df = spark.createDataFrame([(1, 30), (2, 35), (3, None)], "id int, p int")
    assert [r.p for r in C.fill_mean(df, "p").orderBy("id").collect()] == [30, 35, 32]
    empty = spark.createDataFrame([(1, None)], "id int, p int")
    assert C.fill_mean(empty, "p").collect()[0].p is None


def test_deduplicate_is_deterministic(spark):
    df = spark.createDataFrame([("1", "b", None), ("1", "a", "z"), ("1", "a", None),
                                (None, "x", "y"), (None, "w", "y")], "k string, a string, b string")
    got = sorted(C.deduplicate(df, "k").collect(), key=lambda r: str(r.k))
    assert [tuple(r) for r in got] == [("1", "a", "z"), (None, "w", "y")]
    for n in (1, 3, 7):
        again = C.deduplicate(df.repartition(n), "k").collect()
        assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)


@pytest.mark.parametrize("tokens", [None, ["X"]])
def test_normalize_nulls_touches_only_text(spark, tokens):
    df = spark.createDataFrame([(" X ", 1)], "s string, n int")
    row = C.normalize_nulls(df, tokens).collect()[0]
    assert row.n == 1 and (row.s == "X" if tokens is None else row.s is None)
