"""Rules checked against plain-Python statements of the same rules on many
generated texts, and results that do not depend on partitioning."""

import datetime
import random
import re

from pyspark.sql import functions as F

from tessera.functions import parsing as P
from tessera.plans import retail
from tests.duckdb_check import data_dir

ALPHABET = "0123456789" * 3 + "+-.,$ \t/eExXaP"


def _texts(seed, n=3000, max_len=12):
    rnd = random.Random(seed)
    out = [None, ""]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randrange(1, max_len))))
    return out


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r.y for r in df.select("i", fn(F.col("x")).alias("y")).orderBy("i").collect()]


def _edge(s):
    return re.fullmatch(r"[\x00-\x20]*(.*?)[\x00-\x20]*", s, re.S).group(1)


def py_int(s):
    if s is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(?:\.[0-9]+)?", _edge(s))
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def py_number(s):
    if s is None:
        return None
    m = re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", _edge(s))
    return float(m.group(0)) if m else None


def py_money(s, decimal_comma):
    if s is None:
        return None
    t = re.sub(r",(?=[0-9]{3})", "", s.replace("$", ""))
    if decimal_comma:
        t = re.sub(r"^([0-9]+),([0-9]{2})\Z", r"\1.\2", t)
    return py_number(t)


def py_date(s):
    if s is None:
        return None
    layouts = [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d"),
               (r"\d{2}-\d{2}-\d{4}", "%m-%d-%Y"), (r"\d{2}-\d{2}-\d{4}", "%d-%m-%Y"),
               (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y")]
    for shape, fmt in layouts:
        if re.fullmatch(shape, s, re.A):
            try:
                return datetime.datetime.strptime(s, fmt).date()
            except ValueError:
                continue
    return None


def test_integer_rule(spark):
    values = _texts(1)
    assert _apply(spark, P.parse_int, values) == [py_int(v) for v in values]


def test_number_and_money_rules(spark):
    values = _texts(2) + ["1,234.50", "$1,299.99", "399,99", "1.234,56", "12..5"]
    assert _apply(spark, P.parse_number, values) == [py_number(v) for v in values]
    assert _apply(spark, lambda c: P.parse_money(c, True), values) == \
        [py_money(v, True) for v in values]
    assert _apply(spark, P.parse_money, values) == [py_money(v, False) for v in values]


def test_date_rule(spark):
    rnd = random.Random(3)
    values = [None]
    for _ in range(3000):
        y, m, d = rnd.randrange(1990, 2030), rnd.randrange(0, 14), rnd.randrange(0, 33)
        layout = rnd.choice(["{y:04d}-{m:02d}-{d:02d}", "{y:04d}/{m:02d}/{d:02d}",
                             "{m:02d}-{d:02d}-{y:04d}", "{d:02d}-{m:02d}-{y:04d}",
                             "{m:02d}/{d:02d}/{y:04d}", "{d:02d}/{m:02d}/{y:04d}",
                             "{y}-{m}-{d}", "{y:04d}-{m:02d}-{d:02d} 10:00"])
        values.append(layout.format(y=y, m=m, d=d))
    assert _apply(spark, P.parse_date, values) == [py_date(v) for v in values]


def test_clean_orders_independent_of_partitioning(spark):
    folder = data_dir("odd")
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted(map(tuple, retail.clean_orders_query(spark, folder).collect()),
                              key=str))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_clean_orders_have_no_orphan_keys(spark):
    folder = data_dir("odd")
    customers, products, orders = retail.cleaned_tables(spark, folder)
    ids = customers.select(F.col("customer_id").cast("string").alias("customer_id"))
    assert orders.join(ids, "customer_id", "left_anti").count() == 0
    assert orders.join(products.select("product_id"), "product_id", "left_anti").count() == 0
    assert orders.groupBy("order_id").count().where("count > 1").count() == 0
