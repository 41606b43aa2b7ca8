"""Block-split window operators equal the plain per-key windows."""

import datetime
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import relational as R
from tessera.operators import windows as W


def _orders(spark, n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds about a third of the rows; some keys are null.
        key = "hot" if rnd.random() < 0.33 else rnd.choice(["a", "b", "c", None])
        day = datetime.date(2024, 1, 1) + datetime.timedelta(days=rnd.randrange(12))
        amount = None if rnd.random() < 0.15 else round(rnd.uniform(0, 100), 2)
        rows.append((f"o{i:04d}", key, day, amount))
    return spark.createDataFrame(rows, "id string, k string, d date, v double")


def _same(a, b, cols):
    ra = sorted((tuple(r[c] for c in cols) for r in a.collect()), key=str)
    rb = sorted((tuple(r[c] for c in cols) for r in b.collect()), key=str)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) < 1e-9
            else:
                assert u == v


def test_previous_and_change_match_plain_lag(spark):
    df = _orders(spark)
    w = Window.partitionBy("k").orderBy("d", "id")
    plain = df.withColumn("p", F.lag("v").over(w)).withColumn("c", F.col("v") - F.col("p"))
    got = W.previous_value(df, "k", "d", ["d", "id"], "v", "p")
    got = W.change_from_previous(got, "k", "d", ["d", "id"], "v", "c")
    _same(got, plain, ["id", "p", "c"])


def test_rolling_average_matches_plain_frame(spark):
    df = _orders(spark, seed=11)
    w = Window.partitionBy("k").orderBy("d", "id").rowsBetween(-6, 0)
    plain = df.withColumn("r", F.avg("v").over(w))
    _same(W.rolling_average(df, "k", "d", ["d", "id"], "v", 7, "r"), plain, ["id", "r"])
    w3 = Window.partitionBy("k").orderBy("d", "id").rowsBetween(-2, 0)
    _same(W.rolling_average(df, "k", "d", ["d", "id"], "v", 3, "r"),
          df.withColumn("r", F.avg("v").over(w3)), ["id", "r"])


def test_running_total_matches_range_frame(spark):
    df = _orders(spark, seed=3)
    w = Window.partitionBy("k").orderBy("d")
    _same(W.running_total(df, "k", "d", "v", "t"), df.withColumn("t", F.sum("v").over(w)),
          ["id", "t"])


def test_short_series_with_a_gap(spark):
    # Rows arrive out of order, and the third value is missing.
    df = spark.createDataFrame([("m", 4, 2.0), ("m", 1, 8.0), ("m", 3, None), ("m", 2, 5.0)],
                               "meter string, day int, used double")

    def column(frame):
        return [r.x for r in frame.orderBy("day").collect()]

    assert column(W.running_total(df, "meter", "day", "used", "x")) == [8, 13, 13, 15]
    assert column(W.previous_value(df, "meter", "day", ["day"], "used", "x")) == [None, 8, 5, None]
    assert column(W.change_from_previous(df, "meter", "day", ["day"], "used", "x")) == \
        [None, -3, None, None]
    assert column(W.rolling_average(df, "meter", "day", ["day"], "used", 2, "x")) == [8, 6.5, 5, 2]


def test_tied_dates_share_running_total(spark):
    df = spark.createDataFrame([("A", 1, 5.0), ("A", 1, 7.0), ("A", 2, None)],
                               "k string, d int, v double")
    got = sorted(r.t for r in W.running_total(df, "k", "d", "v", "t").collect())
    assert got == [12.0, 12.0, 12.0]


def _visits(spark):
    """Visits at minutes after midnight.  Client p pauses for exactly 30 minutes,
    then for 31, across an hour's end; no-one's visits count as one client."""
    minutes = [("p", 50), ("p", 80), ("p", 111), ("q", 111), (None, 5), (None, 400)]
    start = datetime.datetime(2023, 6, 30)
    return spark.createDataFrame(
        [(i, client, start + datetime.timedelta(minutes=m)) for i, (client, m) in enumerate(minutes)],
        "id long, client string, ts timestamp_ntz")


def test_session_breaks(spark):
    got = W.session_breaks(_visits(spark), "client", "ts", ["id"]).orderBy("id")
    assert [r.is_break for r in got.collect()] == [0, 0, 1, 0, 0, 1]


def test_top_per_group_exactly_one_on_ties(spark):
    df = spark.createDataFrame([("north", "w2", 7), ("north", "w1", 7), ("south", "w3", None),
                                ("south", "w4", -1)], "site string, well string, depth long")
    top = W.top_per_group(df, "site", [F.col("depth").desc_nulls_last(), F.col("well")], 1)
    assert sorted(r.well for r in top.collect()) == ["w1", "w4"]


def test_share_of_total(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3)], "k string, n long")
    assert {r.k: r.pct for r in W.share_of_total(df, "n").collect()} == {"a": 25.0, "b": 75.0}


def test_pivot_with_anchor(spark):
    df = spark.createDataFrame([(1, "rain", 3), (1, "rain", 4), (1, "snow", 9), (2, "snow", 5),
                                (3, "rain", 6)], "week int, kind string, mm long")
    wide = R.pivot_wide(df, "week", "kind", "mm", ["rain", "snow"], anchor="rain")
    # Week 2 has no rain and drops out.
    assert {r.week: (r.rain, r.snow) for r in wide.collect()} == {1: (7, 9), 3: (6, None)}


def test_cumulative_sum_matches_rows_frame(spark):
    df = _orders(spark, seed=21)
    w = Window.partitionBy("k").orderBy("d", "id").rowsBetween(Window.unboundedPreceding, 0)
    _same(W.cumulative_sum(df, "k", "d", ["d", "id"], "v", "s"),
          df.withColumn("s", F.sum("v").over(w)), ["id", "s"])


def test_sessions(spark):
    got = W.sessions(_visits(spark).where("client is not null"), "client", "ts", ["id"]).collect()
    assert sorted((r.client, r.session_no, r.rows) for r in got) == \
        [("p", 1, 2), ("p", 2, 1), ("q", 1, 1)]


def test_max_before_matches_global_window(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.randrange(1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long")
    plain = df.withColumn("m", F.max("v").over(
        Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)))
    got = W.max_before(df, F.floor(F.col("id") / 37), ["id"], "v", "m")
    _same(got, plain, ["id", "m"])
