"""Joins, aggregates and top-k operators on small inline tables."""

from pyspark.sql import functions as F

from tessera.operators import relational as R


def _loans(spark):
    """Readers and the fines on their loans: one reader has two loans, one has a
    loan without a fine, one has none, and one loan has no known reader."""
    readers = spark.createDataFrame([(11, "Ines"), (12, "Omar"), (13, "Yuki")],
                                    "id long, name string")
    loans = spark.createDataFrame([(11, 4), (11, 9), (12, None), (99, 2)], "reader long, fine long")
    return readers, loans


def test_joins(spark):
    readers, loans = _loans(spark)
    on = readers.id == loans.reader
    assert R.join_inner(readers, loans, on).count() == 3
    assert R.join_left(readers, loans, on).count() == 4
    assert [r.name for r in R.without_match(readers, loans, on).collect()] == ["Yuki"]
    missing = R.missing_measure(readers, loans, on, "fine")
    assert sorted(r.name for r in missing.collect()) == ["Omar", "Yuki"]


def test_dimension_left_join_equals_left_join(spark):
    readers, loans = _loans(spark)
    got = R.dimension_left_join(readers, loans, F.col("id"), "reader", ["fine"])
    plain = readers.join(loans, readers.id == loans.reader, "left").select("id", "name", "fine")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_named_totals_and_foreign_keys(spark):
    readers, loans = _loans(spark)
    totals = R.named_totals(loans, readers, "reader", F.col("id"), "fine", "total", ["name"])
    assert sorted((r.name, r.total) for r in totals.collect()) == [("Ines", 13), ("Omar", None)]
    assert R.enforce_foreign_key(loans, readers, "reader", F.col("id")).count() == 3


def test_join_cast_key(spark):
    left = spark.createDataFrame([(7, "x")], "k int, a string")
    right = spark.createDataFrame([("7", 1), ("007", 2)], "t string, b int")
    assert [r.b for r in R.join_cast_key(left, right, "k", "t").collect()] == [1]


def test_aggregates(spark):
    trips = spark.createDataFrame([("bus", "am", 3), ("bus", "pm", None), ("tram", "am", 8),
                                   ("tram", "pm", -2)], "line string, half string, delay long")
    totals = {r.line: r[1] for r in R.total_by_key(trips, "line", "delay").collect()}
    assert totals == {"bus": 3, "tram": 6}
    means = {r.half: r.average for r in R.average_by_key(trips, "half", "delay").collect()}
    assert means == {"am": 5.5, "pm": -2.0}
    assert [tuple(r) for r in R.top_by_total(trips, "line", "delay").collect()] == [("tram", 6)]
    stats = R.global_stats(trips, "delay").collect()[0]
    assert (stats.n_rows, stats.min) == (4, -2)


def test_duplicates_and_singletons(spark):
    plates = spark.createDataFrame([(p,) for p in ["K1", "K2", "K3", "K2", "K2"]], "plate string")
    assert [tuple(r) for r in R.duplicate_keys(plates, "plate").collect()] == [("K2", 3)]
    assert sorted(r.plate for r in R.singleton_keys(plates, "plate").collect()) == ["K1", "K3"]


def test_filters_and_limits(spark):
    nums = spark.range(1, 101).withColumnRenamed("id", "n")
    evens = R.filter_rows(nums.where("n <= 10"), F.col("n") % 2 == 0)
    assert [r.n for r in evens.orderBy("n").collect()] == [2, 4, 6, 8, 10]
    last = R.last_k(nums, [F.col("n")], [F.col("n").desc()], 10)
    assert [r.n for r in last.collect()] == list(range(91, 101))
    assert [r.n for r in R.top_k(nums, [F.col("n").desc()], 3).collect()] == [100, 99, 98]
    derived = R.derive_columns(nums.where("n <= 3"), {"sq": F.col("n") * F.col("n")})
    assert [r.sq for r in derived.orderBy("n").collect()] == [1, 4, 9]


def test_rows_at_minimum_keeps_ties(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "k string, d long")
    assert sorted(r.k for r in R.rows_at_minimum(df, "d").collect()) == ["a", "b"]


def test_attach_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "item_id long")
    names = spark.createDataFrame([(1, "One"), (2, None)], "item_id long, title string")
    got = {r.item_id: r.title for r in R.attach_labels(df, names, "item_id", "title",
                                                        "Movie ID ").collect()}
    assert got == {1: "One", 2: None, 3: "Movie ID 3"}


def test_union_and_project(spark):
    a = spark.createDataFrame([(1, "x")], "a long, b string")
    b = spark.createDataFrame([("y", 2)], "b string, a long")
    assert R.union_all(a, b, a).count() == 3
    assert R.project(a, keep=["a", "b"], rename={"a": "z"}, drop=["b"]).columns == ["z"]


def test_dedupe_impute_filter_inline(spark):
    from tessera.operators import cleaning as C
    trees = spark.createDataFrame([(1, "oak", 10), (2, "oak", 10), (3, None, 50), (4, "elm", None)],
                                  "id long, kind string, height long")
    out = C.dedupe_impute_filter(trees, ["kind", "height"], "height", {"kind": "?"},
                                 F.col("height") > 20)
    # The mean of 10 and 50 fills the elm's height; one oak stays but is too low.
    assert sorted(tuple(r) for r in out.collect()) == [(3, "?", 50), (4, "elm", 30)]
