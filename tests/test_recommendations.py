"""Estimates and recommendations against a plain computation."""

import random

from pyspark.sql import functions as F

from tessera.plans import recommendations
from tests.duckdb_check import data_dir


def test_recommended_items_are_the_best_unrated_ones(spark):
    random.seed(3)
    rated = {(u, i): random.randint(1, 5) for u in range(12) for i in random.sample(range(30), 3 + 2 * u)}
    past = spark.createDataFrame([(u, i, r, 1) for (u, i), r in rated.items()],
                                 "user_id long, item_id long, rating int, rated_at long")
    items, users, mean = recommendations.learn_offsets(past)
    offset = {r.item_id: r.item_offset for r in items.collect()}
    found = {}
    for r in recommendations.recommend(past, items, users, mean).collect():
        found.setdefault(r.user_id, {})[r.position] = r.item_id
    for user in range(12):
        free = sorted((i for i in offset if (user, i) not in rated), key=lambda i: (-offset[i], i))
        assert [found.get(user, {})[p] for p in sorted(found.get(user, {}))] == free[:10]


def test_unknown_users_and_items_get_the_mean(spark):
    schema = "user_id long, item_id long, rating int, rated_at long"
    past = spark.createDataFrame([(1, 1, 2, 1), (1, 2, 4, 1)], schema)
    asked = spark.createDataFrame([(9, 9)], "user_id long, item_id long")
    assert recommendations.predicted(asked, *recommendations.learn_offsets(past)).first().predicted == 3.0
    none = recommendations.learn_offsets(past.limit(0))
    assert recommendations.predicted(asked, *none).first().predicted == 3.0


def test_estimates_are_on_the_scale_and_better_than_the_mean(spark):
    folder = data_dir("sf0.01")
    found = recommendations.predict_ratings(spark, folder).toPandas()
    past = spark.read.parquet(f"{folder}/ratings.parquet").where(f"rated_at < {recommendations.SPLIT_AT}")
    mean = past.agg(F.avg("rating")).first()[0]
    assert found["predicted"].between(1, 5).all()
    assert ((found["predicted"] - found["rating"]) ** 2).mean() <= 0.95 ** 2 * ((mean - found["rating"]) ** 2).mean()
