"""Predicted ratings and recommended items, learnt from earlier ratings.

A rating is estimated as the overall mean plus how far the item and the user
usually lie from it, each drawn toward zero while it has few ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import run_folder, write_and_reread
from tessera.sources.tables import RATINGS_SCHEMA, load

#: Start of 2024 in UTC: earlier ratings are learnt from, later ones predicted.
SPLIT_AT = 1_704_067_200
#: An offset counts as if so many further ratings had lain at the mean.
CAUTION = 5
#: Items are ranked in blocks of offsets that agree to about so fine a part.
RANK_STEPS = 1_000
#: The lowest and the highest rating.
SCALE = (1.0, 5.0)


def _offset(value: F.Column) -> F.Column:
    return F.sum(value) / (F.count(F.lit(1)) + CAUTION)


def learn_offsets(past: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """(item_id, item_offset), (user_id, user_offset) and the mean rating."""
    mean = past.agg(F.avg("rating")).first()[0] or sum(SCALE) / 2
    items = write_and_reread(past.groupBy("item_id").agg(
        _offset(F.col("rating") - mean).alias("item_offset")), "item-offsets")
    users = past.join(items, "item_id").groupBy("user_id").agg(
        _offset(F.col("rating") - mean - F.col("item_offset")).alias("user_offset"))
    return items, write_and_reread(users, "user-offsets"), mean


def predicted(pairs: DataFrame, items: DataFrame, users: DataFrame, mean: float) -> DataFrame:
    """``pairs`` with an estimate on the rating scale; an unknown user or item
    counts as average."""
    estimate = (F.lit(mean) + F.coalesce("item_offset", F.lit(0.0))
                + F.coalesce("user_offset", F.lit(0.0)))
    return (pairs.join(items, "item_id", "left").join(users, "user_id", "left")
            .withColumn("predicted", F.greatest(F.lit(SCALE[0]), F.least(F.lit(SCALE[1]), estimate))).drop("item_offset", "user_offset"))


def ranked_items(items: DataFrame) -> DataFrame:
    """Items with their place (from 1) by falling offset.  Ranks are counted
    inside blocks of similar offsets, and the sizes of the blocks before, of
    which there are a few thousand at most, are added."""
    blocks = items.withColumn("block", F.floor(-F.col("item_offset") * RANK_STEPS))
    before = blocks.groupBy("block").count().select("block", (F.sum("count").over(
        Window.orderBy("block")) - F.col("count")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("block").orderBy(F.desc("item_offset"), "item_id"))
    return blocks.join(before, "block").select(
        "item_id", (F.col("before") + inside).alias("place"))


def recommend(past: DataFrame, items: DataFrame, users: DataFrame, mean: float,
              n: int = 10) -> DataFrame:
    """For each user the ``n`` best items that they have not rated.

    A user's estimates order items as the items' offsets do.  The best unrated
    ones are therefore the first gaps in the places of the user's rated items,
    and they lie within ``n`` places more than the user has rated.
    """
    ranks = write_and_reread(ranked_items(items), "item-places")
    rated = past.select("user_id", "item_id").distinct().join(ranks, "item_id")
    by_place = Window.partitionBy("user_id").orderBy("place")
    last = F.coalesce(F.lag("place").over(by_place), F.lit(0))
    gaps = rated.select("user_id", (last + 1).alias("first"), (F.col("place") - 1).alias("last"))
    tail = rated.groupBy("user_id").agg((F.max("place") + 1).alias("first")).withColumn(
        "last", F.col("first") + n - 1)
    free = gaps.union(tail).where(F.col("last") >= F.col("first")).select(
        "user_id", F.explode(F.sequence("first", F.least("last", F.col("first") + n - 1))).alias("place"))
    best = free.withColumn("position", F.row_number().over(by_place)).where(F.col("position") <= n)
    return predicted(best.join(ranks, "place").select("user_id", "item_id", "position"),
                     items, users, mean)


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings given from 2024 on beside their estimates from earlier ones.
    Ten recommended items per user are written to the shared work folder."""
    ratings = load(spark, folder, "ratings", RATINGS_SCHEMA)
    past = ratings.where(F.col("rated_at") < SPLIT_AT)
    items, users, mean = learn_offsets(past)
    recommend(past, items, users, mean).write.parquet(run_folder(spark, "recommendations"))
    later = ratings.where(F.col("rated_at") >= SPLIT_AT).groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "rating"))["rating"].alias("rating"))
    return predicted(later, items, users, mean).select("user_id", "item_id", "rating", "predicted")
