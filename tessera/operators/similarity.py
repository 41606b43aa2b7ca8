"""Item-to-item cosine similarity over sparse (user, item, rating) rows.

Scores follow the co-rating definition: for a pair of items, x and y run
over the ratings of the users who rated both, and

    score = sum(x * y) / (sqrt(sum(x * x)) * sqrt(sum(y * y)))

(0 when the denominator is 0), with no mean-centring.  Repeated
(user, item) rows are not merged: each copy pairs on its own.

Pairs come from an equi-join of the ratings with themselves on the user
with ``item1 < item2`` as a residual condition, and are folded by a
partial-then-final aggregation of integer sums.  The ratings of very active
users are dealt into blocks, and each pair of blocks is a join key of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.windows import top_per_group

#: About how many ratings of one user form a block.
BLOCK_ROWS = 2000


def co_rated_pairs(ratings: DataFrame, user: str = "user_id", item: str = "item_id",
                   rating: str = "rating") -> DataFrame:
    """Every pair of rating rows of one user with ``item1 < item2``."""
    dealt = _in_blocks(ratings.select(F.col(user).alias("user_id"), F.col(item).alias("item"),
                                      F.col(rating).alias("rating")))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = dealt.select("user_id", F.col("block").alias("block1"), every_block.alias("block2"),
                     F.col("item").alias("item1"), F.col("rating").alias("rating1"))
    b = dealt.select("user_id", every_block.alias("block1"), F.col("block").alias("block2"),
                     F.col("item").alias("item2"), F.col("rating").alias("rating2"))
    # A sort-merge join pairs in parallel across the join keys.  A broadcast
    # join would pair everything inside the tasks of the scan.
    pairs = a.join(b.hint("merge"), ["user_id", "block1", "block2"], "inner") \
        .where(F.col("item1") < F.col("item2"))
    return pairs.select("user_id", "item1", "item2", "rating1", "rating2")


def _in_blocks(ratings: DataFrame) -> DataFrame:
    """Ratings with their block and the number of blocks of their user."""
    per_user = ratings.groupBy("user_id").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    return ratings.join(per_user, "user_id").withColumn(
        "block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Cosine score and co-rating count per (item1, item2) of co-rated rows."""
    x, y = F.col("rating1").cast("long"), F.col("rating2").cast("long")
    sums = pairs.groupBy("item1", "item2").agg(
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"),
        F.count(F.lit(1)).alias("num_pairs"))
    den = F.sqrt(F.col("sxx").cast("double")) * F.sqrt(F.col("syy").cast("double"))
    score = F.when(den != 0, F.col("sxy").cast("double") / den).otherwise(F.lit(0.0))
    return sums.select("item1", "item2", score.alias("score"), "num_pairs")


def item_cosine(ratings: DataFrame, user: str = "user_id", item: str = "item_id",
                rating: str = "rating") -> DataFrame:
    """Cosine similarity and co-rating count for every co-rated item pair."""
    return score_pairs(co_rated_pairs(ratings, user, item, rating))


def strong_pairs(scored: DataFrame, min_score: float = 0.97, min_support: int = 50) -> DataFrame:
    """Pairs with score above ``min_score`` and more than ``min_support``
    co-ratings (both strict)."""
    return scored.where((F.col("score") > min_score) & (F.col("num_pairs") > min_support))


def supportable_ratings(ratings: DataFrame, min_support: int, user: str = "user_id",
                        item: str = "item_id") -> DataFrame:
    """Ratings of items that can reach more than ``min_support`` co-ratings.

    A pair's co-rating count is at most the item's row count times the
    largest number of copies any user has of one item, so items at or
    below ``min_support`` by that bound can be dropped before the quadratic
    pairing without changing any strong pair.
    """
    copies = ratings.groupBy(user, item).agg(F.count(F.lit(1)).alias("_copies"))
    most_copies = copies.agg(F.max("_copies")).scalar()
    per_item = copies.groupBy(item).agg(F.sum("_copies").alias("_rows"))
    keep = per_item.where(F.col("_rows") * most_copies > min_support).select(item)
    return ratings.join(keep, item, "left_semi")


def pairs_with_item(ratings: DataFrame, item_id: int, user: str = "user_id",
                    item: str = "item_id", rating: str = "rating") -> DataFrame:
    """Co-rated rows of the pairs that contain one item, oriented so that
    ``item1 < item2``.  Linear in the ratings of the item's raters."""
    anchor = ratings.where(F.col(item) == item_id).select(
        F.col(user).alias("user_id"), F.col(rating).alias("r_anchor"))
    others = ratings.where(F.col(item) != item_id).select(
        F.col(user).alias("user_id"), F.col(item).alias("other"), F.col(rating).alias("r_other"))
    rows = anchor.join(others, "user_id", "inner")
    low = F.col("other") < item_id
    return rows.select(
        "user_id",
        F.when(low, F.col("other")).otherwise(F.lit(item_id)).cast("long").alias("item1"),
        F.when(low, F.lit(item_id)).otherwise(F.col("other")).cast("long").alias("item2"),
        F.when(low, F.col("r_other")).otherwise(F.col("r_anchor")).alias("rating1"),
        F.when(low, F.col("r_anchor")).otherwise(F.col("r_other")).alias("rating2"))


def similar_items(scored: DataFrame, item_id: int, min_score: float = 0.97,
                  min_support: int = 50, k: int | None = 10) -> DataFrame:
    """Strong pairs holding ``item_id`` on either side as (similar_item_id,
    score, strength), best first; ``k=None`` keeps them all."""
    kept = strong_pairs(scored.where((F.col("item1") == item_id) | (F.col("item2") == item_id)),
                        min_score, min_support)
    out = kept.select(
        F.when(F.col("item1") == item_id, F.col("item2")).otherwise(F.col("item1"))
        .alias("similar_item_id"), "score", F.col("num_pairs").alias("strength"))
    out = out.orderBy(F.col("score").desc(), F.col("similar_item_id"))
    return out.limit(k) if k is not None else out


def top_similar_per_item(strong: DataFrame, k: int = 10) -> DataFrame:
    """For every item in a strong pair, its k best partners (ties broken by
    the partner's id); each pair counts for both of its items."""
    # Both orientations come from one pass over the strong pairs (an explode,
    # not a union that would score the pairs twice).
    sides = F.explode(F.array(
        F.struct(F.col("item1").alias("item_id"), F.col("item2").alias("similar_item_id")),
        F.struct(F.col("item2").alias("item_id"), F.col("item1").alias("similar_item_id"))))
    both = strong.select(sides.alias("_side"), "score", "num_pairs") \
        .select("_side.item_id", "_side.similar_item_id", "score", "num_pairs")
    return top_per_group(both, "item_id", [F.col("score").desc(), F.col("similar_item_id")], k)
