"""Item similarity jobs over the ratings table and its titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import relational as R
from tessera.operators import similarity as S
from tessera.session import run_folder
from tessera.sources.files import read_delimited
from tessera.sources.tables import RATINGS_SCHEMA, TITLES_SCHEMA, load
from tessera.sources.versions import publish_version, read_version

# The item whose neighbours the similarity run lists, and the thresholds
# (both strict) that make a pair strong.
CHOSEN_ITEM = 1
MIN_SCORE = 0.97
MIN_SUPPORT = 50

# Title shown for an item that the title catalog lacks, followed by its id.
TITLE_FALLBACK = "Movie ID "


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "ratings", RATINGS_SCHEMA)


def titles(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "titles", TITLES_SCHEMA)


def ratings_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Ratings from tab-separated text."""
    return read_delimited(spark, path, RATINGS_SCHEMA, "\t")


def titles_from_text(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Titles from pipe-separated text in its own encoding."""
    return read_delimited(spark, path, TITLES_SCHEMA, "|", encoding)


def co_rated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of items rated by the same user, with both ratings."""
    return S.co_rated_pairs(ratings(spark, folder))


def item_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity and co-rating count for every co-rated item pair."""
    return S.item_cosine(ratings(spark, folder))


def similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """All strong pairs that hold the chosen item, scored from the ratings of
    that item's raters only."""
    scored = S.score_pairs(S.pairs_with_item(ratings(spark, folder), CHOSEN_ITEM))
    return S.strong_pairs(scored, MIN_SCORE, MIN_SUPPORT)


def top_similar_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """For every item, its ten most similar items among strong pairs."""
    r = S.supportable_ratings(ratings(spark, folder), MIN_SUPPORT)
    strong = S.strong_pairs(S.item_cosine(r), MIN_SCORE, MIN_SUPPORT)
    return S.top_similar_per_item(strong, 10)


def item_rating_counts_named(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ratings per item with the item's title or a placeholder."""
    counts = R.count_by_key(ratings(spark, folder), "item_id", "n_ratings")
    named = R.attach_labels(counts, titles(spark, folder), "item_id", "title", TITLE_FALLBACK)
    return named.select("item_id", "title", "n_ratings")


def similarity_run(ratings_df: DataFrame, titles_df: DataFrame, item_id: int, out_dir: str,
                   min_score: float = MIN_SCORE, min_support: int = MIN_SUPPORT,
                   k: int = 10) -> DataFrame:
    """Whole similarity job: score every co-rated pair, save them as table
    ``pairs`` and the strong pairs of ``item_id`` as table ``item=<id>``, and
    return its k best partners with their titles (similar_item_id, title,
    score, strength).

    A rerun replaces both tables together: they are the current version at
    ``out_dir`` (see ``tessera.sources.versions``).  The saved pairs are read
    back for the one-item filter, so the filter is pushed into the Parquet scan
    instead of re-running the pairing.
    """
    spark = ratings_df.sparkSession
    item = f"item={item_id}"
    publish_version(spark, out_dir, {
        "pairs": lambda done: S.item_cosine(ratings_df),
        item: lambda done: S.similar_items(done["pairs"], item_id, min_score, min_support, k=None)})
    best = R.top_k(read_version(spark, out_dir)[item],
                   [F.col("score").desc(), F.col("similar_item_id")], k)
    named = _named(best, titles_df)
    return named.select("similar_item_id", "title", "score", "strength") \
        .orderBy(F.col("score").desc(), F.col("similar_item_id"))


def _named(best: DataFrame, titles_df: DataFrame) -> DataFrame:
    t = titles_df.select(F.col("item_id").alias("similar_item_id"), "title")
    return R.attach_labels(best, t, "similar_item_id", "title", TITLE_FALLBACK)


def item_similarity_run(spark: SparkSession, folder: str) -> DataFrame:
    """The similarity job for the chosen item, writing under the shared folder."""
    return similarity_run(ratings(spark, folder), titles(spark, folder), CHOSEN_ITEM,
                          run_folder(spark, "item_similarity"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.

CO_RATED_PAIRS_SQL = """
SELECT a.user_id, a.item_id AS item1, b.item_id AS item2, a.rating AS rating1, b.rating AS rating2
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.item_id < b.item_id
"""

ITEM_COSINE_SQL = """
SELECT item1, item2,
       CASE WHEN sqrt(sxx) * sqrt(syy) <> 0 THEN sxy / (sqrt(sxx) * sqrt(syy)) ELSE 0.0 END
         AS score,
       num_pairs
FROM (SELECT a.item_id AS item1, b.item_id AS item2,
             CAST(sum(a.rating * b.rating) AS DOUBLE) AS sxy,
             CAST(sum(a.rating * a.rating) AS DOUBLE) AS sxx,
             CAST(sum(b.rating * b.rating) AS DOUBLE) AS syy, count(*) AS num_pairs
      FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.item_id < b.item_id
      GROUP BY 1, 2)
"""

SIMILAR_ITEMS_SQL = f"""
SELECT * FROM ({ITEM_COSINE_SQL})
WHERE (item1 = {CHOSEN_ITEM} OR item2 = {CHOSEN_ITEM}) AND score > {MIN_SCORE}
  AND num_pairs > {MIN_SUPPORT}
"""

TOP_SIMILAR_PER_ITEM_SQL = f"""
WITH strong AS (SELECT * FROM ({ITEM_COSINE_SQL})
                WHERE score > {MIN_SCORE} AND num_pairs > {MIN_SUPPORT}),
both_ways AS (SELECT item1 AS item_id, item2 AS similar_item_id, score, num_pairs FROM strong
              UNION ALL
              SELECT item2, item1, score, num_pairs FROM strong)
SELECT item_id, similar_item_id, score, num_pairs FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, similar_item_id) AS rn
  FROM both_ways) WHERE rn <= 10
"""

ITEM_RATING_COUNTS_NAMED_SQL = """
SELECT r.item_id, CASE WHEN t.item_id IS NULL THEN 'Movie ID ' || r.item_id ELSE t.title END
         AS title, r.n_ratings
FROM (SELECT item_id, count(*) AS n_ratings FROM ratings GROUP BY item_id) r
LEFT JOIN titles t ON r.item_id = t.item_id
"""

ITEM_SIMILARITY_RUN_SQL = f"""
SELECT CASE WHEN item1 = {CHOSEN_ITEM} THEN item2 ELSE item1 END AS similar_item_id,
       CASE WHEN t.item_id IS NULL
            THEN 'Movie ID ' || CASE WHEN item1 = {CHOSEN_ITEM} THEN item2 ELSE item1 END
            ELSE t.title END AS title,
       score, num_pairs AS strength
FROM ({SIMILAR_ITEMS_SQL}) s
LEFT JOIN titles t ON t.item_id = CASE WHEN item1 = {CHOSEN_ITEM} THEN item2 ELSE item1 END
ORDER BY score DESC, similar_item_id LIMIT 10
"""
