"""Tokens of text lines, cut at single blanks.

A line with k blanks (U+0020) gives k + 1 tokens, so leading, trailing and
doubled blanks give empty tokens; tabs and punctuation stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def blank_split(col: str):
    """The tokens of a text column as an array, empty tokens kept."""
    return F.split(F.col(col), " ", -1)


def split_words(df: DataFrame, col: str, keep: list[str] | None = None,
                pos: str = "pos", token: str = "token") -> DataFrame:
    """One row per token with its position in the line."""
    keep = keep or []
    return df.select(*keep, F.posexplode(blank_split(col)).alias(pos, token))


def word_lengths(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """Tokens with their length in characters (code points)."""
    return split_words(df, col, keep).withColumn("length", F.length("token"))


def error_words(df: DataFrame, col: str, keep: list[str] | None = None,
                prefix: str = "ERROR") -> DataFrame:
    """Upper-cased tokens of the lines that start with ``prefix`` (case
    matters, nothing may precede it)."""
    lines = df.where(F.col(col).startswith(prefix))
    return split_words(lines, col, keep, token="word").withColumn("word", F.upper("word"))


def word_counts(df: DataFrame, col: str) -> DataFrame:
    """Occurrences of each non-empty token; counted with a partial
    aggregation, so very frequent tokens are folded before the shuffle."""
    tokens = df.select(F.explode(blank_split(col)).alias("token")).where(F.col("token") != "")
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
