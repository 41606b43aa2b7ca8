"""Token jobs over the server log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import text as T
from tessera.sources.tables import load


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "server_log")


def log_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every server log line split into tokens at single blanks."""
    return T.split_words(_log(spark, folder), "line", ["line_no"])


def log_word_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Every log token with its length in characters."""
    return T.word_lengths(_log(spark, folder), "line", ["line_no"])


def error_words(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased tokens of the log lines that start with ERROR."""
    return T.error_words(_log(spark, folder), "line", ["line_no"])


def log_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each non-empty token occurs across the server log."""
    return T.word_counts(_log(spark, folder), "line")


_TOKENS = """
SELECT line_no, CAST(pos - 1 AS INTEGER) AS pos, parts[pos] AS token
FROM (SELECT line_no, string_split(line, ' ') AS parts FROM server_log),
     LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS pos)
"""

LOG_TOKENS_SQL = _TOKENS

LOG_WORD_LENGTHS_SQL = f"""
SELECT line_no, pos, token, CAST(length(token) AS INTEGER) AS length FROM ({_TOKENS})
"""

ERROR_WORDS_SQL = f"""
SELECT t.line_no, t.pos, upper(t.token) AS word FROM ({_TOKENS}) t
JOIN server_log s ON s.line_no = t.line_no WHERE starts_with(s.line, 'ERROR')
"""

LOG_WORD_COUNTS_SQL = f"""
SELECT token, count(*) AS n FROM ({_TOKENS}) WHERE token <> '' GROUP BY token
"""
