"""Exact deduplication of texts by merging sorted digest runs in a tree.

Texts are equal when they are identical after every stretch of ASCII white
space is replaced by one space.  Each scan partition yields a run of text
digests.  In every round of the tree, ``fan_in`` neighbouring runs exchange
their entries and are merged: of equal texts, the entry with the smallest id
survives, together with the number of copies that it stands for.  A group of
copies is therefore folded inside its run before anything is shuffled, and
again in every round, so even a text that makes up a third of all rows never
meets in one task.

Entries are sorted and dealt out by a 64-bit digest, and they are merged only
when the SHA-256 and the byte length of the normalised texts agree as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.grouping import id_order, keep_one_per_group, text_key
from tessera.session import write_and_reread

WHITE_SPACE = r"[ \t\n\x0B\f\r]+"
ENTRY = ["digest", "sha", "n_bytes"]


def normalized(text: Column) -> Column:
    """The text with each stretch of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def text_digests(docs: DataFrame, id_col: str, text_col: str, runs: int) -> DataFrame:
    """One small row per document: id, digests of its text, and its run."""
    text = F.col("normal")
    return docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
        normalized(F.col(text_col)).alias("normal"),
    ).select(
        "id", "text_key", F.xxhash64(text).alias("digest"),
        F.unhex(F.sha2(text, 256)).alias("sha"), F.octet_length(text).alias("n_bytes"),
        F.monotonically_increasing_id().alias("row_no"),
        F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"))


def merge_runs(digests: DataFrame, fan_in: int, rounds: int) -> DataFrame:
    """Merge ``fan_in ** rounds`` runs into one: an entry per distinct text."""
    entries = digests.select(
        "run", *ENTRY, F.struct(*id_order("id"), "row_no").alias("first"),
        F.lit(1).cast("long").alias("copies"))
    for _ in range(rounds):
        entries = (entries.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                   .groupBy("run", *ENTRY)
                   .agg(F.min("first").alias("first"), F.sum("copies").alias("copies")))
    return entries.drop("run")


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      fan_in: int = 16, rounds: int = 2) -> DataFrame:
    """One row per row of ``docs``, with the copy of its text that stays.

    Returns id, text_key, row_no, keep_id, group_size, kept and text_sha256.
    Of equal texts, the row with the smallest id stays; a null id comes after
    all others, and of rows that repeat that id one stays.  A null text equals
    an empty one.  An empty table gives no rows.
    """
    digests = write_and_reread(
        text_digests(docs, id_col, text_col, fan_in ** rounds), "text-digests")
    merged = merge_runs(digests, fan_in, rounds)
    return digests.join(merged, ENTRY).select(
        "id", "text_key", "row_no", F.col("first.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row_no") == F.col("first.row_no")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents that stay, with the columns they came with."""
    copies = find_exact_copies(docs, id_col, text_col)
    members = copies.where("group_size > 1").select(
        "id", "text_key", F.col("text_sha256").alias("group"))
    return keep_one_per_group(docs, members, id_col, text_col)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_exact_copies(docs).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS h
    FROM documents
), ranked AS (
    SELECT doc_id, h, first_value(doc_id) OVER w AS keep_id,
           count(*) OVER (PARTITION BY h) AS group_size, row_number() OVER w = 1 AS kept
    FROM texts WINDOW w AS (PARTITION BY h ORDER BY doc_id NULLS LAST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT doc_id, keep_id, group_size, kept, h AS text_sha256 FROM ranked
"""
