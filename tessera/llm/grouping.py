"""Helpers for keeping one document of each group and for dropping documents.

A document is addressed by its id and a hash of its text.  Rows that agree in
both are repeats of each other and share every decision, so a table with
repeated or missing ids needs no other row number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import write_and_reread


def text_key(text: Column) -> Column:
    """A 64-bit hash that, beside the id, tells documents apart."""
    return F.xxhash64(text)


def id_order(id_col: str) -> list[Column]:
    """Sort keys that put the smallest id first and null last."""
    return [F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id")]


def _same_document(docs: DataFrame, marks: DataFrame, id_col: str, text_col: str) -> Column:
    return docs[id_col].eqNullSafe(marks["id"]) & (text_key(docs[text_col]) == marks["text_key"])


def drop_documents(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the documents that ``dropped`` names by id and text_key."""
    return docs.join(dropped, _same_document(docs, dropped, id_col, text_col), "left_anti")


def keep_one_per_group(docs: DataFrame, members: DataFrame, id_col: str,
                       text_col: str) -> DataFrame:
    """``docs`` with only the smallest id of each group in ``members``.

    ``members`` holds id, text_key and group for every row of the groups.
    Documents in no group stay.  If the row that stays is repeated (same id
    and text), one of the repeats stays.
    """
    keys = members.groupBy("group", "id", "text_key").agg(F.count("*").alias("repeats"))
    first = keys.groupBy("group").agg(
        F.min(F.struct(*id_order("id"), "text_key")).alias("first"))
    marks = write_and_reread(
        keys.join(first, "group").select(
            "id", "text_key", "repeats",
            (F.struct(*id_order("id"), "text_key") == F.col("first")).alias("stays"))
        .where("not stays or repeats > 1"), "group-marks")
    kept = drop_documents(docs, marks, id_col, text_col)
    repeated = marks.where("stays")
    if repeated.isEmpty():
        return kept
    columns = F.struct(*[docs[c] for c in docs.columns])
    one = (docs.join(repeated, _same_document(docs, repeated, id_col, text_col), "left_semi")
           .groupBy(docs[id_col], text_key(docs[text_col]))
           .agg(F.any_value(columns).alias("kept_row")).select("kept_row.*"))
    return kept.union(one)
