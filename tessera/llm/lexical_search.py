"""Ranked lexical search of many queries over a whole corpus.

For a set of queries only their own terms matter, so each document is first
restricted to them.  Documents that then have the same term counts and the same
length norm get the same score from every query.  They form one class, which is
scored once and expanded into its members at the end.

Queries are answered in blocks.  A block is what the tasks hold in memory, so
any number of queries can be asked.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StructField, StructType)

from tessera.llm.udf import batch_udf
from tessera.llm.words import split_words
from tessera.session import write_and_reread

#: Distinct terms of a block of queries.  One query alone may have more.
BLOCK_TERMS = 500_000
#: Scores (documents times queries) that a task computes at once.
CELLS = 1 << 20
BAG = StructType([StructField("n", LongType()), StructField("terms", ArrayType(IntegerType())),
                  StructField("uses", ArrayType(IntegerType()))])


class QueryBlock:
    """Queries with their terms, which are numbered from 0."""

    def __init__(self):
        self.ids: list = []
        self.terms: dict[bytes, int] = {}
        self._uses: list[tuple[int, int, int]] = []

    def add(self, query_id: object, text: str | None) -> None:
        for term, uses in Counter(split_words((text or "").encode())).items():
            number = self.terms.setdefault(term, len(self.terms))
            self._uses.append((number, len(self.ids), uses))
        self.ids.append(query_id)

    def postings(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each term where its queries start, then the queries and the
        weight of the term in each."""
        term, query, uses = np.array(sorted(self._uses), np.int64).reshape(-1, 3).T
        starts = np.searchsorted(term, np.arange(len(self.terms) + 1))
        return starts, query, uses * weights[term]


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[QueryBlock]:
    """The distinct queries, a block at a time."""
    block = QueryBlock()
    for query_id, text in queries.select(id_col, text_col).distinct().toLocalIterator():
        block.add(query_id, text)
        if len(block.terms) >= BLOCK_TERMS:
            yield block
            block = QueryBlock()
    if block.terms:
        yield block


def term_bags(docs: DataFrame, terms: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """id, number of words, and which of ``terms`` each text has how often."""
    numbers = docs.sparkSession.sparkContext.broadcast(terms)

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number_of = numbers.value.get
        for texts in batches:
            sizes, ends, pairs = [], [0], []
            for text in texts.cast(pa.binary()):
                words = split_words(text.as_py())
                found = Counter(map(number_of, words))
                found.pop(None, 0)
                pairs += sorted(found.items())
                sizes.append(len(words))
                ends.append(len(pairs))
            flat = np.array(pairs, np.int32).reshape(-1, 2)
            lists = [pa.ListArray.from_arrays(ends, np.ascontiguousarray(c)) for c in flat.T]
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], BAG.names)

    return docs.select(F.col(id_col).alias("id"),
                       batch_udf(count_batches, BAG)(F.col(text_col)).alias("bag")).select("id", "bag.*")


def equal_bags(bags: DataFrame, top: int) -> DataFrame:
    """One row per class of documents with the same terms, uses and norm ``m``,
    with its ``top`` smallest ids: no query can return more of a class.

    Classes are dealt by a hash, and the columns behind it decide what is equal.
    """
    same = ["digest", "m", "terms", "uses"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy(F.col("id").asc_nulls_last()))
    return (bags.withColumn("digest", F.xxhash64("m", "terms", "uses"))
            .withColumn("place", place).where(F.col("place") <= top)
            .groupBy(*same).agg(F.min("id").alias("first_id"),
                                F.collect_list(F.struct("id")).alias("members"))
            .drop("digest"))


def class_scores(classes: pa.RecordBatch, postings: tuple[np.ndarray, ...], n_queries: int) -> np.ndarray:
    """The score of every class (row) for every query (column)."""
    starts, queries, weights = postings
    terms = np.asarray(classes["terms"].flatten())
    uses = np.asarray(classes["uses"].flatten()).astype(np.int64)
    row = np.repeat(np.arange(len(classes)), np.asarray(classes["terms"].value_lengths()))
    value = 1_000_000_000 * uses // (1000 * uses + 8 * np.asarray(classes["m"])[row])
    # One entry for each query that has the term.
    times = starts[terms + 1] - starts[terms]
    entry = np.repeat(np.arange(len(terms)), times)
    posting = np.arange(len(entry)) - np.repeat(np.cumsum(times) - times, times) + starts[terms][entry]
    scores = np.zeros(len(classes) * n_queries, np.int64)
    np.add.at(scores, row[entry] * n_queries + queries[posting], value[entry] * weights[posting])
    return scores.reshape(-1, n_queries)


def best_classes(found: pa.Table, top: int) -> pa.Table:
    """The ``top`` classes of each query; equal scores go by the first id."""
    found = found.sort_by([("query", "ascending"), ("score", "descending"), ("first_id", "ascending")])
    query = np.asarray(found["query"])
    return found.filter(np.arange(len(query)) - np.searchsorted(query, query) < top)


def search_classes(classes: DataFrame, block: QueryBlock, weights: np.ndarray, top: int) -> DataFrame:
    """The best classes of each query in every partition: query, score, members."""
    shared = classes.sparkSession.sparkContext.broadcast(block.postings(weights))
    n_queries = len(block.ids)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = None, max(1, CELLS // n_queries)
        for batch in batches:
            batch = batch.sort_by("first_id")
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                scores = class_scores(part, shared.value, n_queries)
                order = np.argsort(-scores, axis=0, kind="stable")[:top]
                scores = np.take_along_axis(scores, order, 0)
                place, query = np.nonzero(scores)
                rows = part.select(["first_id", "members"]).take(order[place, query])
                found = pa.table({"query": query.astype(np.int32), "score": scores[place, query],
                                  "first_id": rows["first_id"], "members": rows["members"]})
                best = best_classes(found if best is None else pa.concat_tables([best, found]), top)
        if best is not None:
            yield from best.combine_chunks().to_batches()

    types = dict(classes.dtypes)
    return classes.mapInArrow(search, f"query int, score long, first_id {types['first_id']}, "
                                      f"members {types['members']}")


def search_block(docs: DataFrame, block: QueryBlock, queries: DataFrame, top: int, id_col: str,
                 text_col: str, query_col: str) -> DataFrame:
    """The ranked documents of one block of queries."""
    bags = write_and_reread(term_bags(docs, block.terms, id_col, text_col), "query-term-bags")
    n_docs, n_words = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(block.terms), np.int64)
    # At most one row for each term of the block.
    for term, uses in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * uses + 1)))
    norm = F.expr(f"25 + (75 * CAST(n AS DECIMAL(18, 0)) * {n_docs}) DIV {max(n_words, 1)}")
    classes = equal_bags(bags.where(F.size("terms") > 0).withColumn("m", norm), top)
    found = search_classes(classes, block, weights, top).select(
        "query", "score", F.explode("members.id").alias("id"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(
        F.desc("score"), F.col("id").asc_nulls_last()))
    names = docs.sparkSession.createDataFrame(
        [*enumerate(block.ids)], StructType([StructField("query", IntegerType()),
                                             StructField("query_id", queries.schema[query_col].dataType)]))
    return (found.withColumn("rank", rank).where(F.col("rank") <= top).join(names, "query")
            .select("query_id", "rank", "id", "score"))


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", query_col: str = "item_id",
                   query_text_col: str = "text") -> DataFrame:
    """The ``top`` best documents of each query: query_id, rank, id, score.

    A document's score sums, over the query's terms with repeats, the term's
    rarity times its use in the document, dampened and set against the
    document's length.  Only scores above 0 count.  Equal scores go by the
    smaller id, null ids last.  Null and empty texts have no terms, so they are
    neither found nor find anything.  Equal rows of ``docs`` are documents of
    their own; equal rows of ``queries`` are answered once.
    """
    found = [search_block(docs, block, queries, top, id_col, text_col, query_col)
             for block in query_blocks(queries, query_col, query_text_col)]
    if not found:
        return docs.limit(0).join(queries.limit(0).select(F.col(query_col).alias("query_id"))).select(
            "query_id", F.lit(0).alias("rank"), F.col(id_col).alias("id"), F.lit(0).cast("long").alias("score"))
    return functools.reduce(DataFrame.union, found)


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    found = rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
