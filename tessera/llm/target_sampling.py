"""Importance resampling: draw the documents that look most like a target set.

Features are runs of consecutive words, hashed into buckets by their CRC-32.
A bucket gains by how much more often the target texts use it than the corpus
does.  Each document is weighted by the mean gain of its features and drawn by
weight plus Gumbel noise, which samples without replacement.

A document is scanned once.  The scan keeps the CRC of everything up to each
word's end, and the CRC of any run of words follows from two of these:
CRC-32 is linear, so the part before the run is shifted past it and cancelled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.udf import batch_udf
from tessera.llm.words import split_words
from tessera.session import write_and_reread

FEATURES = StructType([StructField(name, LongType()) for name in ("n_words", "n_features", "weight")])
BLANK = np.uint32(zlib.crc32(b" "))


def look_up(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given as a table for each of their bytes."""
    return (tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255]
            ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24])


def shift_tables() -> list[np.ndarray]:
    """Maps that carry a CRC past 1, 2, 4, ... following bytes, up to 2 GB."""
    zero = zlib.crc32(b"\0")
    tables = [np.array([[zlib.crc32(b"\0", value << 8 * place) ^ zero for value in range(256)]
                        for place in range(4)], np.uint32)]
    while len(tables) < 31:
        tables.append(look_up(tables[-1], tables[-1]))
    return tables


SHIFTS = shift_tables()


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC carried past as many bytes as ``lengths`` says."""
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        crcs = np.where(lengths >> bit & 1, look_up(SHIFTS[bit], crcs), crcs)
    return crcs


def run_crcs(words: list[bytes], shortest: int, longest: int) -> np.ndarray:
    """The CRC-32 of all runs of ``shortest`` to ``longest`` consecutive words,
    joined by blanks."""
    crc, running, joint = 0, [], b""
    for word in words:
        running.append(crc := zlib.crc32(joint + word, crc))
        joint = b" "
    ends = np.array(running, np.uint32)
    places = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    # What stands before each word: nothing, or all earlier words and a blank.
    before = np.zeros_like(ends)
    before[1:] = look_up(SHIFTS[0], ends[:-1]) ^ BLANK
    starts = np.zeros_like(places)
    starts[1:] = places[:-1] + 1
    runs = [ends[size - 1:] ^ shift(before[:len(words) - size + 1],
                                    places[size - 1:] - starts[:len(words) - size + 1])
            for size in range(shortest, min(longest, len(words)) + 1)]
    return np.concatenate([np.zeros(0, np.uint32), *runs])


class Features:
    """Which runs of words count, and the number of buckets."""

    def __init__(self, shortest: int = 1, longest: int = 1, buckets: int = 10_000):
        self.shortest, self.longest, self.buckets = shortest, longest, buckets

    def of(self, words: list[bytes]) -> np.ndarray:
        """The bucket of each feature."""
        return run_crcs(words, self.shortest, self.longest) % self.buckets

    def count(self, texts: DataFrame, text_col: str) -> np.ndarray:
        """How many features of all texts lie in each bucket.  Every partition,
        and so the driver, gets at most one number per bucket."""

        def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for text in batch[0].cast(pa.binary()):
                    total += np.bincount(self.of(split_words(text.as_py())), minlength=self.buckets)
            used = np.flatnonzero(total)
            yield pa.record_batch({"bucket": used, "uses": total[used]})

        counts = np.zeros(self.buckets, np.int64)
        for bucket, uses in (texts.select(text_col).mapInArrow(count_batches, "bucket long, uses long")
                             .groupBy("bucket").agg(F.sum("uses")).collect()):
            counts[bucket] = uses
        return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of each bucket's smoothed shares, floored."""
    all_corpus, all_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log(
        (t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, features: Features, gains: np.ndarray, id_col: str,
                    text_col: str) -> DataFrame:
    """id, n_words, n_features and weight (the floored mean gain) of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.zeros((len(texts), 3), np.int64)
            for row, text in zip(rows, texts.cast(pa.binary())):
                words = split_words(text.as_py())
                found = features.of(words)
                row[:] = len(words), len(found), shared.value[found].sum() // max(len(found), 1)
            yield pa.StructArray.from_arrays([*map(pa.array, np.ascontiguousarray(rows.T))], FEATURES.names)

    return docs.select(F.col(id_col).alias("id"), batch_udf(weigh_batches, FEATURES)(
        F.col(text_col)).alias("found")).select("id", "found.*")


def gumbel_noise(id_col: str, seed: int) -> Column:
    """A thousand times Gumbel noise, floored, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def sample_like(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
                features: Features = Features(), seed: int = 2024, id_col: str = "doc_id",
                text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words.

    Returns every document: id, n_features, weight, score, and rank, which is
    null for those not drawn.  Equal scores go by the smaller id, null ids
    last.  Null and empty texts have no features and the weight 0.  With an
    empty target all buckets count alike; an empty table gives no rows.
    """
    gains = bucket_gains(features.count(docs, text_col), features.count(target, target_text_col))
    scored = write_and_reread(
        weigh_documents(docs, features, gains, id_col, text_col).select(
            "id", "n_features", "weight", (F.col("weight") + gumbel_noise("id", seed)).alias("score"),
            (F.col("n_words") >= least_words).alias("long_enough")), "target-weights")
    # Scores are whole numbers in a narrow range, so this table stays small.
    better = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = scored.where("long_enough").groupBy("long_enough", "score").count().select(
        "long_enough", "score", F.coalesce(F.sum("count").over(better), F.lit(0)).alias("better"),
        F.expr(f"{percent} * SUM(count) OVER () DIV 100").alias("drawn"))
    equal = Window.partitionBy("long_enough", "score").orderBy(F.col("id").asc_nulls_last())
    place = F.col("better") + F.row_number().over(equal)
    return scored.join(levels, ["long_enough", "score"], "left").withColumn("place", place).select(
        "id", "n_features", "weight", "score", F.when(F.col("place") <= F.col("drawn"), F.col("place")).alias("rank"))


def target_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its weight towards the benchmark items, and its rank
    among the tenth that is drawn."""
    found = sample_like(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.withColumnRenamed("id", "doc_id")
