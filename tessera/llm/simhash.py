"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes
of the text's word shingles.  Two fingerprints link when they differ in at most
three bits.  Cut into five blocks, linked fingerprints agree in at least two
whole blocks, so they meet in a join on some pair of blocks, where their
distance is then checked.

Equal fingerprints are folded into one before the join, so copies never pair
up.  A large group of near copies can still crowd a bucket with different
fingerprints.  Members of such buckets are linked through values between them
instead: of two fingerprints that differ in three bits or fewer, one lies
within one bit of some value and the other within two bits of it.  Each member
names its 2,081 such values, so the rows made grow with the members and not
with their pairs, and every link is still found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.components import connected_components
from tessera.llm.grouping import keep_one_per_group, text_key
from tessera.llm.udf import batch_udf
from tessera.llm.words import lower_ascii
from tessera.session import write_and_reread

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SEED = 42
STEP = 1 << 16
BLOCKS = [range(0, 13), range(13, 26), range(26, 39), range(39, 52), range(52, 64)]
MAX_BITS = 3
#: Members of a bucket up to which pairs are compared one by one.
CROWDED = 2_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of one text as a signed 64-bit number; without words, 0."""
    words = WORD.findall(text or "")
    if not words:
        return 0
    last = max(len(words) - shingle, 0) + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, last, STEP):
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + shingle]), SEED)
                  for i in range(start, min(start + STEP, last))]
        octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big", signed=True)


def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([fingerprint(text.as_py()) for text in texts], pa.int64())


def signed(value: int) -> int:
    """A 64-bit pattern as the BIGINT with the same bits."""
    return value - (1 << 64) if value >> 63 else value


def close_fingerprints(distinct: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most three bits apart.

    ``distinct`` has one row per fingerprint in column ``fp``.  Links in
    crowded buckets join members to a common one, all others join a pair.
    """
    shared = [signed(sum(1 << bit for block in pair for bit in block))
              for pair in combinations(BLOCKS, len(BLOCKS) - MAX_BITS)]
    buckets = distinct.select("fp", F.posexplode(F.array(
        *[F.col("fp").bitwiseAND(F.lit(mask)) for mask in shared])).alias("blocks", "value"))
    full = write_and_reread(buckets.groupBy("blocks", "value").count()
                            .where(F.col("count") > crowded).drop("count"), "crowded-buckets")
    key = ["blocks", "value"]
    left = buckets.join(full, key, "left_anti")
    right = left.select(*key, F.col("fp").alias("other"))
    pairs = left.join(right, key).where(
        (F.col("fp") < F.col("other"))
        & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= MAX_BITS))
    links = pairs.select(F.col("fp").alias("a"), F.col("other").alias("b"))
    if not full.isEmpty():
        members = buckets.join(full, key, "left_semi").select("fp").distinct()
        links = links.union(links_through_neighbours(members))
    return links.distinct()


def links_through_neighbours(members: DataFrame) -> DataFrame:
    """Links among ``members`` by way of the values between them."""
    # Bit 64 stands for no bit: one step flips bits i and j, bit i alone, or none.
    flip = {c: F.when(F.col(c) < 64, F.expr(f"shiftleft(1L, {c})")).otherwise(0) for c in "ij"}
    around = (members.select("fp", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("i"))
              .select("fp", "i", F.explode(F.sequence("i", F.lit(64))).alias("j"))
              .where("i < j or i = 64")
              .select("fp", F.col("fp").bitwiseXOR(flip["i"]).bitwiseXOR(flip["j"])
                      .alias("between"), (F.col("j") == 64).alias("near")))
    centre = around.where("near").groupBy("between").agg(F.min("fp").alias("centre"))
    return (around.join(centre, "between").where(F.col("fp") != F.col("centre"))
            .select(F.least("fp", "centre").alias("a"), F.greatest("fp", "centre").alias("b")))


def find_near_copies(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, text_key, fingerprint (long),
    component (a fingerprint that names the group) and component_id, the
    smallest id that links lead to, its own included.

    Null and empty texts have fingerprint 0 and link like any other.  Null ids
    are larger than all others.  An empty table gives no rows.
    """
    marked = write_and_reread(docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
        batch_udf(fingerprint_batches, LongType())(
            lower_ascii(F.col(text_col))).alias("fp")), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first_id"))
    links = close_fingerprints(distinct.select("fp"))
    groups = connected_components(links)
    labelled = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (marked.join(labelled.join(smallest, "component").select("fp", "component", "component_id"), "fp")
            .select("id", "text_key", F.col("fp").alias("fingerprint"), "component", "component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The documents with the smallest id of each group of near copies, with
    the columns they came with."""
    found = find_near_copies(docs, id_col, text_col)
    members = found.select("id", "text_key", F.col("component").alias("group"))
    return keep_one_per_group(docs, members, id_col, text_col)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its fingerprint and its group of near copies."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_near_copies(docs).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
