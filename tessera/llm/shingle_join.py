"""Similarity join of texts by the Jaccard similarity of their word shingles.

1. Texts with the same set of shingles form one class and are compared once.
2. Similar sets share most of their shingles, also among those with the lowest
   hashes.  Of these, each class keeps its rarest ones, and only as many as it
   needs to meet every similar class in at least one.  Most texts have enough
   shingles of their own there and meet nobody.
3. Classes that meet, directly or through others, form a candidate group, whose
   texts come together in one task.  Groups that are too large for one task are
   dealt by size, since similar sets are of similar size, and then into parts,
   of which every two meet in a task.
4. Inside a task, a search by number of occurrences finds similar sets: short
   inverted lists are merged, long ones are only probed for what the merge
   leaves, and sets that reach the required overlap are linked.  Linked sets
   leave the search, so a group of near copies costs a few searches and not one
   for each pair.
5. Links become components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StructField, StructType)

from tessera.llm.components import connected_components
from tessera.llm.grouping import text_key
from tessera.llm.udf import batch_udf
from tessera.session import write_and_reread

#: Words whose hash a worker remembers.
HELD_WORDS = 500_000
#: Shingles that the texts in one task may have together, by default.
TASK_SHINGLES = 1_000_000
#: Inverted lists with more members than this are probed and not merged.
LONG_LIST = 1_000
#: Bits of a shingle's hash that tell it apart in the whole corpus.  With 32,
#: different shingles of a few million texts would often look shared, and texts
#: that have nothing in common would form one huge candidate group.
KEY_BITS = 48
#: Lists that are probed before sets that cannot link any more are left out.
PROBES = 8
SIGNATURE = StructType([StructField("n", LongType()), StructField("digest", BinaryType()),
                        StructField("take", IntegerType()), StructField("low", ArrayType(LongType()))])


class WordHashes(dict):
    """The 64-bit hash of each word, found when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


HASHES = WordHashes()


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of ``size`` words."""
    words = (text or b"").lower().split()
    width = min(size, len(words))
    count = len(words) - width + 1 if words else 0
    numbers = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    hashes = np.full(count, width, np.uint64)
    for place in range(width):
        hashes = (hashes ^ numbers[place:place + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes)


def least_overlap(n: int, percent: int) -> int:
    """How many of its ``n`` shingles a set shares with any similar set."""
    return -(-percent * n // 100)


def spare(n: int) -> int:
    """Shared shingles to look for among those with the lowest hashes.  More of
    them make the choice of rare ones better and the tables larger."""
    return max(1, n // 10)


def signature(shingles: np.ndarray, percent: int) -> tuple[int, bytes, int, np.ndarray]:
    """Size, digest, and the low shingles of a set, ``take`` of which suffice.

    A set misses at most ``n - least_overlap(n)`` shingles of a similar one.  So
    if it has ``spare`` more low shingles than that, both share ``spare`` of
    them, and any choice that leaves out fewer still holds a shared one.
    """
    n = len(shingles)
    need = least_overlap(n, percent)
    low = shingles[:n - need + spare(n)]
    take = len(low) - spare(need) + 1
    return n, hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), take, low


def signatures(docs: DataFrame, percent: int, size: int, id_col: str, text_col: str) -> DataFrame:
    """id, text_key, n, digest, take and low of every row."""

    def sign_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [signature(shingle_set(text.as_py(), size), percent) for text in texts.cast(pa.binary())]
            sizes, digests, takes, lows = zip(*rows) if rows else ((), (), (), ())
            low = np.concatenate([np.zeros(0, np.uint64), *lows]) >> np.uint64(64 - KEY_BITS)
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, lows)], dtype=np.int32),
                                             low.astype(np.int64))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(takes, pa.int32()), lists], SIGNATURE.names)

    return docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       batch_udf(sign_batches, SIGNATURE)(F.col(text_col)).alias("found")) \
        .select("id", "text_key", "found.*")


def candidate_groups(classes: DataFrame) -> DataFrame:
    """Groups (node, component) of classes that may be similar."""
    keys = classes.select("class", "take", F.size("low").alias("held"), F.explode("low").alias("key"))
    uses = keys.groupBy("key").count().where("count > 1")
    rare = F.slice(F.array_sort(F.collect_list(F.struct("count", "key"))), F.lit(1),
                   # Shingles that no other class has come first and need no row.
                   F.greatest(F.lit(0), F.first("take") - F.first("held") + F.count("*").cast("int")))
    chosen = write_and_reread(
        keys.join(uses, "key").groupBy("class").agg(rare.alias("rare"))
        .select("class", F.explode("rare.key").alias("key")), "rare-shingles")
    first = chosen.groupBy("key").agg(F.min("class").alias("first"))
    return connected_components(chosen.join(first, "key").select(
        F.col("class").alias("a"), F.col("first").alias("b")))


class InvertedLists:
    """For each shingle, the numbers of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray], numbers: list[int]):
        shingles = np.concatenate([sets[i] for i in numbers])
        order = np.argsort(shingles, kind="stable")
        self.owners = np.repeat(np.array(numbers, np.int32), [len(sets[i]) for i in numbers])[order]
        self.shingles, self.starts = np.unique(shingles[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))
        self.sizes = np.array([*map(len, sets)])
        self.held = len(numbers)

    def lengths(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which lists the shingles have, longest first, and their lengths."""
        place = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        place = place[self.shingles[place] == shingles]
        length = self.ends[place] - self.starts[place]
        order = np.argsort(-length, kind="stable")
        return place[order], length[order]

    def similar(self, shingles: np.ndarray, percent: int) -> list[int]:
        """The sets whose similarity to ``shingles`` is at least ``percent``."""
        least = least_overlap(len(shingles), percent)
        place, length = self.lengths(shingles)
        if len(place) < least:
            return []
        lists = [self.owners[start:end] for start, end in
                 zip(self.starts[place].tolist(), self.ends[place].tolist())]
        # A similar set occurs in ``least`` lists, so in at least one that is merged.
        n_long = min(least - 1, int((length > LONG_LIST).sum()))
        # A stable sort merges the ascending lists.
        merged = np.sort(np.concatenate(lists[n_long:]), kind="stable")
        first = np.flatnonzero(np.append(True, merged[1:] != merged[:-1]))
        number, overlap = merged[first], np.diff(np.append(first, len(merged)))
        for start in range(0, n_long + PROBES, PROBES):
            # Similarity p needs an overlap of p / (1 + p) of both sizes together.
            needed = -(-percent * (len(shingles) + self.sizes[number]) // (100 + percent))
            able = overlap + max(0, n_long - start) >= needed
            number, overlap = number[able], overlap[able]
            for members in lists[start:min(start + PROBES, n_long)]:
                at = np.minimum(np.searchsorted(members, number), len(members) - 1)
                overlap += members[at] == number
        return number.tolist()


def spanning_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect.

    Every set is searched for once among those that no link has reached yet.
    The search starts at sets whose shingles many others have.
    """
    lists = InvertedLists(sets, [*range(len(sets))])
    common = [lists.lengths(s)[1].mean() for s in sets]
    waiting = sorted(range(len(sets)), key=common.__getitem__)
    left = set(waiting)
    while left:
        reached = [start] if (start := waiting.pop()) in left else []
        left.discard(start)
        while reached and left:
            if len(left) < lists.held // 2:
                lists = InvertedLists(sets, sorted(left))
            query = reached.pop()
            found = left.intersection(lists.similar(sets[query], percent))
            left -= found
            reached += sorted(found, key=common.__getitem__)
            yield from ((query, other) for other in found)


def deal_to_tasks(members: DataFrame, percent: int, task_shingles: int) -> DataFrame:
    """Members of candidate groups with the tasks (component, range, pair) that
    compare them.  Any two similar members have a task in common."""
    # A little wider than similar sizes differ, so that rounding loses none.
    size_range = F.floor(F.log("n") / math.log(101 / percent)).cast("int")
    ranges = F.when(F.col("size") > task_shingles, F.array(size_range - 1, size_range)).otherwise(F.array(F.lit(0)))
    totals = members.groupBy("component").agg(F.sum("n").alias("size"))
    dealt = members.join(totals, "component").withColumn("range", F.explode(ranges))
    parts = dealt.groupBy("component", "range").agg(F.ceil(F.sum("n") / task_shingles).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: i != F.col("part"))
    pairs = F.when(F.col("parts") == 1, F.array(F.array(F.lit(0)))).otherwise(
        F.transform(others, lambda i: F.array(F.least(i, "part"), F.greatest(i, "part"))))
    tasks = F.transform(pairs, lambda pair: F.struct("component", "range", pair.alias("pair")))
    return (dealt.join(parts, ["component", "range"]).withColumn("part", part)
            .groupBy("class", "id", "text_key").agg(F.flatten(F.collect_list(tasks)).alias("tasks")))


def find_links(docs: DataFrame, classes: DataFrame, percent: int, size: int, id_col: str, text_col: str,
               task_shingles: int) -> DataFrame:
    """Links (a, b) between similar classes, enough to connect them all."""
    members = classes.select("class", "id", "text_key", "n").join(
        candidate_groups(classes), F.col("class") == F.col("node"))
    members = write_and_reread(deal_to_tasks(members, percent, task_shingles), "similarity-candidates")
    texts = docs.select(F.col(id_col).alias("doc"), text_key(F.col(text_col)).alias("doc_key"),
                        F.col(text_col).alias("doc_text"))
    # A merge join at every size: its cost then follows the texts in proportion.
    tasks = (texts.join(members.hint("merge"), texts["doc"].eqNullSafe(members["id"])
                        & (texts["doc_key"] == members["text_key"]))
             .select(F.explode("tasks").alias("task"), "class", "doc_text"))

    def link(table: pa.Table) -> pa.Table:
        names = table["class"].to_pylist()
        sets = [shingle_set(text.as_py(), size) for text in table["doc_text"].cast(pa.binary())]
        links = [(names[a], names[b]) for a, b in spanning_links(sets, percent)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*links) if links else ((), ()))], ["a", "b"])

    return tasks.groupBy("task").applyInArrow(link, "a long, b long")


def find_similar_texts(docs: DataFrame, percent: int = 85, size: int = 4, id_col: str = "doc_id",
                       text_col: str = "text", task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles and component_id, the
    smallest id that links lead to, its own included.

    Texts link when their sets of distinct shingles have a Jaccard similarity
    of ``percent`` or more.  A text with fewer words than a shingle is one
    shingle.  Null and empty texts have none and link with nothing.  Null ids
    are larger than all others.  An empty table gives no rows.
    """
    marked = write_and_reread(signatures(docs, percent, size, id_col, text_col), "shingle-signatures")
    row = F.struct("n", "take", "low", "id", "text_key")
    classes = write_and_reread(
        marked.where("n > 0").groupBy("digest").agg(F.min("id").alias("first_id"), F.any_value(row).alias("row"))
        .select(F.monotonically_increasing_id().alias("class"), "digest", "first_id", "row.*"), "shingle-classes")
    links = write_and_reread(find_links(docs, classes, percent, size, id_col, text_col, task_shingles),
                             "similarity-links")
    groups = connected_components(links)
    labelled = classes.join(groups, F.col("class") == F.col("node"), "left").select(
        "digest", "first_id", F.coalesce("component", "class").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = labelled.join(smallest, "component").select("digest", "component_id")
    return (marked.where("n > 0").join(labelled, "digest").select("id", F.col("n").alias("n_shingles"), "component_id")
            .union(marked.where("n = 0").select("id", "n", "id")))


def similar_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the size of its shingle set and its group of similar texts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_similar_texts(docs).withColumnRenamed("id", "doc_id")
