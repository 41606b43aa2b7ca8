"""Find benchmark passages inside documents with a prefix-filtered join.

An item is searched in windows of ten consecutive words; a shorter item is one
window.  A window can only occur where all of its shingles occur, so it is
enough to look where its rarest shingle does:

1. Documents keep the positions of shingles that some item has (postings).
2. Counts over these postings order the shingles by rarity.  Each window takes
   its rarest shingle as its prefix; a window with a shingle that no document
   has is dropped.
3. Postings of prefix shingles give alignments of an item with a document.
4. Each alignment is checked word by word, within the bounds of both texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.grouping import drop_documents, text_key
from tessera.llm.words import plain_words
from tessera.session import write_and_reread

KEY = ["id", "text_key"]


def shingle_hashes(words: Column, size: int) -> Column:
    """Hashes of the ``size`` consecutive words from each position on."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda _, i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))


def rarest_shingles(passages: DataFrame, postings: DataFrame, window: int,
                    size: int) -> DataFrame:
    """The shingles (passage, at, shingle) that a window's search starts from."""
    counts = postings.groupBy("shingle").agg(F.count("*").alias("uses"))
    shingles = (passages.select("passage", F.size("words").alias("n"),
                                F.posexplode(shingle_hashes(F.col("words"), size))
                                .alias("at", "shingle"))
                .join(counts, "shingle", "left")
                .withColumn("rarity", F.struct(F.coalesce("uses", F.lit(0)).alias("uses"),
                                               "shingle", "at")))
    inside = Window.partitionBy("passage").orderBy("at").rowsBetween(0, window - size)
    return (shingles.withColumn("rarest", F.min("rarity").over(inside))
            .where((F.col("at") <= F.greatest(F.col("n") - window, F.lit(0)))
                   & (F.col("rarest.uses") > 0))
            .select("passage", "rarest.at", "rarest.shingle").distinct())


def window_starts(words: Column, candidate: Column, window: int) -> Column:
    """Where windows of the candidate's passage occur in ``words``, from 0, if
    word 0 of the passage lies at the candidate's offset."""
    passage, offset = candidate["words"], candidate["offset"]
    length = F.least(F.lit(window), F.size(passage))
    first = F.greatest(F.lit(0), -offset)
    last = F.least(F.size(passage), F.size(words) - offset) - length
    starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    same = F.filter(starts, lambda k: F.slice(words, offset + k + 1, length)
                    == F.slice(passage, k + 1, length))
    return F.transform(same, lambda k: offset + k)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", window: int = 10) -> DataFrame:
    """The documents that hold benchmark windows.

    Returns one row per id and text: id, text_key, n_hit (words inside any
    occurrence) and items (sorted ids, as strings, of the items found).
    Null and empty texts hold nothing; items without words are never found,
    and items with equal words are found together.  If either table is empty,
    so is the result.
    """
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item_id"),
        plain_words(F.col(item_text_col)).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("passage", F.sha2(F.concat_ws(" ", "words"), 256))
    passages = items.select("passage", "words").dropDuplicates(["passage"])
    shortest = passages.agg(F.min(F.size("words"))).first()[0]
    size = min(5, window, shortest or 1)

    wanted = passages.select(F.explode(shingle_hashes(F.col("words"), size)).alias("shingle"))
    doc_key = [F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key")]
    postings = write_and_reread(
        docs.select(*doc_key, plain_words(F.col(text_col)).alias("words"))
        .select(*KEY, F.posexplode(shingle_hashes(F.col("words"), size)).alias("at", "shingle"))
        .join(wanted.distinct(), "shingle"), "benchmark-postings")

    prefixes = rarest_shingles(passages, postings, window, size)
    alignments = (postings.join(prefixes.withColumnRenamed("at", "item_at"), "shingle")
                  .select(*KEY, "passage", (F.col("at") - F.col("item_at")).alias("offset"))
                  .distinct().join(passages, "passage"))
    candidates = write_and_reread(
        alignments.groupBy(*KEY).agg(
            F.collect_list(F.struct("passage", "offset", "words")).alias("candidates")),
        "benchmark-candidates")

    texts = docs.select(*doc_key, F.col(text_col).alias("doc_text"))
    same = texts["id"].eqNullSafe(candidates["id"]) & (texts["text_key"] == candidates["text_key"])
    # A merge join at every size: its cost then follows the texts in proportion.
    checked = (texts.join(candidates.hint("merge"), same)
               .select(texts["id"], texts["text_key"], "candidates",
                       plain_words(F.col("doc_text")).alias("words"))
               .select(*KEY, F.transform("candidates", lambda c: F.struct(
                   c["passage"].alias("passage"), F.least(F.lit(window), F.size(c["words"])).alias("n"),
                   window_starts(F.col("words"), c, window).alias("starts"))).alias("found"))
               .select(*KEY, F.filter("found", lambda c: F.size(c["starts"]) > 0).alias("found"))
               .where(F.size("found") > 0))
    hit_words = F.array_distinct(F.flatten(F.transform("found", lambda c: F.flatten(F.transform(
        c["starts"], lambda s: F.sequence(s, s + c["n"] - 1))))))
    hits = write_and_reread(
        checked.select(*KEY, F.size(hit_words).cast("long").alias("n_hit"),
                       F.array_distinct(F.col("found.passage")).alias("passages"))
        .dropDuplicates(KEY), "benchmark-hits")
    return (hits.select(*KEY, "n_hit", F.explode("passages").alias("passage"))
            .join(items.select("passage", "item_id").distinct(), "passage")
            .groupBy(*KEY, "n_hit").agg(F.sort_array(F.collect_set("item_id")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents without any benchmark window, with the columns they came with."""
    hits = write_and_reread(
        find_benchmark_passages(docs, benchmark, id_col, text_col).select(*KEY),
        "contaminated-documents")
    return drop_documents(docs, hits, id_col, text_col)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages and
    which items they come from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    hits = find_benchmark_passages(docs, benchmark)
    sizes = docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                        F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    same = sizes["doc_id"].eqNullSafe(hits["id"]) & (sizes["text_key"] == hits["text_key"])
    items = F.coalesce("items", F.array().cast("array<string>"))
    return sizes.join(hits, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))
