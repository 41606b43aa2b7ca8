"""Score texts with a causal self-attention model learnt from the corpus.

Texts are lower-case words and one end.  The model sees them as subwords of at
most two bytes and learns from every subword of the training texts: each task
trains on its share of them, and the weights are averaged.

Attention knows the context and can spell any word, while counts over the whole
corpus know best how common a word is.  A word's probability is therefore a
mixture of the two: the share of the count, or the probability that attention
spells the word *and ends it there*.  Attention weighs as much as words that
occur once do in the corpus, because that is how likely the next word is new.

Counts of all words fit no single machine, so documents are dealt into blocks,
and each block is scored next to the counts of just its own words.  The same
counts give each text a plain add-one probability for comparison.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.attention import IDS, WINDOW, Trainer, new_model, pair_counts, score_ids
from tessera.llm.subwords import END, Subwords
from tessera.llm.vocabulary import read_vocabulary
from tessera.session import write_and_reread

VOCABULARY = "byte_bpe_50k.json"
#: Attention never weighs less than this, so that context counts in any corpus.
LEAST_ATTENTION = 0.1
BLOCK_BYTES = 16 << 20
#: Beyond so many blocks, a partition holds several of them, one after another.
PARTITIONS = 20_000
#: Texts are handled together up to about so many bytes.
SLICE_BYTES = 1 << 18
#: Weights of all tasks are first summed in so many groups.
GROUPS = 32
SCORES = ("id long, held_out boolean, n_tokens long, n_known long, base_score double, "
          "score double, attention_score double")


def is_held_out(id_col: str) -> Column:
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(7)) == 2


def split_words(text: bytes) -> list[bytes]:
    """Lower-case words between ASCII white space."""
    return text.lower().split()


def slices(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of texts, about SLICE_BYTES at a time, with the first row's number."""
    first, size, held = 0, 0, []
    for row, text in enumerate(texts):
        text = text.as_py()
        held.append(split_words(text))
        size += len(text)
        if size > SLICE_BYTES:
            yield first, held
            first, size, held = row + 1, 0, []
    if held:
        yield first, held


def training_windows(batches: Iterable[pa.RecordBatch], subwords: Subwords) -> Iterator[np.ndarray]:
    """Rows of WINDOW + 1 ids that cover all texts in the first column.

    The texts stand one after another, each with its end.  A window starts with
    the last id of the one before it, so every id is predicted once.  Ends fill
    the last window.
    """
    left = np.array([subwords.end], np.int16)
    for batch in batches:
        for _, texts in slices(batch.column(0)):
            ids = np.concatenate([left, subwords.cut(texts)])
            whole = (len(ids) - 1) // WINDOW * WINDOW
            left = ids[whole:]
            if whole:
                yield np.lib.stride_tricks.sliding_window_view(ids[:whole + 1], WINDOW + 1)[::WINDOW]
    if len(left) > 1:
        yield np.pad(left, (0, WINDOW + 1 - len(left)), constant_values=subwords.end)[None]


def train_on(texts: DataFrame, vocabulary: str) -> dict[str, np.ndarray]:
    """A model that has learnt from all of ``texts``, one binary column.

    Every task trains on its own partition, starting from the same weights, and
    its result is written.  The average weighs tasks by their number of windows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, found = Subwords(vocabulary, IDS), np.zeros(IDS * IDS, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                found += pair_counts(np.append(np.int16(subwords.end), subwords.cut(part)))
        cell = np.flatnonzero(found)
        yield pa.record_batch({"cell": pa.array(cell, pa.int32()), "uses": pa.array(found[cell])})

    pairs = texts.mapInArrow(count, "cell int, uses long").groupBy("cell").agg(
        F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(IDS * IDS)
    counts[pairs["cell"].to_numpy()] = pairs["uses"].to_numpy()
    model = new_model(counts)
    shared = texts.sparkSession.sparkContext.broadcast(model)
    names = [name for name in model if name != "follow"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, seen, held = Trainer(shared.value), 0, []
        for windows in training_windows(batches, Subwords(vocabulary, IDS)):
            held.append(windows)
            if sum(map(len, held)) >= 2048:
                trainer.learn(np.concatenate(held))
                seen, held = seen + sum(map(len, held)), []
        if held:
            trainer.learn(np.concatenate(held))
            seen += sum(map(len, held))
        if seen:
            yield weights_row({name: trainer.model[name] * float(seen) for name in names}, seen)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, seen = dict.fromkeys(names, 0), 0
        for batch in batches:
            for row in range(batch.num_rows):
                seen += batch["seen"][row].as_py()
                for name in names:
                    sums[name] = sums[name] + np.frombuffer(batch[name][row].as_py())
        if seen:
            yield weights_row(sums, seen)

    schema = "seen long, " + ", ".join(f"{name} binary" for name in names)
    trained = write_and_reread(texts.mapInArrow(run, schema), "trained-weights")
    rows = trained.repartition(GROUPS).mapInArrow(add, schema).collect()
    seen = sum(row.seen for row in rows)
    for name in names if seen else []:
        total = sum(np.frombuffer(row[name]) for row in rows)
        model[name] = (total / seen).astype(np.float32).reshape(model[name].shape)
    return model


def weights_row(weights: dict[str, np.ndarray], seen: int) -> pa.RecordBatch:
    return pa.record_batch({"seen": pa.array([seen], pa.int64())} | {
        name: pa.array([value.astype(np.float64).tobytes()], pa.binary())
        for name, value in weights.items()})


def block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in the training texts of each block, for all
    words of the block.  Rows come block by block."""
    block, uses = None, Counter()

    def counted() -> Iterator[pa.RecordBatch]:
        words = list(uses)
        for start in range(0, len(words), 50_000):
            part = words[start:start + 50_000]
            yield pa.record_batch({"block": pa.array([block] * len(part), pa.int32()),
                                   "word": pa.array(part, pa.binary()),
                                   "uses": pa.array([uses[word] for word in part], pa.int64())})

    for batch in batches:
        for number, held_out, text in zip(*(batch[name] for name in ("block", "held_out", "text"))):
            if number.as_py() != block:
                yield from counted()
                block, uses = number.as_py(), Counter()
            words = [*split_words(text.as_py()), END]
            if held_out.as_py():
                for word in words:
                    uses.setdefault(word, 0)
            else:
                uses.update(words)
    yield from counted()


def word_scores(model: dict, subwords: Subwords, texts: list[list[bytes]]) -> np.ndarray:
    """The natural logarithm of the probability that attention gives each word,
    its end included, and each text's end, one text after another."""
    ids = subwords.cut(texts)
    found, starts = np.log(np.maximum(score_ids(model, ids, subwords.end, subwords.starts), 1e-30),
                           dtype=np.float64)
    first = np.flatnonzero(subwords.starts[ids])
    # A word begins for sure where it stands, and ends where the next one may begin.
    follows = np.append(starts[first[1:]], 0)
    follows[ids[first] == subwords.end] = 0
    return np.add.reduceat(found, first) - starts[first] + follows


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                    text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """id, held_out, n_tokens, n_known, train_tokens, base_score (add-one word
    counts), score (the mixture) and attention_score (the attention model by
    itself) of every document, learnt from those not held out.

    Scores are log10 probabilities.  A null or empty text is one end.  If all
    documents are held out, every word is unknown.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(VOCABULARY, tokenizer_dir)
    texts = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    partitions = int(min(blocks, PARTITIONS))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    own = F.pmod("block", F.lit(partitions)).cast("int")

    used = write_and_reread(
        texts.select("block", "held_out", "text").repartitionById(partitions, own)
        .sortWithinPartitions("block").mapInArrow(block_words, "block int, word binary, uses long"),
        "words-of-blocks")
    counts = used.groupBy("word").agg(F.sum("uses").alias("uses"))
    known, once, total = counts.agg(F.count_if(F.col("uses") > 0), F.count_if(F.col("uses") == 1),
                                    F.sum("uses")).first()
    total = total or 0
    attention = max((once + 1) / (total + 1), LEAST_ATTENTION)
    model = train_on(texts.where("not held_out").select("text"), vocabulary)
    shared = spark.sparkContext.broadcast(model)
    unseen = total + known + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, uses, block = Subwords(vocabulary, IDS), {}, None
        for batch in batches:
            numbers = batch["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
            for start, stop in zip(cuts, cuts[1:]):
                part = batch.slice(start, stop - start)
                if len(numbers) and numbers[start] != block:
                    uses, block = {}, numbers[start]
                # Words come before the texts of their block.
                words = part.num_rows - part["word"].null_count
                uses.update(zip(part["word"][:words].to_pylist(), part["uses"][:words].to_pylist()))
                rows = part.slice(words)
                for first, texts in slices(rows["text"]):
                    yield score_rows(rows.slice(first, len(texts)), texts, subwords, uses)

    def score_rows(rows: pa.RecordBatch, texts: list[list[bytes]], subwords: Subwords,
                   uses: dict[bytes, int]) -> pa.RecordBatch:
        sizes = np.array([len(words) + 1 for words in texts])
        count = np.fromiter(map(uses.__getitem__, chain.from_iterable(
            (*words, END) for words in texts)), np.int64, sizes.sum())
        spelt = word_scores(shared.value, subwords, texts)
        # In logarithms, because the probability of a long word is below any float.
        with np.errstate(divide="ignore"):
            counted = np.log((1 - attention) * count / max(total, 1))
        mixed = np.logaddexp(np.log(attention) + spelt, counted)
        of_text = lambda values: np.add.reduceat(values, np.cumsum(sizes) - sizes)
        return pa.record_batch({
            "id": rows["id"], "held_out": rows["held_out"], "n_tokens": sizes,
            "n_known": of_text((count > 0).astype(np.int64)),
            "base_score": of_text(np.log10((count + 1) / unseen)),
            "score": of_text(mixed) / np.log(10), "attention_score": of_text(spelt) / np.log(10)})

    dictionary = used.select("block", "word").join(counts, "word").select(
        "block", "word", "uses", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("id", "long"), ("held_out", "boolean"), ("text", "binary"))])
    beside = texts.select("block", F.lit(None).cast("binary").alias("word"),
                          F.lit(None).cast("long").alias("uses"), F.col("id").cast("long"),
                          "held_out", "text")
    return (dictionary.union(beside).repartitionById(partitions, own)
            .sortWithinPartitions("block", F.col("word").isNull())
            .mapInArrow(score, SCORES).withColumn("train_tokens", F.lit(total).cast("long")))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its log10 probability by the model and by word counts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_documents(docs, is_held_out("doc_id")).select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens",
        "base_score", "score", "attention_score")
