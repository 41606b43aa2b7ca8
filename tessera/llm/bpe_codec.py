"""Byte-level BPE encoding and decoding with a lexicon of frequent words.

The words of all documents are counted, and the most frequent ones are encoded
once and compiled into a memory-mapped automaton that every worker shares.
Other words are merged when a worker first meets them.  Both give the same ids,
so the size of the lexicon changes the speed and never the result.
"""

from __future__ import annotations

import functools
import os
import re
import tempfile
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from tessera.llm.lexicon import Lexicon, write_lexicon
from tessera.llm.udf import batch_udf
from tessera.llm.vocabulary import (HELD_LENGTH, LETTERS, SPACE, read_vocabulary, special_pattern,
                                     to_letters)

VOCABULARY = "byte_bpe_50k.json"
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Most chunks are one word of Latin letters, which this tells sooner than WORD.
ONE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
#: White space and what follows it up to the next.  A word never goes on from
#: one chunk into the next, so chunks are split into words one by one.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Chunks that a worker remembers with their ids.
HELD_CHUNKS = 400_000
#: Text that is converted before its results leave the process.
SLICE_BYTES = 4 << 20
CONVERTED = StructType([StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())])


def frequent_words(docs: DataFrame, text_col: str, size: int) -> list[str]:
    """The ``size`` most frequent words of all documents.

    Spark counts what stands between blanks.  Only the distinct pieces are then
    split into words, each with the blank before it.
    """
    pieces = docs.select(F.explode(F.split(text_col, " ")).alias("piece")).groupBy("piece").count()

    def split_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            uses: Counter = Counter()
            for piece, count in zip(batch["piece"], batch["count"]):
                for word in [" " + piece] if ONE_WORD(piece) else WORD.findall(" " + piece):
                    uses[word] += count
            yield pd.DataFrame(uses.items(), columns=["word", "uses"])

    top = pieces.mapInPandas(split_pieces, "word string, uses long").groupBy("word").agg(
        F.sum("uses").alias("uses")).orderBy(F.desc("uses"), "word").limit(size)
    return [row.word for row in top.collect()]


class TokenBytes:
    """The bytes of all tokens in one array, to put many texts together at once."""

    def __init__(self, tokens: dict[int, bytes]):
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self._sizes = np.array([*map(len, ordered)], np.int32)
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes

    def join(self, rows: pa.ListArray) -> pa.Array:
        """The bytes that each row of token ids stands for."""
        ids = rows.values.to_numpy()
        sizes = self._sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        # Each byte of the result lies as far from its token's start as in the table.
        place = np.repeat((self._starts[ids] - ends[:-1]).astype(np.int32), sizes)
        place += np.arange(len(place), dtype=np.int32)
        offsets = ends[rows.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.large_binary(), len(rows), [
            None, pa.py_buffer(offsets), pa.py_buffer(self._bytes[place])])


class Encoder(dict):
    """The token ids of each chunk, as 32-bit numbers, found when first asked for."""

    def __init__(self, vocabulary: str, lexicon: str):
        super().__init__()
        tokenizer = Tokenizer.from_str(vocabulary)
        self._merge = tokenizer.model.tokenize
        self._special = special_pattern(tokenizer)
        self._special_id = tokenizer.token_to_id
        self._lexicon = Lexicon(lexicon)
        self._bytes = TokenBytes(token_bytes(tokenizer))

    def __missing__(self, chunk: str) -> bytes:
        # Words are remembered too, since most meet several punctuation marks.
        if ONE_WORD(chunk) or len(words := WORD.findall(chunk)) == 1:
            ids = self.encode_word(chunk)
        else:
            ids = b"".join(map(self.__getitem__, words))
        if len(chunk) <= HELD_LENGTH:
            self[chunk] = ids
        return ids

    def encode_word(self, word: str) -> bytes:
        """The ids of a word from the lexicon, or by merging when it has none."""
        ids = self._lexicon.get(word.encode())
        if ids is None:
            ids = array("i", [token.id for token in self._merge(to_letters(word))]).tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; special tokens inside it get their own."""
        if len(self) > HELD_CHUNKS:
            self.clear()
        pieces = self._special.split(text or "")
        found = [*map(self.__getitem__, CHUNK.findall(pieces[0]))]
        for special, piece in zip(pieces[1::2], pieces[2::2]):
            found.append(array("i", [self._special_id(special)]).tobytes())
            found += map(self.__getitem__, CHUNK.findall(piece))
        return b"".join(found)

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """The text that each row of ids stands for."""
        texts = self._bytes.join(rows)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.as_py().decode("utf-8", "replace") for text in texts], pa.string())


@functools.lru_cache(maxsize=1)
def worker_encoder(vocabulary: str, lexicon: str) -> Encoder:
    """The encoder that successive tasks of one worker process share."""
    return Encoder(vocabulary, lexicon)


def small_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about SLICE_BYTES, longer ones alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    number = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(number, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)


def lists_of_ids(rows: list[bytes]) -> pa.Array:
    """An array of id lists from each row's 32-bit numbers."""
    ends = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(rows), np.int32)))


class BpeCodec:
    """Converts columns of texts with one vocabulary and one lexicon."""

    def __init__(self, spark: SparkSession, vocabulary: str, words: list[str]):
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)
        tokenizer = Tokenizer.from_str(vocabulary)
        ids = {w.encode(): [t.id for t in tokenizer.model.tokenize(to_letters(w))] for w in words}
        self._name = f"lexicon-{uuid.uuid4().hex}"
        path = os.path.join(tempfile.mkdtemp(prefix="tessera-lexicon-"), self._name)
        write_lexicon(path, ids)
        spark.sparkContext.addFile(path)

    def convert(self, text: Column) -> Column:
        """The token ids of each text, and the text that these stand for,
        special tokens included.  A null text has no ids.  Bytes that are no
        valid UTF-8 become replacement characters.

        One function does both, so a task needs one Python process, which gives
        out its results in small pieces.
        """
        vocabulary, name = self._vocabulary, self._name

        def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = worker_encoder(vocabulary.value, SparkFiles.get(name))
            for texts in batches:
                for part in small_slices(texts):
                    ids = lists_of_ids([encoder.encode(text.as_py()) for text in part])
                    yield pa.StructArray.from_arrays([ids, encoder.decode(ids)], CONVERTED.names)

        return batch_udf(convert_batches, CONVERTED)(text)


def token_bytes(tokenizer: Tokenizer) -> dict[int, bytes]:
    """The bytes of every token."""
    values = {ord(letter): value for value, letter in enumerate(LETTERS)}
    special = {i: token.content for i, token in tokenizer.get_added_tokens_decoder().items()}
    return {i: special[i].encode() if i in special else token.translate(values).encode("latin-1")
            for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}


def corpus_codec(docs: DataFrame, text_col: str = "text", tokenizer_dir: str | None = None,
                 lexicon_size: int = 50_000) -> BpeCodec:
    """A codec whose lexicon holds the most frequent words of ``docs``."""
    return BpeCodec(docs.sparkSession, read_vocabulary(VOCABULARY, tokenizer_dir),
                    frequent_words(docs, text_col, lexicon_size))


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     tokenizer_dir: str | None = None) -> DataFrame:
    """id, token_ids and decoded text of every document.  Null and empty texts
    have no tokens and decode to an empty text."""
    codec = corpus_codec(docs, text_col, tokenizer_dir)
    return docs.select(F.col(id_col).alias("id"), codec.convert(F.col(text_col)).alias("found")) \
        .select("id", "found.*")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, digests of its token ids and of the decoded text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_documents(docs).select(
        F.col("id").alias("doc_id"), F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
