"""Token counts of texts with a shortcut for words that are one token.

Most words of a text are whole tokens.  The driver proves for each string of
the vocabulary whether it, alone, is encoded as that one token.  Workers count
such words without merging, and merge only the rest.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from tessera.llm.udf import batch_udf
from tessera.llm.vocabulary import (HELD_LENGTH, LETTERS, SPACE, read_vocabulary, special_pattern,
                                     to_letters)

VOCABULARY = "word_bpe_49k.json"
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: White space parts words and belongs to none.
CHUNK = re.compile(f"[^{SPACE}]+")
WORD_END = "</w>"
#: Chunks whose counts a worker remembers at a time.
HELD_CHUNKS = 400_000


def whole_tokens(vocabulary: str) -> tuple[str, ...]:
    """The words that are encoded as exactly one token, by trying each."""
    tokenizer = Tokenizer.from_str(vocabulary)
    values = {ord(letter): value for value, letter in enumerate(LETTERS)}
    proven = []
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        letters = token.removesuffix(WORD_END)
        if [t.id for t in tokenizer.model.tokenize(letters)] == [i]:
            try:
                proven.append(letters.translate(values).encode("latin-1").decode("utf-8"))
            except UnicodeDecodeError:
                continue  # part of a character, never a whole word
    return tuple(proven)


class TokenCounter(dict):
    """The number of tokens of each chunk of text without white space.  Most
    chunks are one proven word.  Others are split into words, and of these only
    those not proven are merged."""

    def __init__(self, vocabulary: str, whole: tuple[str, ...]):
        tokenizer = Tokenizer.from_str(vocabulary)
        self._merge = tokenizer.model.tokenize
        self._special = special_pattern(tokenizer)
        self._whole = dict.fromkeys(whole, 1)
        super().__init__(self._whole)

    def __missing__(self, chunk: str) -> int:
        count = sum(self._whole.get(word) or len(self._merge(to_letters(word)))
                    for word in WORD.findall(chunk))
        if len(chunk) <= HELD_LENGTH:
            self[chunk] = count
        return count

    def count(self, text: str | None) -> int:
        """The tokens of a whole text; a special token inside it is one."""
        if len(self) > HELD_CHUNKS:
            self.clear()
            self.update(self._whole)
        pieces = self._special.split(text or "")
        return len(pieces) // 2 + sum(
            sum(map(self.__getitem__, CHUNK.findall(normalized(piece)))) for piece in pieces[::2])


@functools.lru_cache(maxsize=1)
def worker_counter(vocabulary: str, whole: tuple[str, ...]) -> TokenCounter:
    """The counter that successive tasks of one worker process share."""
    return TokenCounter(vocabulary, whole)


def normalized(text: str) -> str:
    """Composed characters in lower case, each by itself: a capital sigma has
    the same lower case everywhere in a word."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def token_count(spark: SparkSession, text: Column, tokenizer_dir: str | None = None) -> Column:
    """The number of tokens of each text; null and empty texts have none."""
    content = read_vocabulary(VOCABULARY, tokenizer_dir)
    shared = spark.sparkContext.broadcast((content, whole_tokens(content)))

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = worker_counter(*shared.value)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return batch_udf(count_batches, LongType())(text)


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 2048) -> DataFrame:
    """For every document, its bytes, its tokens and whether they exceed the
    limit of a training context."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
