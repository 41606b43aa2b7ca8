"""Language identification of texts that may mix languages.

Every language is a distribution over hashed letter trigrams, counted over all
labelled documents.  A text is taken as a mixture of languages: expectation-
maximisation estimates their proportions, and a language joins the set only if
the likelihood gains more than the penalty for one more language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from tessera.llm.udf import batch_udf

GRAMS = 1 << 16
STEPS = 12
UNKNOWN = "und"
#: ASCII bytes that are no letters count as a blank.
BYTES = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)
RESULT = StructType([StructField("language", StringType()), StructField("score", DoubleType()),
                     StructField("languages", ArrayType(StringType()))])


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram of bytes occurs in the lower-case text."""
    letters = BYTES[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    codes = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(16), minlength=GRAMS)


def count_by_language(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram counts of each language in one partition (lang, text)."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            totals[lang] = totals.get(lang, 0) + trigram_counts(text)
    for lang, counts in totals.items():
        gram = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "gram": gram, "uses": counts[gram]})


class LanguageModel:
    """Log-probabilities of every trigram in every language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.logs = np.log(smooth / smooth.sum(0)).astype(np.float32)

    def mixture(self, likelihood: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions of the languages (columns), and the log-likelihood."""
        share = np.full(likelihood.shape[1], 1 / likelihood.shape[1], np.float32)
        for _ in range(STEPS):
            share = share * ((uses / (likelihood @ share)) @ likelihood)
            share /= share.sum()
        return share, float(uses @ np.log(likelihood @ share))

    def infer(self, text: str | None) -> tuple[str, float, list[str]]:
        """The main language, its proportion, and all languages of the text."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, []
        counts = trigram_counts(text)
        gram = np.flatnonzero(counts)
        uses, logs = counts[gram].astype(np.float32), self.logs[gram]
        top = logs.max(1, keepdims=True)
        likelihood = np.exp(logs - top)
        alone = uses @ (logs - top)
        best, share = [int(alone.argmax())], np.ones(1)
        value, penalty = float(alone.max()), 1.5 * np.log(uses.sum())
        # Neighbouring trigrams share letters, so each gain counts a third.
        order = self.mixture(likelihood, uses)[0].argsort()[::-1]
        for size in range(2, len(order) + 1):
            chosen = order[:size]
            shares, gained = self.mixture(likelihood[:, chosen], uses)
            if gained - value <= penalty * (size - len(best)):
                continue
            best, share, value = chosen.tolist(), shares, gained
        first = int(np.argmax(share))
        return self.languages[best[first]], min(float(share[first]), 1.0), [
            self.languages[i] for i in best]


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on all rows of ``labelled`` (lang, text); rows with a null are left
    out.  The driver receives at most 65,536 numbers for each language."""
    counts = (labelled.where("lang is not null and text is not null").select("lang", "text")
              .mapInPandas(count_by_language, "lang string, gram int, uses long")
              .groupBy("lang", "gram").agg(F.sum("uses").alias("uses")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((GRAMS, len(languages)))
    table[counts["gram"], np.searchsorted(languages, counts["lang"])] = counts["uses"]
    return LanguageModel(languages, table)


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct (language, score, languages) for each text.  Null texts, and
    texts without a letter, have the language ``und`` and the score 0."""
    shared = spark.sparkContext.broadcast(model)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores, sets = zip(*(shared.value.infer(text.as_py()) for text in texts)) \
                if len(texts) else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(sets, pa.list_(pa.string()))], ["language", "score", "languages"])

    return batch_udf(predict_batches, RESULT)(text)


def is_held_out(id_col: str) -> Column:
    """A fixed quarter of the documents, chosen by their id, to measure on."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(4)) == 2


def drop_unknown_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           lang_col: str = "lang") -> DataFrame:
    """The documents with a recognised language, with the columns they came with.

    Languages are learnt from all labelled documents.  Without any, every text
    with a letter stays.  Only null texts and texts without a letter score 0;
    ``und`` as a label in the table is learnt like any language, and its texts
    stay.
    """
    model = learn_languages(docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = predict_language(docs.sparkSession, model, F.col(text_col))
    return docs.where(found["score"] > 0)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its main language, learnt from those not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(docs.where(~is_held_out("doc_id")))
    return docs.select(
        "doc_id", is_held_out("doc_id").alias("held_out"),
        predict_language(spark, model, F.col("text")).alias("found"),
    ).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
             "found.score", F.concat_ws(",", "found.languages").alias("languages"))
