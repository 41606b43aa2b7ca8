"""Find licence notices with a positional index of rare words.

A notice is a template with a key phrase that must stand word for word.
Document frequencies over the whole corpus tell which words of a key phrase are
rarest.  Each place of such a word in a text, less its place in the template, is
a possible start of the notice.  Where the rarest words agree on a start, the key
phrase is checked.  The score is the share of the template's words that stand in
place.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.license_texts import TEXTS
from tessera.llm.words import NOT_A_WORD, plain_words

#: So many of a key phrase's rarest words must agree on the start of a notice.
RAREST = 3


class Notice(NamedTuple):
    label: str
    text: str
    key: str


#: Notices that are counted by place.
COUNTED = [
    Notice("mit", "released under the mit license", "under the mit license"),
    Notice("apache-2", "licensed under the apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
]
#: Notices that only add their label.
OTHERS = [
    Notice("agpl-3", "under the gnu affero general public license version 3",
           "gnu affero general public license version 3"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification"
           " are permitted", "redistribution and use in source and binary forms"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("gpl-2", "under the gnu general public license version 2",
           "gnu general public license version 2"),
    Notice("gpl-3", "under the gnu general public license version 3",
           "gnu general public license version 3"),
    Notice("lgpl-3", "under the gnu lesser general public license version 3",
           "gnu lesser general public license version 3"),
    Notice("mpl-2", "subject to the terms of the mozilla public license version 2",
           "mozilla public license version 2"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "unencumbered software released into the public domain"),
    *[Notice(label, *(re.sub(NOT_A_WORD, " ", part.lower()).strip() for part in parts))
      for label, *parts in TEXTS],
]


def word_array(words: list[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def document_frequencies(words: DataFrame, wanted: list[str]) -> dict[str, int]:
    """In how many rows of ``words`` each wanted word occurs."""
    found = words.select(F.explode(F.array_intersect("words", word_array(wanted))).alias("word"))
    return {row.word: row["count"] for row in found.groupBy("word").count().collect()}


def index_entry(notice: Notice, uses: dict[str, int]) -> tuple[Column, list[str]]:
    """The notice with the places of its key phrase's rarest words, and those
    words, the rarest first."""
    words, key = notice.text.split(), notice.key.split()
    key_at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
    rarest = sorted((uses[word], word, key_at + i) for i, word in enumerate(key))[:RAREST]
    return F.struct(
        F.lit(notice.label).alias("label"), F.lit(notice in COUNTED).alias("counted"),
        F.array(*[F.struct(F.lit(word).alias("word"), F.lit(at).alias("at"))
                  for _, word, at in rarest]).alias("rarest"), F.lit(key_at).alias("key_at"),
        word_array(key).alias("key"), word_array(words).alias("words")), [w for _, w, _ in rarest]


def notices_in(words: Column, notices: list[Notice], uses: dict[str, int]) -> Column:
    """The notices in a word list: label, counted, start (of the key phrase)
    and share."""
    none = F.array().cast("array<struct<label:string,counted:boolean,start:bigint,share:double>>")
    # A key phrase with a word that no text has stands nowhere.
    notices = [notice for notice in notices if all(map(uses.get, notice.key.split()))]
    if not notices:
        return none
    entries, rarest = zip(*(index_entry(notice, uses) for notice in notices))
    first = word_array(sorted({found[0] for found in rarest}))
    rare = word_array(sorted({word for found in rarest for word in found}))
    places = F.when(F.arrays_overlap(words, first), F.filter(
        F.transform(words, lambda word, i: F.struct(word.alias("word"), i.alias("i"))),
        lambda place: F.array_contains(rare, place["word"])))

    def agreed_starts(entry: Column, places: Column) -> Column:
        def starts(rare: Column) -> Column:
            return F.transform(F.filter(places, lambda place: place["word"] == rare["word"]),
                               lambda place: place["i"] - rare["at"])

        return F.aggregate(F.slice(entry["rarest"], 2, RAREST), starts(entry["rarest"][0]),
                           lambda agreed, rare: F.array_intersect(agreed, starts(rare)))

    # The outer array holds the places once for all entries.
    candidates = F.flatten(F.flatten(F.transform(F.array(places), lambda places: F.transform(
        F.array(*entries), lambda entry: F.transform(
            agreed_starts(entry, places),
            lambda start: F.struct(entry.alias("entry"), start.alias("start")))))))
    verified = F.filter(candidates, lambda c: F.when(
        c["start"] + c["entry"]["key_at"] >= 0,
        F.slice(words, c["start"] + c["entry"]["key_at"] + 1, F.size(c["entry"]["key"]))
        == c["entry"]["key"]).otherwise(False))
    return F.coalesce(F.transform(verified, lambda c: F.struct(
        c["entry"]["label"].alias("label"), c["entry"]["counted"].alias("counted"),
        (c["start"] + c["entry"]["key_at"]).cast("long").alias("start"),
        (F.size(F.filter(F.transform(c["entry"]["words"],
                                     lambda word, i: word == F.get(words, c["start"] + i)),
                         lambda same: same)) / F.size(c["entry"]["words"])).alias("share"))),
        none)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_words and notices of every document.  Null and empty texts have no
    words and no notices; an empty table gives no rows."""
    words = docs.select(F.col(id_col).alias("id"), plain_words(F.col(text_col)).alias("words"))
    notices = COUNTED + OTHERS
    uses = document_frequencies(words, sorted({w for n in notices for w in n.key.split()}))
    return words.select("id", F.size("words").cast("long").alias("n_words"),
                        notices_in(F.col("words"), notices, uses).alias("notices"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its licence notices and where the counted ones stand."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counted = found.withColumn("counted", F.filter("notices", lambda n: n["counted"]))
    labels = {c: F.array_join(F.array_sort(F.array_distinct(F.col(c)["label"])), ",")
              for c in ("counted", "notices")}
    return counted.select(
        F.col("id").alias("doc_id"), "n_words", F.size("counted").cast("long").alias("n_base"),
        F.array_min(F.col("counted.start")).alias("first_word"),
        F.array_max(F.col("counted.start")).alias("last_word"),
        labels["counted"].alias("base_labels"), labels["notices"].alias("labels"),
        F.coalesce(F.array_max(F.col("notices.share")), F.lit(0.0)).alias("score"))
