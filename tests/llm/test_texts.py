"""Tokens, languages, licences, personal data, shards and scores."""

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (attention, bpe_codec, disclosure, language_id, license_scan, lm_scoring,
                         resharding, token_counts)
from tessera.llm.lexicon import Lexicon, write_lexicon
from tessera.llm.subwords import Subwords
from tessera.llm.vocabulary import read_vocabulary


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_lexicon_finds_its_words_and_no_others(tmp_path):
    random.seed(1)
    words = {bytes(random.choices(b"abcd\xc3", k=random.randrange(1, 7))): [i, i + 1][:1 + i % 2]
             for i in range(500)}
    path = str(tmp_path / "lexicon")
    write_lexicon(path, words)
    lexicon = Lexicon(path)
    for word, ids in words.items():
        assert np.frombuffer(lexicon.get(word), np.int32).tolist() == ids
        assert (lexicon.get(word + b"a") is None) == (word + b"a" not in words)


def test_round_trip_equals_the_library(documents, no_documents):
    tokenizer = library(bpe_codec.VOCABULARY)
    expected = Counter()
    for r in documents.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        expected[r.doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    found = bpe_codec.encode_documents(documents).collect()
    assert Counter((r.id, tuple(r.token_ids), r.decoded) for r in found) == expected
    assert bpe_codec.encode_documents(no_documents).count() == 0


def test_words_are_merged_once_beside_any_punctuation(tmp_path):
    vocabulary = read_vocabulary(bpe_codec.VOCABULARY)
    write_lexicon(str(tmp_path / "words"), {b" the": [1]})
    encoder = bpe_codec.Encoder(vocabulary, str(tmp_path / "words"))
    merge, merged = encoder._merge, []
    encoder._merge = lambda word: merged.append(word) or merge(word)
    text = " thonre, thonre. thonre! (thonre) thonre's\n\nthonre"
    ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
    assert ids == library(bpe_codec.VOCABULARY).encode(text, add_special_tokens=False).ids
    assert len(merged) == len(set(merged))


def test_decoding_replaces_broken_characters(tmp_path):
    tokenizer = library(bpe_codec.VOCABULARY)
    write_lexicon(str(tmp_path / "words"), {b" the": [1]})
    encoder = bpe_codec.Encoder(read_vocabulary(bpe_codec.VOCABULARY), str(tmp_path / "words"))
    whole = tokenizer.encode("ß 中文 the end", add_special_tokens=False).ids
    first_byte = tokenizer.token_to_id("Ã")
    rows = [whole, [], [first_byte], [first_byte, *whole]]
    assert encoder.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == [
        tokenizer.decode(row, skip_special_tokens=False) for row in rows]


def test_token_counts_equal_the_library(spark, documents):
    tokenizer = library(token_counts.VOCABULARY)
    counted = documents.select("text", token_counts.token_count(spark, F.col("text")).alias("n"))
    for r in counted.collect():
        assert r.n == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)


def test_languages_of_unseen_texts(spark, no_documents):
    random.seed(2)
    parts = {"en": "the of ing tion and er".split(), "de": "der und ung keit sch ein".split()}

    def text(lang):
        return " ".join("".join(random.choices(parts[lang], k=2)) for _ in range(60))

    labelled = spark.createDataFrame(
        [(lang, text(lang)) for lang in parts for _ in range(20)] + [(None, "x"), ("en", None)],
        "lang string, text string")
    model = language_id.learn_languages(labelled)
    assert all(model.infer(text(lang))[0] == lang for lang in parts for _ in range(20))
    assert set(model.infer(text("en") + " " + text("de"))[2]) == {"en", "de"}
    assert [model.infer(t)[0] for t in (None, "", "12 !")] == ["und"] * 3
    nothing = language_id.learn_languages(labelled.limit(0))
    assert nothing.infer("some text") == ("und", 0.0, [])
    assert language_id.drop_unknown_languages(no_documents).count() == 0


def test_more_languages_are_tried_when_two_do_not_pay():
    random.seed(4)
    # Made-up languages; "mix" has words of all others beside many of its own.
    letters = {"a": "abcde", "b": "fghij", "c": "klmno", "own": "pqrst"}

    def text(*langs, words=150):
        return " ".join("".join(random.choices(letters[x], k=6)) for x in langs for _ in range(words))

    samples = {lang: text(lang, words=3000) for lang in "abc"}
    samples["mix"] = text("a", "b", "c", *["own"] * 9, words=3000)
    model = language_id.LanguageModel([*samples], np.stack(
        [language_id.trigram_counts(sample) for sample in samples.values()], 1))
    assert set(model.infer(text("a", "b", "c"))[2]) == {"a", "b", "c"}


def test_texts_stay_when_few_or_none_are_labelled(documents):
    def kept(docs):
        return Counter(r.text for r in language_id.drop_unknown_languages(docs).collect())

    expected = Counter(r.text for r in documents.collect() if any(map(str.isalpha, r.text or "")))
    assert kept(documents.withColumn("lang", F.lit(None).cast("string"))) == expected
    only_held_out = F.when(language_id.is_held_out("doc_id"), F.col("lang"))
    assert kept(documents.withColumn("lang", only_held_out)) == expected


def test_license_notices(spark):
    rows = [(1, "Released under the MIT license. Under the MIT License"), (2, "MIT license, apache"),
            (3, "nc by cc by NC"), (4, None), (5, "GNU General Public License, version 3"), (6, "mit")]
    found = {r.id: [(n.label, n.start) for n in r.notices] for r in license_scan.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [("mit", 1), ("mit", 5)], 2: [], 3: [("cc-by-nc", 2)], 4: [],
                     5: [("gpl-3", 0)], 6: []}


def test_standard_license_texts_and_headers(spark):
    gnu = ("under the terms of the GNU {} Public License as published by\n# the Free Software Foundation,"
           " either version {} of the License, or (at your option) any later version.")
    texts = {
        "mit": "Copyright 2020\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
               "of this software and associated documentation files (the \"Software\"), to deal",
        "gpl-3": gnu.format("General", 3), "gpl-2": gnu.format("General", 2),
        "lgpl-2.1": gnu.format("Lesser General", 2.1), "agpl-3": gnu.format("Affero General", 3),
        "mpl-2": "subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
        "cc-by-sa": "under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "": "Permission is granted to any person; the Mozilla Foundation, v. 2.0, is free software",
    }
    found = license_scan.scan_licenses(spark.createDataFrame([*texts.items()], "doc_id string, text string"))
    assert {r.id: {n.label for n in r.notices} for r in found.collect()} == {
        label: {label} - {""} for label in texts}
    assert not any(n.counted for r in found.collect() for n in r.notices)


def test_protected_values_and_telling_terms(spark):
    # Made-up people and addresses.
    rows = [(i, f"note {i} Zorblax writes from jo@example.org on day {i}") for i in range(4)]
    rows += [(9, "Zorblatt writes on day 3"), (10, None), (11, "10.0.0.256 10.0.0.25")]
    found = {r.id: r for r in disclosure.find_disclosures(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    kinds = Counter(span.kind for span in found[0].spans)
    assert kinds["email"] == 1 and "Zorblax" in {s.value for s in found[0].spans}
    assert not found[9].spans and not found[10].spans
    assert [(s.kind, s.value) for s in found[11].spans] == [("ip", "10.0.0.25")]
    for r in found.values():
        assert all(r.text[s.start:s.end] == s.value for s in r.spans)


def test_telling_terms_come_from_whole_texts(spark):
    # Made-up people and addresses.
    far = " and so the long day went on by the river" * 5
    rows = [(i, f"Zorblax {i}{far} jm@example.org or ann@sample.net{far} {i} Quibble") for i in range(4)]
    rows += [(i, f"{i}{far}") for i in range(10, 60)]
    found = {r.id: r for r in disclosure.find_disclosures(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    terms = {s.value for s in found[0].spans if s.kind == "term"}
    assert {"Zorblax", "Quibble"} <= terms and not terms & {"river", "jm", "ann", "org", "net"}
    assert not found[10].spans


def test_texts_full_of_addresses_are_sanitised_in_linear_time(spark):
    # Made-up addresses.
    pieces = ["", *(f"é{'x' * (i % 7)} " for i in range(60_000)), " end"]
    long = "".join(p + f"a{i}@b.org" for i, p in enumerate(pieces[:-1])) + pieces[-1]
    rows = [(1, long), (2, "a@b.org"), (3, "none"), (4, "")]
    marked = spark.createDataFrame(rows, "id long, text string").select(
        "id", "text", disclosure.protected_values(F.col("text")).alias("spans"))
    started = time.monotonic()
    found = {r.id: r for r in marked.select("*", disclosure.sanitized(
        F.col("text"), F.col("spans"), F.array().cast("array<string>")).alias("clean")).collect()}
    assert time.monotonic() - started < 200
    email = re.compile(disclosure.PATTERNS["email"].replace(r"\G|", ""))
    for i, text in rows:
        assert [(s.start, s.end) for s in found[i].spans] == [m.span() for m in email.finditer(text)]
        assert found[i].clean == email.sub("[email]", text)


def test_of_overlapping_spans_the_last_one_is_replaced(spark):
    spans = "array(named_struct('kind','ip','start',2L,'end',5L,'value','cde')," \
            "named_struct('kind','term','start',4L,'end',7L,'value','efg')," \
            "named_struct('kind','phone','start',0L,'end',4L,'value','abcd'))"
    row = spark.range(1).select(disclosure.sanitized(
        F.lit("abcdefgh"), F.expr(spans), F.array(F.lit("efg"))).alias("clean")).first()
    assert row.clean == "[phone]h"


def test_texts_labelled_undetermined_stay(spark):
    rows = [(i, "der alte fluss fließt vorbei", "und") for i in range(5)] + [
        (9, "the old river runs past", "en"), (10, "12 !?", "und"), (11, None, "und")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language_id.drop_unknown_languages(docs).collect()}
    assert kept == {*range(5), 9}


@pytest.mark.parametrize("n_files", [1, 7])
def test_shards_are_even_and_hold_every_row(spark, scratch, n_files):
    random.seed(3)
    rows = [(i, "é" * random.choice([0, 5, 50, 500]), i, "s") for i in range(900)] + [(None, None, 0, "s")]
    path = f"{scratch}/table"
    spark.createDataFrame(rows, "doc_id long, text string, shard int, file string") \
        .repartition(n_files).write.parquet(path)
    shards = {}
    for r in resharding.reshard(spark, path, 5).collect():
        shards.setdefault(r.shard, []).append(r)
    assert Counter(r.doc.doc_id for s in shards.values() for r in s) == Counter(r[0] for r in rows)
    sizes = [sum(16 + len((r.doc.text or "").encode()) for r in s) for s in shards.values()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1016
    assert all(sorted(r.slot for r in s) == [*range(len(s))] for s in shards.values())


def test_flow_moves_the_fewest_bytes():
    supplies, homes, room = {"a": 10, "b": 2, "c": 6}, {"a": 0, "b": 1}, [6.0, 6.0, 6.0]
    flow = resharding.cheapest_flow(supplies, homes, room)
    assert sum(n for file, shard, n in flow if homes.get(file) != shard) == 10
    assert [sum(n for _, s, n in flow if s == shard) for shard in range(3)] == room


@pytest.fixture(scope="module")
def subwords():
    return Subwords(read_vocabulary(lm_scoring.VOCABULARY), attention.IDS)


@pytest.fixture(scope="module")
def model():
    ids = np.random.default_rng(3).integers(0, 40, 20_000) ** 2 % attention.IDS
    return attention.new_model(attention.pair_counts(ids))


def score_windows(model, windows, kind=None):
    kind = np.zeros(attention.IDS, np.float32) if kind is None else kind
    return attention.probabilities(model, windows, kind, model["follow"] @ kind)


def test_gradients_match_differences(model):
    model = {k: v.astype(np.float64) for k, v in model.items()}
    windows = np.random.default_rng(0).integers(0, 30, (2, 65)) ** 2 % attention.IDS
    for name, slope in attention.gradients(model, windows).items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for step in (1e-5, -2e-5):
            model[name][place] += step
            losses.append(-np.log(score_windows(model, windows)[0]).mean())
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(slope[place], rel=1e-3)
        model[name][place] += 1e-5


def test_gradients_do_not_depend_on_parts(model):
    windows = np.random.default_rng(6).integers(0, 30, (5, 65)) ** 2 % attention.IDS
    whole, parts = (attention.gradients(model, windows, part) for part in (5, 2))
    for name, slope in whole.items():
        assert parts[name] == pytest.approx(slope, abs=1e-6)


def test_equal_places_are_all_pairs_within_a_window():
    targets = np.random.default_rng(5).integers(0, 9, (3, attention.WINDOW))
    targets[1] = 4
    later, before = attention.equal_places(targets)
    expected = {(w * attention.WINDOW + i, w * attention.WINDOW + j) for w, row in enumerate(targets)
                for i in range(len(row)) for j in range(i) if row[i] == row[j]}
    assert len(later) == len(expected) and set(zip(later.tolist(), before.tolist())) == expected


def test_probabilities_of_all_next_subwords_add_up_to_one(model, subwords):
    before = np.random.default_rng(2).integers(0, 30, 64) ** 2 % attention.IDS
    windows = np.column_stack([np.tile(before, (attention.IDS, 1)), np.arange(attention.IDS)])
    found, starts = (part[:, -1] for part in score_windows(model, windows, subwords.starts))
    assert found.sum() == pytest.approx(1, abs=1e-4)
    assert starts == pytest.approx(found[subwords.starts > 0].sum(), abs=1e-4)


def test_words_of_a_given_length_have_no_more_than_all_probability(model, subwords):
    """Every word of one byte, alone in a text, is possible beside longer ones."""
    words = [bytes([b]) for b in range(33, 128)]
    found = lm_scoring.word_scores(model, subwords, [[word] for word in words])
    assert len(found) == 2 * len(words) and 0 < np.exp(found[::2]).sum() <= 1


def test_subwords_spell_their_texts(subwords):
    spelt = {i: bytes([i]) for i in range(256)} | {subwords.end: b"\n"}
    spelt |= {int(i): pair.to_bytes(2, "big") for pair, i in enumerate(subwords.ids) if i >= 0}
    random.seed(4)
    texts = [[], [b"a"], ["straße".encode(), b"the", b"\x00\xff"]] + [
        [bytes(random.choices(range(33, 256), k=random.randrange(1, 9))) for _ in range(n)]
        for n in range(50)]
    ids = subwords.cut(texts)
    assert b"".join(spelt[i] for i in ids) == b"".join(
        b"".join(b" " + word for word in words) + b"\n" for words in texts)
    assert (subwords.starts[ids] > 0).sum() == sum(len(words) + 1 for words in texts)


def test_scores_of_documents(documents, no_documents):
    held_out = F.col("doc_id") == 10
    found = lm_scoring.score_documents(documents, F.coalesce(held_out, F.lit(False))).collect()
    rows = documents.collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [(r.doc_id, [*re.findall(r"[^ \t-\r]+", (r.text or "").translate(lower)), "\n"]) for r in rows]
    uses = Counter(w for i, words in tokens if i != 10 for w in words)
    unseen = uses.total() + len(uses) + 1
    expected = Counter((i, len(w), sum(uses[x] > 0 for x in w), uses.total(), round(sum(
        math.log10((uses[x] + 1) / unseen) for x in w), 3)) for i, w in tokens)
    assert Counter((r.id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3))
                   for r in found) == expected
    assert all(r.attention_score < 0 and r.score < 0 for r in found)
    assert lm_scoring.score_documents(no_documents, held_out).count() == 0


def test_long_unseen_words_cost_all_their_subwords(spark):
    rows = [(1, "the river runs past the old mill"), (2, "水车在河边转动" * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: r for r in lm_scoring.score_documents(docs, F.col("doc_id") == 2).collect()}
    assert found[2].attention_score < -1000
    assert abs(found[2].score - found[2].attention_score) < 10


def test_training_windows_cover_every_subword_once(subwords, monkeypatch):
    monkeypatch.setattr(lm_scoring, "SLICE_BYTES", 100)
    texts = [b"a short text", b"", b"the old mill by the river " * 90, b"one more"]
    expected = subwords.cut([text.split() for text in texts])
    batches = [pa.record_batch({"text": part}) for part in (texts[:2], texts[2:])]
    ids = np.concatenate(list(lm_scoring.training_windows(batches, subwords)))
    learnt = ids[:, 1:].ravel()
    assert learnt[:len(expected)].tolist() == expected.tolist()
    assert set(learnt[len(expected):]) <= {subwords.end} and len(learnt) - len(expected) < 64
    assert ids[1:, 0].tolist() == ids[:-1, -1].tolist()


def test_each_subword_is_scored_once_with_what_stands_before_it(model, subwords):
    numbers, end = np.random.default_rng(1), subwords.end
    texts = [np.append(numbers.integers(0, 99, size), end) for size in (0, 1, 15, 63, 64, 300)]
    found, _ = attention.score_ids(model, np.concatenate(texts), end, subwords.starts)
    expected, step = [], attention.WINDOW - attention.LOOK_BACK
    for ids in texts:
        padded = np.concatenate([[end], ids, np.zeros(attention.WINDOW, int)])
        for i in range(len(ids)):
            at = 0 if i < attention.WINDOW else (i - attention.LOOK_BACK) // step * step
            window = padded[None, at:at + attention.WINDOW + 1]
            expected.append(score_windows(model, window)[0][0, i - at])
    assert found == pytest.approx(np.array(expected), rel=1e-3)


def test_training_makes_repeated_texts_likelier(model, subwords):
    ids = subwords.cut([b"the miller counts his sacks of flour".split()] * 200)
    windows = np.lib.stride_tricks.sliding_window_view(ids, 65)[::64]
    trainer = attention.Trainer(model)
    before = np.log(score_windows(model, windows)[0]).mean()
    for _ in range(20):
        trainer.learn(windows)
    assert np.log(score_windows(trainer.model, windows)[0]).mean() > before + 0.1
