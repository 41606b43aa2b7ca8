"""Ranked search, similarity join and target sampling: compared with brute force."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import lexical_search, shingle_join, target_sampling
from tessera.llm.words import split_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-/:-`{-\x7f]+", (text or "").translate(LOWER))


@pytest.fixture()
def benchmark(spark):
    """Made-up items: repeated terms, an unknown term, no terms, a null, a repeated row."""
    rows = [(1, "The river, the mill & the flour"), (2, "zebra"), (3, "!!"), (4, None), (5, "ÜBER maß ärger"),
            (1, "The river, the mill & the flour"), (None, "mail MIT")]
    return spark.createDataFrame(rows, "item_id long, text string")


def scores(docs, query):
    """Every positive score of a query, by the formula written out."""
    n_docs, n_words = sum(1 for _, w in docs if w), sum(len(w) for _, w in docs)
    for doc_id, words in docs:
        norm, score = 25 + 75 * len(words) * n_docs // n_words, 0
        for term in query:
            uses = words.count(term)
            holders = sum(term in w for _, w in docs)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
            score += weight * (1_000_000_000 * uses // (1000 * uses + 8 * norm))
        if score > 0:
            yield -score, doc_id is None, doc_id


@pytest.mark.parametrize("block_terms", [lexical_search.BLOCK_TERMS, 1])
def test_search_by_brute_force(spark, documents, benchmark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "CELLS", 7)
    docs = [(r.doc_id, words_of(r.text)) for r in documents.collect()]
    expected = Counter()
    for item_id, text in {(r.item_id, r.text) for r in benchmark.collect()}:
        best = sorted(scores(docs, words_of(text)), key=lambda s: (s[0], s[1], s[2] or 0))[:3]
        expected.update((item_id, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best))
    found = lexical_search.rank_documents(documents, benchmark, top=3)
    assert Counter(map(tuple, found.collect())) == expected and len(expected) == 5


def test_search_without_rows(documents, no_documents, benchmark):
    assert lexical_search.rank_documents(no_documents, benchmark).count() == 0
    nothing = lexical_search.rank_documents(documents, benchmark.limit(0))
    assert nothing.count() == 0 and nothing.columns == ["query_id", "rank", "id", "score"]


def near_copies(size):
    """Made-up texts that differ in some words from one of three others."""
    random.seed(size)
    origins = [[f"w{random.randrange(400)}" for _ in range(60)] for _ in range(3)]
    texts = []
    for _ in range(size):
        words = list(random.choice(origins))
        for _ in range(random.randrange(4)):
            words[random.randrange(len(words))] = f"x{random.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("task_shingles", [shingle_join.TASK_SHINGLES, 900])
def test_similar_texts_by_brute_force(spark, documents, no_documents, task_shingles):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    rows += [(100 + i, text) for i, text in enumerate(near_copies(90))]
    rows += [(300, "a b c"), (301, "A  b\tc"), (302, "a b c d"), (303, "a b c d e f g h i j"),
             (304, "a b c d e f g h i j k")]
    sets = []
    for _, text in rows:
        words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER))
        width = min(4, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set())
    group = [*range(len(rows))]
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and 100 * len(one & other) >= 85 * len(one | other):
                group = [group[b] if g == group[a] else g for g in group]
    expected = Counter()
    for (doc_id, _), shingles, g in zip(rows, sets, group):
        members = [r[0] for r, other in zip(rows, group) if other == g and r[0] is not None]
        expected[doc_id, len(shingles), min(members, default=None)] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shingle_join.find_similar_texts(docs, task_shingles=task_shingles)
    assert Counter(map(tuple, found.collect())) == expected
    assert shingle_join.find_similar_texts(no_documents).count() == 0


def test_similar_sets_share_one_of_their_low_shingles():
    numbers = np.random.default_rng(3)
    for n in (1, 6, 7, 20, 90, 400):
        for _ in range(60):
            one = np.unique(numbers.integers(0, 2 ** 63, n).astype(np.uint64))
            other = np.sort(numbers.choice(one, -(-85 * len(one) // 100), replace=False))
            _, _, take, low = shingle_join.signature(one, 85)
            _, _, other_take, other_low = shingle_join.signature(other, 85)
            # Any order that both agree on may choose the shingles.
            order = {s: i for i, s in enumerate(numbers.permutation(one))}
            assert set(sorted(low, key=order.get)[:take]) & set(sorted(other_low, key=order.get)[:other_take])


def test_different_shingles_of_many_texts_keep_different_keys(spark):
    numbers = F.sequence(F.col("id") * 20_000, F.col("id") * 20_000 + 19_999)
    docs = spark.range(40).select("id", F.array_join(numbers.cast("array<string>"), " ").alias("text"))
    keys = shingle_join.signatures(docs, 85, 4, "id", "text").select(F.explode("low").alias("key"))
    assert keys.agg(F.count("key") - F.count_distinct("key")).first()[0] == 0


def test_crcs_of_all_runs_of_words():
    texts = [b"", b"a", "Über den Fluß, the old mill 12".encode(), b"x" * 5000 + b" y " + b"z" * 300]
    for text in texts:
        words = split_words(text)
        expected = [zlib.crc32(b" ".join(words[i:i + size])) for size in (1, 2, 3)
                    for i in range(len(words) - size + 1)]
        assert target_sampling.run_crcs(words, 1, 3).tolist() == expected


def test_sampling_by_brute_force(spark, documents, benchmark):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    rows += [(100 + i, text.replace("w1", " mill ")) for i, text in enumerate(near_copies(40))]
    target = [r.text for r in benchmark.collect()]

    def buckets(text):
        return [zlib.crc32(w.encode()) % 10_000 for w in words_of(text)]

    corpus_uses, target_uses = (Counter(b for text in texts for b in buckets(text))
                                for texts in ([t for _, t in rows], target))
    expected = []
    for doc_id, text in rows:
        gains = [math.floor(1000 * math.log((target_uses[b] + 1) * (corpus_uses.total() + 10_000) / (
            (corpus_uses[b] + 1) * (target_uses.total() + 10_000)))) for b in buckets(text)]
        weight = sum(gains) // len(gains) if gains else 0
        start = hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8]
        noise = math.floor(-1000 * math.log(-math.log((int(start, 16) + 0.5) / 2 ** 32)))
        expected.append([doc_id, len(gains), weight, weight + noise, None])
    able = sorted((e for e in expected if e[1] >= 20), key=lambda e: (-e[3], e[0] is None, e[0]))
    for rank, row in enumerate(able[:30 * len(able) // 100]):
        row[4] = rank + 1
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = target_sampling.sample_like(docs, benchmark, percent=30).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, expected))


def test_sampling_without_rows(documents, no_documents, benchmark):
    assert target_sampling.sample_like(no_documents, benchmark).count() == 0
    found = target_sampling.sample_like(documents, benchmark.limit(0), percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [*range(1, 1 + sum(r.n_features > 0 for r in found))]
