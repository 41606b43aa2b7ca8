"""Exact copies, near copies, benchmark passages: compared with brute force."""

import os
import random
import re
from collections import Counter

import duckdb

from tessera.llm import decontamination, exact_dedup, simhash
from tessera.llm.components import connected_components


def texts_of(df):
    return [(r.doc_id, r.text) for r in df.collect()]


def test_exact_copies_by_brute_force(documents):
    groups = {}
    for doc_id, text in texts_of(documents):
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc_id)
    expected = Counter()
    for ids in groups.values():
        first = min((i for i in ids if i is not None), default=None)
        expected.update((i, first, len(ids)) for i in ids)
    rows = exact_dedup.find_exact_copies(documents).collect()
    assert Counter((r.id, r.keep_id, r.group_size) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)


def test_one_copy_stays_with_its_columns(documents, no_documents):
    kept = exact_dedup.drop_exact_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 6, 7, 8, 10, 11]
    assert exact_dedup.drop_exact_copies(no_documents).count() == 0


def test_a_repeated_row_stays_once(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a  b")], "doc_id long, text string")
    assert texts_of(exact_dedup.drop_exact_copies(rows)) == [(1, "a b")]


def test_crowded_buckets_give_the_same_components(spark):
    random.seed(5)
    centre, values = random.getrandbits(64), set()
    for _ in range(200):
        value = centre
        for _ in range(random.randrange(7)):
            value ^= 1 << random.randrange(64)
        values.add(simhash.signed(value))
    df = spark.createDataFrame([(v,) for v in values], "fp long")
    parent = {v: v for v in values}

    def root(v):
        return v if parent[v] == v else root(parent[v])

    for a in values:
        for b in values:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3:
                parent[root(a)] = root(b)
    groups = {}
    for v in values:
        groups.setdefault(root(v), []).append(v)
    expected = {v: min(g) for g in groups.values() if len(g) > 1 for v in g}
    for crowded in (2000, 5):
        links = simhash.close_fingerprints(df, crowded)
        assert {r.node: r.component for r in connected_components(links).collect()} == expected


def test_near_copies(documents, no_documents):
    found = {(r.id, r.component_id) for r in simhash.find_near_copies(documents).collect()}
    assert {(3, 3), (5, 3), (9, 3), (1, 1), (2, 1), (None, None)} <= found
    kept = simhash.drop_near_copies(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and not {5, 9, 2} & set(ids)
    assert simhash.drop_near_copies(no_documents).count() == 0


def test_benchmark_passages_by_brute_force(spark, documents, no_documents):
    items = [(1, "the river runs past the old mill and the miller counts his lost sacks"),
             (2, "Miller; counts"), (3, None), (4, "!!"), (5, "flour at noon"), (2, "miller counts")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())

    expected = Counter()
    for doc_id, text in texts_of(documents):
        own, hit, names = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            n = min(10, len(w))
            for k in range(len(w) - n + 1 if w else 0):
                for at in range(len(own)):
                    if own[at:at + n] == w[k:k + n]:
                        hit |= {*range(at, at + n)}
                        names.add(str(item))
        if hit:
            expected[doc_id, len(hit), tuple(sorted(names))] = 1
    found = decontamination.find_benchmark_passages(documents, benchmark).collect()
    assert Counter((r.id, r.n_hit, tuple(r["items"])) for r in found) - expected == Counter()
    assert {r.id for r in found} == {doc_id for doc_id, _, _ in expected}
    assert decontamination.drop_contaminated(documents, benchmark).count() == \
        documents.count() - sum(i in {r.id for r in found} for i, _ in texts_of(documents))
    assert decontamination.drop_contaminated(no_documents, benchmark).count() == 0
    assert decontamination.drop_contaminated(documents, benchmark.limit(0)).count() == documents.count()


def test_exact_copies_agree_with_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    connection = duckdb.connect()
    connection.sql(f"create view documents as select * from '{folder}/documents.parquet'")
    expected = connection.sql(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert Counter(map(tuple, exact_dedup.exact_copies(spark, folder).collect())) == Counter(expected)
