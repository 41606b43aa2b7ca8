"""Item cosine similarity on small hand-checked and generated ratings."""

import math
import random

from tessera.operators import similarity as S


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, item_id long, rating int")


def test_small_case(spark):
    r = _ratings(spark, [(1, 10, 3), (1, 20, 4), (2, 10, 4), (2, 20, 3), (3, 10, 5), (3, 30, 2),
                         (4, 40, 0), (4, 50, 0)])
    got = {(x.item1, x.item2): (round(x.score, 2), x.num_pairs)
           for x in S.item_cosine(r).collect()}
    assert got == {(10, 20): (0.96, 2), (10, 30): (1.0, 1), (40, 50): (0.0, 1)}


def test_repeated_rows_multiply_pairs(spark):
    r = _ratings(spark, [(1, 1, 5), (1, 1, 5), (1, 2, 4), (1, 2, 3)])
    pairs = S.co_rated_pairs(r)
    assert pairs.count() == 4
    assert S.item_cosine(r).collect()[0].num_pairs == 4


def _random_ratings(spark, seed=5):
    rnd = random.Random(seed)
    rows = []
    for user in range(60):
        for item in rnd.sample(range(1, 15), rnd.randrange(1, 10)):
            rows.append((user, item, rnd.randrange(1, 6)))
            if rnd.random() < 0.05:
                rows.append((user, item, rnd.randrange(1, 6)))
    return _ratings(spark, rows)


def _brute_force(rows):
    by_user = {}
    for u, i, x in rows:
        by_user.setdefault(u, []).append((i, x))
    sums = {}
    for items in by_user.values():
        for i, x in items:
            for j, y in items:
                if i < j:
                    s = sums.setdefault((i, j), [0, 0, 0, 0])
                    s[0] += x * y; s[1] += x * x; s[2] += y * y; s[3] += 1
    out = {}
    for k, (xy, xx, yy, n) in sums.items():
        den = math.sqrt(xx) * math.sqrt(yy)
        out[k] = (xy / den if den else 0.0, n)
    return out


def test_matches_brute_force(spark):
    r = _random_ratings(spark)
    expected = _brute_force([tuple(x) for x in r.collect()])
    got = {(x.item1, x.item2): (x.score, x.num_pairs) for x in S.item_cosine(r).collect()}
    assert got.keys() == expected.keys()
    for k, (score, n) in expected.items():
        assert abs(got[k][0] - score) < 1e-12 and got[k][1] == n


def test_one_item_path_equals_full_scoring(spark):
    r = _random_ratings(spark, seed=9)
    full = {(x.item1, x.item2): (x.score, x.num_pairs)
            for x in S.item_cosine(r).where("item1 = 3 or item2 = 3").collect()}
    part = {(x.item1, x.item2): (x.score, x.num_pairs)
            for x in S.score_pairs(S.pairs_with_item(r, 3)).collect()}
    assert full.keys() == part.keys()
    for k in full:
        assert abs(full[k][0] - part[k][0]) < 1e-12 and full[k][1] == part[k][1]


def test_support_pruning_keeps_every_strong_pair(spark):
    r = _random_ratings(spark, seed=2)
    for support in (3, 8, 15):
        full = S.strong_pairs(S.item_cosine(r), 0.5, support)
        pruned = S.strong_pairs(S.item_cosine(S.supportable_ratings(r, support)), 0.5, support)
        assert sorted(map(tuple, full.collect())) == sorted(map(tuple, pruned.collect()))


def test_top_similar_and_similar_items(spark):
    scored = spark.createDataFrame(
        [(1, 2, 0.99, 60), (1, 3, 0.98, 70), (2, 3, 0.99, 51), (1, 4, 0.99, 50), (1, 5, 0.5, 90)],
        "item1 long, item2 long, score double, num_pairs long")
    strong = S.strong_pairs(scored)
    top = {(r.item_id, r.similar_item_id) for r in S.top_similar_per_item(strong, 1).collect()}
    assert top == {(1, 2), (2, 1), (3, 2)}
    near = [r.similar_item_id for r in S.similar_items(scored, 1).collect()]
    assert near == [2, 3]


def test_an_active_user_is_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(S, "BLOCK_ROWS", 10)
    rows = [(1, i, i % 5) for i in range(95)] + [(2, 3, 1), (2, 90, 2), (None, 1, 1), (None, 2, 1)]
    pairs = S.co_rated_pairs(spark.createDataFrame(rows, "user_id long, item_id long, rating int"))
    found = sorted((r.user_id, r.item1, r.item2, r.rating1, r.rating2) for r in pairs.collect())
    assert found == sorted((u, i, j, x, y) for u, i, x in rows for v, j, y in rows
                           if u is not None and u == v and i < j)
