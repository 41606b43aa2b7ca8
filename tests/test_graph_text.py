"""Graph degrees and log tokens."""

import os

from tessera.operators import graph as G
from tessera.operators import text as T
from tessera.plans.graph_jobs import least_connected_from_text


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_degrees_count_tokens(spark):
    lines = _lines(spark, ["1 2 3", "1 4", "2 1 ", "3", "4", "1 4"])
    got = {r.node: r.degree for r in G.node_degrees(lines).collect()}
    assert got == {"1": 4, "2": 2, "3": 0, "4": 0}


def test_least_connected_drops_unnamed(spark):
    lines = _lines(spark, ["1 2 3", "2 1", "3", "4"])
    names = spark.createDataFrame([(3, "Three"), (1, "One")], "node_id long, name string")
    got = [tuple(r) for r in G.least_connected(lines, names).collect()]
    assert got == [(3, "Three", 0)]


def test_least_connected_from_text_files(spark, scratch):
    with open(os.path.join(scratch, "names.txt"), "w", encoding="utf-8") as f:
        f.write('1 "Captain Blue"\n2 "Iron/Man"\n3 Solo\n')
    with open(os.path.join(scratch, "graph.txt"), "w", encoding="utf-8") as f:
        f.write("1 2 3\n2 1\n3 1\n")
    got = sorted(tuple(r) for r in least_connected_from_text(
        spark, os.path.join(scratch, "graph.txt"), os.path.join(scratch, "names.txt")).collect())
    assert got == [(2, "Iron/Man", 1), (3, "Solo", 1)]


def test_tokens_keep_empty_pieces(spark):
    df = spark.createDataFrame([(1, "Hello World"), (2, " a  b "), (3, "")], "n long, s string")
    got = [(r.n, r.pos, r.token) for r in T.split_words(df, "s", ["n"]).orderBy("n", "pos")
           .collect()]
    assert got == [(1, 0, "Hello"), (1, 1, "World"), (2, 0, ""), (2, 1, "a"), (2, 2, ""),
                   (2, 3, "b"), (2, 4, ""), (3, 0, "")]
    lengths = [r.length for r in T.word_lengths(df, "s", ["n"]).where("n = 1").orderBy("pos")
               .collect()]
    assert lengths == [5, 5]


def test_error_words_and_counts(spark):
    df = spark.createDataFrame([(1, "ERROR: connection failed"), (2, "INFO: ok"),
                                (3, " ERROR: no"), (4, "error: no"), (5, "ERRORS x")],
                               "n long, s string")
    words = [r.word for r in T.error_words(df, "s", ["n"]).orderBy("n", "pos").collect()]
    assert words == ["ERROR:", "CONNECTION", "FAILED", "ERRORS", "X"]
    counts = {r.token: r.n for r in T.word_counts(df, "s").collect()}
    assert counts["no"] == 2 and "" not in counts


def test_degrees_of_separation(spark):
    lines = spark.createDataFrame([("1 2  2 1",), ("3 2",), ("3 4 07",), ("7 8",), ("",), ("9",)], "line string")
    found = {r.node: r.degrees for r in G.degrees_of_separation(lines, "1").collect()}
    assert found == {"1": 0, "2": 1, "3": 2, "4": 3, "07": 3}
    assert [tuple(r) for r in G.degrees_of_separation(lines, "9").collect()] == [("9", 0)]
    assert G.degrees_of_separation(lines, "5").count() == 0
