import pytest

#: Made-up documents: copies, near copies, odd rows, and a column whose name
#: the operators use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, group string"


@pytest.fixture()
def documents(spark):
    prose = "the river runs past the old mill and the miller counts his sacks of flour at night"
    rows = [
        (5, prose), (3, prose.replace(" ", "\t\n ", 3)), (9, prose), (9, prose),
        (7, "Under the MIT License, call +1 (017) 555-7713 or mail a.b@example.com."),
        (8, "10.0.0.256 and 10.0.0.25 and 4952935900253052 1 2 3"),
        (1, None), (2, ""), (None, "no id here"), (None, "no id here"), (4, "ärger über maß " * 3000),
        (6, "12 345 !?"), (10, "say " + prose + " again"), (11, "<|endoftext|>ÀΣ 中文's x"),
    ]
    return spark.createDataFrame([(i, t, "de" if t and "ä" in t else "en", None, "x")
                                  for i, t in rows], COLUMNS)


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
