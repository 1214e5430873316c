"""Documents with odd rows that every corpus operator must cope with."""

import os

import pytest

# Python workers import the library from here wherever the tests are started.
os.environ["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SENTENCE = "The old mill by the river has not turned since the great flood of that long winter."
LONG = " ".join(f"word{i} runs on." for i in range(20_000))
# Invented texts: null, empty, white, repeated, very long and clashing rows.
ROWS = [
    (1, SENTENCE),
    (2, SENTENCE.upper()),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, LONG),
    (7, SENTENCE),
    (7, SENTENCE),
    (None, "A text without an id that still has some words in it."),
    (8, "two words"),
    (9, "Über größere Straßen führt kein Weg zurück. \U0001f600"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """The rows, with columns named like results and intermediate values of the operators."""
    extra = (f"'x' as {c}" for c in ("id", "n_words", "kept", "shard", "slot", "hash", "bits", "words", "found", "key", "count"))
    return spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", *extra)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture
def folder(tmp_path):
    return f"file:{tmp_path}"
