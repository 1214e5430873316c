import re
from collections import defaultdict

from tests.llm.conftest import ROWS
from yearcast.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    """The base measures by plain loops."""
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    places, covered = defaultdict(list), set()
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    for found in places.values():
        if len(found) > 1:
            covered.update(p + k for p in found for k in range(8))
    symbols = sum((text or "").count(s) for s in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_loops(spark, docs):
    run = "one two three four five six seven eight nine "
    texts = [run * 2, run + "x " + run, "a " * 30, "same line\nsame line\n\n\nother | line #1", "$%&|<>#*", run * 3 + "end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(docs.select("doc_id", "text"))
    found = quality.measures(rows).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    wanted = [(i, *counts(t)) for i, t in [*enumerate(texts), *ROWS]]
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(((r["doc_id"], *(r[n] for n in names)) for r in found), key=key) == sorted(wanted, key=key)


def test_estimated_accuracies_order_rules_by_how_right_they_are():
    # 90 good and 10 bad documents; the third rule guesses.
    patterns = {(1, 1, 1): 45, (1, 1, -1): 43, (1, 0, 1): 2, (-1, -1, 1): 5, (-1, -1, -1): 5}
    found = quality.estimate(patterns)
    assert found.right[0] > 0.9 > 0.7 > found.right[2]
    assert found.probability((1, 1, -1)) > 0.9
    assert found.probability((-1, -1, 1)) < 0.1
    assert found.good_share > 0.8


def test_symbols_fail_and_prose_passes(spark):
    prose = [(i, f"On day {i} the boats came in late. " * 1 + " ".join(f"They carried w{i}x{k} and salt." for k in range(9))) for i in range(40)]
    junk = [(100 + i, " ".join(f"w{i}x{k}### |" for k in range(40))) for i in range(8)]
    found = quality.judged(spark.createDataFrame(prose + junk, "doc_id long, text string")).collect()
    assert all(r["kept"] == (r["doc_id"] < 100) for r in found)


def test_no_documents(no_docs):
    assert quality.judged(no_docs).collect() == []
