from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.conftest import ROWS


def test_stages_keep_columns_and_decide(spark, tmp_path):
    """Made-up documents: prose in one language, a copy, a leak, junk and the odd rows."""
    words = "one two three four five six seven eight nine ten eleven twelve".split()
    prose = lambda i: " ".join(f"The boat{i}x{k} came in late with {words[k]} fish." for k in range(12))
    leak = "Which metal is liquid at room temperature and was once used in thermometers all over the world"
    made = [(100 + i, prose(i)) for i in range(12)] + [(200, prose(0)), (201, f"{prose(50)} {leak}"), (202, "w### | " * 60)]
    docs = spark.createDataFrame([(*r, "en") for r in [*ROWS, *made]], "doc_id long, text string, lang string").selectExpr("*", "'x' as row", "'y' as found", "1 as count")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    assert {202, 3, 8} & set(kept["quality rules"]) == set()
    assert 200 in kept["language identification"] and 200 not in kept["near-duplicate removal"]
    assert 201 in kept["near-duplicate removal"] and 201 not in kept["benchmark decontamination"]
    assert set(range(100, 112)) <= set(kept["benchmark decontamination"])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert Counter(r["doc_id"] for r in packed) == Counter(kept["benchmark decontamination"])


def test_texts_in_an_unlearned_language_are_dropped(spark, tmp_path):
    """Made-up sentences in two labelled languages, and texts in others without a label."""
    parts = {"en": "the old mill boat river came late with fish and never turned again".split(), "de": "die alte mühle boot fluss kam spät mit fisch und drehte sich nie wieder".split()}
    text = lambda lang, i: " ".join(parts[lang][(i * k + k * k) % 13] for k in range(1, 40)) + "."
    rows = [(1000 * n + i, text(lang, i), lang) for n, lang in enumerate(parts) for i in range(60)]
    others = ["Vanha mylly joen rannalla ei ole pyörinyt pitkän talven suuren tulvan jälkeen. ", "Stary młyn nad rzeką nie obracał się od czasu wielkiej powodzi. ", "Старая мельница у реки не вращалась со времени наводнения. "]
    rows += [(5000 + i, other * 4, None) for i, other in enumerate(others)]
    rows += [(5100, others[0] * 90, None), (6000, " ".join(text(lang, i) for lang in parts for i in range(100, 112)), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_identified(spark, docs, str(tmp_path)).collect()}
    # The last text is half in one and half in the other learned language.
    assert kept == {i for i, _, lang in rows if lang} | {6000}


def test_a_corpus_without_language_labels_is_an_error(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Some words."), (2, None)], "doc_id long, text string").selectExpr("*", "cast(null as string) as lang")
    with pytest.raises(ValueError, match="language label"):
        corpus_pipeline.keep_identified(spark, docs, str(tmp_path))
    assert corpus_pipeline.keep_identified(spark, docs.where("text is null"), str(tmp_path)).collect() == []


WORDS = "north wind over hills brought rain snow fog hail frost clouds thunder and then quiet sun for weeks along coast roads".split()
LEAK = "Which metal is liquid at room temperature and was once used in thermometers all over the world"


def story(n):
    """A made-up text that shares few runs of words with those of other numbers."""
    return " ".join(" ".join(f"{WORDS[(n * 7 + k * 3 + j * j) % 20]}{n}" if j == 2 else WORDS[(n * 5 + k * (n + 1) + j * 3) % 20] for j in range(7)).capitalize() + "." for k in range(12))


def kept_texts(spark, stage, rows, root):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' as lang")
    return Counter((r["doc_id"], r["text"]) for r in stage(spark, docs, str(root)).collect())


def test_verdicts_reach_rows_without_an_id(spark, tmp_path):
    """Made-up junk, a copy and a benchmark item, none of them with an id."""
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    good = [(i, story(i)) for i in range(8)] + [(None, story(8))]
    for stage, bad in (
        (corpus_pipeline.keep_good, "w### | " * 60),
        (corpus_pipeline.keep_one_of_each_group, story(0)),
        (corpus_pipeline.keep_clean_of_benchmark, f"{story(9)} {LEAK}"),
    ):
        assert kept_texts(spark, stage, [*good, (None, bad)], tmp_path) == Counter(good)


def test_different_texts_of_one_id_are_decided_apart(spark, tmp_path):
    """A made-up id with two good texts, one of them twice, and one that is junk."""
    good = [(i, story(i)) for i in range(8)] + [(3, story(9))]
    assert kept_texts(spark, corpus_pipeline.keep_one_of_each_group, [*good, (3, story(9)), (None, story(10)), (None, story(10))], tmp_path) == Counter([*good, (None, story(10))])
    assert kept_texts(spark, corpus_pipeline.keep_good, [*good, (3, "w### | " * 60)], tmp_path) == Counter(good)
