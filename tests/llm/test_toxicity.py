"""Toxicity learned from document labels only."""

import random

import pytest

from yearcast.llm import toxicity

PLAIN = "the river runs past old stones and green fields where many quiet birds rest at noon".split()


@pytest.fixture(scope="module")
def labelled():
    """Made-up texts; a toxic one has a single sentence with an invented insult."""
    draw, rows = random.Random(3), []
    for i in range(400):
        sentences = [" ".join(draw.choices(PLAIN, k=8)) for _ in range(draw.choice([1, 5, 60]))]
        if i % 4 == 0:
            sentences[draw.randrange(len(sentences))] += f" you {draw.choice(['grumbor', 'Snivvet', 'BLARGTOAD'])}"
        rows.append((i, ". ".join(sentences) + ".", int(i % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.trained([t for i, t, _ in labelled if i % 5], [y for i, _, y in labelled if i % 5])


def test_held_out_documents_are_told_apart_and_sentences_found(labelled, model):
    for _, text, label in labelled[::5]:
        score, offending = toxicity.scored(text, model, {})
        assert (score >= 0.5) == bool(label)
        assert len(offending) == label
        for start, end, _ in offending:
            assert any(word in text[start:end] for word in ("grumbor", "Snivvet", "BLARGTOAD"))


def test_jobs_over_odd_rows(spark, docs, no_docs, labelled):
    rows = spark.createDataFrame([(i, t) for i, t, _ in labelled], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in labelled] + [(None, 1), (900, 1), (0, None)], "doc_id long, toxic int")
    learned = toxicity.learned(rows, labels)
    judged = docs.select("doc_id", toxicity.judged(learned, docs.text).alias("found")).select("doc_id", "found.*").collect()
    assert len(judged) == docs.count()
    assert all(0 <= r["score"] < 0.5 and r["offending"] == [] for r in judged)
    assert no_docs.select(toxicity.judged(learned, no_docs.text)).collect() == []
    assert toxicity.learned(rows, labels.limit(0)) is None
    assert {r[0]["score"] for r in docs.select(toxicity.judged(None, docs.text)).collect()} == {0.0}
    insult = spark.createDataFrame([("Quiet birds rest. What a grumbor!",)], "text string")
    (found,) = insult.select(toxicity.judged(learned, insult.text).alias("found")).select("found.*").collect()
    assert found["score"] > 0.5 and [(s["start"], s["end"]) for s in found["offending"]] == [(17, 33)]
