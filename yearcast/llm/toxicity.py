"""Toxicity of texts by multiple-instance learning.

Labels say whether a document is toxic, not where. A sentence gets a probability from its words,
and a document is toxic unless all its sentences are harmless (noisy-or). Fitting that to the
labels of documents teaches the score of sentences, which then tells the offending ones. A sentence without
any known word is harmless, so texts don't get more toxic by being long.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.rows import drawn

# Training reads at most about this many documents of either label, as whole texts.
SAMPLE_DOCS = 2_000
# A word counts as a whole and by its first letters.
STEMS = (4, 6)
LEAST_DOCS = 6
# What the weights of a sentence's words must add up to before it is likelier toxic than not.
THRESHOLD = 6.0
# Probability that a document is toxic for no reason that its sentences show.
LEAK = 0.01
SENTENCE = re.compile(r"[^.!?…。！？\n]+[.!?…。！？]*")
WORD = re.compile(r"[^\W\d_]+")


def traits(word: str) -> list[str]:
    """What the model knows of a word: itself and its stems."""
    return list(dict.fromkeys([word, *[f"{word[:n]}-" for n in STEMS]]))


@dataclass(frozen=True)
class Model:
    """What each trait of a word adds to the evidence that its sentence is toxic."""

    weights: dict[str, float]

    def evidence(self, sentence: str, known: dict[str, float]) -> float:
        """Sum over the distinct words of a sentence; `known` remembers those of words."""
        total = 0.0
        for word in set(WORD.findall(sentence.lower())):
            added = known.get(word)
            if added is None:
                added = sum(self.weights.get(t, 0.0) for t in traits(word))
                if len(known) < 1 << 18:
                    known[word] = added
            total += added
        return total


def harmlessness(evidence: np.ndarray) -> np.ndarray:
    """Log probability that a sentence is harmless; 0 without evidence, falling with it."""
    return np.minimum(np.logaddexp(0, -THRESHOLD) - np.logaddexp(0, evidence - THRESHOLD), 0)


def trained(texts: list[str], labels: list[int], steps: int = 300, rate: float = 0.1, sparse: float = 2e-4) -> Model:
    """Model fitted to labelled documents by Adam on the cross-entropy of their noisy-or.

    Both labels weigh the same in total. Small weights are drawn to zero, so words that say
    nothing drop out.
    """
    numbers: dict[str, int] = {}
    known: dict[str, list[int]] = {}

    def traits_in(sentence: str) -> np.ndarray:
        found: set[int] = set()
        for word in set(WORD.findall(sentence.lower())):
            if word not in known:
                known[word] = [numbers.setdefault(t, len(numbers)) for t in traits(word)]
            found.update(known[word])
        return np.fromiter(found, np.int32, len(found))

    cut = [[traits_in(s) for s in SENTENCE.findall(text)] or [np.zeros(0, np.int32)] for text in texts]
    counts = np.bincount(np.concatenate([np.unique(np.concatenate(sentences)) for sentences in cut]), minlength=len(numbers))
    places = np.where(counts >= LEAST_DOCS, np.cumsum(counts >= LEAST_DOCS) - 1, -1)
    names = [t for t, i in numbers.items() if places[i] >= 0]
    found = [places[s][places[s] >= 0] for sentences in cut for s in sentences]
    trait, sentence = np.concatenate(found), np.repeat(np.arange(len(found)), [len(s) for s in found])
    first = np.cumsum([0] + [len(c) for c in cut[:-1]])
    doc = np.repeat(np.arange(len(cut)), [len(c) for c in cut])
    toxic = np.array(labels, bool)
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))

    weights, moment, square = np.zeros(len(names)), np.zeros(len(names)), np.zeros(len(names))
    for step in range(1, steps + 1):
        evidence = np.bincount(sentence, weights[trait], len(found))
        safe = np.add.reduceat(harmlessness(evidence), first) + np.log1p(-LEAK)
        # Slope of the loss in the log probability that all is harmless.
        slope = np.where(toxic, np.exp(safe) / -np.expm1(safe), -1.0) * share
        each = -slope[doc] * (evidence >= 0) / (1 + np.exp(THRESHOLD - evidence))
        slopes = np.bincount(trait, each[sentence], len(names))
        moment += 0.1 * (slopes - moment)
        square += 0.01 * (slopes**2 - square)
        scale = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights -= moment / (1 - 0.9**step) * scale
        weights = np.sign(weights) * np.maximum(np.abs(weights) - sparse * scale, 0)
    return Model({t: float(w) for t, w in zip(names, weights) if w})


def scored(text: str | None, model: Model, known: dict[str, float]) -> tuple[float, list[tuple[int, int, float]]]:
    """Probability that a text is toxic, and the start, end and probability of its sentences that
    are so likelier than not."""
    spans = [m.span() for m in SENTENCE.finditer(text or "")]
    safe = harmlessness(np.array([model.evidence(text[a:b], known) for a, b in spans]))
    toxic = -np.expm1(safe)
    return float(1 - (1 - LEAK) * np.exp(safe.sum())), [(*spans[i], float(toxic[i])) for i in np.flatnonzero(toxic > 0.5)]


def learned(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> Model | None:
    """Model trained on labelled documents; `labels` has the id and a label 0 or 1.

    About `SAMPLE_DOCS` of either label are drawn by a hash of the id before any text is read.
    None if no labelled document is found.
    """
    named = labels.select(F.col(id_column).alias("id"), (F.col(label_column) > 0).alias("label")).where("id is not null").distinct()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = rows.join(F.broadcast(drawn(named, "id", "label", SAMPLE_DOCS)), "id").select("text", "label").collect()
    found = sorted((r["text"] or "", r["label"]) for r in sample)
    return trained([t for t, _ in found], [int(y) for _, y in found]) if found else None


def judged(model: Model | None, text: Column) -> Column:
    """Toxicity of a whole text, as the struct score, offending.

    `offending` lists start, end (in characters, from 0) and score of the sentences that are
    toxic by themselves. Null and empty texts get the lowest score, `LEAK`.
    Without a model every score is 0.
    """

    @F.pandas_udf("score double, offending array<struct<start:int,end:int,score:double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for texts in batches:
            found = [scored(t, model, known) if model else (0.0, []) for t in texts]
            spans = [[{"start": a, "end": b, "score": p} for a, b, p in offending] for _, offending in found]
            yield pd.DataFrame({"score": pd.Series([s for s, _ in found], dtype=float), "offending": pd.Series(spans, dtype=object)})

    return judge(text)
