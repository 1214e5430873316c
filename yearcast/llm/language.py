"""Language identification by a convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide over the embedded
bytes of a window, each filter keeps its highest response, and a softmax over these gives the
language. The network is trained in numpy on labelled documents. Because a filter's response
is a sum over its places, prediction looks up one precomputed row per byte and place instead
of multiplying embeddings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.rows import drawn

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDED = 8
# Training reads about this many documents of each language at most, as whole texts.
SAMPLE_DOCS = 200
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
OTHER_THAN_LETTERS = regex.compile(r"[^\p{L}]+")
# Runs of three bytes are counted in this many places, a prime number.
RUN_PLACES = 65_521
# A text may change between learned languages after so many runs.
PIECE = 256
FOLDS = 5


def windows(text: str) -> np.ndarray:
    """All of a text's bytes, A-Z in lower case, in rows of one window; the last is filled with zeros."""
    raw = np.frombuffer(text.encode().lower(), np.uint8)
    rows = np.zeros(max(1, -(-len(raw) // WINDOW)) * WINDOW, np.uint8)
    rows[: len(raw)] = raw
    return rows.reshape(-1, WINDOW)


@dataclass(frozen=True)
class Network:
    """Weights: an embedding per byte, filters by width, and the softmax layer."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: tuple[np.ndarray, ...]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def tables(self) -> list[list[np.ndarray]]:
        """By width and place in the filter: what each byte adds to the responses."""
        return [[self.embedding @ w[j] for j in range(len(w))] for w in self.filters]

    def probabilities(self, rows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Language probabilities of each window."""
        pooled = []
        for places in tables:
            reach = WINDOW - len(places) + 1
            sums = places[0][rows[:, :reach]]
            for j, table in enumerate(places[1:], 1):
                sums += table[rows[:, j : j + reach]]
            pooled.append(sums.max(axis=1))
        hidden = np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0)
        return softmax(hidden @ self.output + self.output_bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def trained(texts: list[str], labels: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network:
    """Network fitted to labelled texts by Adam on the cross-entropy of their windows."""
    languages = tuple(sorted(set(labels)))
    cut = [windows(t) for t in texts]
    rows = np.concatenate(cut)
    wanted = np.repeat([languages.index(x) for x in labels], [len(c) for c in cut])
    rng = np.random.default_rng(seed)
    start = lambda *shape: rng.normal(0, 1 / np.sqrt(np.prod(shape[:-1])), shape).astype(np.float32)
    weights = [rng.normal(0, 0.5, (256, EMBEDDED)).astype(np.float32)]
    weights += [start(w, EMBEDDED, FILTERS) for w in WIDTHS]
    weights += [np.zeros(len(WIDTHS) * FILTERS, np.float32), start(len(WIDTHS) * FILTERS, len(languages)), np.zeros(len(languages), np.float32)]
    moments, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            step += 1
            for i, slope in enumerate(_gradients(weights, rows[chosen], wanted[chosen])):
                moments[i] += 0.1 * (slope - moments[i])
                squares[i] += 0.001 * (slope**2 - squares[i])
                weights[i] -= rate * (moments[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    n = len(WIDTHS)
    return Network(languages, weights[0], tuple(weights[1 : n + 1]), *weights[n + 1 :])


def _gradients(weights: list[np.ndarray], rows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """Slope of the mean cross-entropy in every weight; only the place of a filter's highest
    response passes a slope on."""
    embedding, filters = weights[0], weights[1 : len(WIDTHS) + 1]
    bias, output, output_bias = weights[len(WIDTHS) + 1 :]
    n = np.arange(len(rows))
    highest, pooled = [], []
    for w in filters:
        reach = WINDOW - len(w) + 1
        sums = sum((embedding @ w[j])[rows[:, j : j + reach]] for j in range(len(w)))
        highest.append(sums.argmax(axis=1))
        pooled.append(np.take_along_axis(sums, highest[-1][:, None], 1)[:, 0])
    raw = np.concatenate(pooled, axis=1) + bias
    hidden = np.maximum(raw, 0)
    off = softmax(hidden @ output + output_bias)
    off[n, wanted] -= 1
    off /= len(rows)
    back = (off @ output.T) * (raw > 0)
    d_embedding, d_filters = np.zeros_like(embedding), []
    for k, w in enumerate(filters):
        slope = back[:, k * FILTERS : (k + 1) * FILTERS]
        d_filter = np.zeros_like(w)
        for j in range(len(w)):
            seen = rows[n[:, None], highest[k] + j]
            d_filter[j] = np.einsum("nfe,nf->ef", embedding[seen], slope)
            np.add.at(d_embedding, seen, slope[..., None] * w[j].T)
        d_filters.append(d_filter)
    return [d_embedding, *d_filters, back.sum(axis=0), hidden.T @ off, off.sum(axis=0)]


def sampled(labelled: DataFrame, key: str, text_column: str = "text", label_column: str = "lang") -> list[tuple[str, str]]:
    """A bounded sample of labelled texts, as sorted pairs of label and text.

    Of each language about `SAMPLE_DOCS` documents are drawn by a hash of `key`. Rows without a
    label or any letter don't count.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text_column).alias("text"), F.col(label_column).alias("label"))
    sample = drawn(rows.where(F.col("text").rlike(r"\p{L}")), "key", "label", SAMPLE_DOCS)
    return sorted((r["label"], r["text"]) for r in sample.select("label", "text").collect())


def learned(labelled: DataFrame, key: str, text_column: str = "text", label_column: str = "lang") -> Network | None:
    """Network trained on the texts that `sampled` draws; None without any."""
    found = sampled(labelled, key, text_column, label_column)
    return trained([t for _, t in found], [label for label, _ in found]) if found else None


def byte_runs(text: str) -> np.ndarray:
    """Place of every run of three bytes in a text's lower-case words; digits and marks don't count."""
    raw = np.frombuffer(f" {OTHER_THAN_LETTERS.sub(' ', text)} ".lower().encode(), np.uint8).astype(np.int64)
    return ((raw[:-2] << 16) + (raw[1:-1] << 8) + raw[2:]) % RUN_PLACES


@dataclass(frozen=True)
class Familiarity:
    """How common byte runs are in each learned language, and how common those of a text must be.

    The network has to choose among the languages it learned, and is often sure of one for a
    text in none of them. The mean log probability of a text's byte runs tells these apart.
    """

    logs: tuple[np.ndarray, ...]
    least: tuple[float, ...]

    def known(self, text: str) -> bool:
        """Whether the text is as common in the languages as their own documents are.

        Each piece counts by the language that suits it best, so a text in several of them is known.
        """
        runs = byte_runs(text)
        starts = np.arange(0, len(runs), PIECE)
        sizes = np.diff(np.append(starts, len(runs)))
        margins = [np.add.reduceat(logs[runs], starts) - least * sizes for logs, least in zip(self.logs, self.least)]
        return bool(margins) and float(np.max(margins, axis=0).sum()) >= 0


def familiarity(sample: list[tuple[str, str]]) -> Familiarity:
    """Byte runs of each language in a sample, with the bound that its documents set.

    Each document is scored by the runs of the other folds, so it is held out. The bound lies
    below the lower quartile of these scores by three times the distance of the quartiles, and
    by 1.5 at least, because a few documents of one kind are closer together than a language.
    Wrongly labelled documents hardly move it, nor do other languages.
    """
    logs, least = [], []
    log = lambda counts: np.log((counts + 0.01) / (counts + 0.01).sum()).astype(np.float32)
    for language in sorted({label for label, _ in sample}):
        runs = [byte_runs(t) for label, t in sample if label == language]
        folds = [np.bincount(np.concatenate([np.empty(0, np.int64), *runs[k::FOLDS]]), minlength=RUN_PLACES) for k in range(FOLDS)]
        total = sum(folds)
        others = [log(total - fold) for fold in folds]
        low, high = np.quantile([others[i % FOLDS][r].mean() for i, r in enumerate(runs)], [0.25, 0.75])
        logs.append(log(total))
        least.append(float(low - max(1.5, 3 * (high - low))))
    return Familiarity(tuple(logs), tuple(least))


def in_known_language(known: Familiarity, text: Column) -> Column:
    """Whether a text is in one of the learned languages; false for texts without a letter."""

    @F.pandas_udf("boolean")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(t and LETTER.search(t)) and known.known(t) for t in texts], dtype=bool)

    return judge(text)


def predicted(network: Network | None, text: Column) -> Column:
    """Language and score of a whole text, as the struct lang, score.

    The score is the language's mean probability over the text's windows, weighted by their
    bytes. Null texts and those without a letter are `und` with score 0, as is every text
    when there is no network.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        tables = network.tables() if network else None
        found = [(UNKNOWN, 0.0)] * len(texts)
        held: list[tuple[int, np.ndarray, int]] = []

        def finish() -> None:
            rows = np.concatenate([r for _, r, _ in held])
            # Some hundred windows at a time keep the sums inside the processor's cache.
            each = np.concatenate([network.probabilities(rows[i : i + 64], tables) for i in range(0, len(rows), 64)])
            firsts = np.cumsum([0] + [len(r) for _, r, _ in held[:-1]])
            size = np.full(len(rows), WINDOW, float)
            size[firsts + [len(r) - 1 for _, r, _ in held]] = [n - WINDOW * (len(r) - 1) for _, r, n in held]
            mean = np.add.reduceat(each * size[:, None], firsts) / np.add.reduceat(size, firsts)[:, None]
            for (i, _, _), p in zip(held, mean):
                found[i] = (network.languages[int(p.argmax())], float(min(1.0, p.max())))

        total = 0
        for i, t in enumerate(texts):
            if network and t and LETTER.search(t):
                held.append((i, windows(t), len(t.encode())))
                total += len(held[-1][1])
                if total > 4096:
                    finish()
                    held, total = [], 0
        if held:
            finish()
        return pd.DataFrame(found, columns=["lang", "score"])

    return predict(text)
