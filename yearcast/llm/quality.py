"""Document quality by weak supervision.

Simple rules look at measures of a text and vote good (1), bad (-1) or abstain (0). No rule
is trusted outright: expectation-maximisation over the counts of all vote patterns estimates
how often each rule is right about good and about bad documents, and a document's posterior
probability of being good replaces a verdict that needs every rule to pass.

Everything per document is a Spark column expression. The only values on the driver are the
counts of vote patterns, at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.rows import WHITE_SPACE, pairs, words
from yearcast.plans.workspace import ensure_checkpoint_dir

SYMBOLS = "#*$%&|<>"
NOT_WHITE = r"[^\x20\x09-\x0D]+"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of counts per document: the id and

    - n_words, word_chars: words and the characters in them
    - n_symbols: characters of ``#*$%&|<>``
    - n_lines, n_dup_lines, n_ended_lines: lines with a word; those equal to an earlier
      line; those whose last character closes a sentence
    - n_repeat_words: words inside runs of eight words that occur more than once in the text
    - n_stutters: words equal to the word before; n_marks: characters that are neither
      letters of any script nor white space

    A null, empty or all-white text has zero everywhere. Repeated rows and null ids are kept
    as they are; other input columns are not read.
    """
    has_word = lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0
    ends = lambda line: F.right(F.rtrim(line, F.lit(WHITE_SPACE)), F.lit(1)).isin(*'.!?:"…»”')
    split = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).select(
        "id",
        F.transform(words(F.col("text")), lambda word: F.xxhash64(word)).alias("hashes"),
        (F.length("text") - F.length(F.regexp_replace("text", NOT_WHITE, ""))).alias("word_chars"),
        F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), has_word).alias("lines"),
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\p{L}\s]+", "").alias("marks"),
    )
    hashed = split.select(
        "id",
        F.size("hashes").cast("long").alias("n_words"),
        F.coalesce("word_chars", F.lit(0)).cast("long").alias("word_chars"),
        (F.length("marks") - F.length(F.translate("marks", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("lines", ends)).cast("long").alias("n_ended_lines"),
        F.length("marks").cast("long").alias("n_marks"),
        "hashes",
    )
    kept = ["id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_ended_lines", "n_marks"]
    twos = hashed.select(
        *kept,
        F.size(F.filter("hashes", lambda h, i: h == F.get("hashes", i - 1))).cast("long").alias("n_stutters"),
        pairs(F.col("hashes"), 1).alias("runs"),
    )
    fours = twos.withColumn("runs", pairs(F.col("runs"), 2))
    eights = fours.withColumn("runs", pairs(F.col("runs"), 4))
    # Only texts in which a run occurs twice are sorted: equal runs become neighbours, and the
    # places of these say how many words each adds to those covered before.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.sort_array(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    same = lambda x, k: F.get("placed", k)["run"].eqNullSafe(x["run"])
    again = F.filter("placed", lambda x, k: same(x, k - 1) | same(x, k + 1))
    adds = F.transform("places", lambda at, k: F.least(F.coalesce(F.get("places", k + 1) - at, F.lit(REPEAT_WORDS)), F.lit(REPEAT_WORDS)))
    return (
        eights.withColumn("placed", F.when(repeats, placed))
        .withColumn("places", F.sort_array(F.transform(again, lambda x: x["at"])))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(adds, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"))
        .drop("runs", "placed", "places")
        .withColumnRenamed("id", id_column)
    )


def base_failed() -> Column:
    """True for texts too short to judge or mostly made of repeated runs of words."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0).cast("tinyint")


def rules() -> dict[str, Column]:
    """The voting rules over the columns of `measures`; shares of nothing abstain.

    The last four only ever vote bad: that a text has no repeats says little for it.
    """
    per_word = lambda count: F.try_divide(F.col(count), F.col("n_words"))
    per_line = lambda count: F.try_divide(F.col(count), F.col("n_lines"))
    marks = F.try_divide(F.col("n_marks"), F.col("word_chars"))
    never = F.lit(False)
    return {
        "few symbols": _vote(per_word("n_symbols") < 0.02, per_word("n_symbols") > 0.1),
        "mostly letters": _vote(marks < 0.08, marks > 0.12),
        "lines end sentences": _vote(per_line("n_ended_lines") > 0.9, per_line("n_ended_lines") < 0.3),
        "odd word length": _vote(never, ~per_word("word_chars").between(3, 10)),
        "lines repeat": _vote(never, per_line("n_dup_lines") > 0.4),
        "runs repeat": _vote(never, per_word("n_repeat_words") > 0.25),
        "words stutter": _vote(never, per_word("n_stutters") > 0.2),
    }


@dataclass(frozen=True)
class Accuracies:
    """Estimated share of good documents, and how often each rule's votes are right."""

    good_share: float
    right: tuple[float, ...]

    def prior_odds(self) -> float:
        """Log odds that a document is good before any vote."""
        return math.log(self.good_share / (1 - self.good_share))

    def weight(self, rule: int) -> float:
        """What a good vote of a rule adds to the log odds, and a bad vote takes from them.

        A rule that is wrong more often than right counts for nothing.
        """
        return max(0.0, math.log(self.right[rule] / (1 - self.right[rule])))

    def probability(self, votes: tuple[int, ...]) -> float:
        """Posterior probability that a document with these votes is good."""
        return 1 / (1 + math.exp(-self.prior_odds() - sum(v * self.weight(j) for j, v in enumerate(votes))))


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> Accuracies:
    """Expectation-maximisation over the number of documents with each vote pattern.

    It starts from rules that are right nine times in ten and four good documents in five.
    Imagined votes of that accuracy, a hundredth of all documents and one more, keep rules
    that never vote and corpora without bad documents defined.
    """
    n_rules = len(next(iter(patterns), rules()))
    start, good_start = 0.9, 0.8
    extra = 1 + sum(patterns.values()) / 100
    now = Accuracies(good_start, (start,) * n_rules)
    for _ in range(rounds):
        good_docs, docs = good_start * extra, extra
        right, cast = [start * extra] * n_rules, [extra] * n_rules
        for votes, n in patterns.items():
            good = now.probability(votes)
            good_docs, docs = good_docs + good * n, docs + n
            for j, vote in enumerate(votes):
                if vote:
                    cast[j] += n
                    right[j] += n * (good if vote > 0 else 1 - good)
        now = Accuracies(good_docs / docs, tuple(r / c for r, c in zip(right, cast)))
    return now


def learned(measured: DataFrame) -> Accuracies:
    """Accuracies of the rules, from the vote patterns of all measured documents."""
    votes = F.array(*rules().values())
    return estimate({tuple(r["votes"]): r["count"] for r in measured.groupBy(votes.alias("votes")).count().collect()})


def good_probability(accuracies: Accuracies) -> Column:
    """Posterior probability that a measured document is good."""
    votes = [vote * accuracies.weight(j) for j, vote in enumerate(rules().values())]
    return 1 / (1 + F.exp(-sum(votes, F.lit(accuracies.prior_odds()))))


def judged(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.5) -> DataFrame:
    """Measures of every document with base_failed, quality (the posterior) and kept.

    A document is kept if it doesn't fail the base checks and its posterior probability of
    being good is at least `least`. The measures are written once to the session's shared
    checkpoint folder, because learning and judging both read them. Empty input gives an
    empty result; null and empty texts fail the base checks.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = measures(docs, id_column, text_column).checkpoint()
    accuracies = learned(measured)
    return (
        measured.withColumn("base_failed", base_failed())
        .withColumn("quality", good_probability(accuracies))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
    )
