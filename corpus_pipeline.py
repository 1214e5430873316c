"""From raw documents to padded training batches.

The stages in `STAGES` run in order. Each gets what the one before it kept, decides about
every document, and returns the kept ones with all their columns; the last one returns the
batch of each document instead.

A null text counts as an empty one, which the quality rules reject. Repeated rows share every
verdict until the near-duplicate stage keeps one of them. Documents without an id are decided
about by their text. Without documents every stage returns no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.llm import contamination, jobs, language, quality, simhash
from yearcast.llm.rows import broadcast_if_small
from yearcast.plans.workspace import fresh_folder

KEY = "_row_key"


def row_key() -> Column:
    """What tells a document's row from others: its id and text, so only exact repeats share it.

    It is never null, and in its order ids come first and rows without one last.
    """
    text = F.sha1(F.coalesce("text", F.lit("")).cast("binary"))
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"), text.alias("text"))


def keyed(docs: DataFrame) -> DataFrame:
    """Key and text of every document."""
    return docs.select(row_key().alias(KEY), "text")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose row key isn't among the rejected."""
    keys = rejected.select(KEY).distinct().checkpoint()
    return docs.join(broadcast_if_small(keys), row_key() == F.col(KEY), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return without(docs, quality.judged(keyed(docs), id_column=KEY).where("not kept"))


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without an identified language; known languages train the network.

    The network names the likeliest of these, and a text that is in none of them is told by its
    byte runs, which are rarer than those of the labelled documents. Raises ValueError when
    there are texts but none has a label, because nothing can be identified then.
    """
    sample = language.sampled(docs.select(row_key().alias(KEY), "text", "lang"), key=KEY)
    if not sample and not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError("no document with text has a language label (column lang) to learn from")
    network = language.trained([t for _, t in sample], [label for label, _ in sample]) if sample else None
    known = language.in_known_language(language.familiarity(sample), F.col("text"))
    row = F.struct(*docs.columns).alias("row")
    found = docs.select(row, language.predicted(network, F.col("text")).alias("found"), known.alias("known"))
    return found.where((F.col("found.lang") != language.UNKNOWN) & F.col("known")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, and one row of it.

    Different texts under one id are different documents.
    """
    groups = simhash.grouped(keyed(docs), shingle_words=3, distance=2, id_column=KEY).checkpoint()
    first = F.col(KEY) == F.col("component_id")
    firsts = without(docs, groups.where(~first))
    repeated = groups.where(first).groupBy(KEY).count().where("count > 1").select(KEY).checkpoint()
    if repeated.isEmpty():
        return firsts
    once = firsts.withColumn(KEY, row_key()).join(broadcast_if_small(repeated), KEY, "left_semi").dropDuplicates([KEY])
    return without(firsts, repeated).union(once.select(docs.columns))


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without(docs, contamination.leaks(keyed(docs), jobs.table(spark, root, "benchmark"), id_column=KEY))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Batch of every remaining document."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; each stage's result is written to
    the session's shared checkpoint folder and read back."""
    folder = fresh_folder(spark, "corpus")
    docs = jobs.table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
