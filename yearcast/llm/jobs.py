"""Whole-table jobs over a text corpus: functions of (spark, table folder).

Each reads the tables it needs, applies one operator of this package with production
settings and returns one row per input row or per finding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.llm import (
    batches,
    clusters,
    contamination,
    language,
    main_text,
    quality,
    shards,
    simhash,
    token_codes,
    toxicity,
    url_rules,
    warc,
    whitening,
)
from yearcast.plans.workspace import fresh_folder

# Hosts and starts of paths, with what to do about their pages.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SHARDS = 24
VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judged(table(spark, root, "pages"), rules)


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and quality verdict of every document."""
    return quality.judged(table(spark, root, "documents"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document among 24 equal shards, and its shard with one more."""
    placed = shards.sharded(table(spark, root, "documents"), [1.0] * SHARDS, grown_weights=[1.0] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.grouped(table(spark, root, "documents"), shingle_words=3, distance=2)


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with that item."""
    return contamination.leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def vocabulary() -> str:
    """Path of the vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as a record of a web archive, written and read back."""
    files = warc.archived(table(spark, root, "pages"), fresh_folder(spark, "archives"))
    found = warc.records(files, with_payload=False).where("gap is null")
    return found.select(warc.id_in("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.id_in("refers_to").alias("refers_to"))


def write_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens, written to token files and read back."""
    files = token_codes.written(table(spark, root, "documents"), fresh_folder(spark, "tokens"), vocabulary(), END_ID)
    return token_codes.documents(files).withColumnRenamed("id", "doc_id")


def batch_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training batch of every document."""
    return pack_documents(table(spark, root, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Training batch of every document, by its tokens and an end token."""
    counts = token_codes.token_counts(docs, vocabulary()).select(F.col("id").alias("doc_id"), (F.col("n_tokens") + 1).alias("n_tokens"))
    return batches.packed(counts, id_column="doc_id")


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, root, "pages")
    return pages.select("page_id", "url", main_text.extracted(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def held_out() -> Column:
    """Whether a document is kept from training, a fifth of them by id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by id, is held out from training."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    network = language.learned(docs.where("not held_out"), key="doc_id")
    found = docs.select("doc_id", "held_out", language.predicted(network, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding of 64 finite components, with the distance to its centroid."""
    return clusters.clustered(table(spark, root, "embeddings"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding."""
    return whitening.whitened(table(spark, root, "embeddings"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document and its offending sentences; a fifth of the documents, by id, is
    held out from training."""
    docs = table(spark, root, "documents")
    model = toxicity.learned(docs, table(spark, root, "labels").where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), toxicity.judged(model, F.col("text")).alias("found"))
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.offending"
    )
