"""Benchmark items that leaked into a corpus, by MinHash containment search.

A test item is far shorter than the documents it hides in, so plain MinHash similarity is
near zero. Documents are partitioned by size, and the larger a document, the more bins its
hash range is cut into; its sketch holds the smallest shingle hash of each bin. The number
of bins is chosen so that a document containing an item misses all of the item's shingles
with a probability below `MISS`. Documents whose sketch meets an item are then checked by
the exact share of the item's shingles that they hold.

An item of fewer words than a shingle is a single run of its own length. Runs of that length are
looked up in a Bloom filter of such items, so they don't make the sketches larger.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.rows import broadcast_if_small, pairs
from yearcast.llm.url_rules import bloom_filter, may_hold
from yearcast.plans.workspace import ensure_checkpoint_dir

SHINGLE_WORDS = 5
CONTAINED = 0.8
MISS = 1e-6
OTHER_THAN_WORDS = r"[^\p{L}\p{N}]+"


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; an empty array for null texts and texts without any."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), OTHER_THAN_WORDS), lambda w: w != "")


def shingles(words: str, length: int = SHINGLE_WORDS) -> Column:
    """Distinct runs of `length` words, joined by spaces; a shorter text is one run."""
    last = F.greatest(F.size(words) - length + 1, F.lit(1))
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(words, i, length), " "))
    return F.when(F.size(words) > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def shingle_hashes(rows: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """Hash of every run of five words in a text, as the array `hashes`; a shorter text has one."""
    hashed = rows.select(*keep, F.transform(plain_words(text), lambda w: F.xxhash64(w)).alias("words"))
    fours = hashed.select(*keep, "words", pairs(F.col("words"), 1).alias("runs")).select(*keep, "words", pairs(F.col("runs"), 2).alias("runs"))
    fives = F.zip_with(F.slice("runs", 1, F.size("words") - SHINGLE_WORDS + 1), F.slice("words", SHINGLE_WORDS, F.size("words")), lambda a, b: F.xxhash64(a, b))
    short = F.when(F.size("words") > 0, F.array(F.xxhash64("words"))).otherwise(F.array().cast("array<bigint>"))
    return fours.select(*keep, F.when(F.size("words") >= SHINGLE_WORDS, fives).otherwise(short).alias("hashes"))


def load_of_bins(least_shingles: int) -> float:
    """Most shingles per bin at which an item of this size is missed with probability `MISS` at most.

    At a load of x shingles per bin, a shingle is the smallest of its bin with probability
    (1 - exp(-x)) / x.
    """
    needed = 1 - MISS ** (1 / max(1, math.ceil(CONTAINED * least_shingles)))
    load = 64.0
    while load > 1e-9 and -math.expm1(-load) / load < needed:
        load /= 2
    return load


def sketches(hashed: DataFrame, load: float, keep: list[str]) -> DataFrame:
    """Smallest hash of every bin. Documents of 2^k to 2^(k+1) shingles form a partition with one
    number of bins, a power of two; bins are equal ranges of hashes."""
    bits = F.least(F.greatest(F.ceil(F.log2(F.greatest(F.size("hashes"), F.lit(1)) / F.lit(load))), F.lit(0)), F.lit(63)).cast("int")
    ranked = hashed.select(*keep, F.sort_array("hashes").alias("hashes"), (F.lit(64) - bits).alias("within"))
    bin_of = lambda h: F.call_function("shiftright", h, F.least("within", F.lit(63)))
    first = lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("hashes", i - 1)))
    return ranked.select(*keep, F.explode(F.filter("hashes", first)).alias("hash"))


def holders_of_short(texts: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Ids of texts that may hold an item of fewer words than a shingle, in the column id.

    Runs pass the filter where they are read, so only likely hits are shuffled.
    """
    keys = items.select(F.array_join("words", " ").alias("key")).distinct()
    words, blocks = bloom_filter(keys, "key")
    runs = F.flatten(F.array(*[shingles("words", n) for n in lengths]))
    tried = texts.select("id", plain_words(F.col("text")).alias("words")).select("id", F.explode(runs).alias("key"))
    return tried.where(may_hold(words, blocks, F.col("key"))).join(keys, "key", "left_semi").select("id")


def leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pairs of a document and a test item that it contains: the id, item_id, shared, of and containment.

    `items` has item_id and text. A document contains an item if it holds at least 0.8 of the
    item's distinct runs of five words, or all words in a row of an item with fewer; case and
    punctuation don't count. Items without words match nothing. Documents without an id can't be named and are left out; repeated rows of
    an id count as one text, and an item listed twice under one id likewise.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    items = items.select("item_id", "text", plain_words(F.col("text")).alias("words")).where("item_id is not null and size(words) > 0")
    long_items, short_items = items.where(F.size("words") >= SHINGLE_WORDS), items.where(F.size("words") < SHINGLE_WORDS)
    item_hashes = shingle_hashes(long_items, F.col("text"), ["item_id"])
    least = item_hashes.agg(F.min(F.size(F.array_distinct("hashes")))).first()[0] or 1
    wanted = item_hashes.select(F.explode("hashes").alias("hash")).distinct()
    found = sketches(shingle_hashes(texts, F.col("text"), ["id"]), load_of_bins(least), ["id"])
    suspects = found.join(broadcast_if_small(wanted), "hash").select("id")
    lengths = sorted(r[0] for r in short_items.select(F.size("words")).distinct().collect())
    if lengths:
        suspects = suspects.union(holders_of_short(texts, short_items, lengths))
    suspects = suspects.distinct().checkpoint()

    item_runs = items.select("item_id", F.explode(shingles("words")).alias("run")).distinct()
    sizes = item_runs.groupBy("item_id").agg(F.count("*").alias("of"))
    held = texts.join(broadcast_if_small(suspects), "id", "left_semi").select("id", plain_words(F.col("text")).alias("words"))
    runs = F.array_distinct(F.flatten(F.array(shingles("words"), *[shingles("words", n) for n in lengths])))
    return (
        held.select("id", F.explode(runs).alias("run"))
        .join(broadcast_if_small(item_runs), "run")
        .groupBy("id", "item_id")
        .agg(F.count_distinct("run").alias("shared"))
        .join(sizes, "item_id")
        .withColumn("containment", F.col("shared") / F.col("of"))
        .where(F.col("containment") >= CONTAINED)
        .select(F.col("id").alias(id_column), "item_id", "shared", "of", "containment")
    )
