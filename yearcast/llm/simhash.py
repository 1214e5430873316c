"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by the pigeonhole principle: cut into more
blocks than bits may differ, two close fingerprints agree on some of them. They are joined on
agreeing blocks and verified by their Hamming distance. Only distinct fingerprints are
compared, so exact copies cost nothing, and blocks that many of them share are cut again.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearcast.llm.graph import components
from yearcast.plans.workspace import ensure_checkpoint_dir

SEED = 42
# Two fingerprints within the distance agree on at least this many blocks.
AGREEING_BLOCKS = 3
# Blocks shared by more distinct fingerprints than this are cut a second time.
CROWDED = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text: each bit is the majority among the XXH64 hashes of its shingles.

    Words are what white space separates, with A-Z in lower case; every occurrence of a
    shingle counts. A text of fewer words is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and bits (the fingerprint as a signed bigint) of every document."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(id_column).alias("id"), bits(F.col(text_column)).alias("bits"))


def _masks(places: list[int], distance: int) -> list[list[int]]:
    """Choices of blocks among these bit places; close fingerprints agree on one choice at least."""
    blocks = np.array_split(np.array(places), distance + AGREEING_BLOCKS)
    return [[int(p) for block in chosen for p in block] for chosen in combinations(blocks, AGREEING_BLOCKS)]


def _signed(places: list[int]) -> int:
    value = sum(1 << p for p in places)
    return value - (1 << 64) if value >= 1 << 63 else value


def _pairs(blocks: DataFrame, distance: int) -> DataFrame:
    """Pairs of close fingerprints among those that agree on a block."""
    other = blocks.select("choice", "block", F.col("bits").alias("other"))
    close = (F.col("bits") < F.col("other")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= distance)
    return blocks.join(other, ["choice", "block"]).where(close).select("bits", "other")


def close_pairs(distinct_bits: DataFrame, distance: int) -> DataFrame:
    """All pairs of distinct fingerprints (column bits) that differ in at most `distance` bits."""
    choices = _masks(list(range(64)), distance)
    keys = lambda masks: F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("block")) for i, m in masks]))
    blocks = distinct_bits.select("bits", keys([(i, _signed(c)) for i, c in enumerate(choices)]).alias("key")).select("bits", "key.*")
    counted = blocks.withColumn("members", F.count("*").over(Window.partitionBy("choice", "block")))
    roomy = counted.where(F.col("members") <= CROWDED).drop("members")
    # Close fingerprints in a crowded block also agree on some of the blocks that the bits
    # outside it are cut into. What is left free then bounds how many can still meet.
    finer = []
    for i, chosen in enumerate(choices):
        rest = [p for p in range(64) if p not in set(chosen)]
        finer += [F.struct(F.lit(i).alias("within"), F.lit(k).alias("choice"), F.lit(_signed(chosen + more)).alias("mask")) for k, more in enumerate(_masks(rest, distance))]
    crowded = (
        counted.where(F.col("members") > CROWDED)
        .select("bits", F.col("choice").alias("within"))
        .select("bits", F.explode(F.filter(F.array(*finer), lambda f: f["within"] == F.col("within"))).alias("finer"))
        .select("bits", (F.col("finer.within") * 100 + F.col("finer.choice")).alias("choice"), F.col("bits").bitwiseAND(F.col("finer.mask")).alias("block"))
    )
    return _pairs(roomy, distance).union(_pairs(crowded, distance))


def grouped(docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint and group of every document: the id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most `distance` bits, and a
    group holds all that are linked directly or through others; component_id is its smallest
    id. Texts without a word have fingerprint zero and are linked like any other. Repeated
    rows stay; null ids take part but name no group, so component_id is null where no member
    has an id. Other input columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, id_column, text_column).checkpoint()
    firsts = marked.groupBy("bits").agg(F.min("id").alias("first")).checkpoint()
    roots = components(close_pairs(firsts.select("bits"), distance))
    rooted = firsts.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("bits", "component_id")
    return marked.join(named, "bits", "left").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
