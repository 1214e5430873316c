"""Allow and block rules for URLs, looked up through a blocked Bloom filter.

A rule names a host and the start of a path and fits that host and its subdomains. A URL can
only fit rules whose text is one of its own host suffixes followed by a prefix of its path.
A blocked Bloom filter over the listed rules throws out nearly all of these candidates
where the URL is read; the few that pass meet the rules in an exact hash join, which removes
the filter's false positives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_RULE = 16
BITS_SET = 4
# The filter is one value that every task holds. Beyond this size it lets more candidates
# through to the exact join instead of growing.
MAX_FILTER_BYTES = 64 * 2**20


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(_ascii_lower(host), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The bits that a key sets inside its 64-bit block."""
    drawn = F.xxhash64(key, F.lit(1))
    bits = F.lit(0).cast("long")
    for i in range(BITS_SET):
        place = F.shiftrightunsigned(drawn, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_filter(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Blocked Bloom filter of a key column, as a one-row table with the array `blocks` of 64-bit
    words, and their number. Each key touches a single word."""
    most = MAX_FILTER_BYTES // 8
    blocks = min(most, max(1, math.ceil(keys.count() * BITS_PER_RULE / 64)))
    filled = keys.groupBy(_block(F.col(key), blocks).alias("block")).agg(F.bit_or(_bits(F.col(key))).alias("bits"))
    whole = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block")).join(filled, "block", "left")
    ordered = F.sort_array(F.collect_list(F.struct("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return whole.agg(F.transform(ordered, lambda b: b["bits"]).alias("blocks")), blocks


def may_hold(words: DataFrame, blocks: int, key: Column) -> Column:
    """Whether a filter from `bloom_filter` may hold a key; false only if it doesn't."""
    bits = _bits(key)
    return F.get(words.scalar(), _block(key, blocks)).bitwiseAND(bits) == bits


def judged(urls: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Verdict on every URL: the id, host, path, rule and verdict.

    `rules` has the columns host, path and verdict (allow or block). The longest fitting rule
    decides, by the length of its host and path together, then of its host; of rules listed
    twice with different verdicts, block wins. A URL that fits no rule isn't listed and is
    allowed, with a null rule. Null URLs and those without ``://`` have an empty host and
    path and fit none. Repeated rows and null ids stay; other input columns are not read.
    """
    listed = rules.select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"),
        F.concat(F.col("host"), F.lit("\n"), F.coalesce("path", F.lit(""))).alias("key"),
        F.length(F.coalesce("path", F.lit(""))).alias("path_length"),
        "verdict",
    ).where(F.col("key").isNotNull() & ~F.startswith("key", F.lit("\0")))
    listed = listed.groupBy("key", "rule", "path_length").agg(F.max("verdict").alias("verdict"))
    # Distinct lengths are at most as many as the longest rule has characters.
    lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())
    words, blocks = bloom_filter(listed, "key")

    split = urls.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        host_of(F.col(url_column)).alias("host"),
        path_of(F.col(url_column)).alias("path"),
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(F.split("host", r"\."), i + 1, F.size(labels)), "."))
    starts = [F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]
    candidates = (
        split.withColumn("suffixes", suffixes)
        .withColumn("starts", F.array_compact(F.array(*starts)) if starts else F.array().cast("array<string>"))
        .withColumn("keys", F.flatten(F.transform("suffixes", lambda s: F.transform("starts", lambda p: F.concat(s, F.lit("\n"), p)))))
    )
    # One key per URL that no rule has keeps those that fit none; as it is the URL's own, such keys
    # spread over all tasks.
    own = F.concat(F.lit("\0"), F.col("row").cast("string"))
    tried = candidates.select("row", "id", "host", "path", F.explode(F.array_append("keys", own)).alias("key"))
    hits = tried.where(F.startswith("key", F.lit("\0")) | may_hold(words, blocks, F.col("key")))
    best = F.max(
        F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("length"), (-F.col("path_length")).alias("host_length"), "rule", "verdict"))
    )
    return (
        hits.join(listed, "key", "left")
        .groupBy("row")
        .agg(F.first("id").alias("id"), F.first("host").alias("host"), F.first("path").alias("path"), best.alias("best"))
        .select(
            F.col("id").alias(id_column),
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        )
    )
