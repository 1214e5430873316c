"""Weighted rendezvous sharding by record key.

Every shard draws a score for a key from a hash of both, and the highest score takes the
record. A shard's draws don't depend on the other shards, so adding one moves to it only the
records that it wins, removing one spreads only its own, and a weight changes no other
shard's draws. The assignment needs nothing but the key and the list of shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.rows import numbered


def shard_of(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """Shard (from 0) that wins the record with these key columns; shard i has weights[i].

    With u uniform in (0, 1) drawn per key and shard, -ln(u) / weight is smallest for shard i
    with probability weights[i] / sum(weights). Shards of weight 0 get nothing; null keys
    hash like any other value, so records without a key share a shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # The upper 52 bits of the hash, moved off 0 and 1.
            u = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), *keys), 12).cast("double") + 0.5) / float(2**52)
            draws.append(F.struct((-F.ln(u) / weight).alias("score"), F.lit(shard).alias("shard")))
    return F.least(*draws)["shard"] if len(draws) > 1 else draws[0]["shard"]


def sharded(
    docs: DataFrame,
    weights: Sequence[float],
    id_column: str = "doc_id",
    text_column: str = "text",
    grown_weights: Sequence[float] | None = None,
) -> DataFrame:
    """Shard, size and place of every document.

    Returns the id, size (UTF-8 bytes of the text plus 8 for its length), text_crc32, shard,
    slot (place in the shard, from 0 without gaps, in an order that follows the key's hash)
    and grown_shard, the shard under `grown_weights` (null without them). Null texts count as
    empty. Repeated rows stay and get slots of their own; other input columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    placed = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + F.lit(8).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("shard", shard_of(["id"], weights))
    grown = shard_of(["id"], grown_weights) if grown_weights else F.lit(None).cast("int")
    return (
        numbered(placed, "shard", ["id"], "slot")
        .select("id", "size", "text_crc32", "shard", "slot", grown.alias("grown_shard"))
        .withColumnRenamed("id", id_column)
    )
