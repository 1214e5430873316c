"""Column and row helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Words of a text in order; an empty array for null, empty and all-white texts."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BETWEEN_WORDS)).otherwise(F.array().cast("array<string>"))


def pairs(hashes: Column, apart: int) -> Column:
    """Hash of each element with the one `apart` places later; arrays too short give none.

    Applied with 1, 2 and 4 in turn it yields hashes of all runs of 2, 4 and 8 elements at
    three cheap steps per element.
    """
    left = F.greatest(F.size(hashes) - apart, F.lit(0))
    later = F.slice(hashes, F.lit(apart + 1), left)
    return F.slice(F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b)), F.lit(1), left)


def numbered(rows: DataFrame, group: str, keys: list[str], slot: str) -> DataFrame:
    """Add `slot`: the position of each row within its group, from 0 and without gaps.

    Rows are ordered by a hash of `keys`, then by `keys`. The leading bits of that hash cut
    every group into chunks that are numbered on their own and shifted by the sizes of the
    chunks before them, so a group of any size spreads over all tasks. The number of chunks
    follows the session's shuffle partitions and doesn't change the positions. Rows with
    equal keys get neighbouring positions in no fixed order.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (partitions - 1).bit_length())
    hashed = rows.withColumn("_hash", F.xxhash64(*keys)).withColumn("_chunk", F.shiftrightunsigned("_hash", 64 - bits))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        hashed.groupBy(group, "_chunk")
        .count()
        .select(group, "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_chunk").orderBy("_hash", *keys)
    return (
        hashed.withColumn("_place", F.row_number().over(within) - 1)
        .join(starts, [group, "_chunk"])
        .withColumn(slot, F.col("_start") + F.col("_place"))
        .drop("_hash", "_chunk", "_start", "_place")
    )


def broadcast_if_small(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """The rows, marked for a broadcast join if there are at most `most` of them.

    They are counted first, so only narrow rows that are cheap to derive should come here;
    above the limit Spark shuffles both sides.
    """
    return F.broadcast(rows) if rows.count() <= most else rows


def drawn(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About `most` rows of each label, or all if it has fewer, chosen by a hash of `key`.

    Rows without a label are left out. Labels are counted first, so there should be few of them.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    shares = [F.when(F.col(label) == value, min(1.0, most / n)) for value, n in counts.items()]
    return rows.where(draw < F.coalesce(*shares, F.lit(0.0)))
