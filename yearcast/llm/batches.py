"""Padded training batches from optimal length buckets.

Sequences of a bucket are padded to its longest. Dynamic programming over the histogram of all
lengths finds the bucket boundaries with the least padding, and within each bucket a token
budget sets how many sequences form a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.llm.rows import numbered
from yearcast.plans.workspace import ensure_checkpoint_dir


def boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most `buckets` buckets with the least padding in total.

    Padding plus text of a bucket is its longest length times its number of sequences. With
    sequences counted up to each length, extending an earlier solution is a line in that
    length, so the lower envelope of these lines answers each step in constant time.
    """
    lengths = sorted(n for n, count in histogram.items() if count)
    if not lengths:
        return []
    up_to = [0]
    for n in lengths:
        up_to.append(up_to[-1] + histogram[n])
    infinite = float("inf")
    cost, chosen = [0] + [infinite] * len(lengths), []
    for _ in range(min(buckets, len(lengths))):
        now, came, hull, best = [infinite], [0], [], 0
        for j, length in enumerate(lengths, 1):
            if cost[j - 1] < infinite:
                # A line is (slope, height, place); those that are never lowest go.
                line = (-up_to[j - 1], cost[j - 1], j - 1)
                while len(hull) > 1 and (line[1] - hull[-2][1]) * (hull[-2][0] - hull[-1][0]) <= (hull[-1][1] - hull[-2][1]) * (hull[-2][0] - line[0]):
                    hull.pop()
                hull.append(line)
            if not hull:
                now.append(infinite)
                came.append(0)
                continue
            best = min(best, len(hull) - 1)
            while best + 1 < len(hull) and hull[best + 1][0] * length + hull[best + 1][1] <= hull[best][0] * length + hull[best][1]:
                best += 1
            now.append(hull[best][0] * length + hull[best][1] + length * up_to[j])
            came.append(hull[best][2])
        cost = now
        chosen.append(came)
    ends, j = [], len(lengths)
    for came in reversed(chosen):
        if j == 0:
            break
        ends.append(lengths[j - 1])
        j = came[j]
    return sorted(ends)


def packed(lengths: DataFrame, buckets: int = 16, token_budget: int = 65_536, id_column: str = "id", length_column: str = "n_tokens") -> DataFrame:
    """Batch of every sequence: the id, n_tokens, padded_length, batch and place.

    batch numbers the batches of a bucket from 0 and place the sequences of a batch; all but a
    bucket's last batch hold as many sequences as fit the budget at the padded length, and at
    least one, so longer sequences stay whole and alone. Order in a bucket follows a hash of
    the id. Null lengths count as 0; repeated rows stay. The histogram on the driver has a row
    per distinct length, however many sequences there are.
    """
    ensure_checkpoint_dir(lengths.sparkSession)
    n = F.coalesce(F.col(length_column), F.lit(0)).cast("long")
    sized = lengths.select(F.col(id_column).alias("id"), n.alias("n_tokens")).checkpoint()
    histogram = {r[0]: r[1] for r in sized.groupBy("n_tokens").count().collect()}
    ends = boundaries(histogram, buckets)
    padded = F.least(*[F.when(F.col("n_tokens") <= end, end) for end in ends], F.lit(None).cast("int")) if ends else F.lit(0)
    per_batch = F.greatest(F.floor(F.lit(token_budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return (
        numbered(sized.withColumn("padded_length", padded.cast("long")), "padded_length", ["id"], "slot")
        .select("id", "n_tokens", "padded_length", F.floor(F.col("slot") / per_batch).alias("batch"), (F.col("slot") % per_batch).alias("place"))
        .withColumnRenamed("id", id_column)
    )
