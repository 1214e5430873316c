"""How much a saved model relies on each feature: its error after the feature's values are shuffled."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_ROWS = 1000


def with_donor(rows: DataFrame, keys: tuple[str, ...], seed: int) -> DataFrame:
    """Add `donor`: the features of another row, such that every row gives to exactly one.

    Rows are dealt into groups of about a thousand by a hash of the seed and their keys. Within a
    group, ordered by another hash, each row takes the features of the next and the last those of
    the first. So the permutation is random but depends on nothing but the keys and the seed.
    """
    groups = max(1, rows.count() // GROUP_ROWS)
    dealt = rows.withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(groups)))
    order = Window.partitionBy("_group").orderBy(F.xxhash64(F.lit(seed + 1), *keys), *keys)
    first = F.first("features").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return dealt.withColumn("donor", F.coalesce(F.lead("features").over(order), first)).drop("_group")


def slot_importance(model: PipelineModel, rows: DataFrame, width: int, keys: tuple[str, ...], seed: int = 42) -> DataFrame:
    """Per feature slot (from 1): rmse of the model, and shuffled_rmse with that slot's values shuffled.

    Every row is scored once as it is and once per slot with the donor's value in it; these
    copies live only between the scoring and the sums, which are exact decimals and therefore the
    same in any order. Both errors are null without rows.
    """
    slot = F.col("slot")
    changed = F.when(slot == 0, F.col("features")).otherwise(
        F.concat(F.slice("features", F.lit(1), slot - 1), F.slice("donor", slot, F.lit(1)), F.slice("features", slot + 1, F.lit(width)))
    )
    # The slice before the first slot would start at 0, so slots count from 1 and 0 stands for no change.
    copies = with_donor(rows, keys, seed).select("label", "features", "donor", F.explode(F.sequence(F.lit(0), F.lit(width))).alias("slot"))
    scored = model.transform(copies.select("label", "slot", changed.alias("features")))
    off = F.col("prediction") - F.col("label")
    mse = F.sum((off * off).cast("decimal(38,10)")).cast("double") / F.count(F.lit(1))
    errors = {r["slot"]: r["rmse"] for r in scored.groupBy("slot").agg(F.sqrt(mse).alias("rmse")).collect()}
    found = [(i, errors.get(0), errors.get(i)) for i in range(1, width + 1)]
    return rows.sparkSession.createDataFrame(found, "slot int, rmse double, shuffled_rmse double")
