"""How far reported errors and single predictions can be trusted.

Confidence intervals come from resampling the scored records, prediction intervals from exact
order statistics of held-out errors. Both take rows of (model, record key, label, prediction)
and work for any number of models, one of which may hold most rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESAMPLES = 1000
LEVELS = (50, 80, 90, 95)
# Errors are added up as whole numbers of this share of a model's largest, so that their order
# doesn't matter. Sums over a batch stay exact in doubles.
STEPS = 1 << 28
ROWS_AT_ONCE = 2048
# Ranks are first sought among buckets of a sixteenth of a unit.
BUCKETS_PER_UNIT = 16


def absolute_error() -> Column:
    return F.abs(F.col("prediction") - F.col("label"))


def poisson_table() -> np.ndarray:
    """Times that a record is drawn, by a random 16-bit number; the mean is one."""
    up_to = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(up_to, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)


def draws(keys: np.ndarray, resamples: int, table: np.ndarray) -> np.ndarray:
    """How often each resample draws each record, from the hashes of their keys alone."""
    with np.errstate(over="ignore"):
        mixed = keys.view(np.uint64)[:, None] + np.arange(1, -(-resamples // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(31)
    return table[mixed.view(np.uint16)[:, :resamples]]


def metric_intervals(scored: DataFrame, record: tuple[str, ...], resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Per model: n, mae and rmse with their 2.5% and 97.5% quantiles over resamples of its records.

    A resample draws every record a Poisson number of times, which a hash of the seed and the
    record decides. So all resamples are added up in one pass, and equal rows give equal bounds
    in whatever order they come. Per task only three sums per model and resample are shuffled.
    """
    errors = scored.select("model", absolute_error().alias("error"), F.xxhash64(F.lit(seed), *record).alias("key"))
    whole = errors.groupBy("model").agg(
        F.count("error").alias("n"),
        F.avg("error").alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.min("error").alias("least"),
        F.max("error").alias("most"),
    )
    share = F.coalesce(F.try_divide("error", "most"), F.lit(0.0))
    table = poisson_table()

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for model, rows in batch.groupby("model", sort=False):
                sums = held.setdefault(model, np.zeros((3, resamples), np.int64))
                for at in range(0, len(rows), ROWS_AT_ONCE):
                    part = rows.iloc[at : at + ROWS_AT_ONCE]
                    share = part["share"].to_numpy()
                    values = np.stack([np.ones(len(part)), np.rint(share * STEPS), np.rint(share**2 * STEPS)])
                    sums += (values @ draws(part["key"].to_numpy(), resamples, table)).astype(np.int64)
        if held:
            yield pd.DataFrame({"model": list(held), "drawn": [s[0] for s in held.values()], "off": [s[1] for s in held.values()], "squared": [s[2] for s in held.values()]})

    rows = errors.join(whole.select("model", "most"), "model").select("model", "key", share.alias("share"))
    parts = rows.mapInPandas(resample, "model string, drawn array<bigint>, off array<bigint>, squared array<bigint>")
    each = parts.select("model", F.posexplode(F.arrays_zip("drawn", "off", "squared")).alias("resample", "sums")).select("model", "resample", "sums.*")
    total = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).cast("double")
    added = each.groupBy("model", "resample").agg(total("drawn").alias("drawn"), total("off").alias("off"), total("squared").alias("squared"))
    mean = lambda c: F.col(c) / F.col("drawn") / STEPS
    bounds = (
        added.where("drawn > 0")
        .groupBy("model")
        .agg(F.percentile(mean("off"), F.array(F.lit(0.025), F.lit(0.975))).alias("mae_at"), F.percentile(F.sqrt(mean("squared")), F.array(F.lit(0.025), F.lit(0.975))).alias("rmse_at"))
    )
    bound = lambda found, i: F.coalesce(F.least(F.greatest(F.col(found)[i] * F.col("most"), "least"), "most"), "most")
    return whole.join(bounds, "model", "left").select(
        "model", "n", "mae", bound("mae_at", 0).alias("mae_low"), bound("mae_at", 1).alias("mae_high"),
        "rmse", bound("rmse_at", 0).alias("rmse_low"), bound("rmse_at", 1).alias("rmse_high"),
    )


def order_statistics(values: DataFrame, ranks: DataFrame, group: str, value: str) -> DataFrame:
    """The k-th smallest non-negative value of each group, exactly: `ranks` (group, name, k) with `found`.

    Values are counted per bucket first. Only the buckets that hold a rank are then looked into,
    by their distinct values, so no task sorts a whole group. Ranks beyond a group give null.
    """
    bucket = F.floor(F.least(F.col(value), F.lit(1e15)) * BUCKETS_PER_UNIT)
    counted = values.groupBy(group, bucket.alias("bucket"), value).agg(F.count(F.lit(1)).alias("n"))
    up_to = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = counted.groupBy(group, "bucket").agg(F.sum("n").alias("n")).withColumn("end", F.sum("n").over(up_to(group).orderBy("bucket")))
    holding = ranks.join(buckets, group).where((F.col("k") <= F.col("end")) & (F.col("k") > F.col("end") - F.col("n")))
    holding = holding.select(group, "name", "bucket", (F.col("k") - F.col("end") + F.col("n")).alias("within"))
    inside = counted.join(holding.select(group, "bucket").distinct(), [group, "bucket"])
    placed = inside.withColumn("end", F.sum("n").over(up_to(group, "bucket").orderBy(value)))
    found = placed.join(holding, [group, "bucket"]).where(F.col("end") >= F.col("within")).groupBy(group, "name").agg(F.min(value).alias("found"))
    return ranks.join(found, [group, "name"], "left")


def coverage_rank(level: Column, n: Column) -> Column:
    """Rank of the calibration error that covers `level` percent of new errors: the smallest whole
    number not below level * (n + 1) / 100."""
    return F.ceil((level * (n + 1)).cast("decimal(38,0)") / 100).cast("long")


def interval_coverage(scored: DataFrame, calibrates: Column, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """Per model and level: half width of the interval around a prediction, and how many check records it covers.

    Rows for which `calibrates` is true set the width, the others check it.
    """
    rows = scored.select("model", absolute_error().alias("error"), calibrates.alias("calibrates"))
    counts = rows.groupBy("model").agg(F.count_if("calibrates").alias("n_calibration"), F.count_if(~F.col("calibrates")).alias("n_check"))
    ranks = counts.select("*", F.explode(F.array(*map(F.lit, levels))).alias("name"))
    ranks = ranks.withColumn("k", coverage_rank(F.col("name"), F.col("n_calibration")))
    widths = order_statistics(rows.where("calibrates").select("model", "error"), ranks, "model", "error")
    per_model = widths.groupBy("model").agg(F.collect_list(F.struct("name", "found")).alias("widths"))
    covered = (
        rows.where("not calibrates")
        .join(per_model, "model")
        .select("model", "error", F.inline("widths"))
        .groupBy("model", "name")
        .agg(F.avg((F.col("error") <= F.col("found")).cast("int")).alias("coverage"))
    )
    return widths.join(covered, ["model", "name"], "left").select(
        "model", F.col("name").alias("level"), "n_calibration", "n_check", F.col("found").alias("half_width"), "coverage"
    )
