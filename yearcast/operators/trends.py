"""Errors of each model over time: quantiles of any range of days, and alarms for lasting rises.

Rows are reduced to one summary per model and day first; everything after works on those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearcast.functions.numbers import utc_day

# Size of a quantile sketch: ranks are then off by less than 0.2% in all but one of 100 cases.
SKETCH_SIZE = 2000
WINDOW_DAYS = 28
SLACK, LIMIT = 1.0, 5.0


def daily(scored: DataFrame) -> DataFrame:
    """Model, UTC day and absolute error of rows with a finite label and prediction."""
    error = F.abs(F.col("prediction") - F.col("label"))
    return scored.select("model", utc_day(F.col("scored_at")).alias("day"), error.alias("error")).where(F.col("error") < float("inf"))


def error_summaries(errors: DataFrame) -> DataFrame:
    """One mergeable quantile sketch per model and day."""
    return errors.groupBy("model", "day").agg(F.kll_sketch_agg_double("error", SKETCH_SIZE).alias("sketch"))


def _quantiles(merged: DataFrame, *by: str) -> DataFrame:
    at = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
    return merged.select(*by, F.kll_sketch_get_n_double("sketch").alias("n"), at(0.5).alias("p50"), at(0.9).alias("p90"), at(0.99).alias("p99"))


def quantiles_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per model: n, p50, p90 and p99 of its errors from the first day to the last, from summaries alone."""
    chosen = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return _quantiles(chosen.groupBy("model").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")), "model")


def rolling_quantiles(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per model and day with rows: n, p50, p90 and p99 over that day and those before it, `days` in all.

    Each summary is merged into the windows of the days that follow it.
    """
    later = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    windows = summaries.select("model", later, "sketch").join(summaries.select("model", "day"), ["model", "day"], "left_semi")
    return _quantiles(windows.groupBy("model", "day").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")), "model", "day")


def drift_alarms(errors: DataFrame, baseline_days: int = WINDOW_DAYS, slack: float = SLACK, limit: float = LIMIT) -> DataFrame:
    """Per model and day after its baseline: n, z, cusum and alarm.

    z says how far the day's mean error lies above that of the model's first days, in standard
    errors. cusum adds up z less the slack and never falls below 0; an alarm means it is above the
    limit. It equals the running sum less the smallest it has been, so no loop over days is
    needed. All three are null if the baseline has no spread.
    """
    model = Window.partitionBy("model")
    sums = errors.groupBy("model", "day").agg(
        F.count("error").alias("n"), F.avg("error").alias("mean"), F.var_pop("error").alias("variance")
    )
    dated = sums.withColumn("late", F.col("day") >= F.date_add(F.min("day").over(model), baseline_days))
    early = lambda value: F.sum(F.when(~F.col("late"), value))
    n = early(F.col("n"))
    # The spread of all early rows is that within days plus that of the days' means.
    mean = dated.groupBy("model").agg(n.alias("base_n"), (early(F.col("n") * F.col("mean")) / n).alias("base_mean"))
    joined = dated.join(mean, "model")
    off = F.col("mean") - F.col("base_mean")
    squares = F.sum(F.when(~F.col("late"), F.col("n") * (F.col("variance") + off * off))).over(model)
    spread = F.sqrt(F.try_divide(squares, F.col("base_n") - 1))
    judged = joined.withColumn("z", F.try_divide(off * F.sqrt("n"), spread)).where("late")
    days = model.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    judged = judged.withColumn("total", F.sum(F.col("z") - slack).over(days))
    cusum = F.when(F.col("z").isNotNull(), F.col("total") - F.least(F.min("total").over(days), F.lit(0.0)))
    return judged.withColumn("cusum", cusum).select("model", "day", "n", "z", "cusum", (F.col("cusum") > limit).alias("alarm"))
