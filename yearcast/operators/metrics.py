"""Regression metrics computed in one aggregation pass.

MSE, RMSE and MAE (and R²) come from a single `agg`, grouped by whatever identifies a
run, instead of one evaluator action per metric. Rows with a null prediction count in
no metric but keep their group visible with `n = 0`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearcast.functions.numbers import double_text, round_half_away
from yearcast.operators.errors import decade_floor

# Label thresholds the training jobs apply (none, above 1980, above 1990).
PROJECT_THRESHOLDS = (None, 1980.0, 1990.0)


def _error() -> Column:
    return F.col("prediction") - F.col("label")


def metric_columns(e: Column | None = None) -> list[Column]:
    """`n`, `mse`, `rmse`, `mae` of the error column `e` (nulls ignored)."""
    e = _error() if e is None else e
    mse = F.avg(e * e)
    return [F.count(e).alias("n"), mse.alias("mse"), F.sqrt(mse).alias("rmse"), F.avg(F.abs(e)).alias("mae")]


def regression_metrics(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per group: n, mse, rmse and mae of prediction - label; null metrics when n = 0."""
    return df.groupBy(*group).agg(*metric_columns())


def r2_metrics(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per group: n, rmse and R² = 1 - mean(e²) / population variance of the label.

    R² is null when the label does not vary or no row has a prediction.
    """
    e = _error()
    labelled = F.when(F.col("prediction").isNotNull(), F.col("label"))
    mse = F.avg(e * e)
    variance = F.var_pop(labelled)
    return df.groupBy(*group).agg(
        F.count(e).alias("n"),
        F.sqrt(mse).alias("rmse"),
        F.when(variance > 0, F.lit(1.0) - mse / variance).alias("r2"),
    )


def model_score(mae: Column) -> Column:
    """The score stamped into a saved-model name: MAE rounded half-up to 4 decimals."""
    return round_half_away(mae, 4)


def stamped_name(family: Column, score: Column, split_year: Column) -> Column:
    """Save name `<family>_<score>_<splitYear>`, the score in Java double text (4.2, 1.0E-4)."""
    return F.concat(family, F.lit("_"), double_text(score), F.lit("_"), split_year.cast("string"))


def run_summary(metrics: DataFrame, name: str = "model") -> DataFrame:
    """Metric report plus the model score and the save name it stamps.

    `family` is the name text before the first underscore and `split_year` the text after
    the last one; the stamped name is null when there is no MAE.
    """
    family = F.substring_index(F.col(name), "_", 1)
    split_year = F.substring_index(F.col(name), "_", -1).try_cast("int")
    return metrics.select(
        name,
        "rmse",
        "mse",
        "mae",
        model_score(F.col("mae")).alias("score"),
        family.alias("family"),
        split_year.alias("split_year"),
    ).withColumn("stamped_name", stamped_name(F.col("family"), F.col("score"), F.col("split_year")))


def best_candidate(metrics: DataFrame, metric: str = "rmse", order: str = "model") -> DataFrame:
    """The candidate with the lowest metric among those with rows; the earlier one wins a tie."""
    return metrics.where(F.col("n") > 0).orderBy(F.col(metric).asc(), F.col(order).asc()).limit(1)


def threshold_metrics(df: DataFrame, group: Sequence[str], thresholds: Sequence[float | None] = PROJECT_THRESHOLDS) -> DataFrame:
    """Metrics per group under several exclusive label thresholds, in one pass.

    Each threshold contributes conditional aggregates; `stack` then turns them into one
    row per (group, threshold). `threshold` is null for the unfiltered row. Only
    combinations with at least one kept row are returned.
    """
    e = _error()
    aggs: list[Column] = []
    for i, t in enumerate(thresholds):
        kept = e if t is None else F.when(F.col("label") > F.lit(float(t)), e)
        aggs += [F.count(kept).alias(f"n{i}"), F.avg(kept * kept).alias(f"mse{i}"), F.avg(F.abs(kept)).alias(f"mae{i}")]
    wide = df.groupBy(*group).agg(*aggs)
    parts = ", ".join(
        f"CAST({'NULL' if t is None else repr(float(t))} AS DOUBLE), n{i}, mse{i}, mae{i}" for i, t in enumerate(thresholds)
    )
    long = wide.select(
        *group, F.expr(f"stack({len(thresholds)}, {parts}) AS (threshold, n, mse, mae)")
    )
    return long.where(F.col("n") > 0).select(*group, "threshold", "n", "mse", F.sqrt("mse").alias("rmse"), "mae")


def decade_metrics(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group and decade of the true year: n, mae and rmse."""
    e = _error()
    return (
        df.withColumn("decade", decade_floor(F.col("label")))
        .groupBy(*group, "decade")
        .agg(F.count(e).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))
    )


def error_quantiles(df: DataFrame, group: Sequence[str], probabilities: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of |prediction - label| per group.

    `percentile_approx` merges per-partition summaries, so a hot group costs no more
    than any other; every returned value is one of the group's own errors and its rank
    is within n / accuracy of the exact one.
    """
    d = F.abs(_error())
    qs = F.percentile_approx(d, list(probabilities), accuracy)
    names = [f"p{round(p * 100)}" for p in probabilities]
    out = df.where(F.col("prediction").isNotNull()).groupBy(*group).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return out.select(*group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def ranked(metrics: DataFrame, metric: str = "rmse", name: str = "model") -> DataFrame:
    """Add `rank`: 1 for the lowest metric, ties by name, groups without rows last.

    The window runs over one row per model, never over raw rows.
    """
    order = Window.orderBy(F.col("n").eqNullSafe(0).asc(), F.col(metric).asc_nulls_last(), F.col(name).asc())
    return metrics.withColumn("rank", F.row_number().over(order).cast("int"))
