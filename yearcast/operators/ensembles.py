"""More from the models at hand: learned blends of their predictions, and predictions without bias.

Both learn from some of the scored records and are measured on the others. They take one
prediction per model and record, see `comparisons.scored_records`. Records are summed up where
they lie: the driver gets one number per pair of models, and a model's curve is fitted to sums
per sixteenth of a year, however many records it scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearcast.operators.comparisons import RECORD
from yearcast.plans.workspace import ensure_checkpoint_dir

# Curves have so many steps a year. Predictions beyond the farthest year share its step.
STEPS_PER_YEAR = 16
FARTHEST = 10_000
SWEEPS = 10_000


def rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def error_products(scored: DataFrame, models: list[str]) -> np.ndarray:
    """Sum over all records of the product of each two models' errors.

    A model that didn't score a record counts with the mean error of those that did.
    """
    error = F.col("prediction") - F.col("label")
    records = scored.groupBy(*RECORD).agg(
        F.map_from_entries(F.collect_list(F.struct("model", error.alias("error")))).alias("own"), F.avg(error).alias("mean")
    )
    errors = records.select(F.transform(F.array(*map(F.lit, models)), lambda m: F.coalesce(F.col("own")[m], "mean")).alias("errors"))
    one = errors.select("errors", F.posexplode("errors").alias("a", "error_a"))
    both = one.select("a", "error_a", F.posexplode("errors").alias("b", "error_b")).where("a <= b")
    products = np.zeros((len(models), len(models)))
    for r in both.groupBy("a", "b").agg(F.sum(F.col("error_a") * F.col("error_b")).alias("total")).collect():
        products[r["a"], r["b"]] = products[r["b"], r["a"]] = r["total"]
    return products


def best_weights(products: np.ndarray) -> np.ndarray:
    """Weights, none below 0 and 1 in total, whose blend has the least squared error.

    With z >= 0 minimising z'Pz / 2 - sum(z), they are z / sum(z). Each sweep sets every z to its
    best value given the others. Without any error to tell models apart all weigh the same.
    """
    n = len(products)
    size = np.trace(products) / n
    if not size > 0:
        return np.full(n, 1 / n)
    p = products / size + 1e-9 * np.eye(n)
    z = np.zeros(n)
    for _ in range(SWEEPS):
        before = z.copy()
        for i in range(n):
            z[i] = max(0.0, (1 - p[i] @ z + p[i, i] * z[i]) / p[i, i])
        if np.abs(z - before).max() <= 1e-12 * z.max():
            break
    return z / z.sum()


def stacked_report(scored: DataFrame, learns: Column) -> DataFrame:
    """Per model: its weight in the best blend, and errors on the records that didn't set the weights.

    Records for which `learns` is true set the weights. On the model's other records, `rmse` is its
    own error, `blend_rmse` that of the plain mean of all models that scored them and
    `stacked_rmse` that of the weighted blend, in which the plain mean stands in for models that
    didn't. All three are null for a model without such records. The scores are read three times,
    so they are written to the shared checkpoint folder first.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    rows = scored.select("model", *RECORD, "label", "prediction", learns.alias("learns")).checkpoint()
    models = sorted(r["model"] for r in rows.select("model").distinct().collect())
    weights = best_weights(error_products(rows.where("learns"), models)) if models else []
    weighted = scored.sparkSession.createDataFrame([(m, float(w)) for m, w in zip(models, weights)], "model string, weight double")
    over = lambda total: total.over(Window.partitionBy(*RECORD))
    mean = over(F.avg("prediction"))
    stacked = over(F.sum(F.col("weight") * F.col("prediction"))) + (1 - over(F.sum("weight"))) * mean
    checked = rows.where("not learns").join(F.broadcast(weighted), "model")
    found = checked.select("model", "label", "prediction", mean.alias("blend"), stacked.alias("stacked")).groupBy("model").agg(
        F.count("prediction").alias("n"),
        rmse(F.col("prediction") - F.col("label")).alias("rmse"),
        rmse(F.col("blend") - F.col("label")).alias("blend_rmse"),
        rmse(F.col("stacked") - F.col("label")).alias("stacked_rmse"),
    )
    return weighted.join(found, "model", "left").select("model", "weight", F.coalesce("n", F.lit(0)).alias("n"), "rmse", "blend_rmse", "stacked_rmse")


def never_falling(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sequence closest to the values, by weighted squares, that never falls.

    Neighbours in the wrong order are pooled until none are left.
    """
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        pools.append([value * weight, weight, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat([total / weight for total, weight, _ in pools], [int(n) for _, _, n in pools])


def year_curve(steps: pd.DataFrame) -> pd.DataFrame:
    """Year to expect at each step of one model's predictions; between learned steps it runs straight."""
    steps = steps.sort_values("step")
    learned = steps[steps["n_learned"] > 0]
    year = np.full(len(steps), np.nan)
    if len(learned):
        fitted = never_falling((learned["labels"] / learned["n_learned"]).to_numpy(), learned["n_learned"].to_numpy(float))
        year = np.interp(steps["step"], learned["step"], fitted)
    return steps[["model", "step"]].assign(year=pd.Series(year, steps.index).astype(object).where(~np.isnan(year), None))


def counted_steps(scored: DataFrame, learns: Column) -> DataFrame:
    """Records per model, step of its predictions and label, with the errors of those that don't learn."""
    step = F.floor(F.greatest(F.least("prediction", F.lit(float(FARTHEST))), F.lit(float(-FARTHEST))) * STEPS_PER_YEAR)
    error = F.when(~learns, F.col("prediction") - F.col("label"))
    return scored.groupBy("model", step.alias("step"), "label").agg(
        F.count_if(learns).alias("n_learned"),
        F.count(error).alias("n"),
        F.sum(F.abs(error)).alias("off"),
        F.sum(error * error).alias("squared"),
    )


def calibration_curves(counted: DataFrame) -> DataFrame:
    """Per model and step of its predictions: the year to expect, which never falls as predictions rise.

    It is null for a model without records to learn from. A model has a bounded number of steps,
    so its curve is fitted in one task whatever its number of records.
    """
    steps = counted.groupBy("model", "step").agg(F.sum(F.col("label") * F.col("n_learned")).alias("labels"), F.sum("n_learned").alias("n_learned"))
    return steps.groupBy("model").applyInPandas(year_curve, "model string, step bigint, year double")


def calibrated_report(scored: DataFrame, learns: Column) -> DataFrame:
    """Per model: errors of its predictions before and after they are replaced by the year to expect.

    Models trained on many records of few years lean towards these years. Records for which
    `learns` is true set the curve that corrects it; errors are those of the n others, and null
    without any.
    """
    counted = counted_steps(scored, learns)
    off = F.col("year") - F.col("label")
    mean = lambda total: F.try_divide(F.sum(total), F.sum("n"))
    return counted.join(calibration_curves(counted), ["model", "step"]).groupBy("model").agg(
        F.sum("n_learned").alias("n_learned"),
        F.sum("n").alias("n"),
        mean("off").alias("mae"),
        F.sqrt(mean("squared")).alias("rmse"),
        mean(F.abs(off) * F.col("n")).alias("calibrated_mae"),
        F.sqrt(mean(off * off * F.col("n"))).alias("calibrated_rmse"),
    )
