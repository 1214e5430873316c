"""Comparisons of models on the same test records, from their stored scores per line.

A record's scores are those of the latest scoring by each model, so retried writes and
re-scored lines count once. Records are keyed by file and line, which spreads them evenly
over tasks whatever share of the scores one model holds.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD = ("file_name", "line_no")


def scored_records(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Latest finite prediction of every model for every labelled record, with all columns of the record."""
    finite = scores.where(F.abs("prediction") < float("inf"))
    latest = finite.groupBy(*RECORD, "model").agg(F.max_by("prediction", "scored_at").alias("prediction"))
    return latest.join(labelled, list(RECORD))


def paired_errors(scored: DataFrame) -> DataFrame:
    """Per pair of models: mean and sample stddev of the difference of their absolute errors.

    Each record gathers one error per model that scored it, and pairs are formed inside the
    record, so nothing but the sums per pair is shuffled after that.
    """
    error = F.abs(F.col("prediction") - F.col("label"))
    models = scored.groupBy(*RECORD).agg(F.sort_array(F.collect_list(F.struct("model", error.alias("error")))).alias("scores"))
    later = lambda a, i: F.transform(F.slice("scores", i + 2, F.size("scores")), lambda b: F.struct(a["model"].alias("model_a"), b["model"].alias("model_b"), (a["error"] - b["error"]).alias("d")))
    pairs = models.select(F.inline(F.flatten(F.transform("scores", later))))
    return pairs.groupBy("model_a", "model_b").agg(
        F.count("d").alias("n"), F.avg("d").alias("mean_difference"), F.stddev_samp("d").alias("stddev_difference")
    )


def correlation(x: str, y: str) -> Column:
    """Pearson correlation of two columns; null when either holds a single value."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def residual_correlations(scored: DataFrame) -> DataFrame:
    """Per model and feature slot (from 1): correlation of label - prediction with the slot's value.

    Slots are summed up where the rows lie; only one row per task, model and slot is shuffled.
    """
    slots = scored.select("model", (F.col("label") - F.col("prediction")).alias("residual"), F.posexplode("features").alias("i", "value"))
    return slots.groupBy("model", (F.col("i") + 1).alias("slot")).agg(
        F.count("value").alias("n"), correlation("residual", "value").alias("correlation")
    )


def blend_report(scored: DataFrame) -> DataFrame:
    """Per model: its errors, and those of the mean of all models' predictions on the same records."""
    blend = F.avg("prediction").over(Window.partitionBy(*RECORD))
    own, blended = F.col("prediction") - F.col("label"), F.col("blend") - F.col("label")
    return scored.select("model", "label", "prediction", blend.alias("blend")).groupBy("model").agg(
        F.count("prediction").alias("n"),
        F.avg(F.abs(own)).alias("mae"),
        F.sqrt(F.avg(own * own)).alias("rmse"),
        F.avg(F.abs(blended)).alias("blend_mae"),
        F.sqrt(F.avg(blended * blended)).alias("blend_rmse"),
    )


def scoring_backlog(catalog: DataFrame, scores: DataFrame, lines: DataFrame) -> DataFrame:
    """Per saved model and file: lines due, lines never scored and lines delivered again since.

    `lines` holds label and landed_at of every valid line. A model trained above a year is due
    only for lines above it. Due lines are counted per distinct training year, not per model,
    and meet the models after they are summed up.
    """
    models = catalog.where("is_model").select(F.col("dir_name").alias("model"), "split_year")
    due = lambda year: (year <= 0) | (F.col("label") > year)
    years = models.agg(F.collect_set("split_year").alias("years"))
    per_label = lines.groupBy("file_name", "label").count().crossJoin(F.broadcast(years))
    counted = (
        per_label.select("file_name", "count", F.explode(F.filter("years", due)).alias("split_year"))
        .groupBy("file_name", "split_year")
        .agg(F.sum("count").alias("n_due"))
    )
    latest = scores.where(F.col("prediction").isNotNull()).groupBy(*RECORD, "model").agg(F.max("scored_at").alias("scored_at"))
    found = (
        latest.join(models, "model")
        .join(lines, list(RECORD))
        .where(due(F.col("split_year")))
        .groupBy("model", "file_name")
        .agg(F.count(F.lit(1)).alias("n_scored"), F.count_if(F.col("scored_at") < F.col("landed_at")).alias("n_stale"))
    )
    backlog = counted.join(models, "split_year").join(found, ["model", "file_name"], "left").select(
        "model",
        "file_name",
        "n_due",
        (F.col("n_due") - F.coalesce("n_scored", F.lit(0))).alias("n_missing"),
        F.coalesce("n_stale", F.lit(0)).alias("n_stale"),
    )
    return backlog.where((F.col("n_missing") > 0) | (F.col("n_stale") > 0))


def scores_as_delivered(scores: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct score with the delivery of its line that was in force when it was written.

    `lines` holds every delivery (landed_at) of every line with its label, null if it isn't
    valid. Deliveries and scores of a line are put in order of time together, and each score
    takes the last delivery before it; this needs one shuffle by line and no comparison of pairs.
    `superseded` tells that another delivery came later.
    """
    delivered = lines.select(*RECORD, F.col("landed_at").alias("at"), F.struct("landed_at", "label").alias("line"))
    written = scores.distinct().select(*RECORD, F.col("scored_at").alias("at"), F.struct("model", "scored_at", "prediction").alias("score"))
    line = Window.partitionBy(*RECORD)
    so_far = line.orderBy("at", F.col("score").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = delivered.unionByName(written, allowMissingColumns=True).select(
        *RECORD, "at", "score", F.last("line", ignorenulls=True).over(so_far).alias("line"), F.max("line.landed_at").over(line).alias("latest")
    )
    return both.where("score is not null").select(
        "score.model",
        *RECORD,
        "score.scored_at",
        "score.prediction",
        "line.landed_at",
        "line.label",
        F.abs(F.col("score.prediction") - F.col("line.label")).alias("difference"),
        F.coalesce(F.col("latest") > F.col("at"), F.lit(False)).alias("superseded"),
    )


def slot_correlations(labelled: DataFrame, width: int) -> DataFrame:
    """Correlation of every pair among the label (slot 0) and the feature slots.

    Values are standardized first, so the scale of a slot doesn't matter; MLlib then sums up
    one matrix per task. Slots with a single value, and all with fewer than two rows, give null.
    """
    spark = labelled.sparkSession
    rows = labelled.select(array_to_vector(F.concat(F.array("label"), F.col("features"))).alias("raw")).persist()
    n, values = rows.count(), None
    varies = [False] * (width + 1)
    if n > 1:
        bounds = rows.select(Summarizer.metrics("min", "max").summary(F.col("raw")).alias("s")).select("s.*").first()
        varies = [low < high for low, high in zip(bounds["min"], bounds["max"])]
        scaler = StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True).fit(rows)
        values = Correlation.corr(scaler.transform(rows), "scaled").first()[0].toArray()
    rows.unpersist()
    bounded = lambda a, b: max(-1.0, min(1.0, float(values[a, b]))) if varies[a] and varies[b] else None
    pairs = [(a, b, n, bounded(a, b)) for a in range(width + 1) for b in range(a + 1, width + 1)]
    return spark.createDataFrame(pairs, "slot_a int, slot_b int, n bigint, correlation double")
