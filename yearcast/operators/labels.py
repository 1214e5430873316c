"""Label and feature summaries of labelled tables, and the mean predictor.

Inputs are labelled frames `(…, label double, features array<double>)` as produced by
`yearcast.sources.lines`.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearcast.functions.numbers import double_text
from yearcast.operators.errors import add_percent_and_position, decade_floor


def label_counts(labelled: DataFrame) -> DataFrame:
    """Records per label with a 1-based position in ascending label order."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("position", F.row_number().over(Window.orderBy("label")).cast("int"))


def label_decade_histogram(labelled: DataFrame) -> DataFrame:
    """Records per decade of the label, with text bucket, percent share and position."""
    low = decade_floor(F.col("label"))
    counts = labelled.groupBy(low.alias("low")).agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("bucket", F.concat(double_text(F.col("low")), F.lit(" - "), double_text(F.col("low") + 10.0)))
    out = add_percent_and_position(counts, [], [F.col("low").asc_nulls_first()])
    return out.select("low", "bucket", "count", "percent", "position")


def label_distribution_by_split(labelled_splits: DataFrame) -> DataFrame:
    """Per label: train and test counts and each split's share of its rows."""
    is_train = F.col("split") == F.lit("train")
    is_test = F.col("split") == F.lit("test")
    counts = labelled_splits.groupBy("label").agg(
        F.count_if(is_train).alias("n_train"), F.count_if(is_test).alias("n_test")
    )
    everything = Window.partitionBy()
    return counts.select(
        "label",
        "n_train",
        "n_test",
        (F.col("n_train") / F.sum("n_train").over(everything)).alias("share_train"),
        (F.col("n_test") / F.sum("n_test").over(everything)).alias("share_test"),
    )


def feature_slot_profile(labelled: DataFrame) -> DataFrame:
    """Per feature slot (1-based): count, mean, sample stddev, min and max.

    MLlib's `Summarizer` reduces whole vectors in one aggregation, so the table is read
    once and never exploded into one row per value; only the one-row summary is unpacked.
    """
    vectors = labelled.select(array_to_vector("features").alias("v"))
    summary = vectors.select(
        Summarizer.metrics("count", "mean", "std", "min", "max").summary(F.col("v")).alias("s")
    )
    arrays = summary.select(
        F.col("s.count").alias("n"),
        F.arrays_zip(
            vector_to_array(F.col("s.mean")).alias("mean"),
            vector_to_array(F.col("s.std")).alias("stddev"),
            vector_to_array(F.col("s.min")).alias("min"),
            vector_to_array(F.col("s.max")).alias("max"),
        ).alias("slots"),
    )
    exploded = arrays.select("n", F.posexplode("slots").alias("i", "slot_stats"))
    return exploded.select(
        (F.col("i") + 1).cast("int").alias("slot"),
        F.col("n").cast("long").alias("n"),
        F.col("slot_stats.mean").alias("mean"),
        F.col("slot_stats.stddev").alias("stddev"),
        F.col("slot_stats.min").alias("min"),
        F.col("slot_stats.max").alias("max"),
    )


def feature_drift(labelled_splits: DataFrame) -> DataFrame:
    """Per feature slot: train and test mean and sample stddev, and their standardized mean difference.

    `smd` = (test mean - train mean) / sqrt((train variance + test variance) / 2), null
    when both variances are 0. One `Summarizer` aggregation per split; only the two
    summary rows are unpacked into slots.
    """
    summaries = labelled_splits.groupBy("split").agg(
        Summarizer.metrics("mean", "std").summary(array_to_vector("features")).alias("s")
    )
    per_split = summaries.select(
        "split",
        F.posexplode(
            F.arrays_zip(vector_to_array(F.col("s.mean")).alias("mean"), vector_to_array(F.col("s.std")).alias("std"))
        ).alias("i", "stats"),
    )
    wide = per_split.groupBy("i").agg(
        F.max(F.when(F.col("split") == "train", F.col("stats.mean"))).alias("train_mean"),
        F.max(F.when(F.col("split") == "test", F.col("stats.mean"))).alias("test_mean"),
        F.max(F.when(F.col("split") == "train", F.col("stats.std"))).alias("train_stddev"),
        F.max(F.when(F.col("split") == "test", F.col("stats.std"))).alias("test_stddev"),
    )
    pooled = F.sqrt((F.col("train_stddev") ** 2 + F.col("test_stddev") ** 2) / 2)
    return wide.select(
        (F.col("i") + 1).cast("int").alias("slot"),
        "train_mean",
        "test_mean",
        "train_stddev",
        "test_stddev",
        F.when(pooled > 0, (F.col("test_mean") - F.col("train_mean")) / pooled).alias("smd"),
    )


def repeated_records(labelled: DataFrame) -> DataFrame:
    """Records (equal label and features) that occur at two or more positions.

    Grouping on the parsed values makes spacing and trailing commas irrelevant. Hashes of the
    records are counted first, and only records whose hash repeats are compared in full, so
    the many that occur once are neither shuffled nor sorted.
    """
    hashed = labelled.withColumn("_hash", F.xxhash64("label", "features"))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")
    grouped = hashed.join(again, "_hash", "left_semi").groupBy("label", "features").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min(F.struct("file_name", "line_no")).alias("_first")
    )
    return grouped.where(F.col("n_copies") >= 2).select(
        "label",
        "features",
        "n_copies",
        F.col("_first.file_name").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
    )


def approx_distinct_records(labelled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and a HyperLogLog++ estimate of distinct (label, features) records."""
    return labelled.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct(F.struct("label", "features"), rsd).alias("approx_distinct"),
    )


def label_mean(labelled: DataFrame, threshold: float | None) -> DataFrame:
    """One row: the threshold, the number of kept labels and their mean."""
    return labelled.agg(
        F.lit(None if threshold is None else float(threshold)).cast("double").alias("threshold"),
        F.count("label").alias("n"),
        F.avg("label").alias("mean_label"),
    )


def mean_predictor(train: DataFrame, test: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Score every test row with the mean training label and give its absolute error.

    The training mean is a one-row aggregate, so broadcasting it is bounded by
    construction; the test side is never shuffled.
    """
    mean = train.agg(F.avg("label").alias("prediction"))
    scored = test.select(*keys, "label").crossJoin(F.broadcast(mean))
    return scored.withColumn("difference", F.abs(F.col("prediction") - F.col("label")))


def baseline_report(train_labels: DataFrame, test_labels: DataFrame, threshold: float | None) -> DataFrame:
    """Mean-predictor report: threshold, training mean and counts, and test mse, rmse, mae."""
    train_stats = train_labels.agg(F.avg("label").alias("train_mean"), F.count(F.lit(1)).alias("n_train"))
    e = F.col("label") - F.col("train_mean")
    mse = F.avg(e * e)
    test_stats = (
        test_labels.select("label")
        .crossJoin(F.broadcast(train_stats.select("train_mean")))
        .agg(F.count(F.lit(1)).alias("n_test"), mse.alias("mse"), F.avg(F.abs(e)).alias("mae"))
    )
    return train_stats.crossJoin(test_stats).select(
        F.lit(None if threshold is None else float(threshold)).cast("double").alias("threshold"),
        "train_mean",
        "n_train",
        "n_test",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
    )
