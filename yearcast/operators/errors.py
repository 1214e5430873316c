"""Per-row errors and error reports over scored rows.

A scored table has at least `label` and `prediction`. Reports group by caller-chosen
columns (for example `model` or `request_id`), so one pass serves every model at once.

Scale notes: reports aggregate with map-side partial aggregation, so a model holding
most of the rows never lands in one task; the windows that add percent and position run
on the aggregated buckets or labels only, never on raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearcast.functions.numbers import double_text, round_half_away


def scored_set(scored: DataFrame) -> DataFrame:
    """Distinct scored rows: a retried write that repeats a row counts once."""
    return scored.dropDuplicates()


def with_absolute_error(df: DataFrame, name: str = "difference") -> DataFrame:
    """Append |prediction - label|; null when the prediction is null."""
    return df.withColumn(name, F.abs(F.col("prediction") - F.col("label")))


def with_squared_error(df: DataFrame, name: str = "difference_squared") -> DataFrame:
    """Append (prediction - label)^2; null when the prediction is null."""
    e = F.col("prediction") - F.col("label")
    return df.withColumn(name, e * e)


def with_signed_residual(df: DataFrame, name: str = "residual") -> DataFrame:
    """Append label - prediction, the residual sign convention of training summaries."""
    return df.withColumn(name, F.col("label") - F.col("prediction"))


def bucket_floor(value: Column, width: Column | float) -> Column:
    """Lower bound of the fixed-width bucket holding `value`.

    The bound is value - r with r the floating remainder of value / |width| carrying the
    sign of value. Width 0 has no remainder, so the bound is null and every row lands in
    one null bucket; a negative width acts as its absolute value.
    """
    w = F.abs(width if isinstance(width, Column) else F.lit(float(width))).cast("double")
    return value - F.try_mod(value, w)


def bucket_text(low: Column, high: Column) -> Column:
    """Bucket label such as `2.0 - 4.0`; null when the bound is null."""
    return F.concat(double_text(low), F.lit(" - "), double_text(high))


def with_buckets(df: DataFrame, width: Column | float = 2.0, value: str = "difference") -> DataFrame:
    """Append `bucket_low`, `bucket_high` and the text label `bucket` of `value`."""
    w = F.abs(width if isinstance(width, Column) else F.lit(float(width))).cast("double")
    low = bucket_floor(F.col(value), w)
    return (
        df.withColumn("bucket_low", low)
        .withColumn("bucket_high", F.col("bucket_low") + w)
        .withColumn("bucket", bucket_text(F.col("bucket_low"), F.col("bucket_high")))
    )


def percent_of(count: Column, total: Column) -> Column:
    """Share in percent, rounded half away from zero to 2 decimals."""
    return round_half_away(count / total * F.lit(100.0), 2)


def add_percent_and_position(
    counts: DataFrame, group: Sequence[str], order: Sequence[Column], count: str = "count"
) -> DataFrame:
    """Add `percent` of each row's count within its group and a 1-based `position`."""
    by_group = Window.partitionBy(*group)
    return counts.withColumn("percent", percent_of(F.col(count), F.sum(count).over(by_group))).withColumn(
        "position", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int")
    )


def error_histogram(
    df: DataFrame, group: Sequence[str], width: Column | float = 2.0, value: str = "difference"
) -> DataFrame:
    """Rows per error bucket within each group, with percent share and bucket position.

    Empty buckets are absent. Positions follow ascending `bucket_low`, the null bucket
    of width 0 first.
    """
    bucketed = with_buckets(df, width, value)
    counts = bucketed.groupBy(*group, "bucket_low", "bucket").agg(F.count(F.lit(1)).alias("count"))
    return add_percent_and_position(counts, group, [F.col("bucket_low").asc_nulls_first()])


def error_histogram_text_order(df: DataFrame, group: Sequence[str], width: float = 2.0) -> DataFrame:
    """The error histogram positioned by bucket text, so `10.0 - 12.0` precedes `2.0 - 4.0`."""
    bucketed = with_buckets(df, width)
    counts = bucketed.groupBy(*group, "bucket").agg(F.count(F.lit(1)).alias("count"))
    return add_percent_and_position(counts, group, [F.col("bucket").asc_nulls_first()])


def error_profile(df: DataFrame, group: Sequence[str], value: str = "difference", label: str = "label") -> DataFrame:
    """Per group and label: mean, count, max, min and sample stddev of `value`, with position.

    The sample standard deviation of a one-row label is null. `position` numbers the
    labels of a group in ascending order from 1.
    """
    v = F.col(value)
    stats = df.groupBy(*group, label).agg(
        F.avg(v).alias("mean_error"),
        F.count(v).alias("n"),
        F.max(v).alias("max_error"),
        F.min(v).alias("min_error"),
        F.stddev_samp(v).alias("stddev_error"),
    )
    return stats.withColumn("position", F.row_number().over(Window.partitionBy(*group).orderBy(label)).cast("int"))


def profile_head(profile: DataFrame, n: int = 100) -> DataFrame:
    """The first `n` labels of each group's error profile, as a printed report shows them."""
    return profile.where(F.col("position") <= n)


def signed_error_profile(df: DataFrame, group: Sequence[str], label: str = "label") -> DataFrame:
    """Per group and label: count, mean, min and max of the signed residual label - prediction."""
    r = F.col("label") - F.col("prediction")
    return df.groupBy(*group, label).agg(
        F.count(r).alias("n"),
        F.avg(r).alias("mean_residual"),
        F.min(r).alias("min_residual"),
        F.max(r).alias("max_residual"),
    )


def decade_floor(year: Column) -> Column:
    """Start of the decade holding `year`: year - (year mod 10)."""
    return year - F.try_mod(year, F.lit(10.0))
