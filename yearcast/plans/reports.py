"""Ready-to-run reports, each a function of (spark, table folder) returning a DataFrame.

Each function reads the input tables it needs from a folder of Parquet tables (as laid
out by the exporter: `train_lines`, `test_lines`, `scored_rows`, `model_dirs`,
`score_requests`) and composes the library's operators. Jobs that write output place it
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions.lines import label_field
from yearcast.functions.numbers import utc_day
from yearcast.operators import comparisons, confidence, ensembles, errors, labels, metrics, requests, trends
from yearcast.plans import ingest
from yearcast.plans.workspace import fresh_folder
from yearcast.sources import lines as line_source
from yearcast.sources import store
from yearcast.sources.tables import read_table

BASELINE_THRESHOLD = 1980.0
BASELINE_JOB_THRESHOLD = 1990.0
DEFAULT_BUCKET_WIDTH = 2.0
DEFAULT_MIN_PARTITIONS = 42


# Scored rows -----------------------------------------------------------------


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return errors.scored_set(read_table(spark, root, "scored_rows"))


def _predicted(spark: SparkSession, root: str) -> DataFrame:
    return _scored(spark, root).where(F.col("prediction").isNotNull())


def absolute_errors(spark: SparkSession, root: str) -> DataFrame:
    """Absolute error of every distinct scored row (null without a prediction)."""
    return errors.with_absolute_error(_scored(spark, root))


def squared_errors(spark: SparkSession, root: str) -> DataFrame:
    """Squared error of every distinct scored row (null without a prediction)."""
    return errors.with_squared_error(_scored(spark, root))


def error_buckets(spark: SparkSession, root: str, width: float = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each predicted row's absolute error with its fixed-width bucket bounds and label."""
    rows = errors.with_buckets(errors.with_absolute_error(_predicted(spark, root)), width)
    return rows.select("model", "label", "prediction", "difference", "bucket_low", "bucket_high", "bucket")


def error_histogram_by_model(spark: SparkSession, root: str, width: float = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per model: rows, percent share and position of each absolute-error bucket."""
    hist = errors.error_histogram(errors.with_absolute_error(_predicted(spark, root)), ["model"], width)
    return hist.select("model", "bucket_low", "bucket", "count", "percent", "position")


def error_histogram_text_order(spark: SparkSession, root: str) -> DataFrame:
    """The per-model width-2 histogram positioned by bucket text, as printed reports sort it."""
    hist = errors.error_histogram_text_order(errors.with_absolute_error(_predicted(spark, root)), ["model"], 2.0)
    return hist.select("model", "bucket", "count", "percent", "position")


def error_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Per model and true year: mean, count, max, min and sample stddev of absolute error."""
    profile = errors.error_profile(errors.with_absolute_error(_predicted(spark, root)), ["model"])
    return profile.select("model", "label", "mean_error", "n", "max_error", "min_error", "stddev_error", "position")


def report_head(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first `n` years of each model's error profile, in year order."""
    return errors.profile_head(error_by_label(spark, root), n)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per model: n, mse, rmse and mae; models without predictions get n = 0 and null metrics."""
    return metrics.regression_metrics(_scored(spark, root), ["model"]).select("model", "n", "mse", "rmse", "mae")


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per model: the metric report, the 4-decimal score and the save name it stamps."""
    return metrics.run_summary(metrics.regression_metrics(_scored(spark, root), ["model"]))


def model_stamp_names(spark: SparkSession, root: str) -> DataFrame:
    """Each model's save name recomputed from its scores, and whether it equals the current name."""
    summary = run_summary(spark, root)
    return summary.select("model", "stamped_name", (F.col("stamped_name") == F.col("model")).alias("matches"))


def r2_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Per model: n, rmse and coefficient of determination; a model without predictions has n = 0."""
    return metrics.r2_metrics(_scored(spark, root), ["model"]).select("model", "n", "rmse", "r2")


def best_model(spark: SparkSession, root: str) -> DataFrame:
    """The model with the lowest rmse; the earlier name wins a tie."""
    per_model = metrics.regression_metrics(_scored(spark, root), ["model"])
    return metrics.best_candidate(per_model).select("model", "rmse", "mae", "n")


def signed_error_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Per model and year: count, mean, min and max of label - prediction."""
    return errors.signed_error_profile(_predicted(spark, root), ["model"])


def daily_error_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per model and UTC day of scoring: count, mae and mean signed error (prediction - label)."""
    e = F.col("prediction") - F.col("label")
    return (
        _predicted(spark, root)
        .groupBy("model", utc_day(F.col("scored_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("mean_signed"))
    )


def threshold_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Per model: metrics with no label filter, above 1980 and above 1990."""
    return metrics.threshold_metrics(_predicted(spark, root), ["model"])


def error_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Per model and decade of the true year: n, mae, rmse."""
    return metrics.decade_metrics(_predicted(spark, root), ["model"])


def approx_error_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per model: approximate 50th, 90th and 99th percentile of absolute error."""
    return metrics.error_quantiles(_predicted(spark, root), ["model"])


# Models compared record by record ----------------------------------------------


def _scored_records(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.scored_records(read_table(spark, root, "record_scores"), line_source.valid_current_lines(spark, root, "test"))


def paired_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of models: how much their absolute errors differ on records that both scored."""
    return comparisons.paired_errors(_scored_records(spark, root))


def residual_by_feature_slot(spark: SparkSession, root: str) -> DataFrame:
    """Per model and feature slot: correlation of the residual with the slot, on known years."""
    return comparisons.residual_correlations(_scored_records(spark, root).where("label <> 0"))


def blended_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model: its errors beside those of all models' mean prediction on the same records."""
    return comparisons.blend_report(_scored_records(spark, root))


def stacked_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model: its weight in the best blend of all, learned on lines with odd numbers and checked on the others."""
    return ensembles.stacked_report(_scored_records(spark, root).where("label <> 0"), F.col("line_no") % 2 != 0)


def calibrated_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model: its errors on lines with even numbers, before and after its bias on the others is taken out."""
    return ensembles.calibrated_report(_scored_records(spark, root).where("label <> 0"), F.col("line_no") % 2 != 0)


def scoring_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per saved model and test file: lines that were never scored or were delivered again since."""
    lines = line_source.classify_lines(line_source.current_lines(read_table(spark, root, "test_lines")))
    due = line_source.labelled_rows(lines, ("landed_at",)).drop("features")
    return comparisons.scoring_backlog(model_catalog(spark, root), read_table(spark, root, "record_scores"), due)


def scores_as_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Every score judged by the delivery of its line that was in force when it was written."""
    lines = line_source.classify_lines(read_table(spark, root, "test_lines"))
    valid = F.when(F.col("reason").isNull(), F.col("label"))
    return comparisons.scores_as_delivered(
        read_table(spark, root, "record_scores"), lines.select("file_name", "line_no", "landed_at", valid.alias("label"))
    )


def metric_confidence_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per model: 95% confidence intervals of its mean absolute and root mean squared error, on known years."""
    return confidence.metric_intervals(_scored_records(spark, root).where("label <> 0"), comparisons.RECORD)


def interval_coverage_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Per model and promised probability: how wide an interval around its predictions must be.

    Lines with odd numbers set the width, those with even numbers check it.
    """
    return confidence.interval_coverage(_scored_records(spark, root).where("label <> 0"), F.col("line_no") % 2 != 0)


def rolling_error_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per model and day: error quantiles over the last 28 days, from daily summaries that are written first."""
    folder = fresh_folder(spark, "error-summaries")
    trends.error_summaries(trends.daily(_scored(spark, root))).write.parquet(folder)
    return trends.rolling_quantiles(spark.read.parquet(folder))


def error_drift_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Per model and day: whether its errors have risen lastingly above those of its first 28 days."""
    return trends.drift_alarms(trends.daily(_scored(spark, root).where("label <> 0")))


# Model store and scoring requests ----------------------------------------------


def model_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Store entries with parsed family, mae and split year for saved models."""
    return store.model_catalog(read_table(spark, root, "model_dirs"))


def latest_model_per_family(spark: SparkSession, root: str) -> DataFrame:
    """Most recently modified saved model of each family."""
    return store.latest_per_family(model_catalog(spark, root))


def catalogue_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Scored models missing from the store and stored models without scores."""
    return store.catalogue_coverage(model_catalog(spark, root), _scored(spark, root))


def validate_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Status of each typed scoring request, with the parsed year and width when valid."""
    checked = requests.validate_requests(read_table(spark, root, "score_requests"), read_table(spark, root, "model_dirs"))
    return checked.select("request_id", "status", "lowest_year_value", "width")


def score_saved_model_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per valid request: error histogram of the model's stored scores from the lowest year on."""
    checked = requests.validate_requests(read_table(spark, root, "score_requests"), read_table(spark, root, "model_dirs"))
    return requests.request_histograms(checked, _scored(spark, root))


def score_saved_model_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per valid request and year: error statistics, plus the request's overall metrics."""
    checked = requests.validate_requests(read_table(spark, root, "score_requests"), read_table(spark, root, "model_dirs"))
    return requests.request_profiles(checked, _scored(spark, root))


# Lines and labelled records ----------------------------------------------------


def scan_labelled_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw train line the loader accepts, as labelled vectors of any width.

    Accepted and rejected line counts are logged when the caller's action completes, as a
    warning if lines were rejected.
    """
    scanned, observation = line_source.scan_labelled(read_table(spark, root, "train_lines"))
    line_source.report_when_observed(observation, "labelled scan of train lines")
    return scanned


def scan_labelled_partitioned(spark: SparkSession, root: str, min_partitions: int = DEFAULT_MIN_PARTITIONS) -> DataFrame:
    """The labelled scan spread over at least `min_partitions` partitions."""
    return line_source.spread_partitions(scan_labelled_lines(spark, root), min_partitions)


def scan_labels_only(spark: SparkSession, root: str) -> DataFrame:
    """The label of every raw train line, ignoring feature fields."""
    return line_source.scan_labels(read_table(spark, root, "train_lines"))


def scan_train_test_splits(spark: SparkSession, root: str, threshold: float | None = None) -> DataFrame:
    """Valid current lines of both splits with one shared exclusive label threshold."""
    return line_source.above(line_source.valid_current_splits(spark, root), threshold)


def filter_label_above(spark: SparkSession, root: str, threshold: float | None = BASELINE_THRESHOLD) -> DataFrame:
    """Labelled train scan rows with label strictly above the threshold."""
    return line_source.above(scan_labelled_lines(spark, root), threshold)


def filter_label_from(spark: SparkSession, root: str, lowest_year: int = 1980) -> DataFrame:
    """Labelled test scan rows from the lowest year on, inclusive."""
    scanned, _ = line_source.scan_labelled(read_table(spark, root, "test_lines"))
    return line_source.from_year(scanned, lowest_year)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every current line the ingest rejects, with its reason, field count and raw text."""
    return ingest.quarantine(spark, root)


def line_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: valid, blank, non-numeric and wrong-width line counts."""
    return ingest.line_quality_by_file(spark, root)


def file_arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: export day, delay until arrival, lateness and delivery number."""
    return ingest.file_arrival_lateness(spark, root)


def delivery_changes_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file delivered again: lines added, removed, changed, relabelled, broken and repaired."""
    return ingest.delivery_changes(line_source.read_both_splits(spark, root))


def dedupe_redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery of every train line, written out and read back."""
    return ingest.write_deduped(spark, root, "train", fresh_folder(spark, "deduped-train-lines"))


def ingest_labelled_lines(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch ingest and return the written labelled table."""
    base = fresh_folder(spark, "ingest")
    out = ingest.IngestOutput(labelled=f"{base}/labelled", quarantine=f"{base}/quarantine")
    ingest.ingest_lines(spark, root, out)
    return ingest.read_labelled_table(spark, out.labelled)


def _train(spark: SparkSession, root: str) -> DataFrame:
    return line_source.valid_current_lines(spark, root, "train")


def repeated_records_report(spark: SparkSession, root: str) -> DataFrame:
    """Records that occur at two or more positions of the current train lines."""
    return labels.repeated_records(_train(spark, root))


def approx_distinct_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid current train line count and an estimate of distinct records among them."""
    return labels.approx_distinct_records(_train(spark, root))


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Training records per year in year order."""
    return labels.label_counts(_train(spark, root))


def label_decade_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Training records per decade with percent share."""
    return labels.label_decade_histogram(_train(spark, root))


def label_distribution_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Per year: train and test counts and shares."""
    return labels.label_distribution_by_split(line_source.valid_current_splits(spark, root))


def feature_slot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feature slot: count, mean, sample stddev, min and max over training records."""
    return labels.feature_slot_profile(_train(spark, root))


def feature_drift_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Per feature slot: how far the test split's mean sits from the train split's, in pooled stddevs."""
    return labels.feature_drift(line_source.valid_current_splits(spark, root))


def feature_correlations(spark: SparkSession, root: str, threshold: float | None = 0.0) -> DataFrame:
    """Correlation of every pair among the year (slot 0) and the feature slots, on known years."""
    return comparisons.slot_correlations(line_source.above(_train(spark, root), threshold), line_source.DEFAULT_WIDTH)


def label_mean(spark: SparkSession, root: str, threshold: float | None = None) -> DataFrame:
    """Mean year of training records above an optional threshold."""
    return labels.label_mean(line_source.above(_train(spark, root), threshold), threshold)


def mean_predictor_scores(spark: SparkSession, root: str, threshold: float | None = None) -> DataFrame:
    """Every kept test record scored with the kept training mean, with its absolute error."""
    train = line_source.above(_train(spark, root), threshold)
    test = line_source.above(line_source.valid_current_lines(spark, root, "test"), threshold)
    return labels.mean_predictor(train, test)


def baseline_mean_job(spark: SparkSession, root: str, threshold: float = BASELINE_JOB_THRESHOLD) -> DataFrame:
    """Mean-year baseline on label-only reads of current lines above the threshold."""

    def kept_labels(table: str) -> DataFrame:
        # The label is read before picking current rows, so only a double crosses the network.
        lines = read_table(spark, root, table)
        labelled = lines.select("file_name", "line_no", "landed_at", label_field(F.col("line")).alias("label"))
        current = line_source.current_lines(labelled, payload=("label",)).where(F.col("label").isNotNull())
        return line_source.above(current, threshold)

    return labels.baseline_report(kept_labels("train_lines"), kept_labels("test_lines"), threshold)


def leak_free_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Write new training and test tables that share no record; return every line's old and new side."""
    folder = fresh_folder(spark, "leak-free-split")
    ingest.write_leak_free_split(line_source.valid_current_splits(spark, root), folder)
    return spark.read.parquet(folder).select("source", "file_name", "line_no", "label", "in_both", "share")


def labelled_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Valid current train records written as text lines and read back unchanged."""
    path = fresh_folder(spark, "records-text")
    ingest.write_records_as_text(_train(spark, root), path)
    return ingest.read_records_text(spark, path)
