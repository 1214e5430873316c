"""Training jobs: fit, score the test split, report errors, stamp and save the model.

Each job reads valid current lines, fits one MLlib pipeline, scores the test lines and
returns a `JobResult`: a one-row summary plus the named report frames (error histogram,
per-year error profile, coefficients). Test predictions are persisted once as
`(label, prediction)` and every report reads them, instead of re-scoring per metric.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.operators import confidence, errors, importance, metrics
from yearcast.operators import models as M
from yearcast.operators.forests import scores_by_depth
from yearcast.plans.workspace import ensure_checkpoint_dir
from yearcast.sources import lines as line_source
from yearcast.sources import store

GBT_THRESHOLD = 1980.0
SWEEP_DEPTHS = tuple(range(16, 30))
TUNING_DEPTHS = (15, 16, 17, 18, 20, 22)
TRAIN_RATIO = 0.8
PENALTIES = (0.001, 0.5, 5.0, 50.0)
FOLDS = 5


@dataclass
class JobResult:
    """Outcome of a training job: a one-row summary and named report frames."""

    summary: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
    model: PipelineModel | None = None
    model_name: str | None = None
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Unpersist the frames this job cached."""
        for df in self.cached:
            df.unpersist()

    def write(self, folder: str) -> None:
        """Write the summary and every report below `folder`, one table each, then release."""
        for name, report in {"summary": self.summary, **self.reports}.items():
            report.write.parquet(f"{folder}/{name}")
        self.release()


def load_splits(
    spark: SparkSession,
    root: str,
    threshold: float | None = None,
    for_trees: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Valid current train and test lines above an optional threshold; train is persisted.

    Training rows for trees are laid out first, see `training_input`, and their lineage is
    cut at a checkpoint; linear fits take the rows as they lie.
    """
    train = M.persisted(line_source.above(line_source.valid_current_lines(spark, root, "train"), threshold))
    test = line_source.above(line_source.valid_current_lines(spark, root, "test"), threshold)
    if not for_trees:
        return train, test
    ensure_checkpoint_dir(spark)
    laid_out = M.reliable(M.training_input(train))
    train.unpersist()
    return laid_out, test


def indexed_rows(indexing: PipelineModel, rows: DataFrame) -> DataFrame:
    """Label and indexed features only, persisted for the many passes of tree fits."""
    return M.persisted(indexing.transform(rows).select("label", M.INDEXED_COL))


def report_frames(scored: DataFrame, width: float) -> dict[str, DataFrame]:
    """Error histogram at `width` and the per-year error profile of scored test rows."""
    with_error = errors.with_absolute_error(scored)
    return {
        "histogram": errors.error_histogram(with_error, [], width),
        "profile": errors.error_profile(with_error, []),
    }


def test_metrics(scored: DataFrame) -> DataFrame:
    """One row: n_test, test_mse, test_rmse, test_mae."""
    return scored.agg(*metrics.metric_columns()).select(
        F.col("n").alias("n_test"),
        F.col("mse").alias("test_mse"),
        F.col("rmse").alias("test_rmse"),
        F.col("mae").alias("test_mae"),
    )


def stamped_model_name(test_summary: DataFrame, family: str, split_year: int) -> str | None:
    """Save name from the test MAE, computed in Spark and returned as one string."""
    name = metrics.stamped_name(F.lit(family), metrics.model_score(F.col("test_mae")), F.lit(split_year))
    row = test_summary.select(name.alias("name")).first()
    return None if row is None else row["name"]


def _score_test(model: PipelineModel, test: DataFrame) -> DataFrame:
    return M.persisted(M.predictions(model, test))


def fit_indexed(train: DataFrame, max_categories: int = M.MAX_CATEGORIES) -> PipelineModel:
    """Fit the array-to-vector stage and the feature indexer once, for reuse by tree fits."""
    return Pipeline(stages=[M.ArrayToVector(), M.indexer(max_categories)]).fit(train)


def fit_tree(indexing: PipelineModel, train_indexed: DataFrame, regressor) -> M.FitResult:
    """Fit a tree regressor on pre-indexed rows and join it to the indexing as one pipeline.

    Only the regressor's fit is timed; the indexing was fitted beforehand.
    """
    result = M.fit(Pipeline(stages=[regressor]), train_indexed)
    whole = PipelineModel(stages=[*indexing.stages, *result.model.stages])
    return M.FitResult(model=whole, fit_seconds=result.fit_seconds)


def _save(model: PipelineModel, store_root: str | None, name: str | None, overwrite: bool) -> None:
    if store_root is not None and name is not None:
        store.save_pipeline(model, store.entry_path(store_root, name), overwrite=overwrite)


def elastic_net_job(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    width: float = 5.0,
    overrides: Mapping[str, Any] | None = None,
) -> JobResult:
    """Elastic net on all valid train lines; test report at width 5; training fit; save, overwriting."""
    train, test = load_splits(spark, root)
    result = M.fit(M.linear_pipeline(M.elastic_net(overrides)), train)
    scored_train = M.score(result.model, train)
    scored_test = _score_test(result.model, test)
    fit_quality = M.training_fit(scored_train).select(
        F.col("n").alias("n_train"), F.col("rmse").alias("train_rmse"), F.col("r2").alias("train_r2")
    )
    test_summary = test_metrics(scored_test)
    name = stamped_model_name(test_summary, "LinReg", 0)
    summary = fit_quality.crossJoin(test_summary).select(
        "n_train", "n_test", "train_rmse", "train_r2", "test_mse", "test_rmse", "test_mae",
        F.lit(name).cast("string").alias("model_name"), F.lit(result.fit_seconds).alias("fit_seconds"),
    )
    reports = report_frames(scored_test, width)
    reports["coefficients"] = M.coefficients(spark, result.model)
    reports["objective_history"] = M.objective_trace(spark, result)
    reports["residuals"] = M.residuals(scored_train)
    _save(result.model, store_root, name, overwrite=True)
    return JobResult(summary, reports, result.model, name, [train, scored_test])


def glm_job(spark: SparkSession, root: str, width: float = 2.0, overrides: Mapping[str, Any] | None = None) -> JobResult:
    """Ridge-penalised Gaussian GLM on all valid train lines; test report at width 2; no save."""
    train, test = load_splits(spark, root)
    result = M.fit(M.linear_pipeline(M.glm(overrides)), train)
    scored_test = _score_test(result.model, test)
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    summary = n_train.crossJoin(test_metrics(scored_test)).select(
        "n_train", "n_test", "test_mse", "test_rmse", "test_mae"
    )
    reports = report_frames(scored_test, width)
    reports["coefficients"] = M.coefficients(spark, result.model)
    return JobResult(summary, reports, result.model, None, [train, scored_test])


def _tree_job(
    spark: SparkSession,
    root: str,
    regressor,
    family: str,
    threshold: float | None,
    store_root: str | None,
    overwrite: bool,
    width: float,
) -> JobResult:
    train, test = load_splits(spark, root, threshold, for_trees=True)
    indexing = fit_indexed(train)
    train_indexed = indexed_rows(indexing, train)
    n_train = train_indexed.count()
    train.unpersist()
    result = fit_tree(indexing, train_indexed, regressor)
    train_indexed.unpersist()
    scored_test = _score_test(result.model, test)
    test_summary = test_metrics(scored_test)
    split_year = 0 if threshold is None else int(threshold)
    name = stamped_model_name(test_summary, family, split_year)
    summary = test_summary.select(
        F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "test_rmse", "test_mse", "test_mae",
        F.lit(result.fit_seconds).alias("fit_seconds"), F.lit(name).cast("string").alias("model_name"),
    )
    _save(result.model, store_root, name, overwrite=overwrite)
    return JobResult(summary, report_frames(scored_test, width), result.model, name, [scored_test])


def forest_job(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    seed: int = M.DEFAULT_SEED,
    overrides: Mapping[str, Any] | None = None,
    width: float = 2.0,
) -> JobResult:
    """Random forest on all valid train lines; report at width 2; stamp and save, overwriting."""
    return _tree_job(spark, root, M.forest(seed, overrides), "RandomForest", None, store_root, True, width)


def boosted_trees_job(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    seed: int = M.DEFAULT_SEED,
    overrides: Mapping[str, Any] | None = None,
    width: float = 2.0,
) -> JobResult:
    """Boosted trees on years above 1980; report at width 2; save, failing if the name exists."""
    return _tree_job(spark, root, M.boosted_trees(seed, overrides), "GBT", GBT_THRESHOLD, store_root, False, width)


def fit_and_predict(
    spark: SparkSession, root: str, regressor, threshold: float | None = None
) -> tuple[PipelineModel, DataFrame]:
    """Fit indexer and tree regressor as one unit; predictions for valid test lines."""
    train, test = load_splits(spark, root, threshold, for_trees=True)
    model = M.tree_pipeline(regressor).fit(train)
    train.unpersist()
    return model, M.predictions(model, test)


def _metric_row(scored: DataFrame) -> tuple[float | None, float | None]:
    row = scored.agg(*metrics.metric_columns()).first()
    return row["rmse"], row["mae"]


def _run_candidates(candidates, fn, parallelism: int):
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(fn, candidates))


def errors_by_depth(
    train_indexed: DataFrame,
    evaluate_on: DataFrame,
    depths: tuple[int, ...],
    seed: int,
    overrides: Mapping[str, Any] | None,
) -> dict[int, tuple[float | None, float | None]]:
    """(rmse, mae) on `evaluate_on` of one forest per depth limit, all else equal.

    Only the deepest limit is fitted. A shallower forest is the same one with its trees cut at
    that depth, so all limits are measured together in one pass.
    """
    model = M.forest(seed, {**(overrides or {}), "maxDepth": max(depths)}).fit(train_indexed)
    found = scores_by_depth(model, evaluate_on, depths)
    each = found.select("label", F.posexplode("found").alias("place", "prediction"))
    rows = each.groupBy("place").agg(*metrics.metric_columns()).collect()
    measured = {depths[r["place"]]: (r["rmse"], r["mae"]) for r in rows}
    return {depth: measured.get(depth, (None, None)) for depth in depths}


def depth_sweep(
    spark: SparkSession,
    root: str,
    depths: tuple[int, ...] = SWEEP_DEPTHS,
    threshold: float | None = GBT_THRESHOLD,
    seed: int = M.DEFAULT_SEED,
    overrides: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Test errors of a forest for every depth limit, on years above the threshold.

    See `errors_by_depth` for how the limits share one fit.
    """
    train, test = load_splits(spark, root, threshold, for_trees=True)
    indexing = fit_indexed(train)
    train_indexed = indexed_rows(indexing, train)
    try:
        results = errors_by_depth(train_indexed, indexing.transform(test), depths, seed, overrides)
    finally:
        train.unpersist()
        train_indexed.unpersist()
    rows = [(d, *results[d]) for d in sorted(set(depths))]
    return spark.createDataFrame(rows, "depth int, rmse double, mae double")


def train_validation_split(labelled: DataFrame, ratio: float = TRAIN_RATIO, seed: int = M.DEFAULT_SEED) -> DataFrame:
    """Assign each row to `train` (probability `ratio`) or `validation`, independently and seeded.

    The draw hashes the row's line key with the seed, so it does not depend on how rows
    are partitioned or ordered, and a rerun gives the same assignment.
    """
    u = (F.xxhash64(F.lit(seed), *[F.col(k) for k in M.LINE_KEYS]).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(
        float(1 << 53)
    )
    return labelled.withColumn("share", F.when(u < F.lit(ratio), F.lit("train")).otherwise(F.lit("validation")))


@dataclass
class TuningResult:
    """Validation metric per candidate, the chosen depth and the refitted model."""

    candidates: DataFrame
    best_depth: int
    validation_rmse: float
    model: PipelineModel
    indexing: PipelineModel


def grid_search(
    spark: SparkSession,
    root: str,
    depths: tuple[int, ...] = TUNING_DEPTHS,
    ratio: float = TRAIN_RATIO,
    seed: int = M.DEFAULT_SEED,
    overrides: Mapping[str, Any] | None = None,
    refit: bool = True,
) -> TuningResult:
    """Choose forest depth by validation RMSE on a seeded 80/20 split, then refit on all rows.

    The indexing is fitted on all training rows before splitting, so the validation share
    holds no unseen category. Ties go to the earlier depth in the grid. See `errors_by_depth`
    for how the candidates share one fit.
    """
    train, _ = load_splits(spark, root, for_trees=True)
    indexing = fit_indexed(train)
    assigned = train_validation_split(train, ratio, seed)
    fit_part = indexed_rows(indexing, assigned.where(F.col("share") == "train"))
    held_out = indexing.transform(assigned.where(F.col("share") == "validation"))

    try:
        results = errors_by_depth(fit_part, held_out, depths, seed, overrides)
    finally:
        fit_part.unpersist()
    rows = [(i, d, results[d][0]) for i, d in enumerate(depths)]
    ranked = sorted(rows, key=lambda r: (r[2] is None, r[2], r[0]))
    _, best_depth, best_rmse = ranked[0]
    candidates = spark.createDataFrame(rows, "grid_index int, depth int, validation_rmse double")
    model = indexing
    if refit:
        train_indexed = indexed_rows(indexing, train)
        model = fit_tree(indexing, train_indexed, M.forest(seed, {**(overrides or {}), "maxDepth": best_depth})).model
        train_indexed.unpersist()
    train.unpersist()
    return TuningResult(candidates, best_depth, best_rmse, model, indexing)


def forest_tuning_job(
    spark: SparkSession,
    root: str,
    depths: tuple[int, ...] = TUNING_DEPTHS,
    seed: int = M.DEFAULT_SEED,
    overrides: Mapping[str, Any] | None = None,
) -> JobResult:
    """Tune forest depth, refit the winner and report its test metrics; nothing is saved."""
    tuned = grid_search(spark, root, depths, seed=seed, overrides=overrides)
    test = line_source.valid_current_lines(spark, root, "test")
    forest = tuned.model.stages[-1]
    found = scores_by_depth(forest, tuned.indexing.transform(test), (tuned.best_depth,))
    scored_test = M.persisted(found.select("label", F.col("found")[0].alias("prediction")))
    summary = test_metrics(scored_test).select(
        F.lit(tuned.best_depth).cast("int").alias("best_depth"),
        F.lit(tuned.validation_rmse).cast("double").alias("validation_rmse"),
        "test_rmse",
        "test_mse",
        "test_mae",
    )
    return JobResult(summary, {"candidates": tuned.candidates}, tuned.model, None, [scored_test])


def tune_elastic_net(
    spark: SparkSession,
    root: str,
    penalties: tuple[float, ...] = PENALTIES,
    threshold: float | None = GBT_THRESHOLD,
    overrides: Mapping[str, Any] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Choose the elastic-net penalty by cross-validation on years above the threshold.

    A line's fold follows from its number. Every penalty is fitted without each fold that
    holds lines and measured on it, then fitted on all training lines and measured on the
    test lines. The lowest mean RMSE over the folds wins; on a tie, the smallest penalty.
    """
    train, test = load_splits(spark, root, threshold)
    fold = F.pmod("line_no", F.lit(FOLDS))
    folds = [row[0] for row in train.select(fold).distinct().collect()]
    test = M.persisted(test)

    def measured(candidate: tuple[float, int | None]) -> tuple[float | None, float | None]:
        penalty, held_out = candidate
        rows, unseen = (train, test) if held_out is None else (train.where(fold != held_out), train.where(fold == held_out))
        regressor = M.elastic_net({**(overrides or {}), "regParam": penalty})
        return _metric_row(M.score(M.linear_pipeline(regressor).fit(rows), unseen))

    candidates = [(penalty, held_out) for penalty in penalties for held_out in (*folds, None)]
    try:
        found = dict(zip(candidates, _run_candidates(candidates, measured, parallelism)))
    finally:
        train.unpersist()
        test.unpersist()
    cv = {penalty: sum(found[penalty, f][0] for f in folds) / len(folds) for penalty in penalties}
    best = min(penalties, key=lambda penalty: (cv[penalty], penalty))
    rows = [(penalty, cv[penalty], *found[penalty, None], penalty == best) for penalty in penalties]
    return spark.createDataFrame(rows, "lambda double, cv_rmse double, test_rmse double, test_mae double, chosen boolean")


def score_saved_model(
    spark: SparkSession, root: str, model_path: str, lowest_year: int, width: float
) -> JobResult:
    """Load a saved pipeline, score test lines from the lowest year on and report errors."""
    model = store.load_pipeline(model_path)
    test = line_source.from_year(line_source.valid_current_lines(spark, root, "test"), lowest_year)
    scored = _score_test(model, test)
    reports = report_frames(scored, width)
    return JobResult(test_metrics(scored), reports, model, None, [scored])


def fit_known_years(spark: SparkSession, root: str, overrides: Mapping[str, Any] | None = None) -> PipelineModel:
    """The elastic net fitted to the training lines whose year is known."""
    train, _ = load_splits(spark, root, 0.0)
    model = M.fit(M.linear_pipeline(M.elastic_net(overrides)), train).model
    train.unpersist()
    return model


def predict_unknown_years(spark: SparkSession, root: str, level: int = 90, overrides: Mapping[str, Any] | None = None) -> DataFrame:
    """Predicted year of every line without one, in a range that holds with the promised probability.

    The half width of the range is an order statistic of the model's errors on the test lines
    with a known year; it is null if they are too few for the promise.
    """
    scored = M.score(fit_known_years(spark, root, overrides), line_source.valid_current_splits(spark, root))
    scored = scored.select("split", *M.LINE_KEYS, "label", "prediction")
    known = scored.where("split = 'test' and label > 0").select(F.lit(0).alias("all"), confidence.absolute_error().alias("error"))
    n = F.lit(known.count()).cast("long")
    ranks = spark.range(1).select(F.lit(0).alias("all"), F.lit(level).alias("name"), confidence.coverage_rank(F.lit(level), n).alias("k"))
    half_width = confidence.order_statistics(known, ranks, "all", "error").select(F.col("found").alias("half_width"))
    return scored.where("label = 0").crossJoin(F.broadcast(half_width)).select(
        "split", *M.LINE_KEYS, "prediction",
        (F.col("prediction") - F.col("half_width")).alias("lower"), (F.col("prediction") + F.col("half_width")).alias("upper"),
    )


def feature_importance(spark: SparkSession, root: str, model_path: str, seed: int = M.DEFAULT_SEED) -> DataFrame:
    """Test error of a saved model after the values of each feature slot are shuffled, on known years."""
    test = line_source.above(line_source.valid_current_lines(spark, root, "test"), 0.0)
    return importance.slot_importance(store.load_pipeline(model_path), test, line_source.DEFAULT_WIDTH, M.LINE_KEYS, seed)


def text_export_job(
    spark: SparkSession,
    train_folder: str,
    test_folder: str,
    store_root: str,
    lowest_year: int = 1980,
    overrides: Mapping[str, Any] | None = None,
) -> JobResult:
    """From plain text exports to a usable model: load, fit, save, find, reload and report.

    The elastic net is fitted on all records of the usual width and saved under its test
    error; the copy found in the store's listing scores the test records from the lowest
    year on. The summary holds their metrics with the model's name and error.
    """
    usual = F.size("features") == line_source.DEFAULT_WIDTH
    train = M.persisted(line_source.load_text_export(spark, train_folder).where(usual))
    test = line_source.load_text_export(spark, test_folder).where(usual)
    model = M.fit(M.linear_pipeline(M.elastic_net(overrides)), train).model
    train.unpersist()
    whole = test_metrics(M.score(model, test))
    model_mae = whole.first()["test_mae"]
    name = stamped_model_name(whole, "LinReg", 0)
    _save(model, store_root, name, overwrite=True)
    catalog = store.model_catalog(store.list_store(spark, store_root))
    if catalog.where(F.col("is_model") & (F.col("dir_name") == name)).isEmpty():
        raise RuntimeError(f"{name} is not in the listing of {store_root}")
    reloaded = store.load_pipeline(store.entry_path(store_root, name))
    scored = M.persisted(M.score(reloaded, line_source.from_year(test, lowest_year)).select("label", "prediction"))
    summary = test_metrics(scored).select(
        "n_test", "test_mse", "test_rmse", "test_mae", F.lit(name).alias("model_name"), F.lit(model_mae).alias("model_mae")
    )
    return JobResult(summary, report_frames(scored, 5.0), reloaded, name, [scored])
