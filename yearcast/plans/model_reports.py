"""Ready-to-run model queries, each a function of (spark, table folder) returning a DataFrame.

They fit the library's preset models on valid current lines and return coefficients,
predictions, fit quality, tuning results or job summaries. Models that are saved go to a
fresh model store under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.operators import models as M
from yearcast.plans import training
from yearcast.plans.workspace import fresh_folder
from yearcast.sources import lines as line_source
from yearcast.sources import store


def _fit_linear(spark: SparkSession, root: str, regressor) -> tuple[M.FitResult, DataFrame]:
    train, _ = training.load_splits(spark, root)
    result = M.fit(M.linear_pipeline(regressor), train)
    return result, train.unpersist()


def _written(spark: SparkSession, job: training.JobResult, folder: str) -> DataFrame:
    """Write a job's summary and reports below `folder` and return the summary as written."""
    job.write(f"{folder}/reports")
    return spark.read.parquet(f"{folder}/reports/summary")


def fit_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and weights of the elastic-net fit on all valid current train lines."""
    result, _ = _fit_linear(spark, root, M.elastic_net())
    return M.coefficients(spark, result.model)


def fit_glm(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and weights of the ridge-penalised Gaussian GLM."""
    result, _ = _fit_linear(spark, root, M.glm())
    return M.coefficients(spark, result.model)


def training_fit_quality(spark: SparkSession, root: str) -> DataFrame:
    """Training n, RMSE and R² of the elastic-net fit."""
    result, train = _fit_linear(spark, root, M.elastic_net())
    return M.training_fit(M.score(result.model, train))


def training_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Signed training residual of the elastic-net fit for every training row."""
    result, train = _fit_linear(spark, root, M.elastic_net())
    return M.residuals(M.score(result.model, train))


def objective_history(spark: SparkSession, root: str) -> DataFrame:
    """Objective value per solver iteration of the elastic-net fit."""
    result, _ = _fit_linear(spark, root, M.elastic_net())
    return M.objective_trace(spark, result)


def elastic_net_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the elastic-net job; the model is saved, overwriting, beside its reports."""
    folder = fresh_folder(spark, "elastic-net-job")
    job = training.elastic_net_job(spark, root, store_root=f"{folder}/store")
    return _written(spark, job, folder).select(
        "n_train", "n_test", "train_rmse", "train_r2", "test_mse", "test_rmse", "test_mae", "model_name"
    )


def glm_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the GLM job; its reports are written."""
    return _written(spark, training.glm_job(spark, root), fresh_folder(spark, "glm-job"))


def elastic_net_tuning_job(spark: SparkSession, root: str) -> DataFrame:
    """Per elastic-net penalty: cross-validated and test errors, and which penalty is chosen."""
    return training.tune_elastic_net(spark, root)


def index_features(spark: SparkSession, root: str) -> DataFrame:
    """Per slot: distinct values (capped at 3), whether categorical, and its categories."""
    train, _ = training.load_splits(spark, root)
    found = M.category_table(spark, M.indexer_of(training.fit_indexed(train)))
    train.unpersist()
    return found


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the preset random forest for every valid current test line."""
    _, predictions = training.fit_and_predict(spark, root, M.forest())
    return predictions


def fit_indexer_and_forest(spark: SparkSession, root: str) -> DataFrame:
    """Indexer and forest trained as one unit, applied to the valid current test lines."""
    model, _ = training.fit_and_predict(spark, root, M.forest())
    test = line_source.valid_current_lines(spark, root, "test")
    return M.score(model, test).select("file_name", "line_no", "label", "prediction")


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the preset boosted trees, trained and tested on years above 1980."""
    _, predictions = training.fit_and_predict(spark, root, M.boosted_trees(), training.GBT_THRESHOLD)
    return predictions


def forest_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the forest job; the model is saved, overwriting, beside its reports."""
    folder = fresh_folder(spark, "forest-job")
    return _written(spark, training.forest_job(spark, root, store_root=f"{folder}/store"), folder)


def boosted_trees_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the boosting job; the model is saved beside its reports, refusing to overwrite."""
    folder = fresh_folder(spark, "boosted-trees-job")
    return _written(spark, training.boosted_trees_job(spark, root, store_root=f"{folder}/store"), folder)


def depth_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE and MAE of a 200-tree forest for each depth 16 to 29, years above 1980."""
    return training.depth_sweep(spark, root)


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Validation RMSE of every forest depth candidate on the seeded 80/20 split."""
    return training.grid_search(spark, root, refit=False).candidates


def forest_tuning_job(spark: SparkSession, root: str) -> DataFrame:
    """Chosen depth, its validation RMSE and the refitted forest's test metrics."""
    return _written(spark, training.forest_tuning_job(spark, root), fresh_folder(spark, "forest-tuning-job"))


def train_validation_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 assignment of every valid current train line."""
    train = line_source.valid_current_lines(spark, root, "train")
    return training.train_validation_split(train).select("file_name", "line_no", "share")


def batch_score(spark: SparkSession, root: str) -> DataFrame:
    """The GLM applied to the valid current test lines, keeping every column and appending prediction."""
    result, _ = _fit_linear(spark, root, M.glm())
    return M.score(result.model, line_source.valid_current_lines(spark, root, "test")).select(
        "file_name", "line_no", "label", "features", "prediction"
    )


def _saved_glm(spark: SparkSession, root: str, overwrite: bool, attempts: int) -> DataFrame:
    """Fit the GLM, stamp it and save it `attempts` times into a fresh store."""
    result, _ = _fit_linear(spark, root, M.glm())
    test = line_source.valid_current_lines(spark, root, "test")
    name = training.stamped_model_name(training.test_metrics(M.predictions(result.model, test)), "LinReg", 0)
    root_dir = fresh_folder(spark, "model-store")
    outcomes = []
    for attempt in range(1, attempts + 1):
        try:
            store.save_pipeline(result.model, store.entry_path(root_dir, name), overwrite=overwrite)
            outcomes.append((name, attempt, "saved"))
        except Exception as error:
            if "already exists" not in str(error):
                raise
            outcomes.append((name, attempt, "refused: the name exists"))
    reloaded = store.load_pipeline(store.entry_path(root_dir, name))
    same = M.predictions(result.model, test).alias("a").join(
        M.predictions(reloaded, test).alias("b"), ["file_name", "line_no"]
    )
    agreement = same.agg(F.max(F.abs(F.col("a.prediction") - F.col("b.prediction"))).alias("max_prediction_change"))
    outcome = spark.createDataFrame(outcomes, "model_name string, attempt int, outcome string")
    return outcome.crossJoin(agreement)


def save_model_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Save a stamped model twice with overwrite: both saves succeed and it reloads unchanged."""
    return _saved_glm(spark, root, overwrite=True, attempts=2)


def save_model_new(spark: SparkSession, root: str) -> DataFrame:
    """Save a stamped model twice without overwrite: the second save is refused."""
    return _saved_glm(spark, root, overwrite=False, attempts=2)


def load_model_and_score(spark: SparkSession, root: str) -> DataFrame:
    """Fit the forest pipeline, save and reload it, and score test lines with both copies."""
    model, before = training.fit_and_predict(spark, root, M.forest())
    test = line_source.valid_current_lines(spark, root, "test")
    path = store.entry_path(fresh_folder(spark, "model-store"), "RandomForest_reload_check")
    store.save_pipeline(model, path, overwrite=False)
    reloaded = store.load_pipeline(path)
    after = M.predictions(reloaded, test).select("file_name", "line_no", F.col("prediction").alias("reloaded_prediction"))
    return before.join(after, ["file_name", "line_no"]).withColumn(
        "same", F.col("prediction") == F.col("reloaded_prediction")
    )


def score_saved_model_job(spark: SparkSession, root: str, lowest_year: int = 1980, width: float = 2.0) -> DataFrame:
    """Save the GLM under its stamped name, reload it by name and report test errors from a year on.

    One frame holds all three reports, told apart by `report`: the row of metrics, the
    error histogram and the per-year profile.
    """
    result, _ = _fit_linear(spark, root, M.glm())
    test = line_source.valid_current_lines(spark, root, "test")
    name = training.stamped_model_name(training.test_metrics(M.predictions(result.model, test)), "LinReg", 0)
    store_root = fresh_folder(spark, "model-store")
    store.save_pipeline(result.model, store.entry_path(store_root, name), overwrite=False)
    job = training.score_saved_model(spark, root, store.entry_path(store_root, name), lowest_year, width)
    folder = fresh_folder(spark, "score-saved-model")
    metrics = _written(spark, job, folder).withColumn("report", F.lit("metrics"))
    reports = [spark.read.parquet(f"{folder}/reports/{r}").withColumn("report", F.lit(r)) for r in ("histogram", "profile")]
    return metrics.unionByName(reports[0], allowMissingColumns=True).unionByName(reports[1], allowMissingColumns=True)


def unknown_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted year, with a range that holds nine times out of ten, of every line without a year."""
    return training.predict_unknown_years(spark, root)


def feature_importance_job(spark: SparkSession, root: str) -> DataFrame:
    """Save the elastic net of known years, load it again and measure what each feature adds."""
    path = store.entry_path(fresh_folder(spark, "model-store"), "LinReg_known_years_0")
    store.save_pipeline(training.fit_known_years(spark, root), path, overwrite=False)
    return training.feature_importance(spark, root, path)
