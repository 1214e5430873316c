"""MLlib regressors of year on features, fitted and applied as pipelines.

Every fitted model is a `PipelineModel` whose first stage turns the `features` array
into an MLlib vector, so a saved model scores labelled rows straight from the ingest.
Tree pipelines add a `VectorIndexer` that re-codes slots with at most two distinct values
as categories. Presets carry the standard training jobs' hyperparameters; callers may override
any of them.

Scale notes: the learners are MLlib's distributed implementations (tree aggregates for
linear models, binned split statistics for trees). Trees sample their rows per partition, so
their training input is hash-partitioned by line key and sorted within partitions, with a
partition count that follows from the number of rows: the same data and seed give the same
model on any cluster. Linear fits don't sample and read the rows as they lie. Training input
is persisted once for the many passes a learner makes. Only model-sized values (weights, trees, objective traces) reach the driver.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    LinearRegression,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.operators.boosting import BoostedTrees
from yearcast.operators.forests import Forest

VECTOR_COL = "feature_vector"
INDEXED_COL = "indexed_features"
LINE_KEYS = ("file_name", "line_no")

# Hyperparameters of the standard training jobs.
ELASTIC_NET = {"elasticNetParam": 0.8, "regParam": 0.5, "standardization": False, "maxIter": 9_000_000}
GLM = {"family": "gaussian", "link": "identity", "regParam": 0.001, "maxIter": 900_000_000}
FOREST = {"numTrees": 200, "maxDepth": 15}
BOOSTED_TREES = {"maxIter": 245, "maxDepth": 5, "stepSize": 0.11}
MAX_CATEGORIES = 2
DEFAULT_SEED = 42

# Layout of tree training rows; both decide which rows a seed draws.
MIN_TRAINING_PARTITIONS = 8
ROWS_PER_TRAINING_PARTITION = 100_000

# Solver tolerance of the linear fits. MLlib's default (1e-6)
# stops a few iterations short of the penalised least-squares minimiser; 1e-12 reaches it
# (weights agree with an exact coordinate-descent solve) for about ten more iterations.
LINEAR_TOLERANCE = 1e-12


class ArrayToVector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: `array<double>` column to an MLlib dense vector, in the JVM."""

    def __init__(self, inputCol: str = "features", outputCol: str = VECTOR_COL) -> None:
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.col(self.getInputCol())))


def _merged(preset: Mapping[str, Any], overrides: Mapping[str, Any] | None) -> dict[str, Any]:
    return {**preset, **(overrides or {})}


def elastic_net(overrides: Mapping[str, Any] | None = None) -> LinearRegression:
    """Elastic-net linear regression on the raw (unindexed) feature vector."""
    params = _merged({**ELASTIC_NET, "tol": LINEAR_TOLERANCE}, overrides)
    return LinearRegression(featuresCol=VECTOR_COL, labelCol="label", **params)


def glm(overrides: Mapping[str, Any] | None = None) -> GeneralizedLinearRegression:
    """Gaussian identity-link GLM with a small ridge penalty (a ridge regression)."""
    params = _merged({**GLM, "tol": LINEAR_TOLERANCE}, overrides)
    return GeneralizedLinearRegression(featuresCol=VECTOR_COL, labelCol="label", **params)


def forest(seed: int = DEFAULT_SEED, overrides: Mapping[str, Any] | None = None) -> Forest:
    """Random-forest regressor on the indexed feature vector; its trees grow side by side."""
    params = _merged({**FOREST, "cacheNodeIds": True}, overrides)
    return Forest(featuresCol=INDEXED_COL, labelCol="label", seed=seed, **params)


def boosted_trees(seed: int = DEFAULT_SEED, overrides: Mapping[str, Any] | None = None) -> BoostedTrees:
    """Gradient-boosted regression trees (squared loss) on the indexed feature vector."""
    return BoostedTrees(featuresCol=INDEXED_COL, labelCol="label", seed=seed, **_merged(BOOSTED_TREES, overrides))


def indexer(max_categories: int = MAX_CATEGORIES) -> VectorIndexer:
    """Detects slots with at most `max_categories` distinct values and re-codes them."""
    return VectorIndexer(inputCol=VECTOR_COL, outputCol=INDEXED_COL, maxCategories=max_categories, handleInvalid="error")


def linear_pipeline(regressor) -> Pipeline:
    """Array-to-vector conversion followed by a linear regressor."""
    return Pipeline(stages=[ArrayToVector(), regressor])


def tree_pipeline(regressor, max_categories: int = MAX_CATEGORIES) -> Pipeline:
    """Array-to-vector conversion, feature indexer and a tree regressor as one unit."""
    return Pipeline(stages=[ArrayToVector(), indexer(max_categories), regressor])


def training_input(labelled: DataFrame, partitions: int | None = None) -> DataFrame:
    """Tree training rows in a fixed layout: hash-partitioned by line key, sorted within.

    Bagging in MLlib draws per partition, so a fixed layout makes a seeded fit repeatable no
    matter how the input files were split or how many cores the session has. Unless given,
    the partition count follows from the number of rows, which are counted first.
    """
    n = partitions or max(MIN_TRAINING_PARTITIONS, -(-labelled.count() // ROWS_PER_TRAINING_PARTITION))
    return labelled.repartition(n, *LINE_KEYS).sortWithinPartitions(*LINE_KEYS)


@dataclass
class FitResult:
    """A fitted pipeline with its wall-clock fit time and, for linear fits, its solver trace."""

    model: PipelineModel
    fit_seconds: float
    objective_history: list[float] = field(default_factory=list)
    total_iterations: int | None = None


def fit(pipeline: Pipeline, train: DataFrame) -> FitResult:
    """Fit `pipeline` on persisted training rows and capture what saving would lose.

    The training summary (objective history) is not saved with a model, so it is
    captured here at fit time.
    """
    started = time.perf_counter()
    model = pipeline.fit(train)
    seconds = time.perf_counter() - started
    history: list[float] = []
    iterations = None
    last = model.stages[-1]
    if getattr(last, "hasSummary", False):
        summary = last.summary
        if hasattr(summary, "objectiveHistory"):
            history = list(summary.objectiveHistory)
            iterations = summary.totalIterations
        elif hasattr(summary, "numIterations"):
            iterations = summary.numIterations
    return FitResult(model=model, fit_seconds=seconds, objective_history=history, total_iterations=iterations)


def persisted(df: DataFrame) -> DataFrame:
    """Persist rows in memory, spilling to disk, for repeated passes."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def reliable(df: DataFrame) -> DataFrame:
    """Write rows once to the shared checkpoint folder, then persist them for repeated passes.

    Learners make many passes over their input. With the lineage cut at a reliable
    checkpoint, losing an executor costs a re-read of the checkpoint files instead of a
    re-run of the shuffles that produced the rows. Partitioning and row order are kept.
    """
    return persisted(df.checkpoint(eager=True))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Append `prediction` to every row, keeping all rows and input columns."""
    return model.transform(rows)


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """`(file_name, line_no, label, prediction)` for every labelled row."""
    return score(model, rows).select(*LINE_KEYS, "label", "prediction")


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Intercept and weights of a linear pipeline as rows `(term, weight)`: intercept, f1, f2, ..."""
    linear = model.stages[-1]
    weights = [float(w) for w in linear.coefficients.toArray()]
    rows = [("intercept", float(linear.intercept))] + [(f"f{i + 1}", w) for i, w in enumerate(weights)]
    return spark.createDataFrame(rows, "term string, weight double")


def objective_trace(spark: SparkSession, result: FitResult) -> DataFrame:
    """Solver objective per iteration `(iteration, objective)`, iteration 0 being the start."""
    rows = [(i, float(v)) for i, v in enumerate(result.objective_history)]
    return spark.createDataFrame(rows, "iteration int, objective double")


def training_fit(scored_train: DataFrame) -> DataFrame:
    """Training n, RMSE and R² = 1 - mean squared residual / population label variance."""
    e = F.col("label") - F.col("prediction")
    mse = F.avg(e * e)
    variance = F.var_pop("label")
    return scored_train.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(mse).alias("rmse"),
        F.when(variance > 0, F.lit(1.0) - mse / variance).alias("r2"),
    )


def residuals(scored_train: DataFrame) -> DataFrame:
    """Signed training residual label - prediction of every training row."""
    return scored_train.select(*LINE_KEYS, "label", (F.col("label") - F.col("prediction")).alias("residual"))


def indexer_of(model: PipelineModel) -> VectorIndexerModel | None:
    """The fitted feature indexer inside a tree pipeline, if any."""
    for stage in model.stages:
        if isinstance(stage, VectorIndexerModel):
            return stage
    return None


def category_table(spark: SparkSession, fitted: VectorIndexerModel) -> DataFrame:
    """Per slot (1-based): distinct-value count capped at 3, whether categorical, and categories.

    Categories are listed in index order: 0.0 first when present, the rest ascending.
    The table is built from the fitted indexer, which is model-sized.
    """
    maps = fitted.categoryMaps
    rows = []
    for slot in range(fitted.numFeatures):
        if slot in maps:
            ordered = [float(v) for v, _ in sorted(maps[slot].items(), key=lambda kv: kv[1])]
            rows.append((slot + 1, len(ordered), True, ordered))
        else:
            rows.append((slot + 1, MAX_CATEGORIES + 1, False, []))
    return spark.createDataFrame(rows, "slot int, n_distinct int, categorical boolean, categories array<double>")
