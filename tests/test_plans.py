"""Presets, plan shape and width independence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from yearcast.operators import errors, labels, metrics
from yearcast.operators import models as M
from yearcast.plans import reports, training
from yearcast.sources import lines as L


def test_presets_match_the_standard_jobs(spark):
    enet = M.elastic_net()
    assert (enet.getRegParam(), enet.getElasticNetParam(), enet.getStandardization(), enet.getMaxIter()) == (0.5, 0.8, False, 9_000_000)
    glm = M.glm()
    assert (glm.getFamily(), glm.getLink(), glm.getRegParam()) == ("gaussian", "identity", 0.001)
    rf = M.forest()
    assert (rf.getNumTrees(), rf.getMaxDepth(), rf.getImpurity()) == (200, 15, "variance")
    gbt = M.boosted_trees()
    assert (gbt.getMaxIter(), gbt.getMaxDepth(), gbt.getStepSize(), gbt.getLossType()) == (245, 5, 0.11, "squared")
    assert M.indexer().getMaxCategories() == 2
    assert training.SWEEP_DEPTHS == tuple(range(16, 30))
    assert training.TUNING_DEPTHS == (15, 16, 17, 18, 20, 22) and training.TRAIN_RATIO == 0.8


@pytest.mark.parametrize(
    "name",
    ["scan_labelled_lines", "quarantine_bad_lines", "ingest_labelled_lines", "error_histogram_by_model", "error_by_label",
     "regression_metrics", "run_summary", "validate_score_requests", "score_saved_model_reports", "baseline_mean_job"],
)
def test_no_python_evaluation_in_plans(spark, sf0001, name):
    plan = getattr(reports, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_pushes_column_pruning(spark, sf0001):
    plan = reports.regression_metrics(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in plan and "line_no" not in plan


def test_training_input_is_persisted(spark, sf0001):
    train, _ = training.load_splits(spark, sf0001)
    assert train.storageLevel.useMemory and train.storageLevel.useDisk
    train.unpersist()


def test_nothing_assumes_ninety_features(spark, data_root):
    emb = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet")
    labelled = emb.select(
        F.lit("embeddings").alias("file_name"),
        F.col("vec_id").alias("line_no"),
        F.col("label").cast("double").alias("label"),
        F.col("embedding").cast("array<double>").alias("features"),
    )
    profile = labels.feature_slot_profile(labelled)
    assert profile.count() == 64
    model = M.fit(M.linear_pipeline(M.glm()), labelled).model
    scored = errors.with_absolute_error(M.predictions(model, labelled))
    assert metrics.regression_metrics(scored).first()["n"] == labelled.count()
    tree = M.tree_pipeline(M.forest(1, {"numTrees": 2, "maxDepth": 2})).fit(labelled)
    assert M.predictions(tree, labelled).count() == labelled.count()
    text = L.classify_lines(
        spark.createDataFrame([("f", 1, "1,2,3")], "file_name string, line_no bigint, line string"), width=2
    )
    assert text.first()["reason"] is None


def test_spreading_only_adds_partitions(spark, sf0001):
    many = spark.range(0, 100, 1, 60)
    assert L.spread_partitions(many, 42).rdd.getNumPartitions() == 60
    assert L.spread_partitions(spark.range(0, 100, 1, 3), 42).rdd.getNumPartitions() == 42
