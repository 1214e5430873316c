"""Record-level comparisons, the leak-free split and penalty tuning on small and given tables."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np

from yearcast.operators import comparisons
from yearcast.plans import reports, training
from yearcast.sources import lines as line_source


def test_slot_correlations_match_numpy_and_ignore_scale(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(40, 4))
    values[:, 2] = values[:, 1] * 1e-14
    values[:, 3] = 0.1
    rows = spark.createDataFrame([(float(r[0]), [float(v) for v in r[1:]]) for r in values], "label double, features array<double>")
    found = {(r["slot_a"], r["slot_b"]): r["correlation"] for r in comparisons.slot_correlations(rows, 3).collect()}
    assert len(found) == 6
    assert math.isclose(found[0, 1], np.corrcoef(values[:, 0], values[:, 1])[0, 1], rel_tol=1e-9)
    assert math.isclose(found[1, 2], 1.0, rel_tol=1e-9)
    assert found[0, 3] is None
    none = comparisons.slot_correlations(rows.limit(0), 3).collect()
    assert len(none) == 6 and all(r["n"] == 0 and r["correlation"] is None for r in none)


def test_residual_correlation_of_constant_slot_is_null(spark):
    scored = spark.createDataFrame([("m", 2000.0, 1990.0 + i, [0.1, float(i)]) for i in range(7)], "model string, label double, prediction double, features array<double>")
    found = {r["slot"]: r["correlation"] for r in comparisons.residual_correlations(scored.repartition(4)).collect()}
    assert found[1] is None and math.isclose(found[2], -1.0, rel_tol=1e-12)


def test_leak_free_split_job_writes_every_line(spark, sf0001):
    found = reports.leak_free_split_job(spark, sf0001)
    assert found.count() == line_source.valid_current_splits(spark, sf0001).count()
    assert found.columns == ["source", "file_name", "line_no", "label", "in_both", "share"]


def test_penalty_with_lowest_validation_error_is_chosen(spark, sf0001):
    rows = training.tune_elastic_net(spark, sf0001, penalties=(50.0, 0.5)).collect()
    assert [r["lambda"] for r in rows] == [50.0, 0.5]
    assert all(r["test_mae"] <= r["test_rmse"] for r in rows)
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["cv_rmse"] == min(r["cv_rmse"] for r in rows)


def made_up_scores(spark):
    """Scores of three made-up models: a scored line 1 twice, and the same score of b was written twice."""
    at = lambda day: datetime(2026, 1, day)
    rows = [
        ("a_1_0", "f", 1, 1000.0, at(1)), ("a_1_0", "f", 1, 1992.0, at(3)), ("a_1_0", "f", 2, 2003.0, at(3)), ("a_1_0", "g", 1, 1980.0, at(3)),
        ("b_1_1990", "f", 1, 1996.0, at(3)), ("b_1_1990", "f", 1, 1996.0, at(3)), ("b_1_1990", "f", 2, 2001.0, at(3)), ("b_1_1990", "f", 3, None, at(3)),
        ("c_1_0", "f", 2, float("inf"), at(3)), ("c_1_0", "h", 9, 1990.0, at(3)),
    ]
    return spark.createDataFrame(rows, "model string, file_name string, line_no bigint, prediction double, scored_at timestamp")


def test_paired_and_blended_errors_of_records_scored_again(spark):
    lines = spark.createDataFrame([("f", 1, 1990.0), ("f", 2, 2000.0), ("f", 3, 2000.0), ("g", 1, 1980.0)], "file_name string, line_no bigint, label double")
    scored = comparisons.scored_records(made_up_scores(spark), lines)
    # Errors on lines 1 and 2 of f: 2 and 3 for a, 6 and 1 for b.
    (pair,) = comparisons.paired_errors(scored).collect()
    assert tuple(pair)[:4] == ("a_1_0", "b_1_1990", 2, -1.0) and math.isclose(pair["stddev_difference"], math.sqrt(18))
    # The blends of these lines are 1994 and 2002; only a scored g.
    found = {r["model"]: tuple(r)[1:] for r in comparisons.blend_report(scored).collect()}
    assert set(found) == {"a_1_0", "b_1_1990"}
    assert np.allclose(found["a_1_0"], (3, 5 / 3, math.sqrt(13 / 3), 2, math.sqrt(20 / 3)))
    assert np.allclose(found["b_1_1990"], (2, 3.5, math.sqrt(37 / 2), 3, math.sqrt(10)))


def test_backlog_counts_lines_never_scored_and_lines_delivered_again(spark):
    landed = [("f", 1, 1990.0, 4), ("f", 2, 2000.0, 2), ("f", 3, 2000.0, 2), ("g", 1, 1980.0, 2)]
    lines = spark.createDataFrame([(f, n, y, datetime(2026, 1, d)) for f, n, y, d in landed], "file_name string, line_no bigint, label double, landed_at timestamp")
    models = [("a_1_0", True, 0), ("b_1_1990", True, 1990), ("new_1_0", True, 0), ("notes", False, None)]
    catalog = spark.createDataFrame(models, "dir_name string, is_model boolean, split_year int")
    found = {tuple(r) for r in comparisons.scoring_backlog(catalog, made_up_scores(spark), lines).collect()}
    # a scored line 1 of f before it was delivered again; b isn't due for years up to 1990.
    assert found == {("a_1_0", "f", 3, 1, 1), ("b_1_1990", "f", 2, 1, 0), ("new_1_0", "f", 3, 3, 0), ("new_1_0", "g", 1, 1, 0)}
