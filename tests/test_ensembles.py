"""Learned blends and recalibration, against plain searches over made-up records."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from yearcast.operators import ensembles

SCORED = "model string, file_name string, line_no bigint, label double, prediction double"


def learns():
    return F.col("line_no") % 2 != 0


def scored(spark, labels, predictions):
    """Made-up records; a model leaves out those for which it has None."""
    rows = [(m, "f", i, float(y), float(p)) for m, found in predictions.items() for i, (y, p) in enumerate(zip(labels, found)) if p is not None]
    return spark.createDataFrame(rows, SCORED)


def rms(values):
    return float(np.sqrt(np.mean(np.square(values))))


def test_weights_equal_a_search_over_all_blends():
    rng = np.random.default_rng(1)
    shared = rng.normal(size=3000)
    errors = np.stack([shared + rng.normal(size=3000), 0.5 * shared + 2 * rng.normal(size=3000), 3 * shared + 4 * rng.normal(size=3000)])
    found = ensembles.best_weights(errors @ errors.T)
    assert found.min() >= 0 and found.sum() == pytest.approx(1)
    grid = [(a, b, 100 - a - b) for a in range(101) for b in range(101 - a)]
    best = min(rms(np.array(w) / 100 @ errors) for w in grid)
    assert best - 1e-3 <= rms(found @ errors) <= best + 1e-12
    assert ensembles.best_weights(np.zeros((4, 4))).tolist() == [0.25] * 4


def test_stacked_report_equals_a_direct_calculation(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(1960, 2011, 400).astype(float)
    models = {"a": labels + rng.normal(0, 3, 400), "b": labels + rng.normal(1, 5, 400), "c": labels + rng.normal(0, 9, 400)}
    models["c"] = [p if i % 3 else None for i, p in enumerate(models["c"])]
    rows = {r["model"]: r for r in ensembles.stacked_report(scored(spark, labels, models), learns()).collect()}
    given = np.array([[np.nan if p is None else p for p in found] for found in models.values()], float)
    mean = np.nanmean(given, axis=0)
    filled = np.where(np.isnan(given), mean, given)
    errors = (filled - labels)[:, 1::2]
    weights = ensembles.best_weights(errors @ errors.T)
    for m, w, own in zip(models, weights, given):
        check = (np.arange(400) % 2 == 0) & ~np.isnan(own)
        wanted = (w, check.sum(), rms((own - labels)[check]), rms((mean - labels)[check]), rms((weights @ filled - labels)[check]))
        assert tuple(rows[m])[1:] == pytest.approx(wanted)
    assert rows["a"]["stacked_rmse"] < rows["a"]["blend_rmse"]


def test_curve_equals_the_closest_sequence_that_never_falls():
    rng = np.random.default_rng(3)
    values, weights = np.arange(40) / 4 + rng.normal(0, 3, 40), rng.integers(1, 9, 40).astype(float)
    mean = lambda j, k: np.average(values[j : k + 1], weights=weights[j : k + 1])
    wanted = [max(min(mean(j, k) for k in range(i, 40)) for j in range(i + 1)) for i in range(40)]
    assert ensembles.never_falling(values, weights) == pytest.approx(wanted)


def test_calibration_takes_out_the_lean_towards_common_years(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(1930, 2011, 6000).astype(float)
    leaning = 1995 + 0.3 * (labels - 1995) + rng.normal(0, 1, 6000)
    far = [1e300 if i == 2 else None for i in range(6000)]
    unlearned = [1990.0 if i in (4, 6) else None for i in range(6000)]
    rows = scored(spark, labels, {"lean": leaning, "far": far, "unlearned": unlearned, "unchecked": [1990.0 if i == 3 else None for i in range(6000)]})
    found = {r["model"]: r for r in ensembles.calibrated_report(rows, learns()).collect()}
    lean = found["lean"]
    assert (lean["n_learned"], lean["n"]) == (3000, 3000)
    assert lean["mae"] == pytest.approx(np.abs(leaning - labels)[::2].mean()) and lean["rmse"] == pytest.approx(rms((leaning - labels)[::2]))
    assert lean["calibrated_rmse"] < 0.3 * lean["rmse"] and lean["calibrated_mae"] <= lean["calibrated_rmse"]
    assert found["far"]["n"] == 1 and found["far"]["calibrated_mae"] is None
    assert found["unlearned"]["n"] == 2 and found["unlearned"]["calibrated_mae"] is None
    assert found["unchecked"]["n"] == 0 and found["unchecked"]["mae"] is None


def test_reports_of_no_records_are_empty(spark):
    none = spark.createDataFrame([], SCORED)
    assert ensembles.stacked_report(none, learns()).collect() == []
    assert ensembles.calibrated_report(none, learns()).collect() == []
