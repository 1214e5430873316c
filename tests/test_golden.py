"""Golden values of the report operators on six hand-made predictions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from yearcast.operators import errors, metrics

# Made-up predictions with hand-checked errors 0, 1.5, 2, 3, 11 and 25.
GOLDEN = [
    (2000.0, 2000.0),
    (2000.0, 2001.5),
    (2000.0, 1998.0),
    (1990.0, 1993.0),
    (1990.0, 2001.0),
    (1960.0, 1985.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    df = spark.createDataFrame(GOLDEN, "label double, prediction double").withColumn("model", F.lit("m"))
    return errors.with_absolute_error(df)


def test_metrics(golden):
    row = metrics.regression_metrics(golden, ["model"]).first()
    assert row["n"] == 6
    assert math.isclose(row["mse"], 126.875)
    assert math.isclose(row["rmse"], 11.263880, rel_tol=1e-6)
    assert math.isclose(row["mae"], 7.083333, rel_tol=1e-6)
    summary = metrics.run_summary(metrics.regression_metrics(golden, ["model"]), "model").first()
    assert summary["score"] == 7.0833


def test_histogram_width_two(golden):
    rows = errors.error_histogram(golden, ["model"], 2.0).orderBy("position").collect()
    assert [(r["bucket"], r["count"], r["percent"]) for r in rows] == [
        ("0.0 - 2.0", 2, 33.33),
        ("2.0 - 4.0", 2, 33.33),
        ("10.0 - 12.0", 1, 16.67),
        ("24.0 - 26.0", 1, 16.67),
    ]
    text = errors.error_histogram_text_order(golden, ["model"], 2.0).orderBy("position").collect()
    assert [r["bucket"] for r in text] == ["0.0 - 2.0", "10.0 - 12.0", "2.0 - 4.0", "24.0 - 26.0"]


def test_histogram_width_zero_and_negative(golden):
    zero = errors.error_histogram(golden, ["model"], 0.0).collect()
    assert len(zero) == 1 and zero[0]["bucket"] is None and zero[0]["count"] == 6 and zero[0]["percent"] == 100.0
    negative = errors.error_histogram(golden, ["model"], -2.0).orderBy("position").collect()
    positive = errors.error_histogram(golden, ["model"], 2.0).orderBy("position").collect()
    assert negative == positive


def test_profile(golden):
    rows = {r["label"]: r for r in errors.error_profile(golden, ["model"]).collect()}
    assert rows[1960.0]["stddev_error"] is None and rows[1960.0]["n"] == 1
    assert math.isclose(rows[1990.0]["mean_error"], 7.0) and math.isclose(rows[1990.0]["stddev_error"], 5.656854, rel_tol=1e-6)
    assert math.isclose(rows[2000.0]["mean_error"], 1.166667, rel_tol=1e-6)
    assert math.isclose(rows[2000.0]["stddev_error"], 1.040833, rel_tol=1e-6)
    assert [rows[k]["position"] for k in (1960.0, 1990.0, 2000.0)] == [1, 2, 3]


def test_no_predictions(spark):
    empty = spark.createDataFrame([("m", 2000.0, None)], "model string, label double, prediction double")
    row = metrics.regression_metrics(empty, ["model"]).first()
    assert row["n"] == 0 and row["mse"] is None and row["mae"] is None
    assert errors.error_histogram(errors.with_absolute_error(empty.where("prediction IS NOT NULL")), ["model"]).count() == 0


def test_best_candidate_prefers_earlier_on_tie(spark):
    df = spark.createDataFrame([("b", 1.0, 1.0, 3), ("a", 1.0, 2.0, 4), ("c", 0.5, 1.0, 0)], "model string, rmse double, mae double, n long")
    assert metrics.best_candidate(df).first()["model"] == "a"
