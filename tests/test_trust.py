"""Trust in errors and predictions: intervals, trends, importance and near copies, on made-up rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from yearcast.operators import comparisons, confidence, importance, trends
from yearcast.operators import models as M

SCORED = "model string, file_name string, line_no bigint, label double, prediction double"


def scored(spark, errors):
    """Made-up records, one per error of a model."""
    return spark.createDataFrame([(m, "f", i, 2000.0, 2000.0 + e) for m, found in errors.items() for i, e in enumerate(map(float, found))], SCORED)


def test_scores_are_judged_by_the_delivery_in_force(spark):
    at = lambda day, hour=0: datetime(2026, 1, day, hour)
    lines = [("f", 1, at(2), 1990.0), ("f", 1, at(5), None), ("f", 1, at(5), None), ("f", 1, at(9), 1995.0), ("f", 2, at(4), 2001.0)]
    scores = [
        ("a", "f", 1, 1991.0, at(1)),
        ("a", "f", 1, 1991.0, at(2)),
        ("a", "f", 1, 1991.0, at(2)),
        ("b", "f", 1, 1991.0, at(8)),
        ("b", "f", 1, 1991.0, at(20)),
        ("b", "f", 2, None, at(20)),
        ("b", "g", 7, 1991.0, at(20)),
    ]
    found = comparisons.scores_as_delivered(
        spark.createDataFrame(scores, "model string, file_name string, line_no bigint, prediction double, scored_at timestamp"),
        spark.createDataFrame(lines, "file_name string, line_no bigint, landed_at timestamp, label double"),
    )
    got = {(r["file_name"], r["line_no"], r["scored_at"]): (r["landed_at"], r["label"], r["difference"], r["superseded"]) for r in found.collect()}
    assert found.count() == len(set(scores)) and got == {
        ("f", 1, at(1)): (None, None, None, True),
        ("f", 1, at(2)): (at(2), 1990.0, 1.0, True),
        ("f", 1, at(8)): (at(5), None, None, True),
        ("f", 1, at(20)): (at(9), 1995.0, 4.0, False),
        ("f", 2, at(20)): (at(4), 2001.0, None, False),
        ("g", 7, at(20)): (None, None, None, False),
    }


def test_metric_intervals_equal_plain_resampling_in_any_row_order(spark):
    rng = np.random.default_rng(1)
    errors = {"a": rng.gamma(2, 3, 800), "one": [4.0], "same": [2.0] * 30, "exact": [0.0] * 5}
    rows = scored(spark, errors)
    found = {r["model"]: r for r in confidence.metric_intervals(rows, comparisons.RECORD).collect()}
    again = confidence.metric_intervals(rows.orderBy(F.desc("line_no")).repartition(3), comparisons.RECORD).collect()
    bounds = ("n", "mae_low", "mae_high", "rmse_low", "rmse_high")
    assert {r["model"]: [r[b] for b in bounds] for r in again} == {m: [r[b] for b in bounds] for m, r in found.items()}
    drawn = errors["a"][rng.integers(0, 800, (20_000, 800))]
    for name, values in {"mae": drawn.mean(axis=1), "rmse": np.sqrt((drawn**2).mean(axis=1))}.items():
        low, high = np.quantile(values, [0.025, 0.975])
        assert abs(found["a"][f"{name}_low"] - low) <= 0.1 * (high - low)
        assert abs(found["a"][f"{name}_high"] - high) <= 0.1 * (high - low)
    for model, error in {"one": 4.0, "same": 2.0, "exact": 0.0}.items():
        assert all(found[model][b] == pytest.approx(error) for b in bounds[1:])


def test_order_statistics_equal_a_sort(spark):
    rng = np.random.default_rng(2)
    values = {"a": rng.gamma(1, 4, 500).round(2), "b": [1.0] * 50 + [1e300], "c": [0.0]}
    rows = spark.createDataFrame([(m, float(v)) for m, found in values.items() for v in found], "model string, error double")
    wanted = [(m, k, k) for m, found in values.items() for k in {1, 2, len(found) // 2 + 1, len(found), len(found) + 1}]
    found = confidence.order_statistics(rows, spark.createDataFrame(wanted, "model string, name int, k bigint"), "model", "error").collect()
    assert len(found) == len(wanted)
    for r in found:
        ordered = sorted(values[r["model"]])
        assert r["found"] == (ordered[r["k"] - 1] if r["k"] <= len(ordered) else None)


def test_promised_coverage_holds_on_other_records(spark):
    errors = np.random.default_rng(3).gamma(2, 3, 4000)
    rows = confidence.interval_coverage(scored(spark, {"a": errors, "few": [1.0, 2.0]}), F.col("line_no") % 2 != 0).orderBy("level").collect()
    for r in rows:
        if r["model"] == "a":
            assert (r["n_calibration"], r["n_check"]) == (2000, 2000)
            assert abs(r["coverage"] - r["level"] / 100) < 0.04
        else:
            assert (r["half_width"], r["coverage"]) == ((2.0, 1.0) if r["level"] == 50 else (None, None))


@pytest.fixture(scope="module")
def history():
    """Daily errors of two made-up models; those of b rise after its 40th day."""
    rng, rows = np.random.default_rng(4), []
    for model, days in {"a": range(60), "b": [*range(50), *range(55, 70)]}.items():
        for day in days:
            size = 1.5 if model == "b" and day >= 40 else 1.0
            rows += [(model, date(2026, 1, 1) + timedelta(day), float(e)) for e in size * rng.gamma(2, 2, rng.integers(5, 60))]
    return rows


def test_rolling_quantiles_are_close_to_the_exact_ranks(spark, history, tmp_path):
    trends.error_summaries(spark.createDataFrame(history, "model string, day date, error double")).write.parquet(f"{tmp_path}/days")
    stored = spark.read.parquet(f"{tmp_path}/days")

    def check(row, first, last):
        errors = np.sort([e for m, d, e in history if m == row["model"] and first <= d <= last])
        assert row["n"] == len(errors) and row["p50"] <= row["p90"] <= row["p99"]
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = np.searchsorted(errors, row[name]) + 1
            assert errors[rank - 1] == row[name] and (abs(rank - p * len(errors)) <= max(0.01 * len(errors), 1))

    rows = trends.rolling_quantiles(stored).collect()
    assert len(rows) == len({(m, d) for m, d, _ in history})
    for row in rows:
        check(row, row["day"] - timedelta(27), row["day"])
    for row in trends.quantiles_between(stored, "2026-01-10", "2026-02-12").collect():
        check(row, date(2026, 1, 10), date(2026, 2, 12))


def test_drift_alarms_equal_a_plain_loop_and_find_the_shift(spark, history):
    steady = [("flat", date(2026, 1, 1) + timedelta(d), 2.0) for d in range(40)]
    rows = trends.drift_alarms(spark.createDataFrame(history + steady, "model string, day date, error double")).orderBy("model", "day").collect()
    found = {(r["model"], r["day"]): r for r in rows}
    alarms = {}
    for model in ("a", "b"):
        own = [(d, e) for m, d, e in history if m == model]
        start = min(own)[0] + timedelta(28)
        base = np.array([e for d, e in own if d < start])
        cusum = 0.0
        for day in sorted({d for d, _ in own if d >= start}):
            errors = np.array([e for d, e in own if d == day])
            z = (errors.mean() - base.mean()) * np.sqrt(len(errors)) / base.std(ddof=1)
            cusum = max(0.0, cusum + z - 1)
            row = found.pop((model, day))
            assert (row["n"], row["z"], row["cusum"]) == (len(errors), pytest.approx(z), pytest.approx(cusum, abs=1e-9))
            assert row["alarm"] == (cusum > 5)
            alarms.setdefault(model, []).append(row["alarm"])
    assert not any(alarms["a"]) and alarms["b"][-1] and not any(alarms["b"][:12])
    assert len(found) == 12 and all(r["z"] is r["cusum"] is r["alarm"] is None for r in found.values())


def test_importance_of_used_and_unused_slots(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2500, 4))
    x[:, 3] = 7.0
    rows = spark.createDataFrame([("f", i, float(2000 + 5 * v[0] + v[1]), [float(a) for a in v]) for i, v in enumerate(x)], "file_name string, line_no bigint, label double, features array<double>")
    model = M.linear_pipeline(M.elastic_net({"regParam": 0.05, "elasticNetParam": 1.0})).fit(rows)
    found = [tuple(r) for r in importance.slot_importance(model, rows, 4, comparisons.RECORD).orderBy("slot").collect()]
    (_, rmse, first), (_, _, second), unused, constant = found
    assert first == pytest.approx(5 * np.sqrt(2), rel=0.1) and second == pytest.approx(np.sqrt(2), rel=0.1)
    assert unused == (3, rmse, rmse) and constant == (4, rmse, rmse)
    again = importance.slot_importance(model, rows.orderBy(F.desc("line_no")).repartition(5), 4, comparisons.RECORD).orderBy("slot").collect()
    assert [tuple(r) for r in again] == found
    donors = importance.with_donor(rows, comparisons.RECORD, 1).select(F.col("features")[0], F.col("donor")[0]).collect()
    assert sorted(d for _, d in donors) == sorted(f for f, _ in donors) and all(d != f for f, d in donors)
    assert all(r["rmse"] is r["shuffled_rmse"] is None for r in importance.slot_importance(model, rows.limit(0), 4, comparisons.RECORD).collect())
