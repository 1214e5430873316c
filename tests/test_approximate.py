"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import numpy as np

from yearcast.plans import reports


def test_error_quantiles_rank_bounds(spark, sf001):
    scored = spark.read.parquet(f"{sf001}/scored_rows.parquet").dropDuplicates().where("prediction IS NOT NULL").toPandas()
    scored["d"] = (scored.prediction - scored.label).abs()
    got = {r["model"]: r for r in reports.approx_error_quantiles(spark, sf001).collect()}
    for model, group in scored.groupby("model"):
        d = np.sort(group.d.to_numpy())
        n = len(d)
        row = got[model]
        assert row["n"] == n and row["p50"] <= row["p90"] <= row["p99"]
        for p, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = np.nonzero(d == value)[0] + 1
            assert len(ranks) > 0, (model, p)
            # Ranks are whole numbers, so allow one rank beyond p * n +/- 0.01 * n.
            assert np.any(np.abs(ranks - p * n) <= 0.01 * n + 1), (model, p)


def test_approx_distinct_within_five_percent(spark, sf001):
    row = reports.approx_distinct_records(spark, sf001).first()
    labelled = reports._train(spark, sf001)
    exact = labelled.select("label", "features").distinct().count()
    assert row["n_lines"] == labelled.count()
    assert abs(row["approx_distinct"] - exact) <= 0.05 * exact
