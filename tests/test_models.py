"""MLlib fits against closed forms, and invariants of tree fits, tuning and the model store."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from yearcast.operators import models as M
from yearcast.plans import training
from yearcast.sources import lines as L


@pytest.fixture(scope="module")
def train_matrix(spark, sf001):
    train, _ = training.load_splits(spark, sf001)
    pdf = train.select("label", "features").toPandas()
    return train, np.array(pdf.features.tolist()), pdf.label.to_numpy()


def coordinate_descent(X, y, lam, alpha, sweeps=5000):
    s = y.std(ddof=1)
    xm, ym = X.mean(0), y.mean()
    Xc, r = X - xm, y - ym
    v = (Xc**2).mean(0)
    l2 = lam * (1 - alpha) / s
    w = np.zeros(X.shape[1])
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(X.shape[1]):
            rho = (Xc[:, j] * r).mean() + v[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - lam * alpha, 0.0) / (v[j] + l2)
            if new != w[j]:
                r -= Xc[:, j] * (new - w[j])
                biggest = max(biggest, abs(new - w[j]))
                w[j] = new
        if biggest < 1e-13:
            break
    return ym - w @ xm, w


def test_elastic_net_reaches_the_minimiser(train_matrix):
    train, X, y = train_matrix
    b, w = coordinate_descent(X, y, 0.5, 0.8)
    lr = M.fit(M.linear_pipeline(M.elastic_net()), train).model.stages[-1]
    assert np.abs(lr.coefficients.toArray() - w).max() <= 1e-5 * np.abs(w).max()
    assert abs(lr.intercept - b) <= 1e-6 * abs(b)


def test_glm_solves_the_ridge_normal_equations(train_matrix):
    train, X, y = train_matrix
    lam, s = 0.001, y.std(ddof=1)
    C = np.cov(X, rowvar=False, bias=True)
    c = ((X - X.mean(0)) * (y - y.mean())[:, None]).mean(0)
    w = np.linalg.solve(C + (lam / s) * np.diag(np.diag(C)), c)
    model = M.fit(M.linear_pipeline(M.glm()), train).model.stages[-1]
    assert np.allclose(model.coefficients.toArray(), w, rtol=1e-6, atol=1e-9)


def test_training_fit_and_residuals(spark, train_matrix):
    train, _, y = train_matrix
    result = M.fit(M.linear_pipeline(M.elastic_net()), train)
    scored = M.score(result.model, train)
    quality = M.training_fit(scored).first()
    e = np.array([r["residual"] for r in M.residuals(scored).collect()])
    assert quality["n"] == len(y)
    assert np.isclose(quality["rmse"], np.sqrt((e**2).mean()))
    assert np.isclose(quality["r2"], 1 - (e**2).mean() / y.var())
    assert abs(e.mean()) <= 1e-6 * (y.max() - y.min())
    history = M.objective_trace(spark, result).orderBy("iteration").collect()
    assert len(history) == result.total_iterations + 1
    assert history[-1]["objective"] <= history[0]["objective"]


def _rmse(df):
    return df.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]


def _mean_rmse(train, test):
    mean = train.agg(F.avg("label")).first()[0]
    return test.agg(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]


def test_forest_beats_mean_and_repeats(spark, sf001):
    train, test = training.load_splits(spark, sf001, for_trees=True)
    small = {"numTrees": 10, "maxDepth": 5}
    first = M.tree_pipeline(M.forest(7, small)).fit(train)
    second = M.tree_pipeline(M.forest(7, small)).fit(train)
    p1 = M.predictions(first, test)
    # The median, because a few training rows of unknown year can pull single predictions far off.
    mean = train.agg(F.avg("label")).first()[0]
    medians = p1.agg(F.median(F.abs(F.col("prediction") - F.col("label"))), F.median(F.abs(F.lit(mean) - F.col("label")))).first()
    assert medians[0] < medians[1]
    joined = p1.alias("a").join(M.predictions(second, test).alias("b"), ["file_name", "line_no"])
    assert joined.where(F.col("a.prediction") != F.col("b.prediction")).count() == 0
    bounds = train.agg(F.min("label"), F.max("label")).first()
    assert p1.where((F.col("prediction") < bounds[0]) | (F.col("prediction") > bounds[1])).count() == 0


def test_boosted_trees_beat_mean(spark, sf001):
    train, test = training.load_splits(spark, sf001, threshold=1980.0, for_trees=True)
    model = M.tree_pipeline(M.boosted_trees(7, {"maxIter": 10, "maxDepth": 3})).fit(train)
    assert _rmse(M.predictions(model, test)) < _mean_rmse(train, test)


def test_indexer_categories(spark):
    # Made-up vectors: slots 0, 1 and 3 have at most two values, slot 2 has three.
    rows = [("f", 1, 2000.0, [-1.0, 5.0, 1.0, 7.0]), ("f", 2, 2001.0, [0.0, 9.0, 2.0, 7.0]), ("f", 3, 2002.0, [0.0, 5.0, 3.0, 7.0])]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, label double, features array<double>")
    fitted = M.indexer_of(training.fit_indexed(df))
    table = {r["slot"]: r for r in M.category_table(spark, fitted).collect()}
    assert table[1]["categories"] == [0.0, -1.0] and table[2]["categories"] == [5.0, 9.0]
    assert table[3]["categorical"] is False and table[3]["n_distinct"] == 3
    assert table[4]["categories"] == [7.0] and table[4]["n_distinct"] == 1
    unseen = spark.createDataFrame([("f", 4, 2000.0, [0.0, 6.0, 1.0, 7.0])], df.schema)
    with pytest.raises(Exception):
        training.fit_indexed(df).transform(unseen).collect()


def test_train_validation_split(spark, sf001):
    train = L.valid_current_lines(spark, sf001, "train")
    a = training.train_validation_split(train, 0.8, 11)
    b = training.train_validation_split(train.repartition(3), 0.8, 11)
    n = a.count()
    share = a.where(F.col("share") == "validation").count() / n
    assert abs(share - 0.2) <= 3 * np.sqrt(0.16 / n)
    diff = a.select("file_name", "line_no", "share").exceptAll(b.select("file_name", "line_no", "share"))
    assert diff.count() == 0


def test_grid_search_picks_lowest(spark, sf0001):
    tuned = training.grid_search(spark, sf0001, depths=(1, 3, 5), overrides={"numTrees": 3}, refit=True)
    rows = tuned.candidates.orderBy("grid_index").collect()
    assert [r["depth"] for r in rows] == [1, 3, 5]
    best = min(rows, key=lambda r: (r["validation_rmse"], r["grid_index"]))
    assert tuned.best_depth == best["depth"] and tuned.validation_rmse == best["validation_rmse"]


def _made_up_steps(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 20, size=(2000, 5)).astype(float)  # made-up records
    y = 3 * x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=2000)
    return spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], [M.INDEXED_COL, "label"]).repartition(3).persist()


def test_depth_sweep_has_a_row_per_depth(spark, sf0001):
    rows = training.depth_sweep(spark, sf0001, depths=(1, 4, 2), overrides={"numTrees": 3}).collect()
    assert [r["depth"] for r in rows] == [1, 2, 4] and all(0 < r["mae"] <= r["rmse"] for r in rows)


def test_forest_tuning_job_reports_the_chosen_depth(spark, sf0001):
    done = training.forest_tuning_job(spark, sf0001, depths=(3, 1), overrides={"numTrees": 3})
    row, candidates = done.summary.first(), {r["depth"]: r["validation_rmse"] for r in done.reports["candidates"].collect()}
    assert candidates[row["best_depth"]] == row["validation_rmse"] == min(candidates.values())
    assert max(t.depth for t in done.model.stages[-1].trees) == row["best_depth"]
    test = L.valid_current_lines(spark, sf0001, "test")
    assert _rmse(done.model.transform(test)) == pytest.approx(row["test_rmse"])
    assert row["test_mse"] == pytest.approx(row["test_rmse"] ** 2) and row["test_mae"] <= row["test_rmse"]
    done.release()


def test_layout_of_training_rows_ignores_the_cores(spark, sf0001):
    train, _ = training.load_splits(spark, sf0001, for_trees=True)
    assert train.rdd.getNumPartitions() == M.MIN_TRAINING_PARTITIONS
    more = 3 * spark.sparkContext.defaultParallelism
    assert M.training_input(train, more).rdd.getNumPartitions() == more
    train.unpersist()


def test_zeros_of_either_sign_are_one_category(spark):
    texts = [f"{2000 + i},{zero},{i}" for i, zero in enumerate(("0.0", "-0.0", "-0", " -0.00 ", "0"))]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")
    df = L.labelled_rows(L.classify_lines(lines, width=2))
    indexing = training.fit_indexed(df)
    table = {r["slot"]: r for r in M.category_table(spark, M.indexer_of(indexing)).collect()}
    assert table[1]["n_distinct"] == 1
    assert len(indexing.transform(df).collect()) == 5
