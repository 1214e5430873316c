"""Clustering and whitening of embeddings, against plain numpy."""

import hashlib

import numpy as np
import pytest

from yearcast.llm import clusters, whitening

WIDTH = 64


def table(spark, vectors, ids=None):
    """Vectors as a table, with a column named like a result."""
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    middles = rng.normal(0, 0.3, (6, WIDTH))
    found = (middles[rng.integers(0, 6, 400)] + rng.normal(0, 0.1, (400, WIDTH))).astype(np.float32)
    return np.concatenate([found, found[:40], np.zeros((3, WIDTH), np.float32)])


def odd(vectors):
    """The vectors with rows that must be left out."""
    broken = [None, [], [0.1] * 63, [None] + [0.1] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    return [*vectors, *broken]


def plain_clusters(x, ids, k=8, rounds=10):
    first = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), x[i].tolist()))[:k]
    centroids = [x[i].tolist() for i in first]
    near = lambda: ((x[:, None, :] - np.array(centroids)) ** 2).sum(axis=2)
    for _ in range(rounds):
        chosen = near().argmin(axis=1)
        for j in range(len(centroids)):
            if (chosen == j).any():
                n = int((chosen == j).sum())
                centroids[j] = [int(s) // n for s in x[chosen == j].sum(axis=0)]
    return near().argmin(axis=1), near().min(axis=1), centroids


def test_clusters_equal_a_plain_search(spark, vectors):
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64)
    chosen, distance, centroids = plain_clusters(x, range(len(x)))
    found = {r["vec_id"]: r for r in clusters.clustered(table(spark, odd(vectors))).collect()}
    assert sorted(found) == list(range(len(x)))
    for i, r in found.items():
        same = chosen == chosen[i]
        assert (r["cluster"], r["distance"]) == (chosen[i], distance[i])
        assert (r["cluster_inertia"], r["inertia"]) == (distance[same].sum(), distance.sum())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[chosen[i]])).encode()).hexdigest()


def test_clusters_of_few_equal_and_no_vectors(spark, vectors):
    few = clusters.clustered(table(spark, vectors[:3])).collect()
    assert sorted(r["cluster"] for r in few) == [0, 1, 2] and all(r["distance"] == 0 for r in few)
    equal = clusters.clustered(table(spark, [vectors[0]] * 20, [None] * 10 + [7] * 10)).collect()
    assert len(equal) == 20 and {r["cluster"] for r in equal} == {0}
    none = clusters.clustered(table(spark, [None]))
    assert none.collect() == [] and none.columns == clusters.clustered(table(spark, vectors[:3])).columns
    with pytest.raises(Exception, match="beyond"):
        clusters.clustered(table(spark, [np.full(WIDTH, 1e7)])).collect()


def test_short_vectors_never_rule_out_the_nearest_centroid():
    rng = np.random.default_rng(1)
    x = rng.integers(-3, 4, (2000, WIDTH))
    centroids = np.concatenate([x[:6], x[:2]])  # repeated centroids tie
    axes = np.linalg.qr(rng.normal(size=(WIDTH, WIDTH)))[0]
    short = clusters.shortened(x, np.zeros(WIDTH), axes, 16).astype(np.float32).astype(float)
    chosen, distance = clusters.nearest(x, short, centroids, clusters.shortened(centroids, np.zeros(WIDTH), axes, 16))
    every = ((x[:, None, :] - centroids) ** 2).sum(axis=2)
    assert (chosen == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_whitening_equals_a_direct_solution(spark, vectors):
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov((fit - mean).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    rows = whitening.whitened(table(spark, [*vectors, None, [], [None] * WIDTH, [float("nan")] * WIDTH])).collect()
    assert len(rows) == 16 * len(vectors)
    wanted = (x - mean) @ axes[:, :16] / np.sqrt(values[:16])
    signs = {}
    for r in rows:
        i, c = r["vec_id"], r["component"] - 1
        off = n * x[i] - fit.sum(axis=0)
        assert (r["n"], r["deviation"]) == (n, (off**2).sum())
        signs.setdefault(c, np.sign(r["whitened"] * wanted[i, c]))
        assert r["whitened"] == pytest.approx(signs[c] * wanted[i, c], abs=1e-9)
        assert r["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_whitening_without_variance_and_without_rows(spark):
    one = whitening.whitened(table(spark, [[1.0, 2.0, 3.0]] * 3)).collect()
    assert len(one) == 9 and all(r["n"] == 1 and r["whitened"] is None and r["deviation"] == 0 for r in one)
    line = whitening.whitened(table(spark, [[1.0, 0.0], [2.0, 0.0], [4.0, 0.0]])).collect()
    assert {(r["component"], r["whitened"] is None) for r in line} == {(1, False), (2, True)}
    assert whitening.whitened(table(spark, [None, []])).collect() == []
    with pytest.raises(Exception, match="differ in length"):
        whitening.whitened(table(spark, [[1.0], [1.0, 2.0]])).collect()


def test_refined_vectors_of_close_and_equal_eigenvalues():
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(30, 30)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal beyond double precision
        basis = basis @ (1.5 * np.eye(30) - 0.5 * basis.T @ basis)
    values = np.array([3.0, 3.0, 3.0, 2.0, 2.0 - 1e-9, 2.0 - 2e-9, *np.linspace(1.5, 0.1, 24)], np.longdouble)
    matrix = (basis * values) @ basis.T
    found, vectors = whitening.components(matrix)
    assert np.abs(found - values.astype(float)).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-14
    single = np.abs((vectors.T @ basis.astype(float))[3:, 3:])
    assert np.abs(single - np.eye(27)).max() < 1e-8
