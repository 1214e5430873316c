"""Centroid clustering of embeddings with a PCA-rotated filter.

Vectors are rotated onto the principal axes of the whole table. Each is stored with its leading
coordinates and the norm of what is left. The distance of two such short vectors, with the
norms as one more coordinate, never exceeds that of the full ones. So most centroids are ruled
out by a few coordinates, and only those left are measured, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.llm.vectors import integers, packed, scatter, totals, unpacked, usable
from yearcast.plans.workspace import ensure_checkpoint_dir

LEADING = 16
# Share of a vector's norm that bounds the rounding of its stored coordinates.
ROUNDING = 1e-6
# Squared distances of components up to this fit a long.
LARGEST = 2**27


def principal_axes(n: int, sums: list[int], products: list[list[int]]) -> np.ndarray:
    """Unit vectors of falling variance, as columns, from sums about any center."""
    mean = np.array([s / n for s in sums])
    covariance = np.array([[p / n for p in row] for row in products]) - np.outer(mean, mean)
    return np.linalg.eigh(covariance)[1][:, ::-1]


def shortened(x: np.ndarray, middle: np.ndarray, axes: np.ndarray, leading: int) -> np.ndarray:
    """Leading rotated coordinates of vectors, and the norm of the others as the last one."""
    rotated = (x - middle) @ axes
    return np.column_stack([rotated[:, :leading], np.linalg.norm(rotated[:, leading:], axis=1)])


def nearest(x: np.ndarray, short: np.ndarray, centroids: np.ndarray, short_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller one on a tie, and the squared distance."""
    least = np.sqrt(((short[:, None, :] - short_centroids) ** 2).sum(axis=2))
    norms = np.linalg.norm(short, axis=1)[:, None] + np.linalg.norm(short_centroids, axis=1)
    # Distances are whole numbers, so half a unit more does no harm.
    least = np.maximum(least - ROUNDING * norms, 0) ** 2 - 0.5

    def measured(rows: np.ndarray, j: np.ndarray | int) -> np.ndarray:
        off = x[rows] - centroids[j]
        return np.einsum("ij,ij->i", off, off)

    chosen = least.argmin(axis=1)
    distance = measured(np.arange(len(x)), chosen)
    guess = chosen.copy()
    for j in range(len(centroids)):
        rows = np.flatnonzero((least[:, j] <= distance) & (guess != j))
        found = measured(rows, j)
        better = (found < distance[rows]) | ((found == distance[rows]) & (j < chosen[rows]))
        chosen[rows[better]], distance[rows[better]] = j, found[better]
    return chosen, distance


def first_centroids(kept: DataFrame, clusters: int, seed: int, scale: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of the seed and their id, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = kept.select(drawn.alias("drawn"), "vector").orderBy("drawn", "vector").limit(clusters).collect()
    return integers(pa.array([r["vector"] for r in rows], pa.list_(pa.float64())), scale)


def clustered(
    vectors: DataFrame,
    width: int = 64,
    clusters: int = 8,
    rounds: int = 10,
    seed: int = 3,
    scale: int = 1024,
    leading: int = LEADING,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster of every vector with exactly `width` finite components: the id, cluster, squared
    distance, cluster_inertia, inertia and centroid_sha256.

    A component x counts as floor(scale * x). Each round assigns all vectors to their nearest
    centroid and moves it to the floor of their mean; centroids without vectors stay. Other
    vectors are left out, repeated rows and null ids stay, and with fewer vectors than
    clusters each starts one. Without vectors the result is empty. Components whose squared
    distances wouldn't fit a long raise an error. Other input columns are not read.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.where((F.size("vector") == width) & usable(F.col("vector")))
    id_type = rows.schema["id"].dataType.simpleString()
    centroids = first_centroids(rows, clusters, seed, scale)
    if not len(centroids):
        return rows.selectExpr(
            f"id as {id_column}", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256"
        ).limit(0)

    def whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = integers(batch.column(0), scale)
            if len(x) and np.abs(x).max() > LARGEST:
                raise ValueError(f"a vector component is beyond {LARGEST // scale}")
            yield pa.RecordBatch.from_arrays([packed(x)], ["x"])

    whole = rows.select("vector").mapInArrow(whole_numbers, "x binary")
    n, sums = totals(whole, width)
    center = [s // n for s in sums]
    axes = principal_axes(n, [s - n * c for s, c in zip(sums, center)], scatter(whole, center))
    middle = np.array(center, float)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = integers(batch.column(1), scale)
            short = shortened(x, middle, axes, leading)
            yield pa.RecordBatch.from_arrays([batch.column(0), packed(x), packed(short, "<f4")], ["id", "x", "short"])

    stored = rows.mapInArrow(shorten, f"id {id_type}, x binary, short binary").checkpoint()

    def assigned(batch: pa.RecordBatch, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = unpacked(batch.column("x")).astype(np.int64)
        return x, *nearest(x, unpacked(batch.column("short"), "<f4").astype(float), at, shortened(at, middle, axes, leading))

    for _ in range(rounds):

        def add(batches: Iterator[pa.RecordBatch], at: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            held = np.zeros((len(at), width + 1), np.int64)
            for batch in batches:
                if batch.num_rows:
                    x, chosen, _ = assigned(batch, at)
                    for j in range(len(at)):
                        held[j] += np.append(x[chosen == j].sum(axis=0), (chosen == j).sum())
            numbers = pa.array(range(len(at)), pa.int32())
            yield pa.RecordBatch.from_arrays([numbers, pa.array(list(held))], ["cluster", "sums"])

        parts = stored.select("x", "short").mapInArrow(add, "cluster int, sums array<bigint>")
        places = parts.select("cluster", F.posexplode("sums").alias("place", "value"))
        added = places.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect()
        total = {(r["cluster"], r["place"]): int(r["total"]) for r in added}
        moved = centroids.copy()
        for j in range(len(moved)):
            if total[j, width]:
                moved[j] = [total[j, i] // total[j, width] for i in range(width)]
        if (moved == centroids).all():
            break  # further rounds would repeat this one
        centroids = moved

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, chosen, distance = assigned(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(chosen.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    placed = stored.mapInArrow(place, f"id {id_type}, cluster int, distance bigint").checkpoint()
    inertia = {r[0]: r[1] for r in placed.groupBy("cluster").agg(F.sum("distance")).collect()}
    of_cluster = lambda values: F.get(F.array(*[F.lit(v) for v in values]), F.col("cluster"))
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return placed.select(
        F.col("id").alias(id_column),
        "cluster",
        "distance",
        of_cluster([inertia.get(j, 0) for j in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(names).alias("centroid_sha256"),
    )
