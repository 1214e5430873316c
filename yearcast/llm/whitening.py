"""Whitening of embeddings with eigenvectors refined beyond their first precision.

The covariance is summed over all tasks in integers and is exact. Its eigenvectors are found in
single precision and then corrected by the iteration of Ogita and Aishima, which needs matrix
products only and here runs in extended precision. Eigenvalues too close to tell apart at one
step form a cluster; a small eigenproblem within its span separates their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.llm.vectors import integers, packed, scatter, summed, totals, unpacked, usable
from yearcast.plans.workspace import ensure_checkpoint_dir

STEPS = 12
# Eigenvalues closer than this share of the largest always form a cluster: dividing by a smaller
# gap would amplify rounding.
CLOSEST = 1e-6
# Variance below this share of the largest is rounding, not spread.
NO_VARIANCE = 1e-14


def refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a symmetric matrix, from approximate eigenvectors.

    Works in the matrix's precision and ends when a step changes next to nothing.
    """
    x, one = vectors.astype(matrix.dtype), np.eye(len(matrix), dtype=matrix.dtype)
    norm = np.linalg.norm
    for _ in range(STEPS):
        rest = one - x.T @ x
        seen = x.T @ (matrix @ x)
        values = np.diag(seen) / (1 - np.diag(rest))
        blur = 2 * (norm(seen - np.diag(values)) + norm(matrix) * norm(rest)) + CLOSEST * np.abs(values).max()
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= blur
        change = np.where(near, rest / 2, (seen + values * rest) / np.where(near, 1, gaps))
        x = x + x @ change
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        # Neighbours closer than the blur form a cluster.
        ends = np.flatnonzero(values[:-1] - values[1:] > blur) + 1
        for group in np.split(np.arange(len(values)), ends):
            if len(group) > 1:
                within = x[:, group].T @ (matrix @ x[:, group])
                middle = np.trace(within) / len(group)
                inner = (within - middle * np.eye(len(group), dtype=matrix.dtype)).astype(float)
                x[:, group] = x[:, group] @ np.linalg.eigh(inner)[1][:, ::-1].astype(matrix.dtype)
        if norm(change) < 1e-16 * len(matrix):
            break
    values = np.einsum("ij,ij->j", x, matrix @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values)
    return values[order], x[:, order]


def exact_covariance(n: int, sums: list[int], products: list[list[int]]) -> np.ndarray:
    """Covariance with divisor n from exact sums about a center near the mean, rounded once to
    extended precision."""

    def ratio(a: int, b: int) -> np.longdouble:
        high = a / b
        top, bottom = high.as_integer_ratio()
        return np.longdouble(high) + np.longdouble((a * bottom - top * b) / (b * bottom))

    return np.array([[ratio(n * p - a * b, n * n) for p, b in zip(row, sums)] for row, a in zip(products, sums)])


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors, in double precision.

    Each vector's largest entry is positive.
    """
    size = np.abs(covariance).max()
    if not size:
        return np.zeros(len(covariance)), np.eye(len(covariance))
    scaled = covariance / size
    values, vectors = refined(scaled, np.linalg.eigh(scaled.astype(np.float32))[1][:, ::-1])
    vectors = vectors / np.sqrt((vectors**2).sum(axis=0))
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(vectors))])
    return (values * size).astype(float), (vectors * signs).astype(float)


def deviations(off: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row; null where it is too large for a long."""
    if not len(off) or int(np.abs(off).max()) ** 2 * off.shape[1] < 2**63:
        return pa.array(np.einsum("ij,ij->i", off, off))
    sums = [sum(v * v for v in row) for row in off.tolist()]
    return pa.array([s if s < 2**63 else None for s in sums], pa.int64())


def whitened(
    vectors: DataFrame,
    most_components: int = 16,
    scale: int = 64,
    shift: int = 1_000_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Whitened coordinates of every vector, a row per component.

    A component c of a vector counts as floor(scale * c) + shift. The fit uses each distinct
    vector once. Returns the id, component (from 1, by falling variance), n (distinct vectors),
    deviation (squared distance from the mean, times n squared), whitened, explained (the
    component's share of all variance) and identity_error (how far the covariance of the
    whitened fit vectors is from the identity at most).

    Null and empty vectors and those with null or non-finite entries are left out; the others
    must be of one length. Repeated rows and null ids stay. A component without any variance
    has a null coordinate, and a deviation too large for a long is null. Without vectors the
    result is empty. Other input columns are not read.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(usable(F.col("vector")))
    id_type = rows.schema["id"].dataType.simpleString()

    def whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([packed(integers(batch.column(0), scale, shift))], ["x"])

    fit = rows.select("vector").mapInArrow(whole_numbers, "x binary").distinct().checkpoint()
    lengths = [r[0] // 4 for r in fit.select(F.octet_length("x")).distinct().limit(2).collect()]
    if len(lengths) > 1:
        raise ValueError(f"the vectors differ in length: {lengths[0]} and {lengths[1]}")
    width = lengths[0] if lengths else 0
    n, sums = totals(fit, width)
    center = [s // n for s in sums]
    covariance = exact_covariance(n, [s - n * c for s, c in zip(sums, center)], scatter(fit, center)) if n else np.zeros((0, 0))
    values, axes = components(covariance) if n else (np.zeros(0), np.zeros((0, 0)))
    shown = min(most_components, width)
    spread = int((values[:shown] > NO_VARIANCE * values.max(initial=0)).sum())
    projection = axes[:, :spread] / np.sqrt(values[:spread])
    total = np.array(sums, np.int64)

    def coordinates(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector less the mean, times n, and its whitened coordinates."""
        off = x.astype(np.int64) * n - total
        return off, (off / n) @ projection

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((spread + 1, spread + 1))
        for batch in batches:
            if batch.num_rows:
                w = np.column_stack([coordinates(unpacked(batch.column(0)))[1], np.ones(batch.num_rows)])
                held += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array([held.ravel()])], ["products"])

    error = 0.0
    if spread:
        found = summed(fit.mapInArrow(multiply, "products array<double>"), "products", "double")
        products = np.array([found[i] for i in range((spread + 1) ** 2)]).reshape(spread + 1, -1) / n
        mean = products[-1, :-1]
        error = float(np.abs(products[:-1, :-1] - np.outer(mean, mean) - np.eye(spread)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                off, w = coordinates(integers(batch.column(1), scale, shift))
                yield pa.RecordBatch.from_arrays([batch.column(0), deviations(off), pa.array(list(w), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    projected = rows.mapInArrow(project, f"id {id_type}, deviation bigint, whitened array<double>")
    shares = [float(max(v, 0) / values.sum()) if values.sum() > 0 else 0.0 for v in values[:shown]]
    each = projected.select("id", "deviation", "whitened", F.explode(F.sequence(F.lit(1), F.lit(max(1, shown)))).alias("component"))
    return each.select(
        F.col("id").alias(id_column),
        "component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.get("whitened", F.col("component") - 1).alias("whitened"),
        F.get(F.array(*[F.lit(s) for s in shares or [0.0]]), F.col("component") - 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
