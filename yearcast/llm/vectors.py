"""Integer vectors in tables, and exact sums over them.

Tasks hold vectors as rows of a numpy matrix. Between tasks a vector is one binary value of
32-bit integers, which Arrow hands over without touching single components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 2**31 - 1


def usable(vector: Column) -> Column:
    """Whether a vector has components, none of them null, infinite or not a number."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def integers(vectors: pa.Array, scale: int, shift: int = 0) -> np.ndarray:
    """Matrix of floor(scale * component) + shift; the vectors are of one length."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    found = np.floor(scale * values) + shift
    if len(found) and np.abs(found).max() > LARGEST:
        raise ValueError(f"a vector component is beyond {LARGEST / scale:.0f}")
    widths = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(widths) > 1:
        raise ValueError("the vectors differ in length")
    return found.astype(np.int64).reshape(len(vectors), widths[0] if widths else 0)


def packed(matrix: np.ndarray, kind: str = "<i4") -> pa.Array:
    """Rows of a matrix as binary values."""
    raw, width = matrix.astype(kind).tobytes(), matrix.shape[1] * np.dtype(kind).itemsize
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])


def unpacked(column: pa.Array, kind: str = "<i4") -> np.ndarray:
    """Matrix of the binary values that `packed` made."""
    column = column.cast(pa.binary())
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    found = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    return found.view(kind).reshape(len(column), -1)


def summed(parts: DataFrame, column: str, kind: str = "decimal(38,0)") -> dict[int, object]:
    """Sums by place over an array column that has a few rows per task."""
    places = parts.select(F.posexplode(column).alias("place", "value"))
    return {r[0]: r[1] for r in places.groupBy("place").agg(F.sum(F.col("value").cast(kind))).collect()}


def totals(rows: DataFrame, width: int, column: str = "x") -> tuple[int, list[int]]:
    """Number of packed vectors and the exact sum of each component."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(width + 1, np.int64)
        for batch in batches:
            if batch.num_rows:
                x = unpacked(batch.column(0)).astype(np.int64)
                held += np.append(x.sum(axis=0), len(x))
        yield pa.RecordBatch.from_arrays([pa.array([held])], ["sums"])

    found = summed(rows.select(column).mapInArrow(add, "sums array<bigint>"), "sums")
    sums = [int(found.get(i, 0)) for i in range(width + 1)]
    return sums[-1], sums[:-1]


def scatter(rows: DataFrame, center: list[int], column: str = "x") -> list[list[int]]:
    """Exact sums of the products of every two components, each less the center's."""
    width, middle = len(center), np.array(center, np.int64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bound = np.zeros(width * width, np.int64), 0
        result = lambda: pa.RecordBatch.from_arrays([pa.array([held])], ["products"])
        for batch in batches:
            if not batch.num_rows:
                continue
            y = unpacked(batch.column(0)) - middle
            largest = int(np.abs(y).max()) ** 2
            # Products of doubles are exact below 2^53, so the rows are multiplied in parts.
            for part in np.array_split(y, min(len(y), largest * len(y) // 2**53 + 1)):
                if largest * len(part) < 2**53:
                    products = (part.T.astype(float) @ part.astype(float)).astype(np.int64)
                else:
                    products = part.T @ part
                if bound + largest * len(part) >= 2**63:
                    yield result()
                    held, bound = np.zeros(width * width, np.int64), 0
                held += products.ravel()
                bound += largest * len(part)
        yield result()

    found = summed(rows.select(column).mapInArrow(add, "products array<bigint>"), "products")
    return [[int(found.get(i * width + j, 0)) for j in range(width)] for i in range(width)]
