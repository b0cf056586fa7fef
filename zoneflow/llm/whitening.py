"""Whitening: coordinates in which embeddings have no correlation and equal variance.

Spark sums the covariance of all vectors.  Its eigenvectors come from a quick single-precision solver and are then
corrected by matrix products in extended precision, which doubles their digits in each round (Ogita and Aishima's
method).  Vectors of nearly equal eigenvalues can't be told apart in that way; each such cluster is solved on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

#: Tasks that add up the partial sums of all others, before one adds up theirs.
SUMMING_TASKS = 16
#: Components with a smaller share of the largest variance are rounding noise and can't be whitened.
LEAST_VARIANCE = 1e-10
MOST_LONG = 2.0**63
#: Eigenvalues closer than this share of the largest matrix entry count as equal, or rounding would turn their vectors.
LEAST_GAP = 1e-9


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Correct approximate eigenvectors once; also their eigenvalues, and the gap below which two of these count as equal."""
    slack = np.eye(len(matrix)) - vectors.T @ vectors
    products = vectors.T @ matrix @ vectors
    products = (products + products.T) / 2  # else rounding would skew close vectors
    values = np.diag(products) / (1 - np.diag(slack))
    error = 2 * (np.linalg.norm((products - np.diag(values)).astype(float)) + np.linalg.norm(matrix.astype(float)) * np.linalg.norm(slack.astype(float)))
    error = max(error, LEAST_GAP * float(np.abs(matrix).max(initial=0)))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > error
    correction = np.where(apart, (products + slack * values) / np.where(apart, gaps, 1), slack / 2)
    return vectors + vectors @ correction, values, error


def solve_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, gap: float) -> np.ndarray:
    """Turn the vectors of eigenvalues closer than `gap` within the space they span, where only their differences count."""
    vectors = vectors[:, np.argsort(-values)]
    values = np.sort(values)[::-1]
    ends = [0, *(np.flatnonzero(values[:-1] - values[1:] > gap) + 1), len(values)]
    for first, last in pairwise(ends):
        if last - first > 1:
            own = vectors[:, first:last]
            shifted = own.T @ (matrix - np.eye(len(matrix)) * values[first:last].mean()) @ own
            vectors[:, first:last] = own @ np.linalg.eigh(shifted.astype(float))[1]
    return vectors


def eigenvectors(matrix: np.ndarray, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, the largest first, and their unit vectors as columns, to double precision."""
    size = float(np.abs(matrix).max(initial=0)) or 1.0
    scaled = matrix.astype(np.longdouble) / size
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(rounds):
        vectors = solve_clusters(scaled, *refine(scaled, vectors))
    vectors = refine(scaled, vectors)[0]
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors)
    order = np.argsort(-values)
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(0))
    return (values[order] * size).astype(float), vectors.astype(float)


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Whole-numbered vectors as rows of one matrix; shorter ones end in zeros."""
    if len(vectors) and (vectors.str.len() == width).all():
        return np.stack(vectors.to_numpy())
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows


def total(vectors: DataFrame, width: int, size: int, kind: type, summed: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of what `summed` gives, `size` numbers each, over all blocks of vectors; tasks add up on the way to the driver."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = np.zeros(size, kind)
        for batch in batches:
            numbers += summed(as_matrix(batch["vector"], width))
        yield pd.DataFrame({"numbers": [numbers]})

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = np.zeros(size, kind)
        for batch in batches:
            for one in batch["numbers"]:
                numbers += one
        yield pd.DataFrame({"numbers": [numbers]})

    schema = f"numbers array<{'long' if kind is np.int64 else 'double'}>"
    sums = vectors.select("vector").mapInPandas(partial, schema)
    for tasks in (SUMMING_TASKS, 1):
        sums = sums.repartition(tasks).mapInPandas(added, schema)
    return np.array(sums.first()["numbers"], kind)


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened coordinates of every vector, one row for each of the first `components` principal components.

    `vectors` has vec_id and vector, an array of whole numbers.  Rows with a null vector are left out, repeated rows
    count each, and shorter vectors count as if they ended in zeros.  Columns of the result:

    * component (from 1, by falling variance) and whitened, the vector's coordinate there in standard deviations;
    * n, the number of vectors;
    * deviation, n squared times the squared distance from the mean, exact; null if a long can't hold it;
    * explained, the component's share of the variance;
    * identity_error, by how much the covariance of all whitened coordinates differs from the identity at most.

    Directions in which the vectors don't vary have no component, so equal vectors, or a single one, give no rows.
    """
    points = vectors.select("vec_id", "vector").where("vector is not null")
    width = points.agg(F.max(F.size("vector"))).first()[0] or 0
    session = vectors.sparkSession
    count, *sums = total(points, width, width + 1, np.int64, lambda rows: np.append(len(rows), rows.sum(0))).tolist()
    # the mean as a whole number and the rest, so that no digit is lost when it is taken off
    base = np.array([one // count for one in sums] if count else [], np.int64)
    rest = np.array([one % count / count for one in sums])

    def centred(rows: np.ndarray) -> np.ndarray:
        return (rows - base) - rest

    def products(rows: np.ndarray) -> np.ndarray:
        return (rows.T @ rows).ravel()

    covariance = total(points, width, width * width, np.float64, lambda rows: products(centred(rows))).reshape(width, width) / max(count, 1)
    values, axes = eigenvectors(covariance) if width else (np.zeros(0), np.zeros((0, 0)))
    kept = int((values[:components] > LEAST_VARIANCE * max(values.max(initial=0), 0)).sum())
    explained = values[:kept] / np.trace(covariance) if kept else values[:0]
    shared = session.sparkContext.broadcast(axes[:, :kept] / np.sqrt(values[:kept]))
    again = total(points, width, kept * kept, np.float64, lambda rows: products(centred(rows) @ shared.value)).reshape(kept, kept)
    error = float(np.abs(again / max(count, 1) - np.eye(kept)).max(initial=0))

    def projected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = as_matrix(batch["vector"], width)
            apart = count * rows - np.array(sums, np.int64)  # may wrap around, as may the sum of squares: the end result holds if it fits
            fits = count**2 * (centred(rows) ** 2).sum(1) < MOST_LONG * (1 - 1e-9)
            yield pd.DataFrame(
                {
                    "vec_id": batch["vec_id"].repeat(kept),
                    "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows)),
                    "n": count,
                    "deviation": pd.Series((apart**2).sum(1), batch.index, "Int64").where(fits).repeat(kept),
                    "whitened": (centred(rows) @ shared.value).ravel(),
                    "explained": np.tile(explained, len(rows)),
                    "identity_error": error,
                }
            )

    types = {"component": IntegerType(), "n": LongType(), "deviation": LongType(), "whitened": DoubleType(), "explained": DoubleType(), "identity_error": DoubleType()}
    schema = StructType([points.schema["vec_id"], *(StructField(name, kind) for name, kind in types.items())])
    return points.mapInPandas(projected, schema)
