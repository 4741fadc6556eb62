"""Whiten vectors: project them on their principal components at unit variance.

The components come from a block Jacobi-Davidson search that never forms the
covariance matrix.  Spark multiplies it with a few directions at a time, in one
pass over the vectors.  From the Ritz pairs of the search space, each direction
that isn't exact yet gets a correction: a few steps of MINRES on the correction
equation, projected off the pairs known.  Corrections widen the search space,
and exact pairs are locked, until all residuals are at rounding level.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: Steps of MINRES for each correction, and rounds of corrections at most.
INNER_STEPS, ROUNDS = 6, 300
ROWS_AT_A_TIME = 4096
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"

Product = Callable[[np.ndarray], np.ndarray]


class Centre(NamedTuple):
    """The number of vectors and the exact sums of their entries."""

    n: int
    sums: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus the mean.  The mean's whole part goes first, so that large means cost no digits."""
        whole, rest = np.divmod(self.sums, self.n)
        return (vectors - whole) - rest / self.n


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows and their vectors as a matrix, a bounded number at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_A_TIME):
            part = batch.slice(first, ROWS_AT_A_TIME)
            yield part, part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)


def summed(rows: DataFrame, function: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``function`` over blocks of vectors: each task adds up its own, Spark the tasks' sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, vectors in blocks(batches):
            found = np.ravel(function(vectors))
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(total))), "value": pa.array(total)})

    sums = rows.select("vector").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(sums.collect())])


def orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``against``."""
    for _ in range(2):  # once more, for the rounding of the first time
        columns = columns - against @ (against.T @ columns)
        columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
        left, size, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, size > 1e-10]
    return columns


def corrections(product: Product, values: np.ndarray, vectors: np.ndarray, residuals: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Solve (V - value) t = -residual off the ``known`` vectors by MINRES, for all pairs side by side."""

    def projected(x: np.ndarray) -> np.ndarray:
        return x - known @ (known.T @ x)

    tiny = np.finfo(float).tiny
    right = projected(-residuals)
    beta = np.maximum(np.linalg.norm(right, axis=0), tiny)
    v_old, v = np.zeros_like(right), right / beta
    w_old, w, solution = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    eta, cos_old, cos, sin_old, sin = beta.copy(), 1.0, 1.0, 0.0, 0.0
    for _ in range(INNER_STEPS):
        # Lanczos step, then the rotation that keeps the small system triangular.
        image = projected(product(v) - v * values)
        alpha = (v * image).sum(axis=0)
        image -= alpha * v + beta * v_old
        beta_new = np.linalg.norm(image, axis=0)
        delta = cos * alpha - cos_old * sin * beta
        rho = np.maximum(np.hypot(delta, beta_new), tiny)
        upper, top = sin * alpha + cos_old * cos * beta, sin_old * beta
        cos_old, cos, sin_old, sin = cos, delta / rho, sin, beta_new / rho
        w_old, w = w, (v - top * w_old - upper * w) / rho
        solution += cos * eta * w
        eta = -sin * eta
        v_old, v, beta = v, image / np.maximum(beta_new, tiny), beta_new
    return solution


def principal_components(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors, from products with the matrix alone.

    A pair is exact when its residual is at the rounding level of a product.
    Pairs are locked in falling order, so none is passed over.
    """
    exact = max(size, 64) * np.finfo(float).eps
    values, locked = np.zeros(0), np.zeros((size, 0))
    basis = orthonormal(np.random.default_rng(13).standard_normal((size, wanted)), locked)
    image = product(basis)
    for _ in range(ROUNDS):
        found, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        basis, image = basis @ turn[:, ::-1], image @ turn[:, ::-1]
        found, left = found[::-1], wanted - len(values)
        residuals = (image - basis * found)[:, :left]
        far = np.linalg.norm(residuals, axis=0) > exact * np.abs(np.concatenate([values, found])).max()
        done = int(np.argmax(far)) if far.any() else left
        new = np.zeros((size, 0))
        if done < left:
            known = np.hstack([locked, basis[:, :left]])
            better = corrections(product, found[:left][far], basis[:, :left][:, far], residuals[:, far], known)
            new = orthonormal(better, np.hstack([locked, basis]))
            if not new.shape[1]:  # the search space is the whole space
                done = left
        values, locked = np.append(values, found[:done]), np.hstack([locked, basis[:, :done]])
        if len(values) == wanted:
            break
        kept = slice(done, None if basis.shape[1] < 4 * wanted else done + 2 * wanted)
        new = orthonormal(new, np.hstack([locked, basis[:, kept]]))
        basis, image = np.hstack([basis[:, kept], new]), np.hstack([image[:, kept], product(new)])
    else:
        raise ArithmeticError(f"only {len(values)} of {wanted} components are exact after {ROUNDS} rounds")
    return values, locked


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: the vector's whitened coordinate, and how it was found.

    ``vectors`` has vec_id and vector, an array of whole numbers (quantised
    embeddings), so that sums are exact; other columns play no part.  Vectors
    that are null or empty, hold a null, or are shorter than the longest are
    left out.  The result has vec_id, ``component`` (from 1, by falling
    variance), ``n`` (vectors that took part), ``deviation`` (squared distance
    from the mean, times n squared, exact; null if no long holds it),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (the largest entry of the whitened coordinates'
    covariance minus the identity).  Directions without variance are no
    components, so equal vectors, a single one or none give no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"))
    rows = rows.where("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.where(F.size("vector") == size)
    id_type = dict(rows.dtypes)["vec_id"]
    if not size:
        return spark.createDataFrame([], f"vec_id {id_type}, {RESULT}")
    n, *sums = summed(rows, lambda x: np.append(len(x), x.sum(axis=0)), "long").tolist()
    centre = Centre(n, np.array(sums))

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = centre.of(x)
            return centred.T @ (centred @ columns)

        return summed(rows, part).reshape(columns.shape) / n

    variance = summed(rows, lambda x: (centre.of(x) ** 2).sum(keepdims=True))[0] / n
    values, directions = principal_components(product, size, min(components, size))
    real = values > size * np.finfo(float).eps * variance
    scaled = directions[:, real] / np.sqrt(values[real])
    explained, width = values[real] / variance if variance else values[real], int(real.sum())
    if not width:
        return spark.createDataFrame([], f"vec_id {id_type}, {RESULT}")

    def moments(x: np.ndarray) -> np.ndarray:
        white = centre.of(x) @ scaled
        return np.vstack([white.sum(axis=0), white.T @ white])

    mean, *square = summed(rows, moments).reshape(-1, width) / n
    error = float(np.abs(np.array(square) - np.outer(mean, mean) - np.eye(width)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in blocks(batches):
            away = n * x - centre.sums
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((away**2).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(x)), width))
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id").take(each),
                    "component": pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(each), n)),
                    "deviation": deviation.take(each),
                    "whitened": pa.array((centre.of(x) @ scaled).ravel()),
                    "explained": pa.array(np.tile(explained, len(x))),
                    "identity_error": pa.array(np.full(len(each), error)),
                }
            )

    return rows.mapInArrow(run, f"vec_id {id_type}, {RESULT}")
