"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

Spark sums the centred outer products of the deduplicated vectors. Only that matrix, whose size
depends solely on the dimension, is collected to the driver and decomposed by `tridiagonal`. Only
the projection is broadcast back to the executors.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fieldbook.llm.arrays import from_lists, matrix_to_lists, concat_ranges
from fieldbook.llm.tridiagonal import EPSILON, leading_eigenpairs
from fieldbook.sources.workspace import materialize_as_parquet

# Caps the covariance and projection matrices at 128 MB each.
MAX_DIMENSIONS = 4096

CentringFunction = Callable[[pa.Array], np.ndarray]


class Projection(NamedTuple):
    """Projects centred vectors onto the components. The mean is `origin` plus a small `shift`."""

    origin: np.ndarray
    shift: np.ndarray
    matrix: np.ndarray

    def __call__(self, vectors: pa.Array) -> np.ndarray:
        return (_centre(self.origin, vectors) - self.shift) @ self.matrix


class WhiteningModel(NamedTuple):
    """A model fitted on the `count` distinct vectors in the `vector` column of `fit_list`.

    `sums` holds per-dimension sums, exact for integer input. `components` has one unit eigenvector
    column for each of the descending `eigenvalues`. `variance` is the covariance matrix's trace.
    """

    fit_list: DataFrame
    count: int
    sums: list[int | float]
    eigenvalues: np.ndarray
    components: np.ndarray
    variance: float
    projection: Broadcast

    def whiten(self, vector: Column | str) -> Column:
        """Return the whitened vector, or null if the input fails `is_finite`.

        Input vectors are zero-padded or truncated to the fitted dimension.
        """
        projection = self.projection

        @F.arrow_udf("array<double>")
        def whiten_batch(vectors: pa.Array) -> pa.Array:
            return matrix_to_lists(_project(projection, vectors))

        return F.when(is_finite(vector), whiten_batch(vector))

    def scaled_deviation(self, vector: Column | str) -> Column:
        """Return the vector's squared distance from the mean, multiplied by `count` squared.

        The result is an exact integer if both the training data and the vector contain only
        non-null integers. Returns null on int64 overflow.
        """
        divmods = np.array([divmod(total, self.count) for total in self.sums], np.int64)
        count, (means, remainders) = self.count, divmods.reshape(-1, 2).T

        @F.arrow_udf("long")
        def compute_deviation(vectors: pa.Array) -> pa.Array:
            matrix = _as_matrix(vectors, len(means), np.int64)
            exact = np.square((matrix - means) * count - remainders).sum(axis=1)
            # Integer overflow wraps silently, so use a floating-point estimate to detect it.
            estimate = np.square((matrix - means) * float(count) - remainders).sum(
                axis=1
            )
            out_of_range = (
                np.abs(matrix - means.astype(float)).max(axis=1, initial=0) > 2.0**62
            )
            return pa.array(
                exact, mask=out_of_range | (estimate > 1.5 * 2**63) | (exact < 0)
            )

        return compute_deviation(vector)

    def explained(self) -> list[float]:
        """Return the explained variance ratio of each component."""
        return (self.eigenvalues / self.variance).tolist()

    def identity_error(self) -> float:
        """Return the max absolute deviation of the whitened training covariance from identity."""
        n_components = len(self.eigenvalues)
        project = partial(_project, self.projection)
        _, covariance = _centred_moments(
            self.fit_list, project, n_components, self.count
        )
        return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN elements."""
    elements = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    # `arrays_overlap` returns null rather than false if the vector or any element is null.
    return F.arrays_overlap(elements, F.lit([np.nan, np.inf, -np.inf])).eqNullSafe(
        False
    )


def fit_whitening(
    df: DataFrame, input_col: str = "embedding", components: int = 4
) -> WhiteningModel:
    """Fit PCA whitening on a numeric array column, keeping the leading `components`.

    Vectors are deduplicated so that duplicates do not bias the components, and the covariance is
    normalised by the distinct count. Vectors that fail `is_finite` are dropped, shorter vectors
    are zero-padded, and other columns are ignored.

    Zero-variance directions cannot be whitened and are dropped, so empty input or a single vector
    yields no components. Repeated eigenvalues get an arbitrary orthonormal eigenspace basis.
    """
    vectors, count, n_dims = _prepare_fit_vectors(
        df.select(F.col(input_col).alias("vector"))
    )
    sums = _sum_by_dimension(vectors)
    origin = np.array([total / count for total in sums])
    shift, covariance = _centred_moments(
        vectors, partial(_centre, origin), n_dims, count
    )
    eigvals, eigvecs = leading_eigenpairs(covariance, components)
    has_variance = eigvals > 10 * n_dims * EPSILON * eigvals.max(initial=0)
    eigvals = eigvals[has_variance]
    eigvecs = eigvecs[:, has_variance]
    projection = Projection(origin, shift, eigvecs / np.sqrt(eigvals))
    projection_bc = df.sparkSession.sparkContext.broadcast(tuple(projection))
    return WhiteningModel(
        vectors, count, sums, eigvals, eigvecs, float(covariance.trace()), projection_bc
    )


def _prepare_fit_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize distinct, zero-padded finite vectors and return them with count and dimension."""
    vectors = materialize_as_parquet(df.filter(is_finite("vector")).distinct())
    size = F.size("vector")
    count, min_size, max_size = vectors.agg(
        F.count("*"), F.min(size), F.max(size)
    ).first()
    if count and max_size > MAX_DIMENSIONS:
        raise ValueError(
            f"A vector has {max_size} entries; at most {MAX_DIMENSIONS} are allowed"
        )
    if min_size == max_size:
        return vectors, count, max_size or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0), max_size - size))
    return _prepare_fit_vectors(vectors.select(padded.alias("vector")))


def _sum_by_dimension(vectors: DataFrame) -> list[int | float]:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    sum_expr = F.sum(F.col("col").cast("decimal(38,0)" if is_integral else "double"))
    totals = (
        vectors.select(F.posexplode("vector")).groupBy("pos").agg(sum_expr).collect()
    )
    return [int(value) if is_integral else value for _, value in sorted(totals)]


def _centre(origin: np.ndarray, vectors: pa.Array) -> np.ndarray:
    return _as_matrix(vectors, len(origin)) - origin


def _project(projection: Broadcast, vectors: pa.Array) -> np.ndarray:
    return Projection(*projection.value)(vectors)


def _centred_moments(
    vectors: DataFrame, centre: CentringFunction, n_dims: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual mean and the covariance of the vectors after applying `centre`."""
    size = n_dims + 1
    cell_sums = (
        vectors.mapInArrow(
            partial(_sum_outer_products, centre, size), "cell long, total double"
        )
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    moments = np.zeros((size, size))
    moments.flat[cell_sums["cell"].to_numpy()] = cell_sums["total"].to_numpy() / max(
        count, 1
    )
    moments += np.triu(moments, 1).T
    residual_mean = moments[0, 1:]
    return residual_mean, moments[1:, 1:] - np.outer(residual_mean, residual_mean)


def _sum_outer_products(
    centre: CentringFunction, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of one partition's sum of outer products.

    A 1 is prepended to each vector so that the first row holds the per-dimension sums.
    """
    products = np.zeros((size, size))
    for batch in batches:
        centred = np.insert(centre(batch["vector"]), 0, 1, axis=1)
        products += centred.T @ centred
    flat_indices = np.flatnonzero(np.triu(products))
    yield pa.record_batch({"cell": flat_indices, "total": products.flat[flat_indices]})


def _as_matrix(vectors: pa.Array, n_dims: int, dtype: type = float) -> np.ndarray:
    values, offsets = from_lists(vectors)
    sizes = np.minimum(np.diff(offsets), n_dims)
    matrix = np.zeros((len(vectors), n_dims), dtype)
    matrix[np.arange(n_dims) < sizes[:, None]] = values[
        concat_ranges(offsets[:-1], sizes)
    ]
    return np.nan_to_num(matrix, copy=False, posinf=0, neginf=0)
