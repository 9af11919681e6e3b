"""PCA whitening for embeddings: center them and scale the principal components to unit variance.

Spark computes the covariance in two passes: the mean first, then the centered products. The small
covariance matrix is decomposed by spectral divide and conquer (Nakatsukasa and Higham, "Stable and
efficient spectral divide and conquer algorithms for the symmetric eigenvalue decomposition and the
SVD", 2013), and the resulting projection matrix is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPSILON = float(np.finfo(np.float64).eps)
# Components with an explained variance ratio below this threshold are treated as rounding noise.
MIN_VARIANCE_SHARE = 1e-11
MAX_SHIFTS = 20


@dataclass(frozen=True)
class Moments:
    """Count, mean and population covariance of a set of vectors."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """Fitted PCA model. Rows of ``components`` are unit eigenvectors, by descending variance."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (np.trace(self.moments.covariance) or 1.0)


def fit_whitening(
    df: DataFrame, input_col: str = "embedding", n_components: int | None = None
) -> WhiteningModel | None:
    """Fit the top principal components (all by default). Return None if no vector is valid.

    Vectors are excluded if they are null or empty, contain a null or non-finite value, or differ
    from the most common length. Rows are not deduplicated. Each component's largest-magnitude entry
    is positive. Components with equal variance form an arbitrary orthonormal basis of their subspace.
    """
    if not (stats := moments(df, input_col)):
        return None
    variances, components = map(
        np.array, zip(*islice(iter_eigenpairs(stats.covariance), n_components))
    )
    largest_entries = np.take_along_axis(
        components, np.abs(components).argmax(axis=1)[:, None], axis=1
    )
    variances[variances <= MIN_VARIANCE_SHARE * np.trace(stats.covariance)] = 0
    return WhiteningModel(stats, components * np.sign(largest_entries), variances)


def whiten(
    df: DataFrame,
    model: WhiteningModel | None,
    input_col: str = "embedding",
    output_col: str = "whitened",
) -> DataFrame:
    """Project each vector onto the principal components and scale to unit variance.

    Zero-variance components yield 0. The output is null for invalid vectors (see ``fit_whitening``),
    and for every row if ``model`` is None. An existing ``output_col`` is overwritten.
    """
    if model is None:
        return df.withColumn(output_col, F.lit(None).cast("array<double>"))
    stddevs = np.where(model.variances > 0, np.sqrt(model.variances), np.inf)
    sc = df.sparkSession.sparkContext
    mean = model.moments.mean
    broadcast_params = sc.broadcast((mean, model.components.T / stddevs))

    def project(batch: pa.Array) -> pa.Array:
        center, projection = broadcast_params.value
        coordinates = (_to_matrix(batch, len(center)) - center) @ projection
        valid_mask = batch.is_valid().to_numpy(zero_copy_only=False)
        offsets = np.r_[0, np.cumsum(valid_mask)] * projection.shape[1]
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=batch.is_null()
        )

    vector = F.col(input_col).cast("array<double>")
    valid_vector = F.when(is_finite(vector) & (F.size(vector) == len(mean)), vector)
    return df.withColumn(
        output_col, F.arrow_udf(project, "array<double>")(valid_vector)
    )


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and contains only finite values. Never returns null."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(all_finite & (F.size(vector) > 0), F.lit(False))


def moments(df: DataFrame, input_col: str) -> Moments | None:
    """Compute the mean and covariance of the finite vectors with the most common length.

    Ties go to the shorter length. Vectors are centered before multiplication, so a large common
    offset does not lose precision. Each task computes one partial matrix, and the partial matrices
    are summed element-wise.
    """
    vector = F.col("vector")
    finite_df = df.select(F.col(input_col).cast("array<double>").alias("vector")).where(
        is_finite(vector)
    )
    length_counts_df = finite_df.groupBy(F.size(vector).alias("length")).count()
    if not (most_common := length_counts_df.orderBy(F.desc("count"), "length").first()):
        return None
    length, n = most_common
    valid_df = finite_df.where(F.size(vector) == length)

    def sum_matrices(of_rows) -> np.ndarray:
        sum_partition = partial(_sum_over_batches, of_rows=of_rows, length=length)
        partial_sums_df = valid_df.mapInArrow(
            sum_partition, "line int, place int, part double"
        )
        matrix_rows_df = (
            partial_sums_df.groupBy("line", "place")
            .agg(F.sum("part").alias("total"))
            .groupBy("line")
            .agg(F.sort_array(F.collect_list(F.struct("place", "total")))["total"])
        )
        return np.array([values for _, values in sorted(matrix_rows_df.collect())])

    (mean,) = sum_matrices(lambda rows: rows.sum(axis=0, keepdims=True)) / n
    covariance = sum_matrices(lambda rows: (centered := rows - mean).T @ centered) / n
    return Moments(n, mean, (covariance + covariance.T) / 2)


def _to_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, length)


def _sum_over_batches(
    batches: Iterator[pa.RecordBatch], of_rows, length: int
) -> Iterator[pa.RecordBatch]:
    total = sum(of_rows(_to_matrix(batch["vector"], length)) for batch in batches)
    if np.ndim(total):
        row_idx, col_idx = np.indices(total.shape, np.int32).reshape(2, -1)
        yield pa.record_batch(
            {"line": row_idx, "place": col_idx, "part": total.ravel()}
        )


# ---------------------------------------------------------------------------------------------
# Spectral divide and conquer
# ---------------------------------------------------------------------------------------------


def iter_eigenpairs(matrix: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Yield the eigenvalues and unit eigenvectors of a symmetric matrix, largest eigenvalue first.

    Each invariant subspace is split in two until the matrix acts on it as a scalar. The upper
    subspace is always split first, so no further work is spent on eigenpairs that are never consumed.
    """
    tolerance = 10 * len(matrix) * EPSILON * np.linalg.norm(matrix)
    rng = np.random.default_rng(0)
    stack = [np.eye(len(matrix))]
    while stack:
        basis = stack.pop()
        block = basis.T @ matrix @ basis
        mean_eigenvalue = float(np.trace(block)) / len(block)
        residual = (block + block.T) / 2 - mean_eigenvalue * np.eye(len(block))
        if np.linalg.norm(residual) <= tolerance:
            yield from ((mean_eigenvalue, vector) for vector in basis.T)
        else:
            upper, lower = _split(residual, tolerance, rng)
            stack += [basis @ lower, basis @ upper]


def _split(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return bases for the subspaces above and below a shift, for a traceless symmetric block.

    The polar factor of the shifted block is its matrix sign, so averaging it with the identity gives
    the projector onto the upper subspace. The median of the diagonal tends to bisect the spectrum.
    If it hits an eigenvalue or fails to split the spectrum, retry with random shifts near the mean.
    """
    identity = np.eye(len(block))
    shift = np.median(np.diag(block))
    for _ in range(MAX_SHIFTS):
        projector = (compute_polar_factor(block - shift * identity) + identity) / 2
        if 0 < (rank := round(float(np.trace(projector)))) < len(block):
            basis = rng.standard_normal((len(block), rank))
            for _ in range(2):
                basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete").Q
            upper, lower = basis[:, :rank], basis[:, rank:]
            off_diagonal_norm = np.linalg.norm(lower.T @ block @ upper)
            if off_diagonal_norm <= tolerance and np.allclose(projector @ upper, upper):
                return upper, lower
        shift = rng.uniform(-1, 1) * np.linalg.norm(block) / len(block)
    raise ArithmeticError("no shift splits the spectrum")


def compute_polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a symmetric matrix.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration. The weights map the singular
    values from ``[lower_bound, 1]`` towards 1 at the optimal rate for a rational function of this
    degree, so it converges in six iterations regardless of the condition number.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON
    while 1 - lower_bound > 4 * EPSILON:
        gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        root = np.sqrt(1 + gamma)
        a = (
            root
            + np.sqrt(
                8 - 4 * gamma + 8 * (2 - lower_bound**2) / (lower_bound**2 * root)
            )
            / 2
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        factor = (factor + factor.T) / 2
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor
