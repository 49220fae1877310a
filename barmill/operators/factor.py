"""Market factor, computed as the first principal component of the tickers' return profiles.

With the profiles as rows of a matrix ``P``, the factor is the leading eigenvector of ``P'P``. Each
pass over the data multiplies a block of trial vectors by that matrix on the executors. Only the
block is collected to the driver, and its size depends on the calendar, not the number of tickers.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.operators.return_vectors import pack_profiles, iter_profile_matrices
from barmill.runtime import checkpoint, pickle_modules_by_value

pickle_modules_by_value(__name__)

# A wide block costs little more per pass than one vector, and needs far fewer passes.
BLOCK_WIDTH = 64
MAX_BASIS_WIDTH = 8 * BLOCK_WIDTH
MAX_PASSES = 500
TOLERANCE = 1e-10


def market_factor(prices: DataFrame) -> DataFrame:
    """Compute each ticker's factor ``loading`` and the share of variance the factor explains.

    The factor's sign is chosen so that the sum of the loadings is non-negative.
    """
    profiles = checkpoint(pack_profiles(prices))
    days = profiles.select(F.explode("series.day").alias("day")).distinct()
    calendar = np.sort(days.toArrow()["day"].to_numpy())
    factor = leading_eigenvector(
        partial(_multiply_gram_matrix, profiles, calendar), len(calendar)
    )
    loadings = checkpoint(_compute_loadings(profiles, calendar, factor))
    loading = F.col("loading")
    loading_sum, explained_share = loadings.agg(
        F.zeroifnull(F.sum(loading)), F.avg(loading * loading)
    ).first()
    return loadings.select(
        "ticker",
        (loading if loading_sum >= 0 else -loading).alias("loading"),
        F.lit(explained_share).cast("double").alias("explained_share"),
    )


def leading_eigenvector(
    matmul: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Compute the leading eigenvector of the positive semi-definite matrix applied by ``matmul``.

    Uses a matrix-free block Krylov method: each pass extends the basis with the residuals of the
    leading Ritz vectors.
    """
    if size == 0:
        return np.empty(0)
    basis = products = np.empty((size, 0))
    block = np.random.default_rng(0).standard_normal((size, BLOCK_WIDTH))
    for _ in range(MAX_PASSES):
        block = np.linalg.qr(np.hstack([basis, block])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        products = np.hstack([products, matmul(block)])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[-BLOCK_WIDTH:]
        eigenvectors = eigenvectors[:, -BLOCK_WIDTH:]
        ritz_vectors = basis @ eigenvectors
        ritz_products = products @ eigenvectors
        block = ritz_products - ritz_vectors * eigenvalues
        if np.linalg.norm(block[:, -1]) <= TOLERANCE * eigenvalues[-1]:
            return ritz_vectors[:, -1]
        if basis.shape[1] >= MAX_BASIS_WIDTH:
            basis, products = ritz_vectors, ritz_products
    raise ArithmeticError(f"the factor did not converge in {MAX_PASSES} passes")


def _multiply_gram_matrix(
    profiles: DataFrame, calendar: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply ``P'P`` by ``block`` (one row per calendar day), summing per-partition products."""
    vector_cols = [f"vector_{index}" for index in range(block.shape[1])]
    schema = ", ".join(["day BIGINT", *(f"{name} DOUBLE" for name in vector_cols)])

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(block.shape)
        for batch in batches:
            for matrix, days in iter_profile_matrices(batch["series"], calendar):
                product[days] += matrix.T @ (matrix @ block[days])
        nonzero_rows = np.flatnonzero(product.any(axis=1))
        yield pa.record_batch(
            {"day": nonzero_rows, **dict(zip(vector_cols, product[nonzero_rows].T))}
        )

    sums = (
        profiles.mapInArrow(compute_partial_product, schema)
        .groupBy("day")
        .sum(*vector_cols)
        .toArrow()
    )
    day_indices, *totals = (column.to_numpy() for column in sums.columns)
    result = np.zeros(block.shape)
    result[day_indices] = np.column_stack(totals)
    return result


def _compute_loadings(
    profiles: DataFrame, calendar: np.ndarray, factor: np.ndarray
) -> DataFrame:
    @F.arrow_udf("double")
    def compute_loading(series: pa.Array) -> pa.Array:
        parts = [
            matrix @ factor[days]
            for matrix, days in iter_profile_matrices(series, calendar)
        ]
        return pa.array(np.concatenate(parts))

    return profiles.select("ticker", compute_loading("series").alias("loading"))
