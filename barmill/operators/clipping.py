"""Sigma-clipped mean return and volatility, robust to outliers from misquoted bars."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.operators.return_vectors import SeriesBatch, pack_returns
from barmill.runtime import pickle_modules_by_value

pickle_modules_by_value(__name__)

_STATS_SCHEMA = "n_kept BIGINT, n_rounds INT, mean_return DOUBLE, volatility DOUBLE"


def clipped_volatility(prices: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Compute each ticker's mean return and volatility after iterative sigma clipping.

    Returns more than ``n_sigma`` standard deviations from the mean are dropped until none remain.
    ``n_rounds`` counts the iterations that dropped an outlier. All iterations for a ticker run in
    one task, so only one shuffle is needed.
    """

    @F.arrow_udf(_STATS_SCHEMA)
    def clip(series: pa.Array) -> pa.Array:
        return _sigma_clip(SeriesBatch.of(series), n_sigma)

    return (
        pack_returns(prices, min_returns=2)
        .withColumn("clipped", clip("series"))
        .select(
            "ticker", F.size("series").cast("bigint").alias("n_returns"), "clipped.*"
        )
    )


def _sigma_clip(batch: SeriesBatch, n_sigma: float) -> pa.StructArray:
    inlier_mask = np.ones(len(batch.values), dtype=bool)
    n_rounds = np.zeros(batch.size, dtype=np.int32)
    while True:
        n_inliers = batch.sums(inlier_mask)
        mean = batch.sums(np.where(inlier_mask, batch.values, 0.0)) / n_inliers
        abs_deviation = np.where(
            inlier_mask, np.abs(batch.values - mean[batch.owners]), 0.0
        )
        stddev = np.sqrt(batch.sums(abs_deviation**2) / (n_inliers - 1))
        outlier_mask = abs_deviation > n_sigma * stddev[batch.owners]
        if not outlier_mask.any():
            return pa.StructArray.from_arrays(
                [n_inliers.astype(np.int64), n_rounds, mean, stddev],
                names=["n_kept", "n_rounds", "mean_return", "volatility"],
            )
        n_rounds += batch.sums(outlier_mask) > 0
        inlier_mask &= ~outlier_mask
