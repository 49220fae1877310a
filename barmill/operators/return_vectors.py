"""Each ticker's returns packed into one row, for linear algebra on the executors.

Row size is bounded by one return per calendar day, regardless of the number of tickers.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.operators.metrics import daily_returns
from barmill.runtime import pickle_modules_by_value

pickle_modules_by_value(__name__)

MIN_PROFILE_RETURNS = 30
MAX_MATRIX_CELLS = 1_000_000


def pack_returns(prices: DataFrame, min_returns: int) -> DataFrame:
    """Collect a sorted (epoch day, return) ``series`` for each ticker with enough returns."""
    point = F.struct(
        F.unix_date("date").alias("day"), F.col("return_pct").alias("value")
    )
    return (
        daily_returns(prices)
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list(point)).alias("series"))
        .filter(F.size("series") >= min_returns)
    )


def pack_profiles(prices: DataFrame) -> DataFrame:
    """Apply :func:`pack_returns`, dropping series that are constant or too short to compare."""
    packed = pack_returns(prices, MIN_PROFILE_RETURNS)
    return packed.filter(F.array_min("series.value") < F.array_max("series.value"))


@dataclass(frozen=True)
class SeriesBatch:
    """A batch of packed series as flat arrays; ``owners`` holds each point's row index."""

    size: int
    owners: np.ndarray
    days: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, series: pa.Array) -> Self:
        points = series.flatten()
        row_ids = np.repeat(np.arange(len(series)), series.value_lengths().to_numpy())
        days, values = (points.field(name).to_numpy() for name in ("day", "value"))
        return cls(len(series), row_ids, days, values)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, which has one value per point, within each series."""
        return np.bincount(self.owners, weights=terms, minlength=self.size).astype(
            float
        )

    def profiles(self) -> Self:
        """Mean-center each series and scale it to unit L2 norm."""
        means = self.sums(self.values) / np.bincount(self.owners, minlength=self.size)
        centered = self.values - means[self.owners]
        return replace(
            self, values=centered / np.sqrt(self.sums(centered**2))[self.owners]
        )

    def correlations(self, other: Self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row-wise count of common days and the Pearson correlation over those days.

        The correlation is NaN where either series is constant over the common days.
        """
        left, right = self._on_common_days(other)
        start_idx = np.searchsorted(left.owners, left.owners)
        with np.errstate(divide="ignore", invalid="ignore"):
            # Subtract the first value so that a constant series becomes exactly zero.
            left_profiles, right_profiles = (
                replace(batch, values=batch.values - batch.values[start_idx])
                .profiles()
                .values
                for batch in (left, right)
            )
            correlations = left.sums(left_profiles * right_profiles)
        return np.bincount(left.owners, minlength=self.size), np.clip(
            correlations, -1.0, 1.0
        )

    def _on_common_days(self, other: Self) -> tuple[Self, Self]:
        join_keys = ((batch.owners << 32) + batch.days for batch in (self, other))
        _, left_idx, right_idx = np.intersect1d(
            *join_keys, assume_unique=True, return_indices=True
        )
        left = type(self)(
            self.size, self.owners[left_idx], self.days[left_idx], self.values[left_idx]
        )
        return left, replace(left, values=other.values[right_idx])

    def calendar(self) -> np.ndarray:
        return np.unique(self.days)

    def matrix(self, calendar: np.ndarray, absent: float = 0.0) -> np.ndarray:
        """Return a dense series-by-day matrix. ``calendar`` must cover every day in the batch."""
        dense = np.full((self.size, len(calendar)), absent)
        dense[self.owners, np.searchsorted(calendar, self.days)] = self.values
        return dense


def iter_profile_matrices(
    series: pa.Array, calendar: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the profiles of packed series as dense matrices of bounded size, in input order.

    Each matrix only has columns for the days in its batch, and is yielded with the indices of
    those days in ``calendar``.
    """
    batch_size = max(MAX_MATRIX_CELLS // len(calendar), 1)
    for start in range(0, len(series), batch_size):
        batch = SeriesBatch.of(series.slice(start, batch_size))
        batch_days = batch.calendar()
        yield batch.profiles().matrix(batch_days), np.searchsorted(calendar, batch_days)


def profile_dot_products(
    series: pa.Array, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the profile dot product for each pair of row indices, in batches of bounded size."""
    lengths = series.value_lengths().to_numpy()
    starts, batch_size = np.cumsum(lengths) - lengths, max(
        MAX_MATRIX_CELLS // lengths.max(), 1
    )
    days = series.flatten().field("day").dictionary_encode()
    col_idx = days.indices.to_numpy()
    n_days = len(days.dictionary)
    batches = (
        SeriesBatch.of(series.slice(i, batch_size))
        for i in range(0, len(series), batch_size)
    )
    values = np.concatenate([batch.profiles().values for batch in batches])

    def get_point_indices(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_ids = np.repeat(np.arange(len(rows)), lengths[rows])
        offsets = starts[rows] + lengths[rows] - np.cumsum(lengths[rows])
        return row_ids, np.arange(len(row_ids)) + offsets[row_ids]

    products, batch_size = np.empty(len(left_rows)), max(MAX_MATRIX_CELLS // n_days, 1)
    for pair_idx in np.split(
        np.argsort(left_rows), range(batch_size, len(left_rows), batch_size)
    ):
        rows, pair_to_row = np.unique(left_rows[pair_idx], return_inverse=True)
        dense, (row_ids, point_idx) = np.zeros((len(rows), n_days)), get_point_indices(
            rows
        )
        dense[row_ids, col_idx[point_idx]] = values[point_idx]
        row_ids, point_idx = get_point_indices(right_rows[pair_idx])
        terms = dense[pair_to_row[row_ids], col_idx[point_idx]] * values[point_idx]
        products[pair_idx] = np.bincount(
            row_ids, weights=terms, minlength=len(pair_idx)
        )
    return products
