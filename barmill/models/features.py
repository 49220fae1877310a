"""Shared helpers for the forecasting models. Features use only the current and earlier rows."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.operators.metrics import (
    LONG_WINDOW_ROWS,
    series_window,
    expanding_window,
    trailing_window,
    with_returns,
)

# A daily move above this percentage is a jump or a misquote and has little predictive value.
# Volatile tickers are instead capped at a multiple of their typical move, so the cap does not
# rule out any level of volatility.
MAX_ORDINARY_MOVE = 15.0
JUMP_THRESHOLD_MULTIPLIER = 6.0


@dataclass(frozen=True)
class Backtest:
    """A model's ``predictions`` for the held-out dates, with evaluation metrics in ``quality``."""

    predictions: DataFrame
    quality: Mapping[str, float | None]


def with_move_sizes(prices: DataFrame) -> DataFrame:
    """Add ``return_pct``, its magnitude ``move`` capped at ``ordinary_limit``, and ``n_returns``."""
    n_returns = F.row_number().over(series_window()) - 1
    abs_return = F.abs("return_pct")
    typical_move = F.expm1(rolling_mean(F.log1p(abs_return), LONG_WINDOW_ROWS))
    jump_threshold = F.greatest(
        F.lit(MAX_ORDINARY_MOVE), JUMP_THRESHOLD_MULTIPLIER * typical_move
    )
    return (
        with_returns(prices)
        .withColumn("n_returns", n_returns)
        .withColumn("ordinary_limit", jump_threshold)
        .withColumn(
            "move",
            F.when(abs_return.isNotNull(), F.least(abs_return, "ordinary_limit")),
        )
    )


def rolling_mean(value: Column | str, n_rows: int) -> Column:
    """Return the trailing mean over ``n_rows``. Assumes only a ticker's first value is null."""
    total = F.sum(value).over(trailing_window(series_window(), n_rows))
    return F.try_divide(total, F.least("n_returns", F.lit(n_rows)))


def expanding_mean(value: Column | str, prior_rows: int = 0) -> Column:
    """Return the expanding mean, shrunk toward zero by ``prior_rows`` pseudo-observations.

    Assumes only a ticker's first value is null, as with returns.
    """
    total = F.sum(value).over(expanding_window(series_window()))
    return F.try_divide(total, F.col("n_returns") + prior_rows)


def with_feature_vector(examples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns`` into the ``features`` vector that Spark ML expects."""
    return examples.withColumn("features", array_to_vector(F.array(*columns)))


def linear_score(
    intercept: float, weights: Iterable[float], columns: Sequence[str]
) -> Column:
    """Express a fitted linear model as a column, to score rows without building vectors."""
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(columns, weights, strict=True)
    )
    return sum(terms, F.lit(intercept))
