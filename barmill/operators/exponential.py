"""Exponentially weighted metrics, computed with window sums rather than a loop over rows."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.operators.metrics import (
    LONG_WINDOW_ROWS,
    SHORT_WINDOW_ROWS,
    series_window,
    expanding_window,
    with_returns,
)
from barmill.schemas import BAR_KEY

# A weight this small is far below double precision relative to the newer terms.
NEGLIGIBLE_WEIGHT = 1e-150


def with_exponential_means(
    df: DataFrame, source_cols: Mapping[str, str], span: int
) -> DataFrame:
    """Add an exponential moving average (EMA) for each output-to-input entry in ``source_cols``.

    Each EMA is seeded with the column's first value and uses a smoothing factor of
    ``2 / (span + 1)``. Only a ticker's leading rows may be null.

    The recurrence is computed as a running sum of terms scaled by ``decay ** -offset``. The scale
    would overflow on a long series, so the offset resets in each block and the previous block's
    final sum is carried forward. A weight decays to ``NEGLIGIBLE_WEIGHT`` over one full block.
    """
    if span < 2:
        raise ValueError("an exponential mean spans at least two rows")
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    block_rows = math.ceil(math.log(NEGLIGIBLE_WEIGHT) / math.log(decay))
    ticker_window = series_window()
    offset = F.col("_index") % block_rows
    block_window = expanding_window(
        Window.partitionBy("ticker", "_block").orderBy("date")
    )
    preceding_window = Window.partitionBy("ticker").orderBy("_block", "date")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)

    terms, sums, means = {}, {}, {}
    for name, source in source_cols.items():
        term = F.col(f"_term_{name}")
        in_block_sum = F.col(f"_sum_{name}")
        is_first = F.lag(source).over(ticker_window).isNull()
        terms[f"_term_{name}"] = F.when(is_first, 1.0).otherwise(alpha) * F.col(source)
        sums[f"_sum_{name}"] = F.sum(term / F.col("_weight")).over(
            block_window
        ) * F.col("_weight")
        carryover = F.last(
            F.when(offset == block_rows - 1, in_block_sum), ignorenulls=True
        )
        means[name] = (
            in_block_sum
            + F.zeroifnull(carryover.over(preceding_window)) * F.col("_weight") * decay
        )

    block_cols = {
        "_block": F.floor(F.col("_index") / block_rows),
        "_weight": F.pow(decay, offset),
    }
    return (
        df.withColumns({"_index": F.row_number().over(ticker_window) - 1, **terms})
        .withColumns(block_cols)
        .withColumns(sums)
        .withColumns(means)
        .select(*df.columns, *source_cols)
    )


def exponential_metrics(prices: DataFrame) -> DataFrame:
    """Compute exponentially weighted versions of the Gold moving averages and volatility."""
    inputs = with_returns(prices).select(
        *BAR_KEY,
        "close",
        (F.col("return_pct") * F.col("return_pct")).alias("squared_return"),
    )
    short_ema = with_exponential_means(inputs, {"ema_7": "close"}, SHORT_WINDOW_ROWS)
    long_source_cols = {"ema_30": "close", "variance": "squared_return"}
    all_emas = with_exponential_means(short_ema, long_source_cols, LONG_WINDOW_ROWS)
    return all_emas.select(
        *BAR_KEY, "ema_7", "ema_30", F.sqrt("variance").alias("ew_volatility")
    )
