"""Silver-to-Gold transformations: returns, moving averages and volatility per ticker.

Silver has one row per ticker and date, so a window partition holds at most one row per calendar day
regardless of table size. All metrics share one shuffle and one sort.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barmill.functions.numeric import percent_change, round_half_away
from barmill.schemas import GOLD_COLUMNS

SHORT_WINDOW_ROWS = 7
LONG_WINDOW_ROWS = 30
METRIC_DECIMALS = 4
# Preceding rows needed for a row's metrics, including one extra for the frame's oldest return.
LOOKBACK_ROWS = LONG_WINDOW_ROWS


def series_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by ``by`` and ticker, ordered by date."""
    return Window.partitionBy(*by, "ticker").orderBy("date")


def latest_first_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by ``by`` and ticker, ordered by date descending."""
    return Window.partitionBy(*by, "ticker").orderBy(F.desc("date"))


def trailing_window(window: WindowSpec, n_rows: int) -> WindowSpec:
    """Return a frame of up to ``n_rows`` rows ending at the current row."""
    return window.rowsBetween(1 - n_rows, Window.currentRow)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trend_signal(short_average: str = "ma_7", long_average: str = "ma_30") -> Column:
    """Return ``Bullish`` if the short moving average exceeds the long one, else ``Bearish``."""
    return F.when(F.col(short_average) > F.col(long_average), "Bullish").otherwise(
        "Bearish"
    )


def with_returns(prices: DataFrame) -> DataFrame:
    """Add ``return_pct``, the unrounded percent change from the ticker's previous close."""
    previous_close = F.lag("close").over(series_window())
    return prices.withColumn(
        "return_pct", percent_change(F.col("close"), previous_close)
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """Return ``ticker``, ``date`` and ``return_pct``, excluding each ticker's first row."""
    returns = with_returns(prices).select("ticker", "date", "return_pct")
    return returns.filter(F.isnotnull("return_pct"))


def trailing_sums(
    window: WindowSpec, exprs: Mapping[str, Column], n_rows: int
) -> list[Mapping[str, Column]]:
    """Build sequential ``withColumns`` steps for rolling ``n_rows`` sums, treating null as 0.

    Spark recomputes a sliding frame for every row. Summing short blocks and then adding the block
    sums takes only about ``2 * sqrt(n_rows)`` operations per row. Unlike subtracting cumulative
    sums, this carries no rounding error from rows outside the frame.
    """
    block_size = next(
        size for size in range(math.isqrt(n_rows), n_rows + 1) if n_rows % size == 0
    )
    block_window = trailing_window(window, block_size)
    block_sums = {
        name: F.sum(F.zeroifnull(expr)).over(block_window)
        for name, expr in exprs.items()
    }

    def sum_blocks(name: str) -> Column:
        lagged_sums = (
            F.lag(name, offset, 0.0).over(window)
            for offset in range(block_size, n_rows, block_size)
        )
        return sum(lagged_sums, F.col(name))

    return [block_sums, {name: sum_blocks(name) for name in exprs}]


def with_metrics(
    prices: DataFrame,
    by: Sequence[str] = (),
    *,
    short_frame: int = SHORT_WINDOW_ROWS,
    long_frame: int = LONG_WINDOW_ROWS,
    places: int = METRIC_DECIMALS,
) -> DataFrame:
    """Add the daily return, two moving averages, volatility and average volume to Silver rows.

    Frames are row-based, ignore date gaps and produce values even when partially filled. Volatility
    is the sample standard deviation of the rounded returns, not annualized. Column names include
    the frame size: ``ma_7``, ``ma_30``, ``volatility_30`` and ``volume_avg_30`` by default.
    """
    steps = _build_metric_steps(tuple(by), short_frame, long_frame, places)
    temp_columns = {name for step in steps for name in step if name.startswith("_")}
    return reduce(DataFrame.withColumns, steps, prices).drop(*temp_columns)


@cache
def _build_metric_steps(
    by: tuple[str, ...], short_frame: int, long_frame: int, places: int
) -> list[Mapping[str, Column]]:
    """Build the metric expressions, cached to avoid hundreds of JVM calls per micro-batch."""
    window = series_window(by)
    base_columns = {
        "_row": F.row_number().over(window),
        "_previous": F.lag("close").over(window),
        "_close_short": F.sum("close").over(trailing_window(window, short_frame)),
    }
    long_sum_inputs = {
        "_close_long": F.col("close"),
        "_volume": F.col("volume").cast("double"),
    }
    return_stddev = F.stddev_samp("daily_return_pct").over(
        trailing_window(window, long_frame)
    )
    # Silver has no nulls, so the number of values in a frame can be derived from the row number.
    n_short = F.least("_row", F.lit(short_frame))
    n_long = F.least("_row", F.lit(long_frame))
    unrounded = {
        f"ma_{short_frame}": F.col("_close_short") / n_short,
        f"ma_{long_frame}": F.col("_close_long") / n_long,
        f"volatility_{long_frame}": F.col("_deviation"),
        f"volume_avg_{long_frame}": F.col("_volume") / n_long,
    }
    daily_return = round_half_away(
        percent_change(F.col("close"), F.col("_previous")), places
    )
    return [
        base_columns,
        {"daily_return_pct": daily_return},
        {"_deviation": return_stddev},
        *trailing_sums(window, long_sum_inputs, long_frame),
        {name: round_half_away(value, places) for name, value in unrounded.items()},
    ]


def to_gold(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the Gold table, with one row of metrics per Silver row."""
    return with_metrics(prices, by).select(*by, *GOLD_COLUMNS)


def compute_latest_metrics(
    prices: DataFrame, by: Sequence[str] = (), n_rows: int = 1
) -> DataFrame:
    """Compute metrics for each ticker's latest ``n_rows``, using only the required lookback."""
    ranked = prices.withColumn("_age", F.row_number().over(latest_first_window(by)))
    required_rows = ranked.filter(F.col("_age") <= n_rows + LOOKBACK_ROWS)
    return with_metrics(required_rows, by).filter(F.col("_age") <= n_rows).drop("_age")


def compute_metrics_since(prices: DataFrame, start_date: date) -> DataFrame:
    """Compute metrics for rows on or after ``start_date``, using only the required lookback."""
    last_dependent_date = F.coalesce(
        F.lead("date", LOOKBACK_ROWS).over(series_window()), F.lit(start_date)
    )
    required_rows = prices.withColumn(
        "_reached", last_dependent_date >= F.lit(start_date)
    ).filter("_reached")
    return with_metrics(required_rows.drop("_reached")).filter(
        F.col("date") >= F.lit(start_date)
    )


def affected_metrics(prices: DataFrame) -> DataFrame:
    """Recompute metrics for the rows that depend on a row flagged ``touched``.

    Only the affected rows and their lookback rows are passed to the metric computation.
    """
    window = series_window()
    position = F.col("_position")
    last_touched_position = F.max(F.when(F.col("touched"), position))
    lookahead_window = window.rowsBetween(Window.unboundedPreceding, LOOKBACK_ROWS)
    flags = {
        "_is_affected": position - last_touched_position.over(expanding_window(window))
        <= LOOKBACK_ROWS,
        "_is_needed": position - last_touched_position.over(lookahead_window)
        <= LOOKBACK_ROWS,
    }
    flagged = prices.withColumn("_position", F.row_number().over(window)).withColumns(
        flags
    )
    recomputed = with_metrics(flagged.filter("_is_needed")).filter("_is_affected")
    return recomputed.drop("touched", "_position", *flags)
