"""Drawdowns and trailing highs and lows per ticker, computed in linear time."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.operators.metrics import series_window, expanding_window
from barmill.schemas import BAR_KEY

DAYS_IN_52_WEEKS = 364


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its key dates, and its current drawdown."""
    ticker_window = series_window()
    peak, close = F.col("peak"), F.col("close")
    drawdown = (peak - close) / peak * 100
    # A drawdown episode runs from one peak date to the next, which is its recovery date.
    episodes = (
        prices.withColumn("peak", F.max(close).over(expanding_window(ticker_window)))
        .withColumn(
            "peak_date",
            F.max(F.when(close == peak, F.col("date"))).over(
                expanding_window(ticker_window)
            ),
        )
        .groupBy("ticker", "peak_date")
        .agg(
            F.min(F.struct((-drawdown).alias("loss"), "date")).alias("trough"),
            F.max_by(drawdown, "date").alias("last_drawdown"),
        )
    )
    recovery_date = F.lead("peak_date").over(
        Window.partitionBy("ticker").orderBy("peak_date")
    )
    worst = F.col("worst")
    has_drawdown = worst.trough.loss < 0
    return (
        episodes.withColumn("recovery_date", recovery_date)
        .groupBy("ticker")
        .agg(
            F.min(F.struct("trough", "peak_date", "recovery_date")).alias("worst"),
            F.max_by("last_drawdown", "peak_date").alias("current_drawdown_pct"),
        )
        .select(
            "ticker",
            F.abs(worst.trough.loss).alias("max_drawdown_pct"),
            F.when(has_drawdown, worst.peak_date).alias("peak_date"),
            F.when(has_drawdown, worst.trough.date).alias("trough_date"),
            F.when(has_drawdown, worst.recovery_date).alias("recovery_date"),
            "current_drawdown_pct",
        )
    )


def find_range_breakouts(
    prices: DataFrame, lookback_days: int = DAYS_IN_52_WEEKS, min_past_rows: int = 30
) -> DataFrame:
    """Return bars that close outside the range of closes in the preceding ``lookback_days``."""
    close = F.col("close")
    direction = F.when(close > F.col("past_high"), "high").when(
        close < F.col("past_low"), "low"
    )
    return (
        compute_trailing_extremes(prices, lookback_days)
        .select(
            *BAR_KEY, close, direction.alias("kind"), "n_past", "past_high", "past_low"
        )
        .filter(F.isnotnull("kind") & (F.col("n_past") >= min_past_rows))
    )


def compute_trailing_extremes(prices: DataFrame, lookback_days: int) -> DataFrame:
    """Return each close with the count, max and min of closes in the preceding ``lookback_days``.

    A sliding frame would rescan the whole lookback for every row. Instead, the calendar is split
    into blocks of ``lookback_days``, so a row's lookback is a prefix of its own block plus a suffix
    of the previous one. Each row is replicated into the next block, where two running aggregates
    cover both parts.
    """
    day = F.unix_date("date")
    is_original = F.col("is_own")
    block_cols = {
        "block": F.floor(day / lookback_days) + (~is_original).cast("int"),
        "place": F.pmod(day, F.lit(lookback_days)),
    }
    block_window = Window.partitionBy("ticker", "block")
    original_close = F.when(is_original, F.col("close"))
    replica_close = F.when(~is_original, F.col("close"))
    # Replicas sort before originals at the same offset, so the day exactly ``lookback_days``
    # earlier is included.
    prefix_window, suffix_window = (
        block_window.orderBy(offset_order, is_original).rowsBetween(
            Window.unboundedPreceding, -1
        )
        for offset_order in (F.asc("place"), F.desc("place"))
    )

    def aggregate_prefix_and_suffix(
        agg_fn: Callable[[Column], Column],
    ) -> tuple[Column, Column]:
        return agg_fn(original_close).over(prefix_window), agg_fn(replica_close).over(
            suffix_window
        )

    return (
        prices.repartition("ticker")
        .withColumn("is_own", F.explode(F.lit([True, False])))
        .withColumns(block_cols)
        .select(
            *BAR_KEY,
            "close",
            is_original,
            operator.add(*aggregate_prefix_and_suffix(F.count)).alias("n_past"),
            F.greatest(*aggregate_prefix_and_suffix(F.max)).alias("past_high"),
            F.least(*aggregate_prefix_and_suffix(F.min)).alias("past_low"),
        )
        .filter(is_original)
        .drop("is_own")
    )
