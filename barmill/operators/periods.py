"""Aggregate daily bars over longer periods, using partial aggregation before the shuffle."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.numeric import percent_change
from barmill.functions.times import lookback_start

STANDARD_LOOKBACKS = ("1d", "5d", "1mo", "1y")


def period_bars(
    prices: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to each grain and add the period-over-period return."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("date", grain).alias("period_start")
        )
        for grain in grains
    ]
    previous_close = F.lag("close").over(
        Window.partitionBy("ticker", "grain").orderBy("period_start")
    )
    return (
        prices.select("*", F.inline(F.array(*periods)))
        .groupBy("ticker", "grain", "period_start")
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("dividends").alias("dividends"),
            F.count("*").alias("n_days"),
        )
        .withColumn("return_pct", percent_change(F.col("close"), previous_close))
    )


def trailing_returns(
    prices: DataFrame, as_of: date, lookbacks: Sequence[str] = STANDARD_LOOKBACKS
) -> DataFrame:
    """Compute each ticker's trailing returns up to ``as_of``, as ``return_<lookback>`` columns.

    The price for a date is the latest close on or before it, with no staleness limit.
    """

    def compute_return(lookback: str) -> Column:
        start = lookback_start(F.lit(lookback), as_of)
        start_price = F.max_by("close", F.when(F.col("date") <= start, F.col("date")))
        return percent_change(F.max_by("close", "date"), start_price).alias(
            f"return_{lookback}"
        )

    return (
        prices.filter(F.col("date") <= F.lit(as_of))
        .groupBy("ticker")
        .agg(
            F.max("date").alias("price_date"),
            F.max_by("close", "date").alias("close"),
            *map(compute_return, lookbacks),
        )
    )


def summarize_corporate_actions(prices: DataFrame) -> DataFrame:
    """Summarize dividends and splits by ticker and year, with yield on the year's last close."""
    dividend = F.when(F.col("dividends") > 0, F.col("dividends"))
    split = F.when(F.col("stock_splits") > 0, F.col("stock_splits"))
    return (
        prices.groupBy("ticker", F.year("date").alias("year"))
        .agg(
            F.count(dividend).alias("n_dividends"),
            F.coalesce(F.sum(dividend), F.lit(0.0)).alias("dividend_total"),
            F.count(split).alias("n_splits"),
            F.coalesce(F.product(split), F.lit(1.0)).alias("split_factor"),
            F.max_by("close", "date").alias("last_close"),
        )
        .filter(F.col("n_dividends") + F.col("n_splits") > 0)
        .withColumn("yield_pct", F.col("dividend_total") / F.col("last_close") * 100)
    )
