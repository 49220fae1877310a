"""Per-ticker time series analysis: consecutive runs, anomalies, trend lines and gap filling."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.numeric import percent_change, ratio_to_positive
from barmill.operators.metrics import (
    series_window,
    expanding_window,
    trend_signal,
    with_metrics,
)
from barmill.schemas import BAR_KEY


def find_consecutive_runs(df: DataFrame, column: str, *agg_exprs: Column) -> DataFrame:
    """Return one row per maximal run of a ticker's consecutive rows with equal ``column`` values.

    Each row has the run's dates and length, whether it is ``ongoing``, and the ``agg_exprs``.
    """
    window = series_window()
    is_run_start = ~F.col(column).eqNullSafe(F.lag(column).over(window))
    return (
        df.withColumns(
            {"_starts": is_run_start, "_is_last": F.lead("date").over(window).isNull()}
        )
        .withColumn("_run", F.count_if("_starts").over(expanding_window(window)))
        .groupBy("ticker", "_run", column)
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("n_rows"),
            F.bool_or("_is_last").alias("ongoing"),
            *agg_exprs,
        )
        .drop("_run")
    )


def trend_spells(gold: DataFrame) -> DataFrame:
    """Return the bullish and bearish periods between moving average crossovers."""
    change_pct = percent_change(F.max_by("close", "date"), F.min_by("close", "date"))
    runs = find_consecutive_runs(
        gold.withColumn("trend", trend_signal()),
        "trend",
        change_pct.alias("change_pct"),
    )
    return runs.select(
        "ticker", "start_date", "end_date", "trend", "n_rows", "change_pct", "ongoing"
    )


def calendar_fill(prices: DataFrame) -> DataFrame:
    """Return one row per calendar day in each ticker's date range, forward-filling the close."""
    days_covered = F.coalesce(
        F.datediff(F.lead("date").over(series_window()), "date"), F.lit(1)
    )
    is_filled = F.col("age") > 0
    return (
        prices.withColumn("days_covered", days_covered)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_covered") - 1)))
        .select(
            "ticker",
            F.date_add("date", "age").alias("date"),
            F.col("date").alias("source_date"),
            "close",
            F.when(is_filled, 0).otherwise(F.col("volume")).alias("volume"),
            is_filled.alias("filled"),
        )
    )


def unusual_moves(prices: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return days whose absolute return or volume exceeds ``threshold`` times its rolling baseline.

    The baseline comes from the ticker's previous row, so a move does not inflate its own baseline.
    """
    window = series_window()
    baselines = {
        "usual_move": F.lag("volatility_30").over(window),
        "usual_volume": F.lag("volume_avg_30").over(window),
    }
    scores = {
        "return_score": ratio_to_positive(
            F.col("daily_return_pct"), F.col("usual_move")
        ),
        "volume_ratio": ratio_to_positive(F.col("volume"), F.col("usual_volume")),
    }
    price_spike = F.abs("return_score") > threshold
    volume_spike = F.col("volume_ratio") > threshold
    kind = (
        F.when(price_spike & volume_spike, "both")
        .when(price_spike, "price")
        .when(volume_spike, "volume")
    )
    return (
        with_metrics(prices)
        .withColumns(baselines)
        .withColumns(scores)
        .select(*BAR_KEY, "daily_return_pct", *scores, kind.alias("kind"))
        .filter(F.isnotnull("kind"))
    )


def fit_trend_lines(prices: DataFrame, as_of: date, min_rows: int = 3) -> DataFrame:
    """Fit a least-squares line to each ticker's closes: slope per day, intercept at ``as_of``."""
    day_offset = F.datediff("date", F.lit(as_of))
    is_flat = F.min("close") == F.max("close")
    covariance = F.covar_pop("close", day_offset)
    slope = F.try_divide(covariance, F.var_pop(day_offset))
    intercept = F.avg("close") - slope * F.avg(day_offset)
    r_squared = F.try_divide(slope * covariance, F.var_pop("close"))
    return (
        prices.groupBy("ticker")
        .agg(
            F.count("*").alias("n_rows"),
            F.when(is_flat, 0.0).otherwise(slope).alias("slope"),
            F.when(is_flat, F.min("close")).otherwise(intercept).alias("intercept"),
            F.when(~is_flat, r_squared).alias("r_squared"),
        )
        .filter(F.col("n_rows") >= min_rows)
    )
