"""Cross-ticker analytics: breadth, volatility ranks, signal quality, baskets and index beta."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.numeric import percent_change
from barmill.operators.joins import fan_out_join
from barmill.operators.medians import exact_median
from barmill.operators.metrics import (
    LONG_WINDOW_ROWS,
    daily_returns,
    series_window,
    expanding_window,
    trend_signal,
    with_returns,
)
from barmill.operators.ranking import with_rank
from barmill.runtime import cached, checkpoint
from barmill.schemas import BAR_KEY
from barmill.sources.watchlists import members

MIN_COMMON_DAYS = 30


def market_breadth(gold: DataFrame) -> DataFrame:
    """Compute daily advancing, declining and bullish ticker counts and the advance-decline line."""
    daily_return = F.col("daily_return_pct")
    returns = gold.select(
        "date", daily_return, (trend_signal() == "Bullish").alias("is_bullish")
    )
    with cached(returns):
        counts = returns.groupBy("date").agg(
            F.count("*").alias("n_tickers"),
            F.count_if(daily_return > 0).alias("n_up"),
            F.count_if(daily_return < 0).alias("n_down"),
            F.count_if(daily_return == 0).alias("n_flat"),
            F.count_if("is_bullish").alias("n_bullish"),
        )
        medians = exact_median(returns, ["date"], "daily_return_pct")
        daily_stats = checkpoint(counts.join(medians, "date", "left"))
    # An unpartitioned window is safe here because there is only one row per calendar day.
    advance_decline = F.sum(F.col("n_up") - F.col("n_down")).over(
        expanding_window(Window.orderBy("date"))
    )
    return daily_stats.withColumnRenamed("median", "median_return").withColumn(
        "advance_decline", advance_decline
    )


def signal_forward_returns(
    gold: DataFrame, horizons: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Summarize forward returns across all tickers by trend signal and horizon (in rows).

    Rows are included only once both moving averages have a full window.
    """
    window = series_window()
    future_closes = {
        f"close_after_{horizon}": F.lead("close", horizon).over(window)
        for horizon in horizons
    }
    return_structs = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            percent_change(F.col(name), F.col("close")).alias("forward"),
        )
        for horizon, name in zip(horizons, future_closes)
    ]
    forward_returns = (
        gold.withColumns({"row_no": F.row_number().over(window), **future_closes})
        .filter(F.col("row_no") >= LONG_WINDOW_ROWS)
        .select(trend_signal().alias("trend"), F.inline(F.array(*return_structs)))
        .filter(F.isnotnull("forward"))
    )
    group_keys = ["trend", "horizon"]
    with cached(forward_returns):
        stats = forward_returns.groupBy(*group_keys).agg(
            F.count("*").alias("n_rows"),
            F.avg("forward").alias("mean_return"),
            (F.count_if(F.col("forward") > 0) / F.count("*")).alias("hit_rate"),
        )
        report = checkpoint(
            stats.join(exact_median(forward_returns, group_keys, "forward"), group_keys)
        )
    median = F.col("median").alias("median_return")
    return report.select(*group_keys, "n_rows", "mean_return", median, "hit_rate")


def rank_by_volatility(gold: DataFrame) -> DataFrame:
    """Rank each day's tickers by descending volatility, with the change from the previous rank."""
    volatilities = checkpoint(
        gold.select(*BAR_KEY, "volatility_30").filter(F.isnotnull("volatility_30"))
    )
    ranked = with_rank(
        volatilities,
        "volatility_30",
        rank="risk_rank",
        share="risk_percentile",
        by=["date"],
    )
    previous_rank = F.lag("risk_rank").over(series_window())
    return ranked.withColumn("rank_change", F.col("risk_rank") - previous_rank)


def watchlist_performance(
    watchlists: DataFrame, prices: DataFrame, index_ticker: str
) -> DataFrame:
    """Compute each watchlist's equal-weighted return, base-100 level and excess over the index."""
    member_returns = fan_out_join(
        members(watchlists),
        daily_returns(prices),
        ["ticker"],
        spread_by=["watchlist_id"],
    )
    baskets = member_returns.groupBy("watchlist_id", "date").agg(
        F.count("*").alias("n_members"), F.avg("return_pct").alias("return_pct")
    )
    cumulative_window = expanding_window(
        Window.partitionBy("watchlist_id").orderBy("date")
    )
    return baskets.join(_index_returns(prices, index_ticker), "date", "left").select(
        *baskets.columns,
        (100 * F.product(1 + F.col("return_pct") / 100).over(cumulative_window)).alias(
            "level"
        ),
        (F.col("return_pct") - F.col("index_return")).alias("excess_pct"),
    )


def index_beta(
    prices: DataFrame, index_ticker: str, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Regress each ticker's daily returns on the index returns to get beta, alpha and correlation.

    All three are null with fewer than ``min_days`` overlapping days, or if the index return is
    constant over those days.
    """
    ticker_return = F.when(F.isnotnull("index_return"), F.col("return_pct"))
    index_return = F.when(F.isnotnull("return_pct"), F.col("index_return"))
    moments = (
        with_returns(prices)
        .join(_index_returns(prices, index_ticker), "date", "left")
        .groupBy("ticker")
        .agg(
            F.count(ticker_return).alias("n_days"),
            F.avg(ticker_return).alias("own_mean"),
            F.avg(index_return).alias("market_mean"),
            F.var_pop(ticker_return).alias("own_variance"),
            F.var_pop(index_return).alias("market_variance"),
            F.covar_pop(ticker_return, index_return).alias("covariance"),
            (F.min(ticker_return) < F.max(ticker_return)).alias("own_varies"),
            (F.min(index_return) < F.max(index_return)).alias("market_varies"),
        )
    )
    is_index = F.col("ticker") == index_ticker
    covariance = F.col("covariance")
    ticker_varies = F.col("own_varies")
    slope = F.try_divide(covariance, "market_variance")
    pearson = F.try_divide(
        covariance, F.sqrt(F.col("own_variance") * F.col("market_variance"))
    )
    beta = F.when(is_index, 1.0).when(ticker_varies, slope).otherwise(0.0)
    fit_stats = {
        "beta": beta,
        "alpha": F.col("own_mean") - beta * F.col("market_mean"),
        "correlation": F.when(is_index, 1.0).when(ticker_varies, pearson),
    }
    can_fit = (F.col("n_days") >= min_days) & F.col("market_varies")
    return moments.select(
        "ticker",
        "n_days",
        *(F.when(can_fit, stat).alias(name) for name, stat in fit_stats.items()),
    )


def _index_returns(prices: DataFrame, index_ticker: str) -> DataFrame:
    """Return the index's daily returns, which are safe to broadcast (at most one row per day)."""
    returns = daily_returns(prices.filter(F.col("ticker") == index_ticker))
    return F.broadcast(
        returns.select("date", F.col("return_pct").alias("index_return"))
    )
