"""Reports on the Gold table: summaries, rankings and filtered views."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.numeric import round_half_away
from barmill.operators.joins import salted_join
from barmill.operators.metrics import (
    METRIC_DECIMALS,
    latest_first_window,
    series_window,
    trend_signal,
)
from barmill.operators.ranking import with_global_position
from barmill.runtime import checkpoint
from barmill.sources.watchlists import members

REPORT_DECIMALS = 3
RECENT_DAYS = 30
RECENT_COLUMNS = (
    "ticker",
    "date",
    "close",
    "daily_return_pct",
    "ma_7",
    "ma_30",
    "volatility_30",
)
MOVER_COLUMNS = ("ticker", "avg_return", "volatility", "latest_close")

# Maps each summary column to its source column in the Gold table.
_SUMMARY_SOURCES = {
    "latest_close": "close",
    "latest_ma7": "ma_7",
    "latest_ma30": "ma_30",
    "latest_volatility": "volatility_30",
    "latest_volume_avg": "volume_avg_30",
}


def peak_summary(gold: DataFrame) -> DataFrame:
    """Return one row per ticker, with each ``latest_*`` column set to that metric's all-time high.

    The trend therefore compares two peaks that may fall on different days. For the values as of
    the latest date, use :func:`current_summary`.
    """
    return _summarize_by_ticker(
        gold, {name: F.max(source) for name, source in _SUMMARY_SOURCES.items()}
    )


def current_summary(gold: DataFrame) -> DataFrame:
    """Return one row per ticker, with the ``latest_*`` metrics and trend from its latest row."""
    latest_metrics = {
        name: F.max_by(source, "date") for name, source in _SUMMARY_SOURCES.items()
    }
    return _summarize_by_ticker(gold, latest_metrics)


def rank_by_return(
    report: DataFrame, return_col: str = "avg_daily_return"
) -> DataFrame:
    """Add ``position`` by descending mean return, with nulls last and ties broken by ticker."""
    return with_global_position(report, F.desc_nulls_last(return_col), "ticker")


def movers(gold: DataFrame) -> DataFrame:
    """Return each ticker's rounded mean return, maximum volatility and maximum close."""
    return gold.groupBy("ticker").agg(
        round_half_away(_mean_return(), REPORT_DECIMALS).alias("avg_return"),
        round_half_away(F.max("volatility_30"), REPORT_DECIMALS).alias("volatility"),
        F.max("close").alias("latest_close"),
    )


def top_and_bottom_movers(all_movers: DataFrame, n_per_side: int = 3) -> DataFrame:
    """Return the ``top`` and ``bottom`` rows of :func:`movers`, ranked per side in ``place``."""
    candidates = checkpoint(all_movers.filter(F.isnotnull("avg_return")))
    top, bottom = (
        # Apply the limit first, so the unpartitioned window only numbers the selected rows.
        candidates.orderBy(*sort_cols)
        .limit(n_per_side)
        .select(
            F.lit(side).alias("side"),
            F.row_number().over(Window.orderBy(*sort_cols)).alias("place"),
            *MOVER_COLUMNS,
        )
        for side, sort_cols in _mover_sort_orders().items()
    )
    return top.unionByName(bottom)


def top_and_bottom_movers_per_watchlist(
    all_movers: DataFrame, watchlists: DataFrame, n_per_side: int = 3
) -> DataFrame:
    """Return the :func:`top_and_bottom_movers` among the members of each watchlist."""
    candidates = salted_join(
        members(watchlists),
        all_movers.filter(F.isnotnull("avg_return")),
        ["ticker"],
        spread_by=["watchlist_id"],
    )
    score = F.when(F.col("side") == "top", -F.col("avg_return")).otherwise(
        F.col("avg_return")
    )
    rank = F.row_number().over(
        Window.partitionBy("watchlist_id", "side").orderBy(score, "ticker")
    )
    return (
        candidates.withColumn("side", F.explode(F.lit(list(_mover_sort_orders()))))
        .withColumn("place", rank)
        .filter(F.col("place") <= n_per_side)
        .select("watchlist_id", "side", "place", *MOVER_COLUMNS)
    )


def recent_cutoff_date(as_of: date, days: int = RECENT_DAYS) -> date:
    return as_of - timedelta(days=days)


def is_recent(as_of: date, days: int = RECENT_DAYS) -> Column:
    """True for rows dated on or after ``as_of`` minus ``days`` calendar days (no upper bound)."""
    return F.col("date") >= F.lit(recent_cutoff_date(as_of, days))


def filter_recent_days(
    gold: DataFrame, as_of: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Return the price metrics from ``days`` calendar days before ``as_of`` onward."""
    return gold.filter(is_recent(as_of, days)).select(*RECENT_COLUMNS)


def get_latest_rows(gold: DataFrame, n_rows: int = RECENT_DAYS) -> DataFrame:
    """Return price metrics for each ticker's last trading days; ``recency`` is 1 for the latest."""
    recency = F.row_number().over(latest_first_window())
    return gold.select(*RECENT_COLUMNS, recency.alias("recency")).filter(
        F.col("recency") <= n_rows
    )


def get_earliest_rows(df: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return each ticker's earliest rows, numbered from 1 in ``row_no``."""
    numbered = df.withColumn("row_no", F.row_number().over(series_window()))
    return numbered.filter(F.col("row_no") <= n_rows)


def return_distribution(gold: DataFrame) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of daily returns per ticker."""
    returns = F.col("daily_return_pct")
    quartiles = F.percentile(returns, [0.25, 0.5, 0.75])
    stats = {
        "mean_return": _mean_return(),
        "std_return": F.stddev_samp(returns),
        "min_return": F.min(returns),
        "p25": quartiles[0],
        "p50": quartiles[1],
        "p75": quartiles[2],
        "max_return": F.max(returns),
    }
    return gold.groupBy("ticker").agg(
        F.count(returns).alias("n_returns"),
        *(
            round_half_away(expr, REPORT_DECIMALS).alias(name)
            for name, expr in stats.items()
        ),
    )


def _summarize_by_ticker(gold: DataFrame, agg_exprs: dict[str, Column]) -> DataFrame:
    close, *other_metrics = (expr.alias(name) for name, expr in agg_exprs.items())
    return (
        gold.groupBy("ticker")
        .agg(
            F.max("date").alias("latest_date"),
            close,
            _mean_return().alias("avg_daily_return"),
            *other_metrics,
        )
        .withColumn("trend", trend_signal("latest_ma7", "latest_ma30"))
    )


def _mean_return() -> Column:
    # Scale to whole numbers before summing so the mean does not depend on row order. Tickers with
    # equal means then tie exactly, and rankings do not change with the partitioning.
    scale = 10.0**METRIC_DECIMALS
    return F.avg(F.rint(F.col("daily_return_pct") * scale)) / scale


def _mover_sort_orders() -> dict[str, tuple[Column, Column]]:
    return {
        "top": (F.desc("avg_return"), F.asc("ticker")),
        "bottom": (F.asc("avg_return"), F.asc("ticker")),
    }
