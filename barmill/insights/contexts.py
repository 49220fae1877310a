"""Format metrics as prompt text: metric cards, watchlist contexts and history tables."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions import text
from barmill.operators.joins import salted_join
from barmill.operators.metrics import METRIC_DECIMALS
from barmill.sources.watchlists import distinct_tickers

# Fixed layout for contexts and cards. Each card line has a label, summary column and formatter.
RULE_WIDTH = 40
LABEL_WIDTH = 16
CONTEXT_HEADING = "LATEST STOCK METRICS SUMMARY\n" + "=" * RULE_WIDTH
CARD_LINES = (
    ("Ticker", "ticker", None),
    ("Latest Close", "latest_close", text.money),
    ("Avg Daily Return", "avg_daily_return", text.percent),
    ("MA7  (short)", "latest_ma7", text.money),
    ("MA30 (long)", "latest_ma30", text.money),
    ("Volatility (30d)", "latest_volatility", text.percent),
    ("Avg Volume (30d)", "latest_volume_avg", text.whole_number),
    ("Trend Signal", "trend", None),
)

HISTORY_NUMERIC_COLUMNS = (
    "close",
    "daily_return_pct",
    "ma_7",
    "ma_30",
    "volatility_30",
)


@cache
def metric_card() -> Column:
    """Format a ticker summary row as labelled lines between a blank line and a separator."""
    parts = []
    for label, column, formatter in CARD_LINES:
        parts.append(F.lit(f"\n{label:<{LABEL_WIDTH}}: "))
        parts.append(formatter(F.col(column)) if formatter else F.col(column))
    return F.concat(*parts, F.lit("\n" + "-" * RULE_WIDTH))


def sortable_card() -> Column:
    """Build a ``card`` struct for a summary row that sorts by mean return, highest first."""
    mean_return = F.col("avg_daily_return")
    sort_key = (mean_return.isNull(), -mean_return, "ticker")
    return F.struct(*sort_key, metric_card().alias("text")).alias("card")


def aggregate_cards() -> Column:
    """Aggregate a bounded group of :func:`sortable_card` values into a ``context`` string."""
    cards = F.sort_array(F.collect_list("card"))["text"]
    return F.concat_ws("\n", F.lit(CONTEXT_HEADING), cards).alias("context")


def join_watchlist_members(watchlists_df: DataFrame, ticker_df: DataFrame) -> DataFrame:
    """Left join watchlist members to per-ticker rows. Unknown tickers and empty lists get nulls."""
    members_df = watchlists_df.select(
        "watchlist_id", F.explode_outer(distinct_tickers()).alias("ticker")
    )
    return salted_join(
        members_df, ticker_df, ["ticker"], spread_by=["watchlist_id"], how="left"
    )


def build_watchlist_contexts(
    watchlists_df: DataFrame, summary_df: DataFrame
) -> DataFrame:
    """Build each watchlist's context: a heading and known tickers' cards by descending mean return.

    Each card is rendered once per ticker. A context has at most one card per watchlist entry, so
    its size is bounded by that watchlist row and does not grow with the ticker universe.
    """
    return (
        join_watchlist_members(
            watchlists_df, summary_df.select("ticker", sortable_card())
        )
        .groupBy("watchlist_id")
        .agg(F.count("card").alias("n_tickers"), aggregate_cards())
    )


def format_history_tables(recent_df: DataFrame) -> DataFrame:
    """Format each ticker's recent Gold rows as a text table with columns sized to fit."""
    cells = {
        "date": F.col("date").cast("string"),
        **{
            name: text.format_decimal(F.col(name), METRIC_DECIMALS)
            for name in HISTORY_NUMERIC_COLUMNS
        },
    }
    ticker_window = Window.partitionBy("ticker")
    widths = {
        f"{name}_width": F.greatest(
            F.max(F.length(name)).over(ticker_window), F.lit(len(name))
        )
        for name in cells
    }
    header, line = (
        F.concat_ws(
            "  ",
            *(F.lpad(to_column(name), F.col(f"{name}_width"), " ") for name in cells),
        )
        for to_column in (F.lit, F.col)
    )
    lines = F.sort_array(F.collect_list(F.struct("day", line.alias("text"))))["text"]
    return (
        recent_df.withColumns({"day": F.col("date"), **cells})
        .withColumns(widths)
        .groupBy("ticker", *widths)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.concat_ws("\n", header, lines).alias("history"),
        )
        .drop(*widths)
    )
