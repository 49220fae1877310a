"""Validate the prices and percentages in a model's response against the values in its prompt.

Each figure is attributed to the last ticker mentioned before it. It is supported if that ticker's
section of the prompt contains a value with the same unit that rounds to it, including the sign.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.numeric import HALF_TOLERANCE
from barmill.insights.prompts import DEEP_DIVE, QUESTION, SUMMARY
from barmill.insights.requests import SYMBOL_PATTERN, symbol_in
from barmill.operators.joins import lookup_join
from barmill.sources.watchlists import members

# (money columns, percentage columns) shown in metric cards and history tables.
CARD_COLUMNS_BY_UNIT = (
    ("latest_close", "latest_ma7", "latest_ma30"),
    ("avg_daily_return", "latest_volatility"),
)
HISTORY_COLUMNS_BY_UNIT = (
    ("close", "ma_7", "ma_30"),
    ("daily_return_pct", "volatility_30"),
)

_UNICODE_MINUS = "−"
# A hyphen after a digit or percent sign is a range separator, not a minus sign.
_SIGN_PATTERN = rf"(?:(?<![0-9%])[-+{_UNICODE_MINUS}])?"
_INTEGER_PATTERN = r"[0-9]++(?:,[0-9]{3})*+"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?+"
FIGURE_PATTERN = rf"{_SIGN_PATTERN}(?:\${_NUMBER_PATTERN}|{_NUMBER_PATTERN}%)"
FIGURE_OR_DECIMAL_PATTERN = rf"{_SIGN_PATTERN}(?:\${_NUMBER_PATTERN}|{_NUMBER_PATTERN}%|{_INTEGER_PATTERN}\.[0-9]++)"


def check_figures(
    replies_df: DataFrame,
    watchlists_df: DataFrame,
    summary_df: DataFrame,
    recent_df: DataFrame,
    pattern: str = FIGURE_PATTERN,
) -> DataFrame:
    """Return ``figure``, ``ticker`` and ``supported`` for each ``reply_id`` and ``figure_no``.

    ``replies_df`` has one row per ``reply_id``, with the ``response`` and its request's ``kind``,
    ``watchlist_id`` and ``ticker``. A number without a unit can match a price or a percentage.
    """
    kind = F.col("kind")
    ticker = F.col("ticker")
    figure = F.col("figure")
    figures_df = _attribute_figures_to_tickers(
        replies_df, summary_df.select("ticker"), pattern
    )
    members_df = members(watchlists_df).withColumn("is_listed", F.lit(True))
    context_type = F.when(
        (kind == DEEP_DIVE) & (ticker == F.col("subject")), "history"
    ).when(kind.isin(SUMMARY, QUESTION) & F.col("is_listed"), "card")
    reference_df = _collect_reference_values(
        summary_df, "card", *CARD_COLUMNS_BY_UNIT
    ).union(_collect_reference_values(recent_df, "history", *HISTORY_COLUMNS_BY_UNIT))
    join_options = {"spread_by": ["reply_id"], "how": "left"}
    enriched_df = lookup_join(
        figures_df, members_df, ["watchlist_id", "ticker"], **join_options
    )
    enriched_df = enriched_df.withColumn("shown_as", context_type)
    joined_df = lookup_join(
        enriched_df, reference_df, ["ticker", "shown_as"], **join_options
    )

    value = F.translate(figure, f"{_UNICODE_MINUS}$%,", "-").cast("double")
    decimals = F.length(F.regexp_extract(figure, r"\.([0-9]+)", 1))
    tolerance = 0.5 * F.pow(10.0, -decimals) + HALF_TOLERANCE
    reference_values = (
        F.when(figure.contains("$"), F.col("money"))
        .when(figure.contains("%"), F.col("percent"))
        .otherwise(F.concat("money", "percent"))
    )
    has_match = F.exists(
        reference_values, lambda reference: F.abs(reference - value) <= tolerance
    )
    supported = has_match.eqNullSafe(True).alias("supported")
    return joined_df.select("reply_id", "figure_no", "figure", "ticker", supported)


def _collect_reference_values(
    df: DataFrame,
    context_type: str,
    money_columns: Sequence[str],
    percent_columns: Sequence[str],
) -> DataFrame:
    return df.groupBy("ticker").agg(
        F.lit(context_type).alias("shown_as"),
        F.flatten(F.collect_list(F.array(*money_columns))).alias("money"),
        F.flatten(F.collect_list(F.array(*percent_columns))).alias("percent"),
    )


def _attribute_figures_to_tickers(
    replies_df: DataFrame, tickers_df: DataFrame, pattern: str
) -> DataFrame:
    """Attribute each figure to the preceding ticker mention, or else the deep dive's subject.

    Figures and mentions can overlap, so they are extracted separately and merged by position.
    """
    is_figure = F.col("is_figure")
    text = F.col("text")
    match_window = Window.partitionBy("reply_id", "is_figure").orderBy("index")
    start_offset = F.sum(F.col("gap") + F.length(text)).over(match_window) - F.length(
        text
    )
    matches_df = replies_df.select(
        "reply_id",
        "kind",
        "watchlist_id",
        F.when(F.col("kind") == DEEP_DIVE, F.col("ticker")).alias("subject"),
        F.inline(
            F.concat(
                _extract_matches(pattern, True), _extract_matches(SYMBOL_PATTERN, False)
            )
        ),
    ).withColumns(
        {"start": start_offset, "symbol": F.when(~is_figure, symbol_in(text))}
    )
    symbols_df = tickers_df.filter(F.col("ticker") != "").select(
        "ticker", F.col("ticker").alias("symbol")
    )

    cumulative_window = (
        Window.partitionBy("reply_id")
        .orderBy("start", F.desc("is_figure"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    attribution_columns = {
        "ticker": F.coalesce(
            F.last("ticker", ignorenulls=True).over(cumulative_window), "subject"
        ),
        "figure_no": F.count_if(is_figure).over(cumulative_window).cast("int"),
        "figure": text,
    }
    return (
        lookup_join(
            matches_df, symbols_df, ["symbol"], spread_by=["reply_id"], how="left"
        )
        .filter(is_figure | F.isnotnull("ticker"))
        .withColumns(attribution_columns)
        .filter(is_figure)
    )


def _extract_matches(pattern: str, is_figure: bool) -> Column:
    """Extract each match in the response, with its ``gap`` in characters from the previous one."""
    matches = F.regexp_extract_all("response", F.lit(pattern), 0)
    pairs = F.arrays_zip(
        matches.alias("text"), F.split("response", pattern).alias("before")
    )
    return F.transform(
        F.filter(pairs, lambda pair: pair.text.isNotNull()),
        lambda pair, index: F.struct(
            F.lit(is_figure).alias("is_figure"),
            index.alias("index"),
            F.length(pair.before).alias("gap"),
            pair.text.alias("text"),
        ),
    )
