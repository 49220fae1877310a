"""Join watchlist entries with the bars fetched from a quote source."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.numeric import clip, nan_to_null
from barmill.functions.times import (
    as_utc,
    format_local_midnight,
    format_utc_time,
    lookback_start,
    period_start_day,
)
from barmill.operators.joins import (
    BROADCAST_BYTES,
    fan_out_join,
    lookup_join,
    salted_join,
    size_in_bytes,
)
from barmill.runtime import checkpoint
from barmill.schemas import BRONZE_COLUMNS, BRONZE_NUMBER_COLUMNS, LINE_ORDER_COLUMNS
from barmill.sources.quotes import FetchResult
from barmill.sources.watchlists import entries

_ENTRY_KEY = ("watchlist_id", "entry_no")


def build_fetch_requests(
    watchlists: DataFrame, run_time: datetime, period: str | None = None
) -> DataFrame:
    """Build one request per watchlist entry for the date range ``(start, end]``.

    ``start`` is null if the lookback cannot be parsed. ``period`` overrides every lookback.
    """
    end = as_utc(run_time).date()
    default_start = lookback_start(F.col("lookback"), end)
    start = default_start if period is None else period_start_day(period, end)
    return (
        entries(watchlists)
        .withColumns({"start": start, "end": F.lit(end)})
        .drop("lookback")
    )


def compute_fetch_outcomes(requests: DataFrame, fetch_result: FetchResult) -> DataFrame:
    """Return the fetch status and bar count for each distinct ticker and period.

    ``status`` is ``ok``, ``empty`` or ``failed``. ``n_entries`` counts the requesting entries.
    """
    periods = _distinct_periods(requests)
    quotes = fetch_result.quotes.select("quote_id", "ticker", "trade_date")
    bar_counts = (
        lookup_join(quotes, periods, ["ticker"], spread_by=["quote_id"])
        .filter(_is_in_period())
        .groupBy("ticker", "start")
        .agg(F.count("*").alias("n_bars"))
    )
    return _classify_outcomes(
        periods.join(bar_counts, ["ticker", "start"], "left"), fetch_result
    )


def estimate_fetch_outcomes(
    requests: DataFrame, fetch_result: FetchResult, run_time: datetime
) -> DataFrame:
    """Approximate :func:`compute_fetch_outcomes` without joining individual quotes.

    Only ``n_rows`` is an estimate. All periods share an end date, so a period has bars if and only
    if it contains its ticker's latest bar as of that date.
    """
    trade_date = F.col("trade_date")
    first_date = F.col("first")
    last_date = F.col("last")
    date_ranges = (
        fetch_result.quotes.filter(trade_date <= F.lit(as_utc(run_time).date()))
        .groupBy("ticker")
        .agg(
            F.min(trade_date).alias("first"),
            F.max(trade_date).alias("last"),
            F.count("*").alias("size"),
        )
    )
    coverage = F.datediff(last_date, "start") / (F.datediff(last_date, first_date) + 1)
    n_bars = F.ceil(F.col("size") * clip(coverage, 0.0, 1.0))
    periods = _distinct_periods(requests).join(date_ranges, "ticker", "left")
    return _classify_outcomes(periods.withColumn("n_bars", n_bars), fetch_result)


def join_entry_outcomes(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each watchlist entry to its row from :func:`compute_fetch_outcomes`."""
    # A struct join key is null-safe, so the null start of an unparseable lookback also matches.
    period_key = F.struct("ticker", "start").alias("period")
    return salted_join(
        requests.select(*_ENTRY_KEY, period_key),
        outcomes.select(period_key, "ticker", "status", "n_rows", "error"),
        ["period"],
        spread_by=_ENTRY_KEY,
    ).drop("period")


def join_quotes_in_period(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each watchlist entry to the quotes in its requested period."""
    valid_requests = requests.filter(F.isnotnull("start"))
    candidate_quotes = _prefilter_quotes(quotes, valid_requests)
    return fan_out_join(
        valid_requests, candidate_quotes, ["ticker"], spread_by=_ENTRY_KEY
    ).filter(_is_in_period())


def fetch_quotes(requests: DataFrame, fetch_result: FetchResult) -> DataFrame:
    """Apply :func:`join_quotes_in_period` to the entries whose fetch did not fail."""
    failed_tickers = fetch_result.failures.select(
        "ticker", F.lit(True).alias("is_down")
    )
    flagged = lookup_join(
        requests, failed_tickers, ["ticker"], spread_by=_ENTRY_KEY, how="left"
    )
    return join_quotes_in_period(
        flagged.filter(F.isnull("is_down")).drop("is_down"), fetch_result.quotes
    )


def tag_lineage(quotes: DataFrame, run_time: datetime) -> DataFrame:
    """Add Bronze's ``date`` (local midnight) and ``ingested_at``, and replace NaN with null."""
    float_columns = [name for name in BRONZE_NUMBER_COLUMNS if name != "volume"]
    return quotes.withColumns(
        {
            "date": format_local_midnight(F.col("trade_date"), F.col("utc_offset")),
            "ingested_at": F.lit(format_utc_time(run_time)),
            **{name: nan_to_null(name) for name in float_columns},
        }
    )


def build_snapshot_lines(
    requests: DataFrame, fetch_result: FetchResult, run_time: datetime
) -> DataFrame:
    """Build the raw snapshot lines for a run, including their sort columns."""
    lines = tag_lineage(fetch_quotes(requests, fetch_result), run_time)
    return lines.select(*BRONZE_COLUMNS, *LINE_ORDER_COLUMNS)


def _prefilter_quotes(quotes: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter out unrequested quotes, unless doing so would require shuffling the quotes."""
    date_bounds = F.min("start").alias("start"), F.max("end").alias("end")
    date_ranges = checkpoint(requests.groupBy("ticker").agg(*date_bounds))
    if size_in_bytes(date_ranges) > BROADCAST_BYTES:
        return quotes
    return (
        quotes.join(F.broadcast(date_ranges), "ticker")
        .filter(_is_in_period())
        .drop("start", "end")
    )


def _distinct_periods(requests: DataFrame) -> DataFrame:
    return requests.groupBy("ticker", "start", "end").agg(
        F.count("*").alias("n_entries")
    )


def _classify_outcomes(periods: DataFrame, fetch_result: FetchResult) -> DataFrame:
    is_failed = F.isnull("start") | F.isnotnull("is_down")
    outcome_columns = {
        "status": F.when(is_failed, "failed")
        .when(F.col("n_bars") > 0, "ok")
        .otherwise("empty"),
        "n_rows": F.when(is_failed, 0).otherwise(F.zeroifnull("n_bars")),
        "error": F.when(F.isnull("start"), "unreadable lookback").otherwise(
            F.col("error")
        ),
    }
    return (
        periods.join(
            fetch_result.failures.withColumn("is_down", F.lit(True)), "ticker", "left"
        )
        .withColumns(outcome_columns)
        .select("ticker", "start", "n_entries", *outcome_columns)
    )


def _is_in_period() -> Column:
    return (F.col("trade_date") > F.col("start")) & (
        F.col("trade_date") <= F.col("end")
    )
