"""Quote sources that load bars from a feed table or fetch them per ticker from a provider."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.times import as_utc, is_outage_active
from barmill.runtime import checkpoint, pickle_modules_by_value, get_task_slots
from barmill.schemas import BRONZE_NUMBER_COLUMNS, QUOTE_SCHEMA, normalized

pickle_modules_by_value(__name__, normalized.__module__)

_QUOTE_COLUMNS = (
    "quote_id",
    "ticker",
    "trade_date",
    "utc_offset",
    *BRONZE_NUMBER_COLUMNS,
)
_FETCHED_COLUMNS = [*_QUOTE_COLUMNS, "error"]


@dataclass(frozen=True)
class FetchResult:
    """Fetched ``quotes`` in the feed schema, plus a ``ticker`` and ``error`` row per failure."""

    quotes: DataFrame
    failures: DataFrame


class QuoteSource(Protocol):
    def deliver(self, requests: DataFrame, run_time: datetime) -> FetchResult:
        """Return at least the bars after the ``start`` date for each requested ``ticker``."""


class QuoteClient(Protocol):
    def history(self, ticker: str, start: date, end: date) -> pd.DataFrame:
        """Return daily bars in ``(start, end]``. A start of ``date.min`` requests the full history.

        The result has a ``Date`` index or column in the exchange's time zone. Column names may use
        any case and contain spaces. An exception fails only this ticker.
        """


@dataclass(frozen=True)
class FeedSource:
    """Reads bars from a bulk feed. Tickers with an active outage are reported as failures."""

    feed: DataFrame
    outages: DataFrame

    def deliver(self, requests: DataFrame, run_time: datetime) -> FetchResult:
        failures = (
            self.outages.where(is_outage_active(F.lit(as_utc(run_time))))
            .groupBy("ticker")
            .agg(F.min("message").alias("error"))
        )
        return FetchResult(self.feed, failures)


@dataclass(frozen=True)
class ProviderSource:
    """Fetches bars on the executors using ``parallelism`` clients (one per core by default)."""

    connect: Callable[[], QuoteClient]
    parallelism: int | None = None

    def deliver(self, requests: DataFrame, run_time: datetime) -> FetchResult:
        """Call the provider once per ticker, using the longest lookback any watchlist requests."""
        ticker_requests = (
            requests.where(F.isnotnull("start"))
            .groupBy("ticker")
            .agg(F.min("start").alias("start"))
            .repartition(
                self.parallelism or get_task_slots(requests.sparkSession), "ticker"
            )
        )
        fetch = partial(_fetch_all, self.connect, as_utc(run_time).date())
        # Checkpoint eagerly so that the report and the snapshot use the same provider responses.
        fetched_df = checkpoint(
            ticker_requests.mapInPandas(fetch, f"{QUOTE_SCHEMA}, error STRING")
        )
        return FetchResult(
            quotes=fetched_df.where(F.isnull("error")).drop("error"),
            failures=fetched_df.where(F.isnotnull("error")).select("ticker", "error"),
        )


def union_feeds_by_name(feed: DataFrame, *other_feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, keeping duplicates and filling missing columns with nulls."""
    for other_feed in other_feeds:
        feed = feed.unionByName(other_feed, allowMissingColumns=True)
    return feed


def _fetch_all(
    connect: Callable[[], QuoteClient], end: date, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    client = connect()
    for batch in batches:
        for ticker, start in zip(batch["ticker"], batch["start"]):
            try:
                result = _to_quotes(client.history(ticker, start, end))
            except Exception as error:
                result = pd.DataFrame({"error": [f"{type(error).__name__}: {error}"]})
            if not result.empty:
                missing_columns = dict.fromkeys(
                    set(_FETCHED_COLUMNS) - set(result.columns)
                )
                yield result.assign(**missing_columns).assign(ticker=ticker)[
                    _FETCHED_COLUMNS
                ]


def _to_quotes(history: pd.DataFrame) -> pd.DataFrame:
    if history.empty:
        return history
    bars = history.reset_index().rename(columns=lambda name: normalized(str(name)))
    timestamps = [pd.Timestamp(value) for value in bars["date"]]
    numeric_df = bars.reindex(columns=list(BRONZE_NUMBER_COLUMNS)).astype("float64")
    return numeric_df.astype({"volume": "Int64"}).assign(
        quote_id=range(len(bars)),
        trade_date=[ts.date() for ts in timestamps],
        utc_offset=[
            (ts.utcoffset() or timedelta()) // timedelta(minutes=1) for ts in timestamps
        ],
    )
