"""Filter and deduplicate user requests, and join them to the relevant stored data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.times import utc_day
from barmill.insights.prompts import DEEP_DIVE, QUESTION
from barmill.operators.joins import (
    lookup_join,
    asof_join,
    filter_by_tickers,
    salted_join,
)
from barmill.operators.reports import RECENT_COLUMNS

# Matches a sequence of ticker symbol characters. Trailing dots and hyphens are punctuation.
SYMBOL_PATTERN = r"[A-Za-z0-9^.\-]+"
_PUNCTUATION = ".-"


def symbol_in(run: Column) -> Column:
    """Strip trailing punctuation from a ``SYMBOL_PATTERN`` match to get a candidate symbol."""
    return F.rtrim(run, F.lit(_PUNCTUATION))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, since the queue may deliver a request more than once."""
    return requests.dropDuplicates(["request_id"])


def get_distinct_questions(requests: DataFrame) -> DataFrame:
    """Return deduplicated question requests with non-null text."""
    questions = requests.filter((F.col("kind") == QUESTION) & F.isnotnull("question"))
    return deduplicate_requests(
        questions.select("request_id", "watchlist_id", "question")
    )


def deep_dives(requests: DataFrame) -> DataFrame:
    """Return deduplicated deep dive requests."""
    deep_dive_requests = requests.filter(F.col("kind") == DEEP_DIVE)
    return deduplicate_requests(
        deep_dive_requests.select("request_id", "requested_at", "ticker")
    )


def filter_requested_tickers(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep the rows whose ticker has a deep dive request."""
    return filter_by_tickers(df, requests.filter(F.col("kind") == DEEP_DIVE))


def ticker_mentions(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the mention count and latest close for each stored ticker in each question."""
    matches = F.regexp_extract_all("question", F.lit(SYMBOL_PATTERN), 0)
    tokens = (
        get_distinct_questions(requests)
        .select("request_id", F.explode(matches).alias("run"))
        .select("request_id", symbol_in(F.col("run")).alias("ticker"))
    )
    latest_prices = (
        prices.filter(F.col("ticker") != "")
        .groupBy("ticker")
        .agg(
            F.max("date").alias("latest_date"),
            F.max_by("close", "date").alias("latest_close"),
        )
    )
    return (
        lookup_join(tokens, latest_prices, ["ticker"], spread_by=["request_id"])
        .groupBy("request_id", *latest_prices.columns)
        .agg(F.count("*").alias("n_mentions"))
        .select("request_id", "ticker", "n_mentions", "latest_date", "latest_close")
    )


def metrics_as_of_request(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """Join each deep dive request to its ticker's latest metrics before the request date."""
    dated_requests = deep_dives(requests).withColumn(
        "asked_on", utc_day("requested_at")
    )
    valid_requests = dated_requests.filter(
        F.isnotnull("ticker") & F.isnotnull("asked_on")
    )
    asof_metrics = asof_join(valid_requests, gold.select(*RECENT_COLUMNS), "asked_on")
    _, _, *metric_columns = RECENT_COLUMNS
    return salted_join(
        dated_requests,
        asof_metrics,
        ["ticker", "asked_on"],
        spread_by=["request_id"],
        how="left",
    ).select(
        "request_id",
        "ticker",
        F.col("date").alias("metric_date"),
        *metric_columns,
        F.datediff("asked_on", "date").alias("age_days"),
    )
