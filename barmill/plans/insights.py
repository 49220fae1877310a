"""Queries that generate insights with a language model.

Queries use the ``model`` argument if provided, then fall back to the server configured on the Spark
session, and finally to the stub model.
"""

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.insights import contexts, requests, services, universe
from barmill.insights.clients import DigestClient
from barmill.insights.figures import check_figures
from barmill.insights.inference import Model, resolve_model
from barmill.insights.narratives import generate_narratives
from barmill.insights.prompts import QUESTION, MAX_TOKENS_BY_KIND
from barmill.jobs.batch_inference import run_batch
from barmill.jobs.progress import Milestone, Stopped, stop_at
from barmill.operators.joins import salted_join
from barmill.operators.metrics import compute_metrics_since
from barmill.operators.reports import RECENT_COLUMNS, recent_cutoff_date, peak_summary
from barmill.plans.inputs import AS_OF, compute_stored_metrics, stored_prices
from barmill.runtime import checkpoint
from barmill.sources import warehouse
from barmill.sources.datasets import read_input

# Stub model with a low prompt length limit, so the recovery test also covers failed calls.
RECOVERY_TEST_MODEL = Model(
    connect=partial(DigestClient, max_prompt_length=4000),
    system_message="You are a market analyst.",
)


def metric_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ticker's summary as a labelled text card."""
    return _build_ticker_summary(spark, data_dir).select(
        "ticker", contexts.metric_card().alias("card")
    )


def market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each watchlist's metric cards into its prompt context."""
    watchlists = read_input(spark, data_dir, "watchlists")
    return contexts.build_watchlist_contexts(
        watchlists, _build_ticker_summary(spark, data_dir)
    )


def history_text(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Format each ticker's last 30 calendar days of metrics as an aligned text table."""
    return contexts.format_history_tables(_get_recent_metrics(spark, data_dir, as_of))


def ticker_slice(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the last 30 calendar days of metrics for each ticker with a deep-dive request."""
    return requests.filter_requested_tickers(
        _get_recent_metrics(spark, data_dir, as_of), _requests(spark, data_dir)
    )


def market_summary(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Generate a market summary for each watchlist."""
    return services.summarize_markets(
        market_context(spark, data_dir), resolve_model(spark, model)
    )


def question_answers(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Answer each question using the metrics for the request's watchlist."""
    return services.answer_questions(
        _requests(spark, data_dir),
        market_context(spark, data_dir),
        resolve_model(spark, model),
    )


def ticker_deep_dive(
    spark: SparkSession, data_dir: str, model: Model | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Analyze the last 30 calendar days of metrics for each requested ticker."""
    return services.analyze_tickers(
        _requests(spark, data_dir),
        _get_recent_metrics(spark, data_dir, as_of),
        resolve_model(spark, model),
    )


def insight_narratives(
    spark: SparkSession, data_dir: str, model: Model | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Generate a narrative for each request.

    Uses a real model's response if its figures pass validation, and otherwise falls back to a
    digest or no narrative.
    """
    return generate_narratives(
        _requests(spark, data_dir),
        read_input(spark, data_dir, "watchlists"),
        _build_ticker_summary(spark, data_dir),
        _get_recent_metrics(spark, data_dir, as_of),
        model or Model.from_session(spark),
    )


def universe_summary(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    size: int = universe.GROUP_SIZE,
) -> DataFrame:
    """Summarize all tickers in small groups, then merge the summaries hierarchically into one."""
    gold = compute_stored_metrics(spark, data_dir)
    return universe.summarize_universe(gold, resolve_model(spark, model), size)


def universe_answers(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Answer each question using the summary of all tickers and the relevant metric cards."""
    questions = requests.get_distinct_questions(_requests(spark, data_dir))
    gold = compute_stored_metrics(spark, data_dir)
    return universe.answer_about_universe(questions, gold, resolve_model(spark, model))


def reply_figure_check(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Check each price and percentage in the logged replies against its ticker's prompt data."""
    replies = (
        read_input(spark, data_dir, "model_replies")
        .dropna(subset="response")
        .distinct()
    )
    request_metadata = _requests(spark, data_dir).select(
        "request_id", "kind", "watchlist_id", "ticker"
    )
    return check_figures(
        salted_join(
            replies,
            request_metadata.distinct(),
            ["request_id"],
            spread_by=["reply_id"],
            how="left",
        ),
        read_input(spark, data_dir, "watchlists"),
        checkpoint(_build_ticker_summary(spark, data_dir)),
        _get_recent_metrics(spark, data_dir, as_of),
    )


def batch_inference_resume(
    spark: SparkSession, data_dir: str, model: Model = RECOVERY_TEST_MODEL
) -> DataFrame:
    """Test recovery: run inference on all questions, stop after saving some replies, and resume."""
    prompts = requests.get_distinct_questions(_requests(spark, data_dir)).withColumns(
        {"prompt": F.col("question"), "max_tokens": F.lit(MAX_TOKENS_BY_KIND[QUESTION])}
    )
    table = f"{warehouse.create_scratch_database(spark)}.replies"
    with suppress(Stopped):
        run_batch(prompts, model, table, on_progress=stop_at(Milestone.REPLIES_SAVED))
    run_batch(prompts, model, table)
    return warehouse.read(spark, table).drop("error")


def question_ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers mentioned in each question, with their latest closing price."""
    return requests.ticker_mentions(
        _requests(spark, data_dir), stored_prices(spark, data_dir)
    )


def request_asof_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics as of the time of each deep-dive request."""
    gold = compute_stored_metrics(spark, data_dir)
    return requests.metrics_as_of_request(_requests(spark, data_dir), gold)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "insight_requests")


def _build_ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_summary(compute_stored_metrics(spark, data_dir))


def _get_recent_metrics(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    recent_metrics = compute_metrics_since(
        stored_prices(spark, data_dir), recent_cutoff_date(as_of)
    )
    return recent_metrics.select(*RECENT_COLUMNS)
