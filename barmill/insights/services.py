"""Batch generation of market summaries, answers to questions and ticker deep dives.

Responses are saved incrementally, so a failed call does not discard the successful ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.insights import prompts
from barmill.insights.contexts import CONTEXT_HEADING, format_history_tables
from barmill.insights.inference import Model
from barmill.insights.prompts import DEEP_DIVE, QUESTION, SUMMARY, with_prompt
from barmill.insights.requests import (
    deep_dives,
    filter_requested_tickers,
    get_distinct_questions,
)
from barmill.jobs.batch_inference import with_saved_responses
from barmill.operators.joins import lookup_join, salted_join


def summarize_markets(contexts: DataFrame, model: Model = Model()) -> DataFrame:
    """Generate a market summary from each watchlist's context."""
    prompts_df = with_prompt(
        contexts, SUMMARY, prompts.summary_prompt(F.col("context"))
    )
    return with_saved_responses(prompts_df, model)


def answer_questions(
    requests: DataFrame, contexts: DataFrame, model: Model = Model()
) -> DataFrame:
    """Answer each question from its watchlist's context, treating unknown watchlists as empty."""
    questions = get_distinct_questions(requests)
    enriched = salted_join(
        questions, contexts, ["watchlist_id"], spread_by=["request_id"], how="left"
    )
    context = F.coalesce("context", F.lit(CONTEXT_HEADING)).alias("context")
    prompt = prompts.question_prompt(F.col("context"), F.col("question"))
    return with_saved_responses(
        with_prompt(enriched.select(*questions.columns, context), QUESTION, prompt),
        model,
    )


def analyze_tickers(
    requests: DataFrame, recent: DataFrame, model: Model = Model()
) -> DataFrame:
    """Analyze each requested ticker's recent Gold rows.

    The model is called once per ticker, regardless of the number of requests. A ticker without
    recent rows gets a ``message`` instead, with no model call.
    """
    deep_dive_requests = deep_dives(requests).select("request_id", "ticker")
    histories = format_history_tables(filter_requested_tickers(recent, requests))
    prompt = prompts.deep_dive_prompt(F.col("ticker"), F.col("history"))
    analyses = with_saved_responses(with_prompt(histories, DEEP_DIVE, prompt), model)
    message = F.when(F.isnull("history"), prompts.no_data_message(F.col("ticker")))
    return (
        lookup_join(
            deep_dive_requests,
            analyses,
            ["ticker"],
            spread_by=["request_id"],
            how="left",
        )
        .select("request_id", *analyses.columns, message.alias("message"))
        .fillna({"n_rows": 0})
    )
