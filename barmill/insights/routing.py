"""Route requests of all kinds to prompts using a single precomputed briefing lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.insights import prompts
from barmill.insights.contexts import CONTEXT_HEADING
from barmill.insights.prompts import DEEP_DIVE, QUESTION, SUMMARY
from barmill.operators.joins import salted_join


def watchlist_subject_key() -> Column:
    """Return a watchlist's join key for the briefing lookup."""
    return F.concat(F.lit("watchlist "), F.col("watchlist_id").cast("string"))


def ticker_subject_key() -> Column:
    """Return a ticker's join key for the briefing lookup."""
    return F.concat(F.lit("ticker "), F.col("ticker"))


def build_briefing_lookup(contexts: DataFrame, histories: DataFrame) -> DataFrame:
    """Union contexts and histories into a lookup of ``subject``, ``n_items`` and ``briefing``."""
    watchlist_briefings = contexts.select(
        watchlist_subject_key(), "n_tickers", "context"
    )
    ticker_briefings = histories.select(ticker_subject_key(), "n_rows", "history")
    return watchlist_briefings.union(ticker_briefings).toDF(
        "subject", "n_items", "briefing"
    )


def route_requests(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Assign each request a status and, if it can be answered, a prompt.

    ``status`` is ``rejected`` for an unknown kind or a question with null text, ``no_data`` for a
    deep dive without recent rows, and ``answered`` otherwise. Columns of ``lookup`` beyond those
    from :func:`build_briefing_lookup` are passed through.
    """
    kind = F.col("kind")
    question = F.col("question")
    briefing = F.col("briefing")
    subject = F.when(kind == DEEP_DIVE, ticker_subject_key()).otherwise(
        watchlist_subject_key()
    )
    status = (
        F.when(prompts.get_max_tokens(kind).isNull(), "rejected")
        .when((kind == QUESTION) & question.isNull(), "rejected")
        .when((kind == DEEP_DIVE) & briefing.isNull(), "no_data")
        .otherwise("answered")
    )
    context = F.coalesce(briefing, F.lit(CONTEXT_HEADING))
    prompt_columns = {
        "n_items": F.zeroifnull("n_items"),
        "max_tokens": prompts.get_max_tokens(kind),
        "prompt": (
            F.when(kind == SUMMARY, prompts.summary_prompt(context))
            .when(kind == QUESTION, prompts.question_prompt(context, question))
            .otherwise(prompts.deep_dive_prompt(F.col("ticker"), briefing))
        ),
    }
    is_answered = F.col("status") == "answered"
    keyed_requests = requests.withColumn("subject", subject)
    return (
        salted_join(
            keyed_requests, lookup, ["subject"], spread_by=["request_id"], how="left"
        )
        .withColumn("status", status)
        .select(
            *requests.columns,
            "status",
            *(
                F.when(is_answered, value).alias(name)
                for name, value in prompt_columns.items()
            ),
            *lookup.drop("subject", "n_items", "briefing").columns,
        )
    )
