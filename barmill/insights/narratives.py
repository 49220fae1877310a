"""Generate user-facing narratives from validated model output, falling back to a metrics digest.

Models can misquote figures. Each price, percentage and decimal in a response is validated, sign
included, against the figures provided for the ticker it refers to. Verbal claims, such as "fell"
before a positive figure, and integers without a unit are not validated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions import text
from barmill.functions.numeric import percent_change
from barmill.insights import routing
from barmill.insights.contexts import (
    format_history_tables,
    build_watchlist_contexts,
    join_watchlist_members,
)
from barmill.insights.figures import FIGURE_OR_DECIMAL_PATTERN, check_figures
from barmill.insights.inference import Model, with_responses_or_errors
from barmill.insights.prompts import QUESTION
from barmill.insights.requests import deduplicate_requests
from barmill.operators.metrics import trend_signal
from barmill.runtime import checkpoint

NO_DATA_NARRATIVE = "There are no stored prices to report on."


def generate_narratives(
    requests: DataFrame,
    watchlists: DataFrame,
    summary: DataFrame,
    recent: DataFrame,
    model: Model | None,
) -> DataFrame:
    """Return the ``status``, ``author`` and ``narrative`` for each non-rejected request.

    The author is ``model`` unless the model, data or response is missing, or the response contains
    ``unsupported`` figures. In those cases, summaries and deep dives fall back to a ``digest``. A
    digest cannot answer a question, so questions are ``unanswered``, with null author and narrative.
    """
    summary = checkpoint(summary)
    recent = checkpoint(recent)
    lookup = routing.build_briefing_lookup(
        build_watchlist_contexts(watchlists, summary), format_history_tables(recent)
    )
    digests = build_watchlist_digests(watchlists, summary).union(
        build_ticker_digests(recent)
    )
    lookup = lookup.join(digests, "subject", "left")
    routed = routing.route_requests(deduplicate_requests(requests), lookup)
    routed = routed.filter(F.col("status") != "rejected")
    if model is None:
        null_string = F.lit(None).cast("string")
        results = routed.withColumns(
            {"response": null_string, "unsupported": null_string}
        )
    else:
        results = checkpoint(with_responses_or_errors(routed, model).drop("prompt"))
        responses = results.withColumnRenamed("request_id", "reply_id")
        sorted_figures = F.sort_array(F.collect_list(F.struct("figure_no", "figure")))[
            "figure"
        ]
        unsupported_figures = (
            check_figures(
                responses, watchlists, summary, recent, FIGURE_OR_DECIMAL_PATTERN
            )
            .filter(~F.col("supported"))
            .groupBy(F.col("reply_id").alias("request_id"))
            .agg(F.array_join(sorted_figures, " ").alias("unsupported"))
        )
        results = results.join(unsupported_figures, "request_id", "left")

    response = F.col("response")
    is_valid = F.isnull("unsupported") & response.rlike(r"\S")
    has_digest = F.col("kind") != QUESTION
    digest = F.coalesce("digest", F.lit(NO_DATA_NARRATIVE))
    return results.select(
        "request_id",
        "kind",
        F.when(is_valid | has_digest, "written")
        .otherwise("unanswered")
        .alias("status"),
        F.when(is_valid, "model").when(has_digest, "digest").alias("author"),
        F.when(is_valid, response).when(has_digest, digest).alias("narrative"),
        "unsupported",
    )


def build_watchlist_digests(watchlists: DataFrame, summary: DataFrame) -> DataFrame:
    """Summarize sentiment, best and worst performers and risk per watchlist with a known ticker."""

    def format_extreme(agg_fn, column: str) -> Column:
        extreme = agg_fn(F.when(F.isnotnull(column), F.struct(column, "ticker")))
        label = F.format_string(
            "%s at %s", extreme["ticker"], text.percent(extreme[column])
        )
        return F.when(extreme.isNull(), text.NULL_PLACEHOLDER).otherwise(label)

    digest = F.format_string(
        "Bullish signals: %d of %d. Best mean daily return: %s; worst: %s. "
        "Risk: the highest volatility is that of %s.",
        F.count_if(F.col("trend") == "Bullish"),
        F.count("*"),
        format_extreme(F.max, "avg_daily_return"),
        format_extreme(F.min, "avg_daily_return"),
        format_extreme(F.max, "latest_volatility"),
    )
    matched_members = join_watchlist_members(watchlists, summary).filter(
        F.isnotnull("trend")
    )
    return matched_members.groupBy(
        routing.watchlist_subject_key().alias("subject")
    ).agg(digest.alias("digest"))


def build_ticker_digests(recent: DataFrame) -> DataFrame:
    """Summarize each ticker's recent price change, trend signal and main risks."""
    first_close = F.min_by("close", "date")
    last_close = F.max_by("close", "date")
    daily_return = F.col("daily_return_pct")
    largest_move = F.max(F.struct(F.abs(daily_return), "date", daily_return))
    digest = F.format_string(
        "%s went from %s on %s to %s on %s (%s), and its signal is %s. "
        "Risk: volatility stands at %s, and the largest daily move was %s on %s.",
        F.min("ticker"),
        text.money(first_close),
        F.min("date").cast("string"),
        text.money(last_close),
        F.max("date").cast("string"),
        text.percent(percent_change(last_close, first_close)),
        F.max_by(trend_signal(), "date"),
        text.percent(F.max_by("volatility_30", "date")),
        text.percent(largest_move["daily_return_pct"]),
        largest_move["date"].cast("string"),
    )
    return recent.groupBy(routing.ticker_subject_key().alias("subject")).agg(
        digest.alias("digest")
    )
