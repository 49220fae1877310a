"""Prompt templates and builders. Data and questions are inserted verbatim, never interpreted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY = "summary"
QUESTION = "question"
DEEP_DIVE = "deep_dive"
# Maximum response length, in tokens, for each request kind.
MAX_TOKENS_BY_KIND = {SUMMARY: 1024, QUESTION: 512, DEEP_DIVE: 768}

SYSTEM_MESSAGE = (
    "You brief investment analysts on daily price metrics. Rely only on the figures in the "
    "message and quote them as given. Lead with what matters most, name the risks, and write "
    "short numbered points in everyday language."
)

SUMMARY_TEMPLATE = """\
%s

Write a short market summary of the tickers above. Say what the overall sentiment is, name the \
best and worst performers by mean daily return, list the bullish signals (MA7 above MA30), point \
out where volatility is a risk, and end with one suggested action per ticker."""

QUESTION_TEMPLATE = """\
%s

Give a concise answer to the reader's question, and cite the numbers above that support it.

The reader asks:
%s"""

DEEP_DIVE_TEMPLATE = """\
Recent daily metrics of %s:

%s

Assess this ticker in depth. Describe the price trend and how steady it is, the momentum (ma_7 \
against ma_30), how volatility has developed and any unusual moves. Close with an outlook of \
bullish, bearish or neutral."""

FACTS_TEMPLATE = """\
Tickers covered: %s
With a bullish signal: %s
Best mean daily return: %s
Worst mean daily return: %s
Highest volatility: %s"""

GROUP_TEMPLATE = "%s\n\n" + SUMMARY_TEMPLATE

MERGING_TEMPLATE = """\
%s

Each summary below covers some of these tickers, from the best mean returns to the worst.

%s

Combine them into one short market summary. Say what the overall sentiment is, name the best and \
worst performers, sum up the bullish signals, point out the main risks, and end with the actions \
that matter most."""

NO_OVERVIEW_MESSAGE = "No ticker is tracked yet."


def with_prompt(df: DataFrame, kind: str, prompt: Column) -> DataFrame:
    """Add the ``prompt`` column and the ``max_tokens`` limit for the request kind."""
    return df.withColumns(
        {"prompt": prompt, "max_tokens": F.lit(MAX_TOKENS_BY_KIND[kind])}
    )


def group_prompt(facts: Column, context: Column) -> Column:
    return F.format_string(GROUP_TEMPLATE, facts, context)


def merging_prompt(facts: Column, summaries: Column) -> Column:
    return F.format_string(MERGING_TEMPLATE, facts, summaries)


def summary_prompt(context: Column) -> Column:
    return F.format_string(SUMMARY_TEMPLATE, context)


def question_prompt(context: Column, question: Column) -> Column:
    return F.format_string(QUESTION_TEMPLATE, context, question)


def deep_dive_prompt(ticker: Column, history: Column) -> Column:
    return F.format_string(DEEP_DIVE_TEMPLATE, ticker, history)


def no_data_message(ticker: Column) -> Column:
    return F.format_string(
        "No data found for ticker %s.", F.coalesce(ticker, F.lit(""))
    )


def get_max_tokens(kind: Column) -> Column:
    """Return the token limit for a request kind, or null if the kind is unknown."""
    return F.coalesce(
        *(F.when(kind == name, limit) for name, limit in MAX_TOKENS_BY_KIND.items())
    )
