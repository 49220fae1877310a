"""Generate insights across all tracked tickers, with prompt size independent of the ticker count.

The model summarizes small groups of tickers, then groups of those summaries, until one remains.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.text import NULL_PLACEHOLDER
from barmill.insights import prompts
from barmill.insights.contexts import aggregate_cards, sortable_card
from barmill.insights.inference import Model
from barmill.insights.prompts import QUESTION, SUMMARY, with_prompt
from barmill.insights.requests import SYMBOL_PATTERN, symbol_in
from barmill.jobs.batch_inference import with_saved_responses
from barmill.operators.joins import lookup_join
from barmill.operators.reports import peak_summary, rank_by_return
from barmill.runtime import checkpoint

GROUP_SIZE = 20
TICKER_FACT_COLUMNS = ("best_ticker", "worst_ticker", "riskiest_ticker")
FACT_COLUMNS = ("n_tickers", "n_bullish", *TICKER_FACT_COLUMNS)


class CoverageError(RuntimeError):
    """Raised when a summary level does not cover every ticker exactly once."""


def summarize_universe(
    gold: DataFrame, model: Model = Model(), group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return one summary per ``level`` and ``group_no``, with ``FACT_COLUMNS`` for its tickers.

    Level 1 groups tickers in order of mean return. The ``is_final`` row covers all tickers.
    Responses are cached, so a rerun after a failed call sends only the pending prompts.
    """
    return _summarize_hierarchically(
        rank_by_return(peak_summary(gold)), model, group_size
    )


def answer_about_universe(
    questions: DataFrame | str,
    gold: DataFrame,
    model: Model = Model(),
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Answer a single question, or a DataFrame with one ``question`` per unique ``request_id``.

    Every prompt includes the final universe summary, plus the cards for the tickers mentioned in
    the question or in the summary's facts.
    """
    if isinstance(questions, str):
        one_row = gold.sparkSession.range(1).toDF("request_id")
        questions = one_row.withColumn("question", F.lit(questions))
    requests = questions.select("request_id", "question")
    ranked = rank_by_return(peak_summary(gold))
    final = _summarize_hierarchically(ranked, model, group_size).filter("is_final")
    overview = final.select(
        *FACT_COLUMNS, F.concat_ws("\n\n", _format_facts(), "response").alias("text")
    ).first()
    facts = overview.asDict() if overview else {"text": prompts.NO_OVERVIEW_MESSAGE}

    matches = F.regexp_extract_all("question", F.lit(SYMBOL_PATTERN), 0)
    mentions = F.array_remove(F.transform(matches, symbol_in), "")
    fact_tickers = F.array(
        *(F.lit(facts.get(name)).cast("string") for name in TICKER_FACT_COLUMNS)
    )
    candidates = requests.select(
        "request_id", F.explode(F.array_union(mentions, fact_tickers)).alias("ticker")
    )
    cards = ranked.select("ticker", sortable_card())
    contexts = (
        lookup_join(candidates, cards, ["ticker"], spread_by=["request_id"], how="left")
        .groupBy("request_id")
        .agg(F.count("card").alias("n_cards"), aggregate_cards())
    )
    counts = {
        name: F.lit(facts.get(name, 0)).cast("bigint")
        for name in ("n_tickers", "n_bullish")
    }
    briefing = F.concat_ws("\n\n", F.lit(facts["text"]), "context")
    prompt = prompts.question_prompt(briefing, F.col("question"))
    enriched = requests.withColumns(counts).join(contexts, "request_id")
    return with_saved_responses(with_prompt(enriched, QUESTION, prompt), model)


def _summarize_hierarchically(
    ranked: DataFrame, model: Model, group_size: int
) -> DataFrame:
    if group_size < 2:
        raise ValueError("a group needs room for at least two members")
    model = model.with_replies_table(ranked.sparkSession)
    members = _to_singleton_groups(ranked)
    expected_coverage = _compute_coverage(members)[1:]
    context_agg = aggregate_cards()
    build_prompt = prompts.group_prompt
    levels = []
    while True:
        groups = members.groupBy(
            F.ceil(F.col("group_no") / group_size).alias("group_no")
        ).agg(
            *(F.sum(name).alias(name) for name in ("n_tickers", "n_bullish")),
            *(
                F.min(f"{name}_key").alias(f"{name}_key")
                for name in TICKER_FACT_COLUMNS
            ),
            F.bit_xor("checksum").alias("checksum"),
            context_agg.alias("context"),
        )
        groups = groups.withColumns(
            {name: F.col(f"{name}_key.ticker") for name in TICKER_FACT_COLUMNS}
        )
        prompts_df = with_prompt(
            groups, SUMMARY, build_prompt(_format_facts(), F.col("context"))
        )
        members = checkpoint(with_saved_responses(prompts_df, model))
        n_groups, *coverage = _compute_coverage(members)
        if tuple(coverage) != expected_coverage:
            raise CoverageError(f"level {len(levels) + 1} misses or repeats a ticker")
        levels.append(
            members.select(
                F.lit(len(levels) + 1).alias("level"),
                "group_no",
                F.lit(n_groups == 1).alias("is_final"),
                *FACT_COLUMNS,
                F.when(F.lit(not levels), F.col("context")).alias("context"),
                "prompt",
                "max_tokens",
                "response",
            )
        )
        if n_groups <= 1:
            return reduce(DataFrame.union, levels)
        sorted_responses = F.sort_array(
            F.collect_list(F.struct("group_no", "response"))
        )["response"]
        context_agg = F.array_join(sorted_responses, "\n\n")
        build_prompt = prompts.merging_prompt


def _to_singleton_groups(ranked: DataFrame) -> DataFrame:
    """Create one group per ticker. The minimum ``*_key`` identifies the ticker for each fact."""

    def sort_key(value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(value.alias("value"), "ticker"))

    mean_return = F.col("avg_daily_return")
    return ranked.select(
        F.col("position").alias("group_no"),
        F.lit(1).alias("n_tickers"),
        (F.col("trend") == "Bullish").cast("int").alias("n_bullish"),
        sort_key(-mean_return).alias("best_ticker_key"),
        sort_key(mean_return).alias("worst_ticker_key"),
        sort_key(-F.col("latest_volatility")).alias("riskiest_ticker_key"),
        F.xxhash64("ticker").alias("checksum"),
        sortable_card(),
    )


def _compute_coverage(groups: DataFrame) -> tuple:
    """Return the group count, total ticker count and combined ticker checksum."""
    return tuple(
        groups.agg(F.count("*"), F.sum("n_tickers"), F.bit_xor("checksum")).first()
    )


def _format_facts() -> Column:
    values = (
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_PLACEHOLDER))
        for name in FACT_COLUMNS
    )
    return F.format_string(prompts.FACTS_TEMPLATE, *values)
