"""Test universe-wide insights and the audit of logged replies, using synthetic questions and replies."""

import re
from dataclasses import replace

import pandas as pd
import pytest

from barmill.insights import universe
from barmill.jobs.batch_inference import FailedCallsError
from barmill.operators.metrics import to_gold
from barmill.plans import insights, insights_sql, reports_sql
from tests.builders import make_mock_model, series, table, values
from tests.compare import run_sql

CLOSES = {
    "UP": [2**day for day in range(8)],
    "TIE1": [10, 11],
    "TIE2": [20, 22],
    "WILD": [10, 15, 7.5],
    "DOWN": [10, 9],
    "NEW1": [5],
    "NEW2": [5],
}


@pytest.fixture
def gold(spark):
    rows = [row for ticker, closes in CLOSES.items() for row in series(ticker, closes)]
    return to_gold(table(spark, "stored_prices", rows))


def extract_tickers(context):
    return re.findall(r"Ticker +: (.*)", context)


def test_hierarchical_summary_covers_all_tickers_and_resumes_after_failure(
    spark, gold, database
):
    def reply(_name, _system, prompt, _max_tokens):
        return f"About {'+'.join(extract_tickers(prompt)) or len(prompt)}."

    cache_options = {"replies_table": f"{database}.replies"}
    failing_model, initial_calls = make_mock_model(
        spark, lambda *args: "About" in args[2] or reply(*args)
    )
    with pytest.raises(FailedCallsError):
        universe.summarize_universe(
            gold, replace(failing_model, **cache_options), group_size=2
        )
    model, retry_calls = make_mock_model(spark, reply, **cache_options)
    summaries_df = universe.summarize_universe(gold, model, group_size=2)

    assert values(
        summaries_df, "level", "group_no", "is_final", *universe.FACT_COLUMNS
    ) == [
        (1, 1, False, 2, 1, "UP", "TIE1", "UP"),
        (1, 2, False, 2, 0, "TIE2", "WILD", "WILD"),
        (1, 3, False, 2, 0, "DOWN", "DOWN", None),
        (1, 4, False, 1, 0, None, None, None),
        (2, 1, False, 4, 1, "UP", "WILD", "WILD"),
        (2, 2, False, 3, 0, "DOWN", "DOWN", None),
        (3, 1, True, 7, 1, "UP", "DOWN", "WILD"),
    ]
    assert (initial_calls.value, retry_calls.value) == (4 + 2, 2 + 1)
    rows = sorted(summaries_df.collect())
    assert [
        ticker for row in rows[:4] for ticker in extract_tickers(row.context)
    ] == list(CLOSES)
    assert [row.context for row in rows[4:]] == [None] * 3
    assert "About UP+TIE1.\n\nAbout TIE2+WILD." in rows[4].prompt
    assert f"{rows[4].response}\n\n{rows[5].response}" in rows[6].prompt


def test_question_prompt_includes_overview_and_relevant_cards(spark, gold):
    model, _ = make_mock_model(spark, lambda *args: f"Reply of {args[-1]} tokens.")
    question = "Is NEW2 like UP, or like tie1? 100%s"
    (answer,) = universe.answer_about_universe(question, gold, model).collect()
    assert (answer.n_tickers, answer.n_bullish, answer.n_cards) == (7, 1, 4)
    assert extract_tickers(answer.context) == ["UP", "WILD", "DOWN", "NEW2"]
    parts = [
        "covered: 7",
        "volatility: WILD",
        "Reply of 1024 tokens.",
        answer.context,
        question,
    ]
    assert re.search(".*".join(map(re.escape, parts)), answer.prompt, re.DOTALL)

    (no_data_answer,) = universe.answer_about_universe(
        question, gold.limit(0), model
    ).collect()
    assert (
        no_data_answer[2:5] == (0, 0, 0)
        and no_data_answer.response == "Reply of 512 tokens."
    )


def test_reply_audit_matches_reference_implementation(spark, sample_dir):
    replies, requests, watchlists = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet").drop_duplicates()
        for name in ("model_replies", "insight_requests", "watchlists")
    )
    replies = replies.merge(requests, how="left").merge(watchlists, how="left")
    cards = (
        run_sql(reports_sql.TICKER_SUMMARY_SQL, sample_dir)
        .to_pandas()
        .set_index("ticker")
    )
    recent = (
        run_sql(insights_sql.TICKER_SLICE_SQL, sample_dir)
        .to_pandas()
        .set_index("ticker")
    )
    context_values = {
        (False, True): cards[["latest_close", "latest_ma7", "latest_ma30"]],
        (False, False): cards[["avg_daily_return", "latest_volatility"]],
        (True, True): recent[["close", "ma_7", "ma_30"]],
        (True, False): recent[["daily_return_pct", "volatility_30"]],
    }
    context_values = {
        key: pdf.stack().groupby("ticker").agg(list).to_dict()
        for key, pdf in context_values.items()
    }
    number = r"[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?"

    expected = []
    for reply in replies.dropna(subset="response").itertuples():
        is_deep_dive, text = reply.kind == "deep_dive", reply.response
        tokens = [
            (m.start(), m[0].rstrip(".-")) for m in re.finditer("[A-Za-z0-9^.-]+", text)
        ]
        has_watchlist = reply.kind in ("summary", "question") and isinstance(
            reply.tickers, str
        )
        allowed = (
            [reply.ticker]
            if is_deep_dive
            else reply.tickers.split(",") if has_watchlist else []
        )
        figures = re.finditer(rf"(?:(?<![0-9%])[-+−])?(?:\${number}|{number}%)", text)
        for figure_no, figure in enumerate(figures, start=1):
            prior_tickers = [
                name
                for pos, name in tokens
                if pos < figure.start() and name in cards.index
            ]
            ticker = (
                prior_tickers[-1]
                if prior_tickers
                else reply.ticker if is_deep_dive else None
            )
            digits = re.sub("[$%,]", "", figure[0]).replace("−", "-")
            tolerance = 0.5 / 10 ** len(digits.partition(".")[2]) + 1e-9
            candidates = (
                context_values[is_deep_dive, "$" in figure[0]].get(ticker, [])
                if ticker in allowed
                else []
            )
            is_supported = any(
                abs(value - float(digits)) <= tolerance for value in candidates
            )
            expected.append(
                (reply.reply_id, figure_no, figure[0], ticker, is_supported)
            )
    assert {row[-1] for row in expected} == {True, False}
    assert sorted(insights.reply_figure_check(spark, sample_dir).collect()) == sorted(
        expected
    )
