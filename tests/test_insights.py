"""All prompts, questions and model responses in these tests are synthetic."""

import io
import json
import threading
import urllib.request
from functools import partial

import pytest

from barmill.insights import contexts, services
from barmill.insights.clients import HttpChatClient
from barmill.insights.inference import (
    NAME_SETTING,
    URL_SETTING,
    Model,
    resolve_model,
    with_responses_or_errors,
)
from barmill.insights.narratives import NO_DATA_NARRATIVE, generate_narratives
from barmill.jobs.batch_inference import (
    FailedCallsError,
    run_batch,
    with_saved_responses,
)
from barmill.jobs.progress import Milestone, Stopped, stop_at
from barmill.operators.metrics import to_gold
from barmill.operators.reports import peak_summary
from barmill.runtime import session_settings
from barmill.sources import warehouse
from barmill.sources.watchlists import create_single_watchlist
from tests.builders import make_mock_model, series, table, values


@pytest.fixture
def gold(spark):
    return to_gold(
        table(spark, "stored_prices", series("A", [100, 110, 99]) + series("B", [50]))
    )


def make_prompts_df(spark, prompts):
    rows = [(request_id, prompt, 512) for request_id, prompt in enumerate(prompts)]
    return spark.createDataFrame(rows, "request_id LONG, prompt STRING, max_tokens INT")


def test_context_lists_known_tickers_by_descending_return(spark, gold):
    contexts_df = contexts.build_watchlist_contexts(
        create_single_watchlist(spark, "B,?,A,B"), peak_summary(gold)
    )
    assert contexts_df.first().context == (
        "LATEST STOCK METRICS SUMMARY\n"
        "========================================\n"
        "\n"
        "Ticker          : A\n"
        "Latest Close    : $110.00\n"
        "Avg Daily Return: 0.000%\n"
        "MA7  (short)    : $105.00\n"
        "MA30 (long)     : $105.00\n"
        "Volatility (30d): 14.142%\n"
        "Avg Volume (30d): 2,000\n"
        "Trend Signal    : Bearish\n"
        "----------------------------------------\n"
        "\n"
        "Ticker          : B\n"
        "Latest Close    : $50.00\n"
        "Avg Daily Return: n/a\n"
        "MA7  (short)    : $50.00\n"
        "MA30 (long)     : $50.00\n"
        "Volatility (30d): n/a\n"
        "Avg Volume (30d): 1,000\n"
        "Trend Signal    : Bearish\n"
        "----------------------------------------"
    )


def test_history_columns_are_padded_to_widest_value(gold):
    assert contexts.format_history_tables(
        gold.filter("ticker = 'A'")
    ).first().history == (
        "      date     close  daily_return_pct      ma_7     ma_30  volatility_30\n"
        "2025-01-06  100.0000               n/a  100.0000  100.0000            n/a\n"
        "2025-01-07  110.0000           10.0000  105.0000  105.0000            n/a\n"
        "2025-01-08   99.0000          -10.0000  103.0000  103.0000        14.1421"
    )


def test_client_receives_model_name_system_message_and_max_tokens(spark):
    settings = {"name": "small", "system_message": "Be brief."}
    model, _ = make_mock_model(spark, lambda *args: repr(args), **settings)
    responses = with_responses_or_errors(make_prompts_df(spark, ["Why?", None]), model)
    assert values(responses, "response") == [
        None,
        "('small', 'Be brief.', 'Why?', 512)",
    ]


def test_failed_call_is_retried_and_fails_only_its_row(spark):
    model, calls = make_mock_model(
        spark,
        lambda _, __, prompt, ___: str(int(prompt)),
        attempts=3,
        first_pause_seconds=0,
    )
    responses = with_responses_or_errors(
        make_prompts_df(spark, ["1", "x"]), model
    ).collect()
    outcomes = [(row.response, bool(row.error)) for row in sorted(responses)]
    assert outcomes == [("1", False), (None, True)]
    assert calls.value == 1 + 3


@pytest.mark.parametrize("prompts_per_wave", [2, 100])
def test_rerun_after_failure_sends_only_unanswered_prompts(
    spark, database, prompts_per_wave
):
    def make_job(response_fn):
        model, calls = make_mock_model(
            spark, response_fn, replies_table=f"{database}.replies"
        )
        job = partial(
            with_saved_responses, prompts, model, prompts_per_wave=prompts_per_wave
        )
        return job, calls

    prompts = make_prompts_df(spark, ["1", "1", "2", "x"])
    failing_job, initial_calls = make_job(lambda *args: str(int(args[2])))
    with pytest.raises(FailedCallsError, match="1 calls failed.*invalid literal"):
        failing_job()
    spark.sql(f"DROP TABLE {database}.replies")
    retry_job, retry_calls = make_job(lambda *args: "late")
    responses = retry_job()
    for _ in range(2):
        assert [row.response for row in sorted(responses.collect())] == [
            "1",
            "1",
            "2",
            "late",
        ]
    assert (initial_calls.value, retry_calls.value) == (3, 1)


def test_calls_run_concurrently_within_task(spark):
    class FakeClient:
        def __init__(self):
            self.meeting = threading.Barrier(3, timeout=20)

        def chat(self, _model_name, _system_message, prompt, _max_tokens):
            self.meeting.wait()
            return prompt

    model = Model(FakeClient, parallelism=1, calls_per_task=3)
    responses = with_responses_or_errors(make_prompts_df(spark, "abcdef"), model)
    assert values(responses, "prompt", "response") == list(zip("abcdef", "abcdef"))


def test_analyze_tickers_calls_model_once_per_ticker_with_data(spark, gold):
    tickers = enumerate(["A", "A", "A", "UNKNOWN", None])
    requests = [
        {"request_id": i, "kind": "deep_dive", "ticker": ticker}
        for i, ticker in tickers
    ]
    model, calls = make_mock_model(spark, lambda *_: "Looks fine.")
    analyses = services.analyze_tickers(
        table(spark, "insight_requests", requests), gold, model
    )
    assert [row.response or row.message for row in sorted(analyses.collect())] == [
        *["Looks fine."] * 3,
        "No data found for ticker UNKNOWN.",
        "No data found for ticker .",
    ]
    assert calls.value == 1


def test_interrupted_batch_resumes_without_resending_prompts(spark, database):
    model, calls = make_mock_model(
        spark, lambda _, __, prompt, ___: str(int(prompt)), parallelism=2
    )
    prompts = make_prompts_df(spark, [*map(str, range(29)), "x"])
    results_table = f"{database}.results"
    with pytest.raises(Stopped):
        run_batch(
            prompts, model, results_table, on_progress=stop_at(Milestone.REPLIES_SAVED)
        )
    n_saved = warehouse.read(spark, results_table).count()
    assert 0 < n_saved == calls.value < 30

    assert [run_batch(prompts, model, results_table) for _ in range(2)] == [
        30 - n_saved,
        0,
    ]
    assert calls.value == 30
    assert values(
        warehouse.read(spark, results_table), "request_id", "status", "response"
    ) == [
        *((i, "ok", str(i)) for i in range(29)),
        (29, "failed", None),
    ]


def test_only_grounded_responses_become_narratives(spark):
    gold = to_gold(
        table(spark, "stored_prices", series("A", [100, 90, 81]) + series("B", [50]))
    )
    grounded = (
        "1. A peaked at $100.00 and averages -10.0% over 30 days; B stands at 50.00."
    )
    ungrounded = {
        "A gained +10.000% a day": "+10.000%",
        "A closed at $9999, up 450%": "$9999 450%",
        "B closed at $100.00": "$100.00",
        "A closed at 42.5": "42.5",
        " \n": None,
    }
    requests = [
        *(
            {"kind": "question", "question": response}
            for response in [grounded, *ungrounded]
        ),
        {"kind": "summary"},
        {"kind": "deep_dive", "ticker": "UNKNOWN"},
        {"kind": "chart"},
    ]
    request_rows = [
        {"request_id": i, "watchlist_id": 1, **row} for i, row in enumerate(requests)
    ]
    inputs = (
        table(spark, "insight_requests", request_rows),
        create_single_watchlist(spark, "A,B"),
    )
    echo_model, _ = make_mock_model(
        spark, lambda *args: args[2].partition("asks:\n")[2] or "B fell 3%"
    )
    digest = (
        "Bullish signals: 0 of 2. Best mean daily return: A at -10.000%; worst: A at -10.000%. "
        "Risk: the highest volatility is that of A at 0.000%."
    )
    narratives = generate_narratives(*inputs, peak_summary(gold), gold, echo_model)
    assert [row[2:] for row in sorted(narratives.collect())] == [
        ("written", "model", grounded, None),
        *(("unanswered", None, None, figures) for figures in ungrounded.values()),
        ("written", "digest", digest, "3%"),
        ("written", "digest", NO_DATA_NARRATIVE, None),
    ]
    fallback_narratives = generate_narratives(*inputs, peak_summary(gold), gold, None)
    assert set(values(fallback_narratives, "kind", "status")) == {
        ("question", "unanswered"),
        ("summary", "written"),
        ("deep_dive", "written"),
    }


def test_resolves_model_endpoint_from_session_config(spark, monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append((request.full_url, json.loads(request.data)))
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "Flat."}}]}).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    url = "http://models.invalid/v1/chat/completions"
    assert resolve_model(spark) == Model()
    with session_settings(spark, {URL_SETTING: url, NAME_SETTING: "small"}):
        model = resolve_model(spark)
    assert model.connect() == HttpChatClient(url)
    assert model.connect().chat(model.name, "Be brief.", "Trend?", 9) == "Flat."
    # Synthetic chat messages for this test.
    messages = [
        {"role": "system", "content": "Be brief."},
        {"role": "user", "content": "Trend?"},
    ]
    assert sent_requests == [
        (url, {"model": "small", "max_tokens": 9, "messages": messages})
    ]
