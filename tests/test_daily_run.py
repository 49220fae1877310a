from dataclasses import replace
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barmill.functions.snapshots import snapshot_name
from barmill.jobs.daily import StepFailed, run_daily
from barmill.jobs.ingest import NothingFetchedError, land_snapshot
from barmill.jobs.progress import Milestone, Stopped, stop_at
from barmill.jobs.rebuild import load_prices
from barmill.jobs.top_up import top_up
from barmill.operators.metrics import to_gold
from barmill.sources import warehouse
from barmill.sources.landing import LandingFolder
from barmill.sources.quotes import FeedSource, ProviderSource
from barmill.sources.table_layout import TableLayout
from barmill.sources.watchlists import create_single_watchlist
from tests.builders import (
    RUN_TIME,
    csv_file,
    csv_line,
    day,
    quote,
    series,
    table,
    values,
)
from tests.compare import assert_same_rows

SNAPSHOT_NAME = snapshot_name(RUN_TIME)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path))


@pytest.fixture
def source(spark):
    quotes = [
        quote(1, "AAA", days_ago=2),
        quote(9, "AAA", days_ago=1, close=10.5),
        quote(10, "AAA", days_ago=1, close=11.0),
        quote(4, "BBB", days_ago=1),
        quote(5, "DOWN", days_ago=1),
    ]
    outages = [{"ticker": "DOWN", "starts_at": RUN_TIME, "message": "rate limit"}]
    return FeedSource(
        table(spark, "quote_feed", quotes), table(spark, "feed_outages", outages)
    )


@pytest.fixture
def stocked(spark, layers):
    load_prices(table(spark, "stored_prices", series("OLD", [1])), layers)
    return layers


def read_layer_closes(spark, layers):
    layer_dfs = (warehouse.read(spark, name) for name in (layers.silver, layers.gold))
    return [values(df, "ticker", "close") for df in layer_dfs]


def test_empty_and_failing_entries_are_skipped_and_reported(spark, source, landing):
    result = land_snapshot(
        create_single_watchlist(spark, "BBB,NONE,DOWN,AAA"), source, RUN_TIME, landing
    )
    ordered_rows = (
        landing.read(SNAPSHOT_NAME)
        .orderBy("line_id")
        .select("ticker", "close")
        .collect()
    )
    assert ordered_rows == [("BBB", 10.0), ("AAA", 10.0), ("AAA", 10.5), ("AAA", 11.0)]
    assert result.n_lines == 4
    assert values(result.skipped, "ticker", "status", "error") == [
        ("DOWN", "failed", "rate limit"),
        ("NONE", "empty", None),
    ]


def test_tickers_with_special_characters_round_trip(spark, landing):
    # Synthetic, deliberately malformed ticker symbols.
    tickers = sorted(
        ["", " ", '"', '""', "\\", '\\"', "\t", "a\rb", "a\r\nb", "\n", "\ufeff", "#"]
    )
    quotes = [quote(i, ticker, days_ago=1) for i, ticker in enumerate(tickers)]
    feed = FeedSource(
        table(spark, "quote_feed", quotes), table(spark, "feed_outages", [])
    )
    land_snapshot(
        create_single_watchlist(spark, ",".join(tickers)), feed, RUN_TIME, landing
    )
    assert values(landing.read(SNAPSHOT_NAME), "ticker") == tickers


def test_empty_fetch_raises_and_writes_no_snapshot(spark, source, landing, tmp_path):
    with pytest.raises(NothingFetchedError):
        land_snapshot(
            create_single_watchlist(spark, "NONE,DOWN"), source, RUN_TIME, landing
        )
    assert list(tmp_path.iterdir()) == []


def test_rerun_overwrites_only_snapshot_with_same_run_time(spark, source, landing):
    earlier = RUN_TIME - timedelta(seconds=1)
    for tickers, run_time in [("AAA", earlier), ("AAA", RUN_TIME), ("BBB", RUN_TIME)]:
        land_snapshot(
            create_single_watchlist(spark, tickers), source, run_time, landing
        )
    actual = {
        name: set(values(landing.read(name), "ticker"))
        for name in landing.snapshot_names()
    }
    assert actual == {snapshot_name(earlier): {"AAA"}, SNAPSHOT_NAME: {"BBB"}}


def test_provider_is_called_once_per_ticker(spark, landing):
    calls = spark.sparkContext.accumulator(0)

    class FakeClient:
        def history(self, ticker, start, end):
            calls.add(1)
            if ticker == "DOWN":
                raise TimeoutError("no answer")
            if ticker == "NONE":
                return pd.DataFrame()
            dates = pd.date_range(
                start, end, tz="Asia/Tokyo", name="Date", inclusive="right"
            )
            bar = {
                "Open": 1,
                "High": 2,
                "Low": 1,
                "Close": 1.5,
                "Volume": 7.0,
                "Stock Splits": 0,
            }
            return pd.DataFrame({**bar, "Long Name": "A Works"}, index=dates)

    watchlists = table(
        spark,
        "watchlists",
        [
            {"watchlist_id": 1, "tickers": "AAA,DOWN,NONE", "lookback": "1d"},
            {"watchlist_id": 2, "tickers": "AAA", "lookback": "2d"},
        ],
    )
    result = land_snapshot(
        watchlists, ProviderSource(FakeClient, parallelism=2), RUN_TIME, landing
    )
    assert values(
        landing.read(SNAPSHOT_NAME), "date", "close", "volume", "dividends"
    ) == [
        ("2025-06-29 00:00:00+09:00", 1.5, 7, None),
        ("2025-06-30 00:00:00+09:00", 1.5, 7, None),
        ("2025-06-30 00:00:00+09:00", 1.5, 7, None),
    ]
    assert values(result.skipped, "ticker", "error") == [
        ("DOWN", "TimeoutError: no answer"),
        ("NONE", None),
    ]
    assert calls.value == 3


@pytest.mark.parametrize(
    "milestone",
    [Milestone.PARTS_WRITTEN, Milestone.SNAPSHOT_COMPLETE, Milestone.SILVER_PUBLISHED],
)
def test_rerun_completes_interrupted_run(spark, source, landing, stocked, milestone):
    args = (create_single_watchlist(spark, "AAA"), source, RUN_TIME, landing, stocked)
    with pytest.raises(Stopped):
        run_daily(*args, on_progress=stop_at(milestone))
    assert landing.snapshot_names() == (
        [] if milestone is Milestone.PARTS_WRITTEN else [SNAPSHOT_NAME]
    )

    result = run_daily(*args)
    assert (result.rows_ingested, result.rows_silver, result.rows_gold) == (3, 2, 2)
    assert read_layer_closes(spark, stocked) == [[("AAA", 10.0), ("AAA", 11.0)]] * 2
    assert landing.snapshot_names() == [SNAPSHOT_NAME]


def test_task_failure_during_ingest_leaves_no_snapshot(spark, source, landing, stocked):
    failing_df = source.feed.withColumn(
        "open", F.raise_error("executor lost").cast("double")
    )
    with pytest.raises(StepFailed, match="step 'ingest' failed"):
        run_daily(
            create_single_watchlist(spark, "AAA"),
            replace(source, feed=failing_df),
            RUN_TIME,
            landing,
            stocked,
        )
    assert landing.snapshot_names() == []
    assert read_layer_closes(spark, stocked) == [[("OLD", 1.0)]] * 2


@pytest.mark.parametrize(
    ("step", "content"),
    [("extract", "just,a,header"), ("transform", csv_file(csv_line(volume=0.5)))],
)
def test_step_failure_aborts_run_and_reports_step_name(
    spark, source, landing, stocked, tmp_path, step, content
):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "2030-01-01_00-00-00.csv").write_text(content)
    with pytest.raises(StepFailed) as exc_info:
        run_daily(
            create_single_watchlist(spark, "AAA"), source, RUN_TIME, landing, stocked
        )
    assert exc_info.value.step == step
    assert read_layer_closes(spark, stocked) == [[("OLD", 1.0)]] * 2


def test_period_overrides_lookback_and_lands_under_separate_prefix(spark, landing):
    # The last day of 2024 is 181 days before the run.
    quotes = [quote(days, "A", days_ago=days, close=days) for days in (9000, 181, 180)]
    feed = FeedSource(
        table(spark, "quote_feed", quotes), table(spark, "feed_outages", [])
    )
    watchlist = create_single_watchlist(spark, "A", lookback="unreadable")
    for period, expected_closes in (("ytd", [180]), ("max", [180, 181, 9000])):
        period_landing = landing.under(f"raw_{period}")
        land_snapshot(watchlist, feed, RUN_TIME, period_landing, period=period)
        assert period_landing.snapshot_names() == [
            f"raw_{period}/2025-06-30_21-30-00.csv"
        ]
        assert (
            values(period_landing.read(period_landing.newest_name()), "close")
            == expected_closes
        )
    assert landing.snapshot_names() == []
    with pytest.raises(ValueError, match="no period"):
        land_snapshot(watchlist, feed, RUN_TIME, landing, period="1 year")


def test_incremental_load_fetches_full_history_only_when_needed(
    spark, landing, layers, tmp_path
):
    upstream = {
        "SAME": [1, 2, 3],
        "SPLIT": [None, 5, 6],
        "NEW": [7, 8, 9],
        "UNWATCHED": [1, 1, 1],
    }
    stored = {
        "SAME": [9, 2],
        "SPLIT": [8, 10],
        "DOWN": [4],
        "UNWATCHED": [4],
        "EMPTY": [4],
    }
    rows = [
        row
        for ticker, closes in stored.items()
        for row in series(ticker, closes, step=30)
    ]
    load_prices(
        table(spark, "stored_prices", rows + series("SPLIT", [6], start=-90)), layers
    )
    dates = [day(0), day(30), day(60)]

    class FakeClient:
        def history(self, ticker, start, end):
            (tmp_path / f"call {ticker} {start}").touch()
            if ticker == "DOWN":
                raise TimeoutError("no answer")
            bars = [
                (dt, close)
                for dt, close in zip(dates, upstream.get(ticker, []))
                if dt > start
            ]
            closes = pd.DataFrame(bars, columns=["Date", "Close"])
            return closes.assign(Open=1, High=1, Low=1, Volume=1)

    watchlist = create_single_watchlist(
        spark, "SAME,SPLIT,NEW,DOWN,EMPTY,SAME", lookback="1d"
    )
    args = (watchlist, ProviderSource(FakeClient, 2), RUN_TIME, landing, layers)
    with pytest.raises(Stopped):
        top_up(*args, on_progress=stop_at(Milestone.GOLD_PUBLISHED))
    result = top_up(*args)
    expected_actions = [("NEW", "new"), ("SAME", "appended"), ("SPLIT", "reloaded")]
    assert values(result.actions, "ticker", "action") == expected_actions
    assert values(result.skipped, "ticker", "error") == [
        ("DOWN", "TimeoutError: no answer")
    ]
    full_history_tickers = {
        call.name.split()[1] for call in tmp_path.glob(f"call * {date.min}")
    }
    assert (
        full_history_tickers == {"SPLIT", "NEW", "EMPTY"}
        and landing.snapshot_names() == []
    )

    silver_df = warehouse.read(spark, layers.silver)
    closes = (
        silver_df.toPandas()
        .sort_values("date")
        .groupby("ticker")["close"]
        .agg(list)
        .to_dict()
    )
    assert closes == stored | {"SAME": [9, 2, 3], "SPLIT": [5, 6], "NEW": [7, 8, 9]}
    expected = silver_df.toArrow(), to_gold(silver_df).toArrow()
    top_up(*args)
    for name, rows in zip((layers.silver, layers.gold), expected):
        assert_same_rows(warehouse.read(spark, name), rows)


def test_bucket_count_is_derived_from_ingested_line_count(
    spark, source, landing, layers, monkeypatch
):
    monkeypatch.setattr(warehouse, "MAX_BUCKET_BYTES", 200)
    monkeypatch.setattr(
        warehouse, "cached", lambda df: pytest.fail("a layer was cached")
    )
    run_daily(
        create_single_watchlist(spark, "AAA,BBB"), source, RUN_TIME, landing, layers
    )
    n_buckets = [
        TableLayout.of(spark, name).n_buckets for name in (layers.silver, layers.gold)
    ]
    assert n_buckets == [2, 2]
    assert (
        read_layer_closes(spark, layers)
        == [[("AAA", 10.0), ("AAA", 11.0), ("BBB", 10.0)]] * 2
    )
