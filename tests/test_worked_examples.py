"""Query tests on small inputs with hand-computed results, covering ties, nulls and boundaries."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from barmill.plans import discover_queries
from barmill.schemas import INPUT_SCHEMAS
from tests.builders import (
    CSV_HEADER,
    NAN,
    RUN_TIME,
    arrow_table,
    day,
    line,
    quote,
    series,
    stored_file,
)

QUERIES = discover_queries()
# Day offset of the reports' as-of date, 2025-05-30.
TODAY = 144
FIRST, SECOND, THIRD = (
    f"raw/2025-06-{day_of_month:02d}_21-30-00.csv" for day_of_month in (6, 13, 27)
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query and return its rows, sorted with nulls first. Omitted input tables are empty."""

    def run_query(query_name, *columns, **tables):
        for table in INPUT_SCHEMAS:
            pq.write_table(
                arrow_table(table, tables.get(table, [])), tmp_path / f"{table}.parquet"
            )
        rows = (
            QUERIES[query_name](spark, str(tmp_path))
            .select(*columns or ["*"])
            .toArrow()
            .to_pylist()
        )
        rounded_rows = [
            tuple(round(v, 9) if isinstance(v, float) else v for v in r.values())
            for r in rows
        ]
        return sorted(
            rounded_rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query


def prices(**closes_by_ticker):
    return [
        row
        for ticker, closes in closes_by_ticker.items()
        for row in series(ticker, closes)
    ]


def make_prices_on_days(ticker, closes_by_day):
    return [
        series(ticker, [close], start=offset)[0]
        for offset, close in closes_by_day.items()
    ]


def make_watchlists(*ticker_lists):
    return [
        {"watchlist_id": i, "tickers": tickers}
        for i, tickers in enumerate(ticker_lists)
    ]


def snapshots(*snapshot_bars):
    """Build bronze rows for up to three snapshots from ``(ticker, day offset, close)`` tuples."""
    records = [
        (blob_name, *bar)
        for blob_name, bars in zip((FIRST, SECOND, THIRD), snapshot_bars)
        for bar in bars
    ]
    return [
        line(line_id, ticker, offset, close=close) | {"blob_name": blob_name}
        for line_id, (blob_name, ticker, offset, close) in enumerate(records)
    ]


def test_ingest_lookback(run):
    feed = [quote(days_ago + 1, "A", days_ago=days_ago) for days_ago in (-1, 0, 4, 5)]
    assert run(
        "ingest_lookback",
        "watchlist_id",
        "quote_id",
        watchlists=[
            {"watchlist_id": 1, "tickers": "A", "lookback": "5d"},
            {"watchlist_id": 2, "tickers": "A", "lookback": "ytd"},
        ],
        quote_feed=feed,
        feed_outages=[{"ticker": "A", "starts_at": RUN_TIME}],
    ) == [(1, 1), (1, 5)]


def test_return_distribution(run):
    price_rows = prices(A=[100, 110, 99, 99, 118.8], B=[50], C=[200, 199.999])
    assert run("return_distribution", stored_prices=price_rows) == [
        ("A", 4, 5, 12.91, -10, -2.5, 5, 12.5, 20),
        ("B", 0, *[None] * 7),
        ("C", 1, -0.001, None, *[-0.001] * 5),
    ]


MOVERS = prices(B=[10, 11], A=[20, 22], C=[10, 11, 9.9], D=[20, 19], E=[1])


def test_top_bottom_movers(run):
    assert run("top_bottom_movers", stored_prices=MOVERS) == [
        ("bottom", 1, "D", -5, None, 20),
        ("bottom", 2, "C", 0, 14.142, 11),
        ("bottom", 3, "A", 10, None, 22),
        ("top", 1, "A", 10, None, 22),
        ("top", 2, "B", 10, None, 11),
        ("top", 3, "C", 0, 14.142, 11),
    ]


def test_watchlist_movers(run):
    tables = {
        "stored_prices": MOVERS,
        "watchlists": make_watchlists("D,C,B,A,A", "E,D, A", "E", None),
    }
    assert run(
        "watchlist_movers", "watchlist_id", "side", "place", "ticker", **tables
    ) == [
        *((0, "bottom", rank, ticker) for rank, ticker in enumerate("DCA", start=1)),
        *((0, "top", rank, ticker) for rank, ticker in enumerate("ABC", start=1)),
        (1, "bottom", 1, "D"),
        (1, "top", 1, "D"),
    ]


def test_recent_trading_days(run):
    price_rows = series("A", range(1, 33), start=-900, step=10) + series("B", [5])
    columns = ("ticker", "recency", "close", "daily_return_pct", "ma_7")
    actual = run("recent_trading_days", *columns, stored_prices=price_rows)
    assert [row[1:3] for row in actual[:30]] == [
        (recency, 33 - recency) for recency in range(1, 31)
    ]
    assert actual[29:] == [("A", 30, 3, 50, 2), ("B", 1, 5, None, 5)]


def test_ticker_preview(run):
    price_rows = prices(A=range(1, 8), B=[1], C=[9])
    tables = {
        "stored_prices": price_rows,
        "watchlists": make_watchlists("A,A, B,X", None, "A,C"),
    }
    assert run("ticker_preview", "ticker", "row_no", "ma_7", **tables) == [
        *(("A", row_no, (row_no + 1) / 2) for row_no in range(1, 6)),
        ("C", 1, 9),
    ]


LATEST_SNAPSHOT_LINES = [
    line(0, "OLD") | {"blob_name": FIRST},
    line(1),
    line(2),
    line(3, on=1, close=NAN),
    line(4, on=2, dividends=None, ingested_at=None),
    line(5, ticker=None),
]


def test_layer_profile(run):
    actual = run("layer_profile", bronze_bars=LATEST_SNAPSHOT_LINES)
    assert len(actual) == 29
    assert {(row[0], row[4]) for row in actual} == {
        ("bronze", 5),
        ("silver", 2),
        ("gold", 2),
    }
    assert [(*row[:4], row[5]) for row in actual if row[5]] == [
        ("bronze", "capital_gains", 9, "double", 5),
        ("bronze", "close", 5, "double", 1),
        ("bronze", "dividends", 7, "double", 1),
        ("bronze", "ingested_at", 11, "string", 1),
        ("bronze", "ticker", 10, "string", 1),
        ("gold", "daily_return_pct", 4, "double", 1),
        ("gold", "volatility_30", 7, "double", 2),
        ("silver", "ingested_at", 10, "timestamp", 1),
    ]


def test_load_verification(run):
    price_rows = prices(AAA=[1], GONE=[1, 2])
    assert run(
        "load_verification", bronze_bars=LATEST_SNAPSHOT_LINES, stored_prices=price_rows
    ) == [
        ("ticker", None, 0, 1, 0, 0),
        ("ticker", "AAA", 1, 4, 2, 2),
        ("ticker", "GONE", 2, 0, 0, 0),
        ("total", None, 3, 5, 2, 2),
    ]


def test_snapshot_catalog(run):
    invalid_date_blob = "raw/2025-02-30_00-00-00.csv"
    contents = {
        "raw/manual.csv": "é",
        FIRST: "abc",
        invalid_date_blob: "",
        "Raw/x.csv": "",
        "tmp/x.csv": "",
    }
    files = [stored_file("a", *file) for file in contents.items()] + [
        stored_file("b", "notes", "")
    ]
    assert run("snapshot_catalog", blob_files=files) == [
        ("a", invalid_date_blob, 1, False, None, 0),
        ("a", FIRST, 2, False, datetime(2025, 6, 6, 21, 30, tzinfo=UTC), 3),
        ("a", "raw/manual.csv", 3, True, None, 2),
    ]


def test_csv_header_drift(run):
    drifted_header = CSV_HEADER.replace("volume", "Vol,vol").replace(
        "stock_splits", "Stock Splits"
    )
    contents = [CSV_HEADER, f"\r\n{drifted_header}\r\n1,2", ""]
    files = [stored_file("a", f"raw/{i}", text) for i, text in enumerate(contents)]
    common_columns = (
        "close,date,dividends,high,ingested_at,low,open,stock_splits,ticker"
    )
    assert run("csv_header_drift", blob_files=files) == [
        ("a", "raw/0", 10, "", None, None),
        ("a", "raw/1", 11, "volume", "vol", "volume"),
        ("a", "raw/2", 0, f"{common_columns},volume", "", f"{common_columns},vol"),
    ]


def test_snapshot_diff(run):
    old_bars = [("A", 0, 1), ("A", 1, 1), ("A", 2, 1), ("A", 3, 1), ("GONE", 0, 1)]
    new_bars = [("A", 1, 1), ("A", 2, -1), ("A", 3, 2), ("A", 4, 3)]
    columns = ("ticker", "date", "change", "old_close", "new_close")
    assert run(
        "snapshot_diff",
        *columns,
        bronze_bars=snapshots([("X", 0, 1)], old_bars, new_bars),
    ) == [
        ("A", day(0), "expired", 1, None),
        ("A", day(2), "removed", 1, None),
        ("A", day(3), "changed", 1, 2),
        ("A", day(4), "added", None, 3),
        ("GONE", day(0), "removed", 1, None),
    ]


def test_archive_backfill(run):
    new_bars = [("A", 0, -2), ("A", 1, 2), ("A", 1, 3), ("A", 2, 0)]
    bronze_rows = snapshots([("A", 0, 1), ("A", 1, 1)], new_bars)
    assert run(
        "archive_backfill", "date", "close", "blob_name", bronze_bars=bronze_rows
    ) == [
        (day(0), 1, FIRST),
        (day(1), 3, SECOND),
    ]


def test_bar_version_history(run):
    bronze_rows = snapshots(
        [("A", 0, 1), ("B", 0, 5)], [("A", 0, 2)], [("A", 0, 1), ("B", 0, 5)]
    )
    assert run("bar_version_history", bronze_bars=bronze_rows) == [
        ("A", day(0), 1, 1, 100, FIRST, SECOND, False, 1),
        ("A", day(0), 2, 2, 100, SECOND, THIRD, False, 1),
        ("A", day(0), 3, 1, 100, THIRD, None, True, 1),
        ("B", day(0), 1, 5, 100, FIRST, None, True, 2),
    ]


def test_report_replay(run):
    rising_bars = [("A", offset, 2**offset) for offset in range(8)]
    assert run(
        "report_replay",
        bronze_bars=snapshots(rising_bars[:2], [("B", 0, 5)], rising_bars),
    ) == [
        (FIRST, "A", 2, day(1), 2, 1.5, 1.5, None, "Bearish", None),
        (SECOND, "B", 1, day(0), 5, 5, 5, None, "Bearish", None),
        (THIRD, "A", 8, day(7), 128, 36.2857, 31.875, 0, "Bullish", True),
    ]


def test_late_bars(run):
    boundary_bars = [("A", 1, 1), ("A", 4, None)]
    bronze_rows = snapshots(
        boundary_bars,
        [*boundary_bars, ("A", 2, 1)],
        [("A", offset, 1) for offset in range(6)],
    )
    assert run("late_bars", bronze_bars=bronze_rows) == [
        ("A", day(2), SECOND, 1, 156),
        ("A", day(3), THIRD, 2, 169),
    ]


def test_ticker_coverage_changes(run):
    bronze_rows = snapshots(
        [("A", 0, 1)] * 2, [("a", 0, None), (None, 0, 1)], [("A", 0, 1), ("a", 0, 1)]
    )
    starts_at, ends_at = (
        datetime(2025, 6, day_of_month, 21, 30, tzinfo=UTC) for day_of_month in (13, 27)
    )
    outages = [{"ticker": "A", "starts_at": starts_at, "ends_at": ends_at}]
    assert run(
        "ticker_coverage_changes", bronze_bars=bronze_rows, feed_outages=outages
    ) == [
        (SECOND, "A", "vanished", 2, True),
        (SECOND, "a", "new", 1, False),
        (THIRD, "A", "returned", 1, False),
    ]


def test_duplicate_conflicts(run):
    closes_by_day = [(1, 1), (None, NAN), (1, 1, -1), (-1, 2), (-1, 0)]
    bronze_rows = snapshots(
        [
            ("A", offset, close)
            for offset, closes in enumerate(closes_by_day)
            for close in closes
        ]
    )
    assert run("duplicate_conflicts", bronze_bars=bronze_rows) == [
        ("A", day(2), 3, 2, 2, 6, True),
        ("A", day(3), 2, 2, 1, 8, False),
        ("A", day(4), 2, 2, 0, 10, False),
    ]


def test_restatement_check(run):
    closes_by_ticker = {
        "HALF": [10, 12],
        "MOST": [5, 5, 10],
        "SAME": [10.000005, 10, 99],
        "NEW": [1],
    }
    bronze_rows = snapshots(
        [
            (ticker, *bar)
            for ticker, closes in closes_by_ticker.items()
            for bar in enumerate(closes)
        ]
    )
    price_rows = prices(HALF=[10] * 2, MOST=[10] * 4, SAME=[10] * 2)
    assert run(
        "restatement_check", bronze_bars=bronze_rows, stored_prices=price_rows
    ) == [
        ("HALF", 2, 1, 1.1, day(1), day(1), "corrected"),
        ("MOST", 3, 2, 0.5, day(0), day(1), "restated"),
        ("SAME", 2, 0, 1.00000025, None, None, "unchanged"),
    ]


def test_split_rebase_history(run):
    bronze_rows = [
        line(i, "A", i, stock_splits=ratio)
        for i, ratio in enumerate([0, 7, 4, 0.5, -3])
    ]
    tables = {"bronze_bars": bronze_rows, "stored_prices": prices(A=[10, 20], B=[3])}
    assert run(
        "split_rebase_history", "ticker", "factor", "close", "volume", **tables
    ) == [
        ("A", 2, 5, 2000),
        ("A", 2, 10, 4000),
        ("B", 1, 3, 1000),
    ]


def test_series_gaps(run):
    price_rows = make_prices_on_days("A", {0: 1, 4: 10, 9: 11}) + make_prices_on_days(
        "B", {TODAY - 4: 1}
    )
    assert run("series_gaps", stored_prices=price_rows) == [
        ("A", day(4), day(9), 5, "hole", 10),
        ("A", day(9), None, 135, "ended", None),
    ]


def test_stale_price_runs(run):
    price_rows = series("A", [5, 5, 5, 6, 6, 5, 5, 5, 5], step=9)
    price_rows[1]["volume"] = 0
    assert run("stale_price_runs", stored_prices=price_rows) == [
        ("A", day(0), day(18), 3, 5, 1, False),
        ("A", day(45), day(72), 4, 5, 0, True),
    ]


def test_calendar_fill(run):
    assert run(
        "calendar_fill", stored_prices=make_prices_on_days("A", {4: 1, 7: 2})
    ) == [
        ("A", day(4), day(4), 1, 1000, False),
        ("A", day(5), day(4), 1, 0, True),
        ("A", day(6), day(4), 1, 0, True),
        ("A", day(7), day(7), 2, 1000, False),
    ]


def test_trend_spells(run):
    assert run("trend_spells", stored_prices=prices(A=[*[10] * 7, 12, 15, 1])) == [
        ("A", day(0), day(6), "Bearish", 7, 0, False),
        ("A", day(7), day(8), "Bullish", 2, 25, False),
        ("A", day(9), day(9), "Bearish", 1, 0, True),
    ]


def test_unusual_moves(run):
    # After these closes, volatility is 10 and the mean volume is 2,500.
    baseline_closes = [100, 110, 99, 99]
    price_rows = prices(
        AT_LIMIT=[*baseline_closes, 128.7],
        BOTH=[*baseline_closes, 49.5],
        FLAT=[5, 5, 5, 5, 50],
    )
    price_rows[4]["volume"], price_rows[9]["volume"], price_rows[14]["volume"] = (
        7500,
        10_000,
        10_000,
    )
    assert run("unusual_moves", stored_prices=price_rows) == [
        ("BOTH", day(4), -50, -5, 4, "both"),
        ("FLAT", day(4), 900, None, 4, "volume"),
    ]


def test_max_drawdown(run):
    price_rows = prices(A=[10, 10, 5, 5, 10, 20, 15], DOWN=[4, 3], UP=[1, 2])
    assert run("max_drawdown", stored_prices=price_rows) == [
        ("A", 50, day(1), day(2), day(4), 25),
        ("DOWN", 25, day(0), day(1), None, 25),
        ("UP", 0, None, None, None, 0),
    ]


def test_year_range_breakouts(run):
    price_rows = series("A", [50, *[10] * 28, 9, 9, 8]) + make_prices_on_days(
        "A", {364: 20, 365: 30}
    )
    assert run("year_range_breakouts", stored_prices=price_rows) == [
        ("A", day(31), 8, "low", 31, 50, 9),
        ("A", day(365), 30, "high", 32, 20, 8),
    ]


def test_price_trend_fit(run):
    price_rows = series("A", [99, 1, 3, 2], start=TODAY - 31) + series(
        "FLAT", [7] * 3, start=TODAY
    )
    price_rows += series("SHORT", [1, 2], start=TODAY)
    assert run("price_trend_fit", stored_prices=price_rows) == [
        ("A", 3, 0.5, 16.5, 0.25),
        ("FLAT", 3, 0, 7, None),
    ]


def test_period_bars(run):
    # Friday, January 31; Sunday, February 2; and Monday, February 17.
    assert run(
        "period_bars",
        stored_prices=make_prices_on_days("A", {25: 100, 27: 200, 42: 300}),
    ) == [
        ("A", "month", date(2025, 1, 1), 100, 101, 99, 100, 1000, 0, 1, None),
        ("A", "month", date(2025, 2, 1), 200, 303, 198, 300, 2000, 0, 2, 200),
        ("A", "week", day(21), 100, 202, 99, 200, 2000, 0, 2, None),
        ("A", "week", day(42), 300, 303, 297, 300, 1000, 0, 1, 50),
    ]


def test_trailing_returns(run):
    closes_by_day = {
        TODAY - 30: 5,
        TODAY - 6: 8,
        TODAY - 4: 20,
        TODAY: 10,
        TODAY + 1: 99,
    }
    price_rows = (
        make_prices_on_days("A", closes_by_day)
        + make_prices_on_days("ENDED", {-999: 3})
        + make_prices_on_days("LATER", {TODAY + 1: 1})
    )
    assert run("trailing_returns", stored_prices=price_rows) == [
        ("A", day(TODAY), 10, -50, 25, 100, None),
        ("ENDED", day(-999), 3, 0, 0, 0, 0),
    ]


def test_corporate_action_summary(run):
    price_rows = make_prices_on_days("A", {-400: 1, -9: 4, 0: 10, 1: 10, 2: 50})
    for row, (dividend, split) in zip(
        price_rows, [(-1, -1), (0, 3), (1, 4), (0.5, 0.5)]
    ):
        row.update(dividends=dividend, stock_splits=split)
    assert run("corporate_action_summary", stored_prices=price_rows) == [
        ("A", 2024, 0, 0, 1, 3, 4, 0),
        ("A", 2025, 2, 1.5, 2, 2, 50, 3),
    ]


def test_market_breadth(run):
    price_rows = prices(A=[10, 11, 12.1], B=[10, 9], C=[10, 10, 12], D=[10, 8])
    assert run("market_breadth", stored_prices=price_rows) == [
        (day(0), 4, 0, 0, 0, 0, None, 0),
        (day(1), 4, 1, 2, 1, 0, -5, -1),
        (day(2), 2, 2, 0, 0, 0, 15, 1),
    ]


def test_signal_forward_returns(run):
    price_rows = prices(FLAT=[10] * 37, JUMP=[*[10] * 29, 20, 30, 24])
    assert run("signal_forward_returns", stored_prices=price_rows) == [
        ("Bearish", 1, 7, 0, 0, 0),
        ("Bearish", 7, 1, 0, 0, 0),
        ("Bullish", 1, 2, 15, 15, 0.5),
    ]


def test_index_beta(run):
    def make_alternating_closes(up_factor, down_factor):
        return [
            up_factor ** ((n + 1) // 2) * down_factor ** (n // 2) for n in range(31)
        ]

    # Index returns alternate between 10% and -10%; A returns twice that plus one percentage point.
    price_rows = series("^ZQALL", make_alternating_closes(1.1, 0.9))
    price_rows += prices(
        A=make_alternating_closes(1.21, 0.81),
        EVEN=make_alternating_closes(2, 2),
        SHORT=make_alternating_closes(1.1, 0.9)[:30],
    )
    assert run("index_beta", stored_prices=price_rows) == [
        ("A", 30, 2, 1, 1),
        ("EVEN", 30, 0, 100, None),
        ("SHORT", 29, None, None, None),
        ("^ZQALL", 30, 1, 0, 1),
    ]


def test_watchlist_performance(run):
    price_rows = prices(A=[10, 12, 6], B=[10, 10]) + series("^ZQALL", [100, 104])
    assert run(
        "watchlist_performance",
        stored_prices=price_rows,
        watchlists=make_watchlists("A,B,A", "a"),
    ) == [
        (0, day(1), 2, 10, 110, 6),
        (0, day(2), 1, -50, 55, None),
    ]


def test_question_ticker_mentions(run):
    # Synthetic question written for this test.
    request = {
        "request_id": 1,
        "kind": "question",
        "question": "A, éA or A.-? Not a, .A, A1; B.X.",
    }
    requests = [request, request, {**request, "request_id": 2, "kind": "summary"}]
    price_rows = prices(A=[1, 2], B=[3]) + series("B.X", [4])
    assert run(
        "question_ticker_mentions", stored_prices=price_rows, insight_requests=requests
    ) == [
        (1, "A", 3, day(1), 2),
        (1, "B.X", 1, day(0), 4),
    ]


def test_request_asof_metrics(run):
    request_times = [
        datetime(2025, 1, *time_parts, tzinfo=UTC)
        for time_parts in ((6, 23), (7, 23, 59), (8,), (20,))
    ]
    requests = [
        {
            "request_id": request_id,
            "kind": "deep_dive",
            "ticker": "A",
            "requested_at": requested_at,
        }
        for request_id, requested_at in enumerate([*request_times, None])
    ]
    tables = {"stored_prices": prices(A=[10, 11]), "insight_requests": requests}
    assert run(
        "request_asof_metrics", "request_id", "close", "ma_7", "age_days", **tables
    ) == [
        (0, None, None, None),
        (1, 10, 10, 1),
        (2, 11, 10.5, 1),
        (3, 11, 10.5, 13),
        (4, None, None, None),
    ]


def test_reply_figure_check(run):
    requests = [
        {"request_id": 1, "kind": "summary", "watchlist_id": 0, "ticker": "A"},
        {"request_id": 2, "kind": "deep_dive", "watchlist_id": 0, "ticker": "A"},
    ]
    # Synthetic replies written for this test.
    replies = [
        (1, "$50 📈 A: −10%, +10.0%, $1,000 or $810. B $49.99-$50.0 and 50%. C $5"),
        (2, "$810.00, -10%-0% and $900.4; B $50"),
        (None, "A $1,0005"),
        (1, None),
    ]
    reply_rows = [
        {"reply_id": reply_id, "request_id": request_id, "response": response}
        for reply_id, (request_id, response) in enumerate(replies)
    ]
    assert run(
        "reply_figure_check",
        stored_prices=series("A", [1000, 900, 810], start=TODAY)
        + prices(B=[50], C=[5]),
        watchlists=make_watchlists("A,B"),
        insight_requests=requests * 2,
        model_replies=reply_rows * 2,
    ) == [
        (0, 1, "$50", None, False),
        (0, 2, "−10%", "A", True),
        (0, 3, "+10.0%", "A", False),
        (0, 4, "$1,000", "A", True),
        (0, 5, "$810", "A", False),
        (0, 6, "$49.99", "B", False),
        (0, 7, "$50.0", "B", True),
        (0, 8, "50%", "B", False),
        (0, 9, "$5", "C", False),
        (1, 1, "$810.00", "A", True),
        (1, 2, "-10%", "A", True),
        (1, 3, "0%", "A", True),
        (1, 4, "$900.4", "A", False),
        (1, 5, "$50", "B", False),
        (2, 1, "$1,000", "A", False),
    ]
