import re
from datetime import date

import pytest

from barmill.cli import main
from barmill.jobs.rebuild import Layers, load_prices
from barmill.sources import warehouse
from tests.builders import csv_file, day, line, series, table, values


@pytest.fixture
def barmill(spark, capsys):
    """Return a function that runs a CLI command, asserts success and returns its stdout."""

    def run(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run


@pytest.fixture
def tables(layers):
    return ["--silver", layers.silver, "--gold", layers.gold]


@pytest.fixture(scope="module")
def gold(spark):
    """Load a Gold table and return the CLI options for querying it."""
    layers = Layers.in_database(warehouse.create_scratch_database(spark))
    load_prices(table(spark, "stored_prices", series("AAA", [20, 12.5])), layers)
    return ["--gold", layers.gold, "--as-of", day(2), "--days", 1]


def test_ingest_and_load_end_to_end(
    spark, barmill, odd_dir, tmp_path, database, layers, tables
):
    def get_loaded_tickers():
        return set(values(warehouse.read(spark, layers.gold), "ticker"))

    landing_args = ["--landing", tmp_path]
    fetch_args = [*landing_args, "--data", odd_dir, "--lookback", "1mo", "--run-time"]
    summary = barmill(
        "run", *fetch_args, "2025-06-27T21:30", "--tickers", "AAA", *tables
    )
    assert "raw/2025-06-27_21-30-00.csv" in summary
    assert "UNKNOWN" in barmill(
        "ingest", *fetch_args, "2025-06-30T21:30", "--tickers", "TWIN,UNKNOWN"
    )

    barmill("upsert", *landing_args, *tables)
    assert get_loaded_tickers() == {"AAA", "TWIN"}
    barmill("rebuild", *landing_args, *tables)
    assert get_loaded_tickers() == {"TWIN"}
    # The upsert writes in place, so each table has just one superseded directory, from the rebuild.
    assert len(barmill("superseded", *tables).splitlines()) == 2

    barmill("archive", *landing_args, "--table", f"{database}.archive")
    assert (
        len(set(values(warehouse.read(spark, f"{database}.archive"), "blob_name"))) == 2
    )


def test_periods_prefixes_and_updates(
    spark, barmill, odd_dir, tmp_path, layers, tables
):
    fetch_args = [
        "--landing",
        tmp_path / "shop",
        "--data",
        odd_dir,
        "--tickers",
        "AAA",
        "--run-time",
    ]
    full_history_args = ["--period", "max", "--prefix", "raw/max"]
    assert "raw/max/2025-06-20" in barmill(
        "run", *fetch_args, "2025-06-20", *full_history_args, *tables
    )
    barmill("update", *fetch_args, "2025-06-30", *tables)
    assert max(values(warehouse.read(spark, layers.gold), "date")) > date(2025, 6, 20)

    (tmp_path / "idle").mkdir()
    (tmp_path / "idle" / "notes.txt").write_text("nothing landed")
    stdout = barmill("extract", tmp_path)
    assert "raw/max/2025-06-20" in stdout and "no snapshot in idle" in stdout


def test_date_only_timestamps_require_lenient_times(spark, tmp_path, layers, tables):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "1.csv").write_text(
        csv_file("2025-01-06,1,2,1,1,5,0,0,AAA,2025-01-07")
    )
    args = ["rebuild", "--landing", str(tmp_path), *tables]
    assert [main(args), main([*args, "--lenient-times"])] == [1, 0]
    assert values(warehouse.read(spark, layers.gold), "date") == [day(0)]


def test_failed_run_logs_step_name_and_returns_1(odd_dir, tmp_path, tables, caplog):
    fetch_args = ["--landing", str(tmp_path), "--data", odd_dir, "--tickers", "UNKNOWN"]
    assert main(["run", *fetch_args, *tables]) == 1
    assert "step 'ingest' failed" in caplog.text


@pytest.mark.parametrize(
    ("name", "close"),
    [("summary", 20.0), ("movers", 20.0), ("latest", 12.5), ("recent", 12.5)],
)
def test_reports(barmill, gold, name, close):
    (row,) = (
        row for row in barmill("report", name, *gold).splitlines() if "AAA" in row
    )
    assert f"|{close}" in row


def test_ask_with_stub_model(barmill, gold):
    digest_pattern = "[0-9a-f]{64}"
    summary = barmill("ask", "AAA", *gold)
    answer = barmill("ask", "AAA", *gold, "--question", "Up?")
    assert (
        re.fullmatch(f"({digest_pattern}\n){{2}}", summary + answer)
        and summary != answer
    )
    assert re.fullmatch(f"{digest_pattern}\n", barmill("ask", *gold))
    deep_dives = barmill("ask", "AAA,ZZZ", *gold, "--deep-dive")
    assert re.fullmatch(
        f"AAA: {digest_pattern}\nZZZ: No data found for ticker ZZZ.\n", deep_dives
    )


def test_query_writes_only_to_new_output_directory(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "movers")
    args = ["query", "top_bottom_movers", "--data", odd_dir, "--output", output_dir]
    assert [main(args), main(args)] == [0, 1]
    assert spark.read.parquet(output_dir).count() == 6


def test_stream_processes_available_files(spark, barmill, tmp_path, database):
    input_dir = str(tmp_path / "inbox")
    board_table = f"{database}.board"
    table(spark, "bronze_bars", [line(1), line(2, on=1, close=11.0)]).write.parquet(
        input_dir
    )
    path_args = ["--inbox", input_dir, "--progress", tmp_path / "progress"]
    barmill("stream", "board", *path_args, "--board-table", board_table)
    assert values(warehouse.read(spark, board_table), "change_pct") == [10.0]


def test_serve_answers_requests(spark, barmill, gold, odd_dir, tmp_path, database):
    input_dir = str(tmp_path / "inbox")
    results_table = f"{database}.results"
    request = {"request_id": 1, "kind": "summary", "watchlist_id": 0}
    table(spark, "insight_requests", [request]).write.parquet(input_dir)
    path_args = [
        "--inbox",
        input_dir,
        "--progress",
        tmp_path / "progress",
        "--data",
        odd_dir,
    ]
    barmill("serve", *path_args, *gold, "--table", results_table)
    assert values(warehouse.read(spark, results_table), "status", "n_items") == [
        ("answered", 1)
    ]
