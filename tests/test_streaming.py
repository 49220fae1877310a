"""Test streaming jobs one micro-batch at a time, restarting from the checkpoint for each batch."""

import itertools
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barmill.insights import contexts, routing
from barmill.operators.metrics import to_gold
from barmill.operators.reports import peak_summary
from barmill.schemas import GOLD_COLUMNS
from barmill.sources import warehouse
from barmill.sources.datasets import read_input_stream
from barmill.sources.live_tables import LiveTable
from barmill.sources.watchlists import create_single_watchlist
from barmill.streaming import alerts, gold, monitors, quotes, serving, silver
from barmill.streaming.replay import run_available
from tests.builders import (
    RUN_TIME,
    arrow_table,
    csv_file,
    csv_line,
    day,
    line,
    make_mock_model,
    series,
    stored_file,
    table,
    values,
)
from tests.compare import assert_same_rows, get_partition_values


@pytest.fixture
def feeder(spark, tmp_path):
    """Return a factory for functions that send rows to a job and, by default, replay each batch.

    The replay simulates Spark's recovery when a job stops after writing a batch but before
    committing it to the checkpoint.
    """
    input_dir = tmp_path / "inbox"
    checkpoint_dir = tmp_path / "progress"
    input_dir.mkdir()
    batch_ids = itertools.count()

    def make_sender(input_table, job, replay=True):
        def run():
            run_available(
                job(read_input_stream(spark, str(input_dir), input_table)),
                str(checkpoint_dir),
            )

        def send(*rows):
            batch_id = next(batch_ids)
            pq.write_table(
                arrow_table(input_table, rows), input_dir / f"{batch_id}.parquet"
            )
            run()
            if replay:
                for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
                    (checkpoint_dir / "commits" / commit_file).unlink()
                run()

        return send

    return make_sender


@pytest.fixture
def main(database):
    return f"{database}.main"


@pytest.fixture
def side(database):
    return f"{database}.side"


def test_upsert_applies_corrections_and_deletes_and_ignores_stale_rows(
    spark, feeder, main, side
):
    send = feeder("bronze_bars", lambda stream: silver.upsert_lines(stream, main, side))
    send(line(10), line(11, on=40))
    send(line(20, close=10.5), line(21, on=40, close=-1.0), line(22, volume=0.5))
    assert values(warehouse.read(spark, main), "date", "close") == [(day(0), 10.5)]
    send(line(15), line(16, on=40), line(99, on=40, blob_name="raw/1999.csv"))
    assert values(warehouse.read(spark, main), "date", "close") == [(day(0), 10.5)]
    send(line(30, on=40, close=9.5))
    assert values(warehouse.read(spark, main), "date", "close") == [
        (day(0), 10.5),
        (day(40), 9.5),
    ]


def test_batch_recovers_from_failure_between_table_writes(
    spark, feeder, main, side, monkeypatch
):
    send = feeder("bronze_bars", lambda stream: silver.upsert_lines(stream, main, side))
    send(line(1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(LiveTable, "overwrite")
        send(line(2, close=None), line(3, on=1))
    send(line(4, on=2))
    assert values(warehouse.read(spark, main), "date") == [day(1), day(2)]


def make_input_batch(input_table, key, period):
    """Build the input row for a key and period. Later periods never overwrite earlier ones."""
    row_id = 100 * period + key
    name = f"K{key}"
    day_offset = 31 * (period % 2) + period
    timestamp = RUN_TIME + timedelta(weeks=period % 2, hours=period)
    return {
        "bronze_bars": line(row_id, name, day_offset, close=(-1.0, 5.0)[key % 4 > 0])
        | {"ingested_at": f"{timestamp:%Y-%m-%d %H:%M:%S}"},
        "stored_prices": series(name, [1], start=day_offset)[0],
        "blob_files": stored_file(name, f"raw/{period}.csv", csv_file(csv_line())),
        "insight_requests": {
            "request_id": row_id,
            "requested_at": timestamp,
            "kind": "summary",
        },
    }[input_table]


def serve_without_briefings(stream, results_table, shards):
    schema = "subject STRING, n_items LONG, briefing STRING"
    lookup_df = stream.sparkSession.createDataFrame([], schema)
    return serving.serve_insights(stream, lookup_df, results_table, shards=shards)


@pytest.mark.parametrize(
    ("job", "input_table", "n_tables", "most_read"),
    [
        (silver.upsert_lines, "bronze_bars", 2, 1),
        (silver.refresh_from_files, "blob_files", 2, 1),
        (quotes.maintain_board, "bronze_bars", 1, 1),
        (monitors.monitor_ingestion, "bronze_bars", 2, 1),
        (monitors.monitor_demand, "insight_requests", 2, 1),
        (serve_without_briefings, "insight_requests", 1, 1),
        # The rolling window lookback also reads the previous month's partition.
        (gold.maintain_metrics, "stored_prices", 1, 2),
    ],
)
def test_single_key_batch_reads_and_writes_only_relevant_partitions(
    spark, feeder, main, side, monkeypatch, job, input_table, n_tables, most_read
):
    tables = [main, side][:n_tables]
    read = warehouse.read
    send = feeder(
        input_table, lambda stream: job(stream, *tables, shards=4), replay=False
    )
    send(
        *(
            make_input_batch(input_table, key, period)
            for key in range(16)
            for period in range(2)
        )
    )
    before = {name: set(read(spark, name).inputFiles()) for name in tables}
    scanned = {name: set() for name in tables}

    def spy_read(session, name, **filters):
        df = read(session, name, **filters)
        scanned.get(name, set()).update(
            row[0] for row in df.select(F.input_file_name()).collect()
        )
        return df

    monkeypatch.setattr(warehouse, "read", spy_read)
    send(make_input_batch(input_table, key=1, period=3))
    changed = [
        get_partition_values(before[name] ^ set(read(spark, name).inputFiles()))
        for name in tables
    ]
    assert len(changed[0]) == 1 and len(changed[-1]) <= 1
    for name in tables:
        assert (
            len(get_partition_values(scanned[name]))
            <= most_read
            < len(get_partition_values(before[name]))
        )


def test_refresh_uses_latest_valid_snapshot_per_container(spark, feeder, main, side):
    def make_snapshot(container, version, *lines):
        return stored_file(container, f"raw/{version}.csv", csv_file(*lines))

    send = feeder(
        "blob_files", lambda stream: silver.refresh_from_files(stream, main, side)
    )
    send(
        make_snapshot("east", 2, csv_line("TWO")),
        make_snapshot("west", 1, csv_line("ONE")),
    )
    send(
        make_snapshot("east", 1, csv_line("ONE")),
        make_snapshot("east", 9, csv_line(close="oops")),
    )
    loaded = values(warehouse.read(spark, main), "container", "ticker")
    assert loaded == [("east", "TWO"), ("west", "ONE")]
    send(make_snapshot("east", 3, csv_line("THREE")), make_snapshot("west", 2))
    assert values(warehouse.read(spark, main), "container", "ticker") == [
        ("east", "THREE")
    ]
    rejected_df = warehouse.read(spark, side).dropna()
    assert values(rejected_df, "blob_name", "reason") == [("raw/9.csv", "bad_number")]


def test_streaming_gold_matches_full_recomputation_after_each_batch(
    spark, feeder, main
):
    daily = series("A", [10 + i % 7 for i in range(300)])
    sparse = series("B", [20 + i % 5 for i in range(40)], start=-3000, step=80)
    send = feeder("stored_prices", lambda stream: gold.maintain_metrics(stream, main))
    sent_rows = []
    late = [daily[0], daily[20]]
    for batch in (
        daily[1:20] + daily[21:290] + sparse[:-1],
        daily[290:] + sparse[-1:],
        late,
    ):
        send(*batch)
        sent_rows += batch
        expected = to_gold(table(spark, "stored_prices", sent_rows))
        assert_same_rows(warehouse.read(spark, main).select(*GOLD_COLUMNS), expected)


def test_quote_board_uses_latest_two_valid_dates(spark, feeder, main):
    def read_board():
        return values(
            warehouse.read(spark, main), "date", "previous_date", "change_pct"
        )

    send = feeder("bronze_bars", lambda stream: quotes.maintain_board(stream, main))
    send(line(5, on=3, close=15.0))
    assert read_board() == [(day(3), None, None)]
    send(line(1, on=0), line(2, on=3, close=99.0), line(9, on=4, close=None))
    assert read_board() == [(day(3), day(0), 50.0)]
    send(line(6, on=2, close=20.0))
    assert read_board() == [(day(3), day(2), -25.0)]


def test_crossover_alert_is_emitted_once_in_triggering_batch(spark, feeder, tmp_path):
    output_dir = str(tmp_path / "alerts")
    bars = series("A", [*[10] * 35, 20, 10, 1, 1])
    send = feeder(
        "stored_prices", lambda stream: alerts.append_alerts(stream, output_dir)
    )
    alerts_after_batch = []
    for batch in (bars[:35], bars[35:36], bars[30:]):
        send(*reversed(batch))
        alerts_df = spark.read.schema(alerts.ALERT_SCHEMA).parquet(output_dir)
        alerts_after_batch.append(values(alerts_df, "date", "trend"))
    bullish = (day(35), "Bullish")
    bearish = (day(38), "Bearish")
    assert alerts_after_batch == [[], [bullish], [bullish, bearish]]


def test_alert_stream_counts_late_bars(spark, tmp_path):
    bars = series("A", [1, 2, 3, 4])
    input_dir = str(tmp_path / "inbox")
    late_counts = []
    for batch in (bars[2:3], bars[:2] + bars[3:]):
        table(spark, "stored_prices", batch).write.parquet(input_dir, mode="append")
        writer = alerts.append_alerts(
            read_input_stream(spark, input_dir, "stored_prices"), f"{tmp_path}/out"
        )
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{tmp_path}/progress"
        )
        query.awaitTermination()
        late_counts.append(query.lastProgress.observedMetrics[alerts.LATE_BARS].n_bars)
    assert late_counts == [0, 2]


def test_ingestion_counts_accumulate_across_batches(spark, feeder, main, side):
    send = feeder(
        "bronze_bars", lambda stream: monitors.monitor_ingestion(stream, main, side)
    )
    send(line(1), line(2, ticker=None), line(3, ingested_at="pending"))
    assert values(warehouse.read(spark, main), "n_lines", "n_tickers", "n_bad") == [
        (2, 1, 1)
    ]
    late_line = line(7, ingested_at="2020-01-01 00:00:00")
    send(line(4), line(5, ticker=None), line(6, "BBB"), late_line)
    counts = values(warehouse.read(spark, main), "n_lines", "n_tickers", "n_bad")
    assert counts == [(1, 1, 0), (5, 2, 2)]


def test_demand_monitor_deduplicates_redelivered_requests(spark, feeder, main, side):
    first, second = (
        {
            "request_id": request_id,
            "requested_at": RUN_TIME,
            "kind": "summary",
            "watchlist_id": 7,
        }
        for request_id in range(2)
    )
    send = feeder(
        "insight_requests", lambda stream: monitors.monitor_demand(stream, main, side)
    )
    send(first, first)
    send(first, second)
    counts = values(
        warehouse.read(spark, main), "n_requests", "n_watchlists", "token_budget"
    )
    assert counts == [(2, 1, 2048)]


def test_failed_requests_are_retried_and_answered_requests_are_not_resent(
    spark, feeder, main
):
    gold_df = to_gold(table(spark, "stored_prices", series("A", [1, 2])))
    lookup_df = routing.build_briefing_lookup(
        contexts.build_watchlist_contexts(
            create_single_watchlist(spark, "A"), peak_summary(gold_df)
        ),
        contexts.format_history_tables(gold_df),
    )
    # The mock model raises KeyError for deep-dive requests.
    failing_model, initial_calls = make_mock_model(
        spark, lambda *args: {1024: "Calm."}[args[-1]]
    )
    requests = [
        {"request_id": 0, "kind": "summary", "watchlist_id": 1},
        {"request_id": 1, "kind": "question"},
        {"request_id": 2, "kind": "deep_dive", "ticker": "UNKNOWN"},
        {"request_id": 3, "kind": "deep_dive", "ticker": "A"},
    ]
    job = partial(serving.serve_insights, briefings=lookup_df, results_table=main)
    feeder("insight_requests", partial(job, model=failing_model))(
        *requests, requests[0]
    )
    completed = [(0, "answered", "Calm."), (1, "rejected", None), (2, "no_data", None)]
    assert (
        values(warehouse.read(spark, main), "request_id", "status", "response")
        == completed
    )
    assert serving.retry_failed(lookup_df, main, failing_model) == 1
    pending_df = warehouse.read(spark, serving.get_retry_table_name(main))
    assert values(pending_df, "request_id", "error") == [(3, "KeyError: 768")]
    assert initial_calls.value == 1 + 3

    recovered_model, retry_calls = make_mock_model(spark, lambda *args: "Rising.")
    feeder("insight_requests", partial(job, model=recovered_model))(requests[0])
    results = values(warehouse.read(spark, main), "request_id", "status", "response")
    assert results == [*completed, (3, "answered", "Rising.")]
    assert (
        serving.retry_failed(lookup_df, main, recovered_model),
        retry_calls.value,
    ) == (0, 1)
