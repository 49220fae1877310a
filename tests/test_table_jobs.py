"""Check that table load jobs are idempotent and leave tables unchanged on failure."""

import pytest
from pyspark.sql import functions as F

from barmill.functions.snapshots import NoSnapshotError
from barmill.jobs import deployments, incremental
from barmill.jobs.quarantine import QuarantineResult, quarantine_lines
from barmill.jobs.rebuild import (
    LoadError,
    load_prices,
    rebuild_from_archive,
    verify_layers,
)
from barmill.operators.cleaning import clean
from barmill.operators.metrics import to_gold
from barmill.schemas import GOLD_COLUMNS, SILVER_COLUMNS
from barmill.sources import warehouse
from barmill.sources.live_tables import LiveTable
from tests.builders import (
    csv_file,
    csv_line,
    day,
    line,
    series,
    stored_file,
    table,
    values,
)
from tests.compare import assert_same_rows, get_partition_values

MALFORMED_LINES = [line(1, volume=0.5)]


@pytest.fixture
def stored(spark, layers):
    prices = table(
        spark, "stored_prices", series("AAA", [1, 2, 3], step=2) + series("GONE", [9])
    )
    load_prices(prices, layers)
    return prices


@pytest.fixture
def incoming(spark):
    return table(
        spark, "stored_prices", series("AAA", [1, 5, 6, 7, 8, 9]) + series("NEW", [4])
    )


def list_table_files(spark, table_name):
    return set(warehouse.read(spark, table_name).inputFiles())


def test_rebuild_replaces_all_existing_rows(spark, stored, layers):
    archive_df = table(spark, "bronze_bars", [line(1, on=4), line(2, on=5, close=11.0)])
    for _ in range(2):
        assert rebuild_from_archive(archive_df, layers) == 2
        assert values(warehouse.read(spark, layers.silver), "date") == [day(4), day(5)]
        assert values(warehouse.read(spark, layers.gold), "daily_return_pct") == [
            None,
            10.0,
        ]


@pytest.mark.parametrize(
    ("lines", "message"), [([], "no file under raw/"), (MALFORMED_LINES, "malformed")]
)
def test_failed_rebuild_leaves_both_tables_unchanged(
    spark, stored, layers, lines, message
):
    with pytest.raises(Exception, match=message):
        rebuild_from_archive(table(spark, "bronze_bars", lines), layers)
    assert_same_rows(warehouse.read(spark, layers.silver), stored)
    assert_same_rows(warehouse.read(spark, layers.gold), to_gold(stored))


def test_verify_layers_detects_mismatches_per_ticker(spark, stored, layers):
    verify_layers(spark, layers)
    warehouse.replace(to_gold(stored.replace("GONE", "OTHER")), layers.gold)
    with pytest.raises(LoadError, match="2 tickers"):
        verify_layers(spark, layers)
    warehouse.replace(to_gold(stored.replace(9.0, 8.0)), layers.gold)
    with pytest.raises(LoadError, match="1 tickers"):
        verify_layers(spark, layers)


def test_append_adds_only_new_days_and_is_idempotent(spark, stored, incoming, layers):
    assert [incremental.append_new_days(incoming, layers.silver) for _ in range(2)] == [
        2,
        0,
    ]
    assert values(warehouse.read(spark, layers.silver), "close") == [1, 2, 3, 4, 9, 9]
    with pytest.raises(warehouse.MissingTableError):
        incremental.append_new_days(incoming, f"{layers.silver}_absent")


def test_repeated_upsert_does_not_rewrite_files(spark, stored, incoming, layers):
    def upsert():
        result = incremental.upsert_silver(incoming, layers.silver)
        return (
            result.n_inserted,
            result.n_updated,
            list_table_files(spark, layers.silver),
        )

    *counts, files = upsert()
    assert counts == [4, 2]
    assert upsert() == (0, 0, files)


def test_jobs_preserve_table_columns(spark, stored, incoming, layers):
    new_day_df = table(spark, "stored_prices", series("AAA", [3], start=40))
    for job in (
        lambda: incremental.refresh_gold(incoming, layers.silver, layers.gold),
        lambda: incremental.upsert_silver(incoming, layers.silver),
        lambda: incremental.append_new_days(new_day_df, layers.silver),
        lambda: rebuild_from_archive(table(spark, "bronze_bars", [line(1)]), layers),
        lambda: incremental.append_new_days(new_day_df, layers.silver),
    ):
        job()
        assert warehouse.read(spark, layers.silver).columns == list(SILVER_COLUMNS)
        assert warehouse.read(spark, layers.gold).columns == list(GOLD_COLUMNS)
    assert values(warehouse.read(spark, layers.silver), "date") == [day(0), day(40)]


def test_correction_rewrites_only_affected_month_partitions(spark, layers):
    rows = series("A", range(1, 200)) + series("B", [1])
    load_prices(table(spark, "stored_prices", rows), layers)
    before = [list_table_files(spark, name) for name in (layers.silver, layers.gold)]
    correction_df = table(spark, "stored_prices", series("A", [7], start=100))
    assert (
        incremental.refresh_gold(correction_df, layers.silver, layers.gold).count()
        == 31
    )
    incremental.upsert_silver(correction_df, layers.silver)

    after = [list_table_files(spark, name) for name in (layers.silver, layers.gold)]
    changed_partitions = [
        get_partition_values(old ^ new) for old, new in zip(before, after)
    ]
    assert changed_partitions == [{"202504"}, {"202504", "202505"}]
    silver_df = warehouse.read(spark, layers.silver)
    assert_same_rows(warehouse.read(spark, layers.gold), to_gold(silver_df))


def test_failed_overwrite_leaves_all_partitions_unchanged(spark, stored, layers):
    silver_table = LiveTable.of(spark, layers.silver)
    failing_df = stored.withColumn(
        "open", F.when(F.col("close") > 2, F.raise_error("disk on fire"))
    )
    with pytest.raises(Exception, match="disk on fire"):
        silver_table.overwrite(silver_table.partitions_of(stored), failing_df)
    assert_same_rows(warehouse.read(spark, layers.silver), stored)


def test_failed_upsert_leaves_table_unchanged(spark, stored, layers):
    with pytest.raises(Exception, match="malformed"):
        incremental.upsert_silver(
            clean(table(spark, "bronze_bars", MALFORMED_LINES)), layers.silver
        )
    assert_same_rows(warehouse.read(spark, layers.silver), stored)


def test_refreshed_gold_matches_full_recomputation(spark, stored, incoming, layers):
    for _ in range(2):
        incremental.refresh_gold(incoming, layers.silver, layers.gold)
        incremental.upsert_silver(incoming, layers.silver)
        assert_same_rows(
            warehouse.read(spark, layers.gold),
            to_gold(warehouse.read(spark, layers.silver)),
        )


def test_each_line_is_either_accepted_or_quarantined(spark, database):
    lines = [
        line(1),
        line(2),
        line(3, volume=-0.5, date="soon", high=1.0),
        line(4, close=None),
    ]
    accepted = f"{database}.accepted"
    quarantine = f"{database}.quarantine"
    result = quarantine_lines(table(spark, "bronze_bars", lines), accepted, quarantine)
    assert result == QuarantineResult(n_accepted=2, n_quarantined=2)
    assert values(warehouse.read(spark, accepted), "line_id", "date") == [
        (1, day(0)),
        (2, day(0)),
    ]
    assert values(warehouse.read(spark, quarantine), "volume", "reasons") == [
        (-0.5, "bad_date,fractional_volume,high_below_low,negative_volume"),
        (100, "missing_value"),
    ]


def test_rebuild_isolates_failures_per_container(spark, layers, database):
    files = [
        stored_file("east", "raw/1.csv", csv_file(csv_line(close=10))),
        stored_file("west", "raw/1.csv", csv_file(csv_line(on=1, close=20))),
        stored_file("junk", "raw/1.csv", csv_file(csv_line())),
        stored_file("junk", "raw/2.csv", csv_file(csv_line(close="oops"), csv_line())),
        stored_file("idle", "notes.txt", ""),
    ]
    failures = f"{database}.failures"
    assert (
        deployments.rebuild_containers(
            table(spark, "blob_files", files), layers, failures
        )
        == 2
    )
    gold_df = warehouse.read(spark, layers.gold)
    assert values(gold_df, "container", "ma_7") == [("east", 10), ("west", 20)]
    assert values(warehouse.read(spark, failures), "container", "reason") == [
        ("idle", "no_snapshot"),
        ("junk", "bad_number"),
    ]


def test_extraction_reports_containers_without_a_snapshot(spark, caplog):
    notes = stored_file("idle", "notes.txt", "")
    snapshot = stored_file("busy", "raw/1.csv", "")
    with pytest.raises(NoSnapshotError):
        deployments.extract_latest_snapshots(table(spark, "blob_files", [notes]))
    extraction = deployments.extract_latest_snapshots(
        table(spark, "blob_files", [notes, snapshot])
    )
    assert extraction.lines.isEmpty()
    assert values(extraction.without_snapshot, "container") == ["idle"]
    assert "1 containers have no snapshot" in caplog.text


def test_compaction_adds_each_file_once(spark, database):
    content = csv_file(csv_line(), csv_line())
    files = [stored_file("east", f"raw/{i}.csv", content) for i in range(3)]
    appended_counts = [
        deployments.compact_archive(
            table(spark, "blob_files", files[:count]), f"{database}.lines"
        )
        for count in (2, 3, 3)
    ]
    assert appended_counts == [4, 2, 0]
