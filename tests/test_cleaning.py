import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from barmill.functions.snapshots import NoSnapshotError
from barmill.operators.cleaning import clean
from barmill.schemas import SILVER_COLUMNS
from barmill.sources.archive import get_latest_snapshot
from tests.builders import NAN, day, line, table, values


def cleaned(spark, lines, **options):
    return clean(table(spark, "bronze_bars", lines), **options)


def test_column_order_matches_silver_schema(spark):
    assert cleaned(spark, [line(1)]).columns == list(SILVER_COLUMNS)


def test_deduplication_keeps_last_line_regardless_of_ingestion_time(spark):
    lines = [
        line(9, close=11.0, ingested_at="2025-01-01 00:00:00"),
        line(2),
        line(3, "BBB"),
    ]
    assert values(cleaned(spark, lines), "ticker", "close") == [
        ("AAA", 11.0),
        ("BBB", 10.0),
    ]


def test_drops_date_when_its_last_line_is_invalid(spark):
    assert values(
        cleaned(spark, [line(1), line(2, close=None), line(3, on=1)]), "date"
    ) == [day(1)]


def test_validation_rules(spark):
    valid = {
        "flat": {"high": 9.0},
        "close above high": {"close": 50.0},
        "negative": {"volume": -1},
    }
    invalid = {
        "null": {"close": None},
        "nan": {"open": NAN},
        "no volume": {"volume": NAN},
        "zero": {"low": 0.0},
        "below zero": {"close": -5.0},
        "inverted": {"high": 100.0, "low": 200.0},
        "undated": {"date": None},
    }
    lines = [
        line(n, name, **fields)
        for n, (name, fields) in enumerate((valid | invalid).items())
    ]
    assert values(cleaned(spark, lines), "ticker") == sorted(valid)
    assert "negative" not in values(
        cleaned(spark, lines, drop_negative_volume=True), "ticker"
    )


def test_missing_corporate_actions_default_to_zero_and_ingested_at_stays_null(spark):
    silver_df = cleaned(
        spark, [line(1, dividends=NAN, stock_splits=None, ingested_at=None)]
    )
    assert values(silver_df, "dividends", "stock_splits", "ingested_at") == [
        (0.0, 0.0, None)
    ]


@pytest.mark.parametrize(
    ("fault", "fields"),
    [
        ("bad_date", {"date": "soon"}),
        ("bad_ingested_at", {"ingested_at": "pending"}),
        ("fractional_volume", {"volume": 1.5}),
    ],
)
def test_malformed_line_fails_job_unless_skipped(spark, fault, fields):
    lines = [line(1), line(2, close=11.0, **fields)]
    with pytest.raises(PySparkException, match=f"malformed line 2 .*{fault}"):
        cleaned(spark, lines).collect()
    assert values(cleaned(spark, lines, skip_malformed=True), "close") == [10.0]


def test_lenient_timestamp_parsing_is_opt_in(spark):
    expected_dates = {
        "2025-01-06": day(0),
        " 2025-01-07 23:59:59.5 ": day(1),
        "2025-01-08T23:00:00Z": day(2),
        "2025-01-10T00:00:00+0900": day(3),
        "2025-01-10 23:00:00-05:00": day(5),
    }
    lines = [
        line(line_id, date=text, ingested_at=text)
        for line_id, text in enumerate(expected_dates)
    ]
    assert values(cleaned(spark, lines, lenient_times=True), "date") == list(
        expected_dates.values()
    )
    assert cleaned(spark, lines, skip_malformed=True).isEmpty()
    with pytest.raises(PySparkException, match="bad_date"):
        cleaned(spark, [line(1, date="12:00:00")], lenient_times=True).collect()


def test_downstream_filter_does_not_bypass_malformed_line_check(spark):
    silver_df = cleaned(spark, [line(1), line(2, ticker=None, date="soon")])
    with pytest.raises(PySparkException, match="malformed line 2"):
        silver_df.filter(F.col("ticker") == "AAA").count()


def test_dropped_rows_are_counted_under_first_failed_check(spark):
    observation = Observation()
    lines = [
        line(1, close=None),
        line(2),
        line(3, on=1, close=None, open=-1.0),
        line(4, on=2, open=-1.0, high=1.0),
        line(5, on=3, high=1.0),
    ]
    cleaned(spark, lines, report=observation).collect()
    assert observation.get == {
        "n_lines": 5,
        "n_malformed": 0,
        "n_duplicate": 1,
        "n_missing": 1,
        "n_nonpositive": 1,
        "n_inverted": 1,
        "n_kept": 1,
    }


def test_only_files_under_raw_are_snapshots(spark):
    non_snapshot_line = line(3, blob_name="raw_test/2030.csv")
    archive_df = table(
        spark,
        "bronze_bars",
        [line(1), line(2, blob_name="raw/2024.csv"), non_snapshot_line],
    )
    assert values(get_latest_snapshot(archive_df), "line_id") == [1]
    with pytest.raises(NoSnapshotError):
        get_latest_snapshot(table(spark, "bronze_bars", [non_snapshot_line]))
