import csv
import io
import math
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barmill.functions import csv_text, numeric, snapshots, text, times
from tests.builders import NAN


def evaluate(spark, column_fn, inputs, data_type="string"):
    """Apply a column function to each input and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(inputs)), f"place INT, value {data_type}")
    return [
        row[1]
        for row in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_rounds_half_away_from_zero_within_tolerance(spark):
    cases = {
        1.2345: 1.235,
        -1.2345: -1.235,
        1.2344999995: 1.235,
        1.234499: 1.234,
        1e300: 1e300,
    }
    assert_cases(
        spark,
        lambda col: numeric.round_half_away(col, 3),
        {**cases, None: None},
        "double",
    )


def test_rounding_does_not_return_negative_zero(spark):
    (zero,) = evaluate(
        spark, lambda col: numeric.round_half_away(col, 3), [-0.0001], "double"
    )
    assert math.copysign(1, zero) == 1


def test_is_fractional_flags_non_int64_values_and_ignores_missing(spark):
    cases = {
        100.0: False,
        1.5: True,
        -(2.0**63): False,
        2.0**63: True,
        NAN: False,
        None: False,
    }
    assert_cases(spark, numeric.is_fractional, cases, "double")


def test_bar_date_is_utc_date_of_timestamp(spark):
    cases = {
        "2026-01-02 00:00:00+09:00": date(2026, 1, 1),
        "2026-01-02 00:00:00-05:00": date(2026, 1, 2),
        "2026-01-02 23:45:00-00:30": date(2026, 1, 3),
        "1969-12-31 12:00:00+00:00": date(1969, 12, 31),
        "2026-02-29 00:00:00+00:00": None,
        "2026-01-02 00:00:00": None,
        " 2026-01-02 00:00:00+00:00": None,
    }
    assert_cases(spark, lambda col: times.utc_day(times.parse_bar_time(col)), cases)


def test_lookback_start_uses_calendar_units(spark):
    cases = {
        "5d": date(2024, 3, 26),
        "1mo": date(2024, 2, 29),
        "2y": date(2022, 3, 31),
        None: date(2023, 3, 31),
        "1 year": None,
        "1Y": None,
        "": None,
    }
    assert_cases(spark, lambda col: times.lookback_start(col, date(2024, 3, 31)), cases)


def test_snapshot_name_encodes_utc_run_time(spark):
    run_time = datetime(2025, 7, 1, 6, 30, 5, tzinfo=timezone(timedelta(hours=9)))
    name = snapshots.snapshot_name(run_time)
    assert name == "raw/2025-06-30_21-30-05.csv"
    assert (
        snapshots.snapshot_name(run_time.astimezone(UTC).replace(tzinfo=None)) == name
    )
    cases = {
        name: run_time.timestamp(),
        "raw/copy.csv": None,
        "2025-06-30 21:30:05": None,
    }
    assert_cases(spark, lambda col: F.unix_seconds(snapshots.snapshot_time(col)), cases)


@pytest.mark.parametrize(
    ("render", "cases"),
    [
        (text.money, {1234.5: "$1234.50", 1.005: "$1.01", None: "n/a"}),
        (text.percent, {1.2345: "1.235%", -0.0001: "0.000%", None: "n/a"}),
        (
            text.whole_number,
            {1234567.9: "1,234,567", -0.9: "0", -1000.5: "-1,000", None: "n/a"},
        ),
    ],
)
def test_number_formatting(spark, render, cases):
    assert_cases(spark, render, cases, "double")


def test_parse_number_accepts_only_decimal_numbers(spark):
    valid_cases = {" -1.5e2 ": -150.0, "+.5": 0.5, "7.": 7.0}
    invalid_cases = dict.fromkeys(
        ["", "NaN", "Infinity", "1d", "0x10", "1e999", "\t1", "1 2", "-", "."]
    )
    assert_cases(spark, csv_text.parse_number, valid_cases | invalid_cases)


def all_records(content):
    return F.transform(csv_text.split_records(content), csv_text.split_fields)


def to_csv(records, line_ending):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(records)
    return buffer.getvalue()


RECORDS = st.lists(st.lists(st.text(' ,"\na📈', max_size=4), max_size=4), max_size=5)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(RECORDS, st.sampled_from(["\n", "\r\n"])), min_size=10, max_size=30
    )
)
def test_csv_text_round_trips(spark, files):
    contents = [to_csv(records, line_ending) for records, line_ending in files]
    expected = [[record for record in records if record] for records, _ in files]

    def parse_header(content):
        return csv_text.split_fields(csv_text.first_record(content))

    assert evaluate(spark, all_records, contents) == expected
    assert evaluate(spark, parse_header, contents) == [
        rows[0] if rows else None for rows in expected
    ]


def test_parses_long_quoted_fields_and_unbalanced_quotes(spark):
    long_field = 'a""\n,' * 50_000
    content = f'"{long_field}",5" disk\nnext,"cut off'
    (records,) = evaluate(spark, all_records, [content])
    assert records == [[long_field.replace('""', '"'), '5" disk'], ["next", "cut off"]]
