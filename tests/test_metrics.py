import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barmill.operators import metrics, reports
from barmill.schemas import GOLD_COLUMNS, METRIC_COLUMNS
from tests.builders import day, series, table, values
from tests.compare import assert_same_rows


@pytest.fixture
def small_gold(spark):
    rows = series("A", [100, 110, 99, 99], step=10) + series("B", [50])
    return metrics.to_gold(table(spark, "stored_prices", rows))


def test_metrics_use_row_based_frames_and_allow_partial_windows(small_gold):
    assert [
        row[2:] for row in values(small_gold, "ticker", "date", *METRIC_COLUMNS)
    ] == [
        (None, 100, 100, None, 1000),
        (10, 105, 105, None, 1500),
        (-10, 103, 103, 14.1421, 2000),
        (0, 102, 102, 10, 2500),
        (None, 50, 50, None, 1000),
    ]


def test_large_constant_returns_have_zero_volatility(spark):
    closes = [101.234567**i for i in range(35)]
    gold_df = metrics.to_gold(table(spark, "stored_prices", series("A", closes)))
    assert set(values(gold_df, "volatility_30")) == {None, 0}


def test_peak_and_current_summaries_differ(small_gold):
    columns = ("ticker", "latest_close", "latest_volatility", "trend", "position")
    peaks = reports.rank_by_return(reports.peak_summary(small_gold))
    current = reports.rank_by_return(reports.current_summary(small_gold))
    assert values(peaks, *columns) == [
        ("A", 110, 14.1421, "Bearish", 1),
        ("B", 50, None, "Bearish", 2),
    ]
    assert values(current, *columns) == [
        ("A", 99, 10, "Bearish", 1),
        ("B", 50, None, "Bearish", 2),
    ]


def test_recent_days_filter_has_inclusive_start_and_no_upper_bound(small_gold):
    recent_df = reports.filter_recent_days(small_gold, as_of=day(15), days=5)
    assert values(recent_df, "date") == [day(10), day(20), day(30)]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(100, 100_000), min_size=1, max_size=40))
def test_custom_window_sizes_match_pandas(spark, cents):
    closes = pd.Series(cents) / 100
    prices = table(spark, "stored_prices", series("A", closes))
    actual = metrics.with_metrics(
        prices, short_frame=2, long_frame=5, places=6
    ).toPandas()
    actual = actual.sort_values("date", ignore_index=True)
    expected = {
        "ma_2": closes.rolling(2, min_periods=1).mean(),
        "ma_5": closes.rolling(5, min_periods=1).mean(),
        "volatility_5": (closes.pct_change() * 100)
        .rolling(5, min_periods=2)
        .apply(pd.Series.std),
    }
    for name, column in expected.items():
        np.testing.assert_allclose(actual[name].astype(float), column, atol=1e-5)


def test_spike_outside_window_does_not_affect_metrics(spark):
    prices = table(spark, "stored_prices", series("A", [0.1, 1e15, *[0.1] * 31]))
    assert values(metrics.compute_latest_metrics(prices), "ma_30", "volatility_30") == [
        (0.1, 0.0)
    ]


def test_affected_metrics_match_full_recomputation(spark):
    closes = np.random.default_rng(1).uniform(10, 20, 300).round(2)
    prices = table(
        spark, "stored_prices", series("A", closes) + series("QUIET", closes)
    )
    changed_days = [0, 62, 70, 160, 299]
    is_changed = (F.col("ticker") == "A") & F.col("date").isin(
        [day(i) for i in changed_days]
    )
    affected_dates = [day(i + offset) for i in changed_days for offset in range(31)]
    assert_same_rows(
        metrics.affected_metrics(prices.withColumn("touched", is_changed)).select(
            *GOLD_COLUMNS
        ),
        metrics.to_gold(prices).where(
            (F.col("ticker") == "A") & F.col("date").isin(affected_dates)
        ),
    )
