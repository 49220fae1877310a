"""Compare iterative and approximate operators against local reference implementations."""

import statistics

import numpy as np
import pandas as pd
import pytest

from barmill.operators import (
    clipping,
    correlation,
    estimates,
    exponential,
    factor,
    similarity,
)
from barmill.plans import archive, archive_sql, market_sql
from barmill.plans.inputs import stored_prices
from barmill.sources.datasets import read_input
from tests.builders import closes_of, series, table
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def prices(spark, data_dir):
    return stored_prices(spark, data_dir)


def compute_reference_returns(prices):
    pdf = (
        prices.select("ticker", "date", "close")
        .toPandas()
        .sort_values(["ticker", "date"])
    )
    prev_close = pdf.groupby("ticker")["close"].shift()
    return pdf.assign(
        change=(pdf["close"] - prev_close) / prev_close * 100
    ).reset_index(drop=True)


def compute_reference_profiles(prices):
    returns = compute_reference_returns(prices).pivot(
        index="ticker", columns="date", values="change"
    )
    returns = returns[(returns.count(axis=1) >= 30) & (returns.nunique(axis=1) > 1)]
    centered = returns.sub(returns.mean(axis=1), axis=0).fillna(0)
    return centered.div(np.linalg.norm(centered, axis=1), axis=0)


def assert_exponential_metrics(prices):
    returns = compute_reference_returns(prices).assign(
        square=lambda pdf: pdf["change"] ** 2
    )
    actual = (
        exponential.exponential_metrics(prices)
        .toPandas()
        .sort_values(["ticker", "date"])
    )

    def compute_ema(column, span):
        return (
            returns.groupby("ticker")[column]
            .ewm(span=span, adjust=False)
            .mean()
            .to_numpy()
        )

    np.testing.assert_allclose(actual["ema_7"], compute_ema("close", 7), rtol=1e-11)
    np.testing.assert_allclose(actual["ema_30"], compute_ema("close", 30), rtol=1e-11)
    np.testing.assert_allclose(
        actual["ew_volatility"], compute_ema("square", 30) ** 0.5, rtol=1e-11
    )


def test_exponential_metrics(prices):
    assert_exponential_metrics(prices)


def test_exponential_metrics_over_many_blocks(spark):
    closes = np.random.default_rng(3).uniform(1, 1000, 12_000)
    rows = series("LONG", closes)
    assert_exponential_metrics(table(spark, "stored_prices", rows))


def test_clipped_volatility(prices):
    expected = {}
    for ticker, returns in (
        compute_reference_returns(prices).dropna().groupby("ticker")["change"]
    ):
        remaining, n_passes = list(returns), 0
        while len(remaining) >= 2:
            mean, stddev = statistics.mean(remaining), statistics.stdev(remaining)
            inliers = [value for value in remaining if abs(value - mean) <= 3 * stddev]
            if len(inliers) == len(remaining):
                expected[ticker] = pytest.approx(
                    (len(returns), len(remaining), n_passes, mean, stddev)
                )
                break
            remaining, n_passes = inliers, n_passes + 1
    assert {
        row[0]: row[1:] for row in clipping.clipped_volatility(prices).collect()
    } == expected


def test_market_factor(prices):
    profiles = compute_reference_profiles(prices)
    loadings = profiles @ np.linalg.svd(profiles, full_matrices=False).Vh[0]
    actual = factor.market_factor(prices).toPandas().set_index("ticker").sort_index()
    assert list(actual.index) == list(profiles.index)
    np.testing.assert_allclose(
        actual["loading"], loadings * np.sign(loadings.sum()), atol=1e-9
    )
    np.testing.assert_allclose(actual["explained_share"], (loadings**2).mean())


def test_leading_eigenvector_converges_with_small_eigengap():
    eigenvalues = np.linspace(0, 1, 3000)
    vector = factor.leading_eigenvector(
        lambda block: eigenvalues[:, None] * block, len(eigenvalues)
    )
    assert abs(vector[-1]) == pytest.approx(1, abs=1e-10)


def assert_search_finds_true_pairs(prices, **settings):
    profiles = compute_reference_profiles(prices)
    similarities = (profiles @ profiles.T).rename_axis(None).stack()
    similar_pairs = similarities[similarities >= 0.8]
    expected = {
        pair: value for pair, value in similar_pairs.items() if pair[0] < pair[1]
    }
    rows = similarity.find_similar_tickers(prices, **settings).collect()
    actual = {(row.ticker_a, row.ticker_b): row.similarity for row in rows}
    assert len(actual) == len(rows) >= 0.97 * len(expected) > 0
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert {pair for pair, value in expected.items() if value > 1 - 1e-9} <= set(actual)


def test_similar_tickers(prices):
    assert_search_finds_true_pairs(prices)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"chunk_size": 1},
        {"plan": similarity.LshPlan.for_universe(10**6, 0.8, 0.995)},
    ],
)
def test_similar_tickers_near_threshold_and_with_many_identical_profiles(
    spark, settings
):
    rng = np.random.default_rng(4)
    returns_by_ticker = {f"TWIN{index}": np.sin(np.arange(60)) for index in range(60)}
    returns_by_ticker["MIRROR"] = -returns_by_ticker["TWIN0"]
    for index in range(150):
        base_returns = rng.normal(0, 1, 60)
        returns_by_ticker |= {
            f"{side}{index}": base_returns + rng.normal(0, 0.48, 60) for side in "LR"
        }
    rows = [
        row
        for first_close, (ticker, returns) in enumerate(
            returns_by_ticker.items(), start=1
        )
        for row in series(ticker, closes_of(returns, first=first_close))
    ]
    assert_search_finds_true_pairs(table(spark, "stored_prices", rows), **settings)


def test_correlations_match_sql_with_small_chunk_size(spark, data_dir, prices):
    watchlists = read_input(spark, data_dir, "watchlists")
    assert_same_rows(
        correlation.watchlist_correlations(watchlists, prices, chunk_size=3),
        run_sql(market_sql.WATCHLIST_CORRELATIONS_SQL, data_dir),
    )


def test_quantile_estimates_are_within_their_rank_error(prices):
    returns = compute_reference_returns(prices).dropna()
    groups = dict(list(returns.groupby(returns["date"].astype(str).str[:7])["change"]))
    groups["all"] = returns["change"]
    actual = estimates.estimate_return_quantiles(prices).collect()
    assert len(actual) == len(groups) * len(estimates.PERCENTILES)
    for month, percentile, n_returns, estimate in actual:
        group = groups[month]
        tolerance = estimates.RANK_ERROR * n_returns + 1
        assert n_returns == len(group)
        assert (group < estimate).sum() - tolerance <= percentile / 100 * n_returns
        assert (group <= estimate).sum() + tolerance >= percentile / 100 * n_returns


def test_cardinality_estimates_are_within_three_percent(spark, data_dir):
    counts = run_sql(archive_sql.EXACT_ARCHIVE_CARDINALITY_SQL, data_dir)
    exact = counts.sort_by("blob_name").to_pandas()
    estimated = (
        archive.approx_archive_cardinality(spark, data_dir)
        .orderBy("blob_name")
        .toPandas()
    )
    assert list(estimated["n_lines"]) == list(exact["n_lines"])
    pd.testing.assert_frame_equal(estimated, exact, check_exact=False, rtol=0.03)
