"""Evaluate models on out-of-time holdout data and injected anomalies."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from barmill.models.anomalies import score_anomalies
from barmill.models.clusters import FEATURES, cluster_by_risk
from barmill.models.direction import backtest_direction
from barmill.models.volatility import backtest_volatility
from barmill.plans.inputs import TRAINING_CUTOFF, stored_prices
from barmill.schemas import PRICE_COLUMNS
from tests.builders import closes_of, day, series, table, values
from tests.compare import assert_same_rows
from tests.test_against_brute_force import compute_reference_returns


@pytest.fixture
def prices(spark, sample_dir):
    return stored_prices(spark, sample_dir)


def held_out(pdf, horizon):
    by_ticker = pdf.groupby("ticker")
    has_context = (by_ticker.cumcount() >= 2) & (
        by_ticker.cumcount(ascending=False) >= horizon
    )
    return pdf[has_context & (pdf["date"] >= TRAINING_CUTOFF)]


def test_direction_model_beats_chance_on_holdout(prices):
    reference = compute_reference_returns(prices)
    reference["went_up"] = (
        reference.groupby("ticker")["close"].shift(-1) > reference["close"]
    )
    backtest = backtest_direction(prices, TRAINING_CUTOFF)
    actual = backtest.predictions.toPandas().sort_values(["ticker", "date"])
    columns = ["ticker", "date", "went_up"]
    assert (
        actual[columns].values.tolist()
        == held_out(reference, 1)[columns].values.tolist()
    )

    up, down = (
        actual["p_up"][actual["went_up"] == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(up[:, None] - down).mean() + 1) / 2
    assert actual["p_up"].between(0, 1).all()
    assert auc >= 0.58
    assert backtest.quality["auc"] == pytest.approx(auc, abs=0.002)


def test_volatility_forecast_beats_both_baselines_on_holdout(prices):
    reference = compute_reference_returns(prices)
    reference["realized"] = reference.groupby("ticker")["change"].transform(
        lambda returns: returns.rolling(10)
        .apply(lambda x: x.std(ddof=1), raw=True)
        .shift(-10)
    )
    backtest = backtest_volatility(prices, TRAINING_CUTOFF)
    actual = backtest.predictions.toPandas().sort_values(["ticker", "date"])
    np.testing.assert_allclose(
        actual["realized"], held_out(reference, 10)["realized"], atol=1e-12
    )

    errors = backtest.quality
    assert (actual["forecast"] >= 0).all() and np.isfinite(actual["forecast"]).all()
    assert errors["model_error"] == pytest.approx(
        (actual["forecast"] - actual["realized"]).abs().median(), rel=1e-12
    )
    assert errors["model_error"] < 0.95 * errors["trailing_volatility_error"]
    assert errors["model_error"] < 0.95 * errors["training_median_error"]


@pytest.mark.parametrize(
    ("backtest", "prediction"),
    [(backtest_direction, "p_up"), (backtest_volatility, "forecast")],
)
def test_predictions_have_no_lookahead_bias(prices, backtest, prediction):
    is_future = F.col("date") > F.lit(date(2025, 4, 1))
    scale = F.when(is_future, F.dayofmonth("date")).otherwise(1)
    scaled_columns = {name: F.col(name) * scale for name in ("close", "high", "volume")}
    perturbed_prices = prices.withColumns(scaled_columns)
    before, after = (
        backtest(df, TRAINING_CUTOFF)
        .predictions.where(~is_future)
        .select("ticker", "date", prediction)
        for df in (prices, perturbed_prices)
    )
    assert_same_rows(after, before)


@pytest.mark.parametrize("closes", [[5.0] * 40, range(1, 41), [1, 2] * 20])
@pytest.mark.parametrize("cutoff", [day(0), day(14)])
def test_predictions_stay_in_range_with_degenerate_training_data(spark, closes, cutoff):
    prices = table(spark, "stored_prices", series("A", closes))
    probabilities = values(backtest_direction(prices, cutoff).predictions, "p_up")
    forecasts = values(backtest_volatility(prices, cutoff).predictions, "forecast")
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)
    assert forecasts and all(0 <= forecast < np.inf for forecast in forecasts)


def test_forecast_tracks_extreme_volatility(spark):
    prices = table(spark, "stored_prices", series("WILD", [1, 3] * 40))
    predictions = backtest_volatility(prices, day(50)).predictions.toPandas()
    assert predictions["realized"].min() > 100
    np.testing.assert_allclose(
        predictions["forecast"], predictions["realized"], rtol=0.1
    )


def test_clusters_are_compact_and_use_exact_percentile_ranks(prices):
    returns = compute_reference_returns(prices).groupby("ticker")["change"]
    volume = (
        prices.select("ticker", "volume").toPandas().groupby("ticker")["volume"].mean()
    )
    actual = cluster_by_risk(prices).toPandas().set_index("ticker").sort_index()
    for feature, measure in zip(FEATURES, (returns.mean(), returns.std(), volume)):
        percentile_ranks = measure[returns.count() >= 30].rank(method="max", pct=True)
        assert actual[feature].to_dict() == pytest.approx(percentile_ranks.to_dict())

    points = actual[list(FEATURES)].to_numpy()
    clusters = actual["cluster"].to_numpy()
    assert set(clusters) == {0, 1, 2, 3}
    means = actual.groupby("cluster").mean().to_numpy()
    distances = ((points[:, None] - means) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((points - means[clusters]) ** 2).sum() <= 0.55 * (
        (points - points.mean(0)) ** 2
    ).sum()


@pytest.mark.parametrize("n_shapes", [1, 2, 4])
def test_up_to_k_distinct_feature_vectors_get_separate_clusters(spark, n_shapes):
    rows = [
        row
        for shape in range(n_shapes)
        for replica in range(1 + 9 * (shape == 0))
        for row in series(
            f"{shape}-{replica}", closes_of(np.sin(np.arange(30)) * (shape + 1))
        )
    ]
    clustered_df = cluster_by_risk(table(spark, "stored_prices", rows))
    assert sorted(set(values(clustered_df, "cluster"))) == list(range(n_shapes))
    assert len(set(values(clustered_df, *FEATURES, "cluster"))) == n_shapes


def test_flags_only_injected_anomalies(spark):
    rng = np.random.default_rng(6)
    tickers = {
        f"T{i}": series(f"T{i}", closes_of(rng.normal(0, 1 + i / 10, 119)))
        for i in range(30)
    }
    for row in (row for rows in tickers.values() for row in rows):
        row["volume"] = int(rng.lognormal(12, 0.3))
        row["high"] = row["close"] * rng.uniform(1, 1.03)
    tickers["T0"][50].update(
        {col: tickers["T0"][50][col] * 100 for col in PRICE_COLUMNS}
    )
    tickers["T1"][-1].update(
        {col: tickers["T1"][-1][col] / 100 for col in PRICE_COLUMNS}
    )
    tickers["T2"][9].update(high=tickers["T2"][9]["close"] * 0.99)
    tickers["T3"][7].update(volume=-150_000)
    for row in tickers["T4"][21:30]:
        row.update({col: tickers["T4"][20][col] for col in PRICE_COLUMNS})

    scores = score_anomalies(table(spark, "stored_prices", sum(tickers.values(), [])))
    assert scores.count() == 30 * 120
    assert values(scores.where("is_suspicious"), "ticker", "date", "reason") == [
        ("T0", day(50), "price_spike"),
        ("T1", day(119), "price_spike"),
        ("T2", day(9), "outside_range"),
        ("T3", day(7), "odd_volume"),
        *(("T4", day(offset), "stuck_quote") for offset in range(20, 30)),
    ]
