"""Predict the probability of a higher next close, using logistic regression on recent returns."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.numeric import clip
from barmill.models.features import (
    Backtest,
    expanding_mean,
    linear_score,
    rolling_mean,
    with_feature_vector,
    with_move_sizes,
)
from barmill.operators.metrics import LONG_WINDOW_ROWS, series_window
from barmill.runtime import checkpoint
from barmill.schemas import BAR_KEY

log = logging.getLogger(__name__)

FEATURES = (
    "push",
    "sign",
    "push_before",
    "persistence",
    "drift",
    "flat_share",
    "place_in_range",
)
# Short histories give noisy means, so shrink them toward zero with this many pseudo-observations.
PRIOR_ROWS = 50
MAX_ITERATIONS = 500


def backtest_direction(prices: DataFrame, cutoff: date) -> Backtest:
    """Train on rows whose outcome was known before ``cutoff`` and predict rows on or after it.

    Predictions include ``went_up`` and ``p_up``. The metric is ``auc``, the area under the ROC
    curve.
    """
    examples = checkpoint(_build_examples(prices))
    p_up = _fit(examples.filter(F.col("known_on") < F.lit(cutoff)))
    test_df = examples.filter(F.col("date") >= F.lit(cutoff))
    predictions = test_df.select(*BAR_KEY, "went_up", p_up.alias("p_up"))
    metrics = {"auc": _compute_auc(predictions)}
    log.info("direction model, from %s on: %s", cutoff, metrics)
    return Backtest(predictions, metrics)


def _build_examples(prices: DataFrame) -> DataFrame:
    window = series_window()
    return_pct = F.col("return_pct")
    scaled_return = F.col("push")
    window_exprs = {
        "usual_move": rolling_mean("move", LONG_WINDOW_ROWS),
        "flat_share": rolling_mean((return_pct == 0).cast("double"), LONG_WINDOW_ROWS),
        "known_on": F.lead("date").over(window),
        "went_up": F.lead("close").over(window) > F.col("close"),
    }
    range_position = F.try_divide(
        F.col("close") - F.col("low"), F.col("high") - F.col("low")
    )
    feature_exprs = {
        "sign": F.signum(return_pct),
        "persistence": scaled_return
        * expanding_mean(scaled_return * F.col("push_before"), PRIOR_ROWS),
        "drift": expanding_mean(scaled_return, PRIOR_ROWS),
        "place_in_range": clip(F.coalesce(range_position, F.lit(0.5)), 0.0, 1.0),
    }
    return (
        with_move_sizes(prices)
        .withColumns(window_exprs)
        # Scale the daily return by the ticker's rolling mean absolute return.
        .withColumn(
            "push",
            clip(F.zeroifnull(F.try_divide(return_pct, "usual_move")), -3.0, 3.0),
        )
        .withColumn("push_before", F.lag(scaled_return).over(window))
        .withColumns(feature_exprs)
        .filter((F.col("n_returns") >= 2) & F.isnotnull("known_on"))
        .select(*BAR_KEY, "known_on", "went_up", *FEATURES)
    )


def _fit(train_df: DataFrame) -> Column:
    """Return the fitted probability expression, or the smoothed base rate if a class is missing."""
    n_examples, n_up = train_df.agg(F.count("*"), F.count_if("went_up")).first()
    if n_up in (0, n_examples):
        return F.lit((n_up + 1) / (n_examples + 2))
    labelled = with_feature_vector(train_df, FEATURES).withColumn("label", _label())
    model = LogisticRegression(regParam=1e-3, tol=1e-5, maxIter=MAX_ITERATIONS).fit(
        labelled
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the direction model did not converge in {MAX_ITERATIONS} steps"
        )
    return 1 / (1 + F.exp(-linear_score(model.intercept, model.coefficients, FEATURES)))


def _compute_auc(predictions: DataFrame) -> float | None:
    if predictions.isEmpty():
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_up")
    # The evaluator aggregates by distinct score, so round to limit cardinality to a few thousand.
    return evaluator.evaluate(
        predictions.select(_label(), F.round("p_up", 4).alias("p_up"))
    )


def _label() -> Column:
    return F.col("went_up").cast("double").alias("label")
