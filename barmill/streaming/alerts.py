"""Emit an alert each time a ticker's short moving average crosses its long moving average."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barmill.functions.numeric import HALF_TOLERANCE
from barmill.operators.metrics import (
    LONG_WINDOW_ROWS,
    METRIC_DECIMALS,
    SHORT_WINDOW_ROWS,
)
from barmill.runtime import pickle_modules_by_value

pickle_modules_by_value(__name__)

LATE_BARS = "late_bars"
ALERT_SCHEMA = (
    "ticker STRING, date DATE, trend STRING, close DOUBLE, ma_7 DOUBLE, ma_30 DOUBLE"
)
# The state function uses epoch days, which pandas processes much faster than date objects.
_CROSSING_SCHEMA = ALERT_SCHEMA.replace("DATE", "INT")
_LATE = "Late"
_STATE_SCHEMA = "last_day INT, closes ARRAY<DOUBLE>, is_bullish BOOLEAN"


def trend_alerts(bars: DataFrame) -> DataFrame:
    """Return a stream of the days on which a ticker's trend changes from its previous row.

    Bars may be out of order within a batch. Alerts cannot be retracted, so a bar dated on or before
    one from an earlier batch is dropped as late and counted in the ``LATE_BARS`` observed metric of
    the batch's progress. Per-ticker state holds the last day, the trend and the trailing closes
    needed for the next window frame.
    """
    return (
        bars.select("ticker", F.unix_date("date").alias("date"), "close")
        .groupBy("ticker")
        .applyInPandasWithState(
            _update_trend_state,
            _CROSSING_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .observe(LATE_BARS, F.count_if(F.col("trend") == _LATE).alias("n_bars"))
        .where(F.col("trend") != _LATE)
        .withColumn("date", F.date_from_unix_date("date"))
    )


def append_alerts(bars: DataFrame, folder: str) -> DataStreamWriter:
    """Append each alert to a Parquet folder, exactly once."""
    return trend_alerts(bars).writeStream.format("parquet").option("path", folder)


def _update_trend_state(
    key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    # The first row has equal averages and counts as bearish, so start bearish to avoid an alert.
    last_day, previous_closes, was_bullish = (
        state.get if state.exists else (-np.inf, [], False)
    )
    bars = pd.concat(batches)
    days, first_indices = np.unique(bars["date"], return_index=True)
    is_new = days > last_day
    if not is_new.all():
        late_rows = {"ticker": key[0], "date": days[~is_new], "trend": _LATE}
        yield pd.DataFrame(late_rows).assign(close=np.nan, ma_7=np.nan, ma_30=np.nan)
    if not is_new.any():
        return
    days = days[is_new]
    new_closes = bars["close"].to_numpy()[first_indices[is_new]]

    closes = np.concatenate([previous_closes, new_closes])
    short_ma = _moving_average(closes, SHORT_WINDOW_ROWS)[len(previous_closes) :]
    long_ma = _moving_average(closes, LONG_WINDOW_ROWS)[len(previous_closes) :]
    is_bullish = short_ma > long_ma
    state.update(
        (int(days[-1]), closes[1 - LONG_WINDOW_ROWS :].tolist(), bool(is_bullish[-1]))
    )

    is_crossover = np.diff(is_bullish, prepend=was_bullish)
    if is_crossover.any():
        yield pd.DataFrame(
            {
                "ticker": key[0],
                "date": days[is_crossover],
                "trend": np.where(is_bullish[is_crossover], "Bullish", "Bearish"),
                "close": new_closes[is_crossover],
                "ma_7": short_ma[is_crossover],
                "ma_30": long_ma[is_crossover],
            }
        )


def _moving_average(closes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the trailing moving average of positive closes, rounded to match Gold."""
    sums = np.convolve(closes, np.ones(window_size))[: len(closes)]
    means = sums / np.minimum(np.arange(1, len(closes) + 1), window_size)
    scale = 10.0**METRIC_DECIMALS
    return np.floor(means * scale + (0.5 + HALF_TOLERANCE * scale)) / scale
