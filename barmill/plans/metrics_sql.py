"""DuckDB SQL equivalents of the queries in :mod:`barmill.plans.metrics`."""

from barmill.plans.inputs_sql import GOLD_CTE, TREND

GOLD_METRICS_SQL = f"WITH {GOLD_CTE} SELECT * FROM gold"
DAILY_RETURN_SQL = f"WITH {GOLD_CTE} SELECT ticker, date, daily_return_pct FROM gold"
MOVING_AVERAGE_7_SQL = f"WITH {GOLD_CTE} SELECT ticker, date, ma_7 FROM gold"
MOVING_AVERAGE_30_SQL = f"WITH {GOLD_CTE} SELECT ticker, date, ma_30 FROM gold"
VOLATILITY_30_SQL = f"WITH {GOLD_CTE} SELECT ticker, date, volatility_30 FROM gold"
VOLUME_AVERAGE_30_SQL = f"WITH {GOLD_CTE} SELECT ticker, date, volume_avg_30 FROM gold"
TREND_SIGNAL_SQL = f"WITH {GOLD_CTE} SELECT ticker, date, {TREND} AS trend FROM gold"
