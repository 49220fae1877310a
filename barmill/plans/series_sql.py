"""DuckDB SQL equivalents of the queries in :mod:`barmill.plans.series`."""

from barmill.plans.inputs_sql import AS_OF, GOLD_CTE, SERIES_WINDOW, TREND, change


def _assign_run_ids(relation: str, value_col: str) -> str:
    """Build a gaps-and-islands subquery with each run keyed by (ticker, ``value_col``, run)."""
    return f"""(
        SELECT *, date = max(date) OVER (PARTITION BY ticker) AS is_last,
               row_number() OVER series
                   - row_number() OVER (PARTITION BY ticker, {value_col} ORDER BY date) AS run
        FROM {relation} WINDOW {SERIES_WINDOW})"""


def _return_since(start_date: str) -> str:
    return change(
        "arg_max(close, date)",
        f"arg_max(close, date) FILTER (date <= DATE '{start_date}')",
    )


SERIES_GAPS_SQL = f"""
    SELECT ticker, date, lead(date) OVER series AS next_date,
           (coalesce(next_date, {AS_OF}) - date)::INTEGER AS gap_days,
           if(next_date IS NULL, 'ended', 'hole') AS kind,
           {change("lead(close) OVER series", "close")} AS jump_pct
    FROM stored_prices WINDOW {SERIES_WINDOW} QUALIFY gap_days > 4"""

STALE_PRICE_RUNS_SQL = f"""
    SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows, close,
           count(*) FILTER (volume = 0) AS n_zero_volume, bool_or(is_last) AS ongoing
    FROM {_assign_run_ids("stored_prices", "close")} GROUP BY ticker, close, run HAVING n_rows >= 3"""

CALENDAR_FILL_SQL = """
    WITH days AS (
        SELECT ticker, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM stored_prices GROUP BY ticker)
    SELECT d.ticker, d.date, p.date AS source_date, close, if(p.date < d.date, 0, volume) AS volume,
           p.date < d.date AS filled
    FROM days d ASOF JOIN stored_prices p ON d.ticker = p.ticker AND d.date >= p.date"""

TREND_SPELLS_SQL = f"""
    WITH {GOLD_CTE}, signals AS (SELECT *, {TREND} AS trend FROM gold)
    SELECT ticker, min(date) AS start_date, max(date) AS end_date, trend, count(*) AS n_rows,
           {change("arg_max(close, date)", "arg_min(close, date)")} AS change_pct,
           bool_or(is_last) AS ongoing
    FROM {_assign_run_ids("signals", "trend")} GROUP BY ticker, trend, run"""

UNUSUAL_MOVES_SQL = f"""
    WITH {GOLD_CTE},
    scored AS (
        SELECT ticker, date, daily_return_pct,
               daily_return_pct / lag(if(volatility_30 > 0, volatility_30, NULL)) OVER series
                   AS return_score,
               volume / lag(CASE WHEN volume_avg_30 > 0 THEN volume_avg_30 END) OVER series
                   AS volume_ratio
        FROM gold JOIN stored_prices USING (ticker, date) WINDOW {SERIES_WINDOW})
    SELECT *, CASE WHEN abs(return_score) > 3 AND volume_ratio > 3 THEN 'both'
                   WHEN abs(return_score) > 3 THEN 'price' ELSE 'volume' END AS kind
    FROM scored WHERE abs(return_score) > 3 OR volume_ratio > 3"""

MAX_DRAWDOWN_SQL = f"""
    WITH falls AS (
        SELECT ticker, date, max(close) OVER series AS peak, (peak - close) / peak * 100 AS drawdown
        FROM stored_prices WINDOW {SERIES_WINDOW}),
    worst AS (
        SELECT *, arg_max(drawdown, date) OVER (PARTITION BY ticker) AS current_drawdown_pct
        FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, date) = 1)
    SELECT ticker, drawdown AS max_drawdown_pct,
           max(p.date) FILTER (drawdown > 0 AND p.date < w.date AND close = peak) AS peak_date,
           max(w.date) FILTER (drawdown > 0) AS trough_date,
           min(p.date) FILTER (drawdown > 0 AND p.date > w.date AND close >= peak) AS recovery_date,
           current_drawdown_pct
    FROM worst w JOIN stored_prices p USING (ticker)
    GROUP BY ticker, drawdown, current_drawdown_pct"""

YEAR_RANGE_BREAKOUTS_SQL = """
    SELECT ticker, date, close, if(close > max(close) OVER past, 'high', 'low') AS kind,
           count(*) OVER past AS n_past, max(close) OVER past AS past_high,
           min(close) OVER past AS past_low
    FROM stored_prices
    WINDOW past AS (PARTITION BY ticker ORDER BY date
                    RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY n_past >= 30 AND (close > past_high OR close < past_low)"""

PRICE_TREND_FIT_SQL = f"""
    SELECT ticker, count(*) AS n_rows, regr_slope(close, x) AS slope,
           regr_intercept(close, x) AS intercept,
           CASE WHEN min(close) < max(close) THEN regr_r2(close, x) END AS r_squared
    FROM (SELECT *, date - {AS_OF} AS x FROM stored_prices) WHERE x >= -30
    GROUP BY ticker HAVING n_rows >= 3"""

PERIOD_BARS_SQL = f"""
    WITH bars AS (
        SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start,
               arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
               arg_max(close, date) AS close, sum(volume)::BIGINT AS volume,
               sum(dividends) AS dividends, count(*) AS n_days
        FROM stored_prices, (VALUES ('week'), ('month')) grains(grain) GROUP BY ALL)
    SELECT *, {change("close", "lag(close) OVER periods")} AS return_pct
    FROM bars WINDOW periods AS (PARTITION BY ticker, grain ORDER BY period_start)"""

TRAILING_RETURNS_SQL = f"""
    SELECT ticker, max(date) AS price_date, arg_max(close, date) AS close,
           {_return_since("2025-05-29")} AS return_1d, {_return_since("2025-05-25")} AS return_5d,
           {_return_since("2025-04-30")} AS return_1mo, {_return_since("2024-05-30")} AS return_1y
    FROM stored_prices WHERE date <= {AS_OF} GROUP BY ticker"""

CORPORATE_ACTION_SUMMARY_SQL = """
    SELECT ticker, year(date)::INTEGER AS year, count(*) FILTER (dividends > 0) AS n_dividends,
           coalesce(sum(dividends) FILTER (dividends > 0), 0) AS dividend_total,
           count(*) FILTER (stock_splits > 0) AS n_splits,
           coalesce(product(stock_splits) FILTER (stock_splits > 0), 1) AS split_factor,
           arg_max(close, date) AS last_close, dividend_total / last_close * 100 AS yield_pct
    FROM stored_prices GROUP BY ticker, year(date) HAVING n_dividends + n_splits > 0"""
