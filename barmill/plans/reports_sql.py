"""DuckDB SQL equivalents of the queries in :mod:`barmill.plans.reports`."""

from barmill.plans.inputs_sql import (
    AS_OF,
    GOLD_CTE,
    MEMBERS_CTE,
    SERIES_WINDOW,
    round_half_up,
)

_MEAN_RETURN = "avg(round(daily_return_pct * 1e4)) / 1e4"
_SIDES = "(VALUES ('top', -1), ('bottom', 1)) sides(side, direction)"


def _build_summary_cte(agg_template: str) -> str:
    return f"""{GOLD_CTE},
        figures AS (
            SELECT ticker, max(date) AS latest_date, {agg_template.format("close")} AS latest_close,
                   {_MEAN_RETURN} AS avg_daily_return, {agg_template.format("ma_7")} AS latest_ma7,
                   {agg_template.format("ma_30")} AS latest_ma30,
                   {agg_template.format("volatility_30")} AS latest_volatility,
                   {agg_template.format("volume_avg_30")} AS latest_volume_avg
            FROM gold GROUP BY ticker),
        summary AS (
            SELECT *, if(latest_ma7 > latest_ma30, 'Bullish', 'Bearish') AS trend,
                   row_number() OVER (ORDER BY avg_daily_return DESC NULLS LAST, ticker) AS position
            FROM figures)"""


SUMMARY_CTE = _build_summary_cte("max({})")

_MOVERS_CTE = f"""{GOLD_CTE},
    movers AS (
        SELECT ticker, {round_half_up("avg(daily_return_pct)", 3)} AS avg_return,
               {round_half_up("max(volatility_30)", 3)} AS volatility, max(close) AS latest_close
        FROM gold GROUP BY ticker)"""

TICKER_SUMMARY_SQL = f"WITH {SUMMARY_CTE} SELECT * FROM summary"

TICKER_LATEST_SQL = (
    f"WITH {_build_summary_cte('arg_max_null({}, date)')} SELECT * FROM summary"
)

MOVERS_SQL = f"""
    WITH {_MOVERS_CTE}
    SELECT *, row_number() OVER (ORDER BY avg_return DESC NULLS LAST, ticker) AS position
    FROM movers"""

TOP_BOTTOM_MOVERS_SQL = f"""
    WITH {_MOVERS_CTE}
    SELECT side,
           row_number() OVER (PARTITION BY side ORDER BY direction * avg_return, ticker)::INTEGER
               AS place,
           movers.*
    FROM movers, {_SIDES} WHERE avg_return IS NOT NULL QUALIFY place <= 3"""

WATCHLIST_MOVERS_SQL = f"""
    WITH {_MOVERS_CTE}, {MEMBERS_CTE}
    SELECT watchlist_id, side,
           row_number() OVER (PARTITION BY watchlist_id, side
                              ORDER BY direction * avg_return, ticker)::INTEGER AS place,
           movers.*
    FROM members JOIN movers USING (ticker), {_SIDES}
    WHERE avg_return IS NOT NULL QUALIFY place <= 3"""

RECENT_PERFORMANCE_SQL = f"""
    WITH {GOLD_CTE}
    SELECT * EXCLUDE (volume_avg_30), row_number() OVER (ORDER BY ticker, date) AS position
    FROM gold WHERE date >= {AS_OF} - 30"""

RECENT_TRADING_DAYS_SQL = f"""
    WITH {GOLD_CTE}
    SELECT * EXCLUDE (volume_avg_30),
           row_number() OVER (PARTITION BY ticker ORDER BY date DESC)::INTEGER AS recency
    FROM gold QUALIFY recency <= 30"""

RETURN_DISTRIBUTION_SQL = f"""
    WITH {GOLD_CTE}
    SELECT ticker, count(r) AS n_returns, {round_half_up("avg(r)", 3)} AS mean_return,
           {round_half_up("stddev_samp(r)", 3)} AS std_return, {round_half_up("min(r)", 3)} AS min_return,
           {round_half_up("quantile_cont(r, 0.25)", 3)} AS p25,
           {round_half_up("quantile_cont(r, 0.5)", 3)} AS p50,
           {round_half_up("quantile_cont(r, 0.75)", 3)} AS p75, {round_half_up("max(r)", 3)} AS max_return
    FROM (SELECT ticker, daily_return_pct AS r FROM gold) GROUP BY ticker"""

TICKER_PREVIEW_SQL = f"""
    WITH {GOLD_CTE}, {MEMBERS_CTE}
    SELECT *, row_number() OVER series::INTEGER AS row_no
    FROM gold WHERE ticker IN (SELECT ticker FROM members) WINDOW {SERIES_WINDOW} QUALIFY row_no <= 5"""
