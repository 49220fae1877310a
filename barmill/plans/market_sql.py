"""DuckDB SQL equivalents of the queries in :mod:`barmill.plans.market`."""

from barmill.plans.inputs_sql import (
    GOLD_CTE,
    MEMBERS_CTE,
    RETURNS_CTE,
    SERIES_WINDOW,
    TREND,
    change,
)

_MARKET_CTE = "market AS (SELECT date, return_pct AS market_pct FROM returns WHERE ticker = '^ZQALL')"

_CORRELATIONS_CTE = f"""{RETURNS_CTE}, {MEMBERS_CTE},
    pairs AS (
        SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_lists
        FROM members a JOIN members b ON a.watchlist_id = b.watchlist_id AND a.ticker < b.ticker
        GROUP BY ALL),
    correlations AS (
        SELECT ticker_a, ticker_b, n_lists, count(*) AS n_days,
               CASE WHEN min(a.return_pct) < max(a.return_pct)
                     AND min(b.return_pct) < max(b.return_pct)
                    THEN corr(a.return_pct, b.return_pct) END AS correlation
        FROM pairs JOIN returns a ON a.ticker = ticker_a
                   JOIN returns b ON b.ticker = ticker_b AND b.date = a.date
        GROUP BY ALL HAVING n_days >= 30)"""

MARKET_BREADTH_SQL = f"""
    WITH {GOLD_CTE},
    days AS (
        SELECT date, count(*) AS n_tickers, count(*) FILTER (daily_return_pct > 0) AS n_up,
               count(*) FILTER (daily_return_pct < 0) AS n_down,
               count(*) FILTER (daily_return_pct = 0) AS n_flat,
               count(*) FILTER (ma_7 > ma_30) AS n_bullish,
               median(daily_return_pct) AS median_return
        FROM gold GROUP BY date)
    SELECT *, sum(n_up - n_down) OVER (ORDER BY date)::BIGINT AS advance_decline FROM days"""

SIGNAL_FORWARD_RETURNS_SQL = f"""
    WITH {GOLD_CTE},
    outcomes AS (
        SELECT {TREND} AS trend, horizon,
               {change("lead(close, horizon) OVER ahead", "close")} AS forward_pct
        FROM gold, (VALUES (1), (7), (30)) horizons(horizon)
        WINDOW ahead AS (PARTITION BY ticker, horizon ORDER BY date)
        QUALIFY row_number() OVER ahead >= 30 AND forward_pct IS NOT NULL)
    SELECT trend, horizon, count(*) AS n_rows, avg(forward_pct) AS mean_return,
           median(forward_pct) AS median_return, avg((forward_pct > 0)::INTEGER) AS hit_rate
    FROM outcomes GROUP BY ALL"""

VOLATILITY_RANKS_SQL = f"""
    WITH {GOLD_CTE},
    ranked AS (
        SELECT ticker, date, volatility_30,
               rank() OVER (PARTITION BY date ORDER BY volatility_30 DESC) AS risk_rank,
               cume_dist() OVER (PARTITION BY date ORDER BY volatility_30) AS risk_percentile
        FROM gold WHERE volatility_30 IS NOT NULL)
    SELECT *, risk_rank - lag(risk_rank) OVER series AS rank_change FROM ranked WINDOW {SERIES_WINDOW}"""

INDEX_BETA_SQL = f"""
    WITH {RETURNS_CTE}, {_MARKET_CTE},
    fits AS (
        SELECT ticker, count(*) AS n, n >= 30 AND min(market_pct) < max(market_pct) AS can_fit,
               regr_slope(return_pct, market_pct) AS slope,
               regr_intercept(return_pct, market_pct) AS intercept,
               if(min(return_pct) < max(return_pct), corr(return_pct, market_pct), NULL) AS r
        FROM returns JOIN market USING (date) GROUP BY ticker)
    SELECT ticker, coalesce(n, 0) AS n_days,
           CASE WHEN can_fit THEN if(ticker = '^ZQALL', 1, slope) END AS beta,
           CASE WHEN can_fit THEN if(ticker = '^ZQALL', 0, intercept) END AS alpha,
           CASE WHEN can_fit THEN if(ticker = '^ZQALL', 1, r) END AS correlation
    FROM (SELECT DISTINCT ticker FROM stored_prices) LEFT JOIN fits USING (ticker)"""

WATCHLIST_PERFORMANCE_SQL = f"""
    WITH {RETURNS_CTE}, {MEMBERS_CTE}, {_MARKET_CTE},
    baskets AS (
        SELECT watchlist_id, date, count(*) AS n_members, avg(return_pct) AS return_pct
        FROM members JOIN returns USING (ticker) GROUP BY ALL)
    SELECT baskets.*,
           100 * product(1 + return_pct / 100) OVER (PARTITION BY watchlist_id ORDER BY date)
               AS level,
           return_pct - market_pct AS excess_pct
    FROM baskets LEFT JOIN market USING (date)"""

WATCHLIST_CORRELATIONS_SQL = f"WITH {_CORRELATIONS_CTE} SELECT * FROM correlations"

CORRELATION_GROUPS_SQL = f"""
    WITH RECURSIVE {_CORRELATIONS_CTE},
    links AS (
        SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS partner
        FROM correlations WHERE correlation >= 0.7),
    reach(ticker, reached) AS (
        SELECT DISTINCT ticker, ticker FROM stored_prices
        UNION SELECT reach.ticker, partner FROM reach JOIN links ON links.ticker = reached)
    SELECT ticker, min(reached) AS group_id, count(*) AS group_size,
           (SELECT count(*) FROM links WHERE links.ticker = reach.ticker) AS n_links
    FROM reach GROUP BY ticker"""
