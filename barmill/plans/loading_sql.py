"""DuckDB SQL equivalents of the queries in :mod:`barmill.plans.loading`."""

from barmill.plans.ingestion_sql import BRONZE_PROJECTION, ENTRIES_CTE
from barmill.plans.inputs_sql import (
    LATEST_SNAPSHOT_CTE,
    NUMBERS,
    RUN_TIME,
    SERIES_WINDOW,
    STORED_PRICES_CTE,
    gold,
    silver,
    cast_to_silver,
)

_DAILY_RUN_CTE = f"""{ENTRIES_CTE},
    landed AS (
        SELECT row_number() OVER (ORDER BY watchlist_id, entry_no, quote_id) AS line_id,
               {BRONZE_PROJECTION}, {RUN_TIME}::VARCHAR AS ingested_at
        FROM fetched),
    lines AS ({cast_to_silver("landed")}),
    silver AS ({silver("lines")}),
    gold AS ({gold("silver")})"""

# Run summary, excluding the duration, which cannot be reproduced in SQL.
RUN_COUNTS_SQL = f"""
    WITH {_DAILY_RUN_CTE}
    SELECT 'raw/2025-06-30_21-30-00.csv' AS blob_name,
           (SELECT count(*) FROM landed) AS rows_ingested,
           (SELECT count(*) FROM silver) AS rows_silver, count(*) AS rows_gold,
           count(DISTINCT ticker) AS n_tickers, avg(close) AS mean_close,
           avg(volatility_30) AS mean_volatility
    FROM gold"""

RUN_RESTART_SQL = f"WITH {_DAILY_RUN_CTE} SELECT * FROM gold"

WAREHOUSE_REBUILD_SQL = f"WITH {LATEST_SNAPSHOT_CTE} {gold('silver')}"

LOAD_VERIFICATION_SQL = f"""
    WITH {LATEST_SNAPSHOT_CTE},
    stacked AS (
        SELECT ticker, 'before' AS source FROM stored_prices
        UNION ALL SELECT ticker, 'raw' FROM newest
        UNION ALL SELECT ticker, 'loaded' FROM silver)
    SELECT if(grouping(ticker) = 1, 'total', 'ticker') AS scope, ticker,
           count(*) FILTER (source = 'before') AS rows_before,
           count(*) FILTER (source = 'raw') AS rows_raw,
           count(*) FILTER (source = 'loaded') AS rows_silver, rows_silver AS rows_gold
    FROM stacked GROUP BY ROLLUP (ticker)"""

PREPARE_FOR_SINK_SQL = f"""
    WITH {STORED_PRICES_CTE}
    SELECT ticker AS "TICKER", date::VARCHAR AS "DATE", open AS "OPEN", high AS "HIGH",
           low AS "LOW", close AS "CLOSE", volume AS "VOLUME", dividends AS "DIVIDENDS",
           stock_splits AS "STOCK_SPLITS", ingested_at AS "INGESTED_AT"
    FROM stored"""

TABLE_APPEND_SQL = f"""
    WITH {LATEST_SNAPSHOT_CTE}, {STORED_PRICES_CTE}
    SELECT * REPLACE (date::VARCHAR AS date) FROM (
        FROM stored
        UNION ALL
        FROM silver n ANTI JOIN stored o ON o.ticker = n.ticker AND o.date >= n.date)"""

TABLE_TRUNCATE_SQL = f"WITH {LATEST_SNAPSHOT_CTE} SELECT * FROM silver"

SILVER_UPSERT_SQL = f"""
    WITH {LATEST_SNAPSHOT_CTE}, {STORED_PRICES_CTE}
    SELECT *, 'kept' AS action FROM stored ANTI JOIN silver USING (ticker, date)
    UNION ALL SELECT *, 'unchanged' FROM stored SEMI JOIN silver USING (ticker, date, {NUMBERS})
    UNION ALL SELECT *, 'inserted' FROM silver ANTI JOIN stored USING (ticker, date)
    UNION ALL SELECT *, 'updated'
              FROM (FROM silver SEMI JOIN stored USING (ticker, date))
              ANTI JOIN stored USING (ticker, date, {NUMBERS})"""

GOLD_INCREMENTAL_REFRESH_SQL = f"""
    WITH {LATEST_SNAPSHOT_CTE},
    merged AS (
        SELECT ticker, date, coalesce(n.close, o.close) AS close,
               coalesce(n.volume, o.volume) AS volume,
               o.close IS NULL OR coalesce(n.close <> o.close OR n.volume <> o.volume, false)
                   AS touched
        FROM stored_prices o FULL JOIN silver n USING (ticker, date)),
    reach AS (
        SELECT ticker, date, bool_or(touched) OVER (series ROWS 30 PRECEDING) AS refreshed
        FROM merged WINDOW {SERIES_WINDOW})
    SELECT * FROM ({gold("merged")}) JOIN reach USING (ticker, date)"""

INCREMENTAL_DAILY_RUN_SQL = f"""
    WITH {ENTRIES_CTE}, {STORED_PRICES_CTE},
    landed AS (
        SELECT quote_id AS line_id, {BRONZE_PROJECTION}, {RUN_TIME}::VARCHAR AS ingested_at
        FROM quote_feed SEMI JOIN (FROM entries WHERE NOT is_down) USING (ticker)
        WHERE trade_date <= {RUN_TIME}::DATE),
    lines AS ({cast_to_silver("landed")}),
    bars AS ({silver("lines")}),
    last_rows AS (FROM stored QUALIFY date = max(date) OVER (PARTITION BY ticker)),
    actions AS (
        SELECT ticker, max(o.date) AS last_day,
               CASE WHEN last_day IS NULL THEN 'new'
                    WHEN bool_or(n.date = o.date AND abs(n.close / o.close - 1) <= 1e-6)
                        THEN 'appended'
                    ELSE 'reloaded' END AS action
        FROM bars n LEFT JOIN last_rows o USING (ticker) GROUP BY ticker),
    merged AS (
        FROM stored ANTI JOIN (FROM actions WHERE action = 'reloaded') USING (ticker)
        UNION ALL
        SELECT bars.* FROM bars JOIN actions USING (ticker)
        WHERE action <> 'appended' OR date > last_day)
    SELECT g.*, coalesce(action, 'kept') AS action
    FROM ({gold("merged")}) g LEFT JOIN actions USING (ticker)"""

MULTI_PERIOD_RUNS_SQL = f"""
    WITH {ENTRIES_CTE},
    runs AS (
        SELECT *, 'raw' AS prefix FROM fetched
        UNION ALL
        SELECT * FROM entries JOIN quote_feed USING (ticker)
        JOIN (VALUES ('raw_max'), ('raw_ytd')) periods(prefix)
            ON prefix = 'raw_max' OR year(trade_date) = year({RUN_TIME})
        WHERE NOT is_down AND trade_date <= {RUN_TIME}::DATE),
    landed AS (
        SELECT prefix, row_number() OVER (ORDER BY watchlist_id, entry_no, quote_id) AS line_id,
               {BRONZE_PROJECTION}, {RUN_TIME}::VARCHAR AS ingested_at
        FROM runs),
    lines AS ({cast_to_silver("landed")}),
    silver AS ({silver("lines", by="prefix,")}),
    counts AS (SELECT prefix, ticker, count(*) AS rows_ingested FROM landed GROUP BY ALL)
    SELECT prefix, ticker, prefix || '/2025-06-30_21-30-00.csv' AS blob_name, rows_ingested,
           count(date) AS rows_silver, min(date) AS first_date, max(date) AS last_date,
           avg(close) AS mean_close, avg(volatility_30) AS mean_volatility
    FROM counts LEFT JOIN ({gold("silver", by="prefix,")}) USING (prefix, ticker)
    GROUP BY prefix, ticker, rows_ingested"""

RESTATEMENT_CHECK_SQL = f"""
    WITH {LATEST_SNAPSHOT_CTE},
    pairs AS (
        SELECT ticker, date, n.close / o.close AS ratio, abs(ratio - 1) > 1e-6 AS changed
        FROM silver n JOIN stored_prices o USING (ticker, date))
    SELECT ticker, count(*) AS n_common, count(*) FILTER (changed) AS n_changed,
           median(ratio) AS median_ratio, min(date) FILTER (changed) AS first_changed,
           max(date) FILTER (changed) AS last_changed,
           CASE WHEN n_changed = 0 THEN 'unchanged' WHEN n_changed > n_common / 2 THEN 'restated'
                ELSE 'corrected' END AS verdict
    FROM pairs GROUP BY ticker"""

SPLIT_REBASE_HISTORY_SQL = f"""
    WITH {LATEST_SNAPSHOT_CTE},
    splits AS (
        SELECT ticker, product(stock_splits) AS split FROM silver
        WHERE stock_splits > 0
          AND date > (SELECT max(date) FROM stored_prices o WHERE o.ticker = silver.ticker)
        GROUP BY ticker)
    SELECT ticker, date, coalesce(split, 1) AS factor, open / factor AS open, high / factor AS high,
           low / factor AS low, close / factor AS close, volume * factor AS volume,
           dividends / factor AS dividends
    FROM stored_prices LEFT JOIN splits USING (ticker)"""
