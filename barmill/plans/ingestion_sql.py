"""DuckDB SQL equivalents of the queries in :mod:`barmill.plans.ingestion`."""

from barmill.plans.inputs_sql import (
    MEMBERS_CTE,
    RUN_TIME,
    STORED_PRICES_CTE,
    is_outage_active,
    nan_to_null,
)

ENTRIES_CTE = rf"""
    listed AS (
        SELECT watchlist_id, coalesce(lookback, '1y') AS period,
               unnest(string_split(tickers, ',')) AS ticker,
               generate_subscripts(string_split(tickers, ','), 1)::INTEGER AS entry_no,
               try_cast(regexp_extract(period, '^\d+') AS INTEGER) AS amount
        FROM watchlists),
    down AS (SELECT DISTINCT ticker FROM feed_outages WHERE {is_outage_active(RUN_TIME)}),
    entries AS (
        SELECT watchlist_id, entry_no, ticker,
               ({RUN_TIME} - CASE
                   WHEN regexp_full_match(period, '\d{{1,3}}d') THEN to_days(amount)
                   WHEN regexp_full_match(period, '\d{{1,3}}mo') THEN to_months(amount)
                   WHEN regexp_full_match(period, '\d{{1,3}}y') THEN to_years(amount)
               END)::DATE AS start,
               down.ticker IS NOT NULL AS is_down, start IS NULL OR is_down AS failed
        FROM listed LEFT JOIN down USING (ticker)),
    in_period AS (
        SELECT * FROM entries JOIN quote_feed USING (ticker)
        WHERE trade_date > start AND trade_date <= {RUN_TIME}::DATE),
    fetched AS (SELECT * FROM in_period WHERE NOT failed)"""

BRONZE_PROJECTION = f"""
    printf('%s 00:00:00%s%02d:%02d', trade_date::VARCHAR, if(utc_offset < 0, '-', '+'),
           abs(utc_offset) // 60, abs(utc_offset) % 60) AS date,
    {nan_to_null("open", "high", "low", "close")}, volume,
    {nan_to_null("dividends", "stock_splits", "capital_gains")}, ticker"""

INGEST_LAND_SNAPSHOT_SQL = f"""
    WITH {ENTRIES_CTE}
    SELECT 'raw/2025-06-30_21-30-00.csv' AS blob_name, {BRONZE_PROJECTION}, {RUN_TIME} AS ingested_at
    FROM fetched"""

INGEST_STATUS_SQL = f"""
    WITH {ENTRIES_CTE},
    counts AS (SELECT watchlist_id, entry_no, count(*) AS n FROM fetched GROUP BY ALL)
    SELECT watchlist_id, entry_no, ticker,
           CASE WHEN failed THEN 'failed' WHEN n > 0 THEN 'ok' ELSE 'empty' END AS status,
           coalesce(n, 0) AS n_rows
    FROM entries LEFT JOIN counts USING (watchlist_id, entry_no)"""

INGEST_TICKERS_SQL = f"""
    WITH {MEMBERS_CTE} SELECT * FROM quote_feed WHERE ticker IN (SELECT ticker FROM members)"""

INGEST_LOOKBACK_SQL = f"""
    WITH {ENTRIES_CTE}
    SELECT watchlist_id, entry_no, quote_id, ticker, start, trade_date FROM in_period"""

TAG_LINEAGE_SQL = f"""
    SELECT quote_id, {BRONZE_PROJECTION}, {RUN_TIME}::VARCHAR AS ingested_at FROM quote_feed"""

UNION_FEEDS_SQL = f"""
    WITH {STORED_PRICES_CTE}
    SELECT * RENAME (trade_date AS date), 'quote_feed' AS feed FROM quote_feed
    UNION ALL BY NAME SELECT *, 'stored_prices' AS feed FROM stored"""
