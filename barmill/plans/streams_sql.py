"""DuckDB SQL that reproduces the final results of :mod:`barmill.plans.streams`."""

from barmill.plans.archive_sql import ARCHIVE_BACKFILL_SQL
from barmill.plans.extraction_sql import FILES_CTE
from barmill.plans.inputs_sql import (
    ARCHIVE_CTE,
    GOLD_CTE,
    NUMBERS,
    REQUESTS_CTE,
    SERIES_WINDOW,
    TREND,
    change,
    silver,
)
from barmill.plans.insights_sql import (
    DEEP_DIVE_PROMPT,
    QUESTION_PROMPT,
    RESPONSE,
    SUMMARY_PROMPT,
    PROMPT_INPUTS_CTE,
)

_TOKEN_CAP = """
    CASE kind WHEN 'summary' THEN 1024 WHEN 'question' THEN 512 WHEN 'deep_dive' THEN 768 END"""

STREAM_SNAPSHOT_REFRESH_SQL = f"""
    WITH {FILES_CTE},
    chosen AS (
        SELECT container, max(blob_name) AS blob_name
        FROM verdicts WHERE reason IS NULL GROUP BY container),
    loaded AS (SELECT * FROM lines SEMI JOIN chosen USING (container, blob_name))
    {silver("loaded", by="container, blob_name,")}"""

STREAM_SILVER_UPSERT_SQL = f"""
    WITH {ARCHIVE_CTE}
    SELECT ticker, date, {NUMBERS}, ingested_at, blob_name FROM lines WHERE NOT malformed
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY blob_name DESC, line_id DESC) = 1
        AND valid"""

STREAM_GOLD_METRICS_SQL = f"WITH {GOLD_CTE} SELECT * FROM gold"

STREAM_LATEST_QUOTE_SQL = f"""
    SELECT ticker, date, close, volume, lag(date) OVER series AS previous_date,
           lag(close) OVER series AS previous_close,
           {change("close", "previous_close")} AS change_pct
    FROM ({ARCHIVE_BACKFILL_SQL}) WINDOW {SERIES_WINDOW} QUALIFY lead(date) OVER series IS NULL"""

STREAM_TREND_ALERTS_SQL = f"""
    WITH {GOLD_CTE}
    SELECT * FROM (SELECT ticker, date, {TREND} AS trend, close, ma_7, ma_30 FROM gold)
    WINDOW {SERIES_WINDOW} QUALIFY trend <> lag(trend) OVER series"""

STREAM_INGEST_MONITOR_SQL = f"""
    WITH {ARCHIVE_CTE}
    SELECT time_bucket(INTERVAL 5 MINUTES, ingested_at) AS window_start, count(*) AS n_lines,
           count(DISTINCT ticker) AS n_tickers, count(*) FILTER (malformed OR NOT valid) AS n_bad,
           n_bad / n_lines AS bad_share
    FROM lines WHERE ingested_at IS NOT NULL GROUP BY window_start"""

STREAM_REQUEST_DEMAND_SQL = f"""
    WITH {REQUESTS_CTE}
    SELECT date_trunc('hour', timezone('UTC', requested_at)) AS window_start, kind,
           count(*) AS n_requests, count(DISTINCT watchlist_id) AS n_watchlists,
           n_requests * {_TOKEN_CAP} AS token_budget
    FROM requests WHERE requested_at IS NOT NULL AND {_TOKEN_CAP} IS NOT NULL
    GROUP BY window_start, kind"""

STREAM_INSIGHT_SERVING_SQL = f"""
    WITH {PROMPT_INPUTS_CTE}
    SELECT request_id, kind,
           CASE WHEN {_TOKEN_CAP} IS NULL OR kind = 'question' AND question IS NULL THEN 'rejected'
                WHEN kind = 'deep_dive' AND history IS NULL THEN 'no_data'
                ELSE 'answered' END AS status,
           CASE WHEN status = 'answered'
                THEN if(kind = 'deep_dive', n_rows, coalesce(n_tickers, 0)) END
               AS n_items,
           CASE WHEN status = 'answered' THEN {_TOKEN_CAP} END AS max_tokens,
           CASE WHEN status <> 'answered' THEN NULL WHEN kind = 'summary' THEN {SUMMARY_PROMPT}
                WHEN kind = 'question' THEN {QUESTION_PROMPT} ELSE {DEEP_DIVE_PROMPT} END AS prompt,
           {RESPONSE} AS response
    FROM informed"""
