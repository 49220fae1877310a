"""DuckDB SQL equivalents of the queries in :mod:`barmill.plans.archive`."""

from barmill.plans.inputs_sql import (
    ARCHIVE_CTE,
    NUMBERS,
    TREND,
    gold,
    is_outage_active,
    parse_snapshot_time,
    silver,
)

_CLEANED_CTE = f"{ARCHIVE_CTE}, cleaned AS ({silver('lines', by='blob_name,')})"
_RUNS_CTE = """runs AS (
    SELECT blob_name, row_number() OVER (ORDER BY blob_name) AS run,
           row_number() OVER (ORDER BY blob_name DESC) AS age
    FROM (SELECT DISTINCT blob_name FROM archive))"""
_KEYED_CTE = """keyed AS (
    SELECT blob_name, ticker, date FROM lines
    WHERE NOT malformed AND ticker IS NOT NULL AND date IS NOT NULL)"""

SNAPSHOT_DIFF_SQL = f"""
    WITH {_CLEANED_CTE}, {_RUNS_CTE},
    sides AS (SELECT *, ({NUMBERS}) AS bar FROM cleaned JOIN runs USING (blob_name)),
    newer AS (FROM sides WHERE age = 1),
    older AS (FROM sides WHERE age = 2),
    starts AS (SELECT ticker, min(date) AS first_day FROM newer GROUP BY ticker)
    SELECT ticker, date,
           CASE WHEN o.close IS NULL THEN 'added' WHEN n.close IS NOT NULL THEN 'changed'
                WHEN date < first_day THEN 'expired' ELSE 'removed' END AS change,
           o.close AS old_close, n.close AS new_close,
           o.volume AS old_volume, n.volume AS new_volume
    FROM older o FULL JOIN newer n USING (ticker, date) LEFT JOIN starts USING (ticker)
    WHERE o.bar IS DISTINCT FROM n.bar"""

ARCHIVE_BACKFILL_SQL = f"""
    WITH {ARCHIVE_CTE}
    SELECT ticker, date, {NUMBERS}, ingested_at, blob_name FROM lines WHERE valid AND NOT malformed
    QUALIFY row_number() OVER (PARTITION BY ticker, date
                               ORDER BY blob_name DESC, line_id DESC) = 1"""

BAR_VERSION_HISTORY_SQL = f"""
    WITH {_CLEANED_CTE},
    marked AS (
        SELECT *, close IS DISTINCT FROM lag(close) OVER bar
                  OR volume IS DISTINCT FROM lag(volume) OVER bar AS starts
        FROM cleaned WINDOW bar AS (PARTITION BY ticker, date ORDER BY blob_name)),
    versions AS (
        SELECT ticker, date, version, close, volume, min(blob_name) AS valid_from,
               count(*)::INTEGER AS n_snapshots
        FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY ticker, date
                                                   ORDER BY blob_name)::INTEGER AS version
              FROM marked)
        GROUP BY ALL)
    SELECT * EXCLUDE (n_snapshots),
           lead(valid_from) OVER (PARTITION BY ticker, date ORDER BY version) AS valid_to,
           valid_to IS NULL AS is_current, n_snapshots
    FROM versions"""

REPORT_REPLAY_SQL = f"""
    WITH {_CLEANED_CTE},
    reports AS (
        SELECT blob_name, ticker, count(*) OVER run AS n_rows, date, close, ma_7, ma_30,
               volatility_30, {TREND} AS trend
        FROM ({gold("cleaned", by="blob_name,")})
        WINDOW run AS (PARTITION BY blob_name, ticker) QUALIFY date = max(date) OVER run)
    SELECT *, trend <> lag(trend) OVER (PARTITION BY ticker ORDER BY blob_name) AS trend_changed
    FROM reports"""

TICKER_COVERAGE_CHANGES_SQL = f"""
    WITH {ARCHIVE_CTE}, {_RUNS_CTE},
    present AS (
        SELECT run, ticker, count(*) AS n_lines, min(run) OVER (PARTITION BY ticker) AS first_run
        FROM archive JOIN runs USING (blob_name) WHERE ticker IS NOT NULL GROUP BY run, ticker),
    carried AS (SELECT * REPLACE (run + 1 AS run) FROM present),
    changes AS (
        SELECT run, ticker, if(first_run < run, 'returned', 'new') AS change, n_lines
        FROM present ANTI JOIN carried USING (run, ticker) WHERE run > 1
        UNION ALL
        SELECT run, ticker, 'vanished', n_lines FROM carried ANTI JOIN present USING (run, ticker))
    SELECT blob_name, ticker, change, n_lines,
           EXISTS (FROM feed_outages o
                   WHERE o.ticker = changes.ticker AND {is_outage_active(parse_snapshot_time("blob_name"))})
               AS in_outage
    FROM changes JOIN runs USING (run)"""

LATE_BARS_SQL = f"""
    WITH {ARCHIVE_CTE}, {_KEYED_CTE},
    arrivals AS (SELECT ticker, date, min(blob_name) AS first_blob FROM keyed GROUP BY ALL),
    spans AS (SELECT ticker, blob_name, min(date) AS low, max(date) AS high FROM keyed GROUP BY ALL)
    SELECT ticker, date, first_blob, count(*)::INTEGER AS n_missed,
           (({parse_snapshot_time("first_blob")})::DATE - date)::INTEGER AS delay_days
    FROM arrivals JOIN spans USING (ticker)
    WHERE blob_name < first_blob AND low < date AND date < high GROUP BY ticker, date, first_blob"""

APPROX_HEAVY_TICKERS_SQL = f"""
    WITH {ARCHIVE_CTE}
    SELECT ticker, count(*) AS est_lines, sum(count(*)) OVER ()::BIGINT AS total_lines
    FROM archive WHERE ticker IS NOT NULL GROUP BY ticker QUALIFY est_lines * 100 >= total_lines"""

# Exact values of the counts that ``approx_archive_cardinality`` estimates.
EXACT_ARCHIVE_CARDINALITY_SQL = f"""
    WITH {ARCHIVE_CTE}, {_KEYED_CTE}
    SELECT blob_name, count(*) AS n_lines, count(DISTINCT ticker) AS est_tickers,
           count(DISTINCT (ticker, date)) AS est_bars,
           (SELECT count(DISTINCT (ticker, date)) FROM keyed earlier
            WHERE earlier.blob_name <= keyed.blob_name) AS est_bars_so_far
    FROM keyed GROUP BY blob_name"""
