"""DuckDB SQL equivalents of the queries in :mod:`barmill.plans.cleaning`."""

from collections.abc import Sequence

from barmill.plans.inputs_sql import ARCHIVE_CTE, LATEST_SNAPSHOT_CTE, gold, nan_to_null
from barmill.schemas import BRONZE_COLUMNS, GOLD_COLUMNS, SILVER_COLUMNS

_COMPLETE_PREDICATE = """
    ticker IS NOT NULL AND date IS NOT NULL AND NOT isnan(open + high + low + close + volume)"""
_NONPOSITIVE_PREDICATE = "(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0)"


def _build_profile_sql(layer: str, table: str, columns: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{layer}' AS layer, '{name}' AS column_name, {ordinal} AS ordinal,
                   replace(lower(typeof(min({name}))), 'varchar', 'string') AS data_type,
                   count(*) AS n_rows,
                   count(*) FILTER ({name} IS NULL
                       OR typeof({name}) = 'DOUBLE' AND {name}::VARCHAR LIKE '%nan') AS n_missing
            FROM {table}""" for ordinal, name in enumerate(columns, start=1)
    )


SILVER_BUILD_SQL = f"WITH {LATEST_SNAPSHOT_CTE} SELECT * FROM silver"

FILTER_VOLUME_SQL = f"WITH {LATEST_SNAPSHOT_CTE} SELECT * FROM silver WHERE volume >= 0"

CAST_COLUMNS_SQL = f"""
    WITH {ARCHIVE_CTE}
    SELECT line_id, date, ingested_at, volume,
           CASE WHEN bad_date THEN 'bad_date' WHEN bad_ingested_at THEN 'bad_ingested_at'
                WHEN fractional THEN 'fractional_volume' END AS fault
    FROM lines"""

DEDUP_KEEP_LAST_SQL = f"""
    WITH {LATEST_SNAPSHOT_CTE}
    SELECT ticker, date, line_id, raw.close, volume, count(*) OVER bar AS n_lines
    FROM lines JOIN (SELECT line_id, close FROM newest) raw USING (line_id)
    WINDOW bar AS (PARTITION BY ticker, date) QUALIFY line_id = max(line_id) OVER bar"""

DROP_CRITICAL_NULLS_SQL = (
    f"WITH {ARCHIVE_CTE} SELECT * FROM archive WHERE {_COMPLETE_PREDICATE}"
)

FILL_CORPORATE_ACTIONS_SQL = (
    f"WITH {ARCHIVE_CTE} SELECT line_id, dividends, stock_splits FROM lines"
)

FILTER_POSITIVE_PRICES_SQL = (
    f"{DROP_CRITICAL_NULLS_SQL} AND NOT {_NONPOSITIVE_PREDICATE}"
)

FILTER_HIGH_LOW_SQL = f"{DROP_CRITICAL_NULLS_SQL} AND high >= low"

QUALITY_FUNNEL_SQL = f"""
    WITH {ARCHIVE_CTE},
    judged AS (
        SELECT blob_name, CASE
            WHEN malformed THEN 'malformed'
            WHEN line_id < max(line_id) OVER (PARTITION BY blob_name, malformed, ticker, date)
                THEN 'duplicate'
            WHEN NOT coalesce({_COMPLETE_PREDICATE}, false) THEN 'missing'
            WHEN {_NONPOSITIVE_PREDICATE} THEN 'nonpositive'
            WHEN high < low THEN 'inverted'
            ELSE 'kept' END AS outcome
        FROM lines)
    SELECT blob_name, count(*) AS n_lines,
           count(*) FILTER (outcome = 'malformed') AS n_malformed,
           count(*) FILTER (outcome = 'duplicate') AS n_duplicate,
           count(*) FILTER (outcome = 'missing') AS n_missing,
           count(*) FILTER (outcome = 'nonpositive') AS n_nonpositive,
           count(*) FILTER (outcome = 'inverted') AS n_inverted,
           count(*) FILTER (outcome = 'kept') AS n_kept,
           n_malformed = 0 AS loadable
    FROM judged GROUP BY blob_name"""

BAR_QUARANTINE_SQL = f"""
    WITH {ARCHIVE_CTE}
    SELECT line_id, blob_name, ticker, date, concat_ws(',',
               CASE WHEN bad_date THEN 'bad_date' END,
               CASE WHEN bad_ingested_at THEN 'bad_ingested_at' END,
               CASE WHEN fractional THEN 'fractional_volume' END,
               CASE WHEN ticker IS NULL OR date IS NULL THEN 'missing_key' END,
               CASE WHEN open + high + low + close + volume IS NULL THEN 'missing_value' END,
               CASE WHEN {_NONPOSITIVE_PREDICATE} THEN 'nonpositive_price' END,
               CASE WHEN high < low THEN 'high_below_low' END,
               CASE WHEN volume < 0 THEN 'negative_volume' END) AS reasons
    FROM (SELECT * REPLACE ({nan_to_null("open", "high", "low", "close", "volume")}) FROM archive)
    JOIN (SELECT line_id, bad_date, bad_ingested_at, fractional FROM lines) USING (line_id)
    WHERE reasons <> ''"""

DUPLICATE_CONFLICTS_SQL = f"""
    WITH {LATEST_SNAPSHOT_CTE}
    SELECT ticker, date, count(*) AS n_lines,
           count(DISTINCT (open, high, low, close, volume)) AS n_variants,
           count(*) FILTER (valid) AS n_valid, max(line_id) AS last_line_id,
           n_valid > 0 AND NOT arg_max(valid, line_id) AS day_lost
    FROM lines WHERE NOT malformed AND ticker IS NOT NULL AND date IS NOT NULL
    GROUP BY ticker, date HAVING n_variants > 1"""

LAYER_PROFILE_SQL = f"""
    WITH {LATEST_SNAPSHOT_CTE}, gold AS ({gold("silver")})
    {_build_profile_sql("bronze", "newest", BRONZE_COLUMNS)}
    UNION ALL {_build_profile_sql("silver", "silver", SILVER_COLUMNS)}
    UNION ALL {_build_profile_sql("gold", "gold", GOLD_COLUMNS)}"""

ROWS_PER_TICKER_SQL = f"""
    WITH {LATEST_SNAPSHOT_CTE} SELECT ticker, count(*) AS rows_count FROM silver GROUP BY ticker"""
