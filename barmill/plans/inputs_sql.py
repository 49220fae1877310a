"""Shared DuckDB SQL fragments. Each input table is expected as a view of the same name.

Uppercase constants are common table expressions or other reusable SQL fragments. Timestamps are
returned as timezone-naive UTC.
"""

RUN_TIME = "TIMESTAMP '2025-06-30 21:30:00'"
AS_OF = "DATE '2025-05-30'"
NUMBERS = "open, high, low, close, volume, dividends, stock_splits"


def round_half_up(value: str, scale: int) -> str:
    """Build SQL that rounds ties away from zero, treating values within 1e-9 of a tie as ties."""
    return f"(round(({value}) + sign({value}) * 1e-9, {scale}) + 0e0)"


def change(new: str, old: str) -> str:
    return f"(({new}) - ({old})) / ({old}) * 100"


def nan_to_null(*columns: str) -> str:
    return ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns)


def parse_snapshot_time(name_col: str) -> str:
    """Build SQL that parses the UTC timestamp from a snapshot name, yielding null if invalid."""
    pattern = r"raw/\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d\.csv"
    timestamp = f"try_strptime({name_col}, 'raw/%Y-%m-%d_%H-%M-%S.csv')"
    return f"CASE WHEN regexp_full_match({name_col}, '{pattern}') THEN {timestamp} END"


def is_outage_active(timestamp: str) -> str:
    start_utc = "timezone('UTC', starts_at)"
    end_utc = "timezone('UTC', ends_at)"
    return (
        f"({start_utc} <= {timestamp} AND (ends_at IS NULL OR {timestamp} < {end_utc}))"
    )


def cast_to_silver(table: str) -> str:
    """Build SQL that casts Bronze lines to Silver types, treating NaN as null.

    Adds the ``malformed`` and ``valid`` flags.
    """
    timestamp_pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d"
    return rf"""
        SELECT * EXCLUDE (day, fetched) REPLACE (
                   day AS date, fetched AS ingested_at,
                   CASE WHEN NOT fractional THEN volume::BIGINT END AS volume,
                   coalesce(dividends, 0) AS dividends, coalesce(stock_splits, 0) AS stock_splits),
               date IS NOT NULL AND day IS NULL AS bad_date,
               ingested_at IS NOT NULL AND fetched IS NULL AS bad_ingested_at,
               bad_date OR bad_ingested_at OR fractional AS malformed,
               coalesce(ticker IS NOT NULL AND day IS NOT NULL AND volume IS NOT NULL AND open > 0
                        AND high > 0 AND low > 0 AND close > 0 AND high >= low, false) AS valid
        FROM (
            SELECT * REPLACE ({nan_to_null(*NUMBERS.split(", "))}),
                   CASE WHEN regexp_full_match(date, '{timestamp_pattern}[+-]\d\d:[0-5]\d')
                        THEN timezone('UTC', try_cast(date AS TIMESTAMPTZ))::DATE END AS day,
                   CASE WHEN regexp_full_match(ingested_at, '{timestamp_pattern}(\.\d{{1,6}})?')
                        THEN try_cast(ingested_at AS TIMESTAMP) END AS fetched,
                   coalesce(NOT isnan(volume) AND (volume <> floor(volume)
                            OR try_cast(volume AS BIGINT) IS NULL), false) AS fractional
            FROM {table})"""


def silver(typed_lines: str, by: str = "") -> str:
    """Build SQL that keeps the last well-formed line per ticker and date, if that line is valid.

    ``by`` lists additional partition columns and must end with a comma when set.
    """
    return f"""
        SELECT {by} ticker, date, {NUMBERS}, ingested_at
        FROM {typed_lines} WHERE NOT malformed
        QUALIFY line_id = max(line_id) OVER (PARTITION BY {by} ticker, date) AND valid"""


def gold(prices: str, by: str = "") -> str:
    """Build SQL that computes Gold metrics from Silver rows.

    ``by`` lists additional partition columns and must end with a comma when set.
    """
    window_spec = f"PARTITION BY {by} ticker ORDER BY date"
    daily_return = round_half_up(change("close", f"lag(close) OVER ({window_spec})"), 4)
    return f"""
        SELECT {by} ticker, date, close, daily_return_pct,
               {round_half_up("avg(close) OVER short", 4)} AS ma_7,
               {round_half_up("avg(close) OVER long", 4)} AS ma_30,
               {round_half_up("stddev_samp(daily_return_pct) OVER long", 4)} AS volatility_30,
               {round_half_up("avg(volume) OVER long", 4)} AS volume_avg_30
        FROM (SELECT *, {daily_return} AS daily_return_pct FROM {prices})
        WINDOW short AS ({window_spec} ROWS 6 PRECEDING), long AS ({window_spec} ROWS 29 PRECEDING)"""


SERIES_WINDOW = "series AS (PARTITION BY ticker ORDER BY date)"
TREND = "CASE WHEN ma_7 > ma_30 THEN 'Bullish' ELSE 'Bearish' END"

STORED_PRICES_CTE = """stored AS (
    SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at) FROM stored_prices)"""
GOLD_CTE = f"gold AS ({gold('stored_prices')})"
RETURNS_CTE = f"""returns AS (
    SELECT ticker, date, {change("close", "lag(close) OVER series")} AS return_pct
    FROM stored_prices WINDOW {SERIES_WINDOW} QUALIFY return_pct IS NOT NULL)"""

ARCHIVE_CTE = f"""
    archive AS (SELECT * FROM bronze_bars WHERE starts_with(blob_name, 'raw/')),
    lines AS ({cast_to_silver("archive")})"""
LATEST_SNAPSHOT_CTE = f"""
    newest AS (
        SELECT * FROM bronze_bars
        WHERE blob_name = (SELECT max(blob_name) FROM bronze_bars
                           WHERE starts_with(blob_name, 'raw/'))),
    lines AS ({cast_to_silver("newest")}),
    silver AS ({silver("lines")})"""

MEMBERS_CTE = """members AS (
    SELECT DISTINCT watchlist_id, unnest(string_split(tickers, ',')) AS ticker FROM watchlists)"""
REQUESTS_CTE = "requests AS (SELECT DISTINCT * FROM insight_requests)"
