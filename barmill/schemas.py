"""Column lists for the Bronze, Silver and Gold layers, and schemas for the input tables."""

PRICE_COLUMNS = ("open", "high", "low", "close")
ACTION_COLUMNS = ("dividends", "stock_splits")
NUMBER_COLUMNS = (*PRICE_COLUMNS, "volume", *ACTION_COLUMNS)

BAR_KEY = ("ticker", "date")
SILVER_COLUMNS = (*BAR_KEY, *NUMBER_COLUMNS, "ingested_at")
METRIC_COLUMNS = ("daily_return_pct", "ma_7", "ma_30", "volatility_30", "volume_avg_30")
GOLD_COLUMNS = (*BAR_KEY, "close", *METRIC_COLUMNS)

# Only funds report capital gains, so the column is optional in snapshots and omitted from Silver.
BRONZE_NUMBER_COLUMNS = (*NUMBER_COLUMNS, "capital_gains")
BRONZE_COLUMNS = ("date", *BRONZE_NUMBER_COLUMNS, "ticker", "ingested_at")
# Snapshots are written by parallel tasks, so these columns preserve the line order.
LINE_ORDER_COLUMNS = ("watchlist_id", "entry_no", "quote_id")

SILVER_SCHEMA = (
    "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, dividends DOUBLE, stock_splits DOUBLE, ingested_at TIMESTAMP"
)
GOLD_SCHEMA = (
    "ticker STRING, date DATE, close DOUBLE, daily_return_pct DOUBLE, ma_7 DOUBLE, "
    "ma_30 DOUBLE, volatility_30 DOUBLE, volume_avg_30 DOUBLE"
)
QUOTE_SCHEMA = (
    "quote_id BIGINT, ticker STRING, trade_date DATE, utc_offset INT, open DOUBLE, high DOUBLE, "
    "low DOUBLE, close DOUBLE, volume BIGINT, dividends DOUBLE, stock_splits DOUBLE, "
    "capital_gains DOUBLE"
)

INPUT_SCHEMAS = {
    "watchlists": "watchlist_id BIGINT, title STRING, tickers STRING, lookback STRING",
    "quote_feed": QUOTE_SCHEMA,
    "feed_outages": "ticker STRING, starts_at TIMESTAMP, ends_at TIMESTAMP, message STRING",
    "bronze_bars": (
        "line_id BIGINT, blob_name STRING, date STRING, open DOUBLE, high DOUBLE, low DOUBLE, "
        "close DOUBLE, volume DOUBLE, dividends DOUBLE, stock_splits DOUBLE, "
        "capital_gains DOUBLE, ticker STRING, ingested_at STRING"
    ),
    "blob_files": "container STRING, blob_name STRING, uploaded_at TIMESTAMP, content STRING",
    "stored_prices": SILVER_SCHEMA,
    "insight_requests": (
        "request_id BIGINT, requested_at TIMESTAMP, kind STRING, watchlist_id BIGINT, "
        "ticker STRING, question STRING"
    ),
    "model_replies": "reply_id BIGINT, request_id BIGINT, response STRING",
}


def normalized(column_name: str) -> str:
    """Return the column name in lowercase, with spaces replaced by underscores."""
    return column_name.lower().replace(" ", "_")
