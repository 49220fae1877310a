"""DuckDB SQL equivalents of the queries in :mod:`barmill.plans.insights`, using the stub model."""

from barmill.insights import prompts
from barmill.plans.inputs_sql import (
    AS_OF,
    GOLD_CTE,
    MEMBERS_CTE,
    REQUESTS_CTE,
    round_half_up,
)
from barmill.plans.reports_sql import SUMMARY_CTE

_HISTORY_NUMBERS = ("close", "daily_return_pct", "ma_7", "ma_30", "volatility_30")


def _literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _format_number(pattern: str, value: str, scale: int) -> str:
    return f"coalesce(printf('{pattern}', {round_half_up(value, scale)}), 'n/a')"


def _format_aligned_row(cell_template: str) -> str:
    cells = (
        f"lpad({cell_template.format(name)}, "
        f"greatest(max(length({name})) OVER (PARTITION BY ticker), {len(name)})::INTEGER, ' ')"
        for name in ("date", *_HISTORY_NUMBERS)
    )
    return f"concat_ws('  ', {', '.join(cells)})"


def _digest(system_message: str, prompt: str, max_tokens: str) -> str:
    return f"sha256({_literal(system_message)} || chr(10) || {prompt} || chr(10) || {max_tokens})"


HEADING = "'LATEST STOCK METRICS SUMMARY' || chr(10) || repeat('=', 40)"
SUMMARY_PROMPT = f"printf({_literal(prompts.SUMMARY_TEMPLATE)}, context)"
QUESTION_PROMPT = f"printf({_literal(prompts.QUESTION_TEMPLATE)}, context, question)"
DEEP_DIVE_PROMPT = f"printf({_literal(prompts.DEEP_DIVE_TEMPLATE)}, ticker, history)"
RESPONSE = _digest(prompts.SYSTEM_MESSAGE, "prompt", "max_tokens")

PROMPT_INPUTS_CTE = f"""{SUMMARY_CTE}, {MEMBERS_CTE}, {REQUESTS_CTE},
    cards AS (
        SELECT ticker, position, concat_ws(chr(10), '',
            'Ticker          : ' || ticker,
            'Latest Close    : ' || {_format_number("$%.2f", "latest_close", 2)},
            'Avg Daily Return: ' || {_format_number("%.3f%%", "avg_daily_return", 3)},
            'MA7  (short)    : ' || {_format_number("$%.2f", "latest_ma7", 2)},
            'MA30 (long)     : ' || {_format_number("$%.2f", "latest_ma30", 2)},
            'Volatility (30d): ' || {_format_number("%.3f%%", "latest_volatility", 3)},
            'Avg Volume (30d): ' || printf('%,d', trunc(latest_volume_avg)::BIGINT),
            'Trend Signal    : ' || trend,
            repeat('-', 40)) AS card
        FROM summary),
    contexts AS (
        SELECT watchlist_id, count(card) AS n_tickers,
               concat_ws(chr(10), {HEADING}, string_agg(card, chr(10) ORDER BY position)) AS context
        FROM watchlists LEFT JOIN members USING (watchlist_id) LEFT JOIN cards USING (ticker)
        GROUP BY watchlist_id),
    recent AS (SELECT * EXCLUDE (volume_avg_30) FROM gold WHERE date >= {AS_OF} - 30),
    cells AS (
        SELECT ticker, date::VARCHAR AS date,
               {", ".join(f"{_format_number('%.4f', name, 4)} AS {name}" for name in _HISTORY_NUMBERS)}
        FROM recent),
    histories AS (
        SELECT ticker, count(*) AS n_rows,
               min(date)::DATE AS first_date, max(date)::DATE AS last_date,
               heading || chr(10) || string_agg(line, chr(10) ORDER BY date) AS history
        FROM (SELECT ticker, date, {_format_aligned_row("'{}'")} AS heading, {_format_aligned_row("{}")} AS line
              FROM cells)
        GROUP BY ticker, heading),
    informed AS (
        SELECT * REPLACE (coalesce(context, {HEADING}) AS context)
        FROM requests LEFT JOIN contexts USING (watchlist_id) LEFT JOIN histories USING (ticker))"""

METRIC_CARDS_SQL = f"WITH {PROMPT_INPUTS_CTE} SELECT ticker, card FROM cards"

MARKET_CONTEXT_SQL = f"WITH {PROMPT_INPUTS_CTE} SELECT * FROM contexts"

HISTORY_TEXT_SQL = f"WITH {PROMPT_INPUTS_CTE} SELECT * FROM histories"

TICKER_SLICE_SQL = f"""
    WITH {PROMPT_INPUTS_CTE}
    SELECT * FROM recent WHERE ticker IN (SELECT ticker FROM requests WHERE kind = 'deep_dive')"""

MARKET_SUMMARY_SQL = f"""
    WITH {PROMPT_INPUTS_CTE}
    SELECT *, {SUMMARY_PROMPT} AS prompt, 1024 AS max_tokens, {RESPONSE} AS response
    FROM contexts"""

QUESTION_ANSWERS_SQL = f"""
    WITH {PROMPT_INPUTS_CTE}
    SELECT request_id, watchlist_id, question, context, {QUESTION_PROMPT} AS prompt,
           512 AS max_tokens, {RESPONSE} AS response
    FROM informed WHERE kind = 'question' AND question IS NOT NULL"""

TICKER_DEEP_DIVE_SQL = f"""
    WITH {PROMPT_INPUTS_CTE}
    SELECT request_id, ticker, coalesce(n_rows, 0) AS n_rows, first_date, last_date, history,
           {DEEP_DIVE_PROMPT} AS prompt, CASE WHEN history IS NOT NULL THEN 768 END AS max_tokens,
           {RESPONSE} AS response,
           CASE WHEN history IS NULL THEN concat('No data found for ticker ', ticker, '.') END
               AS message
    FROM informed WHERE kind = 'deep_dive'"""

BATCH_INFERENCE_RESUME_SQL = f"""
    WITH {REQUESTS_CTE}
    SELECT request_id, if(length(question) > 4000, 'failed', 'ok') AS status,
           CASE WHEN status = 'ok'
                THEN {_digest("You are a market analyst.", "question", "512")} END
               AS response
    FROM requests WHERE kind = 'question' AND question IS NOT NULL"""

QUESTION_TICKER_MENTIONS_SQL = f"""
    WITH {REQUESTS_CTE},
    tokens AS (
        SELECT request_id, rtrim(unnest(regexp_split_to_array(question, '[^A-Za-z0-9^.-]')), '.-')
                   AS ticker
        FROM requests WHERE kind = 'question'),
    newest AS (
        SELECT ticker, max(date) AS latest_date, arg_max(close, date) AS latest_close
        FROM stored_prices GROUP BY ticker)
    SELECT request_id, ticker, count(*) AS n_mentions, latest_date, latest_close
    FROM tokens JOIN newest USING (ticker) WHERE ticker <> '' GROUP BY ALL"""

REQUEST_ASOF_METRICS_SQL = f"""
    WITH {GOLD_CTE}, {REQUESTS_CTE},
    asked AS (
        SELECT request_id, ticker, timezone('UTC', requested_at)::DATE AS day
        FROM requests WHERE kind = 'deep_dive')
    SELECT request_id, a.ticker, date AS metric_date, close, daily_return_pct, ma_7, ma_30,
           volatility_30, (day - date)::INTEGER AS age_days
    FROM asked a ASOF LEFT JOIN gold g ON a.ticker = g.ticker AND a.day > g.date"""
