"""Small versions of all input tables, covering edge cases. All values, valid or not, are synthetic."""

import itertools
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tests.builders import (
    CSV_HEADER,
    NAN,
    RUN_TIME,
    arrow_table,
    closes_of,
    csv_file,
    csv_line,
    day,
    line,
    quote,
    series,
    stored_file,
)

# The last two sort one way by code point and the other way by UTF-16 code unit.
EDGE_CASE_TICKERS = [
    "",
    " PAD ",
    "aaa",
    "NA",
    "null",
    "#1",
    '5"%s\\',
    "two\nlines",
    "Ａ",
    "📈",
]
TICKERS = ["^ZQALL", "AAA", "TWIN", "B.QX", "C-B", *EDGE_CASE_TICKERS]

INVALID_NUMERIC_OVERRIDES = [
    {"close": None},
    {"close": NAN},
    {"low": NAN},
    {"open": 0.0},
    {"close": -1.0, "high": None},
    {"high": 8.0},
    {"high": 9.0},
    {"volume": None},
    {"volume": -5},
    {"volume": 2**40},
    {"dividends": NAN, "stock_splits": None},
    {"stock_splits": 2.0},
    {"stock_splits": 0.1},
]
MALFORMED_OVERRIDES = [
    {"date": "2025-02-30 00:00:00-05:00"},
    {"date": "2025-05-20"},
    {"date": "2025-05-20 24:00:00+00:00"},
    {"date": "2025-05-20 00:00:00-05:00\n"},
    {"date": "", "ticker": None},
    {"ingested_at": "2025-06-06T21:00:00"},
    {"ingested_at": "2025-06-06 21:00:00.1234567"},
    {"volume": 1.5},
    {"volume": -0.5},
    {"volume": 2.0**63},
]


def write_tables(output_dir: Path, seed: int = 11, **overrides: list[dict]) -> str:
    """Write the tables as Parquet files. Each keyword argument overrides the named table's rows."""
    rng = np.random.default_rng(seed)
    tables = {
        "watchlists": _make_watchlists(),
        "quote_feed": _make_quote_feed(rng),
        "feed_outages": _make_feed_outages(),
        "bronze_bars": _make_bronze_bars(rng),
        "blob_files": _make_blob_files(),
        "stored_prices": _make_stored_prices(rng),
        "insight_requests": _make_insight_requests(rng),
        "model_replies": _make_model_replies(rng),
    }
    for name, rows in (tables | overrides).items():
        shuffled = [rows[index] for index in rng.permutation(len(rows))]
        pq.write_table(arrow_table(name, shuffled), output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_choice(rng: np.random.Generator, choices: list):
    return choices[rng.integers(len(choices))]


def _make_watchlists() -> list[dict]:
    watchlists = [
        (",".join(TICKERS), None),
        ("AAA,AAA,,TWIN,UNKNOWN,^ZQALL", "5d"),
        ("FLAT,DOUBLE,ONE,TWO,SPIKE,OLD,SPARSE,STUCK,LATE,AAA", "1mo"),
        ("ONE", "0d"),
        ("B.QX,C-B,TWIN", "002y"),
        ("AAA", "1Y"),
        ("AAA", "1y\n"),
        ("AAA", "1000d"),
        ("AAA", "٣d"),
        ("AAA", "999y"),
        ("", "1d"),
        (None, "1y"),
    ]
    return [
        {"watchlist_id": watchlist_id, "tickers": tickers, "lookback": lookback}
        for watchlist_id, (tickers, lookback) in enumerate(watchlists, start=-1)
    ]


def _make_quote_feed(rng: np.random.Generator) -> list[dict]:
    utc_offsets = dict(
        zip(TICKERS, itertools.cycle([-240, 540, 0, -30, 345, 840, -840]))
    )
    day_offsets = [*range(-2, 40), 3, 3, 7, 365, 366]
    return [
        quote(
            quote_id,
            ticker,
            days_ago,
            utc_offset=utc_offsets[ticker],
            **{
                "close": round(rng.uniform(9, 11), 2),
                **_random_choice(rng, [{}] * 30 + INVALID_NUMERIC_OVERRIDES),
            },
        )
        for quote_id, (ticker, days_ago) in enumerate(
            itertools.product(TICKERS, day_offsets), start=-50
        )
    ]


def _make_feed_outages() -> list[dict]:
    hour = timedelta(hours=1)
    outages = [
        ("B.QX", RUN_TIME, RUN_TIME + hour),
        ("B.QX", RUN_TIME, RUN_TIME + hour),
        ("C-B", RUN_TIME - hour, RUN_TIME),
        ("aaa", RUN_TIME - 500 * hour, None),
        ("TWIN", RUN_TIME + hour, RUN_TIME - hour),
    ]
    return [dict(zip(("ticker", "starts_at", "ends_at"), outage)) for outage in outages]


def _make_bronze_bars(rng: np.random.Generator) -> list[dict]:
    blob_names = [
        "raw/0_first_try.csv",
        "raw/2025-06-06_21-30-00.csv",
        "raw/2025-06-06_25-61-00.csv",
        "raw/2025-06-20_00-00-00.csv",
        "raw/2025-06-27_21-30-00.csv",
        "RAW/2025-06-28_00-00-00.csv",
        "staging/2025-06-29_00-00-00.csv",
    ]
    rows = [line(0, None, blob_name="raw/2025-06-01_00-00-00.csv")]
    for run, blob_name in enumerate(blob_names):
        overrides = INVALID_NUMERIC_OVERRIDES + [
            {"date": None},
            {"ticker": None},
            {"ingested_at": None},
        ]
        if blob_name != blob_names[4]:
            overrides += MALFORMED_OVERRIDES
        for ticker in (ticker for ticker in TICKERS if rng.random() < 0.75):
            for day_offset in rng.integers(
                105 + 2 * run, 150 + 2 * run, size=70
            ).tolist():
                fields = {
                    "blob_name": blob_name,
                    "date": f"{day(day_offset)} {_random_choice(rng, ['00:00:00+09:00', '23:30:00-00:30'])}",
                    "ingested_at": f"2025-06-{run + 1:02} 23:{rng.integers(60):02}:59.99",
                    "close": _random_choice(rng, [10.0, 10.0, 10.0, 10.25]),
                    **_random_choice(rng, [{}] * 100 + overrides),
                }
                rows.append(
                    line(len(rows) * 3 - 100_000 * run, ticker, day_offset) | fields
                )
    return rows


def _make_blob_files() -> list[dict]:
    lines = [csv_line(on=day_offset, close=10 + day_offset) for day_offset in range(3)]
    valid_csv = csv_file(*lines)
    older_csv = csv_file(csv_line("ÖLD"))

    def make_csv_with_closes(*raw_closes: str) -> str:
        return csv_file(*(csv_line(close=raw_close) for raw_close in raw_closes))

    contents = {
        "plain": valid_csv,
        "repeats": csv_file(
            *lines, csv_line(close=12), csv_line(on=1, close="N/A"), csv_line("NA")
        ),
        "windows": "\r\n"
        + valid_csv.replace("stock_splits", "Stock Splits").replace("\n", "\r\n\r\n"),
        "quoted": csv_file(
            csv_line('"A,""B"""', close='" 1.5e1 "', volume="100.0"), csv_line('""')
        ),
        "extras": csv_file(
            lines[0] + ",99,junk,surplus",
            lines[1],
            header=CSV_HEADER + ",Close,capital_gains",
        ),
        "spellings": make_csv_with_closes("NaN", "null", "+.5", "5."),
        "junk": make_csv_with_closes("1d", "0x1p3", "inf", "nan", " ", "1_0"),
        "cut_in_date": valid_csv + lines[0][:12],
        "cut_in_numbers": valid_csv + lines[0][:31],
        "fraction": csv_file(csv_line(volume=0.5)),
        "no_volume": valid_csv.replace("volume", "vol"),
        "all_invalid": csv_file(csv_line(close=-1)),
        "header_only": CSV_HEADER,
        "empty": "",
        "blank": "\n\r\n",
    }
    files = [stored_file("no_snapshot", "Raw/2025-06-30_00-00-00.csv", valid_csv)]
    for container, content in contents.items():
        files.append(stored_file(container, "raw/2025-06-31_00-00-00.csv", content))
        files.append(stored_file(container, "raw/2025-06-01_12-00-00.csv", older_csv))
        files.append(stored_file(container, "tmp/notes.txt", "not a snapshot"))
    return files


def _make_stored_prices(rng: np.random.Generator) -> list[dict]:
    market_returns = rng.normal(0, 1, 149)

    def make_correlated_closes(noise_std: float) -> np.ndarray:
        return closes_of(
            market_returns + rng.normal(0, noise_std, len(market_returns))
        ).round(2)

    shared_closes = make_correlated_closes(0.5)
    spiked_closes = make_correlated_closes(1.0)
    spiked_closes[70] *= 100
    rows = [
        *series("^ZQALL", closes_of(market_returns)),
        *series("AAA", shared_closes[:140]),
        *series("TWIN", shared_closes[:140]),
        *series("B.QX", make_correlated_closes(0.8)[:135]),
        *series("C-B", make_correlated_closes(3.0), start=-1),
        *series("SPIKE", spiked_closes),
        *series("FLAT", [0.1] * 60, start=90),
        *series("DOUBLE", 2.0 ** np.arange(-15, 20), start=110),
        *series("STUCK", [*make_correlated_closes(1.0)[:60], *[77.7] * 90]),
        *series("LATE", make_correlated_closes(1.0)[:60], start=80),
        *series("SPARSE", make_correlated_closes(2.0), start=-1800, step=13),
        *series("OLD", [3, 1, 3, 1, 3, 3, 3, 4], start=-21_000),
        *series("ONE", [1.005], start=144),
        *series("TWO", [1.0, 1.0001], start=113),
        *series("FUTURE", [5, 6, 7], start=200),
    ]
    for ticker in EDGE_CASE_TICKERS:
        rows += series(ticker, [10.0, 10.25, 10.0, 10.0], start=130)
    for index, row in enumerate(rows):
        row.update(
            _random_choice(
                rng, [{}] * 20 + [{"volume": 0}, {"volume": -900}, {"volume": 2**33}]
            )
        )
        row.update(dividends=_random_choice(rng, [0.0] * 20 + [0.25, -1.0]))
        row.update(stock_splits=_random_choice(rng, [0.0] * 50 + [3.0, 0.5]))
        row.update(ingested_at=RUN_TIME if index % 5 else None)
    return rows


def _make_insight_requests(rng: np.random.Generator) -> list[dict]:
    questions = [
        None,
        "",
        "  ",
        "AAA or AAA. or aaa? B.QX-.- vs C-B, .AAA and ^ZQALL; TWINの %s {x}",
        "two\nlines\r\nNA",
        "📈" * 4000,
        "é" * 3997 + " ONE",
    ]
    base_time = datetime(2025, 5, 25, tzinfo=UTC)
    rows = [
        {
            "request_id": request_id,
            "requested_at": _random_choice(
                rng,
                [
                    None,
                    *(base_time + timedelta(minutes=m) for m in (-1, 0, 59, 60, 9000)),
                ],
            ),
            "kind": _random_choice(
                rng, ["summary", *["question", "deep_dive"] * 3, "Question", None]
            ),
            "watchlist_id": _random_choice(rng, [None, 99, *range(-1, 11)]),
            "ticker": _random_choice(
                rng, [None, "UNKNOWN", "OLD", "ONE", "FUTURE", "DOUBLE", *TICKERS]
            ),
            "question": _random_choice(rng, questions),
        }
        for request_id in range(250)
    ]
    return rows + rows[::3] + rows[:1] * 40


def _make_model_replies(rng: np.random.Generator) -> list[dict]:
    responses = [
        None,
        "",
        "AAA: $1,204.50, -0.31% 📈 and C-B-5%",
        "$ % -",
        f"${'9' * 400}.5",
    ]
    rows = [
        {
            "reply_id": reply_id,
            "request_id": _random_choice(rng, [None, 999, *range(20)]),
            "response": _random_choice(rng, responses),
        }
        for reply_id in range(60)
    ]
    return rows + rows[::4]
