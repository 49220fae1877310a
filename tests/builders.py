"""Test data builders. All tickers, prices, files and questions in the tests are synthetic."""

from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmill.insights.inference import Model
from barmill.schemas import INPUT_SCHEMAS

NAN = float("nan")
FIRST_DAY = date(2025, 1, 6)
RUN_TIME = datetime(2025, 6, 30, 21, 30, tzinfo=UTC)
SNAPSHOT = "raw/2025-06-27_21-30-00.csv"
CSV_HEADER = "date,open,high,low,close,volume,dividends,stock_splits,ticker,ingested_at"


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples, or as scalars for a single column. Nulls sort first."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return rows if len(columns) > 1 else [row[0] for row in rows]


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def bar(close: float | None = 10.0, **overrides) -> dict:
    """Return the numeric fields of a valid bar, with ``overrides`` applied."""
    ohlcv = {"open": 10.0, "high": 11.0, "low": 9.0, "close": close, "volume": 100}
    return {**ohlcv, "dividends": 0.0, "stock_splits": 0.0, **overrides}


def line(line_id: int, ticker: str | None = "AAA", on: int = 0, **overrides) -> dict:
    """Build a Bronze line dated ``on`` days after ``FIRST_DAY``."""
    return {
        "line_id": line_id,
        "blob_name": SNAPSHOT,
        "ticker": ticker,
        "date": f"{day(on)} 00:00:00-05:00",
        "ingested_at": "2025-06-27 21:00:00",
        **bar(**overrides),
    }


def csv_line(
    ticker: str = "AAA", on: int = 0, close: object = 10.0, volume: object = 100
) -> str:
    return f"{day(on)} 00:00:00-05:00,10,11,9,{close},{volume},0,0,{ticker},2025-06-27 21:00:00"


def csv_file(*lines: str, header: str = CSV_HEADER) -> str:
    return "\n".join([header, *lines]) + "\n"


def stored_file(container: str, blob_name: str, content: str) -> dict:
    key = {"container": container, "blob_name": blob_name}
    return {**key, "uploaded_at": RUN_TIME, "content": content}


def quote(quote_id: int, ticker: str, days_ago: int, **overrides) -> dict:
    trade_date = RUN_TIME.date() - timedelta(days=days_ago)
    key = {
        "quote_id": quote_id,
        "ticker": ticker,
        "trade_date": trade_date,
        "utc_offset": -240,
    }
    return {**key, **bar(**overrides)}


def series(
    ticker: str, closes: Sequence[float], start: int = 0, step: int = 1
) -> list[dict]:
    """Build Silver rows with the given closing prices, ``step`` days apart."""
    return [
        {
            "ticker": ticker,
            "date": day(start + step * index),
            **bar(close, open=close, high=close * 1.01, low=close * 0.99),
            "volume": 1000 * (index + 1),
        }
        for index, close in enumerate(map(float, closes))
    ]


def closes_of(returns: np.ndarray, first: float = 100.0) -> np.ndarray:
    """Compound daily percentage returns into closing prices, starting at ``first``."""
    return first * np.cumprod(np.concatenate([[1.0], 1 + np.asarray(returns) / 100]))


def make_mock_model(
    spark: SparkSession, reply_fn: Callable[..., str], **model_kwargs
) -> tuple[Model, Accumulator]:
    """Return a model backed by ``reply_fn`` and an accumulator counting calls across all tasks."""
    call_count = spark.sparkContext.accumulator(0)

    class MockClient:
        def chat(self, *args):
            call_count.add(1)
            return reply_fn(*args)

    return Model(MockClient, **model_kwargs), call_count
