"""Helpers for comparing results regardless of row order and inspecting query plans."""

import io
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from importlib import import_module

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from barmill.plans import Query
from barmill.schemas import INPUT_SCHEMAS


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    try:
        sql_module = import_module(f"{query.__module__}_sql")
    except ModuleNotFoundError:
        return None
    return getattr(sql_module, f"{query.__name__.upper()}_SQL", None)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            # Read through Arrow: DuckDB relies on Parquet min/max statistics, which exclude NaN.
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert actual.schema == expected.schema
    pd.testing.assert_frame_equal(
        _sorted(actual), _sorted(expected), rtol=1e-10, atol=1e-10
    )


def get_partition_values(paths: Iterable[str]) -> set[str]:
    """Extract the distinct partition values from a table's file paths."""
    return {"/".join(re.findall(r"=(-?\d+)/", path)) for path in paths}


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _to_normalized_arrow(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    timestamp_ntz = pa.timestamp("us")
    types = (
        timestamp_ntz if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sorted(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    pdf = sorted_table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
    for field in table.schema:
        if pa.types.is_floating(field.type):
            pdf[f"{field.name} is null"] = (
                sorted_table[field.name].is_null().to_pandas()
            )
    return pdf
