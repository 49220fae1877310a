"""Compare queries with their reference SQL, where available, on sample, edge-case and empty data."""

import pytest

from barmill.plans import loading, loading_sql, discover_queries
from tests.compare import assert_same_rows, run_sql, get_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(params=["sample_dir", "odd_dir", "bare_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = QUERIES[name]
    assert_same_rows(
        query(spark, data_dir), run_sql(get_reference_sql(query), data_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_preserves_schema_on_empty_input(spark, odd_dir, bare_dir, name):
    nonempty, empty = (
        QUERIES[name](spark, path).toArrow() for path in (odd_dir, bare_dir)
    )
    assert nonempty.num_rows > 0
    assert (empty.column_names, empty.schema.types) == (
        nonempty.column_names,
        nonempty.schema.types,
    )


def test_run_summary(spark, data_dir):
    summary = loading.end_to_end_run(spark, data_dir)
    assert summary.first().duration_seconds >= 0
    expected = run_sql(loading_sql.RUN_COUNTS_SQL, data_dir)
    assert_same_rows(summary.drop("duration_seconds"), expected)
