"""Check the physical plan properties that job performance depends on at scale."""

import re

import pytest

from barmill.jobs.deployments import extract_latest_snapshots
from barmill.jobs.rebuild import load_prices, read_recent
from barmill.operators.metrics import to_gold
from barmill.operators.reports import peak_summary
from barmill.plans import inputs, discover_queries
from barmill.sources import warehouse
from barmill.sources.datasets import read_input
from tests.compare import get_query_plan

QUERIES = discover_queries()
SINGLE_SHUFFLE_QUERIES = [
    "gold_metrics",
    "metric_cards",
    "history_text",
    "recent_trading_days",
    "return_distribution",
    "trend_spells",
    "stale_price_runs",
    "unusual_moves",
    "max_drawdown",
    "year_range_breakouts",
    "ema_momentum",
    "filter_volume",
]


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_QUERIES)
def test_plan_has_single_shuffle_and_no_python_udfs(spark, sample_dir, name):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "SinglePartition" not in plan


def test_latest_snapshot_selection_does_not_shuffle_file_content(spark, sample_dir):
    plan = get_query_plan(
        extract_latest_snapshots(read_input(spark, sample_dir, "blob_files")).lines
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
    assert "Sort" not in plan and "Python" not in plan


def test_single_metric_query_prunes_unused_columns_and_aggregates(spark, sample_dir):
    plan = get_query_plan(QUERIES["daily_return"](spark, sample_dir), "formatted")
    assert "ReadSchema: struct<ticker:string,date:date,close:double>" in plan
    assert "sum(" not in plan


def test_cleaning_pushes_down_snapshot_filter_parses_once_and_preaggregates(
    spark, sample_dir
):
    plan = get_query_plan(QUERIES["filter_volume"](spark, sample_dir), "formatted")
    assert "EqualTo(blob_name,raw/" in plan
    assert plan.count("RLIKE(date") == 1
    assert "partial_max_by" in plan and "Sort" not in plan


def test_watchlist_movers_uses_window_group_limit(spark, sample_dir):
    assert "WindowGroupLimit" in get_query_plan(
        QUERIES["watchlist_movers"](spark, sample_dir)
    )


def test_stored_layers_avoid_ticker_shuffle_and_prune_partitions(
    spark, sample_dir, layers
):
    load_prices(inputs.stored_prices(spark, sample_dir), layers)
    gold_df = warehouse.read(spark, layers.gold)
    assert "Exchange" not in get_query_plan(
        to_gold(warehouse.read(spark, layers.silver))
    )
    assert "Exchange" not in get_query_plan(peak_summary(gold_df))
    plan = get_query_plan(
        read_recent(spark, layers.gold, inputs.AS_OF, days=30), "formatted"
    )
    assert re.search(r"PartitionFilters: .*DATE__MONTH#\d+ >= 202504", plan)
    assert "GreaterThanOrEqual(DATE,2025-04-30)" in plan
