"""Check that operators for skewed keys and large groups match their plain Spark equivalents."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barmill.operators.components import connected_components
from barmill.operators.joins import (
    broadcast_if_small,
    fan_out_join,
    lookup_join,
    salted_join,
)
from barmill.operators.medians import exact_median
from barmill.operators.ranking import with_global_position, with_rank
from barmill.runtime import session_settings
from tests.builders import values
from tests.compare import assert_same_rows, get_query_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data where about a third of the rows share a key and a third share a value."""
    rng = np.random.default_rng(5)
    n_rows = 6000
    heavy_tailed = rng.standard_cauchy(n_rows // 2)
    clustered = 1 + rng.random(n_rows // 2) * 1e-9
    samples = np.concatenate([heavy_tailed, clustered])
    data = {
        "ticker": [f"T{i}" for i in range(n_rows)],
        "key": np.where(rng.random(n_rows) < 1 / 3, 0, rng.integers(1, 40, n_rows)),
        "value": np.where(
            rng.random(n_rows) < 1 / 3, rng.choice([0.0, -0.0], n_rows), samples
        ),
    }
    return spark.createDataFrame(pd.DataFrame(data))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    left = skewed.withColumn("key", F.nullif("key", F.lit(1)))
    labels = [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    right = spark.createDataFrame(labels, "key LONG, label STRING")
    salted = salted_join(
        left, right, ["key"], spread_by=["ticker"], how=how, rows_per_slice=50
    )
    assert_same_rows(salted, left.join(right, "key", how))


def test_salted_join_rejects_mismatched_key_types(skewed):
    int_keys_df = skewed.select(F.col("key").cast("int"))
    with pytest.raises(TypeError, match="same types"):
        salted_join(skewed, int_keys_df, ["key"], spread_by=["ticker"])


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        key_counts = skewed.groupBy("key").count()
        joined = salted_join(
            skewed, key_counts, ["key"], spread_by=["ticker"], rows_per_slice=200
        )
        hot_key_df = joined.withColumn("task", F.spark_partition_id()).where("key = 0")
        assert len(set(values(hot_key_df, "task"))) >= 4


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_fan_out_join_keeps_parallelism_under_adaptive_execution(
    spark, broadcast_bytes
):
    entries = spark.range(6000, numPartitions=1).withColumn(
        "key", F.col("id") % 3 * F.col("id")
    )
    days = spark.range(100, numPartitions=1).selectExpr("id % 2 AS key", "id AS day")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        joined = fan_out_join(entries, days, ["key"], spread_by=["id"])
        partition_sizes = values(
            joined.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert joined.exceptAll(entries.join(days, "key")).isEmpty()
    assert sum(partition_sizes) == 2001 * 50
    assert len(partition_sizes) >= 3 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )


def test_broadcasts_only_below_size_threshold(spark, skewed):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for max_bytes, should_broadcast in [(10**6, True), (10**5, False)]:
            joined = skewed.join(broadcast_if_small(skewed, max_bytes), "ticker")
            assert ("BroadcastHashJoin" in get_query_plan(joined)) == should_broadcast


@pytest.mark.parametrize("max_bytes", [0, 10**6])
def test_lookup_join_is_salted_when_too_large_to_broadcast(skewed, max_bytes):
    key_counts = skewed.groupBy("key").count().where("key % 2 = 0")
    joined = lookup_join(
        skewed,
        key_counts,
        ["key"],
        spread_by=["ticker"],
        how="left",
        max_bytes=max_bytes,
    )
    assert ("_salt" in get_query_plan(joined)) == (max_bytes == 0)
    assert_same_rows(joined, skewed.join(key_counts, "key", "left"))


def test_global_position_matches_row_number_across_partitions(spark, skewed):
    order_cols = (F.desc("value"), "ticker")
    row_number = F.row_number().over(Window.orderBy(*order_cols))
    expected = skewed.withColumn("position", row_number.cast("long"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(with_global_position(skewed, *order_cols), expected)


def test_with_rank_matches_window_rank_and_cume_dist(skewed):
    window = Window.partitionBy("key")
    expected = skewed.select(
        "*",
        F.rank().over(window.orderBy(F.desc("value"))).cast("long").alias("rank"),
        F.cume_dist().over(window.orderBy("value")).alias("share"),
    )
    assert_same_rows(
        with_rank(skewed, "value", rank="rank", share="share", by=["key"]), expected
    )


@pytest.mark.parametrize("max_sorted", [1, 40, 10_000])
def test_median_is_exact_regardless_of_bin_splits(spark, skewed, max_sorted):
    edge_cases = [("", 50, 7.0), ("", 51, -1e300), ("", 51, 3.0), ("", 52, None)]
    dense_bin_df = skewed.where("value BETWEEN 1 AND 1.000001").withColumn(
        "key", F.lit(53)
    )
    df = skewed.union(dense_bin_df).union(
        spark.createDataFrame(edge_cases, skewed.schema)
    )
    expected = df.groupBy("key").agg(F.median("value").alias("median")).dropna()
    actual = exact_median(df, ["key"], "value", max_sorted)
    assert values(actual, "key", "median") == values(expected, "key", "median")


def test_connected_components_of_long_chain_star_and_clique(spark):
    chain = np.random.default_rng(2).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        *((src, dst) for src in range(3000, 3005) for dst in range(3000, 3005)),
    ]
    actual = connected_components(spark.createDataFrame(edges, "one INT, other INT"))
    nodes = sorted({node for edge in edges for node in edge})
    assert values(actual, "node", "component") == [
        (node, node // 1000 * 1000) for node in nodes
    ]
