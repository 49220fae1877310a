import pytest
from pyspark.sql import functions as F

from barmill.sources import warehouse
from barmill.sources.partitions import month_partition
from barmill.sources.table_layout import TableLayout
from tests.builders import day, series, table, values


@pytest.fixture
def prices(spark):
    return table(spark, "stored_prices", series("A", [1, 2]) + series("B", [3]))


@pytest.fixture
def name(prices, database):
    warehouse.replace(prices, f"{database}.prices", bucket_by=["ticker"])
    return f"{database}.prices"


def closes(spark, table_name):
    return values(warehouse.read(spark, table_name), "close")


def test_column_names_are_stored_uppercase_and_read_lowercase(spark, prices, name):
    assert spark.table(name).columns == [column.upper() for column in prices.columns]
    assert warehouse.read(spark, name).dtypes == prices.dtypes


def test_staged_rows_are_visible_only_after_publish(spark, prices, name):
    pre_publish_df = warehouse.read(spark, name)
    staged = warehouse.stage(prices.filter("ticker = 'B'"), name)
    assert (staged.n_rows, closes(spark, name)) == (1, [1, 2, 3])
    warehouse.publish(spark, staged)
    assert closes(spark, name) == [3]
    assert values(pre_publish_df, "close") == [1, 2, 3]


def test_failed_replace_leaves_table_unchanged(spark, prices, name, database):
    failing_df = prices.withColumn("note", F.raise_error("disk on fire").cast("string"))
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.replace(failing_df, name)
    assert warehouse.read(spark, name).dtypes == prices.dtypes
    assert closes(spark, name) == [1, 2, 3]
    assert [t.name for t in spark.catalog.listTables(database)] == ["prices"]


def test_replace_can_read_from_target_and_overwrites_schema(spark, prices, name):
    warehouse.replace(
        warehouse.read(spark, name).withColumn("note", F.lit("seen")), name
    )
    assert values(warehouse.read(spark, name), "note") == ["seen"] * 3
    warehouse.replace(prices, name)
    assert warehouse.read(spark, name).dtypes == prices.dtypes


def test_replace_scales_bucket_count_with_data_size(spark, prices, name, monkeypatch):
    assert TableLayout.of(spark, name).n_buckets == 1
    assert warehouse.compute_bucket_count(spark, 50 * 2**40) == 50 * 2**10
    monkeypatch.setattr(warehouse, "MAX_BUCKET_BYTES", 100)
    warehouse.replace(prices, name)
    assert (TableLayout.of(spark, name).n_buckets, closes(spark, name)) == (
        3,
        [1, 2, 3],
    )


def test_replace_supports_tables_created_by_other_writers(spark, prices, database):
    prices.select(*reversed(prices.columns)).write.saveAsTable(f"{database}.managed")
    warehouse.replace(prices.filter("close = 2"), f"{database}.managed")
    assert values(warehouse.read(spark, f"{database}.managed"), "ticker", "close") == [
        ("A", 2)
    ]

    prices.write.partitionBy("ticker").saveAsTable(f"{database}.partitioned")
    warehouse.replace(prices.filter("close = 3"), f"{database}.partitioned")
    assert values(
        warehouse.read(spark, f"{database}.partitioned"), "ticker", "close"
    ) == [("B", 3)]
    assert TableLayout.of(spark, f"{database}.partitioned").partition_by == ["TICKER"]

    backup_tables = [
        t.name for t in spark.catalog.listTables(database) if "_replaced__" in t.name
    ]
    assert [spark.table(f"{database}.{name}").count() for name in backup_tables] == [
        3,
        3,
    ]


def test_append_matches_columns_by_name(spark, name):
    new_df = warehouse.prepare_for_sink(
        table(spark, "stored_prices", series("C", [4], start=9))
    )
    assert warehouse.append(new_df.select(*reversed(new_df.columns)), name) == 1
    assert values(warehouse.read(spark, name), "ticker", "date", "close")[-1] == (
        "C",
        day(9),
        4,
    )
    with pytest.raises(ValueError, match="VOLUME"):
        warehouse.append(new_df.drop("volume"), name)


def test_append_does_not_create_missing_table(spark, prices, database):
    with pytest.raises(warehouse.MissingTableError):
        warehouse.append(prices, f"{database}.absent")
    assert not spark.catalog.tableExists(f"{database}.absent")


def test_truncate_preserves_schema(spark, prices, name):
    warehouse.truncate(spark, name)
    assert closes(spark, name) == []
    assert warehouse.read(spark, name).dtypes == prices.dtypes


def test_dropped_table_is_recovered_from_last_published_version(spark, prices, name):
    warehouse.replace(
        prices.filter("close > 1"), name, ["ticker"], [month_partition("date")]
    )
    warehouse.stage(prices.filter("close > 2"), name)
    warehouse.replace(prices, f"{name}__other")
    spark.sql(f"DROP TABLE {name}")
    warehouse.recover_table(spark, name)
    assert closes(spark, name) == [2, 3]
    layout = TableLayout.of(spark, name)
    assert (layout.bucket_by, layout.partition_by) == (["TICKER"], ["DATE__MONTH"])


def test_only_folders_older_than_current_version_are_superseded(spark, prices, name):
    assert warehouse.list_superseded_folders(spark, name) == []
    old_file = warehouse.read(spark, name).inputFiles()[0]
    warehouse.replace(prices, name)
    warehouse.stage(prices, name)
    (superseded,) = warehouse.list_superseded_folders(spark, name)
    assert superseded.split("/")[-1] == old_file.split("/")[-2]


def test_recreated_table_recovers_existing_partitions(spark, database):
    name = f"{database}.monthly"
    schema = "close DOUBLE, month INT"
    warehouse.create_if_absent(spark, name, schema, ["month"])
    warehouse.append(spark.createDataFrame([(1.0, 1), (2.0, 2)], schema), name)
    spark.sql(f"DROP TABLE {name}")
    warehouse.create_if_absent(spark, name, schema, ["month"])
    assert closes(spark, name) == [1, 2]
