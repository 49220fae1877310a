"""Tests for the shuffle, write and sort costs that limit the input size a job can handle."""

import gzip

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barmill.jobs.archiving import archive_snapshots
from barmill.jobs.deployments import extract_latest_snapshots_from_folder
from barmill.jobs.rebuild import load_prices
from barmill.operators import cleaning, ingestion, similarity
from barmill.runtime import session_settings
from barmill.sources import warehouse
from barmill.sources.landing import LandingFolder
from barmill.streaming import replay, silver
from tests import builders
from tests.builders import table, values
from tests.costs import measured

N_LINES = 12_000


@pytest.fixture
def landing(spark, tmp_path):
    """A folder with one two-part snapshot for a single day, where close equals the line number."""
    folder = LandingFolder(spark, str(tmp_path / "shop"))
    folder.write_parts(
        make_lines_from_closes(spark, 1, N_LINES + 1), "raw/1.csv", N_LINES
    )
    folder.mark_complete("raw/1.csv")
    return folder


def make_lines_from_closes(spark, *range_args):
    constants = {
        name: F.lit(value)
        for name, value in builders.line(0).items()
        if name != "close"
    }
    closes_df = spark.range(*range_args, numPartitions=1).select(
        F.col("id").cast("double")
    )
    return closes_df.toDF("close").withColumns(constants).drop("line_id", "blob_name")


def test_archiving_shuffles_only_out_of_order_lines(spark, landing, database):
    order_cols = {
        "watchlist_id": F.lit(1),
        "entry_no": F.lit(1),
        "quote_id": F.floor("close"),
    }
    reversed_df = make_lines_from_closes(spark, N_LINES + 5, N_LINES, -1).withColumns(
        order_cols
    )
    ordered_df = make_lines_from_closes(spark, N_LINES + 6, N_LINES + 9).withColumn(
        "extra", F.lit(0)
    )
    for name, lines in {"raw/2.csv": reversed_df, "raw/3.csv": ordered_df}.items():
        landing.write_parts(lines, name)
        landing.mark_complete(name)
    with measured(spark) as costs:
        archive_snapshots(spark, landing, f"{database}.archive")
    archived = values(warehouse.read(spark, f"{database}.archive"), "line_id", "close")
    assert archived == [(i, i) for i in range(1, N_LINES + 9)]
    assert costs.shuffled_rows < 100


def test_similarity_does_not_shuffle_series_once_per_pair(spark):
    rng = np.random.default_rng(0)
    n_tickers = 150
    n_days = 200
    returns = rng.normal(0, 1, n_days) + rng.normal(0, 0.1, (n_tickers, n_days))
    indexed_closes = enumerate(map(builders.closes_of, returns))
    rows = [
        row for i, closes in indexed_closes for row in builders.series(f"T{i}", closes)
    ]
    with measured(spark) as costs:
        pairs = similarity.find_similar_tickers(
            table(spark, "stored_prices", rows)
        ).collect()
    assert len(pairs) == n_tickers * (n_tickers - 1) // 2
    assert costs.shuffled_bytes < len(pairs) * returns[0].nbytes / 3


def test_replay_writes_batches_without_sorting(spark):
    df = spark.range(300, numPartitions=spark.sparkContext.defaultParallelism)
    batches = []

    def build_writer(stream):
        return stream.writeStream.foreachBatch(
            lambda batch, _: batches.append(values(batch, "id"))
        )

    with measured(spark) as costs:
        replay.replay(df, build_writer, F.col("id") % 3)
    assert batches == [list(range(start, 300, 3)) for start in range(3)]
    assert costs.memory_while_writing == 0


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr("barmill.runtime.ROWS_PER_TASK", 100)
    monkeypatch.setattr(replay, "ROWS_PER_FILE", 50)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield


def test_replay_splits_large_batch_across_tasks(spark, small_tasks):
    partition_sizes = []

    def record_sizes(batch, _):
        partition_sizes.extend(
            values(batch.groupBy(F.spark_partition_id()).count(), "count")
        )

    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    replay.replay(
        df, lambda stream: stream.writeStream.foreachBatch(record_sizes), F.lit(0)
    )
    assert sum(partition_sizes) == 1000 and max(partition_sizes) <= 200


def test_upsert_keeps_latest_line_across_batch_partitions(spark, database, small_tasks):
    lines = [builders.line(i, on=i % 2, close=i + 1.0) for i in range(600)]
    tables = f"{database}.silver", f"{database}.withdrawn"
    bronze_df = table(spark, "bronze_bars", lines)
    replay.replay(
        bronze_df, lambda stream: silver.upsert_lines(stream, *tables, 1), F.lit(0)
    )
    assert values(warehouse.read(spark, tables[0]), "close") == [599, 600]


def test_upsert_scales_shuffle_partitions_with_batch_or_table_size(
    spark, database, small_tasks, monkeypatch
):
    monkeypatch.setattr(silver, "for_each_batch", lambda lines, handler: handler(lines))
    tables = f"{database}.silver", f"{database}.withdrawn"
    large_batch = [builders.line(i, f"T{i}") for i in range(600)]
    small_batch = [
        builders.line(600, "T0", close=7.0),
        builders.line(601, "T1", close=-1.0),
    ]
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, single_partition_conf):
        for batch in (large_batch, small_batch):
            with measured(spark) as costs:
                silver.upsert_lines(table(spark, "bronze_bars", batch), *tables, 1)
            assert 0 < costs.shuffled_rows_per_task <= 100
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert values(warehouse.read(spark, tables[0]), "close") == [7] + [10] * 598


def test_deduplication_keeps_last_line_across_compressed_parts(landing):
    lines = landing.read(landing.newest_name())
    assert [path.rpartition(".")[2] for path in lines.inputFiles()] == ["gz", "gz"]
    assert values(cleaning.clean(lines), "close") == [N_LINES]


def test_cleaning_shuffles_line_id_only_once(spark):
    # Synthetic line IDs, long enough that shuffle compression cannot hide a second copy.
    rng = np.random.default_rng(0)
    line_ids = sorted(rng.bytes(100_000).hex() for _ in range(2))
    ids_df = spark.createDataFrame(
        list(enumerate(line_ids)), "number BIGINT, place STRING"
    )
    bar_cols = {name: F.lit(value) for name, value in builders.line(0).items()}
    lines = ids_df.withColumns(
        {**bar_cols, "line_id": ids_df.place, "close": ids_df.number + 1.0}
    )
    with measured(spark) as costs:
        assert [row.close for row in cleaning.clean(lines).collect()] == [2]
    assert 0 < costs.shuffled_bytes < 1.5 * sum(map(len, line_ids))


def test_extraction_reads_compressed_snapshots(spark, tmp_path):
    content = builders.csv_file(builders.csv_line("B"), builders.csv_line("A"))
    (tmp_path / "shop" / "raw").mkdir(parents=True)
    (tmp_path / "shop" / "raw" / "1.csv.gz").write_bytes(
        gzip.compress(content.encode())
    )
    lines = extract_latest_snapshots_from_folder(spark, str(tmp_path)).lines
    assert values(lines, "line_no", "ticker") == [(1, "B"), (2, "A")]


def test_extraction_shuffles_only_out_of_order_lines(spark, landing, tmp_path):
    order_cols = {
        "watchlist_id": F.lit(1),
        "entry_no": F.lit(1),
        "quote_id": F.floor("close"),
    }
    other = LandingFolder(spark, str(tmp_path / "stall"))
    other.write_parts(
        make_lines_from_closes(spark, 3, 0, -1).withColumns(order_cols), "raw/1.csv"
    )
    other.mark_complete("raw/1.csv")
    with measured(spark) as costs:
        lines = extract_latest_snapshots_from_folder(
            spark, str(tmp_path)
        ).lines.collect()
    assert sorted((line.container, line.line_no, line.close) for line in lines) == [
        *(("shop", i, i) for i in range(1, N_LINES + 1)),
        *(("stall", i, i) for i in range(1, 4)),
    ]
    assert costs.shuffled_rows < 100


def test_line_numbers_are_contiguous_across_empty_parts_and_quoted_newlines(
    spark, tmp_path
):
    parts = [
        builders.csv_file(
            builders.csv_line('"two\nlines"'), "", builders.csv_line("B")
        ),
        "",
        "\n",
        builders.csv_file(),
        builders.csv_file("A", header="Ticker"),
    ]
    snapshot_dir = tmp_path / "shop" / "raw" / "1.csv"
    snapshot_dir.mkdir(parents=True)
    for i, content in enumerate(parts):
        (snapshot_dir / f"part-{i}.csv").write_text(content)
    (snapshot_dir / "_SUCCESS").touch()
    lines = extract_latest_snapshots_from_folder(spark, str(tmp_path)).lines
    assert values(lines, "line_no", "ticker") == [(1, "two\nlines"), (2, "B"), (3, "A")]


def test_extraction_when_all_snapshots_have_order_columns(spark, tmp_path):
    (tmp_path / "shop" / "raw").mkdir(parents=True)
    content = builders.csv_file("A,2", "B,1", header="ticker,quote_id")
    (tmp_path / "shop" / "raw" / "1.csv").write_text(content)
    lines = extract_latest_snapshots_from_folder(spark, str(tmp_path)).lines
    assert values(lines, "line_no", "ticker") == [(1, "B"), (2, "A")]


def test_catalog_counts_lines_from_compressed_parts(landing, tmp_path):
    assert values(landing.catalog(), "n_lines") == [N_LINES]
    stored_bytes = sum(
        part.stat().st_size for part in tmp_path.glob("shop/raw/1.csv/part-*")
    )
    assert 0 < stored_bytes < N_LINES * len(builders.csv_line()) / 4


def test_reads_header_of_compressed_parts_without_sorting(spark, landing):
    with measured(spark) as costs:
        lines = landing.read_all(landing.snapshot_names())
    assert costs.shuffled_rows > 0 and costs.memory_while_reading == 0
    assert values(lines, "close") == list(range(1, N_LINES + 1))


def test_unrequested_quotes_are_not_shuffled(spark):
    feed = [builders.quote(i, "AB"[i % 2], i // 2) for i in range(2000)]
    watchlists = table(
        spark, "watchlists", [{"watchlist_id": 1, "tickers": "A,A", "lookback": "2d"}]
    )
    requests = ingestion.build_fetch_requests(watchlists, builders.RUN_TIME)
    with measured(spark) as costs:
        quotes = ingestion.join_quotes_in_period(
            requests, table(spark, "quote_feed", feed)
        )
        assert values(quotes, "quote_id") == [0, 0, 2, 2]
    assert costs.shuffled_rows < 100


def test_layers_use_zstd_compression(spark, layers):
    load_prices(table(spark, "stored_prices", builders.series("A", [1, 2])), layers)
    for name in (layers.silver, layers.gold):
        (path,) = warehouse.read(spark, name).inputFiles()
        assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
