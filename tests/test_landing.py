import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barmill.functions.snapshots import NoSnapshotError
from barmill.jobs.archiving import archive_snapshots
from barmill.jobs.deployments import extract_latest_snapshots_from_folder
from barmill.jobs.rebuild import rebuild_from_lines
from barmill.operators.cleaning import clean
from barmill.operators.quality import cleaning_funnel, validate_lines
from barmill.runtime import session_settings
from barmill.schemas import GOLD_COLUMNS
from barmill.sources import warehouse
from barmill.sources.landing import LandingFolder
from tests.builders import CSV_HEADER, csv_file, csv_line, values
from tests.compare import get_query_plan


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path))


@pytest.fixture
def put(tmp_path):
    def write_file(name, content):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())

    return write_file


def test_latest_snapshot_is_last_complete_snapshot_by_name(landing, put):
    with pytest.raises(NoSnapshotError):
        landing.newest_name()
    for name in (
        "raw/1.csv",
        "raw/2.csv/part-0.csv",
        "raw/3.csv/part-0.csv",
        "other/4.csv",
    ):
        put(name, csv_file(csv_line()))
    put("raw/2.csv/_SUCCESS", "")
    assert landing.snapshot_names() == ["raw/1.csv", "raw/2.csv"]
    assert values(landing.catalog(), "blob_name", "n_lines", "is_latest") == [
        ("raw/1.csv", 1, False),
        ("raw/2.csv", 1, True),
    ]


def test_columns_are_resolved_by_normalized_name(landing, put):
    header = (
        "Ticker,Extra Field,Close,Stock Splits,close,date,open,high,low,volume,dividends,"
        "Ingested At"
    )
    put(
        "raw/manual copy [1].csv",
        f'{header}\r\nNA,"x,""y""",5,N/A,6,,1,2,1,100.0,,\r\n\r\n',
    )
    lines = landing.read(landing.newest_name())
    columns = (
        "ticker",
        "close",
        "stock_splits",
        "volume",
        "date",
        "capital_gains",
        "fault",
    )
    assert values(lines, *columns) == [("NA", 5.0, None, 100.0, None, None, None)]


def test_missing_column_or_malformed_number_raises(landing, put):
    put("raw/1.csv", csv_file(header=CSV_HEADER.replace("volume", "vol")))
    with pytest.raises(ValueError, match="lacks the columns volume"):
        landing.read("raw/1.csv")
    put("raw/2.csv", csv_file(csv_line(close="oops")))
    with pytest.raises(PySparkException, match="bad_number"):
        clean(landing.read("raw/2.csv")).collect()


def test_empty_snapshot_produces_empty_tables(spark, landing, put, layers, caplog):
    put("raw/1.csv", csv_file())
    with caplog.at_level("INFO", "barmill"):
        assert rebuild_from_lines(landing.read("raw/1.csv"), layers) == 0
    assert "kept 0 of 0 lines" in caplog.text
    spark.sql(f"DROP TABLE {layers.gold}")
    warehouse.recover_table(spark, layers.gold)
    assert warehouse.read(spark, layers.gold).columns == list(GOLD_COLUMNS)


def test_mismatched_part_headers_raise(landing, put):
    swapped_header = CSV_HEADER.replace("open,high", "high,open")
    put("raw/1.csv/part-0.csv", csv_file(csv_line()))
    put("raw/1.csv/part-1.csv", csv_file(csv_line(), header=swapped_header))
    with pytest.raises(Exception, match="header does not conform"):
        landing.read("raw/1.csv").collect()


def test_line_order_is_preserved_across_splits_and_parts(spark, landing, put, database):
    put("raw/1.csv", csv_file(*(csv_line(close=i) for i in range(1, 401))))
    put("raw/2.csv/part-0.csv", csv_file(csv_line(close=401)))
    put("raw/2.csv/part-1.csv", csv_file(*(csv_line(close=i) for i in range(402, 501))))
    put("raw/2.csv/_SUCCESS", "")
    archive_table = f"{database}.archive"
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert values(clean(landing.read("raw/1.csv")), "close") == [400]
        assert archive_snapshots(spark, landing, archive_table) == [
            "raw/1.csv",
            "raw/2.csv",
        ]
    assert archive_snapshots(spark, landing, archive_table) == []
    archived = values(warehouse.read(spark, archive_table), "line_id", "close")
    assert archived == [(i, i) for i in range(1, 501)]


def test_lists_snapshots_with_arbitrary_names_under_prefix(landing, put):
    names = ["raw/.a.csv", "raw/3/x+y %41.csv", "raw/3/z/0.csv", "raw/_b.csv"]
    for n_lines, name in enumerate(names):
        put(name, csv_file(*[csv_line()] * n_lines))
    for name in (
        "raw/_SUCCESS",
        "raw/3/z/_SUCCESS",
        "raw/4/part-0.csv",
        "raw_max/5.csv",
    ):
        put(name, "")
    expected_names = [name.removesuffix("/0.csv") for name in names]
    assert values(landing.catalog(), "blob_name", "n_lines") == list(
        zip(expected_names, range(4))
    )
    assert landing.read(landing.newest_name()).count() == 3
    assert landing.under("raw_max").snapshot_names() == ["raw_max/5.csv"]


@pytest.mark.parametrize(
    ("content", "tickers"),
    [
        (csv_file(csv_line('"two\nlines"'), csv_line('5"')), ['5"', "two\nlines"]),
        (csv_file(csv_line('"a,""b"""') + "\r", "", csv_line("c")), ['a,"b"', "c"]),
    ],
)
def test_file_and_folder_snapshots_parse_identically(landing, put, content, tickers):
    put("raw/1.csv", content)
    put("raw/2.csv/part-0.csv", content)
    for name in ("raw/1.csv", "raw/2.csv"):
        assert values(clean(landing.read(name)), "ticker") == tickers


def test_archive_preserves_parse_errors(spark, landing, put, database):
    put("raw/1.csv", csv_file(csv_line()))
    put("raw/2.csv", csv_file(csv_line(close="oops"), csv_line(on=1)))
    archive_snapshots(spark, landing, f"{database}.archive")
    archive_df = warehouse.read(spark, f"{database}.archive")
    assert values(cleaning_funnel(archive_df), "blob_name", "loadable") == [
        ("raw/1.csv", True),
        ("raw/2.csv", False),
    ]
    assert values(validate_lines(archive_df), "reasons") == [
        "",
        "",
        "bad_number,missing_value",
    ]


def test_snapshots_with_same_header_share_one_scan(landing, put):
    for i in range(12):
        put(
            f"raw/{i}.csv", csv_file(csv_line(), header=CSV_HEADER + ",extra" * (i % 2))
        )
    lines = landing.read_all(landing.snapshot_names())
    assert (lines.count(), get_query_plan(lines).count("FileScan")) == (12, 2)


def test_extracts_latest_complete_snapshot_per_deployment(spark, tmp_path, put):
    put("east wing/raw/1.csv", csv_file(csv_line("OLD")))
    put("east wing/raw/2 ü [1].csv", csv_file(csv_line("NEW")))
    put("idle/notes.txt", "nothing landed")
    put("stopped/raw/1.csv/part-0.csv", csv_file(csv_line("HALF")))

    # Write the snapshot like a real run: multiple part files with line-order columns.
    landing = LandingFolder(spark, str(tmp_path / "west"))
    n_lines = 15_233
    order_cols = {
        "watchlist_id": F.lit(1),
        "entry_no": F.lit(1),
        "quote_id": F.col("close"),
    }
    lines = (
        spark.range(n_lines, 0, -1, numPartitions=1)
        .toDF("close")
        .withColumns(order_cols)
    )
    landing.write_parts(lines, "raw/2.csv", n_lines)
    landing.mark_complete("raw/2.csv")
    landing.write_parts(lines.limit(3), "raw/3.csv")
    put("west/raw/1.csv", csv_file(csv_line("OLD")))
    assert len(list(tmp_path.glob("west/raw/2.csv/part-*"))) == 2

    result = extract_latest_snapshots_from_folder(spark, str(tmp_path))
    assert values(result.without_snapshot, "container") == ["idle", "stopped"]
    assert values(result.lines, "container", "blob_name", "line_no", "close") == [
        ("east wing", "raw/2 ü [1].csv", 1, 10),
        *(("west", "raw/2.csv", i, i) for i in range(1, n_lines + 1)),
    ]
