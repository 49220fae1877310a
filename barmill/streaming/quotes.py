"""A live quote board with each ticker's latest valid close and its change from the previous day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barmill.functions.numeric import percent_change
from barmill.functions.snapshots import is_snapshot
from barmill.operators import cleaning
from barmill.operators.history import ARCHIVE_ORDER
from barmill.operators.metrics import latest_first_window
from barmill.runtime import cached
from barmill.sources.live_tables import LiveTable
from barmill.streaming.batches import for_each_batch

BOARD_COLUMNS = (
    "ticker",
    "date",
    "close",
    "volume",
    "previous_date",
    "previous_close",
    "change_pct",
)
_LINES_PER_CHUNK = 100_000
_LINE_COLUMNS = ("date", *ARCHIVE_ORDER, "close", "volume")
_BOARD_SCHEMA = (
    "ticker STRING, date DATE, close DOUBLE, volume BIGINT, previous_date DATE, "
    "previous_close DOUBLE, change_pct DOUBLE, "
    "lines ARRAY<STRUCT<date DATE, blob_name STRING, line_id BIGINT, close DOUBLE, volume BIGINT>>"
)


def maintain_board(
    lines: DataFrame, board_table: str, shards: int = 0
) -> DataStreamWriter:
    """Update the board on each batch for the tickers whose latest two days changed.

    Each row stores its two source ``lines``. Superseded lines can never reappear on the board, so
    no other per-ticker state is needed.
    """
    spark = lines.sparkSession
    board = LiveTable.create(
        spark, board_table, _BOARD_SCHEMA, shard_by="ticker", shards=shards
    )

    def update_board(batch: DataFrame) -> None:
        with cached(
            _keep_latest_two_days(_prefilter_candidate_lines(batch))
        ) as incoming_lines:
            if partitions := board.partitions_of(incoming_lines):
                existing_lines = board.read(batch.sparkSession, partitions).select(
                    "ticker", F.inline("lines")
                )
                board.overwrite(
                    partitions,
                    _build_board_rows(
                        _keep_latest_two_days(
                            existing_lines.unionByName(incoming_lines)
                        )
                    ),
                )

    valid_lines = cleaning.filter_valid_lines(lines.filter(is_snapshot()))
    return for_each_batch(valid_lines.select("ticker", *_LINE_COLUMNS), update_board)


def _prefilter_candidate_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines for each ticker's latest two days within each ``line_id`` chunk.

    Spark drops all other lines before the shuffle, and chunking reduces skew from hot tickers.
    """
    chunked = lines.withColumn("stretch", F.floor(F.col("line_id") / _LINES_PER_CHUNK))
    ranked = chunked.withColumn(
        "age", F.dense_rank().over(latest_first_window(["stretch"]))
    )
    return ranked.filter(F.col("age") <= 2).select(*lines.columns)


def _keep_latest_two_days(lines: DataFrame) -> DataFrame:
    bars = cleaning.keep_last(lines, order=ARCHIVE_ORDER)
    ranked = bars.withColumn("age", F.row_number().over(latest_first_window()))
    return ranked.filter(F.col("age") <= 2).select("ticker", *_LINE_COLUMNS)


def _build_board_rows(bars: DataFrame) -> DataFrame:
    latest = F.get("lines", 0)
    previous = F.get("lines", 1)
    return (
        bars.groupBy("ticker")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_LINE_COLUMNS)), asc=False).alias(
                "lines"
            )
        )
        .select(
            "ticker",
            *(latest[name].alias(name) for name in ("date", "close", "volume")),
            previous["date"].alias("previous_date"),
            previous["close"].alias("previous_close"),
            percent_change(latest["close"], previous["close"]).alias("change_pct"),
            "lines",
        )
    )
