"""Write web pages to WARC archives, and read archives with recovery from corrupt records."""

import logging
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barmill.llm.batches import slice_batches
from barmill.llm.corpus import deduplicate_by_id, text_or_empty
from barmill.llm.task_files import create_output_folder, open_file, publishing
from barmill.llm.warc_records import (
    MAX_RECORD_BYTES,
    CorruptRange,
    Record,
    format_record,
    scan_records,
    format_sha1_digest,
)
from barmill.operators.joins import broadcast_if_small, lookup_join
from barmill.runtime import checkpoint, get_shuffle_partitions
from barmill.sources.storage import StoragePath

_BATCH_BYTES = 2**22
_ROW_BYTES = 512
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})\s*$")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRIES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame, folder: str, crawled_at: datetime, *, min_revisit_bytes: int = 0
) -> None:
    """Write a gzipped record for each ``page_id``, ``url`` and ``html``, in one file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is
    stored as a response and the rest as revisit records that refer to it. Null html becomes an
    empty payload, a null or empty URL becomes ``about:blank``, and whitespace in URLs is
    percent-encoded. Rows with a null id are dropped, and for duplicate ids the maximum html value
    is kept. ``folder`` must be new or empty; a ``_SUCCESS`` marker is written on completion.
    """
    root = create_output_folder(pages.sparkSession, folder)
    output_dir = str(root)
    date = f"{crawled_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads = deduplicate_by_id(pages, "page_id", "html").select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, column="payload")
        if (first_batch := next(slices, None)) is None:
            return
        path = f"{output_dir}/pages-{TaskContext.get().partitionId():08d}.warc.gz"
        with publishing(path) as stream:
            for batch in chain([first_batch], slices):
                stream.write(
                    b"".join(
                        _format_page_record(date, **page) for page in batch.to_pylist()
                    )
                )
        yield pa.record_batch({"path": [path]})

    revisits = _find_revisits(
        payloads.where(F.octet_length("payload") >= min_revisit_bytes)
    )
    (
        payloads.join(broadcast_if_small(revisits), "page_id", "left")
        .withColumn("sha1", F.unhex(F.sha1("payload")))
        .mapInArrow(write_file, "path string")
        .write.format("noop")
        .mode("append")
        .save()
    )
    (root / "_SUCCESS").create_file()


def read_archives(
    spark: SparkSession, folder: str, *, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read a folder's ``*.warc[.gz]`` files into one row per record or quarantined corrupt range.

    The ranges from ``start`` to ``stop`` cover every byte of each ``path``. Corrupt ranges are
    logged and report the failed check in ``damage``, which is null for valid records. A revisit has
    a null ``payload`` and reports the size and digest of the referenced payload. Files are
    streamed, so a task holds only a few megabytes or one record. Empty files produce no rows.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_uri in batch["file_path"].to_pylist():
                yield from _read_file(unquote(file_uri), max_record_bytes)

    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True)
        .load(StoragePath(spark, folder).pattern())
        .select("_metadata.file_path")
    )
    repartitioned_df = files.repartition(get_shuffle_partitions(spark))
    return repartitioned_df.mapInArrow(read_files, from_arrow_schema(_ENTRIES_SCHEMA))


def parse_page_id(record_id_column: str) -> Column:
    """Extract the ``page_id`` from a record id written by :func:`write_archives`, else null."""
    return F.regexp_extract(record_id_column, r":page:(-?\d+)>$", 1).try_cast("bigint")


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Map each page with a duplicate payload to its ``original``. Only digests are shuffled."""
    digests = checkpoint(
        payloads.select("page_id", F.unhex(F.sha2("payload", 256)).alias("key"))
    )
    originals = (
        digests.groupBy("key")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
    )
    joined = lookup_join(digests, originals, ["key"], spread_by=["page_id"])
    return joined.where(F.col("page_id") != F.col("original")).select(
        "page_id", "original"
    )


def _format_page_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    original: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _format_record_id(date, page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": format_sha1_digest(sha1),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"{_HTTP_HEADER.format(len(payload))}\r\n\r\n".encode()
    if original is None:
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _format_record_id(date, original),
    }
    return format_record(fields | revisit_fields, http_header)


def _format_record_id(date: str, page_id: int) -> str:
    return f"<urn:barmill:{date}:page:{page_id}>"


def _read_file(path: str, max_record_bytes: int) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with open_file(path) as file:
        for entry in scan_records(file, max_record_bytes):
            location = {"path": path, "start": entry.start, "stop": entry.stop}
            if isinstance(entry, CorruptRange):
                logging.getLogger(__name__).warning(
                    "quarantined in %s: %s", path, entry
                )
                rows.append(location | {"damage": entry.reason})
            else:
                rows.append(location | _record_to_row(entry))
                buffered_bytes += len(entry.block)
            if buffered_bytes + _ROW_BYTES * len(rows) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ENTRIES_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRIES_SCHEMA)


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    http_header = None
    payload = record.block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = record.block.partition(b"\r\n\r\n")
    payload_bytes = len(payload)
    if fields["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header or b"")
        payload = None
        payload_bytes = length_match and int(length_match[1])
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": payload_bytes,
        "http_header": http_header,
        "payload": payload,
    }
