"""WARC read and write tests using synthetic pages and simulated archive corruption."""

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm import warc
from barmill.llm.warc_records import CorruptRange, Record, format_record, scan_records
from tests.llm.builders import collect_by_id, generate_text

CRAWLED_AT = datetime(2025, 6, 30, tzinfo=UTC)


def make_record(record_id, block=None, compress=True):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2025",
    }
    return format_record(
        fields, block or generate_text(record_id, 40).encode(), compress=compress
    )


def entries(content, **options):
    """Return a file's records and corrupt ranges, asserting they cover each byte exactly once."""
    scanned = list(scan_records(io.BytesIO(content), **options))
    ranges = list(dict.fromkeys((entry.start, entry.stop) for entry in scanned))
    assert [start for start, _ in ranges] + [len(content)] == [0] + [
        stop for _, stop in ranges
    ]
    return scanned


def scan(content, **options):
    """Return the numeric ID of each record and the reason for each corrupt range, in file order."""
    return [
        (
            entry.reason
            if isinstance(entry, CorruptRange)
            else int(entry.fields["warc-record-id"][7:-1])
        )
        for entry in entries(content, **options)
    ]


UNCOMPRESSED_RECORD = make_record(1, b"0123456789", compress=False)


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"junk \x1f\x8b\x08 and WARC/1.1\r\nmore junk", "no version line"),
        (make_record(1)[:-6] + b"\0" * 6, "corrupt gzip member"),
        (gzip.compress(b"not a record"), "no version line"),
        (UNCOMPRESSED_RECORD.replace(b"Length: 10", b"Length: 90"), "wrong length"),
        (UNCOMPRESSED_RECORD.replace(b"Length: 10", b"Length: -1"), "malformed header"),
        (
            UNCOMPRESSED_RECORD.replace(b"0123456789", b"0123456780"),
            "wrong block digest",
        ),
        (UNCOMPRESSED_RECORD[:40], "malformed header"),
    ],
)
def test_recovers_records_after_corrupt_range(damaged, reason):
    assert scan(
        make_record(0) + damaged + make_record(2, compress=False) + make_record(3)
    ) == [0, reason, 2, 3]


def test_eof_handling_and_size_limits():
    assert scan(b"") == []
    assert scan(make_record(0) + make_record(1)[:-20]) == [0, "truncated gzip member"]
    assert scan(
        gzip.compress(UNCOMPRESSED_RECORD + make_record(2, compress=False))
    ) == [1, 2]
    gzip_bomb = make_record(0, b"0" * 10**6)
    assert scan(gzip_bomb + make_record(1), max_record_bytes=10_000) == [
        "oversized record",
        1,
    ]
    for length in range(8180, 8200):
        assert scan(b"?" * length + UNCOMPRESSED_RECORD) == ["no version line", 1]


def test_records_nested_in_valid_record_are_treated_as_payload():
    assert scan(
        make_record(0, UNCOMPRESSED_RECORD + make_record(2), compress=False)
    ) == [0]


@settings(max_examples=300, deadline=None, database=None)
@given(st.booleans(), st.integers(0, 1500), st.integers(0, 400), st.binary(max_size=40))
def test_recovers_all_intact_records_after_arbitrary_corruption(
    compress, start, length, noise
):
    content = b"".join(
        make_record(record_id, compress=compress) for record_id in range(6)
    )
    all_records = entries(content)
    intact_records = [
        entry
        for entry in all_records
        if entry.stop <= start or entry.start >= start + length
    ]
    corrupted = content[:start] + noise + content[start + length :]
    blocks = {entry.block for entry in entries(corrupted) if isinstance(entry, Record)}
    assert (
        {entry.block for entry in intact_records}
        <= blocks
        <= {entry.block for entry in all_records}
    )


@pytest.mark.parametrize(
    ("min_bytes", "originals"), [(0, {2: 1, 5: -3, 6: -3}), (1, {5: -3, 6: -3})]
)
def test_round_trip_with_revisit_records(spark, tmp_path, min_bytes, originals):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    html = {
        1: None,
        2: "",
        -3: warc_like_html,
        4: generate_text(0, 50_000),
        5: warc_like_html,
        6: warc_like_html,
    }
    rows = [
        (page_id, "http://a.example/x y\r\n", text, "clash")
        for page_id, text in html.items()
    ]
    rows += [rows[4], (None, None, "nameless", None), (7, None, "no address", None)]
    html[7] = "no address"
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, original string"
    )
    archive_dir = str(tmp_path / "crawl [1] 100%")
    warc.write_archives(pages_df, archive_dir, CRAWLED_AT, min_revisit_bytes=min_bytes)

    def build_expected_row(page_id):
        payload = (html[page_id] or "").encode()
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        url = "about:blank" if page_id == 7 else "http://a.example/x%20y%0D%0A"
        if page_id in originals:
            return "revisit", originals[page_id], None, len(payload), digest, url
        return "response", None, payload, len(payload), digest, url

    id_columns = {
        "page_id": warc.parse_page_id("record_id"),
        "refers_to": warc.parse_page_id("refers_to"),
    }
    columns = (
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
        "url",
    )
    actual = collect_by_id(
        warc.read_archives(spark, archive_dir).withColumns(id_columns),
        *columns,
        key="page_id",
    )
    assert actual == {page_id: build_expected_row(page_id) for page_id in html}


def test_corrupt_ranges_are_returned_as_rows_with_byte_offsets(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(make_record(0) + b"junk" + make_record(1))
    (tmp_path / "empty.warc").write_bytes(b"")
    (tmp_path / ".a.warc.gz.unfinished").write_bytes(make_record(2))
    result_df = warc.read_archives(spark, str(tmp_path)).select(
        "start", "damage", "record_id"
    )
    size = len(make_record(0))
    assert sorted(result_df.collect()) == [
        (0, None, "<urn:x:0>"),
        (size, "no version line", None),
        (size + 4, None, "<urn:x:1>"),
    ]
