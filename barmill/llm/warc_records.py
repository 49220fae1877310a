"""Serialize and parse WARC records, and recover valid records from corrupt files."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import BinaryIO

MAX_RECORD_BYTES = 2**29
_MAX_HEADER_BYTES = 2**22
_BUFFER_BYTES = 2**22
_CHUNK_BYTES = 2**13
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_PATTERN.pattern
)
_HEADER_END_PATTERN = re.compile(_BLANK_LINE)
_CONTROL_BYTE_PATTERN = re.compile(rb"[\x00-\x08\x0b\x0c\x0e-\x1f]")
_MAX_MARKER_BYTES = 16
# Header fields required by the WARC standard, and the digest algorithms that are verified.
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


@dataclass(frozen=True)
class Record:
    """A validated record, with its byte range or that of its enclosing gzip member."""

    start: int
    stop: int
    fields: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A skipped byte range, with the reason for its first validation failure."""

    start: int
    stop: int
    reason: str


class _RecordValidationError(Exception):
    pass


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def format_record(
    fields: Mapping[str, str], block: bytes, *, compress: bool = True
) -> bytes:
    """Serialize a record with its block length and digest, optionally as its own gzip member."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    header_fields = {
        **fields,
        "WARC-Block-Digest": digest,
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in header_fields.items())]
    )
    record = b"".join((header.encode(), _BLANK_LINE, block, _BLANK_LINE))
    return zlib.compress(record, 4, _GZIP_WBITS) if compress else record


def scan_records(
    file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | CorruptRange]:
    """Yield a file's records in order, with a ``CorruptRange`` for each unreadable byte range.

    Gzip members and plain records may be mixed. After a validation failure, scanning resumes one
    byte after the start of the failed record, because its declared length may be wrong. A gzip
    member that decompresses to more than ``max_record_bytes`` is treated as corrupt.
    """
    source = _BufferedReader(file)
    position = 0
    corrupt_range = None
    while position < source.size:
        is_gzip = source.read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC
        try:
            entries = (_read_gzip_member if is_gzip else _read_plain_record)(
                source, position, max_record_bytes
            )
        except _RecordValidationError as error:
            corrupt_range = corrupt_range or CorruptRange(
                position, source.size, str(error)
            )
            position = source.find(_RECORD_START_PATTERN, position + 1, source.size)
            continue
        if corrupt_range:
            yield replace(corrupt_range, stop=position)
        yield from entries
        position, corrupt_range = entries[-1].stop, None
    if corrupt_range:
        yield corrupt_range


class _BufferedReader:
    """Random-access file reader that uses one buffer to avoid an I/O request per small read."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._start = 0
        self._buffer = b""
        self.size = file.seek(0, io.SEEK_END)

    def read(self, start: int, length: int) -> bytes:
        stop = min(start + length, self.size)
        if start >= stop:
            return b""
        if start < self._start or stop > self._start + len(self._buffer):
            self._file.seek(start)
            self._start, self._buffer = start, self._file.read(
                max(stop - start, _BUFFER_BYTES)
            )
        return self._buffer[start - self._start : stop - self._start]

    def find(self, pattern: re.Pattern, start: int, stop: int) -> int:
        """Return the offset of a short pattern's first match from ``start``, else ``stop``."""
        for position in range(start, stop, _CHUNK_BYTES):
            if match := pattern.search(
                self.read(position, _CHUNK_BYTES + _MAX_MARKER_BYTES)
            ):
                return min(position + match.start(), stop)
        return stop


def _read_gzip_member(
    source: _BufferedReader, start: int, max_bytes: int
) -> list[Record | CorruptRange]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = io.BytesIO()
    position = start
    while not decompressor.eof:
        if not (chunk := source.read(position, _CHUNK_BYTES)):
            raise _RecordValidationError("truncated gzip member")
        try:
            content.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _RecordValidationError("corrupt gzip member") from error
        if content.tell() > max_bytes:
            raise _RecordValidationError("oversized record")
        position += len(chunk)
    if not _VERSION_LINE_PATTERN.match(content.getvalue()):
        raise _RecordValidationError("no version line")
    stop = position - len(decompressor.unused_data)
    return [
        replace(entry, start=start, stop=stop)
        for entry in scan_records(content, max_bytes)
    ]


def _read_plain_record(
    source: _BufferedReader, start: int, max_bytes: int
) -> list[Record]:
    if not _VERSION_LINE_PATTERN.match(source.read(start, _MAX_MARKER_BYTES)):
        raise _RecordValidationError("no version line")
    limit = min(start + _MAX_HEADER_BYTES, source.size)
    header_stop = source.find(_HEADER_END_PATTERN, start, limit)
    if header_stop == limit:
        raise _RecordValidationError("malformed header")
    fields = _parse_header(source.read(start, header_stop - start))

    block_start = header_stop + len(_BLANK_LINE)
    length = int(fields["content-length"])
    if source.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _RecordValidationError("wrong length")
    if length > max_bytes:
        raise _RecordValidationError("oversized record")
    block = source.read(block_start, length)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _RecordValidationError("wrong block digest")
    return [Record(start, block_start + length + len(_BLANK_LINE), fields, block)]


def _parse_header(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, joining folded lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    parts = [line.partition(":") for line in lines]
    names = [name.lower() for name, _, _ in parts]
    fields = {name: value.strip() for name, (_, _, value) in zip(names, parts)}
    if (
        _CONTROL_BYTE_PATTERN.search(header)
        or not all(colon for _, colon, _ in parts)
        or any(names.count(name) != 1 for name in _REQUIRED_FIELDS)
        or not re.fullmatch("[0-9]{1,18}", fields["content-length"])
    ):
        raise _RecordValidationError("malformed header")
    return fields


def _matches_digest(data: bytes, digest_field: str) -> bool:
    """Check data against a base32 or hex digest. Missing digests and unknown algorithms pass."""
    algorithm, _, expected_digest = digest_field.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected_digest.rstrip("=") in (base32_digest.rstrip("="), digest.hex())
