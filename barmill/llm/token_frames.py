"""Read and write token id files in the Zstandard seekable format.

::

    frame ... frame      independent frames of little-endian token ids for whole documents
    document index       skippable frame: token id width, then (doc_id, n_tokens) pairs
    seek table           skippable frame: each frame's compressed size, decompressed size and
                         checksum, then a footer

Running ``zstd -d`` skips both tables and outputs the concatenated token ids.
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from barmill.llm.batches import sizes_to_offsets

# Seekable format magic numbers and checksum flag. The index uses an unused skippable frame type.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER_FORMAT = "<II"
_INDEX_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])


class CorruptShardError(ValueError):
    """Raised when a token file fails an integrity check."""


def write_frames(
    stream: BinaryIO,
    documents: Iterable[tuple[int, bytes]],
    id_bytes: int,
    frame_bytes: int,
) -> np.ndarray:
    """Write ``(doc_id, packed ids)`` pairs as one file and return its document index.

    A frame is flushed at the first document boundary where it holds at least ``frame_bytes``.
    """
    compressor = zstandard.ZstdCompressor(level=3)
    entries, seek_table, buffer = [], [], bytearray()

    def write_frame(frame: bytes, uncompressed: bytes) -> None:
        stream.write(frame)
        seek_table.append((len(frame), len(uncompressed), _checksum(uncompressed)))

    for doc_id, ids in documents:
        entries.append((doc_id, len(ids) // id_bytes))
        buffer += ids
        if len(buffer) >= frame_bytes:
            write_frame(compressor.compress(buffer), buffer)
            buffer.clear()
    if buffer:
        write_frame(compressor.compress(buffer), buffer)

    index = np.array(entries, _INDEX_ENTRY_DTYPE)
    header = struct.pack(_INDEX_HEADER_FORMAT, id_bytes, _checksum(index.tobytes()))
    write_frame(_build_skippable_frame(_INDEX_MAGIC, header + index.tobytes()), b"")
    footer = struct.pack(_FOOTER_FORMAT, len(seek_table), _CHECKSUM_FLAG, _FOOTER_MAGIC)
    table = np.array(seek_table, _SEEK_ENTRY_DTYPE).tobytes()
    stream.write(_build_skippable_frame(_SEEK_TABLE_MAGIC, table + footer))
    return index


class FrameReader:
    """Token file reader that loads the seek table and document index eagerly, and frames lazily."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        size = file.seek(0, 2)
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(size - footer_bytes, size)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptShardError("the file does not end with a seek table")
        table_bytes = (
            struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
            + n_frames * _SEEK_ENTRY_DTYPE.itemsize
        )
        table_start = size - footer_bytes - table_bytes
        table = self._skippable_body(_SEEK_TABLE_MAGIC, table_start, size)
        self._frames = np.frombuffer(table, _SEEK_ENTRY_DTYPE, n_frames)
        self._stored_bounds = sizes_to_offsets(self._frames["stored"])
        self._plain_bounds = sizes_to_offsets(self._frames["plain"])

        body = self._skippable_body(_INDEX_MAGIC, self._stored_bounds[-2], table_start)
        self.id_bytes, checksum = struct.unpack_from(_INDEX_HEADER_FORMAT, body)
        entries = body[struct.calcsize(_INDEX_HEADER_FORMAT) :]
        if _checksum(entries) != checksum:
            raise CorruptShardError("the document index fails its checksum")
        self.index = np.frombuffer(entries, _INDEX_ENTRY_DTYPE)
        self.token_bounds = sizes_to_offsets(self.index["n_tokens"])
        if self.token_bounds[-1] * self.id_bytes != self._plain_bounds[-1]:
            raise CorruptShardError("the document index and the seek table disagree")

    def documents(self, positions: Iterable[int]) -> Iterator[np.ndarray]:
        """Yield the token ids of the documents at the given ascending positions in ``index``."""
        cached_frame_index, decompressed = None, b""
        for position in positions:
            start, stop = self.token_bounds[position : position + 2] * self.id_bytes
            frame_index = np.searchsorted(self._plain_bounds, start, "right") - 1
            if frame_index != cached_frame_index:
                cached_frame_index = frame_index
                decompressed = self._decompress(frame_index)
            base = self._plain_bounds[frame_index]
            yield np.frombuffer(
                decompressed[start - base : stop - base], f"<u{self.id_bytes}"
            )

    def _decompress(self, frame_index: int) -> bytes:
        compressed = self._read(*self._stored_bounds[frame_index : frame_index + 2])
        try:
            decompressed = self._decompressor.decompressobj().decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(decompressed) != self._frames["checksum"][frame_index]:
            raise CorruptShardError(f"frame {frame_index} fails its checksum")
        return decompressed

    def _skippable_body(self, magic: int, start: int, stop: int) -> bytes:
        frame = self._read(start, stop)
        body = frame[struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :]
        if frame != _build_skippable_frame(magic, body):
            raise CorruptShardError(f"no table starts at byte {start}")
        return body

    def _read(self, start: int, stop: int) -> bytes:
        if not 0 <= start <= stop:
            raise CorruptShardError("the file is shorter than its tables say")
        self._file.seek(start)
        return self._file.read(stop - start)


def _build_skippable_frame(magic: int, body: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(body)) + body


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
