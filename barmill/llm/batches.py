"""Executor-side helpers for processing Arrow text batches as byte and token arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of text, or a single oversized text."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_bytes: int
) -> Iterator[np.ndarray]:
    """Concatenate flat arrays of the same dtype into non-empty chunks.

    Every chunk except the last has at least ``min_bytes``.
    """
    buffer = bytearray()
    for array in arrays:
        buffer += array.tobytes()
        if len(buffer) >= min_bytes:
            yield np.frombuffer(buffer, array.dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, array.dtype)


def preaggregate_by_key(
    tables: Iterable[pa.Table], key: str, max_rows: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Sum the other columns by ``key`` in chunks of about ``max_rows``, to reduce shuffle size."""

    def aggregate_pending() -> list[pa.RecordBatch]:
        value_cols = [name for name in pending[0].column_names if name != key]
        groups = pa.concat_tables(pending).group_by(key, use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in value_cols])
        return sums.rename_columns(
            {f"{name}_sum": name for name in value_cols}
        ).to_batches()

    pending = []
    for table in tables:
        pending.append(table)
        if sum(map(len, pending)) >= max_rows:
            yield from aggregate_pending()
            pending.clear()
    if pending:
        yield from aggregate_pending()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def build_byte_lookup(characters: str) -> np.ndarray:
    """Build a 256-entry boolean lookup table of the bytes that occur in ``characters``."""
    return np.isin(np.arange(256), list(characters.encode()))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens (words or lines) of several texts in order, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    def count(self, selection: np.ndarray | slice = np.s_[:]) -> np.ndarray:
        """Count the selected tokens in each text."""
        return np.bincount(self.owners[selection], minlength=self.n_texts)

    def total(self, vocab_weights: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the token weights of each text, given one weight per vocabulary entry."""
        weights = np.asarray(vocab_weights, dtype=np.float64)[self.ids]
        return np.bincount(self.owners, weights, self.n_texts).astype(np.float64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace (space, tab, CR, LF, vertical tab, form feed)."""
    return _encode_non_empty(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TokenizedTexts:
    """Split texts on line feeds, dropping empty lines."""
    return _encode_non_empty(pc.split_pattern(texts, "\n"))


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, as defined by :func:`split_words`."""
    data, offsets = flatten_to_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_space = np.concatenate(([True], is_space))
    follows_space[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(follows_space[:-1] & ~is_space), offsets)
    )


def _encode_non_empty(token_lists: pa.ListArray) -> TokenizedTexts:
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.int64)
    text_indices = np.repeat(
        np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
    )
    is_non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    return TokenizedTexts(
        encoded.dictionary,
        ids[is_non_empty],
        text_indices[is_non_empty],
        len(token_lists),
    )
