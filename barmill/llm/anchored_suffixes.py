"""Select the suffixes that must be sorted to find duplicate windows.

A *window* is a string of ``match`` bytes. Its *anchor* is the position within it whose prefix of
``lead`` bytes has the smallest hash, with ties going to the leftmost. This is the minimizer of
Roberts et al. (2004). Equal windows have their anchor at the same offset, and adjacent windows
usually share one. Sorting only the suffixes that start at anchors, about one in 39 for 100-byte
windows, therefore groups all equal windows. Hashes select anchors and never determine equality.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from barmill.llm.batches import flatten_to_bytes, concat_ranges

WORD_BYTES = 8
_WINDOWS_PER_STEP = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SuffixLayout:
    """The record layout of a suffix, for windows of ``match`` bytes.

    ``after`` is the start of the suffix at ``position``, and ``before`` is the preceding context.
    They hold the ``n_after`` and ``n_before`` bytes covered by the anchor's windows, zero-padded.
    For periodic text with a short period, ``echoes`` counts the subsequent windows that only
    repeat this record's windows.
    """

    match: int

    def __post_init__(self) -> None:
        if self.match < WORD_BYTES:
            raise ValueError(f"a repeat must be at least {WORD_BYTES} bytes long")

    @property
    def lead(self) -> int:
        return WORD_BYTES * min(3, max(1, self.match // 32))

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within a window."""
        return self.match - self.lead

    @property
    def dtype(self) -> np.dtype:
        before_words, after_words = (
            size // WORD_BYTES + 1 for size in (self.reach, self.match - 1)
        )
        return np.dtype(
            [
                ("before", "<u8", (before_words,)),
                ("after", "<u8", (after_words,)),
                ("n_before", "<i4"),
                ("n_after", "<i4"),
                ("doc_id", "<i8"),
                ("position", "<i4"),
                ("echoes", "<i4"),
            ]
        )


@dataclass(frozen=True)
class PrefixFilter:
    """A bitmap membership filter for prefixes, indexed by the top ``slot_bits`` of their hashes."""

    bitmap: np.ndarray
    slot_bits: int

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> (64 - self.slot_bits)).astype(np.int64)
        return (self.bitmap[slots >> 3] >> (slots & 7)) & 1 == 1


def iter_prefix_hashes(
    batch: pa.RecordBatch, layout: SuffixLayout
) -> Iterator[np.ndarray]:
    """Yield the prefix hashes at the anchors of each ``text``."""
    data, offsets = flatten_to_bytes(batch["text"])
    for positions, *_ in _iter_anchor_runs(data, offsets, layout):
        yield _hash_prefixes(data, positions, layout)


def iter_anchored_suffixes(
    batch: pa.RecordBatch,
    layout: SuffixLayout,
    prefix_filter: PrefixFilter | None = None,
) -> Iterator[np.ndarray]:
    """Yield suffix records that cover each window of each ``text`` exactly once.

    If ``prefix_filter`` is given, only anchors whose prefix passes it are included.
    """
    data, offsets = flatten_to_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    dtype = layout.dtype
    before_bytes = dtype["before"].itemsize
    after_bytes = dtype["after"].itemsize
    padded = np.pad(data, (before_bytes, after_bytes))
    contexts = sliding_window_view(padded, before_bytes + after_bytes)
    before_masks = _prefix_masks(before_bytes)[:, ::-1].copy().view("<u8")
    after_masks = _prefix_masks(after_bytes).view("<u8")

    for runs in _iter_anchor_runs(data, offsets, layout):
        if prefix_filter is not None:
            runs = runs[:, prefix_filter.passes(_hash_prefixes(data, runs[0], layout))]
        positions, starts, ends, text_indices = runs
        records = np.zeros(len(positions), dtype)
        context = contexts[positions]
        records["n_before"], records["n_after"] = positions - starts, ends - positions
        records["before"] = (
            context[:, :before_bytes].view("<u8") & before_masks[positions - starts]
        )
        records["after"] = (
            context[:, before_bytes:].view("<u8") & after_masks[ends - positions]
        )
        records["doc_id"], records["position"] = (
            doc_ids[text_indices],
            positions - offsets[text_indices],
        )
        if len(records):
            yield _drop_redundant_records(records, layout)


def build_partition_keys(records: np.ndarray) -> np.ndarray:
    """Build byte keys that sort in suffix order, with a hash of ``doc_id`` as the tie-breaker."""
    tie_breakers = (records["doc_id"].astype(np.uint64) * _HASH_MULTIPLIER).byteswap()
    keys = np.column_stack((records["after"], tie_breakers))
    return keys.view(f"S{keys.shape[1] * WORD_BYTES}").ravel()


def hash_words(words: np.ndarray) -> np.ndarray:
    """Return a uniformly distributed hash of each row, distinct from the anchor selection hash."""
    hashes = np.zeros(len(words), np.uint64)
    for column in np.ascontiguousarray(words.T):
        hashes = (hashes ^ column) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes * _HASH_MULTIPLIER


def equals_previous(records: np.ndarray) -> np.ndarray:
    """Return a mask of the records that hold exactly the same windows as the previous record."""
    sizes = records["n_before"], records["n_after"]
    candidates = 1 + np.flatnonzero((np.diff(sizes[0]) == 0) & (np.diff(sizes[1]) == 0))
    for side in ("after", "before"):
        candidates = candidates[
            (records[side][candidates] == records[side][candidates - 1]).all(axis=1)
        ]
    is_equal = np.zeros(len(records), bool)
    is_equal[candidates] = True
    return is_equal


def _iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, layout: SuffixLayout
) -> Iterator[np.ndarray]:
    """Yield runs of windows sharing an anchor, as four rows: anchor, start, end and text index."""
    # Split long texts at fixed offsets from their own start, so their records do not depend on
    # other texts in the batch and a retried task sends each record to the same bucket.
    window_size = layout.match
    n_chunks = np.diff(offsets) // _WINDOWS_PER_STEP + 1
    n_windows = len(data) - window_size + 1
    splits = np.repeat(offsets[:-1], n_chunks) + _WINDOWS_PER_STEP * concat_ranges(
        0, n_chunks
    )
    boundaries = np.concatenate((splits, offsets - window_size + 1))
    step_starts = splits[
        (np.diff(splits // _WINDOWS_PER_STEP, prepend=-1) > 0) & (splits < n_windows)
    ]
    for start, stop in pairwise([*step_starts.tolist(), n_windows]):
        anchors = _find_anchors(data[start : stop + window_size - 1], layout)
        is_run_start = np.concatenate(([True], anchors[1:] != anchors[:-1]))
        is_run_start[
            boundaries[(boundaries >= start) & (boundaries < stop)] - start
        ] = True
        run_starts = start + np.flatnonzero(is_run_start)
        run_ends = np.append(run_starts[1:], stop) - 1 + window_size
        text_indices = np.searchsorted(offsets, run_starts, "right") - 1
        positions = start + anchors[run_starts - start].astype(np.int64)
        yield np.stack((positions, run_starts, run_ends, text_indices))[
            :, run_ends <= offsets[text_indices + 1]
        ]


def _hash_prefixes(
    data: np.ndarray, positions: np.ndarray, layout: SuffixLayout
) -> np.ndarray:
    return hash_words(sliding_window_view(data, layout.lead)[positions].view("<u8"))


def _find_anchors(data: np.ndarray, layout: SuffixLayout) -> np.ndarray:
    """Find the anchor of every window in ``data`` using a sliding minimum over doubling spans."""
    words = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,)).copy()
    n_prefixes = len(data) - layout.lead + 1
    hashes = words[:n_prefixes] * _HASH_MULTIPLIER
    for offset in range(WORD_BYTES, layout.lead, WORD_BYTES):
        hashes ^= words[offset : offset + n_prefixes]
        hashes *= _HASH_MULTIPLIER
    # Use the same mask in every step so that equal windows are ranked by the same hash bits.
    position_mask = np.uint32(
        2 ** (2 * _WINDOWS_PER_STEP + layout.match).bit_length() - 1
    )
    ranks = hashes.view("<u4")[1::2] & ~position_mask
    ranks |= np.arange(n_prefixes, dtype=np.uint32)
    span = 1
    while span <= layout.reach:
        step = min(span, layout.reach + 1 - span)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        span = span + step
    return ranks & position_mask


def _drop_redundant_records(records: np.ndarray, layout: SuffixLayout) -> np.ndarray:
    is_repeat = equals_previous(records)
    is_repeat[1:] &= records["doc_id"][1:] == records["doc_id"][:-1]
    n_windows = records["n_before"] + records["n_after"] - layout.match + 1
    is_repeat[1:] &= (
        np.diff(records["position"] - records["n_before"]) == n_windows[:-1]
    )
    deduplicated = records.compress(~is_repeat)
    deduplicated["echoes"] = np.add.reduceat(
        n_windows * is_repeat, np.flatnonzero(~is_repeat)
    )
    return deduplicated


def _prefix_masks(width: int) -> np.ndarray:
    """Return byte masks where row ``n`` keeps the first ``n`` of ``width`` bytes."""
    return np.tri(width + 1, width, -1, np.uint8) * np.uint8(0xFF)
