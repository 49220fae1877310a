"""Sort a bucket of anchored suffixes and find its repeated windows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from barmill.llm.anchored_suffixes import (
    WORD_BYTES,
    SuffixLayout,
    equals_previous,
    hash_words,
)

MATCHES_SCHEMA = "doc_id bigint, start int, stop int, window binary"


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``keys``, using Bentley-Sedgewick 3-way quicksort.

    Each segment is partitioned around a pivot on one column, and only rows equal to the pivot
    advance to the next column. All active segments are partitioned together, so each recursion
    level takes a few vectorized operations.
    """
    n_rows, n_columns = keys.shape
    columns = np.ascontiguousarray(keys.T).ravel()
    rng = np.random.default_rng(0)
    order = np.arange(n_rows)
    positions = np.arange(n_rows)
    sizes, depths = np.array([n_rows]), np.array([0])
    while (is_active := (sizes > 1) & (depths < n_columns)).any():
        positions = positions[np.repeat(is_active, sizes)]
        sizes = sizes[is_active]
        depths = depths[is_active]
        rows = order[positions]
        values = columns[np.repeat(depths * n_rows, sizes) + rows]
        pivot = np.repeat(values[np.cumsum(sizes) - 1 - rng.integers(sizes)], sizes)
        segment_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (values >= pivot)
            + (values > pivot)
        )
        order[positions] = rows[np.argsort(segment_ids, kind="stable")]
        sizes = np.bincount(segment_ids, minlength=3 * len(sizes))
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def find_repeats(
    records: np.ndarray, layout: SuffixLayout, splitters: Sequence[bytes]
) -> Iterator[pa.RecordBatch]:
    """Yield ``MATCHES_SCHEMA`` batches for the bucket bounded by ``splitters``.

    A row with a null ``window`` is a span of windows confirmed to occur earlier. A row with a
    non-null ``window`` is the bucket's first occurrence of a window that may have duplicates in
    other buckets, because its bytes from the anchor onward are a prefix of a splitter.
    """
    periodic = records.compress(records["echoes"] > 0)
    ends = periodic["position"] + periodic["n_after"]
    yield _build_matches_batch(
        periodic["doc_id"], ends - layout.match + 1, ends + periodic["echoes"]
    )

    # Among records with identical windows, all but the first are full duplicates. Drop them before
    # the sort, which would compare them on every column. The hash only makes them adjacent.
    content_hash = hash_words(records["after"]) - hash_words(records["before"])
    records = records.take(
        np.lexsort((records["position"], records["doc_id"], content_hash))
    )
    is_duplicate = equals_previous(records)
    duplicates = records.compress(is_duplicate)
    anchors = duplicates["position"]
    yield _build_matches_batch(
        duplicates["doc_id"],
        anchors - duplicates["n_before"],
        anchors + duplicates["n_after"],
    )

    records = records.compress(~is_duplicate)
    width = records.dtype["after"].shape[0]
    boundaries = [np.frombuffer(splitter, "<u8")[:width] for splitter in splitters]
    sizes = (records[name].astype(np.uint64) for name in ("n_after", "n_before"))
    order = multikey_quicksort(
        np.column_stack(
            (records["after"].byteswap(), records["before"][:, ::-1], *sizes)
        )
    )
    prefixes = records["after"][order, : layout.lead // WORD_BYTES]
    yield from _compare_windows(
        records.take(order[_repeat_candidate_mask(prefixes, boundaries)]),
        layout,
        boundaries,
    )


def _repeat_candidate_mask(
    prefixes: np.ndarray, boundaries: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a mask of sorted suffixes that share their prefix with a neighbour or a splitter."""
    equals_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
    is_candidate = np.zeros(len(prefixes), bool)
    is_candidate[1:] |= equals_next
    is_candidate[:-1] |= equals_next
    for boundary in boundaries:
        is_candidate |= (prefixes == boundary[: prefixes.shape[1]]).all(axis=1)
    return is_candidate


def _compare_windows(
    records: np.ndarray, layout: SuffixLayout, boundaries: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Compare windows at each anchor offset, yielding repeated spans and boundary candidates.

    Two windows with the same anchor offset are equal if they match on both sides of the anchor.
    Matches are derived from the longest common prefix (LCP) of adjacent records, in suffix order
    for the bytes after the anchor and in reversed-prefix order for the bytes before it.
    """
    after = records["after"]
    reversed_before = records["before"][:, ::-1]
    lcp_after = _common_prefix_length(after, np.roll(after, 1, axis=0))
    backward_order = multikey_quicksort(reversed_before)
    before = reversed_before[backward_order].byteswap()
    lcp_before = _common_prefix_length(before, np.roll(before, 1, axis=0))
    backward_rank = np.argsort(backward_order)
    lcp_boundary = np.zeros(len(records), np.int64)
    for boundary in boundaries:
        lcp_boundary = np.maximum(lcp_boundary, _common_prefix_length(after, boundary))

    corpus_order = np.lexsort((records["position"], records["doc_id"]))
    n_before = records["n_before"][corpus_order]
    n_after = records["n_after"][corpus_order]
    min_offset, max_offset = np.full((2, len(records)), [[layout.match], [-1]])
    for offset in range(layout.reach + 1):
        remaining = layout.match - offset
        candidates = corpus_order[(n_before >= offset) & (n_after >= remaining)]
        after_group = np.cumsum(lcp_after < remaining)[candidates]
        before_group = np.cumsum(lcp_before < offset)[backward_rank[candidates]]
        is_repeat = _is_duplicate(after_group * (len(records) + 1) + before_group)
        repeats = candidates[is_repeat]
        min_offset[repeats], max_offset[repeats] = (
            np.minimum(min_offset[repeats], offset),
            offset,
        )
        if len(
            unresolved := candidates[
                ~is_repeat & (lcp_boundary[candidates] >= remaining)
            ]
        ):
            yield _boundary_windows(records.take(unresolved), offset, layout)

    # Windows that share an anchor overlap, so the repeated ones merge into a single span.
    has_repeat = max_offset >= 0
    anchors = records["position"][has_repeat]
    stops = anchors - min_offset[has_repeat] + layout.match
    yield _build_matches_batch(
        records["doc_id"][has_repeat], anchors - max_offset[has_repeat], stops
    )


def _boundary_windows(
    records: np.ndarray, offset: int, layout: SuffixLayout
) -> pa.RecordBatch:
    context = np.column_stack((records["before"], records["after"])).view(np.uint8)
    window_start = records.dtype["before"].itemsize - offset
    windows = [
        window.tobytes()
        for window in context[:, window_start : window_start + layout.match]
    ]
    starts = records["position"] - offset
    return _build_matches_batch(
        records["doc_id"], starts, starts + layout.match, windows
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each pair of rows of machine words."""
    differs = np.ascontiguousarray(left ^ right).view(np.uint8) != 0
    return np.where(differs.any(axis=1), differs.argmax(axis=1), differs.shape[1])


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    return pd.Index(values).duplicated()


def _build_matches_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    windows: list[bytes] | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
            "window": windows or pa.nulls(len(starts), pa.binary()),
        }
    )
