"""Identify suffixes that share a prefix before shuffling any suffixes.

Identical windows have identical prefixes, so a suffix with a unique prefix cannot yield a repeat.
Only prefix hashes are shuffled for this check. The result is a Bloom filter of bounded size: a
false positive means sorting an extra suffix, and there are no false negatives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barmill.llm.anchored_suffixes import SuffixLayout, PrefixFilter, iter_prefix_hashes
from barmill.llm.batches import slice_batches, coalesce_arrays
from barmill.runtime import eager_shuffle_cleanup, get_task_slots

# Cap the filter at 64 MB. Larger inputs increase the false positive rate instead of the size.
MAX_SLOT_BITS = 29
_MIN_SLOT_BITS = 16
_HASHES_PER_SECTION = 2**22
_CHUNK_BYTES = 2**24


def build_repeated_prefix_filter(
    texts: DataFrame, layout: SuffixLayout, n_suffixes: float
) -> PrefixFilter:
    """Build a filter of prefixes found at two or more anchors. ``n_suffixes`` is an estimate."""
    spark = texts.sparkSession
    slot_bits = min(
        math.ceil(math.log2(max(n_suffixes, 2**_MIN_SLOT_BITS))), MAX_SLOT_BITS
    )
    n_partitions = max(2, get_task_slots(spark), n_suffixes / _HASHES_PER_SECTION)
    partition_bits = min(math.ceil(math.log2(n_partitions)), slot_bits - 3)
    slots_per_partition = 2 ** (slot_bits - partition_bits)

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_chunks = (
            chunk
            for rows in slice_batches(batches)
            for chunk in iter_prefix_hashes(rows, layout)
        )
        for hashes in map(np.sort, coalesce_arrays(hash_chunks, _CHUNK_BYTES)):
            # Two copies are enough to detect a repeat; drop the rest to avoid partition skew.
            hashes = np.delete(hashes, 2 + np.flatnonzero(hashes[2:] == hashes[:-2]))
            partition_ids = (hashes >> (64 - partition_bits)).astype(np.int32)
            starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
            payloads = [group.tobytes() for group in np.split(hashes, starts[1:])]
            yield pa.record_batch(
                {"section": partition_ids[starts], "parcel": payloads}
            )

    def build_partition_bitmap(partition: pa.Table) -> pa.Table:
        hashes = np.sort(
            np.frombuffer(b"".join(partition["parcel"].to_pylist()), np.uint64)
        )
        duplicate_hashes = hashes[1:][hashes[1:] == hashes[:-1]]
        is_set = np.zeros(slots_per_partition, bool)
        is_set[(duplicate_hashes >> (64 - slot_bits)) % slots_per_partition] = True
        bits = np.packbits(is_set, bitorder="little").tobytes()
        return pa.table({"section": partition["section"][:1], "bits": [bits]})

    bitmap = np.zeros((2**partition_bits, slots_per_partition // 8), np.uint8)
    with eager_shuffle_cleanup(spark):
        partition_bitmaps = (
            texts.mapInArrow(partition_hashes, "section int, parcel binary")
            .repartitionById(len(bitmap), "section")
            .groupBy("section")
            .applyInArrow(build_partition_bitmap, "section int, bits binary")
        )
        for partition_id, bits in partition_bitmaps.collect():
            bitmap[partition_id] = np.frombuffer(bits, np.uint8)
    return PrefixFilter(bitmap.ravel(), slot_bits)
