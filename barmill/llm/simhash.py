"""Near-duplicate document detection using SimHash fingerprints."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.llm.batches import slice_batches
from barmill.llm.corpus import (
    checkpoint_text_metrics,
    prepare_documents,
    exclude_documents,
)
from barmill.llm.hamming_search import FINGERPRINT_BITS, find_spanning_edges
from barmill.operators.components import connected_components
from barmill.operators.joins import lookup_join
from barmill.runtime import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_HASHES_PER_CHUNK = 2**14


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute a 64-bit SimHash ``fingerprint`` for each ``doc_id``.

    A bit is set if it is set in more than half of the text's XXH64 shingle hashes; ties give 0.
    Shingles are space-joined word n-grams with ASCII letters lowercased, and are not deduplicated.
    A text with fewer than ``shingle_words`` words is a single shingle, and a text without words has
    fingerprint 0.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprint_bytes = b"".join(
                _compute_simhash(text, shingle_words) for text in texts
            )
            fingerprints = np.frombuffer(fingerprint_bytes, "<i8")
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return prepare_documents(docs).mapInArrow(
        compute_fingerprints, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``fingerprint`` and near-duplicate ``component_id`` for each ``doc_id``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``, and each connected component is identified by its minimum ``doc_id``. Texts
    without words are linked like any others. Fingerprints are deduplicated before the search.
    """
    fingerprints = checkpoint_text_metrics(fingerprint_documents(docs, shingle_words))
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("size")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    duplicate_lookup = (
        distinct_fingerprints.join(components, "node", "left")
        .filter((F.col("size") > 1) | F.isnotnull("component"))
        .select("fingerprint", F.coalesce("component", "node").alias("component"))
    )
    return lookup_join(
        fingerprints,
        duplicate_lookup,
        ["fingerprint"],
        spread_by=["doc_id"],
        how="left",
    ).select(
        "doc_id", "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep only the lowest-id document in each group from :func:`find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(docs, **kwargs)
    return exclude_documents(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    offsets = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, offset, None) for offset in offsets)))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(FINGERPRINT_BITS, int)
    while len(chunk := np.fromiter(islice(hashes, _HASHES_PER_CHUNK), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(chunk)
    return np.packbits(votes > 0).tobytes()
