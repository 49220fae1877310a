"""Exact substring deduplication using a distributed sparse suffix array.

Sampled splitters range-partition the suffixes into evenly sized buckets, which are sorted
independently. A frequent substring can span several buckets, so matches that cannot be resolved
within one bucket are compared across boundaries afterwards. See ``anchored_suffixes`` for why
sorting a subset of the suffixes finds every repeat, and ``lead_filter`` for how it is pruned.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.llm.anchored_suffixes import (
    SuffixLayout,
    iter_anchored_suffixes,
    build_partition_keys,
)
from barmill.llm.batches import slice_batches, coalesce_arrays
from barmill.llm.corpus import prepare_documents, limit_arrow_batch_size
from barmill.llm.lead_filter import build_repeated_prefix_filter
from barmill.llm.suffix_buckets import MATCHES_SCHEMA, find_repeats
from barmill.operators.joins import BROADCAST_BYTES, size_in_bytes
from barmill.runtime import checkpoint, get_shuffle_partitions

MIN_MATCH_BYTES = 100
BUCKET_BYTES = 2**22
# Caps the number of splitters, which every task needs. Past this limit, buckets grow instead.
MAX_BUCKETS = 2**20
_SAMPLES_PER_BUCKET = 64
_TILE_BYTES = 512
_SHUFFLE_BLOCK_BYTES = 2**24


def find_repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_MATCH_BYTES,
    bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the maximal byte ranges ``(doc_id, start, stop)`` covered by repeated substrings.

    A substring of ``min_bytes`` UTF-8 bytes is repeated if it also occurs in a document with a
    lower id, or at an earlier offset in the same document. Occurrences may overlap but never cross
    documents. For identical texts, the first is retained and the rest are covered in full, unless
    they are shorter than ``min_bytes``. Each bucket corresponds to ``bucket_bytes`` of text and
    needs about 25 times that much memory to sort.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        return _find_repeated_spans(
            _cast_text_to_binary(docs), SuffixLayout(min_bytes), bucket_bytes
        )


def remove_repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_MATCH_BYTES,
    bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove the spans reported by :func:`find_repeated_spans` from each document.

    Returns ``doc_id``, the original size ``n_bytes``, the removed ``spans``, and the remaining
    bytes as ``kept``. A span may end mid-character; apply ``make_valid_utf8`` if text is needed.
    """
    texts = _cast_text_to_binary(docs)
    with limit_arrow_batch_size(docs.sparkSession):
        repeated_spans = _find_repeated_spans(
            texts, SuffixLayout(min_bytes), bucket_bytes
        )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    spans = checkpoint(
        repeated_spans.groupBy("doc_id").agg(sorted_spans.alias("spans"))
    )
    # Avoid a sort-merge join, which would sort the texts and spill them to disk.
    join_strategy = (
        "broadcast" if size_in_bytes(spans) <= BROADCAST_BYTES else "shuffle_hash"
    )
    return texts.join(spans.hint(join_strategy), "doc_id", "left").select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        _remove_spans(F.col("text"), F.col("spans")).alias("kept"),
    )


def _cast_text_to_binary(docs: DataFrame) -> DataFrame:
    return prepare_documents(docs).withColumn("text", F.col("text").cast("binary"))


def _find_repeated_spans(
    texts: DataFrame, layout: SuffixLayout, bucket_bytes: int
) -> DataFrame:
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    n_suffixes = 2 * n_bytes / (layout.reach + 2)
    n_buckets = min(
        max(get_shuffle_partitions(spark), math.ceil(n_bytes / bucket_bytes)),
        MAX_BUCKETS,
    )
    prefix_filter = spark.sparkContext.broadcast(
        build_repeated_prefix_filter(texts, layout, n_suffixes)
    )

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            yield from iter_anchored_suffixes(batch, layout, prefix_filter.value)

    sampled_splitters = _sample_splitters(
        texts, layout, extract_suffixes, n_suffixes / n_buckets
    )
    splitters = spark.sparkContext.broadcast(sampled_splitters)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in coalesce_arrays(extract_suffixes(batches), _SHUFFLE_BLOCK_BYTES):
            yield _pack_shuffle_blocks(records, splitters.value)

    def find_bucket_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        buffer = bytearray()
        bucket = 0
        for batch in batches:
            bucket = batch["bucket"][0].as_py()
            for block in batch["parcel"]:
                buffer += decompressor.decompress(block.as_buffer())
        boundaries = splitters.value[max(bucket - 1, 0) : bucket + 1]
        boundaries = [boundary.tobytes() for boundary in boundaries[:, None]]
        yield from find_repeats(np.frombuffer(buffer, layout.dtype), layout, boundaries)

    matches = (
        texts.mapInArrow(partition_suffixes, "bucket int, parcel binary")
        .repartitionById(get_shuffle_partitions(spark), "bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_matches, MATCHES_SCHEMA)
    )
    # Free the suffix shuffle: it can be twice the size of the texts, which may be shuffled next.
    return checkpoint(
        _merge_spans(_resolve_boundary_matches(matches)), free_shuffles=True
    )


def _sample_splitters(
    texts: DataFrame,
    layout: SuffixLayout,
    extract_suffixes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    bucket_size: float,
) -> np.ndarray:
    """Return evenly spaced keys from the sorted suffixes of randomly sampled text tiles."""
    sampling_interval = max(1, round(bucket_size / _SAMPLES_PER_BUCKET))

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in extract_suffixes(batches):
            padded_keys = [
                key.tobytes() for key in build_partition_keys(records)[:, None]
            ]
            yield pa.record_batch({"key": padded_keys})

    starts = F.sequence(F.lit(0), F.length("text"), F.lit(_TILE_BYTES))
    sampled_starts = F.filter(
        starts,
        lambda start: F.pmod(F.xxhash64("doc_id", start), sampling_interval) == 0,
    )
    tile = F.substring(
        "text", F.col("start") + 1, F.lit(_TILE_BYTES + layout.match - 1)
    )
    tiles = texts.withColumn("start", F.explode(sampled_starts)).select(
        "doc_id", tile.alias("text")
    )
    splitters = (
        checkpoint(tiles.mapInArrow(extract_keys, "key binary"))
        .orderBy("key")
        .withColumn("place", F.monotonically_increasing_id())
        .filter(F.col("place") % _SAMPLES_PER_BUCKET == _SAMPLES_PER_BUCKET // 2)
    )
    return np.unique(
        np.array(splitters.select("key").toArrow()["key"].to_pylist(), "S")
    )


def _pack_shuffle_blocks(records: np.ndarray, splitters: np.ndarray) -> pa.RecordBatch:
    """Group records by bucket and return one compressed block per non-empty bucket."""
    buckets = np.searchsorted(splitters, build_partition_keys(records)).astype(np.int32)
    order = np.argsort(buckets, kind="stable")
    nonempty_buckets, starts = np.unique(buckets[order], return_index=True)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        compressor.compress(records.take(indices))
        for indices in np.split(order, starts[1:])
    ]
    return pa.record_batch({"bucket": nonempty_buckets, "parcel": blocks})


def _resolve_boundary_matches(matches: DataFrame) -> DataFrame:
    """Return confirmed spans plus all but the first occurrence of each boundary window."""
    is_confirmed = F.isnull("window")
    window_spec = Window.partitionBy("window", F.when(is_confirmed, F.col("doc_id")))
    ranked = matches.withColumn(
        "rank", F.row_number().over(window_spec.orderBy("doc_id", "start"))
    )
    return ranked.filter(is_confirmed | (F.col("rank") > 1)).select(
        "doc_id", "start", "stop"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        F.coalesce(prev_max_stop, F.lit(-1)) < F.col("start"), F.col("start")
    )
    return (
        spans.withColumn("opening", group_start)
        .withColumn("opening", F.max("opening").over(window_spec))
        .groupBy("doc_id", F.col("opening").alias("start"))
        .agg(F.max("stop").alias("stop"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted ``spans`` from ``text``, or return it unchanged if ``spans`` is null."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(text))

    def concat_remaining(value: Column) -> Column:
        segments = F.zip_with(
            starts, stops, lambda start, stop: value.substr(start + 1, stop - start)
        )
        # These casts preserve every byte, even when a span splits a multi-byte character.
        return F.array_join(segments.cast("array<string>"), "").cast("binary")

    # Wrap the text in an array so it is copied out of its row once rather than once per segment.
    return F.when(spans.isNull(), text).otherwise(
        F.transform(F.array(text), concat_remaining)[0]
    )
