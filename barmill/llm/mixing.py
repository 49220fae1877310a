"""Mix sources according to target weights and distribute them across shuffled output shards.

Each source is treated as a stream of words: its documents in a seeded random order, repeated until
the source's target is reached. The stream is split into blocks, and the block count is the source's
exact quota. A binary tree over the shards splits all quotas with one multivariate hypergeometric
draw per node, which distributes the blocks as a global shuffle would. Each shard then takes its own
range of every source's permuted blocks and shuffles them locally.

Each node's draw is seeded by its position in the tree, so shards compute their quotas independently
and task retries are deterministic.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barmill.llm.batches import slice_batches, count_words, concat_ranges
from barmill.llm.corpus import (
    checkpoint_text_metrics,
    prepare_documents,
    deduplicate_by_id,
)
from barmill.operators.joins import broadcast_if_small
from barmill.runtime import checkpoint, get_shuffle_partitions

MAX_SOURCES = 1_000_000
# NumPy's hypergeometric sampler needs a population under 1e9, so larger mixes use larger blocks.
_MAX_BLOCKS = 900_000_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixPlan:
    """Assignment of document word ranges to output shards.

    ``documents`` has one row per ``doc_id``, with its ``size`` in words and its source's
    ``source_size`` and ``target``. ``pieces`` has one row per document, ``epoch`` and block, with
    the word range (``first_word``, ``n_words``) and the block's ``shard`` and ``slot``.
    """

    documents: DataFrame
    pieces: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    blocks_per_shard: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix that allocates the fraction ``share`` of all words across sources by weight.

    ``weights`` is a mapping from source to weight, or a callable that builds one from the list of
    sources (sorted by code point, nulls last). Null is treated as a regular source, and sources
    without a weight contribute nothing. No word is sampled more than ``max_epochs`` times, and each
    source contributes exactly its rounded target. Documents without words are never sampled. The
    plan depends on the rows and the seed, not on partitioning. Raises ``ValueError`` if there are
    more than ``MAX_SOURCES`` sources.
    """
    spark = docs.sparkSession
    doc_sizes = checkpoint_text_metrics(
        prepare_documents(docs, "source").mapInArrow(
            _count_document_words, "doc_id bigint, source string, size bigint"
        )
    )
    source_sizes = _collect_source_sizes(doc_sizes)
    source_weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = allocate_capped_targets(
        [max_epochs * size for size in source_sizes.values()],
        [source_weights.get(source, 0) for source in source_sizes],
        Fraction(share) * sum(source_sizes.values()),
    )
    rounded_targets = [round(target) for target in targets]
    sources = pa.table(
        {
            "name": pa.array(source_sizes, pa.string()),
            "stream": pa.array(range(len(source_sizes)), pa.int64()),
            "source_size": pa.array(source_sizes.values(), pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "wanted": pa.array(rounded_targets, pa.int64()),
        }
    )
    join_condition = F.col("source").eqNullSafe(F.col("name"))
    documents = doc_sizes.join(
        F.broadcast(spark.createDataFrame(sources)), join_condition
    )

    block_words = max(block_words, math.ceil(sum(rounded_targets) / _MAX_BLOCKS))
    quotas = -(-np.array(rounded_targets, np.int64) // block_words)
    assignments = assign_blocks_to_shards(
        spark, quotas, math.ceil(quotas.sum() / blocks_per_shard), seed
    )
    pieces = _split_into_blocks(_with_stream_offsets(documents, seed), block_words)
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        pieces.join(assignments, ["stream", "block"]).drop("stream", "block"),
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return each row of ``docs`` once per time it is sampled, partitioned by shard in mix order.

    Texts are not split: each document is assigned to the block containing its middle word. A source
    therefore deviates from its target by at most half a document.
    """
    midpoint_offset = F.shiftright("size", 1) - F.col("first_word")
    assignments = mix.pieces.filter(
        (midpoint_offset >= 0) & (midpoint_offset < F.col("n_words"))
    )
    unique_docs = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    return (
        unique_docs.join(
            broadcast_if_small(assignments.select("doc_id", "shard", "slot", "offset")),
            "doc_id",
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "slot", "offset")
        .select("row.*")
    )


def allocate_capped_targets(
    caps: Sequence[int], weights: Sequence[float], total: Fraction
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other entries."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(nonzero_weights.values())
    for i in sorted(nonzero_weights, key=lambda i: caps[i] / nonzero_weights[i]):
        targets[i] = min(
            Fraction(caps[i]), total * nonzero_weights[i] / remaining_weight
        )
        total = total - targets[i]
        remaining_weight = remaining_weight - nonzero_weights[i]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts for all preceding shards combined and for ``shard``."""
    n_blocks = int(quotas.sum())
    block_offsets = np.zeros_like(quotas)
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        n_left = n_blocks * middle // n_shards - n_blocks * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, n_left)
        if shard < middle:
            high, quotas = middle, left_quotas
        else:
            low = middle
            quotas = quotas - left_quotas
            block_offsets = block_offsets + left_quotas
    return block_offsets, quotas


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to each ``block`` of each ``stream``."""

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                block_offsets, shard_quotas = compute_shard_quotas(
                    quotas, shard, n_shards, seed
                )
                streams = np.repeat(np.arange(len(shard_quotas)), shard_quotas)
                slots = np.random.default_rng([seed, shard, shard + 1]).permutation(
                    len(streams)
                )
                yield pa.record_batch(
                    {
                        "stream": streams,
                        "block": _permute_indices(
                            concat_ranges(block_offsets, shard_quotas),
                            quotas[streams],
                            streams + seed,
                        ),
                        "shard": np.full(len(streams), shard),
                        "slot": slots,
                    }
                )

    schema = "stream bigint, block bigint, shard bigint, slot bigint"
    return spark.range(n_shards).mapInArrow(generate_assignments, schema)


def _permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materialising it.

    Uses a Feistel network over the next power of four, cycle-walking until each value is in range.
    """
    values = indices.copy()
    pending = np.arange(len(indices))
    half_bits = (np.frexp(sizes)[1].astype(np.int64) + 1) // 2
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(4):
            round_hash = (
                right + ((4 * keys[pending] + round_index + 1) << 20)
            ) * 0x2545F4914F6CDD1D
            round_hash = (round_hash ^ (round_hash >> 29)) * 0x5851F42D4C957F2D
            left, right = right, left ^ ((round_hash >> 32) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values


def _count_document_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield batch.drop_columns("text").append_column(
            "size", pa.array(count_words(batch["text"]))
        )


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    source_sizes = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
    )
    rows = source_sizes.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return dict(rows)


def _with_stream_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add each document's word ``offset`` within its source's shuffled stream.

    The cumulative sum is computed per hash bucket, so no task has to hold an entire source.
    """
    bucket_bits = get_shuffle_partitions(documents.sparkSession).bit_length() + 2
    bucketed_docs = (
        documents.filter((F.col("size") > 0) & (F.col("wanted") > 0))
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("lane", F.shiftright("draw", 64 - bucket_bits))
    )
    bucket_sizes = bucketed_docs.groupBy("stream", "lane").agg(
        F.sum("size").alias("size")
    )
    stream_window = Window.partitionBy("stream").orderBy("lane")
    bucket_offsets = bucket_sizes.select(
        "stream",
        "lane",
        (F.sum("size").over(stream_window) - F.col("size")).alias("lane_start"),
    )
    bucket_window = Window.partitionBy("stream", "lane").orderBy("draw", "doc_id")
    offset = F.col("lane_start") + F.sum("size").over(bucket_window) - F.col("size")
    return bucketed_docs.join(bucket_offsets, ["stream", "lane"]).withColumn(
        "offset", offset
    )


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Return one row per overlap between a block and a document in its source's stream."""
    last_epoch = F.expr("(wanted - 1 - offset) div source_size")
    start = F.col("offset") + F.col("epoch") * F.col("source_size")
    blocks = F.expr(
        f"sequence(start div {block_words:d}, (stop - 1) div {block_words:d})"
    )
    piece_start = F.greatest("start", F.col("block") * block_words)
    piece_stop = F.least("stop", (F.col("block") + 1) * block_words)
    return (
        documents.filter(F.col("offset") < F.col("wanted"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumns({"start": start, "stop": F.least(start + F.col("size"), "wanted")})
        .withColumn("block", F.explode(blocks))
        .select(
            "doc_id",
            "size",
            "epoch",
            (piece_start - F.col("start")).alias("first_word"),
            (piece_stop - piece_start).alias("n_words"),
            piece_start.alias("offset"),
            "stream",
            "block",
        )
    )
