"""Hamming similarity search over 64-bit fingerprints, using the general pigeonhole principle.

Follows Qin et al., "GPH: Similarity Search in Hamming Space" (2018). The bits are split into ``m``
partitions. If the per-partition thresholds (each at least -1) sum to ``radius - m + 1``, any two
fingerprints within the radius are within the threshold in at least one partition. Each fingerprint
uses the thresholds that minimize its estimated candidate count, which avoids hot keys.

A fingerprint with hot keys in every partition, as in a large near-duplicate cluster, is *crowded*.
It does not probe the partitions, but uncrowded fingerprints can still find it there. Crowded
fingerprints are matched to each other by a meet-in-the-middle search on all 64 bits. This bounds
the work per fingerprint regardless of data skew.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm.array_sums import sum_over_partitions
from barmill.runtime import checkpoint

FINGERPRINT_BITS = 64
MAX_RADIUS = 4
MAX_COUNTED_KEYS = 100_000
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 8
_LOOKUPS_PER_SLICE = 2**20
_FULL_FINGERPRINT = -1


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions with the counts of its most frequent keys, sorted by key."""

    bits: Sequence[int]
    keys: np.ndarray
    counts: np.ndarray
    usual_count: float

    def costs(
        self, fingerprints: np.ndarray, radius: int, max_cost: float
    ) -> np.ndarray:
        """Estimate each fingerprint's search cost for every threshold from -1 to ``radius``."""
        costs = np.full((len(fingerprints), radius + 2), math.inf)
        costs[:, 0] = 0
        for threshold in range(
            _max_threshold_within_budget(len(self.bits), radius, max_cost) + 1
        ):
            probes = (fingerprints & _build_bitmask(self.bits))[
                :, None
            ] ^ _build_flip_masks(self.bits, [threshold])
            probe_costs = np.full(probes.shape, self.usual_count + _PROBE_COST)
            if len(self.keys):
                key_indices = np.searchsorted(self.keys, probes) % len(self.keys)
                probe_costs += np.where(
                    self.keys[key_indices] == probes, self.counts[key_indices], 0
                )
            costs[:, threshold + 1] = costs[:, threshold] + probe_costs.sum(axis=1)
        return costs


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, *, crowded_cost: float | None = None
) -> DataFrame:
    """Return enough ``(node, other)`` edges within ``radius`` to preserve connected components.

    ``fingerprints`` must have one row per distinct ``fingerprint``, with its ``node``, and is
    scanned several times. ``crowded_cost`` only affects which search strategy finds a pair. It
    defaults to the cost of the meet-in-the-middle search.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must lie between 0 and {MAX_RADIUS}")
    index_radius = radius // 2
    probe_radius = radius - radius // 2
    if crowded_cost is None:
        crowded_cost = _PROBE_COST * (
            _hamming_ball_size(FINGERPRINT_BITS, index_radius)
            + _hamming_ball_size(FINGERPRINT_BITS, probe_radius)
        )
    n_fingerprints, correlations = _bit_correlations(fingerprints)
    bit_groups = group_correlated_bits(
        correlations, _choose_partition_count(n_fingerprints, radius)
    )
    partitions = _count_keys(fingerprints, bit_groups, n_fingerprints)
    queries = checkpoint(
        _with_thresholds(fingerprints, partitions, radius, crowded_cost)
    )

    is_crowded = F.isnull("thresholds")
    crowded = queries.filter(is_crowded)
    uncrowded = queries.filter(~is_crowded)
    midpoints = _expand_hamming_ball(crowded, index_radius)
    if index_radius == probe_radius:
        # Fingerprints sharing a midpoint are all within the radius, so keep one representative.
        representative_cols = (
            F.min_by(name, "node").alias(name) for name in ("node", "fingerprint")
        )
        midpoints = midpoints.groupBy("part", "key").agg(*representative_cols)
    index = _index(queries, partitions, crowded_cost).unionByName(midpoints)
    probes = [
        _generate_probes(
            uncrowded,
            partition_id,
            bits,
            _max_threshold_within_budget(len(bits), radius, crowded_cost),
        )
        for partition_id, bits in enumerate(bit_groups)
    ]
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("found")))
    return (
        reduce(
            DataFrame.unionByName, probes, _expand_hamming_ball(crowded, probe_radius)
        )
        .join(
            index.withColumnsRenamed({"node": "other", "fingerprint": "found"}),
            ["part", "key"],
        )
        .filter((distance <= radius) & (F.col("node") != F.col("other")))
        .select("node", "other")
    )


def group_correlated_bits(correlations: np.ndarray, n_groups: int) -> list[list[int]]:
    """Split the bits into evenly sized groups, greedily adding the most correlated bit to each."""
    abs_correlations = np.abs(correlations - np.diag(np.diag(correlations)))
    unassigned = list(range(len(abs_correlations)))
    groups = []
    for remaining_groups in range(n_groups, 0, -1):
        group_size = len(unassigned) // remaining_groups
        group = [
            unassigned.pop(
                abs_correlations[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < group_size:
            group.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's optimal thresholds and cost, given ``costs[partition, query, t + 1]``.

    Threshold ``t`` uses ``t + 1`` of the ``radius + 1`` units required by the pigeonhole principle.
    The DP table ``min_costs[query, units]`` holds the minimum cost over the partitions seen so far.
    """
    n_partitions, n_queries, n_thresholds = costs.shape
    min_costs, choices = costs[0], [np.tile(np.arange(n_thresholds), (n_queries, 1))]
    for cost in costs[1:]:
        options = [
            cost[:, : units + 1] + min_costs[:, units::-1]
            for units in range(n_thresholds)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)

    thresholds = np.empty((n_queries, n_partitions), np.int32)
    units = np.full(n_queries, n_thresholds - 1)
    for partition_id in reversed(range(n_partitions)):
        used_units = choices[partition_id][np.arange(n_queries), units]
        thresholds[:, partition_id], units = used_units - 1, units - used_units
    return thresholds, min_costs[:, -1]


def _bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the pairwise bit correlation matrix."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)
            ) & 1
            augmented = np.insert(bits.astype(np.float64), 0, 1, axis=1)
            total += augmented.T @ augmented
        return total

    sums = sum_over_partitions(
        fingerprints.select("fingerprint"),
        sum_moments,
        (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1),
    )
    means = sums / max(sums[0, 0], 1)
    covariances = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    stddevs = np.sqrt(np.maximum(np.diag(covariances), 1e-12))
    return int(sums[0, 0]), covariances / np.outer(stddevs, stddevs)


def _choose_partition_count(n_fingerprints: int, radius: int) -> int:
    """Choose the cheapest count for uniform fingerprints. Larger inputs favor wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        probe_counts = [
            _hamming_ball_size(width, threshold) for threshold in range(-1, radius + 1)
        ]
        costs = np.array([[probe_counts]] * n_partitions) * (
            _PROBE_COST + n_fingerprints / 2**width
        )
        return allocate_thresholds(costs)[1][0]

    return min(range(1, radius + 2), key=estimate_cost)


def _count_keys(
    fingerprints: DataFrame, bit_groups: list[list[int]], n_fingerprints: int
) -> list[BitPartition]:
    """Count all keys exactly and keep the ``MAX_COUNTED_KEYS`` most frequent for cost estimates."""
    frequent_keys = (
        _explode_partition_keys(fingerprints, bit_groups)
        .groupBy("part", "key")
        .count()
        .filter(F.col("count") > _PROBE_COST)
        .orderBy(F.desc("count"), "part", "key")
        .limit(MAX_COUNTED_KEYS)
        .toArrow()
        .sort_by("key")
    )
    partition_ids, keys, counts = (
        column.to_numpy() for column in frequent_keys.columns
    )
    return [
        BitPartition(
            bits,
            keys[partition_ids == partition_id],
            counts[partition_ids == partition_id],
            n_fingerprints / 2 ** len(bits),
        )
        for partition_id, bits in enumerate(bit_groups)
    ]


def _with_thresholds(
    fingerprints: DataFrame,
    partitions: list[BitPartition],
    radius: int,
    max_cost: float,
) -> DataFrame:
    """Add a ``thresholds`` column, null for crowded fingerprints (cost above ``max_cost``)."""
    rows_per_slice = max(
        1,
        _LOOKUPS_PER_SLICE
        // _hamming_ball_size(len(partitions[0].bits), min(radius, 2)),
    )

    def append_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_slice):
                rows = batch.slice(start, rows_per_slice)
                values = rows["fingerprint"].to_numpy()
                costs = np.stack(
                    [
                        partition.costs(values, radius, max_cost)
                        for partition in partitions
                    ]
                )
                thresholds, total_costs = allocate_thresholds(costs)
                threshold_lists = pa.array(
                    list(thresholds), pa.list_(pa.int32()), mask=total_costs > max_cost
                )
                yield rows.append_column("thresholds", threshold_lists)

    schema = "node bigint, fingerprint bigint, thresholds array<int>"
    return fingerprints.select("node", "fingerprint").mapInArrow(
        append_thresholds, schema
    )


def _explode_partition_keys(
    fingerprints: DataFrame, bit_groups: Sequence[Sequence[int]]
) -> DataFrame:
    keys = F.array(*(_mask_fingerprint(bits) for bits in bit_groups))
    return fingerprints.select(
        "node", "fingerprint", F.posexplode(keys).alias("part", "key")
    )


def _index(
    fingerprints: DataFrame, partitions: list[BitPartition], max_cost: float
) -> DataFrame:
    """Build an inverted index of fingerprints, excluding hot keys too expensive to be probed."""
    hot_keys = [partition.keys[partition.counts > max_cost] for partition in partitions]
    partition_ids = np.repeat(
        np.arange(len(hot_keys), dtype=np.int32), list(map(len, hot_keys))
    )
    excluded_keys = pa.table({"part": partition_ids, "key": np.concatenate(hot_keys)})
    return _explode_partition_keys(
        fingerprints, [partition.bits for partition in partitions]
    ).join(
        F.broadcast(fingerprints.sparkSession.createDataFrame(excluded_keys)),
        ["part", "key"],
        "left_anti",
    )


def _generate_probes(
    queries: DataFrame, partition_id: int, bits: Sequence[int], max_threshold: int
) -> DataFrame:
    """Generate every key within each fingerprint's threshold for one bit partition."""
    flip_masks = F.lit(_build_flip_masks(bits, range(max(max_threshold, 0) + 1)))
    ball_sizes = F.lit(
        [
            _hamming_ball_size(len(bits), threshold)
            for threshold in range(-1, max_threshold + 1)
        ]
    )
    selected_masks = F.slice(
        flip_masks, 1, ball_sizes[F.col("thresholds")[partition_id] + 1]
    )
    key = _mask_fingerprint(bits).bitwiseXOR(F.col("flip"))
    exploded = queries.withColumn("flip", F.explode(selected_masks))
    return exploded.select(
        "node", "fingerprint", F.lit(partition_id).alias("part"), key.alias("key")
    )


def _expand_hamming_ball(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Generate every 64-bit value within Hamming distance ``radius`` of each fingerprint."""
    exploded = fingerprints.withColumn(
        "flip",
        F.explode(F.lit(_build_flip_masks(range(FINGERPRINT_BITS), range(radius + 1)))),
    )
    key = F.col("fingerprint").bitwiseXOR(F.col("flip"))
    return exploded.select(
        "node", "fingerprint", F.lit(_FULL_FINGERPRINT).alias("part"), key.alias("key")
    )


def _max_threshold_within_budget(width: int, radius: int, max_cost: float) -> int:
    """Return the largest threshold whose probes alone cost at most ``max_cost``."""
    thresholds = range(-1, radius + 1)
    return max(
        t for t in thresholds if _PROBE_COST * _hamming_ball_size(width, t) <= max_cost
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, n_bits) for n_bits in range(radius + 1))


def _build_flip_masks(bits: Sequence[int], flip_counts: Sequence[int]) -> np.ndarray:
    """Build a mask for every combination of ``bits`` of each size in ``flip_counts``, in order."""
    return np.array(
        [
            _build_bitmask(subset)
            for n_flips in flip_counts
            for subset in combinations(bits, n_flips)
        ],
        np.int64,
    )


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _mask_fingerprint(bits: Sequence[int]) -> Column:
    return F.col("fingerprint").bitwiseAND(F.lit(_build_bitmask(bits)).cast("bigint"))
