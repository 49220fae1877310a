"""Ticker similarity search using locality-sensitive hashing (LSH) to avoid comparing all pairs.

Each return profile is hashed to a signature with one sign bit per random hyperplane (Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", 2002). Similar profiles agree on most
bits. Signatures that match on a whole band share a bucket, pairs with a small Hamming distance on
a sample of bits become candidates, and exact similarity is computed only for those candidates.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.operators.joins import broadcast_if_small, fan_out_join, lookup_join
from barmill.operators.return_vectors import (
    SeriesBatch,
    pack_profiles,
    iter_profile_matrices,
    profile_dot_products,
)
from barmill.runtime import checkpoint, pickle_modules_by_value, get_task_slots

pickle_modules_by_value(__name__)

SIGNATURE_WORDS = 16
SIGNATURE_BITS = 64 * SIGNATURE_WORDS
# Unrelated tickers agree on just over half their bits, as all correlate somewhat with the market.
BASELINE_BIT_AGREEMENT = 0.56
BUCKET_SIZE = 16
MIN_BAND_BITS = 12
# Only this prefix of a signature is shuffled to its buckets, for the Hamming distance filter.
SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS
SIGNATURES_PER_CHUNK = 512
# A task compares roughly this many pairs at once and holds the returns of at most two groups.
PAIRS_PER_TILE = 2**21
POINTS_PER_GROUP = 2**23
_SEED = 7


@dataclass(frozen=True)
class LshPlan:
    """LSH banding parameters and the maximum Hamming distance for a candidate pair."""

    n_bands: int
    band_bits: int
    max_distance: int

    @classmethod
    def for_universe(cls, n_signatures: int, threshold: float, recall: float) -> Self:
        """Size the plan. Larger universes need longer bands to keep buckets small, hence more bands."""
        p_mismatch = max(math.acos(threshold) / math.pi, 1 / SIGNATURE_BITS)
        target_buckets = max(n_signatures / BUCKET_SIZE, 1)
        band_bits = max(
            MIN_BAND_BITS, math.ceil(-math.log(target_buckets, BASELINE_BIT_AGREEMENT))
        )
        n_bands = math.ceil(
            math.log1p(-recall) / math.log1p(-((1 - p_mismatch) ** band_bits))
        )
        distance_std = math.sqrt(SKETCH_BITS * p_mismatch * (1 - p_mismatch))
        return cls(
            n_bands, band_bits, math.ceil(SKETCH_BITS * p_mismatch + 3.5 * distance_std)
        )


def find_similar_tickers(
    prices: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.995,
    *,
    plan: LshPlan | None = None,
    chunk_size: int = SIGNATURES_PER_CHUNK,
) -> DataFrame:
    """Find ticker pairs whose return profiles have a cosine similarity of at least ``threshold``.

    There are no false positives, and ``similarity`` is exact. A pair at the threshold is found
    with a probability of about ``recall``. More similar pairs are more likely to be found, and
    identical profiles always are. This holds for any universe size unless ``plan`` is overridden.
    """
    profiles = checkpoint(_with_signature(pack_profiles(prices)))
    # Deduplicate signatures before bucketing, so tickers that share one cannot skew the buckets.
    signatures = checkpoint(profiles.groupBy("shape", "signature").count())
    plan = plan or LshPlan.for_universe(signatures.count(), threshold, recall)
    self_pairs = signatures.filter(F.col("count") > 1).select("shape", "shape")
    candidates = checkpoint(
        _find_candidate_pairs(signatures, plan, chunk_size).union(self_pairs)
    )
    return _verify_pairs(
        checkpoint(_expand_to_ticker_pairs(candidates, profiles)), profiles, threshold
    )


def _with_signature(profiles: DataFrame) -> DataFrame:
    """Add the LSH ``signature`` and its hash, ``shape``."""

    @F.arrow_udf("array<bigint>")
    def compute_signature(series: pa.Array) -> pa.Array:
        calendar = SeriesBatch.of(series).calendar()
        planes = _generate_hyperplanes(calendar)
        sign_bits = [
            matrix @ planes[day_idx] > 0
            for matrix, day_idx in iter_profile_matrices(series, calendar)
        ]
        return _to_list_array(np.packbits(np.vstack(sign_bits), axis=1).view(np.int64))

    hashed = profiles.withColumn("signature", compute_signature("series"))
    return hashed.withColumn("shape", F.xxhash64("signature"))


def _find_candidate_pairs(
    signatures: DataFrame, plan: LshPlan, chunk_size: int
) -> DataFrame:
    """Return (``shape_a``, ``shape_b``) pairs that share a bucket and have a low Hamming distance.

    Each bucket is collected once and its members are compared pairwise. A bucket larger than
    ``chunk_size`` is split into chunks, and each pair of chunks is collected instead.
    """

    @F.arrow_udf("array<bigint>")
    def assign_buckets(signature: pa.Array) -> pa.Array:
        return _to_list_array(_compute_bucket_ids(signature.flatten().to_numpy(), plan))

    word_cols = [f"word_{index}" for index in range(SKETCH_WORDS)]
    sketch = (
        F.col("signature")[index].alias(name) for index, name in enumerate(word_cols)
    )
    bucketed = checkpoint(
        signatures.select("shape", *sketch, assign_buckets("signature").alias("bucket"))
    )
    entries = bucketed.withColumn("bucket", F.explode("bucket"))
    n_chunks = F.ceil(F.count("*") / chunk_size).alias("n_chunks")
    large_buckets = (
        entries.groupBy("bucket").agg(n_chunks).filter(F.col("n_chunks") > 1)
    )
    n_chunks = F.coalesce("n_chunks", F.lit(1))
    chunk = F.pmod("shape", n_chunks)
    paired_chunk = F.explode(F.sequence(F.lit(0), n_chunks - 1))

    left, right = F.col("one"), F.col("other")
    hamming_distance = sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in word_cols
    )
    return (
        lookup_join(entries, large_buckets, ["bucket"], spread_by=["shape"], how="left")
        .withColumn("partner", paired_chunk)
        .groupBy("bucket", F.least(chunk, "partner"), F.greatest(chunk, "partner"))
        .agg(F.collect_list(F.struct("shape", *word_cols)).alias("members"))
        .withColumn("one", F.explode("members"))
        .withColumn("other", F.explode("members"))
        .filter(
            (left["shape"] < right["shape"]) & (hamming_distance <= plan.max_distance)
        )
        .select(left["shape"].alias("shape_a"), right["shape"].alias("shape_b"))
        .distinct()
    )


def _expand_to_ticker_pairs(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Expand each candidate pair of signature hashes into all of its distinct ticker pairs."""
    pairs = candidates
    for side, spread_by in (("a", "shape_b"), ("b", "ticker_a")):
        tickers = profiles.select("shape", "ticker").toDF(
            f"shape_{side}", f"ticker_{side}"
        )
        pairs = fan_out_join(pairs, tickers, [f"shape_{side}"], spread_by=[spread_by])
    is_same_signature = F.col("shape_a") == F.col("shape_b")
    is_canonical_pair = ~is_same_signature | (F.col("ticker_a") < F.col("ticker_b"))
    return pairs.filter(is_canonical_pair).select(
        F.least("ticker_a", "ticker_b").alias("ticker_a"),
        F.greatest("ticker_a", "ticker_b").alias("ticker_b"),
    )


def _verify_pairs(pairs: DataFrame, profiles: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose exact ``similarity`` is at least ``threshold``.

    Tickers are hashed into groups, and the pairs between two groups form a tile. A series is
    shuffled once to each tile that needs it, regardless of how many of the tile's pairs use it.
    """
    n_points = profiles.agg(F.zeroifnull(F.sum(F.size("series")))).first()[0]
    n_tiles = max(get_task_slots(pairs.sparkSession), pairs.count() / PAIRS_PER_TILE)
    n_groups = math.ceil(max(math.sqrt(2 * n_tiles), n_points / POINTS_PER_GROUP))
    ticker_cols = ("ticker_a", "ticker_b")
    group_ids = [F.pmod(F.xxhash64(name), F.lit(n_groups)) for name in ticker_cols]
    tiled_pairs = pairs.withColumn(
        "tile", F.least(*group_ids) * n_groups + F.greatest(*group_ids)
    )
    tile_tickers = tiled_pairs.select(
        "tile", F.explode(F.array(*ticker_cols)).alias("ticker")
    )
    tile_lookup = broadcast_if_small(
        tile_tickers.groupBy("ticker").agg(F.collect_set("tile").alias("tiles"))
    )
    tiled_series = profiles.join(tile_lookup, "ticker").select(
        F.explode("tiles").alias("tile"), "ticker", "series"
    )

    def verify_tile(pair_table: pa.Table, series_table: pa.Table) -> pa.Table:
        row_indices = (
            pc.index_in(pair_table[name], series_table["ticker"]).to_numpy()
            for name in ticker_cols
        )
        similarities = profile_dot_products(
            series_table["series"].combine_chunks(), *row_indices
        )
        scored = pair_table.select(ticker_cols).append_column(
            "similarity", pa.array(similarities)
        )
        return scored.filter(similarities >= threshold)

    tiles = tiled_pairs.groupBy("tile").cogroup(tiled_series.groupBy("tile"))
    return tiles.applyInArrow(
        verify_tile, "ticker_a string, ticker_b string, similarity double"
    )


def _generate_hyperplanes(calendar: np.ndarray) -> np.ndarray:
    """Generate one row of hyperplane coefficients per day, seeded by day so all tasks agree."""
    generators = (
        np.random.default_rng([_SEED, day]) for day in calendar.astype(np.uint32)
    )
    return np.vstack(
        [rng.standard_normal(SIGNATURE_BITS, np.float32) for rng in generators]
    )


def _compute_bucket_ids(words: np.ndarray, plan: LshPlan) -> np.ndarray:
    """Return a bucket ID per signature and band: the band index followed by its sampled bits."""
    bits = np.unpackbits(words.view(np.uint8)).reshape(-1, SIGNATURE_BITS)
    rng = np.random.default_rng(_SEED)
    sampled_positions = rng.integers(
        SIGNATURE_BITS, size=(plan.band_bits, plan.n_bands)
    )
    bucket_ids = np.arange(plan.n_bands, dtype=np.int64)
    for positions in sampled_positions:
        bucket_ids = bucket_ids * 2 + bits[:, positions]
    return bucket_ids


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
