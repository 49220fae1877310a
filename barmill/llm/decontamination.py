"""Detect exact and near-duplicate benchmark items in documents, using only built-in functions.

An item-length window slides over the text one word at a time. It matches if its SimHash is within
Hamming distance ``radius`` of the item's and the exact weighted Jaccard similarity of their
shingles meets the threshold. Fingerprints are split into ``radius + 1`` blocks. Any two within the
radius share at least one block, so joining on blocks finds every such pair.

Shingles are IDF-weighted, which downweights boilerplate repeated across benchmark items. Two exact
bounds prune windows that cannot meet the threshold: a matching window must contain one of the
item's rarest shingles, and most of its weight must come from shingles in the benchmark.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.llm.corpus import prepare_documents, text_or_empty, exclude_documents
from barmill.operators.joins import broadcast_if_small, lookup_join
from barmill.runtime import checkpoint

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# At a similarity of 0.8, fingerprints differ by about 10 +/- 3 bits.
HAMMING_RADIUS = 20
_SIMHASH_BITS = 64
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_WEIGHT_STEPS = 4
_WINDOW_KEY_COLUMNS = ["doc_id", "size", "start"]


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return the best matching window per ``doc_id`` and ``item_id``, taking the earliest on ties.

    Each row has the window's zero-based ``first_word``, ``n_words``, ``similarity`` and Hamming
    ``distance``. Words are lowercased runs of letters and digits, so matching ignores case,
    punctuation and line breaks. A text or item that is null or shorter than a shingle never
    matches. A text shorter than an item is treated as a single window. Items with identical words
    are deduplicated, keeping the smallest ``item_id``.
    """
    if not (0 < min_similarity <= 1 and 0 <= radius < _SIMHASH_BITS):
        raise ValueError("the similarity must lie in (0, 1] and the radius in [0, 64)")
    texts = prepare_documents(docs)
    items = checkpoint(_deduplicate_items(benchmark, shingle_words))
    n_items = items.count()
    shingles = checkpoint(_build_item_shingles(items, n_items, shingle_words))

    tiles = _find_candidate_tiles(
        texts, _select_rarest_shingles(shingles, min_similarity), shingle_words
    )
    weights = shingles.select("shingle", "weight").distinct()
    windows = _build_candidate_windows(
        texts, tiles, weights, n_items, shingle_words, min_similarity
    )

    shingle_bag = F.collect_list(F.struct("shingle", "weight", "count")).alias("bag")
    item_profiles = checkpoint(
        shingles.withColumn("hash", F.xxhash64("shingle"))
        .groupBy("item", "item_id", "size")
        .agg(shingle_bag, _simhash("weight * count").alias("item_print"))
    )
    candidates = _join_within_radius(
        windows, item_profiles.select("item", "size", "item_print"), radius
    )
    item_bags = item_profiles.select("item", "item_id", "bag")
    verified_matches = (
        lookup_join(candidates, item_bags, ["item"], spread_by=_WINDOW_KEY_COLUMNS)
        .withColumn("similarity", _weighted_jaccard("window", "bag"))
        .filter(F.col("similarity") >= min_similarity)
    )
    match = F.struct(
        F.col("start").alias("first_word"),
        (F.size("window") + shingle_words - 1).alias("n_words"),
        "similarity",
        "distance",
    )
    best_match = F.max_by(match, F.struct("similarity", -F.col("start"), "item"))
    matched_pairs = verified_matches.groupBy("doc_id", "item_id").agg(
        best_match.alias("best")
    )
    return matched_pairs.select("doc_id", "item_id", "best.*")


def flag_documents(docs: DataFrame, benchmark: DataFrame, **match_options) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag, match count and maximum similarity."""
    match_stats = (
        find_matches(docs, benchmark, **match_options)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    doc_ids = docs.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    return doc_ids.join(match_stats, "doc_id", "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop documents in which :func:`find_matches` finds a benchmark item."""
    return exclude_documents(docs, find_matches(docs, benchmark, **match_options))


def _tokenize_words() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _explode_range(first: Column, last: Column) -> Column:
    """Emit one row per integer in ``[first, last]``, or no rows if the range is empty."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def _shingle_at(position_col: str, shingle_words: int) -> list[Column]:
    return [
        F.get("words", F.col(position_col) + offset) for offset in range(shingle_words)
    ]


def _weight(n_items: int, doc_frequency: Column) -> Column:
    """Compute inverse document frequency over items, quantized to integers so sums are exact."""
    return F.ceil(_WEIGHT_STEPS * F.log1p(n_items / doc_frequency))


def _total(array_col: str, value_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        array_col, F.lit(0).cast("bigint"), lambda acc, e: acc + value_fn(e)
    )


def _deduplicate_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    return (
        benchmark.groupBy(_tokenize_words())
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.md5(F.array_join("words", " ")))
        .withColumn("size", F.size("words") - shingle_words + 1)
        .filter(F.col("size") > 0)
    )


def _build_item_shingles(
    items: DataFrame, n_items: int, shingle_words: int
) -> DataFrame:
    """Return each item's distinct shingles with per-item ``count``, ``weight`` and hash ``key``."""
    words = _shingle_at("position", shingle_words)
    shingle_counts = (
        items.withColumn("position", _explode_range(F.lit(0), F.col("size") - 1))
        .withColumns({"shingle": F.concat_ws(" ", *words), "key": F.xxhash64(*words)})
        .groupBy("item", "item_id", "size", "shingle", "key")
        .count()
    )
    weights = shingle_counts.groupBy("shingle").agg(
        _weight(n_items, F.count("*")).alias("weight")
    )
    return lookup_join(shingle_counts, weights, ["shingle"], spread_by=["item"])


def _select_rarest_shingles(shingles: DataFrame, min_similarity: float) -> DataFrame:
    """Select each item's top-weighted shingles until the rest alone cannot meet the threshold."""
    weight_sum = F.sum(F.col("weight") * F.col("count"))
    item_window = Window.partitionBy("item")
    cumulative_share = weight_sum.over(
        item_window.orderBy("weight", "key", "shingle")
    ) / weight_sum.over(item_window)
    ranked = shingles.withColumn("share", cumulative_share)
    return (
        ranked.filter(F.col("share") >= min_similarity).select("key", "size").distinct()
    )


def _find_candidate_tiles(
    texts: DataFrame, rare_shingles: DataFrame, shingle_words: int
) -> DataFrame:
    """Find tiles with a rare shingle. Tile ``t`` covers ``size`` windows, starting at ``t * size``.

    This is the only step that scans every word in the corpus.
    """
    key = F.xxhash64(*_shingle_at("position", shingle_words))
    shingle_keys = (
        texts.select("doc_id", _tokenize_words())
        .withColumn(
            "position", _explode_range(F.lit(0), F.size("words") - shingle_words)
        )
        .select("doc_id", "position", key.alias("key"))
    )
    current_tile = F.expr("int(position div size)")
    tile = _explode_range(F.greatest(current_tile - 1, F.lit(0)), current_tile)
    hits = lookup_join(shingle_keys, rare_shingles, ["key"], spread_by=["doc_id"])
    return hits.select("doc_id", "size", tile.alias("tile")).distinct()


def _build_candidate_windows(
    texts: DataFrame,
    tiles: DataFrame,
    weights: DataFrame,
    n_items: int,
    shingle_words: int,
    min_similarity: float,
) -> DataFrame:
    """Expand tiles into candidate windows, each with its weighted shingles and SimHash."""
    tiles_by_doc = tiles.groupBy("doc_id").agg(
        F.collect_list(F.struct("size", "tile")).alias("tiles")
    )
    size = F.col("size")
    first_position = F.col("tile") * F.col("size")
    last_position = F.least(
        first_position + 2 * size - 2, F.size("words") - shingle_words
    )
    tile_shingles = (
        texts.join(broadcast_if_small(tiles_by_doc), "doc_id")
        .select("doc_id", "tiles", _tokenize_words())
        .select("doc_id", "words", F.inline("tiles"))
        .withColumn("position", _explode_range(first_position, last_position))
        .withColumn(
            "shingle", F.concat_ws(" ", *_shingle_at("position", shingle_words))
        )
        .drop("words")
    )
    entry = F.struct(
        "position",
        "shingle",
        F.coalesce("weight", _weight(n_items, F.lit(1))).alias("weight"),
        F.zeroifnull("weight").alias("known"),
    )
    # Only the first window of a text may be shorter than the item.
    max_shift = F.greatest(F.size("entries") - size, -F.col("tile"))
    benchmark_share = _total("window", lambda e: e.known) / _total(
        "window", lambda e: e.weight
    )
    return (
        lookup_join(
            tile_shingles, weights, ["shingle"], spread_by=["doc_id"], how="left"
        )
        .groupBy("doc_id", "size", "tile")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .withColumn("shift", _explode_range(F.lit(0), max_shift))
        .withColumn("window", F.slice("entries", F.col("shift") + 1, size))
        .filter(benchmark_share >= min_similarity)
        .withColumn("start", first_position + F.col("shift"))
        .select(*_WINDOW_KEY_COLUMNS, "tile", F.inline("window"))
        .withColumn("hash", F.xxhash64("shingle"))
        .groupBy(*_WINDOW_KEY_COLUMNS, "tile")
        .agg(
            F.collect_list(F.struct("shingle", "weight")).alias("window"),
            _simhash("weight").alias("print"),
        )
    )


def _simhash(weight_expr: str) -> Column:
    """Aggregate ``hash`` into a SimHash by per-bit majority vote, weighted by ``weight_expr``."""
    majority_exprs = (
        f"2 * sum(getbit(hash, {bit}) * {weight_expr}) > sum({weight_expr})"
        for bit in range(_SIMHASH_BITS)
    )
    bit_exprs = (
        f"shiftleft(bigint({is_set}), {bit})"
        for bit, is_set in enumerate(majority_exprs)
    )
    return F.expr(
        f"aggregate(array({', '.join(bit_exprs)}), 0L, (bits, bit) -> bits | bit)"
    )


def _join_within_radius(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Join windows to items of the same size within the Hamming radius, emitting each pair once."""
    blocks = [
        range(first_bit, _SIMHASH_BITS, radius + 1) for first_bit in range(radius + 1)
    ]
    unsigned_masks = [sum(1 << bit for bit in block) for block in blocks]
    masks = F.array(
        *(F.lit(mask - (mask >> 63 << 64)).cast("bigint") for mask in unsigned_masks)
    )

    def explode_blocks(df: DataFrame, fingerprint_col: str) -> DataFrame:
        exploded = df.select("*", F.posexplode(masks).alias("block", "bits"))
        return exploded.withColumn(
            "bits", F.col("bits").bitwiseAND(F.col(fingerprint_col))
        )

    differing_bits = F.col("print").bitwiseXOR(F.col("item_print"))
    first_matching_block = (
        F.array_position(F.transform(masks, lambda m: m.bitwiseAND(differing_bits)), 0)
        - 1
    )
    probes = explode_blocks(windows, "print")
    index = explode_blocks(items, "item_print")
    return (
        lookup_join(
            probes, index, ["size", "block", "bits"], spread_by=_WINDOW_KEY_COLUMNS
        )
        .withColumn("distance", F.bit_count(differing_bits))
        .filter(
            (F.col("distance") <= radius) & (F.col("block") == first_matching_block)
        )
        .select(*_WINDOW_KEY_COLUMNS, "window", "item", "distance")
    )


def _weighted_jaccard(window_col: str, bag_col: str) -> Column:
    """Compute the weighted Jaccard similarity of two shingle multisets."""

    def overlap_weight(entry: Column) -> Column:
        other_shingles = F.array_remove(F.col(window_col)["shingle"], entry.shingle)
        return entry.weight * F.least(
            entry["count"], F.size(window_col) - F.size(other_shingles)
        )

    intersection_weight = _total(bag_col, overlap_weight)
    total_weight = _total(window_col, lambda e: e.weight) + _total(
        bag_col, lambda e: e.weight * e["count"]
    )
    return intersection_weight / (total_weight - intersection_weight)
