"""Score texts with a maximum-entropy language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by an end token. ``maxent`` predicts the
most frequent words from their context. All other words share one rare-word class, within which
probability is proportional to the exact corpus count plus one. Those counts stay in a DataFrame and
are joined at scoring time. In context features, even rare words keep their own identity.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.llm import maxent
from barmill.llm.array_sums import sum_over_partitions
from barmill.llm.batches import (
    TokenizedTexts,
    slice_batches,
    sizes_to_offsets,
    flatten_to_bytes,
    concat_ranges,
    split_words,
    preaggregate_by_key,
)
from barmill.llm.corpus import (
    checkpoint_text_metrics,
    prepare_documents,
    limit_arrow_batch_size,
)
from barmill.runtime import checkpoint, eager_shuffle_cleanup, get_task_slots

MAX_FREQUENT_WORDS = 2**18
_MIN_FREQUENT_COUNT = 3
_MAX_FREQUENT_BYTES = 64
_TOKENS_PER_TASK = 50_000_000
_SLICE_BYTES = 2**21
_LEAST_HASH_BITS = 18
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_END, _RARE, _FIRST_WORD = range(3)
_SUMS = "doc_id bigint, n_tokens bigint, by_count double, by_context double, rare array<string>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``counts`` holds every training ``word`` and its ``count``.

    ``frequencies`` holds add-one counts for the end token, rare class and ``frequent`` words.
    The rare class reserves one extra count for unseen words, so the total is tokens + types + 1.
    """

    counts: DataFrame
    frequent: pa.Array
    frequencies: np.ndarray
    n_tokens: int
    network: maxent.Model


def train(
    docs: DataFrame,
    *,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
    contexts: Sequence[Sequence[int]] = maxent.CONTEXTS,
    hash_bits: int | None = None,
    n_updates: int = 3,
) -> LanguageModel:
    """Count all tokens, then train the weights for one epoch.

    The corpus is split into ``n_updates`` shards. For each shard, every task takes gradient steps
    on its own documents, starting from the shared weights. The deltas are averaged in proportion to
    how often each task used each weight, so the weights vary slightly with partitioning; the counts
    do not. With an empty corpus, every token is unseen and has probability 1.

    Each context has ``2**hash_bits`` weight slots. By default, this grows with the corpus size.
    """
    texts = prepare_documents(docs)
    partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
    counts = checkpoint(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: there are fewer than sqrt(2 * n_tokens) distinct counts.
    count_histogram = counts.groupBy("count").agg(F.count("*")).collect()
    n_words = sum(count * size for count, size in count_histogram)
    n_types = sum(n for _, n in count_histogram)

    is_frequent = F.col("count") >= _find_frequency_cutoff(
        count_histogram, max_frequent_words
    )
    is_short = F.octet_length("word") <= _MAX_FREQUENT_BYTES
    # Words with the same suffix tend to be used similarly, so sorting by suffix gives good classes.
    frequent_df = counts.filter(is_frequent & is_short).withColumn(
        "ending", F.reverse("word")
    )
    frequent_words = frequent_df.toArrow().sort_by("ending")
    smoothed_counts = frequent_words["count"].to_numpy() + 1
    n_texts = texts.count()
    frequencies = np.concatenate(
        ([n_texts + 1, n_words + n_types + 1 - smoothed_counts.sum()], smoothed_counts)
    )
    if hash_bits is None:
        hash_bits = choose_hash_bits(n_words + n_texts)
    model = LanguageModel(
        counts,
        frequent_words["word"].combine_chunks(),
        frequencies,
        n_words + n_texts,
        maxent.Model.unigram(frequencies, hash_bits, contexts),
    )

    n_tasks = max(
        get_task_slots(docs.sparkSession),
        model.n_tokens // n_updates // _TOKENS_PER_TASK,
    )
    for shard_id in range(n_updates):
        shard = texts.filter(F.pmod(F.xxhash64("doc_id"), n_updates) == shard_id)
        model = replace(model, network=_update_weights(model, shard.coalesce(n_tasks)))
    return model


def choose_hash_bits(n_tokens: int) -> int:
    """Size the weight table to double whenever the token count quadruples, with no upper bound.

    Every task copies and sends the whole table, and the task count grows with the token count.
    Scaling the table linearly would therefore make the training cost quadratic.
    """
    return max(_LEAST_HASH_BITS, n_tokens.bit_length() // 2 + 6)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each ``doc_id``.

    ``score`` is the text's log10 probability and ``base_score`` is the add-one unigram baseline.
    ``n_known`` counts tokens seen in training. A null or empty text has only the end token.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.frequent, vars(model.network))
    )
    log_frequencies = np.log10(model.frequencies)
    rare_log_frequency, log_frequencies[_RARE] = float(log_frequencies[_RARE]), 0

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words = broadcast_model.value[0]
        network = maxent.Model(**broadcast_model.value[1])
        for rows in slice_batches(batches, _SLICE_BYTES):
            words = _split_lowercase_words(rows)
            tokens, positions, context_ids = _encode_tokens(words, frequent_words)
            doc_starts = np.flatnonzero(positions == 0)
            is_rare = tokens[tokens != _END] == _RARE
            log_probabilities = network.log_probabilities(
                tokens, positions, context_ids
            ) / math.log(10)
            rare_offsets = sizes_to_offsets(words.count(is_rare)).astype(np.int32)
            rare_words = words.vocabulary.take(words.ids[is_rare])
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": words.count() + 1,
                    "by_count": np.add.reduceat(log_frequencies[tokens], doc_starts),
                    "by_context": np.add.reduceat(log_probabilities, doc_starts),
                    "rare": pa.ListArray.from_arrays(rare_offsets, rare_words),
                }
            )

    partial_scores = checkpoint_text_metrics(
        prepare_documents(docs).mapInArrow(score_batches, _SUMS)
    )
    rare_word_stats = (
        partial_scores.select("doc_id", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_seen"),
            F.sum(F.log10(F.col("count") + 1)).alias("in_class"),
        )
    )
    n_tokens = F.col("n_tokens")
    n_rare = F.size("rare")
    rare_log_count_sum = F.zeroifnull("in_class")
    score_cols = {
        "n_known": n_tokens - n_rare + F.zeroifnull("n_seen"),
        "base_score": F.col("by_count")
        + rare_log_count_sum
        - n_tokens * math.log10(model.frequencies.sum()),
        "score": F.col("by_context") + rare_log_count_sum - n_rare * rare_log_frequency,
    }
    if not model.n_tokens:
        zero = F.lit(0.0)
        score_cols = {"n_known": zero.cast("bigint"), "base_score": zero, "score": zero}
    joined = partial_scores.join(rare_word_stats, "doc_id", "left")
    return joined.withColumns(score_cols).select("doc_id", "n_tokens", *score_cols)


def _find_frequency_cutoff(
    count_histogram: Sequence[tuple[int, int]], max_words: int
) -> int:
    """Return the lowest count cutoff that keeps at most ``max_words`` words, never splitting ties."""
    n_words = 0
    for count, size in sorted(count_histogram, reverse=True):
        n_words += size
        if n_words > max_words:
            return max(count + 1, _MIN_FREQUENT_COUNT)
    return _MIN_FREQUENT_COUNT


def _update_weights(model: LanguageModel, texts: DataFrame) -> maxent.Model:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (model.frequent, vars(model.network))
    )

    def compute_weighted_deltas(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        frequent_words = broadcast_model.value[0]
        initial_model = maxent.Model(**broadcast_model.value[1])
        local_model = replace(
            initial_model,
            weights=initial_model.weights.copy(),
            visits=initial_model.visits.copy(),
        )
        for rows in slice_batches(batches, _SLICE_BYTES):
            local_model.learn(
                *_encode_tokens(_split_lowercase_words(rows), frequent_words)
            )
        visits = (local_model.visits - initial_model.visits)[..., None]
        deltas = np.subtract(
            local_model.weights, initial_model.weights, out=local_model.weights
        )
        deltas *= visits
        return np.concatenate((deltas, visits), axis=2)

    network = model.network
    shape = (*network.visits.shape, maxent.BRANCHING_FACTOR + 1)
    with limit_arrow_batch_size(texts.sparkSession), eager_shuffle_cleanup(
        texts.sparkSession
    ):
        sums = sum_over_partitions(texts, compute_weighted_deltas, shape, np.float32)
    broadcast_model.destroy()
    weights = sums[..., :-1] / np.maximum(sums[..., -1:], 1)
    weights += network.weights
    return replace(network, weights=weights, visits=network.visits + sums[..., -1])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_count_table(words: TokenizedTexts) -> pa.Table:
        counts = np.bincount(words.ids, minlength=len(words.vocabulary))
        return pa.table({"word": words.vocabulary, "count": counts}).filter(counts > 0)

    slices = slice_batches(batches, _SLICE_BYTES)
    yield from preaggregate_by_key(
        (build_count_table(_split_lowercase_words(rows)) for rows in slices), "word"
    )


def _split_lowercase_words(rows: pa.RecordBatch) -> TokenizedTexts:
    return split_words(pc.ascii_lower(rows["text"]))


def _encode_tokens(
    words: TokenizedTexts, frequent_words: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token IDs, within-text positions and word hashes for the concatenated texts."""
    word_indices = pc.index_in(words.vocabulary, frequent_words).fill_null(
        _RARE - _FIRST_WORD
    )
    lengths = words.count()
    tokens = np.insert(
        (word_indices.to_numpy() + _FIRST_WORD)[words.ids], np.cumsum(lengths), _END
    )
    positions = np.arange(len(tokens)) - np.repeat(
        sizes_to_offsets(lengths + 1)[:-1], lengths + 1
    )
    context_ids = np.insert(
        _hash_words(words.vocabulary)[words.ids], np.cumsum(lengths), _END
    )
    return tokens, positions, context_ids


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by mixing every byte with its position and summing the results."""
    data, offsets = flatten_to_bytes(words)
    byte_hashes = (256 * concat_ranges(1, np.diff(offsets)) + data).view(np.uint64)
    for _ in range(2):
        byte_hashes *= _MULTIPLIER
        byte_hashes ^= byte_hashes >> np.uint64(31)
    return np.diff(
        np.concatenate((np.zeros(1, np.uint64), np.cumsum(byte_hashes)))[offsets]
    )
