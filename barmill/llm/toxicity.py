"""Score toxicity and identify toxic sentences, using only document-level labels."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm import noisy_or
from barmill.llm.array_sums import sum_over_partitions
from barmill.llm.batches import slice_batches, sizes_to_offsets, preaggregate_by_key
from barmill.llm.corpus import (
    prepare_documents,
    sample_labelled_rows,
    limit_arrow_batch_size,
)
from barmill.llm.sentences import split_sentences
from barmill.runtime import checkpoint, get_task_slots

MAX_TRAINING_ROWS = 100_000
MAX_TRAINING_BYTES = 2**28
# Up to this limit, a training iteration is faster on the driver than as a Spark job.
MAX_COLLECTED_OCCURRENCES = 2**23
# A candidate feature must triple the odds of the label and pass a G-test at about the 0.5% level.
_MIN_ODDS_RATIO = 3
_MIN_EVIDENCE = 8
_COUNTS_SCHEMA = "feature bigint, documents bigint, toxic bigint, uses bigint"
_BAGS_SCHEMA = "doc_id long, label boolean, size long, opens_sentence array<boolean>, columns array<int>"
_SCORES_SCHEMA = (
    "doc_id bigint, score double, n_sentences bigint, "
    "offending array<struct<start: bigint, score: double, sentence: string>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for hashed word ``features``, plus the ``noisy_or`` bias and leak terms."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    max_collected_occurrences: int = MAX_COLLECTED_OCCURRENCES,
) -> ToxicityModel:
    """Fit a sentence-level noisy-or model to a random sample of labelled documents.

    The sample is capped at ``max_training_rows`` whole documents and ``max_training_bytes`` of
    text, and deduplicated by text and label. Every candidate feature is fitted on the full sample.
    Feature occurrences are collected to the driver if they total at most
    ``max_collected_occurrences``; otherwise the same gradient is aggregated across Spark tasks.
    Null labels and labels of unknown documents are ignored, and conflicting labels for a document
    resolve to 1. Without toxic examples, no word increases the score.
    """
    texts = prepare_documents(docs)
    sampled_labels = _sample_training_documents(
        texts, labels, label, max_training_rows, max_training_bytes
    )
    sample = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(sampled_labels)), "doc_id"
    )
    n_toxic = int(sampled_labels["label"].to_numpy().sum())
    features, n_occurrences = _select_candidate_features(
        sample, n_toxic, len(sampled_labels) - n_toxic
    )
    bags_df = _build_bag_rows(sample, features)
    if n_occurrences <= max_collected_occurrences:
        bags = _to_bags(bags_df.toArrow().sort_by("doc_id"))
        weights, bias, leak = noisy_or.fit(
            lambda measure, _: measure(bags), len(features)
        )
    else:
        repartitioned_df = checkpoint(
            bags_df.repartition(get_task_slots(docs.sparkSession))
        )
        with limit_arrow_batch_size(docs.sparkSession):
            weights, bias, leak = noisy_or.fit(
                partial(_sum_over_bags, repartitioned_df), len(features)
            )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias, leak)


def score(
    docs: DataFrame, model: ToxicityModel, *, min_sentence_score: float = 0.5
) -> DataFrame:
    """Return ``score`` (0 to 1), ``n_sentences`` and the ``offending`` sentences per ``doc_id``.

    Each offending sentence includes its starting byte offset and its own score. A text without
    words has no sentences, so its score is the model's leak probability.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = pd.Index(model.features)
        for batch in slice_batches(batches):
            sentences = split_sentences(batch["text"])
            n_texts = batch.num_rows
            doc_indices = sentences.owners
            has_words = sentences.words.count() > 0
            sentence_indices, columns = sentences.pairs(
                sentences.words.owners, feature_index.get_indexer(sentences.features)
            )
            log_odds = model.bias + np.bincount(
                sentence_indices, model.weights[columns], len(doc_indices)
            )
            hazards = noisy_or.hazard(log_odds) * has_words
            doc_hazards = np.bincount(doc_indices, hazards, n_texts) + noisy_or.hazard(
                model.leak
            )

            scores = noisy_or.probability(hazards)
            is_offending = has_words & (scores >= min_sentence_score)
            offending_texts = sentences.strings.filter(is_offending).cast(pa.string())
            offending = pa.StructArray.from_arrays(
                [sentences.starts[is_offending], scores[is_offending], offending_texts],
                ["start", "score", "sentence"],
            )
            offsets = sizes_to_offsets(
                np.bincount(doc_indices[is_offending], minlength=n_texts)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": noisy_or.probability(doc_hazards),
                    "n_sentences": np.bincount(
                        doc_indices[has_words], minlength=n_texts
                    ),
                    "offending": pa.ListArray.from_arrays(offsets, offending),
                }
            )

    return prepare_documents(docs).mapInArrow(score_batches, _SCORES_SCHEMA)


def _sample_training_documents(
    texts: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int
) -> pa.Table:
    doc_metadata = texts.select(
        "doc_id",
        F.octet_length("text").alias("size"),
        F.xxhash64("text").alias("content"),
    )
    sample = (
        sample_labelled_rows(doc_metadata, labels, label, max_rows)
        .toArrow()
        .sort_by("draw")
    )
    deduplicated = sample.filter(
        ~sample.to_pandas().duplicated(["content", "label"]).to_numpy()
    )
    within_budget = (
        np.cumsum(deduplicated["size"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    return deduplicated.filter(within_budget).select(["doc_id", "label"])


def _select_candidate_features(
    sample: DataFrame, n_toxic: int, n_clean: int
) -> tuple[np.ndarray, int]:
    """Return features significantly more common in toxic documents, and their total occurrences."""
    toxic_count = F.col("toxic")
    clean_count = F.col("documents") - F.col("toxic")
    pooled_rate = F.col("documents") / (n_toxic + n_clean)

    def deviance(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    g_statistic = sum(
        deviance(count, size * pooled_rate)
        + deviance(size - count, size * (1 - pooled_rate))
        for count, size in ((toxic_count, n_toxic), (clean_count, n_clean))
    )
    candidates = (
        sample.mapInArrow(_count_features, _COUNTS_SCHEMA)
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("documents", "toxic", "uses")))
        .where(toxic_count * n_clean >= _MIN_ODDS_RATIO * clean_count * n_toxic)
        .where(g_statistic >= _MIN_EVIDENCE)
        .select("feature", "uses")
        .toArrow()
    )
    return np.sort(candidates["feature"].to_numpy()), int(
        candidates["uses"].to_numpy().sum()
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch_features(rows: pa.RecordBatch) -> pa.Table:
        sentences = split_sentences(rows["text"])
        columns, features = pd.factorize(sentences.features)
        doc_indices, feature_indices = sentences.pairs(
            sentences.owners[sentences.words.owners], columns
        )
        is_toxic = np.asarray(rows["label"])[doc_indices]
        word_counts = np.bincount(
            sentences.words.ids, minlength=len(sentences.words.vocabulary)
        )
        feature_counts = np.bincount(
            columns, np.repeat(word_counts, np.diff(sentences.feature_bounds))
        )
        return pa.table(
            {
                "feature": features,
                "documents": np.bincount(feature_indices, minlength=len(features)),
                "toxic": np.bincount(
                    feature_indices[is_toxic], minlength=len(features)
                ),
                "uses": feature_counts.astype(np.int64),
            }
        )

    yield from preaggregate_by_key(
        map(count_batch_features, slice_batches(batches)), "feature"
    )


def _build_bag_rows(sample: DataFrame, features: np.ndarray) -> DataFrame:
    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        feature_index = pd.Index(features)
        for batch in slice_batches(batches):
            sentences = split_sentences(batch["text"])
            n_texts = batch.num_rows
            doc_indices = sentences.owners
            words = sentences.words
            sentence_indices, columns = sentences.pairs(
                words.owners, feature_index.get_indexer(sentences.features)
            )
            offsets = sizes_to_offsets(
                np.bincount(doc_indices[sentence_indices], minlength=n_texts)
            ).astype(np.int32)
            is_sentence_start = np.diff(sentence_indices, prepend=-1) > 0
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "label": batch["label"],
                    "size": np.bincount(
                        doc_indices[words.count() > 0], minlength=n_texts
                    ),
                    "opens_sentence": pa.ListArray.from_arrays(
                        offsets, is_sentence_start
                    ),
                    "columns": pa.ListArray.from_arrays(
                        offsets, columns.astype(np.int32)
                    ),
                }
            )

    return sample.mapInArrow(featurize_batches, _BAGS_SCHEMA)


def _sum_over_bags(
    rows: DataFrame, measure: noisy_or.BagStatistic, size: int
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (measure(_to_bags(pa.table(batch))) for batch in batches), np.zeros(size)
        )

    return sum_over_partitions(rows, sum_partition, (size,))


def _to_bags(rows: pa.Table) -> noisy_or.Bags:
    columns = rows["columns"].combine_chunks()
    is_sentence_start = np.asarray(rows["opens_sentence"].combine_chunks().flatten())
    return noisy_or.Bags(
        labels=rows["label"].to_numpy(),
        sizes=rows["size"].to_numpy(),
        owners=columns.value_parent_indices().to_numpy()[is_sentence_start],
        instances=np.cumsum(is_sentence_start) - 1,
        columns=columns.flatten().to_numpy().astype(np.int64),
    )
