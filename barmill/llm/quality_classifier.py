"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.llm import additive_model
from barmill.llm.additive_model import AdditiveModel
from barmill.llm.batches import slice_batches
from barmill.llm.corpus import prepare_documents, sample_labelled_rows
from barmill.llm.text_statistics import STATISTICS, compute_statistics, with_statistics

MAX_TRAINING_ROWS = 50_000


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_pairs: int = 8,
) -> AdditiveModel:
    """Fit an additive model to a random sample of at most ``max_training_rows`` labelled documents.

    The model has one feature per entry in ``STATISTICS``, in the same order. Null labels and labels
    for unknown documents are ignored, and conflicting labels for a document resolve to 1. If there
    are no labels, every score is 0.5.
    """
    texts = prepare_documents(docs)
    sample = F.broadcast(
        sample_labelled_rows(texts.select("doc_id"), labels, label, max_training_rows)
    )
    training_data = (
        with_statistics(texts.join(sample, "doc_id")).toArrow().sort_by("draw")
    )
    features = _build_features(
        {name: training_data[name].to_numpy() for name in STATISTICS}
    )
    return additive_model.fit(
        features, training_data["label"].to_numpy(), n_pairs=n_pairs
    )


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return a ``score`` in [0, 1] per ``doc_id``. Texts without words have all-zero features."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            scores = model.probabilities(
                _build_features(compute_statistics(batch["text"]))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return prepare_documents(docs).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def _build_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build the feature matrix: log word count, duplicate line ratio, and other counts per word."""
    features = {
        name: counts[name] / np.maximum(counts["n_words"], 1) for name in STATISTICS
    }
    features["n_words"] = np.log1p(counts["n_words"])
    features["n_dup_lines"] = counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1)
    return np.column_stack(list(features.values()))
