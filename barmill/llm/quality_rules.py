"""Filter out documents whose text statistics are outliers for their language and source."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm import robust_covariance
from barmill.llm.corpus import (
    checkpoint_text_metrics,
    prepare_documents,
    exclude_documents,
)
from barmill.llm.text_statistics import STATISTICS, share, with_statistics
from barmill.operators.joins import lookup_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# At this word count, sampling noise doubles the variance of a text's statistics.
_NOISY_WORDS = 30
_POOLED_GROUP = "small groups"


def evaluate_documents(
    docs: DataFrame,
    *,
    level: float = 0.99999,
    support: float = robust_covariance.SUPPORT_FRACTION,
    min_group_size: int = 30,
) -> DataFrame:
    """Return each document's statistics with ``base_failed``, ``distance`` and ``kept`` columns.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts) or more than ``MAX_REPEAT_PERCENT`` percent of its words in repeated windows. These texts
    have a null distance. The rest are kept if their Mahalanobis distance from the robust estimate
    for their ``lang`` and ``source`` is within the cutoff for the chi-squared quantile ``level``.

    A null language or source is treated as a regular value. Groups with fewer than
    ``min_group_size`` documents are too small to estimate separately and are pooled. Duplicate
    texts count once per occurrence.
    """
    is_short = F.col("n_words") < MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    doc_stats = checkpoint_text_metrics(
        with_statistics(prepare_documents(docs, "lang", "source")).select(
            F.col("doc_id").alias("id"),
            F.md5(F.to_json(F.struct("lang", "source"))).alias("group"),
            *STATISTICS,
            (is_short | is_repetitive).alias("base_failed"),
        )
    )
    base_passed = ~F.col("base_failed")
    large_groups = (
        doc_stats.filter(base_passed)
        .groupBy("group")
        .count()
        .filter(F.col("count") >= min_group_size)
    )
    group_key = F.when(F.isnotnull("count"), F.col("group")).otherwise(_POOLED_GROUP)
    features = _build_features()
    doc_vectors = lookup_join(
        doc_stats, large_groups, ["group"], spread_by=["id"], how="left"
    ).withColumns(
        {"group": F.when(base_passed, group_key), "vector": F.array(*features)}
    )

    estimates = robust_covariance.fit(
        doc_vectors.filter(base_passed), len(features), support
    )
    distance = F.col("distance") * F.sqrt(
        F.col("n_words") / (F.col("n_words") + _NOISY_WORDS)
    )
    max_distance = math.sqrt(
        robust_covariance.chi_squared_quantile(level, len(features))
    )
    return robust_covariance.with_distance(
        doc_vectors, estimates, len(features)
    ).select(
        F.col("id").alias("doc_id"),
        *STATISTICS,
        "base_failed",
        distance.alias("distance"),
        (base_passed & (distance <= max_distance)).alias("kept"),
    )


def drop_rejected(docs: DataFrame, **kwargs) -> DataFrame:
    """Drop the documents rejected by :func:`evaluate_documents`."""
    return exclude_documents(
        docs, evaluate_documents(docs, **kwargs).filter(~F.col("kept"))
    )


def _build_features() -> list[Column]:
    """Build variance-stabilised features, each scaled by its smallest meaningful difference.

    The covariance estimates never have a standard deviation below one unit. Most clean texts
    contain no symbols, and a single symbol must not make a text an outlier.
    """

    def arcsine_sqrt(numerator: str, denominator: str = "n_words") -> Column:
        return F.asin(F.sqrt(share(numerator, denominator)))

    return [
        F.log1p(share("word_chars")) / 0.15,
        arcsine_sqrt("n_symbols", "word_chars") / 0.07,
        arcsine_sqrt("n_shouted_words") / 0.1,
        arcsine_sqrt("n_letterless_words") / 0.1,
        arcsine_sqrt("n_punctuated_words") / 0.1,
        arcsine_sqrt("n_repeat_words") / 0.2,
        arcsine_sqrt("n_dup_lines", "n_lines") / 0.25,
    ]
