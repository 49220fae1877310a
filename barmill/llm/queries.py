"""Named queries over a corpus. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each query applies one operator to a whole table and summarises large outputs as sizes and digests.
"""

import os
from datetime import UTC, datetime
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.llm import (
    decontamination,
    language_model,
    mixing,
    quality_classifier,
    quality_rules,
    simhash,
    suffix_dedup,
    token_shards,
    toxicity,
    warc,
)
from barmill.llm.corpus import in_fold, read_table
from barmill.runtime import create_scratch_folder

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 0
SOURCE_WEIGHTS = (5, 2, 1)
DECISION_THRESHOLD = 0.7


def repeating_weights(sources: list[mixing.Source]) -> dict[mixing.Source, int]:
    """Assign ``SOURCE_WEIGHTS`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def stored_token_digests(
    docs: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards to a new directory, then read them back and summarise each document."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    token_shards.write_token_shards(docs, output_dir, tokenizer_path, end_id=END_ID)
    stored_tokens = token_shards.read_token_shards(docs.sparkSession, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset, count and checksum of each document's token ids in the stored shards."""
    return stored_token_digests(
        read_table(spark, data_dir, "documents"), create_scratch_folder(spark)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with revisit records, and read back each page's record."""
    archive_dir = create_scratch_folder(spark)
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    records = warc.read_archives(spark, archive_dir).filter(F.isnull("damage"))
    return records.select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix the same size as the corpus."""
    mix = mixing.plan_mix(read_table(spark, data_dir, "documents"), repeating_weights)
    sampled_counts = mix.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return mix.documents.join(sampled_counts, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and outlier test."""
    return quality_rules.evaluate_documents(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    return decontamination.flag_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings and report removal statistics for each document."""
    return suffix_dedup.remove_repeated_spans(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, training on 3/4 of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = quality_classifier.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _with_prediction(quality_classifier.score(docs, model), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on 2/3 of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_docs = toxicity.score(docs, model).withColumn(
        "n_offending", F.size("offending")
    )
    return _with_prediction(scored_docs, held_out, "n_sentences", "n_offending")


def _with_prediction(
    scored_docs: DataFrame, held_out: Column, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_columns
    )
