"""From raw documents to token shards for training: filter, deduplicate, decontaminate, mix, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return rows of ``docs`` with their columns unchanged. Rows with a null ``doc_id`` are
dropped, and rows that share an ID count as one document until the mixing stage intentionally
upsamples some documents.

Run it with ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barmill.llm import decontamination, mixing, quality_rules, queries, simhash
from barmill.llm.corpus import read_table
from barmill.runtime import create_scratch_folder
from barmill.sources.storage import StoragePath


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers in their language and source."""
    return quality_rules.drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per connected component of SimHashes within Hamming distance 2."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, up to three times each, to match the target source weights."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, queries.repeating_weights))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row as token IDs, and return its offset and checksum read back from the shards."""
    return queries.stored_token_digests(docs, folder or create_scratch_folder(spark))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the last stage's output.

    Each stage's output is written as Parquet under its name and read back by the next stage. Token
    files go to ``shards``. Without ``output_dir``, outputs last only until the application ends.
    """
    root = StoragePath(spark, output_dir or create_scratch_folder(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"folder": str(root / "shards")} if stage is write_tokens else {}
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(str(root / name))
        docs = spark.read.parquet((root / name).pattern())
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for each stage's rows and the token shards"
    )
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    print(f"stored {run(session, arguments.data, arguments.output).count()} documents")
