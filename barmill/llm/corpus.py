"""Read corpus tables and deduplicate, filter and sample their rows by id."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.operators.joins import broadcast_if_small
from barmill.runtime import checkpoint, session_settings

TEXT_BATCH_BYTES = 2**22
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches to about ``TEXT_BATCH_BYTES``.

    Spark's default of 10,000 rows means tens of megabytes of text, with several copies off-heap.
    """
    return session_settings(spark, {_ARROW_BATCH_BYTES_SETTING: str(TEXT_BATCH_BYTES)})


def checkpoint_text_metrics(metrics: DataFrame) -> DataFrame:
    """Checkpoint per-text metrics computed in Python, under :func:`limit_arrow_batch_size`."""
    with limit_arrow_batch_size(metrics.sparkSession):
        return checkpoint(metrics)


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit("")).alias(col_name)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum ``content_col`` for each id.

    Duplicates are detected from the id column alone, and only their rows are compared. A few
    duplicates in a large table therefore do not force a shuffle of all its text.
    """
    valid = df.filter(F.isnotnull(key))
    n_rows, n_ids = valid.agg(F.count(key), F.count_distinct(key)).first()
    if n_rows == n_ids:
        return valid
    id_counts = valid.select(F.col(key).alias("id")).groupBy("id").count()
    duplicate_ids = broadcast_if_small(
        id_counts.filter(F.col("count") > 1).select("id")
    )
    is_duplicate = valid[key] == duplicate_ids["id"]
    max_row = F.max_by(F.struct("*"), F.struct(content_col, F.to_json(F.struct("*"))))
    deduplicated = (
        valid.join(duplicate_ids, is_duplicate, "left_semi")
        .groupBy(key)
        .agg(max_row.alias("row"))
    )
    return valid.join(duplicate_ids, is_duplicate, "left_anti").union(
        checkpoint(deduplicated.select("row.*"))
    )


def prepare_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with its ``doc_id``, a non-null ``text`` and ``extra_cols``."""
    doc_id = F.col("doc_id").cast("bigint")
    return deduplicate_by_id(docs).select(doc_id, text_or_empty(), *extra_cols)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, with all their columns."""
    unique_docs = deduplicate_by_id(docs)
    ids = broadcast_if_small(excluded.select("doc_id").toDF("id"))
    return unique_docs.join(ids, unique_docs["doc_id"] == ids["id"], "left_anti")


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled rows, adding a boolean ``label`` column.

    Null labels are ignored, and 1 takes precedence over 0 when labels conflict. The sample is the
    rows with the smallest ``draw``, a hash of ``doc_id``.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col(label_col).cast("boolean")
    ).dropna()
    resolved_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).alias("label")
    )
    labelled = df.join(resolved_labels, "doc_id").withColumn(
        "draw", F.xxhash64("doc_id")
    )
    return labelled.orderBy("draw").limit(max_rows)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
