import pyarrow as pa

from barmill.llm.corpus import (
    TEXT_BATCH_BYTES,
    checkpoint_text_metrics,
    deduplicate_by_id,
)
from tests.compare import get_query_plan
from tests.llm.builders import collect_by_id, make_corpus


def test_deduplicates_by_id_without_shuffling_unique_documents(spark, tmp_path):
    extra_rows = [
        {"doc_id": 0, "text": "b"},
        {"doc_id": 1, "text": None},
        {"doc_id": 2, "text": "same", "source": "x"},
        {"doc_id": 2, "text": "same", "source": "y"},
        {"doc_id": None, "text": "nameless"},
    ]
    make_corpus(spark, ["a", "kept", "less", "alone", None, *extra_rows]).write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")
    deduplicated_df = deduplicate_by_id(docs)

    assert "Exchange hashpartitioning" not in get_query_plan(deduplicated_df)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_id(deduplicated_df, "text", "source") == {
        0: ("b", None),
        1: ("kept", None),
        2: ("same", "y"),
        3: ("alone", None),
        4: (None, None),
    }


def test_text_metrics_use_bounded_batch_sizes(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(10, 50, numPartitions=1).selectExpr(
        "repeat(string(id), 200000) AS text"
    )
    metrics_df = checkpoint_text_metrics(
        texts_df.mapInArrow(get_batch_sizes, "size long")
    )
    batch_sizes = [row.size for row in metrics_df.collect()]
    assert sum(batch_sizes) >= 16_000_000 and max(batch_sizes) < 1.2 * TEXT_BATCH_BYTES
