"""Tests for the named queries and the pipeline on sample, edge-case and empty tables."""

import zlib

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barmill.llm import queries
from tests.llm.builders import DOCUMENTS, EDGE_CASE_TEXTS, generate_text, words_of
from tests.llm.test_quality import junk

CLASSIFICATION_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
COLUMNS = {
    queries.token_output: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.quality_scores: CLASSIFICATION_SCHEMA,
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, distance double"
    ),
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.repeated_passages: (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ),
    queries.warc_round_trip: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint"
    ),
    queries.benchmark_contamination: (
        "doc_id bigint, contaminated boolean, n_items bigint, similarity double"
    ),
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string"
    ),
    queries.toxicity_scores: f"{CLASSIFICATION_SCHEMA}, n_sentences bigint, n_offending int",
}
NULLABLE_COLUMNS = {"distance", "refers_to", "source"}
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "row",
    "size",
    "count",
    "score",
    "kept",
    "fingerprint",
    "shard",
    "words",
    "a.b",
]
BENCHMARK_ITEM = generate_text(500, 30)


def write_tables(output_dir, rows):
    docs = pa.Table.from_pylist(rows, DOCUMENTS)
    for name in CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(name, pa.array([name] * len(rows), pa.string()))
    labels = pa.array(
        [(None, 0, 1)[index % 3] for index in range(len(rows))], pa.int32()
    )
    items = pa.table(
        {
            "item_id": [1, 1, None, 2],
            "text": [BENCHMARK_ITEM, BENCHMARK_ITEM, generate_text(501, 9), None],
        }
    )
    tables = {
        "documents": docs,
        "pages": docs.rename_columns(
            {"doc_id": "page_id", "text": "html", "lang": "url"}
        ),
        "labels": docs.append_column("quality", labels).append_column("toxic", labels),
        "benchmark": items.append_column("size", items["text"]).slice(0, len(rows)),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_rows():
    texts = [generate_text(seed, 80) for seed in range(60)]
    texts += [
        texts[0],
        texts[1].replace(" ", "  "),
        f"{generate_text(70, 50)} {BENCHMARK_ITEM}",
        junk(2),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "source": ("a", "b", None)[doc_id % 3]}
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[2],
        rows[2],
        {**rows[3], "text": None},
        {"text": generate_text(80, 80)},
        {},
    ]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory, odd_rows, tokenizer_dir):
    return write_tables(tmp_path_factory.mktemp("odd_corpus"), odd_rows)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, tokenizer_dir):
    return write_tables(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_query_handles_edge_case_and_empty_tables(
    spark, odd_rows, odd_corpus, empty_corpus, query
):
    edge_case_df, empty_df = (
        query(spark, data_dir) for data_dir in (odd_corpus, empty_corpus)
    )
    for result_df in (edge_case_df, empty_df):
        assert ", ".join(map(" ".join, result_df.dtypes)) == COLUMNS[query]
    assert empty_df.collect() == []

    actual = edge_case_df.toPandas()
    ids = [row["doc_id"] for row in odd_rows if "doc_id" in row]
    assert sorted(actual.iloc[:, 0]) == sorted(
        ids if query is queries.token_output else set(ids)
    )
    assert set(actual.columns[actual.isna().any()]) <= NULLABLE_COLUMNS


def test_pipeline_applies_every_stage(spark, odd_rows, odd_corpus, tmp_path):
    tokens = corpus_pipeline.run(spark, odd_corpus, str(tmp_path)).toPandas()
    *filtered, mixed, _ = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES
    )
    clean_ids = list(range(60))
    assert [sorted(pdf["doc_id"]) for pdf in filtered] == [
        [*clean_ids, 60, 61, 62],
        [*clean_ids, 62],
        clean_ids,
    ]
    for pdf in (*filtered, mixed):
        assert list(pdf.columns) == DOCUMENTS.names + CONFLICTING_COLUMN_NAMES
        assert (pdf[CONFLICTING_COLUMN_NAMES] == CONFLICTING_COLUMN_NAMES).all(
            axis=None
        )
        assert pdf["text"].tolist() == [
            odd_rows[doc_id]["text"] for doc_id in pdf["doc_id"]
        ]

    words_per_source = (
        mixed["text"]
        .map(words_of)
        .map(len)
        .groupby(mixed["source"], dropna=False)
        .sum()
    )
    assert words_per_source.tolist() == pytest.approx([3000, 1200, 600], abs=40)
    assert sorted(tokens["doc_id"]) == sorted(mixed["doc_id"])
    assert list((tmp_path / "shards").glob("tokens-*.zst"))


def test_pipeline_handles_empty_input(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "fold", "n_folds", "least_recall"),
    [
        (queries.quality_scores, "quality", 2, 4, 0.97),
        (queries.toxicity_scores, "toxic", 1, 3, 0.8),
    ],
)
def test_held_out_accuracy(spark, data_root, query, label, fold, n_folds, least_recall):
    data_dir = data_root / "sf0.1"
    pdf = (
        query(spark, str(data_dir))
        .toPandas()
        .merge(pd.read_parquet(data_dir / "labels.parquet"))
    )
    fold_ids = pdf["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds
    )
    assert (pdf["held_out"] == (fold_ids == fold)).all()
    assert (pdf["predicted"] == (pdf["score"] >= 0.7)).all()
    held_out = pdf[pdf["held_out"]]
    recalls = (held_out["predicted"] == held_out[label]).groupby(held_out[label]).mean()
    assert recalls.min() >= least_recall and recalls.max() >= 0.99
