"""Store a tokenized corpus in compressed shards with random access to individual documents.

The output folder contains one file per ``doc_id`` range (see ``token_frames``) and a Parquet
``manifest`` listing them. The manifest is committed last, so it marks the output as complete.
"""

import math
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barmill.llm.batches import slice_batches, concat_ranges
from barmill.llm.corpus import TEXT_BATCH_BYTES, limit_arrow_batch_size, text_or_empty
from barmill.llm.task_files import create_output_folder, open_file, publishing
from barmill.llm.token_frames import FrameReader, write_frames
from barmill.llm.tokenizing import Encoder
from barmill.runtime import get_shuffle_partitions, get_task_slots
from barmill.sources.storage import StoragePath

SHARD_TEXT_BYTES = 2**27
FRAME_BYTES = 2**15
_TOKENS_PER_BATCH = 2**20
_MANIFEST_SCHEMA = (
    "file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    frame_bytes: int = FRAME_BYTES,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write shards in ascending ``doc_id`` order.

    Each shard covers up to roughly ``shard_text_bytes`` of text. With ``frame_bytes=0``, each
    document gets its own frame. Null or empty texts are stored as just ``end_id``. Every row with
    a non-null id is written, because data mixes repeat documents intentionally; rows with the same
    id are ordered by text. Empty input produces an empty manifest and no shards. ``folder`` must
    be new or empty.
    """
    spark = docs.sparkSession
    output_path = str(create_output_folder(spark, folder))
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, 2 * TEXT_BATCH_BYTES)
        if (first_batch := next(slices, None)) is None:
            return
        # Spark already runs one task per core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json.value, end_id)
        documents = chain.from_iterable(
            zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
            for batch in chain([first_batch], slices)
        )
        filename = f"tokens-{TaskContext.get().partitionId():08d}.zst"
        with publishing(f"{output_path}/{filename}") as stream:
            index = write_frames(stream, documents, encoder.dtype.itemsize, frame_bytes)
        yield pa.record_batch(
            {
                "file": [filename],
                "first_id": [index["doc_id"][0]],
                "last_id": [index["doc_id"][-1]],
                "n_documents": [len(index)],
                "n_tokens": [index["n_tokens"].sum()],
            }
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty()).dropna()
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_slots = get_task_slots(spark)
    n_waves = math.ceil(n_bytes / shard_text_bytes / n_slots)
    manifest = (
        texts.repartitionByRange(n_waves * n_slots, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_shard, _MANIFEST_SCHEMA)
    )
    with limit_arrow_batch_size(spark):
        manifest.write.parquet(f"{output_path}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored documents. A checksum mismatch in any frame fails the job.

    ``start`` is the document's global token offset, ``n_tokens`` is its token count including the
    end token, and ``ids`` holds its token ids as little-endian unsigned 32-bit integers.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(shard["path"], shard["start"])

    shards = _read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    return shards.mapInArrow(read_shards, _DOCUMENTS_SCHEMA)


def read_documents(requested_docs: DataFrame, folder: str) -> DataFrame:
    """Read the documents whose ``doc_id`` is in ``requested_docs``, fetching only their frames."""
    spark = requested_docs.sparkSession
    shards = _read_manifest(spark, folder).orderBy("start").toArrow().combine_chunks()

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_ids = shards["first_id"].to_numpy()
        last_ids = shards["last_id"].to_numpy()
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            first_shard = np.searchsorted(last_ids, doc_ids)
            n_shards = np.searchsorted(first_ids, doc_ids, "right") - first_shard
            locations = shards.select(["path", "start"]).take(
                concat_ranges(first_shard, n_shards)
            )
            yield from locations.append_column(
                "doc_id", [np.repeat(doc_ids, n_shards)]
            ).to_batches()

    def read_requested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = batch["path"][0].as_py()
            token_offset = batch["start"][0].as_py()
            yield from _read_shard(path, token_offset, batch["doc_id"].to_numpy())

    requested_ids = (
        requested_docs.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    )
    routed = requested_ids.mapInArrow(
        route_to_shards, "path string, start bigint, doc_id bigint"
    )
    return routed.groupBy("path").applyInArrow(read_requested, _DOCUMENTS_SCHEMA)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with its full path and global token offset."""
    root = StoragePath(spark, folder)
    if not (root / "manifest" / "_SUCCESS").exists():
        raise FileNotFoundError(f"{root} holds no complete set of token shards")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (root / "manifest").pattern()
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    return manifest.withColumns(
        {"path": F.concat(F.lit(f"{root}/"), "file"), "start": token_offset}
    )


def _read_shard(
    path: str, token_offset: int, requested_ids: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    with open_file(path) as file:
        reader = FrameReader(file)
        doc_ids = reader.index["doc_id"]
        token_counts = reader.index["n_tokens"]
        positions = np.arange(len(doc_ids))
        if requested_ids is not None:
            positions = positions[np.isin(doc_ids, requested_ids)]
        batch_numbers = np.cumsum(token_counts[positions]) // _TOKENS_PER_BATCH
        for batch_positions in np.split(
            positions, np.flatnonzero(np.diff(batch_numbers)) + 1
        ):
            ids = [
                document.astype("<u4").tobytes()
                for document in reader.documents(batch_positions)
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[batch_positions],
                    "start": token_offset + reader.token_bounds[batch_positions],
                    "n_tokens": token_counts[batch_positions],
                    "ids": pa.array(ids, pa.binary()),
                }
            )
