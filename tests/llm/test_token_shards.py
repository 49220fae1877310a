import io

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barmill.llm import token_shards
from barmill.llm.token_frames import CorruptShardError, FrameReader, write_frames
from barmill.llm.tokenizing import Encoder
from tests.llm.builders import EDGE_CASE_TEXTS, make_corpus, generate_text

FRAGMENTS = [*" ,.\n\t'a1é!< 　\x1c\x85", "  ", "'s", " word", "Word.", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, tokenizer_dir):
    tokenizer_json = (tokenizer_dir / request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, end_id=7), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]


@pytest.fixture
def stored():
    """Return ten documents and their serialized shard, with two documents per frame."""
    documents = [np.arange(doc_id, doc_id + 100, dtype="<u2") for doc_id in range(10)]
    buffer = io.BytesIO()
    write_frames(
        buffer,
        enumerate(ids.tobytes() for ids in documents),
        id_bytes=2,
        frame_bytes=400,
    )
    return documents, buffer.getvalue()


def test_standard_zstd_decompressor_reads_concatenated_token_ids(stored):
    documents, content = stored
    reader = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    assert reader.read() == np.concatenate(documents).tobytes()


def test_corrupt_frame_affects_only_its_own_documents(stored):
    documents, content = stored
    reader = FrameReader(io.BytesIO(content[:30] + b"\xff" + content[31:]))
    np.testing.assert_array_equal(list(reader.documents(range(2, 10))), documents[2:])
    with pytest.raises(CorruptShardError, match="frame 0"):
        list(reader.documents([1]))


def test_bit_flips_and_truncation_never_return_wrong_ids(stored):
    documents, content = stored
    for offset, byte in enumerate(content):
        flipped = content[:offset] + bytes([byte ^ 4]) + content[offset + 1 :]
        for corrupted in (flipped, content[:offset]):
            try:
                reader = FrameReader(io.BytesIO(corrupted))
                actual = list(reader.documents(range(10)))
            except CorruptShardError:
                continue
            assert reader.index["doc_id"].tolist() == list(range(10))
            np.testing.assert_array_equal(actual, documents)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_round_trip_in_id_order(spark, tmp_path, tokenizer_dir, end_id):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *(generate_text(seed, 50) for seed in range(30)),
    ]
    rows = [
        {"doc_id": 90 - 3 * index, "text": text} for index, text in enumerate(texts)
    ]
    rows += [rows[20], {"doc_id": 30, "text": "another text with this id"}]
    shard_dir = str(tmp_path / "token shards [1] 100%")
    tokenizer_path = str(tokenizer_dir / "byte_bpe_50k.json")
    docs_df = make_corpus(spark, [*rows, {"doc_id": None, "text": "nameless"}])
    token_shards.write_token_shards(
        docs_df, shard_dir, tokenizer_path, end_id=end_id, frame_bytes=500
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for doc_id, text in sorted((row["doc_id"], row["text"] or "") for row in rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert (
        sorted(token_shards.read_token_shards(spark, shard_dir).collect()) == expected
    )

    requested_ids = [90, 30, 30, -27, 31, 1000, -1000, None]
    requested_df = make_corpus(spark, [{"doc_id": doc_id} for doc_id in requested_ids])
    actual = token_shards.read_documents(requested_df, shard_dir).collect()
    assert sorted(actual) == [row for row in expected if row[0] in requested_ids]
    with pytest.raises(FileExistsError):
        token_shards.write_token_shards(
            docs_df, shard_dir, tokenizer_path, end_id=end_id
        )


def test_read_raises_when_manifest_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        token_shards.read_token_shards(spark, str(tmp_path))
