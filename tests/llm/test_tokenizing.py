import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barmill.llm import tokenizing
from tests.llm.builders import EDGE_CASE_TEXTS, generate_text


@pytest.mark.parametrize("cache_bytes", [0, 5000, tokenizing.MAX_CACHE_BYTES])
def test_token_ids_are_independent_of_cache_state(
    tokenizer_dir, monkeypatch, cache_bytes
):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", cache_bytes)
    tokenizer_json = (tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8")
    encoder = tokenizing.Encoder(tokenizer_json, 0)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    batches = [
        [generate_text(seed % 3, 8000), *EDGE_CASE_TEXTS[1:]] for seed in range(5)
    ]
    for texts in [[""], *batches, [""]]:
        actual = [
            np.frombuffer(ids, "<u2").tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids + [0] for text in texts
        ]
