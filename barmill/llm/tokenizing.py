"""Batch tokenization using the ``tokenizers`` library."""

from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from barmill.llm.batches import (
    slice_batches,
    sizes_to_offsets,
    build_byte_lookup,
    strings_from_bytes,
    flatten_to_bytes,
)

MAX_CACHE_BYTES = 2**24
_CACHE = pa.schema({"piece": pa.large_string(), "ids": pa.large_binary()})
# Keep calls small: the tokenizer's output uses many times more memory than its input.
_BYTES_PER_CALL = 2**15
_WORDS_PER_CALL = 200
# UTF-8 lead bytes of every character that counts as whitespace under any definition.
_SPACE_LEADS = [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """Batch encoder whose token ids match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across a word's leading space, or between a letter and a following
    comma or period. For these tokenizers, texts are split at those boundaries and each distinct
    piece is encoded once, which saves most of the work. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        n_ids = max(end_id, *vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if n_ids <= 2**16 else "<u4")
        self._end = self._packed([end_id])
        self._by_word = _supports_wordwise_encoding(tokenizer)
        self._cache = pa.RecordBatch.from_pylist([], _CACHE)

        # Byte-level tokens represent each byte as one character, so length equals byte count.
        self._token_bytes = np.zeros(n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._starts_word = np.ones(256, bool)
        self._starts_word[_SPACE_LEADS] = False
        self._ends_word = build_byte_lookup(",.")
        self._is_letter = build_byte_lookup(ascii_letters)
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._starts_word[token.content.encode()[0]] = False
            self._ends_word &= ~build_byte_lookup(token.content)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids followed by the end token, packed as ``dtype`` integers."""
        ids = (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_each(texts.to_pylist())
        )
        pa.default_memory_pool().release_unused()
        return [text_ids + self._end for text_ids in ids]

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & self._starts_word[data[1:]]
        is_boundary[np.maximum(offsets - 1, 0)] = False
        is_boundary[1:-1] |= self._is_letter[data[:-1]] & self._ends_word[data[1:]]
        is_boundary[offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        first_piece_indices = np.searchsorted(split_offsets, offsets)
        pieces = strings_from_bytes(data, split_offsets).dictionary_encode()
        ids, id_offsets = flatten_to_bytes(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return _split_at_offsets(ids.tobytes(), id_offsets[first_piece_indices])

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        """Look up the token ids of distinct pieces, encoding and caching any cache misses."""
        if self._cache.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            self._cache = self._cache.slice(0, len(self._cache) // 2)
        cache_indices = (
            pc.index_in(distinct_pieces, self._cache["piece"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_miss = cache_indices < 0
        is_word = self._is_spaced_word(distinct_pieces)
        cache_batches = [self._cache]
        n_cached = len(self._cache)
        for mask, encode in (
            (is_word, self._encode_words),
            (~is_word, self._encode_each),
        ):
            uncached = distinct_pieces.filter(is_miss & mask)
            cache_indices[is_miss & mask] = n_cached + np.arange(len(uncached))
            n_cached += len(uncached)
            for batch in slice_batches(
                [pa.record_batch({"text": uncached})], _BYTES_PER_CALL
            ):
                ids = encode(batch["text"].to_pylist())
                cache_batches.append(pa.record_batch([batch["text"], ids], _CACHE))
        self._cache = pa.concat_batches(cache_batches)
        return self._cache["ids"].take(cache_indices)

    def _is_spaced_word(self, pieces: pa.Array) -> np.ndarray:
        """Return a mask of space-prefixed words, which encode the same after any other piece."""
        data, offsets = flatten_to_bytes(pieces)
        first_byte, second_byte = (
            data.take(offsets[:-1] + i, mode="clip") for i in range(2)
        )
        return (
            (np.diff(offsets) > 1)
            & (first_byte == 0x20)
            & self._starts_word[second_byte]
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in concatenated chunks, then split the ids per word by byte offset."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        chunks = ["".join(words[start : start + _WORDS_PER_CALL]) for start in starts]
        ids = b"".join(self._encode_each(chunks))
        token_offsets = sizes_to_offsets(
            self._token_bytes[np.frombuffer(ids, self.dtype)]
        )
        _, word_offsets = flatten_to_bytes(pa.array(words, pa.large_string()))
        return _split_at_offsets(
            ids, np.searchsorted(token_offsets, word_offsets) * self.dtype.itemsize
        )

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [self._packed(encoding.ids) for encoding in encodings]

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> list[bytes]:
    return [
        data[start:stop]
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Check that per-word encoding matches full-text encoding and preserves the exact bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(" " in token.content for token in added_tokens)
    )
