"""Sentence splitting and word feature hashing for batches of texts."""

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barmill.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    build_byte_lookup,
    strings_from_bytes,
    flatten_to_bytes,
    concat_ranges,
    split_words,
)

MIN_STEM_BYTES = 3
MAX_STEM_BYTES = 12
_QUOTES_AND_DASHES = "“”„‘’«»‹›…–—¿¡"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Sentences:
    """The sentences of a batch, in order. They cover the full texts, so some contain no words.

    ``owners`` is each sentence's text index and ``starts`` is its byte offset in that text. The
    feature hashes for word id ``i`` are ``features[feature_bounds[i] : feature_bounds[i + 1]]``.
    """

    strings: pa.Array
    owners: np.ndarray
    starts: np.ndarray
    words: TokenizedTexts
    features: np.ndarray
    feature_bounds: np.ndarray

    def pairs(
        self, row_ids: np.ndarray, column_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct ``(row, column)`` coordinates of a sparse feature matrix.

        ``row_ids`` maps each word occurrence to a row, such as its sentence index. ``column_ids``
        maps each entry of ``features`` to a column, or to -1 to exclude it.
        """
        offsets = sizes_to_offsets(column_ids >= 0)[self.feature_bounds]
        feature_counts = np.diff(offsets)[self.words.ids]
        has_features = feature_counts > 0
        feature_counts = feature_counts[has_features]
        word_ids = self.words.ids[has_features]
        n_columns = column_ids.max(initial=0) + 1
        matched_columns = column_ids[column_ids >= 0][
            concat_ranges(offsets[word_ids], feature_counts)
        ]
        keys = np.sort(
            np.repeat(row_ids[has_features], feature_counts) * n_columns
            + matched_columns
        )
        return np.divmod(keys[np.diff(keys, prepend=-1) > 0], n_columns)


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences at each line feed and each space after ``.``, ``!`` or ``?``.

    Words are lowercased and stripped of punctuation. A word's features are the word itself and its
    stems (prefixes), so a model can generalise to inflected forms not seen in training.
    """
    data, text_bounds = flatten_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_boundary[2:] |= build_byte_lookup(".!?")[data[:-1]] & (data[1:] == ord(" "))
    is_boundary[text_bounds] = True
    sentence_bounds = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(text_bounds, sentence_bounds[:-1], "right") - 1

    punctuation_to_space = np.where(
        build_byte_lookup(punctuation), ord(" "), np.arange(256)
    ).astype(np.uint8)
    words = split_words(strings_from_bytes(punctuation_to_space[data], sentence_bounds))
    features = _hash_word_features(
        pc.utf8_lower(pc.utf8_trim(words.vocabulary, _QUOTES_AND_DASHES))
    )
    starts = sentence_bounds[:-1] - text_bounds[text_indices]
    return Sentences(
        strings_from_bytes(data, sentence_bounds),
        text_indices,
        starts,
        words,
        *features
    )


def _hash_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash all words and their prefixes using one cumulative sum of (position, byte) hashes."""
    data, word_bounds = flatten_to_bytes(words)
    starts = word_bounds[:-1]
    lengths = np.diff(word_bounds)
    byte_hashes = (256 * concat_ranges(1, lengths) + data).astype(np.uint64)
    for _ in range(2):
        byte_hashes *= _HASH_MULTIPLIER
        byte_hashes ^= byte_hashes >> np.uint64(31)
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(byte_hashes)))

    n_stems = np.maximum(
        np.minimum(lengths - 1, MAX_STEM_BYTES) - MIN_STEM_BYTES + 1, 0
    )
    feature_bounds = sizes_to_offsets(n_stems + 1)
    ends = concat_ranges(starts + MIN_STEM_BYTES, n_stems + 1)
    full_word_indices = feature_bounds[1:] - 1
    ends[full_word_indices] = word_bounds[1:]
    hashes = prefix_sums[ends] - np.repeat(prefix_sums[starts], n_stems + 1)
    hashes[full_word_indices] = ~hashes[full_word_indices]
    return hashes.view(np.int64), feature_bounds
