"""Per-document text statistics used by the quality rules and the quality classifier."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barmill.llm.batches import (
    slice_batches,
    build_byte_lookup,
    count_words,
    flatten_to_bytes,
    split_lines,
    split_words,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
SHORT_WORD_CHARS = 3

STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text has twice or more",
    "n_lines": "lines that have a word",
    "n_distinct_words": "different words",
    "n_stutters": "words that equal the word before them",
    "n_short_words": "words of at most SHORT_WORD_CHARS code points",
    "n_symbol_words": "words with a symbol",
    "n_shouted_words": "words of several characters whose letters are all capitals",
    "n_letterless_words": "words without a letter",
    "n_punctuated_words": "words with anything but letters",
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with the ``STATISTICS`` columns."""

    def append_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            counts = compute_statistics(batch["text"])
            result = batch.drop_columns("text")
            for name in STATISTICS:
                result = result.append_column(
                    name, pa.array(counts[name].astype(np.int64))
                )
            yield result

    stat_fields = [StructField(name, LongType()) for name in STATISTICS]
    return docs.mapInArrow(
        append_statistics, StructType([*docs.drop("text").schema, *stat_fields])
    )


def share(numerator: str, denominator: str = "n_words") -> Column:
    """Return the ratio of two statistics, or 0 when both are zero."""
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for a batch of texts."""
    words = split_words(texts)
    lines = split_lines(texts)
    vocabulary = words.vocabulary
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    symbol_counts = _count_symbols(vocabulary)
    has_word = (count_words(lines.vocabulary) > 0)[lines.ids]
    doc_word_codes = _factorize_pairs(words.owners, words.ids)
    is_new_line = _is_first_occurrence(_factorize_pairs(lines.owners, lines.ids))

    has_non_alpha = ~np.asarray(pc.utf8_is_alpha(vocabulary))
    has_no_letters = has_non_alpha.copy()
    has_letter = pc.match_substring_regex(vocabulary.filter(has_non_alpha), r"\pL")
    has_no_letters[has_non_alpha] = ~np.asarray(has_letter)
    return {
        "n_words": words.count(),
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(symbol_counts),
        "n_dup_lines": lines.count(has_word & ~is_new_line),
        "n_repeat_words": words.count(_is_in_repeated_window(doc_word_codes)),
        "n_lines": lines.count(has_word),
        "n_distinct_words": words.count(_is_first_occurrence(doc_word_codes)),
        "n_stutters": words.count(np.diff(doc_word_codes, prepend=-1) == 0),
        "n_short_words": words.total(word_lengths <= SHORT_WORD_CHARS),
        "n_symbol_words": words.total(symbol_counts > 0),
        "n_shouted_words": words.total(
            np.asarray(pc.utf8_is_upper(vocabulary)) & (word_lengths > 1)
        ),
        "n_letterless_words": words.total(has_no_letters),
        "n_punctuated_words": words.total(has_non_alpha),
    }


def _count_symbols(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(words)
    return np.diff(
        np.searchsorted(np.flatnonzero(build_byte_lookup(SYMBOLS)[data]), offsets)
    )


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a code to each distinct pair of 31-bit integers, in order of first occurrence."""
    return pd.factorize(left * (right.max(initial=0) + 1) + right)[0]


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _is_in_repeated_window(doc_word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.

    Prefix doubling gives each n-gram a collision-free code. Documents share no word codes, so
    n-grams never match across documents.
    """
    codes, width = doc_word_codes, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        codes = _factorize_pairs(codes[:-step], codes[step:])
        width = width + step
    is_repeated = np.bincount(codes)[codes] > 1
    is_covered = np.zeros(len(doc_word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[offset : offset + len(codes)] |= is_repeated
    return is_covered
