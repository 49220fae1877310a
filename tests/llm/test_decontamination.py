"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from barmill.llm import decontamination
from tests.llm.builders import EDGE_CASE_TEXTS, make_corpus, generate_text

PREAMBLE = "Answer the following question with one of the letters below."
BENCHMARK_ITEMS = [generate_text(seed, 14 + 9 * seed) for seed in range(6)]
BENCHMARK_ITEMS += [f"{PREAMBLE} {generate_text(seed, 12)}" for seed in range(6, 12)]
BENCHMARK_ITEMS += [
    "tick tock " * 10,
    "five words make one shingle",
    "too short",
    "",
    None,
    BENCHMARK_ITEMS[0].upper(),
]


def shingles_of(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [" ".join(words[start : start + 5]) for start in range(len(words) - 4)]


def brute_force(texts, radius):
    """Find expected matches by comparing every window of every text with every benchmark item."""
    first_ids = {
        tuple(shingles_of(item)): key
        for key, item in reversed(list(enumerate(BENCHMARK_ITEMS)))
    }
    items = {key: Counter(shingles) for shingles, key in first_ids.items() if shingles}
    doc_freq = Counter(shingle for counts in items.values() for shingle in counts)

    def tfidf_weights(counts):
        idf = [
            math.ceil(4 * math.log1p(len(items) / doc_freq.get(s, 1))) for s in counts
        ]
        return np.array(idf, int) * list(counts.values())

    def simhash_bits(counts):
        hashes = np.array(
            [xxhash.xxh64_intdigest(s.encode(), 42) for s in counts], np.uint64
        )
        return (
            tfidf_weights(counts)
            @ (2.0 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) - 1)
            > 0
        )

    matches = []
    for doc_id, shingles in enumerate(map(shingles_of, texts)):
        for item_id, item in items.items():
            candidates = []
            for start in range(max(len(shingles) - item.total(), 0) + 1):
                window = Counter(shingles[start : start + item.total()])
                if intersection := window & item:
                    similarity = (
                        tfidf_weights(intersection).sum()
                        / tfidf_weights(window | item).sum()
                    )
                    distance = (simhash_bits(window) != simhash_bits(item)).sum()
                    if similarity >= 0.8 and distance <= radius:
                        candidates.append(
                            (start, window.total() + 4, similarity, distance)
                        )
            if candidates:
                matches.append(
                    (doc_id, item_id, *max(candidates, key=lambda match: match[2]))
                )
    return sorted(matches)


@pytest.mark.parametrize("radius", [decontamination.HAMMING_RADIUS, 6])
def test_find_matches_agrees_with_brute_force(spark, radius):
    texts = [
        *EDGE_CASE_TEXTS,
        PREAMBLE,
        "tick tock " * 40,
        "tick tock " * 6,
        "too short",
        BENCHMARK_ITEMS[13],
    ]
    texts += [
        f"{generate_text(50, 3000)}\n{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[1]}\n{BENCHMARK_ITEMS[7]}"
    ]
    texts += [f"{PREAMBLE} {generate_text(51, 30)}"]
    for index, item in enumerate(BENCHMARK_ITEMS[:12]):
        words = item.split()
        edited = " ".join(
            [*words[: len(words) // 2], "changed", *words[len(words) // 2 + 1 :]]
        )
        texts += [" ".join(words[:-1]), generate_text(60 + index, 100)]
        for variant in (
            item,
            edited,
            "; ".join(words).upper(),
            " ".join(words[: len(words) // 2]),
        ):
            texts.append(
                f"{generate_text(80 + index, 1 + 7 * index)} ({variant}) {generate_text(99, 20)}"
            )
    benchmark_df = spark.createDataFrame(
        list(enumerate(BENCHMARK_ITEMS)), "item_id long, text string"
    )
    matches_df = decontamination.find_matches(
        make_corpus(spark, texts), benchmark_df, radius=radius
    )

    expected = brute_force(texts, radius)
    assert any(match[4] < 1 for match in expected) and len(expected) > 27
    assert sorted(matches_df.collect()) == expected
