import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm.suffix_buckets import multikey_quicksort
from barmill.llm.suffix_dedup import remove_repeated_spans
from barmill.runtime import session_settings
from tests.compare import get_query_plan
from tests.costs import measured
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
)


def brute_force_dedup(texts, min_bytes):
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                is_duplicate[start : start + min_bytes] = True
            seen.add(window)
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        deduplicated = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        results[doc_id] = (len(data), list(map(tuple, spans.tolist())), deduplicated)
    return results


def assert_matches_brute_force(spark, texts, min_bytes, bucket_bytes):
    result_df = remove_repeated_spans(
        make_corpus(spark, texts), min_bytes=min_bytes, bucket_bytes=bucket_bytes
    )
    assert collect_by_id(result_df, "n_bytes", "spans", "kept") == brute_force_dedup(
        texts, min_bytes
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2**63, 2**64 - 1]), min_size=3, max_size=3)
    )
)
def test_multikey_quicksort_orders_rows(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert sorted(order) == list(range(len(rows)))
    assert [rows[index] for index in order] == sorted(rows)


def test_duplicates_periodic_text_and_min_length_boundary(spark):
    passage = generate_text(0, 80).encode("ascii", "ignore").decode()
    long_text = generate_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        "\0" * 250,
        "é" * 49 + "è",
        "é" * 51,
    ]
    texts += [f"<{length}{passage[:length]}>" for length in (99, 100, 101)]
    texts += [passage[:60], passage[60:120], passage[100:200] + passage[:100]]
    texts += [long_text + long_text[5000:90_000], "abcdefg" * 30_000]
    assert_matches_brute_force(spark, texts, 100, bucket_bytes=100_000)


def test_frequent_passages_that_span_many_buckets(spark):
    rng = np.random.default_rng(2)
    line = generate_text(0, 10)
    passage = generate_text(1, 60)
    contexts = [generate_text(seed, 2 + seed % 9) for seed in range(2, 14)]
    texts = [
        "".join(
            (
                generate_text(seed, 4),
                *rng.choice(contexts, 2),
                frequent_text,
                *rng.choice(contexts, 2),
            )
        )
        for seed in range(100, 400)
        for frequent_text in (line, passage)
    ]
    assert_matches_brute_force(spark, texts + [passage] * 300, 100, bucket_bytes=2500)


@pytest.mark.parametrize("length", [8, 13, 64])
def test_binary_alphabet_matches_brute_force(spark, length):
    rng = np.random.default_rng(length)
    probability = 0.5 if length < 20 else 0.04
    sizes = rng.integers(200, size=80)
    texts = [
        "".join("\0a"[int(draw < probability)] for draw in rng.random(size))
        for size in sizes
    ]
    assert_matches_brute_force(spark, texts, length, bucket_bytes=200)


def test_unique_suffixes_are_pruned_before_shuffle(spark, tmp_path):
    texts = [generate_text(seed, 2000) for seed in [*range(100), 0]]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "docs"))
    with measured(spark) as metrics:
        spans = collect_by_id(
            remove_repeated_spans(spark.read.parquet(str(tmp_path / "docs"))), "spans"
        )
    assert spans == {
        **dict.fromkeys(range(100), []),
        100: [(0, len(texts[0].encode()))],
    }
    assert metrics.shuffled_bytes < sum(map(len, texts)) / 2


def test_span_removal_avoids_sort_and_python_round_trip(spark, monkeypatch):
    monkeypatch.setattr("barmill.llm.suffix_dedup.BROADCAST_BYTES", 0)
    texts = [
        generate_text(0, 30).join(generate_text(seed, 90) for seed in range(1, 30)),
        generate_text(30, 90),
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = remove_repeated_spans(make_corpus(spark, texts))
        assert "Sort" not in get_query_plan(
            result_df
        ) and "MapInArrow" not in get_query_plan(result_df)
        assert collect_by_id(
            result_df, "n_bytes", "spans", "kept"
        ) == brute_force_dedup(texts, 100)
