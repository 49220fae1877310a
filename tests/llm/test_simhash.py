from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from barmill.llm import hamming_search, simhash
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    lower_ascii,
    generate_text,
    words_of,
)


def fingerprint(text):
    words = words_of(lower_ascii(text))
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in starts
    ]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(bits))


def find_pairs_within_radius(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    return set(zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= radius)))


def label_connected_components(n_nodes, edges):
    src, dst = np.array(list(edges), int).reshape(-1, 2).T
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        min_labels = np.minimum(labels[src], labels[dst])
        np.minimum.at(labels, src, min_labels)
        np.minimum.at(labels, dst, min_labels)
    return labels.tolist()


def test_near_duplicate_groups_match_brute_force(spark):
    original = generate_text(0, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A B C D",
        generate_text(1, 20_000),
    ]
    texts += [f"{original} {generate_text(seed, 1 + seed)}" for seed in range(40)]
    fingerprints = list(map(fingerprint, texts))
    expected = label_connected_components(
        len(texts), find_pairs_within_radius(fingerprints, 2)
    )
    assert len(set(expected)) < len(set(fingerprints))

    groups_df = simhash.find_near_duplicate_groups(make_corpus(spark, texts))
    actual = collect_by_id(groups_df, "fingerprint", "component_id")
    unsigned = {
        doc_id: (value % 2**64, group) for doc_id, (value, group) in actual.items()
    }
    assert unsigned == dict(enumerate(zip(fingerprints, expected)))


@pytest.mark.parametrize(
    ("radius", "crowded_cost"), [(2, None), (2, 60), (3, 400), (1, None)]
)
def test_spanning_edges_connect_all_pairs_within_radius(spark, radius, crowded_cost):
    rng = np.random.default_rng(radius)
    centres = rng.integers(2**64, size=200, dtype=np.uint64)
    # Skew the data: half of the fingerprints cluster around one centre.
    values = np.concatenate((np.repeat(centres, 6), np.repeat(centres[:1], 1200)))
    for _ in range(4):
        flip_masks = np.uint64(1) << rng.integers(64, size=len(values), dtype=np.uint64)
        values ^= flip_masks * (rng.random(len(values)) < 0.6)
    values = np.unique(values)
    table = pa.table({"node": range(len(values)), "fingerprint": values.view(np.int64)})
    nodes_df = spark.createDataFrame(table)
    edges = set(
        hamming_search.find_spanning_edges(
            nodes_df, radius, crowded_cost=crowded_cost
        ).collect()
    )
    expected = find_pairs_within_radius(values, radius)
    assert edges <= expected
    assert label_connected_components(len(values), edges) == label_connected_components(
        len(values), expected
    )


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 200, 5)).cumsum(axis=2)
    thresholds, totals = hamming_search.allocate_thresholds(costs)
    feasible = [
        choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 3 - 3 + 1
    ]
    for query, chosen in enumerate(thresholds):
        cost_by_choice = {
            choice: costs[range(3), query, np.add(choice, 1)].sum()
            for choice in feasible
        }
        assert tuple(chosen) == min(cost_by_choice, key=cost_by_choice.get)
        assert totals[query] == pytest.approx(min(cost_by_choice.values()))


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(12) % 3
    correlations = np.where(group_ids[:, None] == group_ids, -0.8, 0.1)
    groups = hamming_search.group_correlated_bits(correlations, 3)
    assert sorted(groups) == [[0, 3, 6, 9], [1, 4, 7, 10], [2, 5, 8, 11]]
