from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from barmill.llm import mixing
from barmill.llm.queries import repeating_weights
from barmill.runtime import session_settings
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    words_of,
)


@pytest.mark.parametrize(
    ("caps", "weights", "targets"),
    [
        ([300, 300, 300], [5, 2, 1], [50, 20, 10]),
        ([20, 300, 300], [5, 2, 1], [20, 40, 20]),
        ([20, 30, 300], [5, 2, 1], [20, 30, 30]),
        ([0, 30, 300], [5, 2, 0], [0, 30, 0]),
    ],
)
def test_excess_over_cap_is_redistributed(caps, weights, targets):
    assert mixing.allocate_capped_targets(caps, weights, Fraction(80)) == targets


def test_shard_quotas_sum_exactly_and_follow_hypergeometric_distribution():
    quotas, n_shards = np.array([40, 0, 21, 9]), 7
    draws = []
    for seed in range(500):
        allocations = [
            mixing.compute_shard_quotas(quotas, shard, n_shards, seed)
            for shard in range(n_shards)
        ]
        offsets, shard_quotas = zip(*allocations)
        np.testing.assert_array_equal(
            np.cumsum(shard_quotas, axis=0) - shard_quotas, offsets
        )
        draws.append(shard_quotas)
    assert (np.sum(draws, axis=1) == quotas).all() and (
        np.sum(draws, axis=2) == 10
    ).all()
    proportions = quotas / 70
    np.testing.assert_allclose(
        np.mean(draws, axis=0), [10 * proportions] * n_shards, atol=0.2
    )
    variances = 10 * proportions * (1 - proportions) * 60 / 69
    np.testing.assert_allclose(np.var(draws, axis=(0, 1)), variances, rtol=0.07)


def test_each_block_is_assigned_exactly_once(spark):
    quotas = np.array([300, 1, 0, 64, 17])
    assignments = mixing.assign_blocks_to_shards(
        spark, quotas, n_shards=5, seed=3
    ).toPandas()
    blocks = [
        (stream, block) for stream, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(zip(assignments["stream"], assignments["block"])) == blocks
    for _, shard in assignments.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard))) and len(shard) in (
            76,
            77,
        )
    correlations = assignments[assignments["stream"] == 0][
        ["block", "shard", "slot"]
    ].corr()["block"]
    assert correlations[["shard", "slot"]].abs().max() < 0.2


def test_mix_meets_source_targets(spark):
    rows = [
        {"text": generate_text(seed, 5 + seed % 40), "source": "hot"}
        for seed in range(150)
    ]
    rows += [{"text": generate_text(seed, 30), "source": "Small"} for seed in range(3)]
    rows += [
        {"text": text, "source": None}
        for text in [*EDGE_CASE_TEXTS, generate_text(1, 700)]
    ]
    rows += [{"text": "", "source": "wordless"}]
    docs = make_corpus(spark, rows)
    sizes = [len(words_of(row["text"])) for row in rows]
    mix = mixing.plan_mix(docs, repeating_weights, block_words=16, blocks_per_shard=20)

    # Weights in code point order: Small 5, hot 2, wordless 1, null 5. All but hot are capped.
    null_source_target = 3 * sum(sizes[153:])
    targets = {
        "Small": 270,
        "wordless": 0,
        None: null_source_target,
        "hot": sum(sizes) - 270 - null_source_target,
    }
    assert collect_by_id(mix.documents, "size", "target") == {
        doc_id: (sizes[doc_id], targets[row["source"]])
        for doc_id, row in enumerate(rows)
    }
    spans = mix.pieces.collect()
    words = [
        (s.doc_id, s.first_word + n, s.epoch) for s in spans for n in range(s.n_words)
    ]
    assert len(set(words)) == len(words)
    assert all(0 <= word < sizes[doc_id] and epoch < 3 for doc_id, word, epoch in words)
    assert Counter(rows[doc_id]["source"] for doc_id, _, _ in words) == Counter(targets)

    sampled_word_counts = Counter()
    for row in mixing.apply_mix(docs, mix).collect():
        assert row.text == rows[row.doc_id]["text"]
        sampled_word_counts[row.source] += sizes[row.doc_id]
    assert all(
        abs(sampled_word_counts[source] - target) <= 22
        for source, target in targets.items()
    )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        mix_kwargs = {"block_words": 16, "blocks_per_shard": 20}
        coalesced_mix = mixing.plan_mix(
            docs.coalesce(1), repeating_weights, **mix_kwargs
        )
        assert sorted(coalesced_mix.pieces.collect()) == sorted(spans)
