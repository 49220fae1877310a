import math
from collections import Counter

import numpy as np
import pytest

from barmill.llm import language_model, maxent
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    lower_ascii,
    generate_text,
    words_of,
)

END = None


def tokens_of(text):
    return [*words_of(lower_ascii(text)), END]


@pytest.mark.parametrize("n_tokens", [2, 8, 9, 300])
def test_conditional_probabilities_sum_to_one(n_tokens):
    rng = np.random.default_rng(n_tokens)
    frequencies = rng.zipf(1.5, n_tokens)
    model = maxent.Model.unigram(frequencies, hash_bits=8)
    tokens = np.array([[1, 0, token] for token in range(n_tokens)]).ravel()
    positions = np.tile(range(3), n_tokens)
    untrained_probs = np.exp(model.log_probabilities(tokens, positions)[2::3])
    np.testing.assert_allclose(
        untrained_probs, frequencies / frequencies.sum(), rtol=1e-4
    )
    model.weights[:] = rng.normal(size=model.weights.shape)
    assert np.exp(
        model.log_probabilities(tokens, positions)[2::3]
    ).sum() == pytest.approx(1, abs=1e-5)


def test_only_skip_gram_feature_learns_non_adjacent_dependency():
    rng = np.random.default_rng(0)
    repeated = rng.integers(20, size=20_000)
    noise = rng.integers(20, 2000, size=20_000)
    tokens = np.column_stack((repeated, noise, repeated))
    positions = np.tile(range(3), 10_000)

    def held_out_loss(contexts):
        model = maxent.Model.unigram(np.bincount(tokens.ravel()) + 1, 16, contexts)
        for batch in np.split(tokens[:10_000], 50):
            model.learn(batch.ravel(), positions[:600])
        return -model.log_probabilities(tokens[10_000:].ravel(), positions)[2::3].mean()

    assert held_out_loss([(1,), (1, 2)]) > 2.5 and held_out_loss(maxent.CONTEXTS) < 1


@pytest.mark.parametrize("n_tokens", [5_000, 300_000])
def test_context_distinguishes_adjacent_token_ids_in_large_vocabulary(n_tokens):
    model = maxent.Model.unigram(np.ones(n_tokens, np.int64), hash_bits=16)
    original = np.array([100, 0, 200, 1])
    swapped = np.array([100, 1, 200, 0])
    positions = np.array([0, 1, 0, 1])
    for _ in range(50):
        model.learn(np.tile(original, 50), np.tile(positions, 50))
    log_ratios = model.log_probabilities(original, positions) - model.log_probabilities(
        swapped, positions
    )
    assert (log_ratios[1::2] > math.log(10)).all()


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(spark):
    def generate_document(seed):
        phrases = np.random.default_rng(seed).integers(30, size=20)
        return " ".join(
            [
                *(generate_text(phrase, 6) for phrase in phrases),
                generate_text(1000 + seed, 5).title(),
            ]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *map(generate_document, range(300)),
        *EDGE_CASE_TEXTS,
        "never seen",
    ]
    docs, n_training = make_corpus(spark, texts), 260
    model = language_model.train(
        docs.filter(docs["doc_id"] < n_training), max_frequent_words=400
    )
    assert 0 < len(model.frequent) <= 400
    actual = collect_by_id(
        language_model.score(docs, model), "n_tokens", "n_known", "base_score", "score"
    )

    counts = Counter(token for text in texts[:n_training] for token in tokens_of(text))
    assert model.n_tokens == counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert actual[doc_id][:3] == (
            len(tokens),
            n_known,
            pytest.approx(base_score, rel=1e-10),
        )
        assert -math.inf < actual[doc_id][3] < 0
    assert all(
        actual[doc_id][3] > 0.8 * actual[doc_id][2] for doc_id in range(n_training, 310)
    )


def test_distinguishes_rare_context_words(spark):
    texts = [f"cue{cue} {'odd' if cue % 2 else 'even'} " * 100 for cue in range(10)]
    model = language_model.train(
        make_corpus(spark, texts), max_frequent_words=2, n_updates=1
    )
    assert sorted(model.frequent.to_pylist()) == ["even", "odd"]
    eval_docs = make_corpus(spark, ["cue1 odd", "cue2 odd", "cue2 even", "cue1 even"])
    scores = collect_by_id(language_model.score(eval_docs, model), "score")
    assert scores[0] > scores[1] + 0.2 and scores[2] > scores[3] + 0.2


def test_weight_table_grows_with_corpus_size(spark, monkeypatch):
    # Lower the minimum table size so that growth is visible even with these small corpora.
    monkeypatch.setattr(language_model, "_LEAST_HASH_BITS", 1, raising=False)
    small, large = (
        language_model.train(make_corpus(spark, ["ba " * n_words]), n_updates=1).network
        for n_words in (1_000, 16_000)
    )
    assert large.weights.size == 4 * small.weights.size
    assert [language_model.choose_hash_bits(10**power) for power in (8, 10, 12)] == [
        19,
        23,
        26,
    ]
