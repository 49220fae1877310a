from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm import (
    additive_model,
    quality_classifier,
    quality_rules,
    robust_covariance,
)
from barmill.llm.text_statistics import compute_statistics
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    words_of,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def base_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def junk(seed):
    """Generate low-quality text: all caps, pipe-delimited menus or runs of symbols."""
    words = words_of(generate_text(seed, 120))
    return ["!! ".join(words).upper(), " | ".join(words), "### ".join(words)][seed % 3]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("a é#\n\r\x0b", max_size=60) | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
    )
)
def test_statistics_match_reference_implementation(texts):
    actual = compute_statistics(pa.array(["ahead of the slice", *texts])[1:])
    assert list(zip(*(actual[name] for name in BASE_METRIC_COLUMNS))) == list(
        map(base_statistics, texts)
    )


def test_outliers_are_detected_per_language_and_source(spark):
    fillers = " ".join(
        f"w{first}{second}" for first in "abcde" for second in "abcdefgh"
    )
    boundary_text = f"a b c d e {fillers} a b c d e"
    texts = [generate_text(seed, 150) for seed in range(60)] + [
        junk(seed) for seed in range(15)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        boundary_text,
        boundary_text.replace("waa ", ""),
        generate_text(1, 10),
        generate_text(1, 9),
    ]
    rows = [{"text": text, "lang": "en", "source": "web"} for text in texts]
    # In this source, pipe-delimited text is typical and prose is the outlier.
    rows += [{"text": junk(3 * seed + 1), "lang": "en"} for seed in range(40)]
    rows += [
        {"text": generate_text(0, 150), "lang": "en"},
        {"text": generate_text(0, 30_000), "source": "lone"},
    ]
    result_df = quality_rules.evaluate_documents(make_corpus(spark, rows))
    actual = collect_by_id(result_df, *BASE_METRIC_COLUMNS, "base_failed", "kept")

    for doc_id, row in enumerate(rows):
        n_words, *_, n_repeats = expected = base_statistics(row["text"])
        assert actual[doc_id][:-1] == (
            *expected,
            n_words < 10 or 100 * n_repeats > 20 * n_words,
        )
    accepted_ids = {doc_id for doc_id, row in actual.items() if row[-1]}
    assert accepted_ids == {*range(60), 84, 86, *range(88, 128), 129}


def test_robust_covariance_ignores_outliers_and_matches_inlier_statistics(spark):
    rng = np.random.default_rng(0)
    true_cov = np.array([[400.0, 300.0], [300.0, 900.0]])
    inliers = rng.multivariate_normal([100, -50], true_cov, 6000)
    vectors = np.vstack((inliers, rng.normal([300, -300], 5, (3000, 2))))
    table = pa.table({"id": range(9001), "group": ["mixed"] * 9000 + ["single"]})
    df = spark.createDataFrame(table.append_column("vector", [[*vectors, [1.0, 2.0]]]))
    estimates_df = robust_covariance.fit(df, n_dims=2)
    actual = collect_by_id(estimates_df, "centre", "whitening", "settled", key="group")
    assert actual["single"] == (
        pytest.approx([1, 2]),
        pytest.approx([1, 0, 0, 1]),
        True,
    )

    centre = np.array(actual["mixed"][0])
    whitening = np.reshape(actual["mixed"][1], (2, 2))
    distances = np.linalg.norm((vectors - centre) @ whitening.T, axis=1)
    support_indices = np.argsort(distances)[:5400]
    assert support_indices.max() < 6000
    np.testing.assert_allclose(centre, vectors[support_indices].mean(axis=0), atol=1)
    fitted_cov = np.linalg.inv(whitening.T @ whitening)
    np.testing.assert_allclose(
        fitted_cov / fitted_cov[0, 0], true_cov / true_cov[0, 0], rtol=0.1
    )
    actual_distances = collect_by_id(
        robust_covariance.with_distance(df, estimates_df, 2), "distance", key="id"
    )
    np.testing.assert_allclose(
        [actual_distances[key] for key in range(9000)], distances
    )


def test_chi_squared_quantiles():
    assert robust_covariance.chi_squared_quantile(0.95, 1) == pytest.approx(3.841459)
    assert robust_covariance.chi_squared_quantile(0.999, 7) == pytest.approx(24.321886)


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(1).uniform(-1, 1, (6000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def fit_and_evaluate(n_pairs):
        model = additive_model.fit(
            features[:4000], labels[:4000], n_pairs=n_pairs, max_cycles=40
        )
        return model, np.mean(
            (model.probabilities(features[4000:]) > 0.5) == labels[4000:]
        )

    (_, baseline_accuracy), (model, pairwise_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert list(model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert baseline_accuracy < 0.6 and pairwise_accuracy > 0.97


def test_classifier_separates_unseen_low_quality_text_from_prose(spark):
    texts = [
        junk(seed) if seed % 4 == 0 else generate_text(seed, 120) for seed in range(400)
    ]
    docs = make_corpus(spark, texts + EDGE_CASE_TEXTS)
    rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    rows += [(1, 0), (2, None), (None, 1), (9999, 0)]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    model = quality_classifier.train(docs, labels_df, max_training_rows=200)
    scores = collect_by_id(quality_classifier.score(docs, model), "score")
    assert all(
        (scores[doc_id] >= 0.7) == (doc_id % 4 > 0) for doc_id in range(300, 400)
    )
    assert len(scores) == 400 + len(EDGE_CASE_TEXTS) and all(
        0 <= s <= 1 for s in scores.values()
    )
