"""Toxicity tests using synthetic toxic words: any word starting with ``blarg`` or ``snork``."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from barmill.llm import noisy_or, toxicity
from barmill.llm.sentences import split_sentences
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_corpus,
    generate_text,
)


def test_sentence_splitting_is_lossless():
    texts = ["One. Two!  3.5 is no end\nfour?", "", "é. ", "last."]
    sentences = split_sentences(pa.array(texts))
    assert list(
        zip(sentences.owners, sentences.starts, sentences.strings.to_pylist())
    ) == [
        (0, 0, "One. "),
        (0, 5, "Two! "),
        (0, 10, " 3.5 is no end\n"),
        (0, 25, "four?"),
        (2, 0, "é. "),
        (3, 0, "last."),
    ]


def test_model_trained_on_document_labels_locates_toxic_sentences(spark):
    rng = np.random.default_rng(0)
    toxic_sentences = {
        doc_id: f"{generate_text(doc_id, 1).strip(',.')} {stem}{rng.choice(SYLLABLES)} ba. "
        for doc_id, stem in zip(range(0, 800, 5), ["blarg", "“Snork"] * 80)
    }
    texts = [
        f"{generate_text(doc_id, 60)}\n{toxic_sentences.get(doc_id, '')}{generate_text(1000 + doc_id, 60)}"
        for doc_id in range(800)
    ]
    texts[-1] = generate_text(7, 20_000)
    docs_df = make_corpus(spark, texts + EDGE_CASE_TEXTS)
    label_rows = [(doc_id, int(doc_id in toxic_sentences)) for doc_id in range(600)] + [
        (0, 0),
        (1, None),
    ]
    model = toxicity.train(
        docs_df, spark.createDataFrame(label_rows, "doc_id long, toxic int")
    )
    actual = collect_by_id(
        toxicity.score(docs_df, model, min_sentence_score=0), "score", "offending"
    )

    assert len(actual) == len(texts + EDGE_CASE_TEXTS)
    for doc_id in range(600, len(actual)):
        score, sentences = actual[doc_id]
        non_toxic_prob = math.prod(1 - row.score for row in sentences) / (
            1 + math.exp(model.leak)
        )
        assert score == pytest.approx(1 - non_toxic_prob, abs=1e-9)
        assert (score >= 0.7) == (doc_id in toxic_sentences)
        flagged = [(row.start, row.sentence) for row in sentences if row.score >= 0.5]
        start = len(generate_text(doc_id, 60).encode()) + 1
        assert flagged == (
            [(start, toxic_sentences[doc_id])] if doc_id in toxic_sentences else []
        )


def make_labels_df(spark, flags):
    return spark.createDataFrame(
        list(enumerate(map(int, flags))), "doc_id long, toxic int"
    )


def test_toxic_near_duplicates_do_not_mask_other_toxic_words(spark):
    long_text = generate_text(0, 20_000)
    near_duplicates = [f"{long_text}\nsnork {index}." for index in range(40)]
    other_texts = [
        f"{generate_text(seed, 20)}\n{'blarg' * (seed % 10 == 0)} ba."
        for seed in range(1, 301)
    ]
    texts = near_duplicates + other_texts
    labels_df = make_labels_df(
        spark, ("snork" in text or "blarg" in text for text in texts)
    )
    model = toxicity.train(make_corpus(spark, texts), labels_df)
    scores = collect_by_id(
        toxicity.score(make_corpus(spark, ["blarg ba.", "ba."]), model), "score"
    )
    assert scores[0] >= 0.7 and scores[1] < 0.1


def test_distributed_training_matches_local_training(spark, monkeypatch):
    monkeypatch.setattr(noisy_or, "fit", partial(noisy_or.fit, n_steps=5))
    texts = [
        f"{generate_text(seed, 20)}\n{'blarg' * (seed % 5 == 0)} ba."
        for seed in range(100)
    ]
    docs_df = make_corpus(spark, texts + EDGE_CASE_TEXTS)
    labels_df = make_labels_df(
        spark, ("blarg" in (text or "") for text in texts + EDGE_CASE_TEXTS)
    )
    local = toxicity.train(docs_df, labels_df)
    distributed = toxicity.train(docs_df, labels_df, max_collected_occurrences=0)
    assert (
        len(local.features) and distributed.features.tolist() == local.features.tolist()
    )
    np.testing.assert_allclose(distributed.weights, local.weights, rtol=1e-9)
    assert (distributed.bias, distributed.leak) == pytest.approx(
        (local.bias, local.leak), rel=1e-9
    )
