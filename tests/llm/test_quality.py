from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from shelfcheck.llm import quality
from shelfcheck.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    fit_quality_model,
    hashed_ngrams,
    score_quality,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    value_counts,
    make_documents_df,
    generate_text,
)

FAST_TRAINING = TrainingConfig(steps=1500)


def junk(seed: int) -> str:
    """Generate synthetic spam from uppercase, pipe-delimited or repeated words."""
    words = generate_text(seed).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:4] * 15)),
    ][seed % 3]


def example(number: int) -> tuple[int, str]:
    return number, generate_text(number) if number % 4 else junk(number)


def make_labels_df(spark, doc_ids, *extra_rows):
    return spark.createDataFrame(
        [*((n, int(n % 4 > 0)) for n in doc_ids), *extra_rows],
        "doc_id long, quality int",
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        make_documents_df(spark, map(example, range(200))),
        make_labels_df(spark, range(200)),
        training=FAST_TRAINING,
    )


def test_drops_spam_and_keeps_prose_in_held_out_data(spark, model):
    filtered_df = drop_low_quality(
        make_documents_df(spark, map(example, range(200, 400))), model, 0.3
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id in range(200, 400) if doc_id % 4
    ]


def test_score_matches_softmax_classifier_on_mean_embedding(odd_docs, model):
    scored = score_quality(odd_docs.withColumn("score", odd_docs.text), model)
    for text, score in value_counts(scored, "text", "score"):
        buckets = np.concatenate(
            [np.empty(0, int), *hashed_ngrams(text or "", FAST_TRAINING)]
        )
        mean_embedding = model.vectors[buckets].sum(axis=0, dtype=float) / max(
            len(buckets), 1
        )
        exp_logits = np.exp(model.weights @ mean_embedding + model.biases)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)
    assert_extra_columns_preserved(scored)


def test_scoring_does_not_truncate_long_text(spark, model):
    prefix = generate_text(1, 12_000)
    docs = make_documents_df(
        spark, [(1, prefix), (2, " ".join([prefix, *map(junk, range(0, 6000, 3))]))]
    )
    assert [row.doc_id for row in drop_low_quality(docs, model, 0.3).collect()] == [1]


def test_duplicate_and_invalid_labels_do_not_affect_model(spark, model):
    docs = make_documents_df(
        spark, [*map(example, range(204)), *map(example, range(50)), (None, "no id")]
    )
    labels = make_labels_df(
        spark,
        [*range(200), 7, 7],
        (None, 1),
        (200, None),
        (201, 5),
        (202, 0),
        (202, 1),
        (999, 1),
    )
    assert (
        fit_quality_model(docs, labels, training=FAST_TRAINING).vectors == model.vectors
    ).all()


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    sampled_texts = []
    monkeypatch.setattr(
        quality, "_descend", lambda texts, *_: sampled_texts.extend(texts)
    )
    docs = make_documents_df(spark, map(example, range(100)))
    labels = make_labels_df(spark, range(100))
    fit_quality_model(docs, labels, training=replace(FAST_TRAINING, max_examples=30))
    assert len(sampled_texts) == 30
    sampled_texts.clear()
    fit_quality_model(
        docs, labels, training=replace(FAST_TRAINING, max_sample_bytes=4000)
    )
    assert 3000 < len(b"".join(sampled_texts)) <= 4000


def test_trains_on_edge_case_rows(spark, odd_docs):
    fitted_model = fit_quality_model(
        odd_docs,
        make_labels_df(spark, range(30)),
        training=replace(FAST_TRAINING, steps=100),
    )
    assert all(
        0 <= score <= 1
        for (score,) in value_counts(score_quality(odd_docs, fitted_model), "score")
    )


def test_empty_training_set_gives_neutral_scores(spark, odd_docs, no_docs):
    untrained_model = fit_quality_model(no_docs, make_labels_df(spark, []))
    assert set(value_counts(score_quality(odd_docs, untrained_model), "score")) == {
        (0.5,)
    }
    assert score_quality(no_docs, untrained_model).collect() == []
