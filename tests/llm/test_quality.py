import random

import numpy as np
import pytest

from kinledger.llm.attention import AttentionModel
from kinledger.llm.quality import PASSAGE_WORDS, fit_quality_model, score_quality
from tests.llm.corpus import (
    frame,
    random_words,
    keeps_clashing_columns,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.random((9, 4))
    counts = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])
    model = AttentionModel.fit(features, counts, labels, steps=5)

    def compute_loss():
        scores, _ = model.predict(features, counts)
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(features, counts, labels).items():
        step = 1e-6 * rng.standard_normal(gradient.shape)
        model.weights[name] += step
        loss_plus = compute_loss()
        model.weights[name] -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name
        model.weights[name] += step


def test_predictions_are_invariant_to_batching_and_passage_order():
    rng = np.random.default_rng(2)
    features = rng.random((9, 4))
    counts = np.array([1, 5, 3])
    model = AttentionModel.fit(features, counts, np.array([1.0, 0.0, 1.0]), steps=5)
    scores, attention = model.predict(features, counts)
    for score, weights, passages in zip(
        scores, np.split(attention, [1, 6]), np.split(features, [1, 6]), strict=True
    ):
        unbatched_scores, reversed_weights = model.predict(
            passages[::-1], np.array([len(passages)])
        )
        assert (unbatched_scores[0], *reversed_weights[::-1], 1) == pytest.approx(
            (score, *weights, weights.sum())
        )


def test_attention_identifies_corrupted_passage_in_held_out_documents(spark):
    # In every other document, replace one of the twelve passages with synthetic spam.
    rng = random.Random(1)
    rows = []
    corrupted_index_by_doc = {}
    for doc_id in range(400):
        passages = [random_words(rng, PASSAGE_WORDS) for _ in range(12)]
        if doc_id % 2:
            corrupted_index_by_doc[doc_id] = rng.randrange(12)
            passages[corrupted_index_by_doc[doc_id]] = [
                rng.choice([f"{word}$$$", "BUY!!"]) for word in passages[0]
            ]
        rows.append((doc_id, " ".join(sum(passages, []))))
    documents = frame(spark, rows)
    labels = frame(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(300)], LABELS_SCHEMA
    )
    model = fit_quality_model(documents, labels, max_documents=250, max_passages=2400)
    held_out = score_quality(documents.filter("doc_id >= 300"), model).collect()
    assert all(
        (row.score < 0.5) == (row.doc_id in corrupted_index_by_doc)
        and row.passages == 12
        for row in held_out
    )
    assert (
        sum(
            row.key_passage == corrupted_index_by_doc.get(row.doc_id)
            for row in held_out
        )
        >= 48
    )


def test_handles_edge_case_rows(cluster_spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a"),
        (3, "a"),
        (4, " \n"),
        (5, "é " * 320_000),
    ]
    documents = with_clashing_columns(
        frame(cluster_spark, rows), "score", "label", "draw"
    )
    labels = frame(
        cluster_spark,
        [(1, 1), (2, None), (None, 0), (3, 0), (3, 1), (5, 0), (99, 0)],
        LABELS_SCHEMA,
    )
    scored = (
        score_quality(documents, fit_quality_model(documents, labels, max_passages=99))
        .orderBy("doc_id")
        .collect()
    )
    assert keeps_clashing_columns(scored) and all(0 <= row.score <= 1 for row in scored)
    assert [row.passages for row in scored] == [1] * 6 + [10_000]
    assert [row.score for row in scored[:5]] == pytest.approx(
        [0.5, 1, 1, 0.5, 0.5], abs=0.02
    )


def test_score_defaults_to_one_half_without_labels(spark):
    documents = frame(spark, [(1, "some text")])
    model = fit_quality_model(documents, frame(spark, [], LABELS_SCHEMA))
    assert score_quality(documents, model).first().score == 0.5
    assert score_quality(frame(spark, []), model).collect() == []
