"""Tests for the quality classifier. Low-quality examples are deliberately corrupted synthetic prose."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from revmart.llm.quality import (
    STATISTICS,
    FourierFeatures,
    QualityClassifier,
    document_statistics,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns

CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text[:12] * 60,
]


def make_examples(seed, count, wrong_labels=0.0):
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(30, 200)) for _ in range(count)]
    rows = [
        (text, 1) if i % 2 else (rng.choice(CORRUPTIONS)(text), 0)
        for i, text in enumerate(texts)
    ]
    return [(text, label ^ (rng.random() < wrong_labels)) for text, label in rows]


@pytest.fixture(scope="module")
def fit(frame):
    def build_score_column(rows, partitions=2):
        train_df = with_conflicting_columns(
            frame("text string, label int", rows).repartition(partitions)
        )
        classifier = QualityClassifier.fit(
            train_df.withColumn("statistics", document_statistics("text"))
        )
        return classifier.score(document_statistics("text"))

    return build_score_column


def test_document_statistics_match_hand_computed_values(evaluate):
    actual, *empty_stats = evaluate(
        document_statistics("text"), ["Ab, 7#.\n\nxy\nxy", None, ""]
    )
    log_lengths = [math.log1p(4), math.log1p(14 / 4), math.log1p(4 / 3)]
    char_fractions = [count / 14 for count in (1, 5, 1, 4, 1, 1, 1)]
    assert actual == pytest.approx([*log_lengths, 3 / 4, 2 / 4, 2 / 3, *char_fractions])
    assert empty_stats == [[0] * len(STATISTICS)] * 2


def test_fourier_features_approximate_a_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0).of(
        pa.array(points.tolist())
    )[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


@pytest.mark.usefixtures("many_tasks")
def test_classifies_unseen_documents_regardless_of_training_partitioning(fit, evaluate):
    rows = [
        *make_examples(1, 300),
        *((text, 0) for text in EDGE_CASE_TEXTS),
        ("unlabelled", None),
        ("mislabelled", 7),
    ]
    texts, labels = zip(*make_examples(2, 200))
    texts = [*texts, *EDGE_CASE_TEXTS, prose(random.Random(3), 50_000)]
    scores = np.array(evaluate(fit(rows), texts))
    assert ((scores[:200] >= 0.5) == labels).mean() >= 0.98
    assert 0 <= scores.min() and scores.max() <= 1
    assert evaluate(fit(rows[::-1], partitions=3), texts) == pytest.approx(
        scores, abs=1e-6
    )


def test_scores_match_reference_ridge_with_leave_one_out_calibration(frame, evaluate):
    texts, labels = zip(*make_examples(6, 150, wrong_labels=0.25))
    statistics, labels = evaluate(document_statistics("text"), texts), np.array(
        labels[:100]
    )
    train_df = frame(
        "statistics array<double>, label int", list(zip(statistics, labels.tolist()))
    )
    classifier = QualityClassifier.fit(train_df, waves=32)
    bandwidths = 4 * np.maximum(np.std(statistics[:100], axis=0), 0.01)
    features = FourierFeatures.draw(bandwidths, 32, seed=0).of(pa.array(statistics))

    def fit_ridge(idx):
        return np.linalg.solve(
            features[idx].T @ features[idx] + 0.1 * np.eye(33),
            features[idx].T @ labels[idx],
        )

    loo_scores = np.array(
        [
            features[row] @ fit_ridge(np.delete(np.arange(100), row))
            for row in range(100)
        ]
    ).round(3)
    knots = np.unique(loo_scores)
    # Max-min formula for isotonic regression: of the intervals containing a knot, max over starts of the min mean.
    means = [
        [
            labels[(low <= loo_scores) & (loo_scores <= max(low, high))].mean()
            for high in knots
        ]
        for low in knots
    ]
    isotonic_fit = [
        np.array(means)[: i + 1, i:].min(axis=1).max() for i in range(len(knots))
    ]
    expected = np.interp(features @ fit_ridge(np.arange(100)), knots, isotonic_fit)
    assert evaluate(
        classifier.score(document_statistics("text")), texts
    ) == pytest.approx(expected, abs=1e-6)


def test_scores_are_calibrated_when_labels_are_noisy(fit, evaluate):
    texts, labels = map(np.array, zip(*make_examples(5, 400)))
    scores = np.array(
        evaluate(fit(make_examples(4, 2000, wrong_labels=0.2)), texts.tolist())
    )
    assert [scores[labels == label].mean() for label in (0, 1)] == pytest.approx(
        [0.2, 0.8], abs=0.04
    )


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([("same", 1)] * 3, 1), ([(None, 0)], 0)]
)
def test_score_is_constant_for_empty_or_single_class_training_data(
    fit, evaluate, rows, score
):
    score_col = fit(rows)
    assert evaluate(score_col, [None, "some words"]) == [score] * 2
    assert evaluate(score_col, []) == []
