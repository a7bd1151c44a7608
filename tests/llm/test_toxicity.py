"""Tests for the toxicity classifier. The insults used here are made-up nonsense words."""

import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from revmart.llm import toxicity
from revmart.llm.toxicity import HASH_BITS, NGRAM_SIZES, WINDOW_SIZE, ToxicityClassifier
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TEXT_SCHEMA,
    insert_insults,
    ngram_hash,
    prose,
    with_conflicting_columns,
)
from tests.query_plans import final_plan

LABEL_SCHEMA = "doc_id long, label int"


def make_examples(seed, count):
    rng = random.Random(seed)
    texts = [
        prose(rng, rng.randint(5, 300), rng.choice(list(SYLLABLES)))
        for _ in range(count)
    ]
    return [
        (insert_insults(rng, text), 1) if i % 5 == 0 else (text, 0)
        for i, text in enumerate(texts)
    ]


def reference_ngram_strengths(text):
    """Yield the saturated term frequency of each n-gram hash bucket, one Counter per window."""
    starts = [
        *range(0, len(text) - WINDOW_SIZE, WINDOW_SIZE // 2),
        max(len(text) - WINDOW_SIZE, 0),
    ]
    for padded in (
        f"     {text[start : start + WINDOW_SIZE].lower()}     " for start in starts
    ):
        ngrams = Counter(
            padded[pos : pos + size]
            for size in NGRAM_SIZES
            for pos in range(len(padded) - size + 1)
        )
        counts = Counter()
        for ngram in filter(str.strip, ngrams):
            counts[ngram_hash(ngram, HASH_BITS)] += ngrams[ngram]
        yield Counter(
            {
                bucket: n / (n + 2 + math.sqrt(len(padded) / 1000))
                for bucket, n in counts.items()
            }
        )


@pytest.fixture(scope="module")
def classifier(frame):
    texts, labels = zip(
        *make_examples(1, 300), *((text, 0) for text in EDGE_CASE_TEXTS)
    )
    docs_df = frame(
        TEXT_SCHEMA,
        [
            *enumerate(texts),
            (0, texts[0]),
            (None, "no id"),
            (900, INSULTS[0]),
            (901, "unlabelled"),
        ],
    )
    labels_df = frame(
        LABEL_SCHEMA,
        [*enumerate(labels), (0, 1), (None, 1), (900, None), (1, 7), (999, 1)],
    )
    return ToxicityClassifier.fit(
        with_conflicting_columns(docs_df), labels_df, max_examples=250
    )


def test_accuracy_on_unseen_texts(evaluate, classifier):
    texts, labels = zip(*make_examples(2, 300))
    scores = np.array(evaluate(classifier.score("text"), texts))
    assert ((scores >= 0.5) == labels).mean() >= 0.99


def test_insults_have_large_log_count_ratios(classifier):
    _, features, _ = classifier.features.of(pa.array(INSULTS))
    assert len(features) > 20 and classifier.features.ratios[features].mean() > 2.5


def test_detects_uppercase_insults_at_end_of_long_text(evaluate, classifier):
    long_text = prose(random.Random(3), 40_000)
    clean_score, toxic_score = evaluate(
        classifier.score("text"),
        [long_text, long_text + " ".join(INSULTS * 20).upper()],
    )
    assert clean_score < 0.5 < toxic_score


def test_model_is_optimal_on_reference_features_and_uses_max_window_score(
    frame, evaluate
):
    rng = random.Random(4)
    texts, labels = zip(
        *make_examples(4, 60),
        (prose(rng, 7000), 0),
        (prose(rng, 4000) + insert_insults(rng, "a b"), 1),
    )
    with mock.patch.object(
        toxicity, "materialize", wraps=toxicity.materialize
    ) as materialize_spy:
        model = ToxicityClassifier.fit(
            frame(TEXT_SCHEMA, list(enumerate(texts))),
            frame(LABEL_SCHEMA, list(enumerate(labels))),
        )
    assert not any(
        "BatchEvalPython" in final_plan(call.args[0])
        for call in materialize_spy.call_args_list
    )

    windows_by_doc = [list(reference_ngram_strengths(text)) for text in texts]
    class_counts = (Counter(), Counter())
    for windows, label in zip(windows_by_doc, labels):
        for window in windows:
            class_counts[label].update(
                {bucket: strength / len(windows) for bucket, strength in window.items()}
            )
    buckets = model.features.buckets.tolist()
    smoothing = 0.25 * len(class_counts[0] | class_counts[1])
    p_clean, p_toxic = (
        np.array([counts[b] + 0.25 for b in buckets]) / (counts.total() + smoothing)
        for counts in class_counts
    )
    assert model.features.ratios == pytest.approx(np.log(p_toxic / p_clean), abs=0.01)

    features = [
        np.array([[window[b] for b in buckets] for window in windows])
        * model.features.ratios
        for windows in windows_by_doc
    ]
    weights = model.coefficients
    mean_features = np.array([doc_features.mean(axis=0) for doc_features in features])
    residuals = 1 / (1 + np.exp(-mean_features @ weights - model.intercept)) - labels
    gradient = residuals @ mean_features + 0.25 * (np.sign(weights) + weights)
    assert abs(residuals.sum()) < 0.05 and np.abs(gradient).mean() < 0.05

    max_logits = (
        np.array([(doc_features @ weights).max() for doc_features in features])
        + model.intercept
    )
    assert evaluate(model.score("text"), texts) == pytest.approx(
        1 / (1 + np.exp(-max_logits))
    )


def test_edge_case_texts_score_as_clean_regardless_of_adjacent_rows(
    evaluate, classifier
):
    texts = [*EDGE_CASE_TEXTS, "zor", "blax"]
    scores = evaluate(classifier.score("text"), texts + texts[::-1])
    assert scores == scores[::-1] and all(0 < score < 0.5 for score in scores)
    assert evaluate(classifier.score("text"), []) == []


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([0, 0], False), ([1, 1], True)]
)
def test_score_is_constant_when_trained_without_both_classes(
    frame, evaluate, labels, is_toxic
):
    model = ToxicityClassifier.fit(
        frame(TEXT_SCHEMA, [(0, "one"), (1, "two")]),
        frame(LABEL_SCHEMA, list(enumerate(labels))),
    )
    (score,) = set(evaluate(model.score("text"), [None, "one", "three"]))
    assert (score >= 0.5) is is_toxic
