import math
import random
import string
from collections import Counter

import numpy as np
import pytest

from revmart.llm.language import HASH_BITS, LanguageIdentifier, estimate_mixture
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    ngram_hash,
    prose,
    with_conflicting_columns,
)

SCHEMA = "text string, lang string"

_rng = random.Random(1)
EXAMPLES = [(prose(_rng, 200, lang), lang) for lang in ["aa"] * 60 + ["bb", "cc"] * 10]
EXAMPLES += [
    *((text, "aa") for text in EDGE_CASE_TEXTS),
    (prose(_rng, 50), None),
    EXAMPLES[0],
]


def reference_ngram_counts(text):
    padded = (
        " "
        + "".join(char if char.isalpha() else " " for char in (text or "").lower())
        + " "
    )
    ngram_pairs = (
        (padded[pos], padded[pos - 1 : pos + 2])
        for pos in range(len(padded))
        if padded[pos] != " "
    )
    return Counter(
        ngram_hash(ngram, HASH_BITS) for ngrams in ngram_pairs for ngram in ngrams
    )


def reference_prediction(text, models):
    ngrams = reference_ngram_counts(text)
    smoothing = 0.01 / 2**HASH_BITS

    def fit_mixture(languages):
        shares = dict.fromkeys(languages, 1 / len(languages))
        log_likelihood = -math.inf
        while True:
            joint = {
                (g, lang): shares[lang] * (models[lang][g] + smoothing)
                for lang in shares
                for g in ngrams
            }
            marginal = {g: sum(joint[g, lang] for lang in shares) for g in ngrams}
            previous = log_likelihood
            log_likelihood = sum(n * math.log(marginal[g]) for g, n in ngrams.items())
            if log_likelihood - previous < 0.2:
                return shares, log_likelihood
            for lang in shares:
                shares[lang] = (
                    sum(n * joint[g, lang] / marginal[g] for g, n in ngrams.items())
                    / ngrams.total()
                )

    (all_shares, _), selected_shares, best_log_likelihood = (
        fit_mixture(models),
        {},
        -math.inf,
    )
    for candidate in sorted(all_shares, key=all_shares.get, reverse=True):
        shares, log_likelihood = fit_mixture([*selected_shares, candidate])
        if log_likelihood - best_log_likelihood > 3 * math.log(ngrams.total()):
            selected_shares = shares
            best_log_likelihood = log_likelihood
    primary_lang = max(selected_shares, key=selected_shares.get)
    return (
        primary_lang,
        pytest.approx(all_shares[primary_lang]),
        pytest.approx(selected_shares),
    )


@pytest.fixture(scope="module")
def verdict(frame):
    return LanguageIdentifier.fit(
        with_conflicting_columns(frame(SCHEMA, EXAMPLES))
    ).identify("text")


def test_predictions_match_reference_expectation_maximisation(evaluate, verdict):
    models, rng = {}, random.Random(4)
    for lang in SYLLABLES:
        counts = reference_ngram_counts(
            " ".join(text for text, label in EXAMPLES if text and label == lang)
        )
        models[lang] = Counter(
            {ngram: 0.99 * count / counts.total() for ngram, count in counts.items()}
        )
    texts = [
        "".join(prose(rng, rng.choice([0, 1, 4, 60]), lang) for lang in SYLLABLES)
        + " É"
        for _ in range(40)
    ]
    assert [tuple(pred) for pred in evaluate(verdict, texts)] == [
        reference_prediction(text, models) for text in texts
    ]


def test_estimate_mixture_returns_maximum_likelihood_shares():
    likelihoods = np.random.default_rng(1).dirichlet(np.full(50, 0.3), 3).T
    shares, _ = estimate_mixture(likelihoods, 1e6 * likelihoods @ [0.6, 0.3, 0.1])
    assert shares == pytest.approx([0.6, 0.3, 0.1], abs=0.002)


def test_unseen_monolingual_texts_are_assigned_only_their_language(evaluate, verdict):
    rng = random.Random(2)
    cases = [
        (lang, num_words)
        for lang in SYLLABLES
        for num_words in [3, 10, 100] * 10 + [30_000]
    ]
    predictions = evaluate(
        verdict, [prose(rng, num_words, lang).upper() for lang, num_words in cases]
    )
    assert [(pred.lang, pred.shares) for pred in predictions] == [
        (lang, {lang: 1}) for lang, _ in cases
    ]
    assert all(0.8 < pred.score <= 1 for pred in predictions)


@pytest.mark.parametrize(
    "words", [{"aa": 300, "bb": 30}, {"aa": 40, "bb": 200, "cc": 100}]
)
def test_estimates_language_shares_of_multilingual_text(evaluate, verdict, words):
    segments = {
        lang: prose(random.Random(3), count, lang) for lang, count in words.items()
    }
    letter_counts = {
        lang: sum(map(str.isalpha, segment)) for lang, segment in segments.items()
    }
    shares = {
        lang: count / sum(letter_counts.values())
        for lang, count in letter_counts.items()
    }
    (pred,) = evaluate(verdict, ["".join(segments.values())])
    assert pred.shares == pytest.approx(shares, abs=0.03)
    assert (pred.lang, pred.score) == (
        max(shares, key=shares.get),
        pytest.approx(max(shares.values()), abs=0.03),
    )


def test_only_texts_without_letters_are_undetermined(evaluate, verdict):
    texts = [*EDGE_CASE_TEXTS, "世", "²½"]
    for text, pred in zip(texts, evaluate(verdict, texts)):
        assert (
            pred.lang in SYLLABLES
            if any(map(str.isalpha, text or ""))
            else pred == ("und", 0, {})
        )
    assert evaluate(verdict, []) == []


def test_ties_between_languages_are_broken_alphabetically(frame, evaluate):
    identifier = LanguageIdentifier.fit(
        frame(SCHEMA, [("same words", "y"), ("same words", "x")])
    )
    assert evaluate(identifier.identify("text"), ["same"]) == [("x", 0.5, {"x": 1})]


def test_language_is_undetermined_without_training_examples(frame, evaluate):
    assert evaluate(
        LanguageIdentifier.fit(frame(SCHEMA, [])).identify("text"), ["words"]
    ) == [("und", 0, {})]


def test_identifies_monolingual_and_bilingual_texts_across_300_languages(
    frame, evaluate
):
    rng = random.Random(5)
    syllables = {
        str(n): ["".join(rng.choices(string.ascii_lowercase, k=3)) for _ in range(12)]
        for n in range(300)
    }

    def make_text(*languages, words=40):
        return " ".join(
            "".join(rng.choices(syllables[lang], k=2))
            for lang in languages
            for _ in range(words)
        )

    train_df = frame(
        SCHEMA, [(make_text(lang, words=400), lang) for lang in syllables]
    ).coalesce(2)
    cases = [{lang} for lang in syllables] + [
        set(rng.sample(sorted(syllables), 2)) for _ in range(20)
    ]
    predictions = evaluate(
        LanguageIdentifier.fit(train_df).identify("text"),
        [make_text(*sorted(case)) for case in cases],
    )
    assert all(pred.lang in case for pred, case in zip(predictions, cases))
    assert [
        {lang for lang, share in pred.shares.items() if share > 0.2}
        for pred in predictions
    ] == cases
