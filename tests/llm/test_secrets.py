"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from revmart.llm.secrets import ALPHABET, SecretScanner, labelled_samples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    prose,
    with_conflicting_columns,
)
from tests.query_plans import final_plan

HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP0" * 3
TEXT_FRAGMENTS = [
    *" =:\"'\né😀-",
    "token",
    "PassWd",
    "apikey",
    "API_KEY",
    "ſecret",
    "abcde",
    "AKIA",
    "f" * 12,
    HEX,
    ACCESS_KEY,
]
SEPARATOR_LINES = [
    "-" * 20,
    "_" * 20,
    "+--------+--------+",
    "/" * 30,
    "x" * 20,
    "+-" * 10,
    "_-" * 12,
    "-" * 20 + "==",
]
SEPARATOR_LINES += [
    "/_" * 9,
    "-" * 10 + "kalo" + "-" * 10,
    "sk-" + "X" * 20,
    "xxxx-xxxx-xxxx-xxxx",
    "00000000-0000-0000-0000",
]
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def spans_by_hand(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def samples(frame):
    rng = random.Random(1)
    texts = [*(prose(rng, 300) for _ in range(40)), *EDGE_CASE_TEXTS]
    return labelled_samples(
        with_conflicting_columns(frame(TEXT_SCHEMA, list(enumerate(texts))))
    )


@pytest.fixture(scope="module")
def scanner(samples):
    return SecretScanner.fit(samples)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    fuzz_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(400)]
    return [
        *fuzz_texts,
        *EDGE_CASE_TEXTS,
        "token:token:hidden",
        f'é secret = "{HEX}" ' * 3000,
        fuzz_texts[0],
    ]


def test_rule_spans_match_reference_regexes(evaluate, scanner, texts):
    results = evaluate(scanner.spans("text"), texts)
    assert [
        [tuple(s) for s in spans if s.kind != "random"] for spans in results
    ] == list(map(spans_by_hand, texts))


def test_whole_match_starts_at_keyword_and_min_length_applies_to_value(
    evaluate, scanner, texts
):
    texts = [f"😀 Token = '{HEX}' password=short", *texts]
    results = evaluate(scanner.spans("text", whole_matches=True), texts)
    rule_spans = [
        [tuple(span) for span in spans if span.kind != "random"] for spans in results
    ]
    assert rule_spans[0] == [("assign", 2, 43), ("hex", 11, 43)]
    assert rule_spans == [spans_by_hand(text, whole_matches=True) for text in texts]


def test_redaction_merges_overlapping_and_adjacent_spans(evaluate, scanner, texts):
    def reference_redact(text, spans):
        covered = {pos for span in spans for pos in range(span.start, span.end)}
        return re.sub(
            "█+",
            "[SECRET]",
            "".join("█" if pos in covered else c for pos, c in enumerate(text)),
        )

    expected = [
        text and reference_redact(text, spans)
        for text, spans in zip(texts, evaluate(scanner.spans("text"), texts))
    ]
    assert evaluate(scanner.redact("text"), texts) == expected


def test_models_distinguish_unseen_random_strings_from_identifiers(evaluate, scanner):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    ]
    alphabets += [alphabets[0] + "+/", alphabets[0] + "-_"]
    secrets = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        for alphabet in alphabets * 100
    ]
    phrases = [re.findall(r"\w+", prose(rng, 6)) for _ in range(100)]
    identifiers = [
        name
        for words in phrases
        for name in ("_".join(words).upper(), "".join(map(str.title, words)) + "2")
    ]

    results = evaluate(
        scanner.spans("text"), [f"😀 ({value})." for value in secrets + identifiers]
    )
    true_positives = sum(
        ("random", 3, 3 + len(value)) in spans for value, spans in zip(secrets, results)
    )
    assert true_positives >= 0.97 * len(secrets)
    assert sum(map(len, results[len(secrets) :])) <= 0.01 * len(identifiers)


def test_repeated_characters_separators_and_placeholders_are_not_redacted(
    evaluate, scanner
):
    texts = [
        f"above\n{value}\nbelow"
        for value in (*SEPARATOR_LINES, *(symbol * 20 for symbol in ALPHABET))
    ]
    assert evaluate(scanner.redact("text"), texts) == texts


def test_scores_and_spans_match_reference_markov_models(
    evaluate, samples, scanner, texts
):
    def get_bigrams(value):
        return list(pairwise(symbol if symbol in ALPHABET else "?" for symbol in value))

    def fit_model(values):
        bigram_counts = Counter(
            bigram for value in values for bigram in get_bigrams(value)
        )
        vocab_size = len(ALPHABET) + 1
        outgoing_counts = Counter(first for first, _ in bigram_counts.elements())
        incoming_counts = Counter(
            second for first, second in bigram_counts.elements() if first != second
        )

        def likelihood(bigram):
            unigram_prob = incoming_counts[bigram[1]] / incoming_counts.total()
            bigram_prob = (bigram_counts[bigram] + vocab_size * unigram_prob) / (
                outgoing_counts[bigram[0]] + vocab_size
            )
            return 0.85 * bigram_prob + 0.1 * unigram_prob + 0.05 / vocab_size

        return likelihood

    def score_randomness(value):
        return sum(
            round(math.log(random_model(bigram) / text_model(bigram)), 2)
            for bigram in get_bigrams(value)
        ) / len(value[1:])

    rows, rng = samples.collect(), random.Random(4)
    text_model, random_model = (
        fit_model(value for value, label in rows if label == target)
        for target in (False, True)
    )
    values = [*SEPARATOR_LINES, *(value + "=" for value, _ in rng.sample(rows, 300))]
    assert evaluate(scanner.randomness(F.col("text")), values) == pytest.approx(
        list(map(score_randomness, values))
    )
    texts = [" é ".join(values), *texts[:400]]
    for text, spans in zip(texts, evaluate(scanner.spans("text"), texts)):
        candidates = re.finditer(r"[A-Za-z0-9+/_-]{16,}={0,2}", text)
        expected = [
            match.span() for match in candidates if score_randomness(match[0]) >= 0.5
        ]
        assert [
            (start, end) for kind, start, end in spans if kind == "random"
        ] == expected


def test_models_learn_from_custom_labels(frame, evaluate):
    samples = [
        ("abab" * 50, True),
        ("aabb" * 50, False),
        (None, True),
        ("", False),
        ("zzzz", None),
    ]
    randomness = SecretScanner.fit(
        frame("value string, is_random boolean", samples)
    ).randomness(F.col("text"))
    random_score, non_random_score, too_short_score = evaluate(
        randomness, ["babab", "aaabbb", "a"]
    )
    assert random_score > 0 > non_random_score and too_short_score is None


def test_only_rules_apply_without_training_samples(frame, evaluate):
    spans = SecretScanner.fit(labelled_samples(frame(TEXT_SCHEMA, []))).spans("text")
    assert evaluate(spans, [f"{HEX} q8Zr2LmX0vB7nK4tYw"]) == [[("hex", 0, 32)]]
    assert evaluate(spans, []) == []


def test_redaction_plan_has_no_python_udfs_or_shuffles(spark, scanner):
    plan = final_plan(spark.range(9).select(scanner.redact(F.col("id").cast("string"))))
    assert not re.search("Python|Arrow|Exchange", plan)
