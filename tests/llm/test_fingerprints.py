import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from revmart.llm.fingerprints import (
    FILTER_BYTES,
    INFORMATIVE_ENTROPIES,
    WINDOW_BYTES,
    Fingerprinter,
    digest_similarity,
    window_entropies,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    prose,
    splitmix64,
    with_conflicting_columns,
)

_rng = random.Random(1)
PROSE = [prose(_rng, num_words) for num_words in (12, 300, 300, 4000, 40_000)]


def compute_entropies(text, width):
    data = np.frombuffer(text.encode(), np.uint8)
    return window_entropies(data, np.array([0, len(data)]), width)


def reference_filters(text, ranks):
    """Return the set bit positions of each Bloom filter in the text's digest."""
    data = text.encode()
    features = [xxhash.xxh64_intdigest(data)]
    for width in WINDOW_BYTES:
        entropies, candidates = (
            compute_entropies(text, width)[: max(len(data) - width + 1, 0)].tolist(),
            [],
        )
        spans = (
            range(max(pos, 0), min(pos + width, len(entropies)))
            for pos in range(1 - width, len(entropies))
        )
        votes = Counter(
            min(span, key=lambda pos: ranks[width][entropies[pos]])
            for span in spans
            if span
        )
        for start in (
            pos
            for pos in votes
            if 4 * votes[pos] >= width and entropies[pos] in INFORMATIVE_ENTROPIES
        ):
            feature, window = width, data[start : start + width]
            for offset in range(0, width, 8):
                feature = splitmix64(
                    feature ^ int.from_bytes(window[offset : offset + 8], "little")
                )
            candidates.append((ranks[width][entropies[start]], feature))
        selected = (
            candidates
            if width == 64
            else sorted(set(candidates))[: max(32 - len(features), 0)]
        )
        features += [feature for _, feature in selected]
    chunks = (
        features[offset : offset + 160] for offset in range(0, len(features), 160)
    )
    return [
        {feature >> 11 * probe & 2047 for feature in chunk for probe in range(5)}
        for chunk in chunks
    ]


def likeness_by_hand(left, right):
    def chance_adjusted_overlap(bits_a, bits_b):
        expected_overlap = len(bits_a) * len(bits_b) / 2048
        max_overlap = min(len(bits_a), len(bits_b))
        return max(
            0,
            (len(bits_a & bits_b) - expected_overlap)
            / (max_overlap - expected_overlap)
            * max_overlap,
        )

    directions = (left, right), (right, left)
    overlap = sum(
        max(chance_adjusted_overlap(a, b) for b in target)
        for source, target in directions
        for a in source
    )
    return overlap / sum(map(len, left + right))


@pytest.fixture(scope="module")
def fingerprinter(frame):
    return Fingerprinter.fit(
        with_conflicting_columns(
            frame(TEXT_SCHEMA, list(enumerate(PROSE + EDGE_CASE_TEXTS)))
        )
    )


@pytest.fixture(scope="module")
def compare(frame, fingerprinter):
    def compute_similarities(*pairs):
        df = frame(
            "number int, a string, b string",
            [(i, *pair) for i, pair in enumerate(pairs)],
        )
        scores_df = df.coalesce(1).select(
            "number",
            digest_similarity(fingerprinter.digest("a"), fingerprinter.digest("b")),
        )
        return [score for _, score in sorted(scores_df.collect())]

    return compute_similarities


@pytest.mark.parametrize("width", WINDOW_BYTES)
def test_sliding_window_entropies_match_reference(width):
    text = PROSE[1] + "x" * 100 + "".join(map(chr, range(32, 127)))
    windows = (
        Counter(text[start : start + width]) for start in range(len(text) - width + 1)
    )
    expected = [
        -1000 * sum(n / width * math.log(n / width, width) for n in window.values())
        for window in windows
    ]
    assert compute_entropies(text, width).tolist() == pytest.approx(
        expected + [0] * (width - 1), abs=1.1
    )


@pytest.mark.parametrize("width", WINDOW_BYTES)
def test_entropies_are_ranked_by_ascending_corpus_frequency(fingerprinter, width):
    counts = Counter(
        np.concatenate(
            [compute_entropies(text or "", width) for text in PROSE + EDGE_CASE_TEXTS]
        ).tolist()
    )
    counts_by_rank = [
        counts[entropy]
        for entropy in sorted(
            INFORMATIVE_ENTROPIES, key=fingerprinter.ranks[width].item
        )
    ]
    assert counts_by_rank == sorted(counts_by_rank)


def test_digests_and_similarity_match_reference(evaluate, fingerprinter, compare):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "ab" * 300,
        *(PROSE[3][:length] for length in (5, 9, 40, 64, 150, 900, 2500, 14_000)),
    ]
    texts.append(PROSE[3][3000:])
    expected = [reference_filters(text, fingerprinter.ranks) for text in texts]
    for digest, expected_filters in zip(
        evaluate(fingerprinter.digest("text"), texts), expected
    ):
        filters = np.unpackbits(np.frombuffer(digest, np.uint8)).reshape(
            -1, 8 * FILTER_BYTES
        )
        assert [set(np.flatnonzero(bits)) for bits in filters] == expected_filters
    assert compare(*zip(texts, texts[1:])) == pytest.approx(
        list(map(likeness_by_hand, expected, expected[1:]))
    )


def test_short_text_is_more_similar_to_edited_copy_than_to_unrelated_text(compare):
    rng, pairs = random.Random(3), []
    for length in range(40, 151):
        text, other = (prose(rng, 60, "bb")[:length] for _ in range(2))
        pos = rng.randrange(length - length // 3 + 1)
        pairs += [
            (text, text[:pos] + other[: length // 3] + text[pos + length // 3 :]),
            (text, other),
        ]
    edited_scores, unrelated_scores = np.reshape(compare(*pairs), (-1, 2)).T
    assert (edited_scores > unrelated_scores + 0.1).all()
    assert edited_scores.mean() > 0.45 and unrelated_scores.mean() < 0.05


def test_digest_is_independent_of_adjacent_rows(evaluate, fingerprinter):
    texts = [
        *PROSE,
        *EDGE_CASE_TEXTS,
        *(PROSE[1][:length] for length in range(60, 135, 3)),
    ]
    digests = evaluate(fingerprinter.digest("text"), texts + texts[::-1])
    assert digests == digests[::-1]
    assert (
        len(digests[1])
        == FILTER_BYTES
        < len(digests[3])
        < len(digests[4])
        < 0.05 * len(PROSE[4])
    )


def test_similarity_approximates_fraction_of_shared_content(compare):
    text = PROSE[3]
    other = prose(random.Random(2), 4000)
    fractions = [1, 0.9, 0.5, 0.2, 0]
    edits = [
        text[: int(len(text) * fraction)] + other[: int(len(text) * (1 - fraction))]
        for fraction in fractions
    ]
    assert compare(*((text, edit) for edit in edits)) == pytest.approx(
        fractions, abs=0.08
    )


def test_similarity_is_symmetric_and_detects_suffix_of_long_text(compare):
    text = PROSE[4]
    forward, reverse, unrelated = compare(
        (text, text[-90_000:]), (text[-90_000:], text), (text, PROSE[3])
    )
    assert forward == reverse > 0.2 > 0.05 > unrelated


def test_texts_without_informative_windows_match_only_exact_duplicates(compare):
    pairs = [
        (None, ""),
        ("yes", "yes"),
        ("a" * 500, "a" * 500),
        ("a" * 500, "a" * 501),
        ("", PROSE[1]),
    ]
    assert compare(*pairs) == pytest.approx([1, 1, 1, 0, 0], abs=0.03)


def test_fit_on_empty_corpus_returns_usable_fingerprinter(frame, evaluate):
    digest_col = Fingerprinter.fit(frame(TEXT_SCHEMA, [])).digest("text")
    assert evaluate(digest_col, []) == []
    assert len(set(evaluate(digest_col, PROSE[:3]))) == 3
