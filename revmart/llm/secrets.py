"""Detect and redact secrets using only built-in Spark functions.

Three regex rules match known secret formats. Two character-level Markov models, one for random strings and one for
ordinary identifiers, detect secrets that have no identifying keyword or format.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.llm.selection import bounded_sample
from revmart.operators.frames import create_literal_df

REDACTION = "[SECRET]"
MAX_TRAINING_DOCUMENTS = 1000

# The models' alphabet. All other characters map to a single out-of-vocabulary symbol.
_SEPARATORS = "+/_-"
ALPHABET = string.ascii_letters + string.digits + _SEPARATORS
_SYMBOLS = len(ALPHABET) + 1
# Interpolation weights for the bigram, unigram and uniform distributions.
_INTERPOLATION = 0.85, 0.10, 0.05
_SPANS_SCHEMA = "array<struct<start:int,rule:int,end:int,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule: capture group ``group`` of ``pattern`` is a secret if it is at least ``min_length`` long.

    Matches are leftmost and non-overlapping. Matches that are too short are dropped and not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Matches the candidate strings that the Markov models score.
CANDIDATE = Rule("random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using ``RULES`` and the likelihood ratio of the random-string and identifier models.

    Attributes:
        log_ratios: The log-likelihood ratio of each symbol-to-symbol transition.
        threshold: The minimum mean log-likelihood ratio per bigram for a candidate to count as a secret.
    """

    log_ratios: np.ndarray
    threshold: float

    @classmethod
    def fit(cls, samples_df: DataFrame, threshold: float = 0.5) -> SecretScanner:
        """Train both models on ``samples_df`` (value, is_random), such as the output of ``labelled_samples``.

        Rows with nulls are ignored. Unless both classes are present, only rule-based detection applies.
        """
        bigrams_df = (
            samples_df.select("value", "is_random")
            .dropna()
            .select("is_random", F.explode(_bigram_ids(F.col("value"))))
        )
        counts = np.zeros((2, _SYMBOLS**2))
        for is_random, bigram_id, count in (
            bigrams_df.groupBy("is_random", "col").count().collect()
        ):
            counts[int(is_random), bigram_id] = count
        if not counts.any(axis=1).all():
            return cls(np.zeros((_SYMBOLS, _SYMBOLS)), float("inf"))
        identifier_log_probs, random_log_probs = map(
            _log_likelihoods, counts.reshape(2, _SYMBOLS, _SYMBOLS)
        )
        return cls(random_log_probs - identifier_log_probs, threshold)

    def randomness(self, value: Column) -> Column:
        """Return the mean log-likelihood ratio of the bigrams in ``value``, or null if it has under two characters."""
        # Pass one string literal that Spark constant-folds into an array, avoiding a ``lit`` call per element.
        ratios_csv = ",".join(f"{ratio:.2f}" for ratio in self.log_ratios.flat)
        ratios = F.split(F.lit(ratios_csv), ",").cast("array<double>")
        total = F.aggregate(
            _bigram_ids(value),
            F.lit(0.0),
            lambda acc, bigram_id: acc + F.get(ratios, bigram_id),
        )
        return F.when(F.length(value) > 1, total / (F.length(value) - 1))

    def spans(self, text: Column | str, whole_matches: bool = False) -> Column:
        """Return the secrets in ``text`` as an array of (kind, start, end).

        Offsets are 0-based code point positions with an exclusive end. Spans are sorted by start, then in ``RULES``
        order, with model detections last. Spans of different kinds may overlap. An assignment's span covers only
        the value, or starts at the keyword if ``whole_matches`` is set. Null or empty text has no spans, and long
        text is never truncated.
        """
        text = F.coalesce(text, F.lit(""))
        rule_spans = [
            _find_spans(text, i, rule, _is_long_enough(rule), whole_matches)
            for i, rule in enumerate(RULES)
        ]
        rule_spans.append(
            _find_spans(
                text,
                len(RULES),
                CANDIDATE,
                lambda value: self.randomness(value) >= self.threshold,
            )
        )
        return F.transform(
            F.sort_array(F.concat(*rule_spans)),
            lambda span: F.struct(
                *(span[field].alias(field) for field in ("kind", "start", "end"))
            ),
        )

    def redact(self, text: Column | str, replacement: str = REDACTION) -> Column:
        """Replace secrets in ``text`` with ``replacement``, merging overlapping or adjacent spans. Null stays null."""

        def replace_spans(
            spans: Column, characters: Column, max_ends: Column
        ) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                return F.array_join(F.slice(characters, start + 1, end - start), "")

            def build_segment(span: Column, index: Column) -> Column:
                prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
                starts_region = (index == 0) | (span.start > prev_end)
                return F.when(
                    starts_region,
                    F.concat(slice_text(prev_end, span.start), F.lit(replacement)),
                )

            suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
            return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

        def apply_redactions(spans: Column) -> Column:
            context = F.struct(
                F.split(text, "").alias("characters"),
                _scan(spans.end, F.greatest).alias("ends"),
            )
            redacted = _evaluate_once(
                context, lambda ctx: replace_spans(spans, ctx.characters, ctx.ends)
            )
            return F.coalesce(F.when(F.size(spans) > 0, redacted), text)

        return _evaluate_once(self.spans(text), apply_redactions)


def labelled_samples(
    docs_df: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training rows (value, is_random) from an unlabelled corpus (doc_id, text).

    Identifiers are built by joining plain words and small numbers, from at most ``max_documents`` sampled ids, in
    common naming styles. Each is paired with a random-class sample: its hash in a common encoding. Some also yield
    a non-random filler, such as a repeated character, horizontal rule, table border or placeholder. Only the
    sampled ids are gathered in a single partition, not the texts.
    """
    keyed_df = docs_df.select(F.xxhash64("doc_id").alias("id"), "text")
    sample_df = keyed_df.join(
        F.broadcast(bounded_sample(keyed_df.select("id"), "id", max_documents)),
        "id",
        "left_semi",
    )
    word_pattern = (
        r"(?<![A-Za-z0-9])(?:[A-Z]?[a-z]{1,40}|[A-Z]{1,40}|[0-9]{1,4})(?![A-Za-z0-9])"
    )
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(word_pattern), 0))
    trigrams = _evaluate_once(
        words, lambda words: F.transform(words, lambda _, i: F.slice(words, i + 1, 3))
    )
    phrases_df = sample_df.select(
        F.explode(F.filter(trigrams, lambda _, i: i % 3 == 0)).alias("words")
    ).distinct()

    camel_case = F.replace(F.initcap(_join_words(" ")), F.lit(" "))
    numbered = F.concat_ws("_", "words", _hashed_index("number", 2100).cast("string"))
    styles = [
        *map(_join_words, ("", "_", "-", "/")),
        F.upper(_join_words("_")),
        camel_case,
        numbered,
    ]
    digest = F.md5(_join_words(" "))
    base64 = F.base64(F.unhex(F.left(digest, F.lit(30))))
    base62 = F.translate(base64, "+/", "")
    encodings = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(base62),
        F.lower(base62),
    ]

    identifier = F.col("identifier")
    samples = (
        (identifier, False),
        (_placeholder_sample(identifier), False),
        (_hashed_choice("encoding", encodings), True),
    )
    structs = (
        F.struct(value.alias("value"), F.lit(label).alias("is_random"))
        for value, label in samples
    )
    generated_df = (
        phrases_df.withColumn("identifier", _hashed_choice("style", styles))
        .select(F.inline(F.array(*structs)))
        .dropna()
    )
    # Cover every repeated symbol and every separator pair, regardless of corpus size.
    runs = [symbol * 32 for symbol in ALPHABET] + [
        "".join(pair) * 8 for pair in combinations(_SEPARATORS, 2)
    ]
    run_rows = [{"value": run, "is_random": False} for run in runs]
    return generated_df.unionByName(
        create_literal_df(docs_df.sparkSession, run_rows, generated_df.schema)
    )


def _placeholder_sample(identifier: Column) -> Column:
    """Return a formatting or placeholder string for about a third of the phrases, and null for the rest."""

    def pick_char(salt: str, chars: Column) -> Column:
        return F.substr(chars, _hashed_index(salt, F.length(chars)) + 1, F.lit(1))

    line_char, corner_char = (
        pick_char(salt, F.lit(_SEPARATORS)) for salt in ("line", "corner")
    )
    mask_char = pick_char("blank", F.lit("xX0"))
    width = _hashed_index("width", 8) + 1
    fillers = [
        # Letters that are common in identifiers need more repeated-character samples to affect the model.
        F.repeat(pick_char("own", identifier), 24),
        F.repeat(pick_char("any", F.lit(ALPHABET)), 6),
        F.concat(
            F.repeat(F.concat(corner_char, F.repeat(line_char, width)), 4), corner_char
        ),
        F.concat(F.repeat(line_char, 10), F.get("words", 0), F.repeat(line_char, 10)),
        F.concat(
            F.get("words", 0),
            F.repeat(F.concat(line_char, F.repeat(mask_char, width + 1)), 4),
        ),
    ]
    return F.when(
        _hashed_index("has filler", 3) == 0, _hashed_choice("filler", fillers)
    )


def _hashed_index(salt: str, num_options: Column | int) -> Column:
    """Hash ``salt`` and the row's ``words`` to a deterministic index in [0, ``num_options``)."""
    return F.pmod(F.hash(F.lit(salt), "words"), F.lit(num_options))


def _hashed_choice(salt: str, options: list[Column]) -> Column:
    return F.elt(_hashed_index(salt, len(options)) + 1, *options)


def _join_words(separator: str) -> Column:
    return F.array_join("words", separator)


def _log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed transition log-probabilities from bigram counts."""
    # Exclude self-transitions so that a repeated character does not inflate its unigram probability.
    unigram_counts = counts.sum(axis=0) - counts.diagonal()
    unigram_probs = unigram_counts / max(unigram_counts.sum(), 1)
    bigram_probs = (counts + _SYMBOLS * unigram_probs) / (
        counts.sum(axis=1, keepdims=True) + _SYMBOLS
    )
    return np.log(
        sum(
            map(
                operator.mul,
                _INTERPOLATION,
                (bigram_probs, unigram_probs, 1 / _SYMBOLS),
            )
        )
    )


def _bigram_ids(value: Column) -> Column:
    """Encode each character bigram in ``value`` as an integer id."""

    def encode_bigrams(symbols: Column) -> Column:
        return F.array_compact(
            F.transform(
                symbols, lambda symbol, i: symbol * _SYMBOLS + F.get(symbols, i + 1)
            )
        )

    return _evaluate_once(
        F.transform(F.split(value, ""), lambda char: F.instr(F.lit(ALPHABET), char)),
        encode_bigrams,
    )


def _is_long_enough(rule: Rule) -> Callable[[Column], Column]:
    return lambda value: F.length(value) >= rule.min_length


def _find_spans(
    text: Column,
    rule_index: int,
    rule: Rule,
    is_secret: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return one rule's spans. End offsets are prefix sums of gap and match lengths, computed only when needed."""

    def build_span(span_text: Column, end: Column) -> Column:
        return F.struct(
            end - F.length(span_text), F.lit(rule_index), end, F.lit(rule.kind)
        )

    def locate_secrets(values: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(values))
        matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
        ends = _scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        candidate_spans = F.zip_with(
            matches if whole_matches else values, ends, build_span
        )
        secrets = F.zip_with(
            values, candidate_spans, lambda value, span: F.when(is_secret(value), span)
        )
        spans = F.array_compact(secrets).cast(_SPANS_SCHEMA)
        return F.when(F.exists(values, is_secret), spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.group), locate_secrets
    )


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of counts with a stride-doubling prefix scan, in O(n log n)."""

    def apply_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan_array(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            apply_step,
        )

    return _evaluate_once(values, scan_array)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]
