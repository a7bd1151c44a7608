"""Language identification with support for multilingual documents.

A text is modelled as a mixture of the languages' n-gram distributions, as in Lui, Lau and Baldwin, "Automatic
Detection and Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.llm.batches import (
    blocks,
    offsets_from_lengths,
    limit_arrow_batch_size,
    map_texts,
    sanitize_text,
)
from revmart.llm.characters import (
    SPACE_CODE_POINT,
    CHAR_CATEGORIES,
    LETTER,
    lowercase_code_points,
    ngram_buckets,
)

UNDETERMINED = "und"
ORDERS = (1, 3)
HASH_BITS = 16

_BUCKETS = 1 << HASH_BITS
_SMOOTHING = 0.01
# Unlike additive smoothing, a uniform floor does not favour low-resource languages on unseen n-grams.
_MIN_LIKELIHOOD = _SMOOTHING / _BUCKETS
# A task flushes its partial counts once it holds histograms for this many languages.
_HISTOGRAMS_PER_TASK = 64
_MAX_EM_ITERATIONS = 100
_MIN_GAIN = 0.2
_PREDICTION_SCHEMA = "struct<lang:string,score:double,shares:map<string,double>>"


class SparseLikelihoods:
    """An n-gram by language matrix in CSR format that stores only the excess over ``_MIN_LIKELIHOOD``.

    Its size grows with the n-grams observed in each language, so it scales to any number of languages.
    """

    # Makes NumPy defer ``vector @ matrix`` to this class.
    __array_ufunc__ = None

    def __init__(
        self, row_sizes: np.ndarray, columns: np.ndarray, excess: np.ndarray, width: int
    ) -> None:
        self.shape = len(row_sizes), width
        self._sizes = row_sizes
        self._edges = offsets_from_lengths(row_sizes)
        self._columns = columns
        self._excess = excess
        self._rows = np.repeat(
            np.arange(len(row_sizes), dtype=columns.dtype), row_sizes
        )

    def rows(self, indices: np.ndarray) -> np.ndarray | SparseLikelihoods:
        """Return the given rows as a submatrix, using a faster dense array when that is not much larger."""
        sizes = self._sizes.take(indices)
        entries = np.repeat(self._edges.take(indices + 1) - sizes.cumsum(), sizes)
        entries += np.arange(len(entries))
        columns = self._columns.take(entries).astype(int)
        excess = self._excess.take(entries).astype(float)
        if len(indices) * self.shape[1] > 8 * len(entries):
            return SparseLikelihoods(sizes, columns, excess, self.shape[1])
        dense = np.full((self.shape[1], len(indices)), _MIN_LIKELIHOOD)
        dense.put(
            columns * len(indices) + np.repeat(np.arange(len(indices)), sizes),
            excess + _MIN_LIKELIHOOD,
        )
        return dense.T

    def __getitem__(self, key: tuple[slice, int]) -> np.ndarray:
        """Return the dense column for one language, indexed as ``matrix[:, language]``."""
        values = np.full(self.shape[0], _MIN_LIKELIHOOD)
        entries = np.flatnonzero(self._columns == key[1])
        values[self._rows.take(entries)] += self._excess.take(entries)
        return values

    def __matmul__(self, shares: np.ndarray) -> np.ndarray:
        return _MIN_LIKELIHOOD * shares.sum() + np.bincount(
            self._rows, self._excess * shares.take(self._columns), self.shape[0]
        )

    def __rmatmul__(self, counts: np.ndarray) -> np.ndarray:
        return _MIN_LIKELIHOOD * counts.sum() + np.bincount(
            self._columns, self._excess * counts.take(self._rows), self.shape[1]
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Detects the languages of a text and estimates their proportions.

    Attributes:
        likelihoods: The probability of each hashed n-gram (row) in each of the ``languages`` (column).
        penalty: The log-likelihood gain required to add a language, as a multiple of the text's log n-gram count.
    """

    languages: tuple[str, ...]
    likelihoods: SparseLikelihoods
    penalty: float

    @classmethod
    def fit(cls, examples: DataFrame, penalty: float = 3.0) -> LanguageIdentifier:
        """Estimate n-gram likelihoods from all ``examples`` (text, lang) with a non-null language, without sampling.

        Texts are not truncated, and duplicate rows are counted each time. A language whose examples contain no letters
        is listed but has no n-gram counts. An empty DataFrame yields no languages.
        """
        limit_arrow_batch_size(examples.sparkSession)
        labelled = examples.where("lang IS NOT NULL").select(
            sanitize_text("text").alias("text"), "lang"
        )
        languages = sorted(
            lang for (lang,) in labelled.select("lang").distinct().collect()
        )
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "lang string, bucket long, count long"
        )
        totals = (
            partial_counts.groupBy("bucket", "lang")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )

        columns = pc.index_in(
            totals["lang"], pa.array(languages, totals["lang"].type)
        ).to_numpy()
        buckets = totals["bucket"].to_numpy()
        counts = totals["count"].to_numpy()
        excess = (
            (1 - _SMOOTHING) * counts / np.bincount(columns, counts)[columns]
        ).astype(np.float32)
        order = np.lexsort([columns, buckets])
        row_sizes = np.bincount(buckets, minlength=_BUCKETS)
        likelihoods = SparseLikelihoods(
            row_sizes, columns[order], excess[order], len(languages)
        )
        return cls(tuple(languages), likelihoods, penalty)

    def identify(self, text: Column | str) -> Column:
        """Return the language prediction for the full ``text`` as a struct.

        ``shares`` maps the detected languages to their proportions, and ``lang`` is the dominant one, with ties
        broken by name. ``score`` is its proportion in the mixture over all languages, so it is low for mixed or
        ambiguous text. If the text is null or has no letters, or the model has no languages, ``lang`` is
        ``UNDETERMINED``, ``score`` is 0 and ``shares`` is empty.
        """
        return map_texts(text, self._identify_block, _PREDICTION_SCHEMA)

    def _identify_block(self, texts: pa.Array) -> pa.Array:
        ngrams, offsets = _hash_ngrams(texts)
        predictions = [
            self._verdict(ngrams[start:end]) for start, end in pairwise(offsets)
        ]
        fields = {
            "lang": pa.string(),
            "score": pa.float64(),
            "shares": pa.map_(pa.string(), pa.float64()),
        }
        return pa.array(predictions, pa.struct(fields))

    def _verdict(self, ngrams: np.ndarray) -> tuple:
        if not (len(ngrams) and self.languages):
            return UNDETERMINED, 0.0, []
        buckets, counts = np.unique(ngrams, return_counts=True)
        likelihoods = self.likelihoods.rows(buckets)
        counts = counts.astype(float)
        unconstrained_shares, max_loglik = estimate_mixture(likelihoods, counts)
        required_gain = self.penalty * np.log(ngrams.size)

        selected, shares, loglik = {}, None, -np.inf
        for candidate in np.argsort(-unconstrained_shares, kind="stable"):
            if max_loglik - loglik <= required_gain:
                break
            trial = selected | {candidate: likelihoods[:, candidate]}
            trial_shares, trial_loglik = estimate_mixture(
                np.array(list(trial.values())).T, counts
            )
            if trial_loglik - loglik > required_gain:
                selected, shares, loglik = trial, trial_shares, trial_loglik
        dominant = list(selected)[shares.argmax()]
        language_shares = [
            (self.languages[language], share)
            for language, share in zip(selected, shares)
        ]
        return self.languages[dominant], unconstrained_shares[dominant], language_shares


def estimate_mixture(
    likelihoods: np.ndarray | SparseLikelihoods, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the columns' mixture weights by expectation-maximisation and return them with the log-likelihood."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    loglik = -np.inf
    for _ in range(_MAX_EM_ITERATIONS):
        mixture_probs = likelihoods @ shares
        prev_loglik = loglik
        loglik = counts @ np.log(mixture_probs)
        if len(shares) == 1 or loglik - prev_loglik < _MIN_GAIN:
            break
        expected_counts = shares * (counts / mixture_probs @ likelihoods)
        shares = expected_counts / expected_counts.sum()
    return shares, loglik


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams centred on each letter (a row per letter, a column per order) and the text offsets."""
    code_points, offsets = lowercase_code_points(texts, max(ORDERS) - 1)
    is_letter = CHAR_CATEGORIES.take(code_points) == LETTER
    letter_positions = np.flatnonzero(is_letter)
    buckets_by_order = ngram_buckets(
        np.where(is_letter, code_points, SPACE_CODE_POINT), ORDERS, HASH_BITS
    )
    centred_ngrams = [
        buckets.take(letter_positions - order // 2)
        for order, buckets in zip(ORDERS, buckets_by_order)
    ]
    return np.stack(centred_ngrams, axis=1), letter_positions.searchsorted(offsets)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in blocks(batch["text"].filter(pc.equal(batch["lang"], lang))):
                counts[lang.as_py()] += np.bincount(
                    _hash_ngrams(texts)[0].ravel(), minlength=_BUCKETS
                )
            if len(counts) == _HISTOGRAMS_PER_TASK:
                yield from _flush_counts(counts)
    yield from _flush_counts(counts)


def _flush_counts(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while counts:
        lang, histogram = counts.popitem()
        buckets = np.flatnonzero(histogram)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "count": histogram[buckets],
            }
        )
