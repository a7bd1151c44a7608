"""A toxicity classifier on character n-grams scaled by their naive Bayes log-count ratios.

Implements the model of Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revmart.llm.batches import (
    blocks,
    offsets_from_lengths,
    limit_arrow_batch_size,
    map_texts,
    sanitize_text,
)
from revmart.llm.characters import lowercase_code_points, ngram_buckets
from revmart.llm.selection import bounded_sample
from revmart.operators.frames import materialize

NGRAM_SIZES = (4, 5, 6)
HASH_BITS = 22
MAX_EXAMPLES = 20_000
# Texts are split into windows of this many characters so that spurious matches do not accumulate in long texts.
WINDOW_SIZE = 4096

_EXAMPLES_PER_TASK = 4000
# Roughly the weight of an n-gram that occurs once in a text of typical length.
_SMOOTHING = 0.25
# Weights are quantized to integers so that their sum does not depend on order.
_QUANTIZATION_LEVELS = 1024


class ScaledNgrams:
    """A feature extractor that multiplies each selected n-gram's weight in a window by its log-count ratio.

    The weight saturates towards 1 as the count grows, more slowly in long windows, which have more spurious matches.

    Args:
        buckets: The sorted, case-insensitive n-gram hashes.
    """

    def __init__(self, buckets: np.ndarray, ratios: np.ndarray) -> None:
        self.buckets, self.ratios = buckets, ratios
        self._is_chosen = np.zeros(1 << HASH_BITS, bool)
        self._is_chosen[buckets] = True

    def of(self, windows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero features in COO format: window indices, feature indices and values."""
        window_idx, buckets, weights = map(
            np.concatenate, zip(*_compute_ngram_weights(windows, self._is_chosen))
        )
        feature_idx = self.buckets.searchsorted(buckets)
        return window_idx, feature_idx, self.ratios[feature_idx] * weights


@dataclass(frozen=True)
class ToxicityClassifier:
    """A logistic regression model on ``ScaledNgrams`` features."""

    features: ScaledNgrams
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_features: int = 2048,
        penalty: float = 0.5,
    ) -> ToxicityClassifier:
        """Train on the ``docs`` (doc_id, text) that have ``labels`` (doc_id, label): 1 for toxic, 0 for clean.

        Each example's features are averaged over its windows. Other labels and null ids are ignored, and examples are
        deduplicated by text and label. If either class is missing, all texts get the same score, which is below 0.5
        unless all examples are toxic.

        Args:
            max_examples: The maximum number of labels to use, sampled by a hash of the id. The bounded sample is
                broadcast to avoid shuffling the corpus.
            max_features: The maximum number of n-grams to keep, ranked by information gain.
            penalty: The elastic net regularization strength, relative to the summed log loss.
        """
        valid_labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select(
            "doc_id", "label"
        )
        sampled_labels = F.broadcast(
            bounded_sample(valid_labels, "doc_id", max_examples)
        )
        labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        examples = materialize(
            labelled.select(
                sanitize_text("text").alias("text"), F.col("label").cast("int")
            ).distinct()
        )
        n_clean, n_toxic = examples.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        features = _select_informative_ngrams(
            examples, max_features if n_clean and n_toxic else 0
        )
        if not len(features.buckets):
            return cls(
                features, np.empty(0), float(np.log((n_toxic + 0.5) / (n_clean + 1)))
            )

        vectors = examples.mapInArrow(
            partial(_to_sparse_vectors, features=features),
            StructType().add("label", "integer").add("features", VectorUDT()),
        )
        # Standardizing the features would undo their scaling.
        estimator = LogisticRegression(
            regParam=penalty / (n_clean + n_toxic),
            elasticNetParam=0.5,
            standardization=False,
            maxIter=50,
            tol=1e-4,
        )
        model = estimator.fit(
            materialize(
                vectors.repartition(-(-(n_clean + n_toxic) // _EXAMPLES_PER_TASK))
            )
        )
        nonzero = np.flatnonzero(coefficients := model.coefficients.toArray())
        return cls(
            ScaledNgrams(features.buckets[nonzero], features.ratios[nonzero]),
            coefficients[nonzero],
            model.intercept,
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that ``text`` is toxic, taken as the maximum over its windows.

        Length alone therefore does not raise the score, and clean passages do not dilute toxic ones. Null is treated
        as empty text, which has no features.
        """
        features = self.features
        coefficients = self.coefficients
        intercept = self.intercept

        def predict_proba(texts: pa.Array) -> pa.Array:
            windows, offsets = _split_into_windows(texts)
            window_idx, feature_idx, values = features.of(windows)
            margins = intercept + np.bincount(
                window_idx, coefficients[feature_idx] * values, len(windows)
            )
            return pa.array(
                (1 + np.tanh(np.maximum.reduceat(margins, offsets[:-1]) / 2)) / 2
            )

        return map_texts(text, predict_proba, "double")


def _select_informative_ngrams(examples: DataFrame, limit: int) -> ScaledNgrams:
    """Select the top ``limit`` n-grams by information gain, computed from their total weight in each class."""
    limit_arrow_batch_size(examples.sparkSession)
    by_bucket = examples.mapInArrow(
        _sum_weights_by_class, "bucket long, toxic double, clean double"
    ).groupBy("bucket")
    sums = materialize(
        by_bucket.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    vocab_size, total_toxic, total_clean = (
        total or 0
        for total in sums.agg(F.count("*"), F.sum(toxic), F.sum(clean)).first()
    )

    def log_likelihood(*weights: Column) -> Column:
        return sum(
            F.coalesce(weight * F.log(F.try_divide(weight, sum(weights))), F.lit(0))
            for weight in weights
        )

    def smoothed_log_prob(weight: Column, total: float) -> Column:
        return F.log(
            F.try_divide(weight + _SMOOTHING, F.lit(total + _SMOOTHING * vocab_size))
        )

    info_gain = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    ratio = smoothed_log_prob(toxic, total_toxic) - smoothed_log_prob(
        clean, total_clean
    )
    top_ngrams = sorted(
        sums.orderBy(info_gain.desc(), "bucket").select("bucket", ratio).take(limit)
    )
    return ScaledNgrams(
        np.array([bucket for bucket, _ in top_ngrams], int),
        np.array([ratio for _, ratio in top_ngrams]),
    )


def _sum_weights_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((2, 1 << HASH_BITS), np.uint32)
    for batch in _split_batches(batches):
        for label, class_sums in enumerate(sums):
            windows, offsets = _split_into_windows(
                batch["text"].filter(batch["label"].to_numpy() == label)
            )
            scales = np.repeat(
                _QUANTIZATION_LEVELS / np.diff(offsets), np.diff(offsets)
            )
            for window_idx, buckets, weights in _compute_ngram_weights(windows):
                np.add.at(
                    class_sums,
                    buckets,
                    np.ceil(weights * scales[window_idx]).astype(np.uint32),
                )
    for bucket_ids in np.array_split(np.flatnonzero(sums.any(axis=0)), 32):
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "toxic": sums[1, bucket_ids] / _QUANTIZATION_LEVELS,
                "clean": sums[0, bucket_ids] / _QUANTIZATION_LEVELS,
            }
        )


def _to_sparse_vectors(
    batches: Iterator[pa.RecordBatch], features: ScaledNgrams
) -> Iterator[pa.RecordBatch]:
    """Yield each example's label and features, using the struct layout of a sparse ``VectorUDT``."""
    n_features = len(features.buckets)
    for batch in _split_batches(batches):
        windows, offsets = _split_into_windows(batch["text"])
        window_idx, feature_idx, values = features.of(windows)
        text_idx = offsets.searchsorted(window_idx, "right") - 1
        entries, inverse = np.unique(
            text_idx * n_features + feature_idx, return_inverse=True
        )
        entry_offsets = entries.searchsorted(np.arange(len(batch) + 1) * n_features)
        means = np.bincount(inverse, values / np.diff(offsets)[text_idx]).astype(float)
        vectors = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), n_features, np.int32),
            "indices": pa.ListArray.from_arrays(
                entry_offsets, (entries % n_features).astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(entry_offsets, means),
        }
        yield pa.record_batch(
            {
                "label": batch["label"],
                "features": pa.record_batch(vectors).to_struct_array(),
            }
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller blocks, since windows use several times the memory of the original text."""
    for batch in batches:
        for texts in blocks(batch["text"]):
            yield batch[: len(texts)]
            batch = batch[len(texts) :]


def _split_into_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return sliding windows that cover each text with at least 50% overlap, and the per-text window offsets."""
    windows_by_text = [
        [
            text[start : start + WINDOW_SIZE]
            for start in range(0, len(text) - WINDOW_SIZE, WINDOW_SIZE // 2)
        ]
        + [text[-WINDOW_SIZE:]]
        for text in texts.to_pylist()
    ]
    windows = pa.array(
        [window for text_windows in windows_by_text for window in text_windows],
        pa.large_string(),
    )
    return windows, offsets_from_lengths(
        np.array([len(text_windows) for text_windows in windows_by_text], int)
    )


def _compute_ngram_weights(
    windows: pa.Array, bucket_mask: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (window indices, n-gram buckets, weights) for each block, sorted by window and bucket."""
    block_start = 0
    for block in blocks(windows):
        code_points, offsets = lowercase_code_points(block, max(NGRAM_SIZES) - 1)
        pairs = []
        for buckets in ngram_buckets(code_points, NGRAM_SIZES, HASH_BITS):
            # The last n-gram is all padding, so it carries no signal.
            is_included = (
                buckets != buckets[-1]
                if bucket_mask is None
                else bucket_mask.take(buckets)
            )
            positions = np.flatnonzero(is_included)
            window_idx = np.repeat(
                np.arange(len(block)), np.diff(positions.searchsorted(offsets))
            )
            pairs.append(window_idx << HASH_BITS | buckets[positions])
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        window_idx = pairs >> HASH_BITS
        buckets = pairs & (1 << HASH_BITS) - 1
        half_saturation_count = 2 + np.sqrt(np.diff(offsets) / 1000)
        yield block_start + window_idx, buckets, counts / (
            counts + half_saturation_count[window_idx]
        )
        block_start += len(block)
