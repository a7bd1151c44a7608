"""A quality classifier: Gaussian-kernel ridge regression on document statistics, calibrated to probabilities.

The kernel is approximated as in Rahimi and Recht, "Random Features for Large-Scale Kernel Machines" (2007).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.llm.batches import map_texts
from revmart.llm.characters import CHAR_CATEGORIES, code_points
from revmart.operators.frames import materialize

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "distinct_words",
    "commonest_word",
    "distinct_lines",
    "symbols",
    "other_letters",
    "numbers",
    "white_space",
    "capitals",
    "full_stops",
    "other_punctuation",
)

_ROWS_PER_TASK = 20_000
# Ridge scores are rounded to this many decimals and clipped to these bounds to limit the calibration input size.
_SCORE_PLACES = 3
_SCORE_BOUNDS = -1, 2


def _character_classes() -> np.ndarray:
    """Extend ``CHAR_CATEGORIES`` with three classes, in the order of the last ``STATISTICS`` entries."""
    classes = CHAR_CATEGORIES.copy()
    uppercase = "".join(filter(str.isupper, map(chr, np.flatnonzero(CHAR_CATEGORIES))))
    for class_id, chars in enumerate(
        (uppercase, ".。।", ",;:?'\"()-"), CHAR_CATEGORIES.max() + 1
    ):
        classes[code_points(chars)] = class_id
    return classes


_CHAR_CLASSES = _character_classes()
_NUM_CLASSES = int(_CHAR_CLASSES.max()) + 1


def document_statistics(text: Column | str) -> Column:
    """Compute ``STATISTICS`` over the full ``text``: three log lengths, then ratios. All are 0 if null or empty."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_statistics(value) for value in texts.to_pylist()],
            pa.list_(pa.float64()),
        )

    return map_texts(text, compute_batch, "array<double>")


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features of the statistics, whose dot products approximate a Gaussian kernel, plus a bias term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, count: int, seed: int) -> FourierFeatures:
        """Sample ``count`` features for a kernel with the given per-statistic ``bandwidths``."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(bandwidths), count)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, count),
        )

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Return the feature matrix, with one row per array of statistics."""
        inputs = statistics.flatten().to_numpy().reshape(len(statistics), -1)
        features = np.cos(inputs @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a document is high quality from its ``document_statistics``.

    Attributes:
        knots, probabilities: Points of the monotonic, piecewise-linear calibration from ridge score to probability.
    """

    features: FourierFeatures
    coefficients: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        waves: int = 256,
        bandwidth: float = 4.0,
        ridge: float = 0.1,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on all rows of ``examples_df`` (statistics, label) labelled 1 (good) or 0 (poor), ignoring the rest.

        Each task pre-aggregates its normal equations, so only a matrix of about ``waves`` by ``waves`` is collected.
        Calibration uses leave-one-out scores, so no holdout set is needed. Rows are not deduplicated.
        With a single class, every document gets that label. With no examples, every document scores 0.5.

        Args:
            waves: Number of random Fourier features.
            bandwidth: Kernel bandwidth, in standard deviations of each statistic.
        """
        train_df = examples_df.select("statistics", F.col("label").cast("double"))
        train_df = materialize(
            train_df.where("statistics IS NOT NULL AND label IN (0, 1)")
        )
        stddevs = (
            F.stddev_pop(F.get("statistics", index)) for index in range(len(STATISTICS))
        )
        row_count, *stddevs = train_df.agg(F.count("*"), *stddevs).first()
        features = FourierFeatures.draw(
            bandwidth * np.array([max(s or 0, 0.01) for s in stddevs]), waves, seed
        )
        if not row_count:
            return cls(features, np.zeros(waves + 1), np.zeros(1), np.full(1, 0.5))

        train_df = train_df.coalesce(-(-row_count // _ROWS_PER_TASK))
        sums_df = train_df.mapInArrow(
            partial(_normal_equations, features=features),
            "row long, sums array<double>",
        )
        totals = (
            sums_df.groupBy("row")
            .agg(Summarizer.sum(array_to_vector("sums")))
            .collect()
        )
        equations = np.array([total.toArray() for _, total in sorted(totals)])
        eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
        inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
        coefficients = inverse @ equations[:, -1]

        @F.arrow_udf("double")
        def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
            feature_matrix = features.of(statistics)
            leverage = (feature_matrix @ inverse * feature_matrix).sum(axis=1)
            scores = (feature_matrix @ coefficients - leverage * labels.to_numpy()) / (
                1 - leverage
            )
            return pa.array(scores.clip(*_SCORE_BOUNDS).round(_SCORE_PLACES))

        scored_df = train_df.withColumn(
            "score", score_leave_one_out("statistics", "label")
        )
        binned_df = scored_df.groupBy("score").agg(
            F.avg("label").alias("label"), F.count("*").alias("weight")
        )
        calibration = IsotonicRegression(featuresCol="score", weightCol="weight").fit(
            binned_df.coalesce(1)
        )
        return cls(
            features,
            coefficients,
            calibration.boundaries.toArray(),
            calibration.predictions.toArray(),
        )

    def score(self, statistics: Column | str) -> Column:
        """Return a probability in [0, 1] for each ``document_statistics`` array, treating null as empty text."""
        features = self.features
        coefficients = self.coefficients
        calibration = (self.knots, self.probabilities)

        @F.arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(features.of(batch) @ coefficients, *calibration).clip(0, 1)
            )

        return predict_probability(
            F.coalesce(statistics, F.array_repeat(F.lit(0.0), len(STATISTICS)))
        )


def _normal_equations(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[pa.RecordBatch]:
    """Accumulate ``X.T @ X`` for one partition, with ``X.T @ y`` appended as the last column."""
    sums = None
    for batch in batches:
        feature_matrix = features.of(batch["statistics"])
        products = feature_matrix.T @ np.column_stack([feature_matrix, batch["label"]])
        sums = products if sums is None else sums + products
    if sums is not None:
        yield pa.record_batch({"row": np.arange(len(sums)), "sums": list(sums)})


def _compute_statistics(text: str) -> list[float]:
    word_freqs = Counter(text.split())
    lines = list(filter(str.strip, text.splitlines()))
    word_count = word_freqs.total()
    per_word = 1 / max(word_count, 1)
    per_line = 1 / max(len(lines), 1)
    class_counts = np.bincount(
        _CHAR_CLASSES.take(code_points(text)), minlength=_NUM_CLASSES
    )
    return [
        math.log1p(word_count),
        math.log1p(len(text) * per_word),
        math.log1p(word_count * per_line),
        len(word_freqs) * per_word,
        max(word_freqs.values(), default=0) * per_word,
        len(set(lines)) * per_line,
        *(class_counts / max(len(text), 1)).tolist(),
    ]
