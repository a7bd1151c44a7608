"""Locality-sensitive hashing (LSH) of unit vectors by quantized Gaussian projections, tuned on sampled distances.

Uses the hash family of Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004).
Vectors clustered around a common direction need hundreds of tables, too many to shuffle, so tables are grouped into
bands that share their first projections. Each vector is shuffled once per band, and the band's tables subdivide its
bucket within a task.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from revmart.llm.batches import offsets_from_lengths, run_offsets
from revmart.llm.hashing import mix64

# Number of additional one-byte projections in a vector's sketch. Per-table projections are sampled from the sketch.
SKETCH_BYTES = 64
# Target number of false-positive candidates per vector across all tables, regardless of dataset size.
FALSE_CANDIDATES_PER_VECTOR = 8192

_SKETCH_SCALE = 32
_CELL_WIDTH_IN_RADII = 4
_SHARED_PROJECTIONS = range(2, 64)
# Fraction of the pairs in a bucket that a band's tables may miss; other bands compensate.
_BAND_MISS_RATE = 0.1
# Splitting is no longer worthwhile once buckets are this small, or a split leaves this fraction of the comparisons.
_SMALL_BUCKET_SIZE = 4
_LEAST_USEFUL_CUT = 0.9
# Vectors and directions are rounded to this grid so that projections are exact and identical across tasks.
_QUANTIZATION_STEP = 2.0**-20
_BLOCK_SIZE = 32
_MAX_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class StableHash:
    """An LSH scheme with ``bands`` bands of ``tables`` hash tables each.

    A table's key combines the cells of ``shared`` per-band projections and ``own`` per-table projections.

    Attributes:
        radius: The Euclidean distance between two unit vectors at the similarity threshold.
        reach: A high-probability upper bound on the distance between their sketches.
        bucket_size: The expected number of other vectors in a vector's bucket for one band.
    """

    radius: float
    reach: float
    bands: int
    shared: int
    tables: int
    own: int
    bucket_size: float
    seed: int = 0

    @classmethod
    def design(
        cls,
        n_vectors: int,
        sample: list[np.ndarray],
        threshold: float,
        recall: float,
        slice_size: int,
        seed: int = 0,
    ) -> StableHash:
        """Choose parameters that find pairs at or above the cosine ``threshold`` with probability at least ``recall``.

        The number of shared projections minimizes shuffled rows, given that a bucket is replicated once per
        ``slice_size`` members. Per-table projections are then added to meet ``FALSE_CANDIDATES_PER_VECTOR``.

        Args:
            sample: A sample of the vectors, normalized to unit length, with one matrix per dimensionality.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")
        radius = math.sqrt(2 - 2 * threshold)
        p_near = _collision_probability(_CELL_WIDTH_IN_RADII)
        points, noise = np.random.default_rng(seed).normal(size=(2, 4096, SKETCH_BYTES))
        p_near_sketch = _sketch_collision_probability(
            _quantize_to_int8(points),
            _quantize_to_int8(points + radius * noise),
            radius,
        )
        p_far, p_far_sketch, pair_weight = _estimate_false_collision_rates(
            sample, radius, seed
        )

        def estimate_false_hits(n_shared: int, n_per_table: int = 0) -> float:
            return (
                n_vectors
                * pair_weight
                * (p_far**n_shared * p_far_sketch**n_per_table).sum()
            )

        n_shared = min(
            _SHARED_PROJECTIONS,
            key=lambda n: (1 + estimate_false_hits(n) / slice_size) / p_near**n,
        )
        for n_per_table in count():
            p_table = p_near_sketch**n_per_table
            tables = _required_trials(p_table, _BAND_MISS_RATE)
            bands = _required_trials(
                p_near**n_shared * (1 - (1 - p_table) ** tables), 0.9 * (1 - recall)
            )
            meets_target = estimate_false_hits(n_shared, n_per_table) <= max(
                FALSE_CANDIDATES_PER_VECTOR / (bands * tables), _SMALL_BUCKET_SIZE
            )
            if meets_target or estimate_false_hits(
                n_shared, n_per_table + 1
            ) / p_near > _LEAST_USEFUL_CUT * estimate_false_hits(n_shared, n_per_table):
                break
        # Spend the remaining false-negative budget on the sketch filter, via the Laurent-Massart chi-squared tail bound.
        tail_exponent = -math.log(0.1 * (1 - recall))
        norm_bound = math.sqrt(
            SKETCH_BYTES
            + 2 * math.sqrt(SKETCH_BYTES * tail_exponent)
            + 2 * tail_exponent
        )
        sketch_radius = _SKETCH_SCALE * radius * norm_bound + math.sqrt(
            SKETCH_BYTES + 1
        )
        return cls(
            radius,
            sketch_radius,
            bands,
            n_shared,
            tables,
            n_per_table,
            estimate_false_hits(n_shared),
            seed,
        )

    def band_keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a row per unit vector with its key in each band. Vectors of different dimensions share no keys."""
        rng = np.random.default_rng([self.seed, 0, unit_vectors.shape[1]])
        width = _CELL_WIDTH_IN_RADII * self.radius
        keys = mix64(
            np.full((len(unit_vectors), self.bands), unit_vectors.shape[1], np.uint64)
        )
        points = _round_to_grid(unit_vectors)
        for _ in range(self.shared):
            projected = points @ _round_to_grid(
                rng.normal(size=(unit_vectors.shape[1], self.bands))
            )
            cells = np.floor(projected / width + rng.random(self.bands)).astype(
                np.int64
            )
            keys = mix64(keys + cells.view(np.uint64))
        return keys.view(np.int64)

    def table_keys(self, sketches: np.ndarray, band: int) -> np.ndarray:
        """Return a row per sketch with its key suffix in each table of ``band``."""
        rng = np.random.default_rng([self.seed, 1, band])
        width = _sketch_cell_width(self.radius)
        shape = (self.tables, self.own)
        keys = np.empty((len(sketches), self.tables), np.uint32)
        axes = rng.integers(SKETCH_BYTES, size=shape)
        offsets = rng.integers(width, size=shape, dtype=np.int16)
        multipliers = rng.integers(1 << 32, size=self.own, dtype=np.uint32)
        for table in range(self.tables):
            keys[:, table] = (
                (sketches[:, axes[table]] + offsets[table]) // width
            ).astype(np.uint32) @ multipliers
        return keys

    def first_bands(
        self,
        keys: np.ndarray,
        sketches: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return the first band in which each pair collides, or ``bands`` if it never does.

        ``left`` and ``right`` are row indices into ``keys`` (from ``band_keys``) and ``sketches``.
        """
        first_band = np.full(len(left), self.bands)
        pending = np.arange(len(left))
        for band, band_keys in enumerate(keys.T):
            if len(
                candidates := pending[
                    band_keys[left[pending]] == band_keys[right[pending]]
                ]
            ):
                is_needed = np.zeros(len(keys), bool)
                is_needed[left[candidates]] = is_needed[right[candidates]] = True
                suffixes = self.table_keys(sketches[is_needed], band)
                row_idx = is_needed.cumsum() - 1
                first_band[
                    candidates[
                        (
                            suffixes[row_idx[left[candidates]]]
                            == suffixes[row_idx[right[candidates]]]
                        ).any(axis=1)
                    ]
                ] = band
                pending = pending[first_band[pending] > band]
        return first_band


def compute_sketches(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    """Return a row of ``SKETCH_BYTES`` quantized Gaussian projections for each unit vector."""
    directions = np.random.default_rng([seed, 2, unit_vectors.shape[1]]).normal(
        size=(unit_vectors.shape[1], SKETCH_BYTES)
    )
    return _quantize_to_int8(_round_to_grid(unit_vectors) @ _round_to_grid(directions))


def find_similar_pairs(
    points: np.ndarray, thresholds: np.ndarray, buckets: np.ndarray, groups: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs whose dot product is at least the sum of their ``thresholds``.

    Only rows in the same bucket and different groups are paired. Rows must be sorted by bucket and group, so each
    row's candidates form a contiguous range after it. Each block of rows is multiplied only with the blocks that
    overlap these ranges, vectorized across buckets.
    """
    boundaries = run_offsets(buckets, groups), run_offsets(buckets)
    starts, ends = (np.repeat(offsets[1:], np.diff(offsets)) for offsets in boundaries)
    block_starts = np.arange(0, len(points), _BLOCK_SIZE)
    has_candidates = starts < ends
    first_block = (
        np.minimum.reduceat(np.where(has_candidates, starts, len(points)), block_starts)
        // _BLOCK_SIZE
    )
    block_counts = np.maximum(
        np.maximum.reduceat(np.where(has_candidates, ends - 1, -1), block_starts)
        // _BLOCK_SIZE
        + 1
        - first_block,
        0,
    )
    left_blocks = np.repeat(np.arange(len(block_starts)), block_counts)
    right_blocks = (
        first_block[left_blocks]
        + np.arange(len(left_blocks))
        - offsets_from_lengths(block_counts)[left_blocks]
    )

    row_idx = np.minimum(
        block_starts[:, None] + np.arange(_BLOCK_SIZE), len(points) - 1
    )
    points = points[row_idx]
    thresholds = thresholds[row_idx]
    batch_size = max(
        1, _MAX_CELLS_PER_BATCH // (_BLOCK_SIZE * max(_BLOCK_SIZE, points.shape[2]))
    )
    for start in range(0, len(left_blocks), batch_size):
        left_batch = left_blocks[start : start + batch_size]
        right_batch = right_blocks[start : start + batch_size]
        products = points[left_batch] @ points[right_batch].transpose(0, 2, 1)
        pair, cell = np.divmod(
            np.flatnonzero(
                products
                >= thresholds[left_batch, :, None] + thresholds[right_batch, None]
            ),
            _BLOCK_SIZE**2,
        )
        left = left_batch[pair] * _BLOCK_SIZE + cell // _BLOCK_SIZE
        right = right_batch[pair] * _BLOCK_SIZE + cell % _BLOCK_SIZE
        is_candidate = (starts.take(left, mode="clip") <= right) & (
            right < ends.take(left, mode="clip")
        )
        yield left[is_candidate], right[is_candidate]


def _estimate_false_collision_rates(
    sample: list[np.ndarray], radius: float, seed: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Estimate collision probabilities for sampled pairs farther apart than ``radius``.

    Returns:
        The probabilities under one shared projection, those under one sketch projection, and the weight per pair.
    """
    projection_probs = []
    sketch_probs = []
    n_pairs = 0
    for unit_vectors in sample:
        sketches = compute_sketches(unit_vectors, seed)
        for shift in range(1, min(len(unit_vectors), 17)):
            distances = np.linalg.norm(
                unit_vectors - np.roll(unit_vectors, shift, axis=0), axis=1
            )
            is_far = distances > radius
            projection_probs.extend(
                map(
                    _collision_probability,
                    _CELL_WIDTH_IN_RADII * radius / distances[is_far],
                )
            )
            sketch_probs.extend(
                _sketch_collision_probability(
                    sketches, np.roll(sketches, shift, axis=0), radius
                )[is_far]
            )
            n_pairs += len(unit_vectors)
    return np.array(projection_probs), np.array(sketch_probs), 1 / max(n_pairs, 1)


def _collision_probability(width_in_distances: float) -> float:
    """Return the probability that one projection maps two points to the same cell."""
    t = width_in_distances
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (
        1 - math.exp(-t * t / 2)
    )


def _sketch_collision_probability(
    left: np.ndarray, right: np.ndarray, radius: float
) -> np.ndarray:
    """Return each sketch pair's collision probability for a randomly chosen projection and cell offset."""
    return np.maximum(
        1 - np.abs(left.astype(int) - right) / _sketch_cell_width(radius), 0
    ).mean(axis=1)


def _sketch_cell_width(radius: float) -> int:
    return math.ceil(_CELL_WIDTH_IN_RADII * radius * _SKETCH_SCALE)


def _required_trials(collision_probs: np.ndarray, max_miss_rate: float) -> int:
    """Return the fewest trials with a mean miss rate of at most ``max_miss_rate``, given per-pair probabilities."""
    return bisect_left(
        range(1 << 30),
        True,
        key=lambda trials: ((1 - collision_probs) ** trials).mean() <= max_miss_rate,
    )


def _quantize_to_int8(projections: np.ndarray) -> np.ndarray:
    return np.rint(projections * _SKETCH_SCALE).clip(-127, 127).astype(np.int8)


def _round_to_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
