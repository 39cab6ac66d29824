"""Weighted sets of word shingles and their DartMinHash signatures (Christiani, 2020).

Each element has a unit-rate Poisson process of points ("darts") in the weight-rank plane. Darts are derived from
hashes, so they are the same for all sets. A dart hits a set if its weight is below the set's weight for that element.
Each dart is assigned to one signature coordinate, which stores the hit with the minimum rank. Two signatures then
match in a coordinate with probability equal to the weighted Jaccard similarity of their sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from delayflow.llm.arrays import (
    GOLDEN_RATIO_64,
    RangeHasher,
    sizes_to_offsets,
    split_by_budget,
    enumerate_runs,
    mix64,
)
from delayflow.llm.words import Words, texts_to_bytes

# Poisson(1) CDF scaled to 32 bits: a unit-area cell has more than n darts if its random value is at least entry n.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([1 / (math.e * math.factorial(n)) for n in range(12)]) * 2**32
).astype(np.uint32)
_DARTS_PER_BATCH = 150_000


@dataclass(frozen=True, eq=False)
class WeightedSets:
    """Weighted sets in CSR layout: set ``i`` is ``elements[borders[i]:borders[i + 1]]``, sorted ascending."""

    elements: np.ndarray
    weights: np.ndarray
    borders: np.ndarray

    def __len__(self) -> int:
        return len(self.borders) - 1

    def slice(self, start: int, end: int) -> WeightedSets:
        span = slice(self.borders[start], self.borders[end])
        return WeightedSets(
            self.elements[span],
            self.weights[span],
            self.borders[start : end + 1] - span.start,
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Build each text's set of hashed shingles of ``shingle_words`` lowercase words, weighted by frequency.

    A text with fewer words yields a single shingle. A text with no words is hashed whole, so it only matches texts
    that are identical after lowercasing.
    """
    lowercased = texts_to_bytes(pc.utf8_lower(texts))
    words = Words(lowercased)
    word_counts = np.diff(words.borders)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, 1)
    text_ids, positions = enumerate_runs(shingle_counts)
    starts = words.borders[text_ids] + positions
    offsets = sizes_to_offsets(shingle_counts)
    word_hashes = RangeHasher(words.folded)(words.starts, words.ends)
    shingles = RangeHasher(word_hashes)(
        starts, starts + np.minimum(word_counts, shingle_words)[text_ids]
    )
    for row in np.flatnonzero(word_counts == 0):
        shingles[offsets[row]] = xxhash.xxh3_64_intdigest(lowercased[row])
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.r_[True, shingles[1:] != shingles[:-1], True]
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return WeightedSets(
        shingles[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def weighted_jaccard(left: WeightedSets, right: WeightedSets) -> float:
    """Return the sum of minimum weights divided by the sum of maximum weights. Each argument must hold one set."""
    indices = np.minimum(
        np.searchsorted(right.elements, left.elements), len(right.elements) - 1
    )
    intersection = np.minimum(left.weights, right.weights[indices])[
        right.elements[indices] == left.elements
    ].sum()
    return intersection / (left.weights.sum() + right.weights.sum() - intersection)


def compute_minhash_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return each set's signature: the hash of the minimum-rank dart in each of ``num_hashes`` coordinates.

    Sets must be non-empty and weights positive. The cost per set grows with its element count plus
    ``num_hashes * log(num_hashes)``, not with their product.
    """
    expected_hits = math.ceil(num_hashes * (math.log(num_hashes) + 2))
    ranges = split_by_budget(np.diff(sets.borders) + expected_hits, _DARTS_PER_BATCH)
    return np.concatenate(
        [
            _earliest_darts(sets.slice(*bounds), num_hashes, expected_hits)
            for bounds in ranges
        ]
    )


def _earliest_darts(
    sets: WeightedSets, num_hashes: int, expected_hits: int
) -> np.ndarray:
    """Find the minimum-rank dart per coordinate, retrying incomplete signatures with a doubled rank limit."""
    set_ids, _ = enumerate_runs(np.diff(sets.borders))
    rank_limits = expected_hits / np.bincount(set_ids, sets.weights)
    min_ranks = np.full(len(sets) * num_hashes, np.inf)
    signatures = np.zeros(len(sets) * num_hashes, np.uint64)
    seeds = mix64(sets.elements)
    weights = sets.weights.astype(np.float64)
    while len(set_ids):
        for indices, ranks, darts in _generate_dart_hits(
            seeds, weights, rank_limits[set_ids]
        ):
            slots = set_ids[indices] * num_hashes + (
                (darts >> 32) * np.uint64(num_hashes) >> 32
            ).view(np.int64)
            np.minimum.at(min_ranks, slots, ranks)
            min_rank_hits = np.flatnonzero(ranks == min_ranks[slots])
            signatures[slots[min_rank_hits]] = darts[min_rank_hits]
        is_incomplete = np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)[set_ids]
        set_ids = set_ids[is_incomplete]
        seeds = seeds[is_incomplete]
        weights = weights[is_incomplete]
        rank_limits *= 2
    return signatures.reshape(-1, num_hashes)


def _generate_dart_hits(
    seeds: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per region, the element indices, ranks and hashes of darts below each element's weight and rank limit.

    Regions double in size along both axes. Each is divided into unit-area cells, which are wider and shorter at high
    weights and low ranks, so any rectangle anchored at the origin spans few cells regardless of its aspect ratio.
    """
    for rank_level in count():
        min_rank = 2.0**rank_level - 1
        active = np.flatnonzero(rank_limits > min_rank)
        if not len(active):
            return
        for weight_level in count():
            min_weight = 2.0**weight_level - 1
            active = active[weights[active] > min_weight]
            if not len(active):
                break
            cell_width = 2.0 ** (weight_level - rank_level)
            x_limits = np.minimum(
                (weights[active] - min_weight) / cell_width, 2.0**rank_level
            )
            y_limits = np.minimum(
                (rank_limits[active] - min_rank) * cell_width, 2.0**weight_level
            )
            region_seed = np.uint64(
                (weight_level << 16 | rank_level) * GOLDEN_RATIO_64 % 2**64
            )
            indices, dart_y, darts = _generate_region_darts(
                seeds[active] ^ region_seed, x_limits, y_limits, rank_level
            )
            yield active[indices], min_rank + dart_y / cell_width, darts


def _generate_region_darts(
    seeds: np.ndarray, x_limits: np.ndarray, y_limits: np.ndarray, rank_level: int
) -> tuple[np.ndarray, ...]:
    """Return the seed index, y position and hash of the darts in each seed's rectangle.

    Rectangles are anchored at the region's origin and measured in cells, with weight along x and rank along y.
    """
    column_counts = np.ceil(x_limits).astype(np.int64)
    seed_indices, cell_numbers = enumerate_runs(
        column_counts * np.ceil(y_limits).astype(np.int64)
    )
    rows, columns = np.divmod(cell_numbers, column_counts[seed_indices])
    cell_hashes = mix64(
        seeds[seed_indices] + ((rows << rank_level) + columns).view(np.uint64)
    )
    draws = cell_hashes.astype(np.uint32)
    cell_indices, dart_numbers = enumerate_runs(
        sum((draws >= cdf).view(np.uint8) for cdf in _POISSON_CDF_THRESHOLDS)
    )
    darts = mix64(cell_hashes[cell_indices] + dart_numbers.view(np.uint64))
    seed_indices = seed_indices[cell_indices]
    dart_y = rows[cell_indices] + darts.astype(np.uint32) * 2.0**-32
    dart_x = columns[cell_indices] + (darts >> 32).astype(np.uint32) * 2.0**-32
    in_bounds = np.flatnonzero(
        (dart_x < x_limits[seed_indices]) & (dart_y < y_limits[seed_indices])
    )
    return seed_indices[in_bounds], dart_y[in_bounds], mix64(darts[in_bounds])
