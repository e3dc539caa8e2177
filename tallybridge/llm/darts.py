"""DartMinHash (Christiani, 2020): MinHash signatures of weighted sets in time linear in their size.

Each element maps to a strip of the plane whose width is its weight and whose rank axis is unbounded. Hashing places
darts on the strips, one per unit area on average and at the same positions for every set. A set generates darts only
up to the rank expected to fill its signature, and keeps the lowest-ranked dart for each signature coordinate.
The probability that two sets agree on a coordinate equals their weighted Jaccard similarity.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybridge.llm import arrays

# Poisson(1) CDF scaled to 64 bits: a unit-area cell whose hash is below the n-th limit has at most n darts.
_DART_COUNT_LIMITS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(15)]) * 2.0**64
).astype(np.uint64)

_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class WeightedSets:
    """Non-empty weighted sets. Set i's distinct `elements` and positive `weights` start at offset `bounds[i]`."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, n_words: int) -> "WeightedSets":
        """Build each text's lowercased `n_words`-word shingles, weighted by count. A shorter text is one shingle."""
        words = arrays.Words(pc.utf8_lower(texts))
        word_counts = np.diff(words.bounds)
        padded_starts = words.bounds[:-1] + n_words * np.arange(len(texts))
        padded = np.zeros(len(words) + n_words * len(texts), np.uint64)
        padded[arrays.concat_ranges(padded_starts, word_counts)] = words.hashes()
        n_shingles = np.maximum(word_counts - n_words + 1, 1)
        shingles = arrays.window_hashes(padded, n_words)[
            arrays.concat_ranges(padded_starts, n_shingles)
        ]

        bounds = arrays.counts_to_bounds(n_shingles)
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        is_run_start = arrays.run_start_mask(shingles)
        is_run_start[bounds[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_starts],
            np.diff(run_starts, append=len(shingles)),
            np.searchsorted(run_starts, bounds),
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-element values within each set."""
        return np.add.reduceat(values, self.bounds[:-1])

    def members(self, set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the element indices and sizes of the given sets."""
        sizes = self.bounds[set_ids + 1] - self.bounds[set_ids]
        return arrays.concat_ranges(self.bounds[set_ids], sizes), sizes


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return a signature matrix with one row of `size` dart fingerprints per set."""
    signatures = np.zeros((len(sets.bounds) - 1, size), np.uint64)
    total_weights = sets.sums(sets.weights)
    n_darts = size * (math.log(size) + 2)
    pending = np.arange(len(signatures))
    while len(pending):
        indices, set_sizes = sets.members(pending)
        max_ranks = np.repeat(n_darts / total_weights[pending], set_sizes)
        element_idx, ranks, fingerprints = _generate_darts(
            sets.elements[indices], sets.weights[indices], max_ranks
        )
        coordinates = ((fingerprints >> _HALF) * np.uint64(size) >> _HALF).astype(
            np.int64
        )
        slots = np.repeat(pending * size, set_sizes)[element_idx] + coordinates
        min_ranks = np.full(signatures.size, np.inf)
        np.minimum.at(min_ranks, slots, ranks)
        min_dart_idx = np.flatnonzero(ranks == min_ranks[slots])
        signatures.flat[slots[min_dart_idx]] = fingerprints[min_dart_idx]
        pending = pending[
            np.isinf(min_ranks.reshape(signatures.shape)[pending]).any(axis=1)
        ]
        n_darts *= 2
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, rank and fingerprint of each dart below `max_ranks` in the elements' strips.

    Each strip is split into regions of width 1, 2, 4, ..., and each region into unit-area cells along the rank axis.
    """
    n_regions = np.ceil(np.log2(weights + 1)).astype(np.int64)
    element_idx = arrays.counts_to_group_ids(n_regions)
    widths = 1 << arrays.concat_ranges(0, n_regions)
    region_hashes = arrays.combine(elements[element_idx], widths)
    # Extent of the strip within each region, in cells, along the weight axis (x) and the rank axis (y).
    max_x = (weights[element_idx] - (widths - 1)) / widths
    max_y = max_ranks[element_idx] * widths

    n_cells = np.ceil(max_y).astype(np.int64)
    region_idx = arrays.counts_to_group_ids(n_cells)
    cell_offsets = arrays.concat_ranges(0, n_cells)
    cell_hashes = arrays.combine(region_hashes[region_idx], cell_offsets)

    n_darts = np.searchsorted(_DART_COUNT_LIMITS, cell_hashes)
    cell_idx = arrays.counts_to_group_ids(n_darts)
    darts = arrays.combine(cell_hashes[cell_idx], arrays.concat_ranges(1, n_darts))
    region_idx = region_idx[cell_idx]
    x = (darts & _LOW_HALF) * 2.0**-32
    y = cell_offsets[cell_idx] + (darts >> _HALF) * 2.0**-32
    hits = np.flatnonzero((x < max_x[region_idx]) & (y < max_y[region_idx]))
    region_idx = region_idx[hits]
    return (
        element_idx[region_idx],
        y[hits] / widths[region_idx],
        arrays.mix64(darts[hits]),
    )
