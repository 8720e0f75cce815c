"""Shingle sets and their min-max hash signatures.

Under a random permutation, the probability that two sets have the same minimum equals their
Jaccard similarity, and the same holds for the maximum. Keeping both gives two unbiased estimates
per hash evaluation, with slightly lower variance than two independent minima. See Ji et al.,
"Min-Max Hash for Jaccard Similarity" (2013).
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from oddsmill.llm.words import (
    sizes_to_offsets,
    extend_hashes,
    sum_by_group,
    to_list_array,
    get_positions_in_groups,
    mix64,
    split_words,
)

PERMUTATIONS_PER_BAND = 3


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes per text, stored as a flat array with offsets."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build sets of ``shingle_size``-word shingles, lowercasing A-Z. A shorter text is one shingle."""
        words = split_words(texts, lower=True)
        padded_offsets = sizes_to_offsets(words.counts + shingle_size)
        padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
        padded_hashes[np.arange(len(words.starts)) + shingle_size * words.owners()] = (
            words.hashes()
        )
        shingle_hashes = padded_hashes[:-shingle_size]
        for offset in range(1, shingle_size):
            shingle_hashes = extend_hashes(
                shingle_hashes, padded_hashes[offset : offset - shingle_size]
            )

        sizes = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        values = shingle_hashes[
            np.repeat(padded_offsets[:-1], sizes) + get_positions_in_groups(sizes)
        ]
        bounds = sizes_to_offsets(sizes)
        for start, end in itertools.pairwise(bounds.tolist()):
            values[start:end].sort()
        is_new = values != np.roll(values, 1)
        is_new[bounds[:-1][sizes > 0]] = True
        return cls(values[is_new], sizes_to_offsets(is_new)[bounds])

    def as_lists(self) -> pa.Array:
        """Return each set as a list of signed 64-bit integers."""
        return to_list_array(self.values.view(np.int64), self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set; equal sets have equal digests."""
        halves = [
            sum_by_group(half, self.bounds)
            for half in (self.values, mix64(self.values))
        ]
        return [digest.tobytes() for digest in np.column_stack(halves)]

    def signatures(self, num_permutations: int, seed: int) -> np.ndarray:
        """Return the min and max hash for each permutation and set, or zeros for an empty set."""
        coefficients = np.random.default_rng(seed).integers(
            2**32, size=(num_permutations, 2)
        )
        non_empty = np.flatnonzero(np.diff(self.bounds))
        values = self.values.astype(np.uint32)
        starts = self.bounds[non_empty]
        signatures = np.zeros((num_permutations, 2, len(self.bounds) - 1), np.uint32)
        for min_max, (multiplier, increment) in zip(
            signatures, coefficients.astype(np.uint32), strict=True
        ):
            permuted = values * (multiplier | 1)
            permuted += increment
            min_max[0, non_empty] = np.minimum.reduceat(permuted, starts)
            min_max[1, non_empty] = np.maximum.reduceat(permuted, starts)
        return signatures

    def band_keys(self, num_bands: int, seed: int) -> pa.Array:
        """Return each set's LSH bucket keys, one per signature band."""
        num_sets = len(self.bounds) - 1
        signatures = self.signatures(num_bands * PERMUTATIONS_PER_BAND, seed)
        keys = np.arange(num_bands, dtype=np.uint64)
        for values in signatures.reshape(
            num_bands, 2 * PERMUTATIONS_PER_BAND, num_sets
        ).transpose(1, 2, 0):
            keys = extend_hashes(keys, values)
        return to_list_array(
            keys.ravel().view(np.int64), np.arange(num_sets + 1) * num_bands
        )


def compute_required_bands(similarity: float, miss_rate: float) -> int:
    """Return the fewest bands that keep the false negative rate at ``similarity`` within ``miss_rate``."""
    collision_prob = similarity ** (2 * PERMUTATIONS_PER_BAND)
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )
