"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casetide.llm.arrays import (
    counts_to_bounds,
    owners,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from casetide.llm.hashing import GOLDEN_RATIO_64, mix, run_hashes
from casetide.llm.texts import TextBuffer

_UNFILLED = np.iinfo(np.uint64).max
_ELEMENT_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class ShingleSets:
    """A sorted set of 64-bit shingle hashes per text, stored as flat ``elements`` with offsets in ``bounds``."""

    elements: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.elements[self.bounds[row] : self.bounds[row + 1]]

    def digests(self) -> np.ndarray:
        """Return a digest of two 64-bit values per set. Equal sets have equal digests."""
        return segment_sums(
            np.column_stack([self.elements, mix(self.elements)]), self.bounds, np.uint64
        )


def shingle_sets(column: pa.Array, shingle_size: int) -> ShingleSets:
    """Return the distinct hashes of each text's ``shingle_size``-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle containing all of them. A text with no words yields none.
    """
    words = TextBuffer(pc.ascii_lower(column)).words
    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    starts = concat_ranges(words.bounds[:-1], counts)
    bounds = counts_to_bounds(counts)
    text_indices = owners(bounds)
    shingles = run_hashes(
        words.hashes,
        starts,
        np.minimum(starts + shingle_size, words.bounds[text_indices + 1]),
    )
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_indices = run_bounds(shingles, text_indices)[:-1]
    return ShingleSets(
        shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)
    )


def compute_signatures(sets: ShingleSets, signature_size: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``signature_size`` values for each set.

    Two signatures match at each position with probability equal to the sets' Jaccard similarity.
    Every element draws its own permutation of the positions. Its candidate value for the position at
    rank ``j`` is ``j`` plus a random fraction, and each position keeps the minimum. One element therefore
    rarely supplies the minimum at two positions, which gives lower variance than independent hashes.
    """
    signatures = np.full((len(sets.sizes), signature_size), _UNFILLED)
    rows = owners(sets.bounds)
    for start in range(0, len(rows), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        _update_signatures(signatures, sets.elements[batch], rows[batch])
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket key per set and band, hashed from the band's index and all of its values."""
    position_hashes = mix(
        signatures + GOLDEN_RATIO_64 * np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return position_hashes.reshape(len(signatures), num_bands, -1).sum(axis=2)


def _update_signatures(
    signatures: np.ndarray, rng_states: np.ndarray, rows: np.ndarray
) -> None:
    """Update ``signatures`` in place by running all elements' Fisher-Yates shuffles, one rank at a time.

    A set exits early once all of its positions hold values from ranks lower than the next one.
    """
    size = signatures.shape[1]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(rng_states)
    )
    offsets = np.arange(len(rng_states)) * size
    bounds = run_bounds(rows)
    active_rows = rows[bounds[:-1]]
    counts = np.diff(bounds)
    for rank in range(size):
        can_improve = signatures[active_rows].max(axis=1) >> 32 >= rank
        if not can_improve.all():
            active_mask = np.repeat(can_improve, counts)
            rng_states = rng_states[active_mask]
            rows = rows[active_mask]
            offsets = offsets[active_mask]
            active_rows = active_rows[can_improve]
            counts = counts[can_improve]
        if not len(active_rows):
            return
        rng_states = rng_states + GOLDEN_RATIO_64
        random_bits = mix(rng_states)
        swap_indices = (
            offsets + rank + ((random_bits >> 32) * (size - rank) >> 32).view(np.int64)
        )
        positions = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            rows * size + positions,
            random_bits & 0xFFFFFFFF | rank << 32,
        )
