"""Vectorised 64-bit hashing of byte ranges and of sequences of hashes."""

import numpy as np

from casetide.llm.arrays import counts_to_bounds, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]``, reading eight bytes at a time."""
    words = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    lengths = ends - starts
    hashes = mix(words[starts] & _LOW_BYTES[np.minimum(lengths, 8)])

    long_ranges = np.flatnonzero(lengths > 8)
    counts = (lengths[long_ranges] - 1) // 8
    word_indexes = concat_ranges(1, counts)
    offsets = np.repeat(starts[long_ranges], counts) + 8 * word_indexes
    tail_words = (
        words[offsets]
        & _LOW_BYTES[np.minimum(np.repeat(ends[long_ranges], counts) - offsets, 8)]
    )
    hashes[long_ranges] += np.add.reduceat(
        mix(tail_words + word_indexes.view(np.uint64) * GOLDEN_RATIO_64),
        counts_to_bounds(counts)[:-1],
    )
    return mix(hashes + lengths.view(np.uint64))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial rolling hash of each ``hashes[start:end]`` using prefix sums."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(np.full(len(hashes) + 1, _GOLDEN_RATIO_INVERSE))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
