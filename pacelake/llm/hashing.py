"""Vectorized hash mixing and combining for uint64 arrays."""

import numpy as np

# The increment and the two multipliers of SplitMix64.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to decorrelate similar values."""
    values = values + _GAMMA
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return left * _GAMMA + right


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each sliding window of `n` consecutive hashes."""
    ngram_hashes = hashes
    for offset in range(1, n):
        ngram_hashes = combine_hashes(ngram_hashes[:-1], hashes[offset:])
    return ngram_hashes


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return prefix sums where `sums[end] - sums[start]` is the sum of `values[start:end]`, even after overflow."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums
