"""Hashing helpers over NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest


def hash_byte_strings(pieces: Iterable[bytes]) -> np.ndarray:
    """A 64-bit hash of each byte string."""
    return np.fromiter(map(xxh3_64_intdigest, pieces), np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits mixed, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """The first ``count`` of a fixed series of odd, random-looking 64-bit numbers."""
    return mix_bits(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ) | np.uint64(1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
