"""Word shingling for UTF-8 text. Tokenisation splits on ASCII whitespace and lowercases only A to Z."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.hashing import hash_byte_strings, mix_bits

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of ``width``-word shingles. Shorter texts produce one shingle, or none if they have no words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the shingles of ``shingle_set`` as sorted, deduplicated 64-bit hashes."""
    word_hashes = hash_byte_strings(text.lower().split())
    num_shingles = max(len(word_hashes) - width + 1, min(len(word_hashes), 1))
    combined = np.zeros(num_shingles, np.uint64)
    for offset in range(min(width, len(word_hashes))):
        combined = combined * _HASH_BASE + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(mix_bits(combined))
    return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    """Return whether the Jaccard similarity of two shingle sets, as a percentage, is at least ``percent``."""
    intersection_size = len(left & right)
    return 100 * intersection_size >= percent * (
        len(left) + len(right) - intersection_size
    )
