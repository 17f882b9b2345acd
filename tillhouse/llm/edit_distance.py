"""Levenshtein distance between sequences using Myers' bit-parallel algorithm (1999).

Each column of the distance matrix is stored as two bit vectors marking its positive and negative
vertical deltas. Python integers have arbitrary precision, so patterns can be any length.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

Symbols = Sequence[Hashable]


def edit_distance(left: Symbols, right: Symbols) -> int:
    """Return the minimum number of insertions, deletions and substitutions to turn ``left`` into ``right``."""
    prefix_length = _common_prefix_length(left, right)
    left = left[prefix_length:][::-1]
    right = right[prefix_length:][::-1]
    suffix_length = _common_prefix_length(left, right)
    left = left[suffix_length:]
    right = right[suffix_length:]
    if not left or not right:
        return len(left) + len(right)
    *_, distance = _iter_last_row_distances(left, right, anchored=True)
    return distance


def substring_edit_distance(pattern: Symbols, text: Symbols) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    return (
        min(
            _iter_last_row_distances(pattern, text, anchored=False),
            default=len(pattern),
        )
        if pattern
        else 0
    )


def _iter_last_row_distances(
    pattern: Symbols, text: Symbols, anchored: bool
) -> Iterator[int]:
    """Yield the distance to ``pattern`` after each symbol of ``text``. Unanchored matches may start anywhere."""
    symbol_masks: dict[Hashable, int] = {}
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        horiz_pos = horiz_pos << 1 | anchored
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance


def _common_prefix_length(left: Symbols, right: Symbols) -> int:
    mismatches = (index for index, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))
