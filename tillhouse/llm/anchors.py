"""Content-defined chunking: split bytes into phrases at anchors that depend only on the following bytes.

The anchors form a string synchronising set (Kempa and Kociumaka, 2019). Every occurrence of a substring has
anchors at the same relative offsets, and every window of ``reach`` bytes contains one. Suffixes that start at
anchors have the same order as their phrase sequences, so sorting the sequences sorts the suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from xxhash import xxh3_128_digest

from tillhouse.llm.hashing import hash_byte_strings, sliding_minimum

PHRASE_SCHEMA = "string long, entry int, offset long, phrase binary, depth int, stem binary, rest binary, lead binary"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1 << 16


class AnchorSelector:
    """Select anchors for finding duplicate substrings of ``min_length`` bytes.

    At least ``stem`` bytes of each such substring follow its first anchor.
    """

    def __init__(self, min_length: int) -> None:
        if min_length < 3:
            raise ValueError("min_length must be at least 3")
        self.min_length = min_length
        self.reach = min_length // 3
        self.stem = min_length - self.reach + 1
        self._gram = min(8, self.reach)
        self._context = self.reach + self._gram

    def anchors(self, data: bytes) -> np.ndarray:
        """Return the start offsets of windows of ``reach + 1`` n-gram hashes whose minimum is at either end."""
        chunk_anchors = [np.empty(0, np.int64)]
        for start in range(0, len(data) - self._context + 1, _CHUNK_BYTES):
            chunk = data[start : start + _CHUNK_BYTES + self._context - 1]
            ngrams = np.ndarray(
                len(chunk) - self._gram + 1, "<u8", chunk + bytes(7), strides=1
            )
            hashes = ((ngrams << 64 - 8 * self._gram) * _MULTIPLIER >> 32).astype(
                np.uint32
            )
            endpoint_min = np.minimum(hashes[: -self.reach], hashes[self.reach :])
            chunk_anchors.append(
                start
                + np.flatnonzero(
                    sliding_minimum(hashes, self.reach + 1) == endpoint_min
                )
            )
        return np.concatenate(chunk_anchors)

    def describe(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offset, prefix hash and context hash of each anchor that is first in a ``min_length``-byte window.

        The prefix is the ``stem`` bytes starting at the anchor; the context is the union of all windows in which it is first.
        """
        boundaries = [-1, *self.anchors(data).tolist()]
        offset_pairs = [
            (prev_offset, offset)
            for prev_offset, offset in pairwise(boundaries)
            if prev_offset + self.min_length < len(data)
        ]
        prefix_hashes = hash_byte_strings(
            data[offset : offset + self.stem] for _, offset in offset_pairs
        )
        context_hashes = hash_byte_strings(
            data[prev_offset + 1 : offset + self.min_length]
            for prev_offset, offset in offset_pairs
        )
        return (
            np.array(boundaries[1 : len(offset_pairs) + 1], np.int64),
            prefix_hashes.view(np.int64),
            context_hashes.view(np.int64),
        )

    def phrases(
        self, string_id: int, data: bytes, selected_indices: Sequence[int]
    ) -> Iterator[tuple]:
        """Yield ``PHRASE_SCHEMA`` rows for the selected anchors and those needed to cover their next ``min_length`` bytes.

        Each phrase extends through the bytes that determine the next anchor, so phrases are prefix-free
        except at the end of the input. Selected anchors also populate ``depth`` (number of phrases needed),
        ``stem`` (prefix digest), ``rest`` (remaining bytes) and ``lead`` (bytes since the previous anchor, reversed).
        """
        anchors = self.anchors(data)
        end_indices = np.searchsorted(
            anchors + self._context, anchors + self.min_length
        ).tolist()
        boundaries = [-1, *anchors.tolist(), len(data)]
        selected_indices = set(selected_indices)
        entry_index = end_index = 0
        for index, (prev_offset, offset, next_offset) in enumerate(
            zip(boundaries, boundaries[1:], boundaries[2:])
        ):
            anchor_fields = None, None, None, None
            if index in selected_indices:
                end_index = end_indices[index]
                prefix = data[offset : offset + self.stem]
                remainder = data[offset + self.stem : offset + self.min_length]
                anchor_fields = (
                    end_index - index,
                    xxh3_128_digest(prefix),
                    remainder,
                    data[prev_offset + 1 : offset][::-1],
                )
            if index < end_index:
                yield string_id, entry_index, offset, data[
                    offset : next_offset + self._context
                ], *anchor_fields
                entry_index += 1
