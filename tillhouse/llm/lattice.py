"""Segmentation lattices for computing likelihoods and expected counts over a subword vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Longer runs of letters are split into multiple words to bound the lattice depth.
MAX_WORD_BYTES = 250
# For longer pieces, the probability ratio between a piece and its individual bytes could overflow a float.
_MAX_PIECE_BYTES = 36

# Bytes that can occur in lowercase letters of any script. Every word is scored with a leading space.
_LETTERS = bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256))
_BYTE_TO_SYMBOL = np.zeros(256, np.int32)
_BYTE_TO_SYMBOL[list(b" " + _LETTERS)] = np.arange(1, len(_LETTERS) + 2)
_NUM_SYMBOLS = len(_LETTERS) + 2
_IS_LETTER = _BYTE_TO_SYMBOL > 1


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces of a byte-level vocabulary from a ``.tiktoken`` file."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    ]


def filter_usable_pieces(pieces: Iterable[bytes]) -> list[bytes]:
    """Return the pieces that can occur in a word, plus single-byte fallbacks so every word can be segmented."""
    short_pieces = (piece for piece in pieces if 0 < len(piece) <= _MAX_PIECE_BYTES)
    word_pieces = {
        piece for piece in short_pieces if not piece.removeprefix(b" ").strip(_LETTERS)
    }
    return sorted(word_pieces | {bytes([byte]) for byte in b" " + _LETTERS})


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split ``texts`` into lowercase runs of letters, returning the words as bytes and each word's text index."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), r"[^\x00-\x7F\p{L}\p{M}]", " "
    )
    data, text_starts = _bytes_and_offsets(
        pc.binary_join_element_wise(" ", normalized, " ", "")
    )
    is_letter = _IS_LETTER[data]
    starts, ends = (
        (np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1).reshape(-1, 2).T
    )
    too_long = ends - starts > MAX_WORD_BYTES
    if too_long.any():
        splits = [
            np.arange(start, end, MAX_WORD_BYTES)[1:]
            for start, end in zip(starts[too_long], ends[too_long])
        ]
        starts, ends = (
            np.sort(np.concatenate([bounds, *splits])) for bounds in (starts, ends)
        )
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[is_letter])]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return words.dictionary_encode(), np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )


def build_trie_edges(pieces: list[bytes]) -> np.ndarray:
    """Build a compact trie with one row per non-root state: its parent, last byte and piece ID (or -1)."""
    prefixes = sorted(
        {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
    )
    state_ids, piece_ids = (
        {value: index for index, value in enumerate(values)}
        for values in (prefixes, pieces)
    )
    return np.array(
        [
            (state_ids[prefix[:-1]], prefix[-1], piece_ids.get(prefix, -1))
            for prefix in prefixes[1:]
        ],
        np.int32,
    )


class Trie:
    """A vocabulary trie stored as a transition table for vectorized matching from every position in a text."""

    def __init__(self, edges: np.ndarray) -> None:
        parents, last_bytes, piece_ids = edges.T
        self._next = np.zeros((len(edges) + 1) * _NUM_SYMBOLS, np.int32)
        self._next[parents * _NUM_SYMBOLS + _BYTE_TO_SYMBOL[last_bytes]] = np.arange(
            1, len(edges) + 1
        )
        self._piece = np.concatenate(([-1], piece_ids))

    def occurrences(
        self, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start offsets, end offsets and IDs of pieces in ``data``, which must end in a non-letter byte."""
        symbols = _BYTE_TO_SYMBOL[data]
        starts = np.arange(len(data))
        states, length = np.zeros(len(data), np.int32), 0
        while len(starts):
            states = self._next.take(
                states * _NUM_SYMBOLS + symbols.take(starts + length)
            )
            active = np.flatnonzero(states)
            starts = starts.take(active)
            states = states.take(active)
            length = length + 1
            piece_ids = self._piece.take(states)
            matches = np.flatnonzero(piece_ids >= 0)
            yield starts.take(matches), starts.take(matches) + length, piece_ids.take(
                matches
            )


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece.

    Edges are grouped by their end offset within the word, so each step of the forward algorithm is
    vectorized across all words.
    """

    def __init__(self, words: pa.Array, trie: Trie) -> None:
        # Sort by descending length so the words that reach a given depth form a prefix of the list.
        self._order = np.argsort(-pc.binary_length(words).to_numpy(), kind="stable")
        data, offsets = _bytes_and_offsets(
            pc.binary_join_element_wise(b" ", words.take(self._order), b"\n", b"")
        )
        self._nodes = len(data)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        starts, ends, piece_ids = map(np.concatenate, zip(*trie.occurrences(data)))
        word_ids = np.repeat(np.arange(len(words)), np.diff(offsets)).take(ends)
        depths = (ends - self._firsts.take(word_ids)).astype(np.uint8)
        depth_order = np.argsort(depths, kind="stable")
        self._layers = [
            tuple(
                values.take(depth_order[low:high])
                for values in (starts, piece_ids, word_ids)
            )
            for low, high in pairwise(np.cumsum(np.bincount(depths)))
        ]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each column of ``log_probs``, marginalized over segmentations."""
        result = np.empty((len(self._order), log_probs.shape[1]))
        result[self._order] = self._forward(log_probs)[self._lasts]
        return result

    def expected_counts(
        self, log_probs: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their posterior probability."""
        log_alpha = self._forward(log_probs[:, None])[:, 0]
        node_counts = np.zeros(self._nodes)
        piece_counts = np.zeros(len(log_probs))
        node_counts[self._lasts] = frequencies[self._order]
        for depth, (starts, piece_ids, word_ids) in reversed(
            list(enumerate(self._layers, start=1))
        ):
            ends = self._firsts[word_ids] + depth
            edge_counts = node_counts[ends] * np.exp(
                log_alpha[starts] + log_probs[piece_ids] - log_alpha[ends]
            )
            node_counts[starts] += edge_counts
            piece_counts += np.bincount(piece_ids, edge_counts, len(piece_counts))
        return piece_counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros((self._nodes, log_probs.shape[1]))
        previous = np.zeros((len(self._order), log_probs.shape[1]))
        for depth, (starts, piece_ids, word_ids) in enumerate(self._layers, start=1):
            # Scale by the previous node's forward probability to avoid underflow on long words.
            terms = np.exp(
                log_alpha.take(starts, axis=0)
                + log_probs.take(piece_ids, axis=0)
                - previous.take(word_ids, axis=0)
            )
            sums = np.column_stack(
                [np.bincount(word_ids, column) for column in terms.T]
            )
            previous = previous[: len(sums)] + np.log(sums)
            log_alpha[self._firsts[: len(sums)] + depth] = previous
        return log_alpha


def _bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets
