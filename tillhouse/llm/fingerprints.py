"""Similarity digests built from a text's statistically improbable features (Roussev, 2010).

Entropy is computed over 64-byte sliding windows. Windows whose entropy is rare in the corpus are
unlikely to match by chance, so the locally rarest are inserted into a chain of small Bloom filters.
Similarity measures how far the overlap between two texts' filters exceeds the overlap expected by chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import utf8
from tillhouse.llm.hashing import hash_byte_strings, sliding_minimum
from tillhouse.llm.tasks import Batches, batch_udf, configure_llm_session, row_udf

WINDOW = 64
# Entropy is scaled from 0 to this value. Windows near either end are padding or tables, not features.
MAX_ENTROPY = 1000
_INFORMATIVE_ENTROPY_RANGE = slice(101, 991)
# A window is a feature if it is the rarest in at least _MIN_VOTES of the neighbourhoods containing it.
_NEIGHBOURHOOD = 64
_MIN_VOTES = 16

_FILTER_BITS = 2048
_FILTER_FEATURES = 160
_BIT_SHIFTS = np.arange(0, 55, 11, dtype=np.uint64)
# Overlap must exceed its expected value by both this fraction of the gap to the maximum and this many
# standard deviations. The second threshold matters for filters with very few features.
_NOISE_MARGIN = 0.3
_NOISE_DEVIATIONS = 4

# c * log2(c) in fixed point, so that rolling sums are exact and equal windows get equal entropies.
_FIXED_POINT_SCALE = 1 << 16
_WEIGHT = np.rint(
    np.arange(WINDOW + 1) * np.log2(np.arange(WINDOW + 1).clip(1)) * _FIXED_POINT_SCALE
).astype(np.int64)
_WEIGHT_STEP = np.diff(_WEIGHT)
_CHUNK_WINDOWS = 1 << 13
_UNRANKED = MAX_ENTROPY + 1


@dataclass(frozen=True)
class Fingerprinter:
    """Build fingerprints from a corpus entropy histogram. They are comparable only if the histograms match."""

    entropy_counts: tuple[int, ...]

    @classmethod
    def fit(cls, docs_df: DataFrame) -> Fingerprinter:
        """Count window entropies in ``text``, including duplicate rows. Empty input gives all-zero counts."""
        configure_llm_session(docs_df.sparkSession)
        partial_counts_df = docs_df.select(utf8()).mapInArrow(
            _count_entropies, "entropy long, windows long"
        )
        counts = dict(partial_counts_df.groupBy("entropy").sum("windows").collect())
        return cls(tuple(counts.get(entropy, 0) for entropy in range(MAX_ENTROPY + 1)))

    def fingerprints(self, *texts: Column | str) -> Column:
        """Return an array column with a fingerprint for each of ``texts``, as colon-separated Base64 filters.

        The chain grows by one filter per roughly 9 KB of text. Null or empty text gives an empty
        fingerprint. Text too short or uniform to yield features is hashed as a single feature.
        Fingerprints depend only on the text, so identical texts have identical fingerprints.
        """
        ranks = self.ranks()

        def fingerprint_batch(rows: pa.ListArray) -> pa.ListArray:
            encoded = rows.flatten().dictionary_encode()
            digests = pa.array(
                [fingerprint(text, ranks) for text in encoded.dictionary.to_pylist()],
                pa.string(),
            )
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * num_cols, digests.take(encoded.indices)
            )

        num_cols = len(texts)
        return batch_udf(lambda: fingerprint_batch, "array<string>")(
            F.array(*map(utf8, texts))
        )

    def ranks(self) -> np.ndarray:
        """Rank entropy values by frequency, with 0 for the rarest. Ties go to the lower entropy."""
        ranks = np.full(MAX_ENTROPY + 1, _UNRANKED)
        ranks[_INFORMATIVE_ENTROPY_RANGE] = np.argsort(
            np.argsort(self.entropy_counts[_INFORMATIVE_ENTROPY_RANGE], kind="stable")
        )
        return ranks


def containment_score(left: Column | str, right: Column | str) -> Column:
    """Estimate how much of the smaller fingerprinted text is contained in the larger, from 0 to 1.

    Identical fingerprints score 1, empty against non-empty scores 0, and a null input returns null.
    """
    return row_udf(compare, "double")(left, right)


def window_entropies(data: bytes) -> Iterator[np.ndarray]:
    """Yield the entropy of each sliding window of ``data``, in chunks that fit in the CPU cache."""
    for start in range(0, len(data) - WINDOW + 1, _CHUNK_WINDOWS):
        chunk = np.frombuffer(
            data[start : start + _CHUNK_WINDOWS + WINDOW - 1], np.uint8
        )
        steps = len(chunk) - WINDOW
        # Column i holds the bytes shared by the windows at positions i and i + 1.
        overlap = np.ndarray(
            (WINDOW - 1, steps), np.uint8, chunk, offset=1, strides=(1, 1)
        )
        outgoing_counts = (
            (overlap == chunk[:steps]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        )
        incoming_counts = (
            (overlap == chunk[WINDOW:]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        )
        deltas = _WEIGHT_STEP.take(incoming_counts) - _WEIGHT_STEP.take(outgoing_counts)
        weights = np.concatenate(
            ([_WEIGHT[np.bincount(chunk[:WINDOW])].sum()], deltas)
        ).cumsum()
        yield (_WEIGHT[WINDOW] - weights) * MAX_ENTROPY // _WEIGHT[WINDOW]


def select_features(data: bytes, ranks: np.ndarray) -> list[int]:
    """Return offsets of windows that are rarest in at least ``_MIN_VOTES`` neighbourhoods (leftmost on ties)."""
    padding = np.full(_NEIGHBOURHOOD - 1, _UNRANKED, np.int16)
    window_ranks = np.concatenate(
        [
            padding,
            *(ranks.take(part).astype(np.int16) for part in window_entropies(data)),
            padding,
        ]
    )
    offsets = []
    for start in range(0, len(data) - WINDOW + 1, _CHUNK_WINDOWS):
        chunk = window_ranks[start : start + _CHUNK_WINDOWS + 2 * len(padding)].astype(
            np.int32
        )
        min_indices = (
            sliding_minimum(
                chunk << 16 | np.arange(len(chunk), dtype=np.int32), _NEIGHBOURHOOD
            )
            & 0xFFFF
        )
        is_feature = (np.bincount(min_indices, minlength=len(chunk)) >= _MIN_VOTES) & (
            chunk != _UNRANKED
        )
        offsets += (
            start + np.flatnonzero(is_feature[len(padding) : -len(padding)])
        ).tolist()
    return offsets


def fingerprint(data: bytes, ranks: np.ndarray) -> str:
    """Encode the distinct features of ``data``, in text order, as a chain of Bloom filters."""
    if not data:
        return ""
    features = list(
        dict.fromkeys(
            data[offset : offset + WINDOW] for offset in select_features(data, ranks)
        )
    ) or [data]
    bit_positions = (hash_byte_strings(features)[:, None] >> _BIT_SHIFTS) % _FILTER_BITS
    chain = []
    for start in range(0, len(features), _FILTER_FEATURES):
        bits = np.zeros(_FILTER_BITS, bool)
        bits[bit_positions[start : start + _FILTER_FEATURES]] = True
        chain.append(base64.b64encode(np.packbits(bits)).decode())
    return ":".join(chain)


def compare(left: str | None, right: str | None) -> float | None:
    """Score each filter in the smaller chain by its best match in the larger; return the popcount-weighted mean."""
    if left is None or right is None:
        return None
    if left == right or not left or not right:
        return float(left == right)
    (small, small_counts), (large, large_counts) = sorted(
        map(_decode_filters, sorted((left, right))), key=lambda x: x[1].sum()
    )
    best_scores = []
    for bloom_filter, bit_count in zip(small, small_counts):
        expected = bit_count * large_counts / _FILTER_BITS
        max_overlap = np.minimum(bit_count, large_counts)
        threshold = expected + np.maximum(
            _NOISE_MARGIN * (max_overlap - expected),
            _NOISE_DEVIATIONS * np.sqrt(expected),
        )
        excess = _count_set_bits(bloom_filter & large) - threshold
        best_scores.append(
            (excess[excess > 0] / (max_overlap - threshold)[excess > 0]).max(
                initial=0.0
            )
        )
    return float(np.dot(best_scores, small_counts) / small_counts.sum())


def _decode_filters(chain: str) -> tuple[np.ndarray, np.ndarray]:
    data = b"".join(map(base64.b64decode, chain.split(":")))
    filters = np.frombuffer(data, np.uint64).reshape(-1, _FILTER_BITS // 64)
    return filters, _count_set_bits(filters)


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int64)


def _count_entropies(batches: Batches) -> Batches:
    counts = np.zeros(MAX_ENTROPY + 1, np.int64)
    for batch in batches:
        for data in batch.column(0).to_pylist():
            for entropies in window_entropies(data):
                counts += np.bincount(entropies, minlength=len(counts))
    yield pa.record_batch(
        {"entropy": np.flatnonzero(counts), "windows": counts[counts > 0]}
    )
