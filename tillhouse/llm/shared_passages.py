"""Detection of texts that share a passage of a given word count, regardless of its byte length.

Each sliding window selects a minimizer (its stem): an n-gram one third of the window's length, chosen
by content alone. Consecutive windows usually select the same stem and together form its context. Texts
are joined on stems and contexts, and individual windows are compared only where that is inconclusive.
There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import prefilter_by_keys
from tillhouse.llm.hashing import hash_byte_strings, sliding_minimum
from tillhouse.llm.scratch import ScratchSpace
from tillhouse.llm.tasks import row_udf
from tillhouse.operators.skew import skew_join

OUTLINE_SCHEMA = "struct<stem: array<long>, context: array<long>>"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class WordWindows:
    """Sliding windows of ``num_words`` words over a text. Words are delimited by runs of ASCII whitespace."""

    def __init__(self, num_words: int) -> None:
        if num_words < 3:
            raise ValueError("a passage must have at least 3 words")
        self.words = num_words
        self._stem = num_words // 3
        # The shift excludes bytes beyond the shortest possible stem from the hash.
        self._multiplier = _MULTIPLIER << max(0, 64 - 16 * self._stem)

    def outline(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's stem hashes and context hashes, matching ``OUTLINE_SCHEMA``."""
        text, word_offsets = _normalize_whitespace(data)
        stem_starts, run_bounds = self._picks(text, word_offsets)
        context_hashes = _hash_spans(
            text,
            word_offsets[run_bounds[:-1]],
            word_offsets[self.words - 1 :][run_bounds[1:]],
        )
        return (
            _hash_spans(
                text, word_offsets[stem_starts], word_offsets[self._stem :][stem_starts]
            ),
            context_hashes,
        )

    def windows(
        self, data: bytes, outline_indices: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the stem hash and window hash of each window in the given entries of a text's outline."""
        text, word_offsets = _normalize_whitespace(data)
        stem_starts, run_bounds = self._picks(text, word_offsets)
        runs = [
            np.arange(run_bounds[index], run_bounds[index + 1])
            for index in outline_indices
        ]
        stem_starts = stem_starts[outline_indices]
        window_starts = np.concatenate(runs)
        window_hashes = _hash_spans(
            text, word_offsets[window_starts], word_offsets[self.words :][window_starts]
        )
        return (
            _hash_spans(
                text, word_offsets[stem_starts], word_offsets[self._stem :][stem_starts]
            ).repeat(list(map(len, runs))),
            window_hashes,
        )

    def _picks(
        self, text: bytes, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each stem's starting word index, and the first window to select each stem with the window count appended."""
        if len(word_offsets) <= self.words:
            return word_offsets[:0], word_offsets[:1]
        ngram_prefixes = np.ndarray(len(text), "<u8", text + bytes(7), strides=1)[
            word_offsets[: -self._stem]
        ]
        # The low 32 bits hold the position, so ties for the minimum hash go to the leftmost one.
        keys = ngram_prefixes * self._multiplier & ~_LOW_32_BITS_MASK | np.arange(
            len(ngram_prefixes), dtype=np.uint64
        )
        minimizers = sliding_minimum(keys, self.words - self._stem + 1)
        is_boundary = np.ones(len(minimizers) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        run_bounds = is_boundary.nonzero()[0]
        return (minimizers[run_bounds[:-1]] & _LOW_32_BITS_MASK).view(
            np.int64
        ), run_bounds


def find_texts_with_shared_passages(
    docs: DataFrame, texts: DataFrame, windows: WordWindows, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``string`` id of each text that shares at least one word window with another row.

    ``texts`` has the ``string`` id, ``digest``, ``copies`` and ``outline`` of each distinct ``data`` value in ``docs``.
    """
    stems = texts.select(
        "string", F.posexplode("outline.stem").alias("index", "stem"), "outline.context"
    )
    stem_contexts = stems.withColumn("context", F.get("context", "index"))
    repeated_stems = scratch.table(
        stems.groupBy("stem").count().filter(F.col("count") > 1).select("stem")
    )
    stem_matches = scratch.table(
        skew_join(
            prefilter_by_keys(stem_contexts, repeated_stems, "stem"),
            repeated_stems,
            "stem",
            "left_semi",
        )
    )

    # Any text containing a context has all of its windows, so one representative per context is enough.
    in_multiple_texts = (F.min("string") < F.max("string")).alias("several")
    representative_cols = F.min("string").alias("string"), F.min_by(
        "index", "string"
    ).alias("index")
    contexts = scratch.table(
        stem_matches.groupBy("stem", "context").agg(
            in_multiple_texts, *representative_cols
        )
    )
    duplicate_texts = texts.filter((F.col("copies") > 1) & (F.size("outline.stem") > 0))
    context_matches = skew_join(
        stem_matches, contexts.filter("several"), ["stem", "context"], "left_semi"
    )
    confirmed_ids = scratch.table(
        context_matches.select("string")
        .union(duplicate_texts.select("string"))
        .distinct()
    )

    unresolved_stems = (
        contexts.filter(~F.col("several"))
        .join(confirmed_ids, "string", "left_anti")
        .select("stem")
        .distinct()
    )
    candidate_indices = (
        skew_join(contexts, unresolved_stems, "stem", "left_semi")
        .groupBy("string")
        .agg(F.collect_list("index"))
    )
    to_compare = scratch.table(
        candidate_indices.toDF("string", "chosen").join(
            texts.select("string", "digest"), "string"
        )
    )
    distinct_texts = (
        prefilter_by_keys(docs, to_compare, "digest")
        .groupBy("digest")
        .agg(F.first("data").alias("data"))
    )
    window_hashes_udf = row_udf(
        windows.windows, "struct<stem: array<long>, window: array<long>>"
    )
    hash_arrays = distinct_texts.join(to_compare, "digest").select(
        "string", window_hashes_udf("data", "chosen").alias("hashes")
    )
    exploded = hash_arrays.select(
        "string",
        F.inline(F.arrays_zip("hashes.stem", "hashes.window")).alias("stem", "window"),
    )
    window_hashes = scratch.table(exploded)
    shared_windows = (
        window_hashes.groupBy("stem", "window").agg(in_multiple_texts).filter("several")
    )
    return (
        skew_join(window_hashes, shared_windows, ["stem", "window"], "left_semi")
        .select("string")
        .union(confirmed_ids)
        .distinct()
    )


def _normalize_whitespace(data: bytes) -> tuple[bytes, np.ndarray]:
    """Return the text with one space after each word, and its word start offsets with the text length appended."""
    characters = np.frombuffer(
        (b" " + data + b" ").translate(_WHITESPACE_TO_SPACE), np.uint8
    )
    is_space = characters == ord(" ")
    is_repeated_space = is_space[1:] & is_space[:-1]
    if is_repeated_space.any():
        characters = characters[np.append(True, ~is_repeated_space)]
        is_space = characters == ord(" ")
    return characters[1:].tobytes(), is_space.nonzero()[0]


def _hash_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return hash_byte_strings(
        text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ).view(np.int64)
