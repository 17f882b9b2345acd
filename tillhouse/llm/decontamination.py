"""Detect benchmark contamination in documents by exact and approximate matching.

An item allowed ``k`` edits is split into ``k + 1`` segments, so any match must contain one segment unchanged.
Exact segment matches produce candidates, and the surrounding text is verified by word-level edit distance.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import document_key, packed, unpack_rows
from tillhouse.llm.edit_distance import substring_edit_distance
from tillhouse.llm.tasks import ddl_to_arrow_type, batch_udf, configure_llm_session
from tillhouse.operators.ordering import sum_before, with_running_aggregates

# Kana and Chinese characters are written without spaces, so each counts as a word.
_UNSPACED = r"\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]")


def with_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` and ``distance`` of each benchmark item found in the text, sorted by id.

    An item of ``n`` words matches if a span of the text is within ``floor(error_rate * n)`` word
    insertions, deletions or substitutions of it. Case, punctuation and whitespace are ignored. Items
    that are null or shorter than ``min_words`` words are not evidence of contamination and never match.

    The benchmark is broadcast in blocks of about ``block_bytes``. A single block requires no shuffle;
    with multiple blocks, the documents are scanned once per block.

    Each row is matched on its full text, regardless of its id. ``leaks`` is empty if the text is null
    or empty, or if the benchmark is empty. Matches are deduplicated, and a null ``item_id`` sorts
    first. An existing ``leaks`` column is overwritten; other columns are preserved.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_words at least 1"
        )
    configure_llm_session(docs_df.sparkSession)
    leak_cols = [
        _find_leaks(block_df, error_rate, min_words)
        for block_df in _split_benchmark(benchmark_df, block_bytes)
    ]
    if len(leak_cols) == 1:
        return docs_df.withColumn("leaks", F.sort_array(F.array_distinct(leak_cols[0])))
    match_dfs = (
        docs_df.select(document_key().alias("doc"), F.explode(col).alias("leak"))
        for col in leak_cols
    )
    leaks_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    )
    return unpack_rows(
        packed(docs_df, doc=document_key()).join(leaks_df, "doc", "left"),
        leaks=F.coalesce("leaks", F.array()),
    )


def tokenize_words(text: str) -> list[str]:
    """Split text into NFKC-normalised, case-folded words for matching."""
    return _WORD.findall(unicodedata.normalize("NFKC", text).casefold())


class PieceIndex:
    """An Aho-Corasick index of benchmark item segments."""

    def __init__(
        self, items: Sequence[tuple], error_rate: float, min_words: int
    ) -> None:
        tokenized = ((item_id, tokenize_words(text)) for item_id, text in items)
        self._items = [
            (key, words, int(error_rate * len(words)))
            for key, words in tokenized
            if len(words) >= min_words
        ]
        postings_by_segment = defaultdict(list)
        for item_index, (_, words, max_edits) in enumerate(self._items):
            boundaries = (
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            for start, end in pairwise(boundaries):
                postings_by_segment[_join_with_padding(words[start:end])].append(
                    (item_index, end)
                )
        self._automaton = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            self._automaton.add_word(segment, postings)
        self._automaton.make_automaton()

    def leaks_in(self, text: str | None) -> list[tuple]:
        """Return the id and minimum edit distance of each item found in ``text`` within its edit limit."""
        if not text or not self._items:
            return []
        words, leaks = tokenize_words(text), []
        for item_index, starts in self._implied_starts(
            _join_with_padding(words)
        ).items():
            item_id, pattern, max_edits = self._items[item_index]
            windows = _merged(
                (max(0, start - max_edits), start + len(pattern) + max_edits)
                for start in sorted(starts)
            )
            distance = min(
                substring_edit_distance(pattern, words[start:end])
                for start, end in windows
            )
            if distance <= max_edits:
                leaks.append((item_id, distance))
        return leaks

    def _implied_starts(self, padded_text: str) -> dict[int, set[int]]:
        """Map each item with a matching segment to the word offsets where an exact copy would start."""
        starts = defaultdict(set)
        char_offset = 0
        word_offset = 0
        for match_end, postings in self._automaton.iter(padded_text):
            word_offset += padded_text.count(" ", char_offset, match_end)
            char_offset = match_end
            for item_index, segment_end in postings:
                starts[item_index].add(word_offset - segment_end)
        return starts


def _split_benchmark(benchmark_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    items_df = benchmark_df.select("item_id", "text").filter(F.col("text").isNotNull())
    item_bytes = F.octet_length("text") + 16
    if (items_df.select(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        return [items_df]
    offsets_df = with_running_aggregates(
        items_df.distinct(), ["item_id", "text"], offset=sum_before(item_bytes)
    )
    blocks_df = offsets_df.select(
        "item_id", "text", F.floor(F.col("offset") / block_bytes).alias("block")
    )
    block_ids = [row.block for row in blocks_df.select("block").distinct().collect()]
    return [
        blocks_df.filter(F.col("block") == block_id).drop("block")
        for block_id in block_ids
    ]


def _find_leaks(block_df: DataFrame, error_rate: float, min_words: int) -> Column:
    broadcast_items = block_df.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in block_df.collect()]
    )
    leaks_ddl = f"array<struct<item_id: {block_df.schema['item_id'].dataType.simpleString()}, distance: int>>"
    leaks_type = ddl_to_arrow_type(leaks_ddl)

    def setup():
        index = PieceIndex(broadcast_items.value, error_rate, min_words)
        return lambda texts: pa.array(
            [index.leaks_in(text) for text in texts.to_pylist()], leaks_type
        )

    return batch_udf(setup, leaks_ddl)(F.col("text"))


def _join_with_padding(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _merged(windows: Iterator[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in windows:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
