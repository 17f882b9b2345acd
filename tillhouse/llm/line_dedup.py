"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Two lines are within ``k`` edits only if deleting at most ``k`` words from each can make them equal.
Hashes of each line's deletion variants can therefore serve as join keys (Bocek et al., 2007). A line
is compared only with the earliest lines that share its keys, which avoids an all-pairs comparison.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillhouse.llm.documents import document_key, packed, unpack_rows, utf8
from tillhouse.llm.edit_distance import edit_distance
from tillhouse.llm.hashing import hash_byte_strings, odd_multipliers
from tillhouse.llm.scratch import ScratchSpace, stored
from tillhouse.llm.tasks import (
    Batches,
    flat_map,
    configure_llm_session,
    row_udf,
    iter_rows,
)
from tillhouse.operators.skew import skew_join

_LINES_SCHEMA = "array<struct<number: int, digest: binary, ends: array<long>>>"
_VARIANTS_PER_BATCH = 1 << 17
# In lines with fewer words than this, such as headings or labels, even one character changes the meaning.
_MIN_SHORT_WORDS = 5
# Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese are written without spaces, so each character counts as a word.
_UNSPACED = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_words: int = 8) -> DataFrame:
    """Remove lines that duplicate an earlier line from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are ordered by ``doc_id``, then by line number, and split into words on ASCII whitespace. In
    scripts without spaces each character is a word. Lines match if their words are equal, or if both have
    at least ``min_words`` words and a word-level edit distance of at most ``max_edits``. Two shorter lines
    with at least five whitespace-separated words each use character-level edit distance instead, with each
    run of whitespace counting as one character. An earlier line can match even if it is itself removed.
    Blank lines are always kept and are not counted. A line of ``n`` words or characters has about
    ``n ** max_edits`` variants, so ``max_edits`` above 1 is only practical for short lines.

    Null and empty texts are unchanged, and long lines are compared without truncation. Null IDs sort last,
    and rows that share an ID are ordered by a hash of their text. Rows with the same ID and text count as
    one document and get the same result. Other columns pass through unless an output column replaces them.
    """
    keyed_docs = docs.select(document_key().alias("doc"), utf8().alias("text"))
    signatures_udf = row_udf(
        partial(_compute_line_signatures, min_words=min_words), _LINES_SCHEMA
    )
    with ScratchSpace(configure_llm_session(docs.sparkSession)) as scratch:
        first_occurrences = scratch.table(
            keyed_docs.select("doc", signatures_udf("text").alias("lines"))
            .select("doc", F.inline("lines"))
            .groupBy("digest")
            .agg(F.min(F.struct("doc", "number", "ends")).alias("first"))
            .select("first.*")
        )
        retained = first_occurrences.groupBy("doc").agg(
            F.collect_list("number").alias("numbers")
        )
        if max_edits:
            candidates = scratch.table(
                _with_line_texts(
                    _find_candidate_lines(first_occurrences, max_edits), keyed_docs
                )
            )
            duplicate_ids = _find_near_duplicate_lines(
                candidates.select("line", "text"), max_edits, min_words, scratch
            )
            near_duplicates = candidates.join(duplicate_ids, "line", "left_semi")
            removals = near_duplicates.groupBy("doc").agg(
                F.collect_list("number").alias("going")
            )
            line_numbers = F.coalesce(F.array_except("numbers", "going"), "numbers")
            retained = retained.join(removals, "doc", "left").select(
                "doc", line_numbers.alias("numbers")
            )
        retained = stored(retained)
    rewrite_udf = row_udf(
        _keep_lines, "struct<text: binary, n_lines: long, n_removed: long>"
    )
    rows = packed(docs, doc=document_key()).join(retained, "doc", "left")
    rewritten = rows.withColumn(
        "new", rewrite_udf(F.col("row.text").cast("binary"), "numbers")
    )
    result = F.col("new")
    return unpack_rows(
        rewritten,
        text=result["text"].cast("string"),
        n_lines=result["n_lines"],
        n_removed=result["n_removed"],
    )


def _find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the distinct lines that may have a near duplicate. A single edit leaves the prefix or suffix intact."""
    if max_edits > 1:
        return lines.filter(F.size("ends") > 0).select("doc", "number")
    affix_hashes = lines.select("doc", "number", F.explode("ends").alias("end"))
    shared_hashes = affix_hashes.groupBy("end").count().filter(F.col("count") > 1)
    return (
        skew_join(affix_hashes, shared_hashes, "end", "left_semi")
        .select("doc", "number")
        .distinct()
    )


def _with_line_texts(positions: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the ``text`` at each line position and a ``line`` ID that increases in corpus order."""
    numbered = positions.orderBy("doc", "number").withColumn(
        "line", F.monotonically_increasing_id()
    )
    positions_by_doc = numbered.groupBy("doc").agg(
        F.collect_list(F.struct("line", "number")).alias("places")
    )

    def select_lines(text: bytes, numbers: list[int]) -> list[bytes]:
        lines = text.split(b"\n")
        return [lines[line_number] for line_number in numbers]

    matched_docs = docs.join(positions_by_doc, "doc").dropDuplicates(["doc"])
    with_texts = matched_docs.withColumn(
        "texts", row_udf(select_lines, "array<binary>")("text", "places.number")
    )
    return with_texts.select("doc", F.inline(F.arrays_zip("places", "texts"))).select(
        "doc", "places.*", F.col("texts").alias("text")
    )


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, min_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the IDs of ``lines`` that are within ``max_edits`` of an earlier line.

    Deleting a word from both lines at the same gap counts as one substitution, and every other deletion
    counts as a separate edit. The join keys therefore include the gaps treated as substitutions, so it is
    sufficient to compare against the earliest line for each key.
    """
    gap_names = [f"gap_{index}" for index in range(max_edits)]
    schema = ", ".join(f"{name} long" for name in ("variant", "line", *gap_names))
    variants = scratch.table(
        lines.mapInArrow(
            partial(_emit_variants, gap_names=gap_names, min_words=min_words), schema
        )
    )
    shared_variants = (
        variants.groupBy("variant")
        .agg((F.min("line") < F.max("line")).alias("shared"))
        .filter("shared")
    )
    join_keys = scratch.table(
        skew_join(variants, shared_variants, "variant", "left_semi").select(
            "variant",
            "line",
            F.size(F.array_compact(F.array(*gap_names))).alias("deleted"),
            F.explode(_subsets(gap_names)).alias("replaced"),
        )
    )
    earliest_lines = join_keys.groupBy(
        "variant", "replaced", F.col("deleted").alias("inserted")
    ).agg(F.min("line").alias("earlier"))
    num_edits = F.col("deleted") + F.col("inserted") - F.size("replaced")
    pairs = (
        skew_join(join_keys, earliest_lines, ["variant", "replaced"])
        .filter((F.col("earlier") < F.col("line")) & (num_edits <= max_edits))
        .select("line", "earlier")
        .distinct()
    )
    # The earlier line can be a hot key, so join it last: rows carrying text make skewed partitions big enough to split.
    pair_texts = pairs.join(lines, "line").join(
        lines.toDF("earlier", "earlier_text"), "earlier"
    )

    def verify_pair(
        line_id: int, text: bytes, earlier_text: bytes
    ) -> Iterator[tuple[int]]:
        if (
            edit_distance(
                _tokenize_line(text, min_words), _tokenize_line(earlier_text, min_words)
            )
            <= max_edits
        ):
            yield (line_id,)

    return flat_map(
        pair_texts.select("line", "text", "earlier_text"), verify_pair, "line long"
    )


def _subsets(columns: Sequence[str]) -> Column:
    """Return all subsets of the non-null values in ``columns``."""
    subsets = (
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    )
    return F.array_distinct(
        F.array(
            *(
                F.array_compact(F.array(*subset).cast("array<long>"))
                for subset in subsets
            )
        )
    )


def _split_words(line: bytes) -> list[bytes]:
    if line.isascii():
        return line.split()
    return (
        _UNSPACED.sub(r" \g<0> ", line.decode(errors="surrogateescape"))
        .encode(errors="surrogateescape")
        .split()
    )


def _tokenize_line(
    line: bytes, min_words: int, words: list[bytes] | None = None
) -> list[bytes]:
    """Return edit-distance tokens: words, characters for a short line, or none if it requires an exact match."""
    words = words or _split_words(line)
    if len(words) >= min_words:
        return words
    if len(spaced_words := line.split()) < _MIN_SHORT_WORDS:
        return []
    # The leading space prevents character tokens from colliding with word tokens.
    return [
        b" %d" % ord(character)
        for character in b" ".join(spaced_words).decode(errors="surrogateescape")
    ]


def _compute_line_signatures(
    text: bytes, min_words: int
) -> list[tuple[int, bytes, list[int]]]:
    """Return each non-blank line's number, digest, and prefix and suffix hashes.

    A single edit leaves either the prefix or the suffix unchanged.
    """
    signatures = []
    for line_number, line in enumerate(text.split(b"\n")):
        if words := _split_words(line):
            num_tokens = len(tokens := _tokenize_line(line, min_words, words))
            # The unchanged affix has half the longer line's tokens. Rounding usually leaves one length to hash, not two.
            lengths = (
                {
                    _truncate_to_leading_bits(num_tokens // 2),
                    _truncate_to_leading_bits((num_tokens + 1) // 2),
                }
                if tokens
                else ()
            )
            affixes = (
                affix
                for length in lengths
                for affix in enumerate((tokens[:length], tokens[num_tokens - length :]))
            )
            affix_hashes = [
                xxh3_64_intdigest(b" ".join(affix), side) >> 1
                for side, affix in affixes
            ]
            signatures.append(
                (line_number, xxh3_128_digest(b" ".join(words)), affix_hashes)
            )
    return signatures


def _truncate_to_leading_bits(value: int) -> int:
    """Round ``value`` down by zeroing all but its three most significant bits."""
    shift = max(value.bit_length() - 3, 0)
    return value >> shift << shift


def _emit_variants(
    batches: Batches, gap_names: Sequence[str], min_words: int
) -> Batches:
    def to_record_batch(chunks: list[np.ndarray]) -> pa.RecordBatch:
        variant_hashes, line_ids, *gaps = np.concatenate(chunks, axis=1)
        columns = [
            variant_hashes,
            line_ids,
            *(pa.array(gap, mask=gap < 0) for gap in gaps),
        ]
        return pa.record_batch(columns, names=["variant", "line", *gap_names])

    buffer = []
    num_buffered = 0
    weights = odd_multipliers(0)
    for line_id, text in (row for batch in batches for row in iter_rows(batch)):
        token_hashes = hash_byte_strings(_tokenize_line(text, min_words))
        if len(token_hashes) > len(weights):
            weights = odd_multipliers(2 * len(token_hashes))
        for variants, gaps in _deletion_variants(token_hashes, weights, len(gap_names)):
            chunk = np.full((2 + len(gap_names), len(variants)), -1)
            chunk[0], chunk[1], chunk[2 : 2 + len(gaps)] = (
                variants.view(np.int64),
                line_id,
                gaps,
            )
            buffer.append(chunk)
            num_buffered += len(variants)
            if num_buffered >= _VARIANTS_PER_BATCH:
                yield to_record_batch(buffer)
                buffer, num_buffered = [], 0
    if buffer:
        yield to_record_batch(buffer)


def _deletion_variants(
    token_hashes: np.ndarray, weights: np.ndarray, max_deletions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes of all variants with up to ``max_deletions`` tokens removed, and a row of gaps per deletion.

    A variant's hash is the sum of its token hashes, weighted by their new positions. With one prefix sum
    per shift distance, each variant costs a few subtractions regardless of line length.
    """
    num_tokens = len(token_hashes)
    prefix_sums = np.zeros(
        (min(max_deletions, num_tokens) + 1, num_tokens + 1), np.uint64
    )
    for shift in range(len(prefix_sums)):
        np.cumsum(
            token_hashes[shift:] * weights[: num_tokens - shift],
            out=prefix_sums[shift, shift + 1 :],
        )
    yield prefix_sums[0, -1:], np.empty((0, 1), int)
    for deletions in range(1, len(prefix_sums)):
        position_sets = combinations(range(num_tokens), deletions)
        while (
            positions := np.array(list(islice(position_sets, _VARIANTS_PER_BATCH))).T
        ).size:
            hashes = prefix_sums[deletions, -1] + sum(
                prefix_sums[j, pos] - prefix_sums[j + 1, pos + 1]
                for j, pos in enumerate(positions)
            )
            # Number deletions at the same gap consecutively so that gaps can be compared as sets.
            gaps = (positions - np.arange(deletions)[:, None]) * max_deletions
            for i in range(1, deletions):
                gaps[i] = np.maximum(gaps[i], gaps[i - 1] + 1)
            yield hashes, gaps


def _keep_lines(
    text: bytes | None, numbers: list[int] | None
) -> tuple[bytes | None, int, int]:
    if text is None:
        return None, 0, 0
    lines = text.split(b"\n")
    retained_numbers = set(numbers or ())
    retained = [
        line
        for line_number, line in enumerate(lines)
        if line_number in retained_numbers or not line.strip()
    ]
    num_removed = len(lines) - len(retained)
    return b"\n".join(retained), len(retained_numbers) + num_removed, num_removed
