"""Distributed suffix sorting with the DC3 (difference cover modulo 3) algorithm (Kärkkäinen and Sanders, 2003).

The sample consists of the suffixes at positions 1 and 2 modulo 3. Their leading triples are sorted and given
lexicographic names, the reduced strings are sorted recursively, and the non-sample suffixes are merged in.
Every sort is a range shuffle of small rows, so no task holds more than one string or one range partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.scratch import ScratchSpace
from tillhouse.llm.tasks import Batches
from tillhouse.operators.skew import skew_join

_TRIPLES_SCHEMA = "string long, entry long, first long, second long, third long"
_MERGE_KEYS_SCHEMA = (
    "first long, list long, second long, then long, string long, entry long, own long"
)
_PREFIX_SCAN_SCHEMA = (
    "string long, entry long, list long, slice int, sampled long, unsampled long"
)


def compute_suffix_ranks(
    strings_df: DataFrame, depth: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute the suffix ``ranks`` for each row of ``strings_df`` (``string`` id, ``symbols`` numbered from 1).

    Suffixes that differ within the first ``depth`` symbols are ranked lexicographically, with end of string
    sorting first. The order of the others is unspecified. Ranks may have gaps.
    """
    return _rank_suffixes_recursively(strings_df, 1, depth, scratch)


def assign_lexicographic_names(df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` with their ``count`` and a positive ``name`` that increases in sort order.

    Names depend on the partitioning of the sort, so materialise the result before reusing it.
    """
    distinct_df = df.groupBy(*df.columns).count().orderBy(*df.columns)
    return distinct_df.withColumn("name", F.monotonically_increasing_id() + 1)


def collect_string_arrays(
    entries_df: DataFrame, term_cols: Sequence[str], name: str
) -> DataFrame:
    """Collect rows into an array column ``name``, with one array per ``string``, ordered by ``entry``.

    Each element is the sum of ``term_cols``, using the maximum of each column if the entry has multiple rows.
    """
    partitioned_df = (
        entries_df.select("string", "entry", *term_cols)
        .repartition("string")
        .sortWithinPartitions("string")
    )
    return partitioned_df.mapInArrow(
        partial(_assemble_arrays, name=name), f"string long, {name} array<long>"
    )


def with_adjacent_lcp(
    df: DataFrame,
    sort_cols: Sequence[str],
    group: Sequence[str],
    text: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``before`` and ``after``: the longest common prefix (LCP) of ``text`` with each adjacent row, in bytes.

    Rows are ordered by ``sort_cols``. The length is -1 if the adjacent row is in a different ``group``.
    The first and last rows of each range partition are compared in a second pass.
    """
    initial_df = df.withColumns(
        {"before": F.lit(-1), "after": F.lit(-1), "at_end": F.lit(False)}
    )
    compute_lcp = partial(_compute_adjacent_lcp, group=group, text=text)
    lcp_df = scratch.table(
        initial_df.orderBy(*sort_cols).mapInArrow(compute_lcp, initial_df.schema)
    )
    boundary_df = (
        lcp_df.filter("at_end")
        .repartition(1)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(compute_lcp, lcp_df.schema)
    )
    return (
        lcp_df.filter(~F.col("at_end")).union(scratch.table(boundary_df)).drop("at_end")
    )


def _rank_suffixes_recursively(
    strings_df: DataFrame, step: int, depth: int, scratch: ScratchSpace
) -> DataFrame:
    """Run one level of the DC3 recursion.

    Each level derives two reduced strings from each input string. They stay interleaved in a single array,
    so a suffix's next symbol is ``step`` entries ahead and an entry's position in its own string is ``entry // step``.
    """
    triple_cols = ["first", "second", "third"]
    sample_df = strings_df.mapInArrow(
        partial(_generate_sample_triples, step=step), _TRIPLES_SCHEMA
    )
    names_df = scratch.table(assign_lexicographic_names(sample_df.select(*triple_cols)))
    sample_ranks_df = scratch.table(
        collect_string_arrays(
            skew_join(sample_df, names_df, triple_cols), ["name"], "symbols"
        )
    )
    if depth > 3 and not names_df.filter(F.col("count") > 1).isEmpty():
        sample_ranks_df = _rank_suffixes_recursively(
            sample_ranks_df, 2 * step, -(-depth // 3), scratch
        )
    joined_df = strings_df.join(
        sample_ranks_df.toDF("string", "sample_ranks"), "string", "left"
    )
    return scratch.table(_merge_suffix_ranks(joined_df, step, scratch))


def _merge_suffix_ranks(
    strings_df: DataFrame, step: int, scratch: ScratchSpace
) -> DataFrame:
    """Rank all suffixes, given the ranks of the sample suffixes.

    A non-sample suffix and a suffix of residue ``r`` both reach a sample position after ``r`` symbols, so those
    symbols and the rank at that position form a sort key. This gives one sorted list per residue. A suffix's rank
    is the running maximum sample rank across both lists, plus the running count of non-sample suffixes.
    """
    keys_df = strings_df.mapInArrow(
        partial(_generate_merge_keys, step=step), _MERGE_KEYS_SCHEMA
    )
    sorted_df = keys_df.orderBy(*keys_df.columns).select(
        "string", "entry", "list", F.spark_partition_id(), "own"
    )
    scanned_df = scratch.table(
        sorted_df.mapInArrow(_prefix_scan_lists, _PREFIX_SCAN_SCHEMA)
    )

    # Propagate the running values across partitions using two summary rows per partition.
    preceding_window = (
        Window.partitionBy("list")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = scanned_df.groupBy("list", "slice").agg(
        F.max("sampled").alias("top"), F.max("unsampled").alias("count")
    )
    offsets_df = totals_df.select(
        "list",
        "slice",
        F.max("top").over(preceding_window),
        F.sum("count").over(preceding_window),
    )
    rank_terms = {
        "sampled": F.greatest("sampled", "top"),
        "unsampled": F.col("unsampled") + F.coalesce("count", F.lit(0)),
    }
    joined_df = scanned_df.join(
        F.broadcast(offsets_df.toDF(*totals_df.columns)), ["list", "slice"]
    )
    return collect_string_arrays(
        joined_df.withColumns(rank_terms), list(rank_terms), "ranks"
    )


class _ZeroPaddedArrays:
    """Vectorised lookups into an Arrow column of integer arrays. Reading past the end of an array returns 0."""

    def __init__(self, column: pa.ListArray) -> None:
        self._lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._values = np.append(column.flatten().to_numpy(), 0)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and array position of every element."""
        rows = np.repeat(np.arange(len(self._lengths)), self._lengths)
        return rows, np.arange(len(rows)) - self._starts[rows]

    def at(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._values[
            np.where(
                positions < self._lengths[rows], self._starts[rows] + positions, -1
            )
        ]


def _assemble_arrays(batches: Batches, name: str) -> Batches:
    for batch in _rebatch_by_string(batches):
        sort_indices = np.lexsort(
            (batch["entry"].to_numpy(), batch["string"].to_numpy())
        )
        string_ids, positions, *terms = (
            column.to_numpy()[sort_indices] for column in batch.columns
        )
        is_string_start = np.append(True, string_ids[1:] != string_ids[:-1])
        entry_starts = np.flatnonzero(
            is_string_start | np.append(True, positions[1:] != positions[:-1])
        )
        values = sum(np.maximum.reduceat(term, entry_starts) for term in terms)
        offsets = np.append(
            np.flatnonzero(is_string_start[entry_starts]), len(entry_starts)
        )
        yield pa.record_batch(
            [string_ids[is_string_start], pa.ListArray.from_arrays(offsets, values)],
            ["string", name],
        )


def _rebatch_by_string(batches: Batches) -> Batches:
    """Rebatch input sorted by ``string`` so that no string spans two batches."""
    buffer = []
    for batch in filter(len, batches):
        string_ids = batch["string"].to_numpy()
        if last_string_start := int(np.searchsorted(string_ids, string_ids[-1])):
            yield pa.concat_batches([*buffer, batch[:last_string_start]])
            buffer = []
        buffer.append(batch[last_string_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _generate_sample_triples(batches: Batches, step: int) -> Batches:
    for batch in batches:
        symbols = _ZeroPaddedArrays(batch["symbols"])
        rows, positions = _find_positions_by_residue(symbols, step, (1, 2))
        triple = (symbols.at(rows, positions + offset * step) for offset in range(3))
        yield _to_record_batch(
            _TRIPLES_SCHEMA, batch["string"].take(rows), positions, *triple
        )


def _generate_merge_keys(batches: Batches, step: int) -> Batches:
    def to_sample_positions(positions: np.ndarray) -> np.ndarray:
        return (
            positions // (3 * step) * 2 * step + positions % (3 * step) - step
        ).clip(0)

    for batch in batches:
        symbols = _ZeroPaddedArrays(batch["symbols"])
        ranks = _ZeroPaddedArrays(batch["sample_ranks"])
        for residue in (1, 2):
            rows, positions = _find_positions_by_residue(symbols, step, (0, residue))
            first = symbols.at(rows, positions)
            second = symbols.at(rows, positions + step) * (residue == 2)
            next_ranks = ranks.at(rows, to_sample_positions(positions + residue * step))
            sample_ranks = ranks.at(rows, to_sample_positions(positions)) * (
                positions // step % 3 != 0
            )
            list_ids = np.full(len(rows), residue)
            yield _to_record_batch(
                _MERGE_KEYS_SCHEMA,
                first,
                list_ids,
                second,
                next_ranks,
                batch["string"].take(rows),
                positions,
                sample_ranks,
            )


def _find_positions_by_residue(
    symbols: _ZeroPaddedArrays, step: int, residues: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    rows, positions = symbols.places()
    mask = np.isin(positions // step % 3, residues)
    return rows[mask], positions[mask]


def _to_record_batch(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), names=[field.split()[0] for field in schema.split(",")]
    )


def _prefix_scan_lists(batches: Batches) -> Batches:
    """Compute the running maximum sample rank and running non-sample count for each list within a partition."""
    scan_state = {1: (0, 0), 2: (0, 0)}
    for batch in batches:
        list_ids = batch["list"].to_numpy()
        sample_ranks = batch["own"].to_numpy()
        running_max = np.zeros_like(sample_ranks)
        running_count = np.zeros_like(sample_ranks)
        for list_id, (max_rank, count) in scan_state.items():
            rows = np.flatnonzero(list_ids == list_id)
            if len(rows):
                running_max[rows] = np.maximum.accumulate(
                    sample_ranks[rows].clip(max_rank)
                )
                running_count[rows] = count + np.cumsum(sample_ranks[rows] == 0)
                scan_state[list_id] = running_max[rows[-1]], running_count[rows[-1]]
        yield _to_record_batch(
            _PREFIX_SCAN_SCHEMA, *batch.columns[:4], running_max, running_count
        )


def _compute_adjacent_lcp(batches: Batches, group: Sequence[str], text: str) -> Batches:
    def replace_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
        return pa.record_batch(
            [columns.get(name, batch[name]) for name in batch.schema.names],
            schema=batch.schema,
        )

    last_row = None
    for batch in batches:
        if last_row is None:
            batch = replace_columns(batch, at_end=np.arange(len(batch)) == 0)
        else:
            batch = pa.concat_batches([last_row, batch])
        same_group = np.all(
            [np.asarray(pc.equal(batch[name][1:], batch[name][:-1])) for name in group],
            axis=0,
        )
        lcp = np.pad(
            np.where(same_group, _common_prefix_lengths(batch[text]), -1),
            1,
            constant_values=-1,
        ).astype(np.int32)
        before = np.maximum(batch["before"], lcp[:-1])
        after = np.maximum(batch["after"], lcp[1:])
        batch = replace_columns(batch, before=before, after=after)
        last_row = batch[-1:]
        yield batch[:-1]
    if last_row is not None:
        yield replace_columns(last_row, at_end=[True])


def _common_prefix_lengths(texts: pa.Array) -> np.ndarray:
    lengths = pc.binary_length(texts).to_numpy()
    byte_matrix = (
        np.array(texts.to_pylist(), f"S{lengths.max() + 1}")
        .view(np.uint8)
        .reshape(len(texts), -1)
    )
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    mismatches[:, -1] = True
    return np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
