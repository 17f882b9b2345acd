"""Tables that streaming jobs write one micro-batch at a time.

Each batch writes to its own directory, so a replayed batch overwrites only its previous output and
can read the table as of its first attempt.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.schemas import BOOLEAN, INT, LONG, schema
from tillhouse.session import cached
from tillhouse.sources import paths
from tillhouse.sources.tables import FolderTable, empty_table

BUCKETS = 16


def key_buckets(key: str, num_buckets: int = BUCKETS) -> Column:
    """Return a hash partitioning expression for ``UpsertTable``. A table's ``num_buckets`` must never change.

    Partition pruning reduces reads to the extent that buckets outnumber the keys in a batch.
    """
    return F.pmod(F.hash(key), F.lit(num_buckets))


def append_once(
    table: FolderTable,
    df: DataFrame,
    staging_path: str,
    on_staged: Callable[[list[str]], None] | None = None,
) -> None:
    """Idempotently append a batch to a ``FolderTable``, first writing it once to its own ``staging_path``.

    The file keys are passed to ``on_staged``, then the files are committed to the table. A replay
    commits any remaining files.
    """
    spark = table.spark
    marker_path = f"{staging_path}/_written"
    if not paths.exists(spark, marker_path):
        replace(table, path=staging_path).replace(df)
        paths.write_json_atomic(spark, marker_path, True)
    file_keys = paths.glob_paths(
        spark, staging_path, "*=*/" * len(table.partition_by) + "*.parquet"
    )
    if on_staged:
        on_staged(file_keys)
    for partition_dir, files in groupby(sorted(file_keys), posixpath.dirname):
        is_new_partition = partition_dir and not paths.exists(
            spark, f"{table.path}/{partition_dir}"
        )
        for key in [partition_dir] if is_new_partition else files:
            paths.put_in_place(spark, f"{staging_path}/{key}", f"{table.path}/{key}")


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by ``batch_id``. Reads skip incomplete batches."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.select(*self.schema.names).write.options(
            **paths.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(self._folder(batch_id), mode="overwrite")

    def batches(self, before: int | None = None) -> list[int]:
        """Return the ids of completed batches in ascending order."""
        ids = (
            int(name.removeprefix("batch_id="))
            for name in paths.list_completed_folders(self.spark, self.path)
        )
        return sorted(
            batch_id for batch_id in ids if before is None or batch_id < before
        )

    def read(self) -> DataFrame:
        return self.read_batches(self.batches()).drop("batch_id")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        read_schema = schema(self.schema, batch_id=LONG)
        if not batch_ids:
            return empty_table(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


@dataclass(frozen=True, eq=False)
class UpsertTable:
    """A merge-on-read table with one row per non-null key. Each batch writes only the rows it changes.

    Rows are partitioned by ``partition``, an integer expression over the key columns that defaults to
    ``key_buckets`` of the first key. Once ``compact_every`` batches have accumulated, the partitions
    they changed are compacted into a new snapshot. A batch therefore reads at most that many changelog
    batches, plus only the snapshot partitions it needs. Compaction never changes query results.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    partition: Column | None = None
    compact_every: int = 24
    _partitions_of: dict[int, list[str]] = field(
        default_factory=dict, init=False, repr=False
    )

    def seed(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot, unless a previous run already initialized the table."""
        if not self._snapshots(None) and not self._changes(0).batches():
            self._write_snapshot(
                self._stored(df.select(*self.schema.names), present=True), 0
            )

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, and delete the keys in ``deleted`` unless they also appear in ``df``."""
        snapshot_id = max(self._snapshots(batch_id), default=0)
        uncompacted_batch_ids = self._changes(snapshot_id).batches(batch_id)
        if len(uncompacted_batch_ids) >= self.compact_every:
            changed_partitions_df = (
                self._changes(snapshot_id)
                .read_batches(uncompacted_batch_ids)
                .select("part")
            )
            self._write_snapshot(
                self._merged(batch_id, changed_partitions_df), batch_id
            )
            snapshot_id = batch_id
        changes_df = self._stored(df.select(*self.schema.names), present=True)
        if deleted is not None:
            tombstones_df = self._stored(deleted.select(*self.keys), present=False)
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._changes(snapshot_id).write(changes_df, batch_id)

    def accumulate(
        self, df: DataFrame, batch_id: int, **agg_funcs: Callable[[str], Column]
    ) -> None:
        """Merge ``df`` into the existing rows by key, using the aggregate function given for each value column."""
        with cached(df.select(*self.schema.names)) as incoming_df:
            combined_df = self.read(
                before=batch_id, matching=incoming_df.select(*self.keys)
            ).union(incoming_df)
            aggregates = (
                agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
            )
            self.upsert(combined_df.groupBy(*self.keys).agg(*aggregates), batch_id)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as of the start of batch ``before``.

        ``matching`` filters by key and must include the key columns that determine the partition.
        Other partitions are pruned, and non-matching rows are dropped before the merge.
        """
        filter_df = (
            None
            if matching is None
            else self._stored(matching, present=True).drop("present")
        )
        return (
            self._merged(before, filter_df).filter("present").select(*self.schema.names)
        )

    def _merged(self, before: int | None, filter_df: DataFrame | None) -> DataFrame:
        """Return the latest row per key. New tombstones are kept so an emptied partition is still written."""
        snapshot_ids = self._snapshots(before)
        log = self._changes(max(snapshot_ids, default=0))
        base_df, changes_df = self._read_snapshots(
            snapshot_ids, filter_df
        ), log.read_batches(log.batches(before))
        if filter_df is not None:
            base_df, changes_df = (
                df.join(filter_df.distinct(), filter_df.columns, "left_semi")
                for df in (base_df, changes_df)
            )
        value_columns = [
            "present",
            "part",
            *(name for name in self.schema.names if name not in self.keys),
        ]
        latest_df = changes_df.groupBy(*self.keys).agg(
            F.max(F.struct("batch_id", *value_columns)).alias("row")
        )
        updates_df = latest_df.select(
            *self.keys, *(f"row.{name}" for name in value_columns)
        )
        return (
            base_df.filter("present")
            .join(changes_df, list(self.keys), "left_anti")
            .unionByName(updates_df)
        )

    def _read_snapshots(
        self, snapshot_ids: Sequence[int], filter_df: DataFrame | None
    ) -> DataFrame:
        for snapshot_id in set(snapshot_ids) - self._partitions_of.keys():
            self._partitions_of[snapshot_id] = paths.glob_paths(
                self.spark, self._snapshot_folder(snapshot_id), "part=*"
            )
        latest_ids = {
            name: snapshot_id
            for snapshot_id in snapshot_ids
            for name in self._partitions_of[snapshot_id]
        }
        if latest_ids and filter_df is not None:
            selected_partitions = {
                f"part={row.part}"
                for row in filter_df.select("part").distinct().collect()
            }
            latest_ids = {
                name: snapshot_id
                for name, snapshot_id in latest_ids.items()
                if name in selected_partitions
            }
        read_schema = schema(self.schema, present=BOOLEAN)
        dirs = [
            f"{self._snapshot_folder(snapshot_id)}/{name}"
            for name, snapshot_id in latest_ids.items()
        ]
        df = (
            self.spark.read.schema(read_schema).parquet(*dirs)
            if dirs
            else empty_table(self.spark, read_schema)
        )
        return self._stored(df, present=F.col("present"))

    def _write_snapshot(self, df: DataFrame, before: int) -> None:
        writer = df.hint("rebalance", "part").write.options(
            partitionOverwriteMode="static", **paths.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(
            self._snapshot_folder(before), mode="overwrite", partitionBy="part"
        )

    def _stored(self, df: DataFrame, present: Column | bool) -> DataFrame:
        partition = (
            key_buckets(self.keys[0]) if self.partition is None else self.partition
        )
        return df.withColumns({"present": F.lit(present), "part": partition})

    def _snapshots(self, before: int | None) -> list[int]:
        dir_names = paths.list_completed_folders(self.spark, f"{self.path}/snapshots")
        snapshot_ids = sorted(int(name.removeprefix("before=")) for name in dir_names)
        return [
            snapshot_id
            for snapshot_id in snapshot_ids
            if before is None or snapshot_id <= before
        ]

    def _snapshot_folder(self, before: int) -> str:
        return f"{self.path}/snapshots/before={before}"

    def _changes(self, snapshot_id: int) -> BatchLog:
        return BatchLog(
            self.spark,
            f"{self.path}/changes/since={snapshot_id}",
            schema(self.schema, present=BOOLEAN, part=INT),
        )
