"""Partitioned tables, stored as plain Parquet folders or managed by the catalog."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.session import checkpointed, new_scratch_path
from tillhouse.sources import paths

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILE_FORMATS = ("parquet", "orc")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def collect_distinct_dates(df: DataFrame, column: str) -> set[str | None]:
    """Collect a column's distinct dates. The result size is bounded by the date range, not the row count.

    Dates are returned as strings because Spark supports years outside the range of Python's ``date``.
    """
    return {
        row[0]
        for row in df.select(column)
        .distinct()
        .select(F.col(column).cast("string"))
        .collect()
    }


def date_filter(column: str, dates: Collection[str | None]) -> Column:
    """Build a predicate on date literals, which allows partition pruning. ``None`` matches null dates."""
    in_dates = F.col(column).isin(
        [F.lit(day).cast("date") for day in dates if day is not None]
    )
    return in_dates | F.col(column).isNull() if None in dates else in_dates


def timestamp_range_filter(column: str, dates: Collection[str | None]) -> Column:
    """Build a timestamp range predicate that spans ``dates``.

    Unlike a predicate on the derived date, it can be pushed down to the Parquet scan.
    """
    days = F.array(*(F.lit(day).cast("date") for day in dates if day is not None)).cast(
        "array<date>"
    )
    start = F.array_min(days).cast("timestamp")
    end_exclusive = F.date_add(F.array_max(days), 1).cast("timestamp")
    in_range = (F.col(column) >= start) & (F.col(column) < end_exclusive)
    return in_range | F.col(column).isNull() if None in dates else in_range


def partition_folder(column: str, value: str | None) -> str:
    """Return the Hive-style partition folder name. ``value`` must not require escaping."""
    return f"{column}={value or _NULL_PARTITION}"


def _prepare_for_write(
    df: DataFrame, columns: list[str], partition_by: tuple[str, ...]
) -> DataFrame:
    # Unlike repartition, rebalance splits a skewed partition across several write tasks.
    df = df.select(*columns)
    return df.hint("rebalance", *partition_by) if partition_by else df


@dataclass(frozen=True)
class FolderTable:
    """A table stored as Parquet files under ``path``. A missing folder reads as an empty table.

    Batches are shuffled by the partition columns before writing, unless ``prearranged`` is set.
    ``compression`` defaults to the session's codec.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    prearranged: bool = False
    compression: str | None = None

    def exists(self) -> bool:
        return paths.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def read_partitions(self, folders: Collection[str]) -> DataFrame:
        """Read the given partition ``folders`` without listing any others."""
        existing_paths = [
            path
            for folder in folders
            if paths.exists(self.spark, path := f"{self.path}/{folder}")
        ]
        if not existing_paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        self._writer(df).parquet(self.path, mode="append")

    def replace(self, df: DataFrame, file_of: Column | None = None) -> None:
        """Overwrite the whole table with ``df``. Existing rows are kept until all new rows are materialized.

        Within a partition, rows with the same ``file_of`` value are written to the same file.
        """
        if not self.exists():
            self._writer(df, file_of).parquet(self.path)
        elif self.partition_by:
            existing_folders = paths.glob_paths(
                self.spark,
                self.path,
                "/".join(f"{name}=*" for name in self.partition_by),
            )
            self.replace_partitions(existing_folders, df, file_of)
        else:
            self._writer(checkpointed(df), file_of).parquet(self.path, mode="overwrite")

    def overwrite_partitions(
        self, df: DataFrame, file_of: Column | None = None
    ) -> set[str]:
        """Overwrite only the partitions present in ``df`` and return their folder names."""
        values = (
            F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
            for name in self.partition_by
        )
        folder = F.concat_ws(
            "/",
            *(
                F.concat(F.lit(f"{name}="), value)
                for name, value in zip(self.partition_by, values)
            ),
        )
        observation = Observation()
        observed_df = self._laid_out(df, file_of).observe(
            observation, F.collect_set(folder).alias("folders")
        )
        self._file_writer(observed_df).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path, "overwrite")
        return set(observation.get.get("folders") or ())

    def replace_partitions(
        self, folders: Collection[str], df: DataFrame, file_of: Column | None = None
    ) -> None:
        """Run ``overwrite_partitions``, then truncate any of the partition ``folders`` that received no rows."""
        written_folders = self.overwrite_partitions(df, file_of)
        empty_df = empty_table(self.spark, self.schema).drop(*self.partition_by)
        for folder in folders:
            if unquote(folder) not in written_folders:
                empty_df.write.parquet(f"{self.path}/{folder}", mode="overwrite")

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends each row exactly once. It must be the table's only writer."""
        writer = _prepare_for_write(
            stream_df, self.schema.names, self.partition_by
        ).writeStream
        return (
            writer.format("parquet")
            .option("path", self.path)
            .partitionBy(*self.partition_by)
        )

    def _writer(self, df: DataFrame, file_of: Column | None = None) -> DataFrameWriter:
        return self._file_writer(self._laid_out(df, file_of))

    def _file_writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.partitionBy(*self.partition_by)
        return (
            writer.option("compression", self.compression)
            if self.compression
            else writer
        )

    def _laid_out(self, df: DataFrame, file_of: Column | None) -> DataFrame:
        if file_of is None:
            return _prepare_for_write(
                df, self.schema.names, () if self.prearranged else self.partition_by
            )
        return df.repartition(*self.partition_by, file_of).select(*self.schema.names)


@dataclass(frozen=True)
class CatalogTable:
    """A managed table with one partition column, created on first use.

    The catalog manages its files, so unlike a ``FolderTable`` it supports dropping partitions. ``format``
    is ``parquet``, ``orc``, or a connector format such as Iceberg.
    """

    spark: SparkSession
    name: str
    schema: StructType
    partition_column: str
    format: str = "parquet"

    def read(self) -> DataFrame:
        return self._table().select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        self._finish_rewrite()
        self._insert(df, overwrite=False)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._finish_rewrite()
        self._insert(df, overwrite=True)

    def read_for_rewrite(self) -> DataFrame:
        """Complete any interrupted rewrite, then read the table as the source for ``rewrite_dates``."""
        self._finish_rewrite()
        return self.read()

    def rewrite_dates(self, dates: Collection[str | None], df: DataFrame) -> None:
        """Overwrite the given date partitions with ``df``, dropping any that receive no rows.

        A crash during the overwrite could lose the only copy of some rows, so ``df`` is first
        saved to a staging table, from which the overwrite can be retried.
        """
        if not dates:
            return
        df.write.saveAsTable(
            self._pending, "parquet", path=new_scratch_path(self.spark, "rewrite")
        )
        written_dates = collect_distinct_dates(
            self.spark.table(self._pending), self.partition_column
        )
        self._finish_rewrite()
        dates_to_drop = [
            f"'{day}'" if day else "null" for day in set(dates) - written_dates
        ]
        if dates_to_drop:
            partition_specs = ", ".join(
                f"PARTITION ({self.partition_column} = {day})" for day in dates_to_drop
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_specs}")

    def _finish_rewrite(self) -> None:
        if self.spark.catalog.tableExists(self._pending):
            self._insert(self.spark.table(self._pending), overwrite=True)
            self.spark.sql(f"DROP TABLE {self._pending}")

    @property
    def _pending(self) -> str:
        return f"{self.name}__pending_rewrite"

    def _table(self) -> DataFrame:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) "
            f"USING {self.format} PARTITIONED BY ({self.partition_column})"
        )
        return self.spark.table(self.name)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        prepared_df = _prepare_for_write(
            df, self._table().columns, (self.partition_column,)
        )
        if not overwrite:
            prepared_df.write.insertInto(self.name)
        elif self.format in _FILE_FORMATS:
            # Inserts read this mode from the table or session. Set it on the table to leave the caller's session alone.
            self.spark.sql(
                f"ALTER TABLE {self.name} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')"
            )
            self.spark.catalog.refreshTable(self.name)
            prepared_df.write.insertInto(self.name, overwrite=True)
        else:
            prepared_df.writeTo(self.name).overwritePartitions()


Table = FolderTable | CatalogTable
