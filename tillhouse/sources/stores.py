"""Table stores for job output, backed by a Parquet folder or a JDBC database."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import checkpointed, run_concurrently
from tillhouse.sources import paths
from tillhouse.sources.tables import FolderTable, partition_folder


class Store(ABC):
    """A collection of named tables read by dashboards and applications."""

    spark: SparkSession

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def reload(self, name: str, df: DataFrame) -> None:
        """Create or overwrite the table, materializing ``df`` before any existing rows are removed."""

    @abstractmethod
    def replace_dates(
        self, name: str, df: DataFrame, column: str, dates: Collection[str | None]
    ) -> None:
        """Replace the rows whose ``column`` is in ``dates`` with ``df``, leaving other dates unchanged."""

    @abstractmethod
    def append_run(
        self, name: str, df: DataFrame, run_date: date, keys: Sequence[str]
    ) -> None:
        """Idempotently append one run's rows with a ``run_date`` column. Rows must be unique by ``keys``."""

    def reload_all(self, **tables: DataFrame) -> None:
        """Reload several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.reload, name, df) for name, df in tables.items())
        )


@dataclass
class FolderStore(Store):
    """A store with one Parquet folder per table under ``root``."""

    spark: SparkSession
    root: str
    _written: dict[str, FolderTable] = field(
        default_factory=dict, init=False, repr=False
    )

    def has(self, name: str) -> bool:
        return bool(paths.glob_paths(self.spark, f"{self.root}/{name}", "[^_.]*"))

    def read(self, name: str) -> DataFrame:
        if name in self._written:
            return self._written[name].read()
        return self.spark.read.parquet(f"{self.root}/{name}")

    def reload(self, name: str, df: DataFrame) -> None:
        self._table_for(name, df).replace(df)

    def replace_dates(
        self, name: str, df: DataFrame, column: str, dates: Collection[str | None]
    ) -> None:
        self._table_for(name, df, column).replace_partitions(
            [partition_folder(column, day) for day in dates], df
        )

    def append_run(
        self, name: str, df: DataFrame, run_date: date, keys: Sequence[str]
    ) -> None:
        run_df = df.withColumn("run_date", F.lit(run_date))
        self._table_for(name, run_df, "run_date").overwrite_partitions(run_df)

    def _table_for(self, name: str, df: DataFrame, *partition_by: str) -> FolderTable:
        self._written[name] = FolderTable(
            self.spark, f"{self.root}/{name}", df.schema, partition_by
        )
        return self._written[name]


@dataclass
class JdbcStore(Store):
    """A store backed by a JDBC database such as PostgreSQL or ClickHouse, read and written by the executors.

    ``options`` are passed to Spark's JDBC source for every table (e.g. ``user``, ``batchsize``), while
    ``table_options`` are set per table (e.g. ``createTableOptions``). At most ``connections``
    tasks connect to the database at a time.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    connections: int = 8

    def has(self, name: str) -> bool:
        with self._connection() as connection:
            case_variants = {name, name.upper(), name.lower()}
            return any(
                connection.getMetaData().getTables(None, None, variant, None).next()
                for variant in case_variants
            )

    def read(self, name: str) -> DataFrame:
        return self._reader().option("dbtable", name).load()

    def read_in_ranges(self, name: str, key: str) -> DataFrame:
        """Read a large table over parallel connections, range-partitioned on the numeric ``key`` column."""
        column = next(
            column
            for column in self.read(name).columns
            if column.lower() == key.lower()
        )
        bounds_query = f'(SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {name}) bounds'
        min_key, max_key = self.read(bounds_query).first()
        if min_key is None:
            return self.read(name)
        partition_options = {
            "partitionColumn": column,
            "lowerBound": min_key,
            "upperBound": max_key + 1,
        }
        return (
            self._reader()
            .options(dbtable=name, numPartitions=self.connections, **partition_options)
            .load()
        )

    def reload(self, name: str, df: DataFrame) -> None:
        self._writer(name, checkpointed(df)).option("truncate", "true").save(
            mode="overwrite"
        )

    def replace_dates(
        self, name: str, df: DataFrame, column: str, dates: Collection[str | None]
    ) -> None:
        df = checkpointed(df)
        if self.has(name):
            with self._connection() as connection:
                for day in dates:
                    predicate = f"= '{day}'" if day else "IS NULL"
                    connection.createStatement().executeUpdate(
                        f'DELETE FROM {name} WHERE "{column}" {predicate}'
                    )
        self.append(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to the table, creating the table if it does not exist."""
        self._writer(name, df).save(mode="append")

    def append_run(
        self, name: str, df: DataFrame, run_date: date, keys: Sequence[str]
    ) -> None:
        run_df = df.withColumn("run_date", F.lit(run_date))
        self.append(name, run_df.limit(0))
        join_key = F.struct(*keys).alias("_key")
        existing_keys_df = (
            self.read(name).filter(F.col("run_date") == run_date).select(join_key)
        )
        # Checkpoint before the first insert, so that no task reads the rows this attempt is writing.
        new_rows_df = checkpointed(
            run_df.select("*", join_key)
            .join(existing_keys_df, "_key", "left_anti")
            .drop("_key")
        )
        self.append(name, new_rows_df)

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a JDBC connection for individual statements, opened with the same options Spark uses."""
        jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        jvm = self.spark._jvm
        options = jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(
                {"url": self.url, "dbtable": "none", **self.options}
            )
        )
        connection = (
            jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            yield connection
        finally:
            connection.close()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self.url, **self.options)

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        options = {
            "numPartitions": self.connections,
            **self.options,
            **self.table_options.get(name, {}),
        }
        return df.write.format("jdbc").options(url=self.url, dbtable=name, **options)
