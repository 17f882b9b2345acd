"""Intermediate tables in the shared checkpoint directory. They truncate lineage and survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import new_scratch_path, with_settings

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table and read it back. The table is retained, so results can depend on it."""
    return _materialize(df, new_scratch_path(df.sparkSession, "corpus"))


class ScratchSpace:
    """Context manager that stores temporary tables in a new directory and deletes it on exit.

    Set ``dictionaries=False`` to write hash and rank tables faster, as they gain nothing from Parquet dictionary encoding.
    """

    def __init__(self, spark: SparkSession, dictionaries: bool = True) -> None:
        self._spark = spark
        self._options = {} if dictionaries else {"parquet.enable.dictionary": "false"}
        self._folder = new_scratch_path(spark, "corpus-work")
        self._tables = 0

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error) -> None:
        self._remove(self._folder)

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a temporary table and read it back."""
        self._tables += 1
        return _materialize(df, f"{self._folder}/{self._tables}", **self._options)

    def successor(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` like ``table``, then delete the previous table, so a chain stores at most two at a time."""
        table = self.table(df)
        if self._tables > 1:
            self._remove(f"{self._folder}/{self._tables - 1}")
        return table

    def _remove(self, scratch_dir: str) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def _materialize(df: DataFrame, path: str, **options: str) -> DataFrame:
    with with_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
