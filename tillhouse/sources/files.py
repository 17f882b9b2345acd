"""List, audit, read and copy files on the executors, using DataFrames as file listings.

A listing has ``file_key``, ``size_bytes`` and ``modified_at`` columns, plus either ``content``
(the file's bytes) or ``root`` (the folder that the keys are relative to).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.keys import extract_partition_value
from tillhouse.functions.labels import first_matching_label
from tillhouse.schemas import (
    DATASETS,
    LONG,
    PURCHASE_DETAILS,
    REQUIRED_COLUMNS,
    STRING,
    TIMESTAMP,
    schema,
)
from tillhouse.session import checkpointed
from tillhouse.sources import file_tasks, paths
from tillhouse.sources.tables import empty_table

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_tasks)

_LISTING = schema(file_key=STRING, size_bytes=LONG, modified_at=TIMESTAMP)
_BYTES_PER_TASK = 256 << 20
_FILE_OPEN_COST_BYTES = 1 << 20
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def list_table_files(df: DataFrame) -> DataFrame:
    """Build a file listing from a table that stores one file per row, with its bytes in ``content``."""
    files_df = df.withColumn(
        "size_bytes", F.octet_length("content").cast("long")
    ).select(*_LISTING.names, "content")
    has_idle_cores = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return _repartition_files(files_df) if has_idle_cores else files_df


def list_files(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """Recursively list the files in the given folders of ``root``, including empty and hidden files.

    Subfolders are listed in parallel on the executors. The result has about one partition per
    ``_BYTES_PER_TASK`` of file data, because Spark only knows the size of the listing, not of the files.
    """
    root = paths.qualify_path(spark, root)
    keys_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(folders))).alias("file_key")
    )
    seed_df = empty_table(spark, _LISTING).unionByName(
        keys_df, allowMissingColumns=True
    )
    top_level_df = seed_df.mapInArrow(
        partial(file_tasks.list_folders, root=root, recursive=False), _LISTING
    )
    files_df = _repartition_files(top_level_df).mapInArrow(
        partial(file_tasks.list_folders, root=root, recursive=True), _LISTING
    )
    files_df = checkpointed(files_df)
    cost_bytes = (
        files_df.select(
            F.sum(F.coalesce("size_bytes", F.lit(0)) + _FILE_OPEN_COST_BYTES)
        ).first()[0]
        or 0
    )
    # Hint a sort-merge join, or Spark would estimate the listing's size from the few seed rows and broadcast it.
    return (
        _repartition_files(files_df, cost_bytes // _BYTES_PER_TASK)
        .withColumn("root", F.lit(root))
        .hint("merge")
    )


def list_files_by_key(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """List only the files at the given keys, each of which may refer to a file or a folder."""
    root = paths.qualify_path(spark, root)
    return (
        spark.read.format("binaryFile")
        .load([f"{root}/{key}" for key in keys], recursiveFileLookup=True)
        .select(
            F.substr("path", F.lit(len(root) + 2)).alias("file_key"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
            F.lit(root).alias("root"),
        )
    )


def filter_parquet_files(files_df: DataFrame) -> DataFrame:
    """Keep the ``*.parquet`` files and add the top-level folder of each key as ``entity``."""
    parquet_files_df = files_df.where(F.col("file_key").endswith(".parquet"))
    return parquet_files_df.withColumn("entity", F.substring_index("file_key", "/", 1))


def audit_files(files_df: DataFrame, unless_copied_to: str | None = None) -> DataFrame:
    """Validate each Parquet file and add a ``verdict``: empty, unreadable, missing_columns or ok.

    Only footers are read. Also adds ``row_count`` and ``missing_columns``, the entity's required columns
    that the file lacks. Data types, column order and extra columns are ignored. Files with an up-to-date
    copy in the ``unless_copied_to`` folder are excluded without being opened.
    """
    parquet_files_df = filter_parquet_files(files_df)
    target_root = unless_copied_to and paths.qualify_path(
        files_df.sparkSession, unless_copied_to
    )
    output_schema = schema(
        **{field.name: field.dataType for field in parquet_files_df.schema},
        column_names=ArrayType(STRING),
        row_count=LONG,
    )
    required_columns = F.coalesce(
        *(
            F.when(F.col("entity") == entity, F.lit(sorted(names)))
            for entity, names in REQUIRED_COLUMNS.items()
        )
    )
    verdict_conditions = {
        "empty": F.col("size_bytes") == 0,
        "unreadable": F.col("column_names").isNull(),
        "missing_columns": F.size("missing_columns") > 0,
    }
    return (
        parquet_files_df.mapInArrow(
            partial(file_tasks.read_footers, copies=target_root), output_schema
        )
        .withColumn(
            "missing_columns",
            F.coalesce(F.array_except(required_columns, "column_names"), F.array()),
        )
        .withColumn("verdict", first_matching_label(verdict_conditions, otherwise="ok"))
        .drop("column_names")
    )


def read_records(
    files_df: DataFrame, dataset: str, record_schema: StructType | None = None
) -> DataFrame:
    """Read a dataset's valid files into a common schema, tagging each record with its ``file_key``.

    Files that are unreadable or lack a required column are skipped, with a warning in the executor
    log. Values that cannot be cast to their declared type become null.
    """
    record_schema = record_schema or DATASETS[dataset]
    read_fn = partial(
        file_tasks.read_records,
        schema=to_arrow_schema(record_schema),
        required=REQUIRED_COLUMNS[dataset],
    )
    dataset_files_df = filter_parquet_files(files_df).where(
        F.col("file_key").startswith(f"{dataset}/")
    )
    return dataset_files_df.mapInArrow(
        read_fn, schema(schema(file_key=STRING), record_schema)
    )


def with_folder_date(df: DataFrame) -> DataFrame:
    """Add ``purchase_date`` from the partition folder in ``file_key``, or null if it is missing or invalid."""
    date_str = extract_partition_value("file_key", "purchase_date")
    return df.withColumn(
        "purchase_date",
        F.when(date_str.rlike(_DATE_PATTERN), date_str.try_cast("date")),
    )


def read_raw_purchases(files_df: DataFrame) -> DataFrame:
    """Read purchase files, tolerating schema drift and taking ``purchase_date`` from the partition folder."""
    return with_folder_date(read_records(files_df, "purchases", PURCHASE_DETAILS))


def copy_files(audited_df: DataFrame, root: str) -> DataFrame:
    """Copy the valid files of the three datasets to ``root`` under the same keys, and return all verdicts.

    Files are copied byte for byte, except that columns that do not match their declared type are cast
    so that Spark can read the whole target with one schema. Product and customer files without
    ``snapshot_ts`` get it from ``modified_at``. If a rewrite encounters corrupt pages, the verdict
    becomes unreadable. Each file copy is atomic and idempotent.
    """
    copy_fn = partial(
        file_tasks.copy_files,
        root=paths.qualify_path(audited_df.sparkSession, root),
        schemas={
            dataset: to_arrow_schema(dataset_schema)
            for dataset, dataset_schema in DATASETS.items()
        },
    )
    return audited_df.mapInArrow(
        copy_fn,
        audited_df.select(
            "file_key", "size_bytes", "missing_columns", "verdict"
        ).schema,
    )


def _repartition_files(files_df: DataFrame, min_partitions: int = 0) -> DataFrame:
    return files_df.repartition(
        max(min_partitions, files_df.sparkSession.sparkContext.defaultParallelism),
        "file_key",
    )
