"""Validate RAW files and promote the valid ones to STAGE. RAW data is never modified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import first_matching_label
from tillhouse.schemas import DATASETS
from tillhouse.session import cached
from tillhouse.sources.arrivals import new_arrivals
from tillhouse.sources.files import audit_files, copy_files, list_files_by_key
from tillhouse.sources.lake import Lake
from tillhouse.sources.stores import Store

# A key with an empty, "." or ".." path segment would resolve to a different name or outside STAGE.
_UNSAFE_KEY_PATTERN = r"/\.{0,2}/|\x00"


def promote_to_stage(
    raw_files: DataFrame,
    stage_root: str,
    log_store: Store,
    log_table: str = "skipped_files",
) -> int:
    """Copy the valid files of the three datasets to STAGE under the same keys and return their count.

    Files unchanged since their last promotion are not opened or copied again. Skipped files are
    logged to ``log_table`` with a reason. Each task looks up, validates and copies its own files,
    which avoids listing STAGE and shuffling or caching file contents.
    """
    file_key = F.col("file_key")
    key_error = first_matching_label(
        {
            "other_dataset": ~file_key.rlike(rf"\A({'|'.join(DATASETS)})/"),
            "not_parquet": ~file_key.endswith(".parquet"),
            "unsafe_key": file_key.rlike(_UNSAFE_KEY_PATTERN),
        }
    )
    invalid_key_files = raw_files.select(
        "file_key", "size_bytes", key_error.alias("reason")
    ).dropna(subset="reason")
    audited = audit_files(
        raw_files.filter(key_error.isNull()), unless_copied_to=stage_root
    )
    with cached(copy_files(audited, stage_root)) as results:
        log_store.reload(
            log_table,
            skipped_files(results).unionByName(
                invalid_key_files, allowMissingColumns=True
            ),
        )
        return results.filter(_is_valid_file()).count()


def promote_purchases(lake: Lake) -> int:
    """Promote the purchase files that have landed since the last run and return the number promoted."""
    with new_arrivals(lake.raw("purchases")) as keys:
        if not keys:
            return 0
        new_files = list_files_by_key(
            lake.spark, lake.raw_root, [f"purchases/{key}" for key in keys]
        )
        return promote_to_stage(
            new_files, lake.stage_root, lake.set_aside, "skipped_purchases_files"
        )


def promote_snapshots(lake: Lake, dataset: str) -> None:
    """Promote the product or customer snapshots that have landed since the last run.

    A snapshot can be re-ingested under new file names, so its entire STAGE partition is overwritten.
    Only the Parquet footers are validated. The records are then loaded with Spark's reader, which splits
    large files and fails the run on corrupt pages.
    """
    raw_table = lake.raw(dataset)
    with new_arrivals(raw_table) as partitions:
        if not partitions:
            return
        with cached(
            audit_files(
                list_files_by_key(
                    lake.spark,
                    lake.raw_root,
                    [f"{dataset}/{key}" for key in partitions],
                )
            )
        ) as audited:
            lake.set_aside.reload(f"skipped_{dataset}_files", skipped_files(audited))
            valid_paths = [
                f"{lake.raw_root}/{row.file_key}"
                for row in audited.filter(_is_valid_file()).select("file_key").collect()
            ]
        if valid_paths:
            records = (
                lake.spark.read.schema(raw_table.schema)
                .option("basePath", raw_table.path)
                .parquet(*valid_paths)
            )
            lake.stage(dataset).overwrite_partitions(records)


def skipped_files(audited: DataFrame) -> DataFrame:
    """Return the audited files that failed validation, with the failure reason."""
    failed = audited.filter(~_is_valid_file()).withColumnRenamed("verdict", "reason")
    return failed.select("file_key", "size_bytes", "reason", "missing_columns")


def _is_valid_file() -> Column:
    return F.col("verdict") == "ok"
