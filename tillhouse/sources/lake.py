"""The layout of the data lake: RAW, STAGE, the curated tables and the fact table."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.schemas import DATE, INT, STRING, schema
from tillhouse.session import configure
from tillhouse.sources import paths
from tillhouse.sources.dimensions import Dimensions
from tillhouse.sources.stores import FolderStore, Store
from tillhouse.sources.tables import (
    CatalogTable,
    FolderTable,
    timestamp_range_filter,
    empty_table,
    partition_folder,
)

# Dataset -> (table schema, partition columns).
_RAW_LAYOUT = {
    "customers": (
        schema(schemas.CUSTOMER_SNAPSHOT, year=INT, month=INT),
        ("year", "month"),
    ),
    "products": (
        schema(schemas.PRODUCT_SNAPSHOT, snapshot_name=STRING),
        ("snapshot_name",),
    ),
    "purchases": (
        schema(schemas.STREAMED_PURCHASE, purchase_date=DATE),
        ("purchase_date",),
    ),
}
_CURATED_LAYOUT = {
    "customers": (schema(schemas.CUSTOMER, created_month=DATE), "created_month"),
    "products": (schema(schemas.PRODUCT_SNAPSHOT, category_key=STRING), "category_key"),
    "purchases": (schemas.DATED_PURCHASE, "purchase_date"),
}


class Lake:
    """Provides access to all data lake tables under one root folder.

    ``archives`` maps a dataset to the path of historical data staged elsewhere. Archives are treated as
    part of STAGE and are read in place, never copied or modified. Curated tables use ``table_format`` and
    belong to the catalog database ``database``, whose default name is derived from the root. Reports are
    written to ``reports``, which defaults to a folder in the lake.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archives: Mapping[str, str] | None = None,
        database: str | None = None,
        reports: Store | None = None,
        table_format: str = "parquet",
    ) -> None:
        self.spark = configure(spark)
        self.root = paths.qualify_path(spark, root)
        self.archives = dict(archives or {})
        self.database = (
            database
            or f"tillhouse_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.reports = reports or FolderStore(spark, f"{self.root}/reports")
        self.table_format = table_format
        self.dimensions = Dimensions(spark, f"{self.root}/dimensions")
        self.raw_root = f"{self.root}/raw"
        self.stage_root = f"{self.root}/stage"
        self.set_aside = FolderStore(spark, f"{self.root}/set_aside")

    def raw(self, dataset: str) -> FolderTable:
        """Return a dataset's RAW table, which holds the data as ingested."""
        return FolderTable(
            self.spark, f"{self.raw_root}/{dataset}", *_RAW_LAYOUT[dataset]
        )

    def stage(self, dataset: str) -> FolderTable:
        """Return a dataset's STAGE table, promoted from RAW. Reads use partition discovery."""
        return FolderTable(
            self.spark, f"{self.stage_root}/{dataset}", *_RAW_LAYOUT[dataset]
        )

    def has_staged(self, dataset: str) -> bool:
        return bool(
            self._existing(self.archives.get(dataset), self.stage(dataset).path)
        )

    def read_staged(self, dataset: str) -> DataFrame:
        """Recursively read a dataset's STAGE files, including its archive. Missing columns are read as null."""
        return self._read_files(
            dataset, self.archives.get(dataset), self.stage(dataset).path
        )

    def staged_purchases(self, dates: Collection[str | None]) -> DataFrame:
        """Read the purchase partitions for ``dates``, plus archived purchases in the range those dates span.

        Partition folders for other dates are never listed.
        """
        partition_paths = (
            f"{self.stage('purchases').path}/{partition_folder('purchase_date', day)}"
            for day in dates
        )
        archive_df = self._read_files("purchases", self.archives.get("purchases"))
        return archive_df.filter(timestamp_range_filter("purchased_at", dates)).union(
            self._read_files("purchases", *partition_paths)
        )

    def curated(self, dataset: str) -> CatalogTable:
        """Return a dataset's curated table."""
        return self.catalog_table(dataset, *_CURATED_LAYOUT[dataset])

    def catalog_table(
        self, name: str, table_schema: StructType, partition_column: str
    ) -> CatalogTable:
        """Return a table in the lake's database, creating the database if it does not exist."""
        location = f"{self.root}/curated".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{location}'"
        )
        return CatalogTable(
            self.spark,
            f"{self.database}.{name}",
            table_schema,
            partition_column,
            self.table_format,
        )

    def facts(self) -> FolderTable:
        """Return the fact table of staged purchases joined to products, partitioned by year, month and day.

        ``purchase_product_facts`` is responsible for distributing the rows before they are written.
        """
        return FolderTable(
            self.spark,
            f"{self.root}/purchase_product_facts",
            schema(schemas.PURCHASE_FACT, run_date=DATE),
            ("purchase_year", "purchase_month", "purchase_day"),
            prearranged=True,
            compression="zstd",
        )

    def stream_folder(self, stream_name: str) -> str:
        """Return the folder for a streaming job's checkpoint and internal tables."""
        return f"{self.root}/streams/{stream_name}"

    def _read_files(self, dataset: str, *candidate_paths: str | None) -> DataFrame:
        existing_paths = self._existing(*candidate_paths)
        if not existing_paths:
            return empty_table(self.spark, schemas.DATASETS[dataset])
        return self.spark.read.schema(schemas.DATASETS[dataset]).parquet(
            *existing_paths, recursiveFileLookup=True
        )

    def _existing(self, *candidate_paths: str | None) -> list[str]:
        return [
            path for path in candidate_paths if path and paths.exists(self.spark, path)
        ]
