"""An extract of the shop's data: twelve tables stored as ``<name>.parquet`` in one directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.session import configure
from tillhouse.sources.topics import FolderTopic, read_log_stream

# The extract's as-of timestamp. Time-dependent queries use it as the default current time.
EXTRACTED_AT = datetime(2025, 3, 8, tzinfo=timezone.utc)
TODAY = EXTRACTED_AT.date()

TABLES = {
    "api_requests": schemas.REQUEST,
    "customer_snapshots": schemas.CUSTOMER_SNAPSHOT,
    "db_customers": schemas.CUSTOMER,
    "db_products": schemas.CATALOGUE,
    "db_purchases": schemas.LEDGER,
    "db_sellers": schemas.SELLER,
    "product_snapshots": schemas.PRODUCT_SNAPSHOT,
    "purchase_messages": schemas.MESSAGE,
    "purchase_requests": schemas.ORDER,
    "raw_files": schemas.BINARY_FILE,
    "stage_purchases": schemas.PURCHASE,
    "window_rows": schemas.WINDOW_VERSION,
}


class Extract:
    """Reads an extract's tables with their declared schemas. Each table is a file or a directory of files."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = configure(spark)
        self.folder = str(base_path).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        return read_log_stream(self.spark, self.path(name), TABLES[name])

    def purchase_topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.path("purchase_messages"))

    def operational_tables(self) -> dict[str, DataFrame]:
        """Return the operational database's customers, products, purchases and sellers tables."""
        return {entity: self.table(f"db_{entity}") for entity in schemas.PRIMARY_KEYS}

    def stage_locations(self) -> dict[str, str]:
        """Return the path to the staged history of each lake dataset."""
        return {
            "customers": self.path("customer_snapshots"),
            "products": self.path("product_snapshots"),
            "purchases": self.path("stage_purchases"),
        }
