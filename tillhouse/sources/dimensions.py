"""Product and customer dimension tables that the curation job publishes for running streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import CUSTOMER, PRODUCT
from tillhouse.session import run_concurrently
from tillhouse.sources.batch_tables import BatchLog


class Dimensions:
    """Versioned product and customer dimension tables.

    Versions are immutable, so publishing a new one does not affect a running batch.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self._products = BatchLog(spark, f"{base_path}/products", PRODUCT)
        self._customers = BatchLog(spark, f"{base_path}/customers", CUSTOMER)

    def latest(self) -> int:
        """Return the latest version for which both tables are complete, or 0 if there is none."""
        return max(
            set(self._products.batches()) & set(self._customers.batches()), default=0
        )

    def publish(self, products_df: DataFrame, customers_df: DataFrame) -> None:
        """Write the next version. Both tables must have one row per id."""
        version = (
            max(self._products.batches() + self._customers.batches(), default=0) + 1
        )
        run_concurrently(
            self.spark,
            lambda: self._products.write(products_df, version),
            lambda: self._customers.write(customers_df, version),
        )

    def read(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Read the product and customer tables at ``version``."""
        if not version:
            raise LookupError(
                "No products and customers have been published; run the curation first"
            )
        return self._products.read_batches([version]), self._customers.read_batches(
            [version]
        )
