"""Query setup helpers: curated views of an extract and scratch storage for results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import clean_products, clean_purchases
from tillhouse.session import new_scratch_path
from tillhouse.sources.extract import Extract
from tillhouse.sources.lake import Lake
from tillhouse.sources.operational import OperationalTables
from tillhouse.sources.outputs import Outputs
from tillhouse.sources.stores import FolderStore


def get_curated_products(extract: Extract) -> DataFrame:
    """Return the extract's products with the curation rules applied."""
    return clean_products(extract.table("product_snapshots"))


def get_curated_purchases(extract: Extract) -> DataFrame:
    """Return the extract's purchase history with the curation rules applied."""
    return clean_purchases(extract.table("stage_purchases"))


def create_lake(extract: Extract, *staged_datasets: str) -> Lake:
    """Create an empty lake whose STAGE layer includes the extract's history for ``staged_datasets``."""
    archives = {
        dataset: extract.stage_locations()[dataset] for dataset in staged_datasets
    }
    return Lake(extract.spark, new_scratch_path(extract.spark, "lake"), archives)


def create_store(spark: SparkSession) -> FolderStore:
    """Create an empty store in a scratch directory."""
    return FolderStore(spark, new_scratch_path(spark, "store"))


def create_outputs(spark: SparkSession) -> Outputs:
    """Create an empty output store and empty topics in a scratch directory."""
    return Outputs.in_folder(spark, new_scratch_path(spark, "outputs"), run_id="query")


def create_operational_tables(extract: Extract) -> OperationalTables:
    """Create operational tables seeded from the extract, with empty topics."""
    return OperationalTables(
        extract.spark,
        new_scratch_path(extract.spark, "shop"),
        extract.operational_tables(),
    )


def round_trip_report(name: str, df: DataFrame) -> DataFrame:
    """Load ``df`` into a report table and read it back."""
    store = create_store(df.sparkSession)
    store.reload(name, df)
    return store.read(name)
