"""Build the curated tables from STAGE, then the category, customer and product reports from those tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import partition_key
from tillhouse.operators import reports
from tillhouse.operators.cleaning import (
    clean_customers,
    clean_products,
    clean_purchases,
    get_latest_customers,
    with_purchase_date,
)
from tillhouse.operators.joins import not_stored
from tillhouse.operators.messages import (
    decode_purchases,
    select_delete_markers,
    select_purchases,
)
from tillhouse.operators.skew import hint_join_by_row_count, skew_join
from tillhouse.schemas import PURCHASE
from tillhouse.session import cached, checkpointed, run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import (
    CatalogTable,
    Table,
    collect_distinct_dates,
    date_filter,
)


def run_curation(lake: Lake, run_date: date) -> None:
    """Run the nightly job: curate the three datasets, then reload the reports and publish the dimensions."""
    jobs = {
        "products": curate_products,
        "customers": curate_customers,
        "purchases": curate_purchases,
    }
    tasks = [
        (job, lake.read_staged(dataset), lake.curated(dataset))
        for dataset, job in jobs.items()
    ]
    run_concurrently(lake.spark, *(partial(*task) for task in tasks))
    run_concurrently(
        lake.spark,
        partial(reload_sales_reports, lake, run_date),
        partial(publish_dimensions, lake),
    )


def publish_dimensions(lake: Lake) -> None:
    """Publish the curated products and the latest record per customer ID for running streams to read."""
    lake.dimensions.publish(
        read_curated_products(lake), get_latest_customers(lake.read_staged("customers"))
    )


def curate_products(snapshots: DataFrame, table: Table) -> None:
    """Deduplicate products by ID and overwrite the category partitions present in the result."""
    store_by_category(clean_products(snapshots), table)


def curate_customers(snapshots: DataFrame, table: Table) -> None:
    """Deduplicate customers by email and overwrite the sign-up month partitions present in the result."""
    table.overwrite_partitions(clean_customers(snapshots))


def curate_purchases(purchases: DataFrame, table: Table) -> None:
    """Drop invalid and duplicate purchases and overwrite the date partitions present in the result."""
    table.overwrite_partitions(clean_purchases(purchases))


def store_by_category(products: DataFrame, table: Table) -> None:
    """Overwrite the ``category_key`` partitions for the categories present in ``products``."""
    table.overwrite_partitions(
        products.withColumn("category_key", partition_key("category"))
    )


def read_categories(table: Table, *categories: str) -> DataFrame:
    """Read the products in the given categories, using partition pruning."""
    partition_keys = [partition_key(F.lit(category)) for category in categories]
    return (
        table.read()
        .filter(F.col("category_key").isin(partition_keys))
        .drop("category_key")
    )


def read_curated_products(lake: Lake) -> DataFrame:
    """Read the curated products, deduplicated by ID.

    If all products move out of a category, its partition is never overwritten and retains stale rows.
    """
    return clean_products(lake.curated("products").read())


def reload_sales_reports(lake: Lake, run_date: date) -> None:
    """Fully refresh ``category_sales``, ``customer_rfm`` and ``top_products``."""
    purchases = lake.curated("purchases").read()
    with (
        cached(
            read_curated_products(lake).select("product_id", "category")
        ) as products,
        cached(reports.product_sales(purchases, products)) as sales,
    ):
        run_concurrently(
            lake.spark,
            lambda: lake.reports.reload(
                "category_sales", reports.category_sales(sales)
            ),
            lambda: lake.reports.reload(
                "customer_rfm", reports.customer_rfm(purchases, products, run_date)
            ),
            lambda: lake.reports.reload("top_products", reports.top_products(sales)),
        )


def merge_new_purchases(messages: DataFrame, table: CatalogTable) -> None:
    """Merge messages into the curated table, inserting new purchases and applying delete markers.

    A delete marker takes precedence whether it comes before or after its purchase. Only date partitions
    with inserts or deletes are rewritten, so merging the same messages again is a no-op.
    """
    existing = table.read_for_rewrite()
    decoded = checkpointed(decode_purchases(messages).select("kind", *PURCHASE.names))
    delete_markers = hint_join_by_row_count(
        checkpointed(select_delete_markers(decoded).distinct())
    )
    incoming = skew_join(
        clean_purchases(select_purchases(decoded)),
        delete_markers,
        "purchase_id",
        "left_anti",
    )
    existing_on_dates = existing.filter(
        date_filter(
            "purchase_date",
            collect_distinct_dates(with_purchase_date(decoded), "purchase_date"),
        )
    )
    inserts = checkpointed(not_stored(incoming, existing_on_dates))
    deletes = skew_join(existing, delete_markers, "purchase_id", "left_semi")
    affected_dates = collect_distinct_dates(
        inserts.unionByName(deletes), "purchase_date"
    )
    retained = skew_join(
        existing.filter(date_filter("purchase_date", affected_dates)),
        delete_markers,
        "purchase_id",
        "left_anti",
    )
    table.rewrite_dates(affected_dates, retained.unionByName(inserts))
