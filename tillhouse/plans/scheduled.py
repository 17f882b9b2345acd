"""Scheduled end-to-end pipelines. Each can be interrupted at any point and safely rerun."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.dates import to_utc, utc_date
from tillhouse.plans import bulk
from tillhouse.plans.curation import run_curation
from tillhouse.plans.landing import (
    MICROSECOND_SNAPSHOT_FORMAT,
    MINUTE_SNAPSHOT_FORMAT,
    land_products,
    snapshot_customers,
)
from tillhouse.plans.orders import place_orders
from tillhouse.plans.reporting import run_reports
from tillhouse.plans.staging import promote_purchases, promote_snapshots
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.operational import OperationalTables
from tillhouse.sources.topics import Topic
from tillhouse.streaming.landing import PurchaseLanding


@dataclass(frozen=True)
class Sources:
    """Pipeline inputs: the operational customer table, the delivered product files and the purchase topic.

    ``product_naming`` is the snapshot name format. Its precision determines how close in time two product
    files must be for one to overwrite the other.
    """

    customers: DataFrame
    products: DataFrame
    purchases: Topic
    product_naming: str = MINUTE_SNAPSHOT_FORMAT


def run_incremental(lake: Lake, purchases: Topic) -> None:
    """Run the half-hourly load: ingest unconsumed purchases into RAW and promote them to STAGE."""
    PurchaseLanding(purchases, lake).run()
    promote_purchases(lake)


def run_daily(lake: Lake, sources: Sources, run_time: datetime) -> None:
    """Run the daily load: ingest all sources, then overwrite the purchase statistics and the fact table."""
    ingest(lake, sources, run_time)
    run_reports(lake, utc_date(run_time), keep_history=False)


def run_initial_load(lake: Lake, sources: Sources, run_time: datetime) -> None:
    """Run the initial load: ingest all sources, then build the curated tables and their reports."""
    ingest(lake, sources, run_time)
    run_curation(lake, utc_date(run_time))


def run_requests_to_reports(
    shop: OperationalTables,
    lake: Lake,
    orders: DataFrame,
    requests: DataFrame,
    products: DataFrame,
    run_time: datetime,
) -> None:
    """Process a day's ``orders`` and the bulk uploads in ``requests``, then refresh the reports.

    The orders and uploads update the operational tables and publish to the purchase topic. That topic, the
    resulting customers, the uploaded products and the delivered ``products`` files are then loaded through RAW
    and STAGE into the curated tables. Step IDs are derived from ``run_time``, so a rerun skips completed steps.
    """
    steps = {
        "orders": lambda outputs, tables: place_orders(orders, outputs, **tables),
        "customers": lambda outputs, tables: bulk.load_customer_uploads(
            requests, outputs, tables["customers"]
        ),
        "products": lambda outputs, _: bulk.land_product_uploads(
            requests, outputs, lake
        ),
        "purchases": lambda outputs, _: bulk.publish_purchase_uploads(
            requests, outputs
        ),
    }
    for name, step in steps.items():
        shop.apply(f"{to_utc(run_time):%Y%m%d_%H%M%S}_{name}", step)
    sources = Sources(
        shop.current()["customers"],
        products,
        shop.topic("purchases"),
        MICROSECOND_SNAPSHOT_FORMAT,
    )
    run_initial_load(lake, sources, run_time)


def ingest(lake: Lake, sources: Sources, run_time: datetime) -> None:
    """Ingest the three sources concurrently, landing each in RAW and promoting it to STAGE."""

    def ingest_customers() -> None:
        snapshot_customers(sources.customers, lake.raw("customers"), run_time)
        promote_snapshots(lake, "customers")

    def ingest_products() -> None:
        land_products(sources.products, lake.raw("products"), sources.product_naming)
        promote_snapshots(lake, "products")

    run_concurrently(
        lake.spark,
        ingest_customers,
        ingest_products,
        lambda: run_incremental(lake, sources.purchases),
    )
