"""Queries that apply requests to the operational tables or read from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators import browse, joins, messages, validation
from tillhouse.operators.changes import with_duplicate_email_flag
from tillhouse.operators.cleaning import get_latest_snapshot
from tillhouse.operators.inventory import new_purchase_id
from tillhouse.operators.replay import new_product_id
from tillhouse.operators.uploads import UPLOAD_POSITION
from tillhouse.plans import bulk, landing, orders, records
from tillhouse.plans.trading import run_trading
from tillhouse.queries.workspace import (
    create_lake,
    create_operational_tables,
    create_outputs,
    create_store,
    get_curated_products,
)
from tillhouse.schemas import (
    CATALOGUE,
    CUSTOMER,
    FOREIGN_KEYS,
    INT,
    LONG,
    PRIMARY_KEYS,
    PURCHASE_DETAILS,
    STRING,
    schema,
)
from tillhouse.session import run_concurrently, new_scratch_path
from tillhouse.sources.extract import EXTRACTED_AT, Extract
from tillhouse.sources.tables import FolderTable
from tillhouse.sources.topics import FolderTopic
from tillhouse.streaming.catalogue import CatalogueSync, StockAllocation

_NOON = EXTRACTED_AT + timedelta(hours=12)

# Fields tracked for change events. Stock is excluded because it changes with every order.
_WATCHED_FIELDS = {
    "customers": ["first_name", "last_name", "email", "phone"],
    "products": ["name", "category", "price"],
}


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted record and return its validity flag and invalid fields."""
    return validation.validate_records(Extract(spark, data_dir).table("api_requests"))


def process_purchase_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process purchase requests in arrival order and return each one's status and, if accepted, its price."""
    shop = Extract(spark, data_dir)
    outcomes = orders.place_orders(
        shop.table("purchase_requests"),
        create_outputs(spark),
        **shop.operational_tables(),
    )
    return outcomes.select(
        "seq", "status", "stock_after", "price_at_time", "total_price", "purchased_at"
    )


def trading_day_job(
    spark: SparkSession, data_dir: str, second_run_from: datetime = _NOON
) -> DataFrame:
    """Apply catalogue changes, orders and cancellations in two runs and return the final products and purchases.

    ``origin`` identifies a row by its existing ID or by the request that created it.
    """
    shop = Extract(spark, data_dir)
    tables = create_operational_tables(shop)
    requests = shop.table("api_requests")
    purchase_requests = shop.table("purchase_requests")
    before_cutoff = F.col("received_at") < timestamp_literal(second_run_from)
    for run_id, run_filter in {
        "first": before_cutoff,
        "second": ~before_cutoff,
    }.items():
        run_trading(
            tables,
            run_id,
            requests.filter(run_filter),
            purchase_requests.filter(run_filter),
        )
    current_tables = tables.current()

    def select_with_origin(
        entity: str, create_requests: DataFrame, new_id: Column, **columns_by_alias: str
    ) -> DataFrame:
        key = PRIMARY_KEYS[entity]
        joined = current_tables[entity].join(
            create_requests.select(new_id.alias(key), "seq"), key, "left"
        )
        origin = F.coalesce(
            F.concat(F.lit("created:"), "seq"), F.concat(F.lit("stored:"), key)
        )
        output_columns = (
            F.col(column).alias(name) for name, column in columns_by_alias.items()
        )
        return joined.select(
            F.lit(entity).alias("entity"), origin.alias("origin"), *output_columns
        )

    product_create_requests = validation.select_requests(requests, "products", "create")
    purchase_columns = {
        "units": "quantity",
        "unit_price": "price_at_time",
        "product_ref": "product_id",
        "total_price": "total_price",
    }
    catalogue = select_with_origin(
        "products",
        product_create_requests,
        new_product_id(),
        units="stock",
        unit_price="price",
    )
    return catalogue.unionByName(
        select_with_origin(
            "purchases", purchase_requests, new_purchase_id(), **purchase_columns
        ),
        allowMissingColumns=True,
    )


def stream_stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to streamed orders and return sales, refused orders and remaining stock per ordered product."""
    shop = Extract(spark, data_dir)
    job = StockAllocation(
        shop.stream("purchase_requests"),
        new_scratch_path(spark, "stock"),
        products=shop.table("db_products"),
        customers=shop.table("db_customers"),
        sellers=shop.table("db_sellers"),
    )
    job.run()
    return job.stock.read()


def cancel_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel purchases targeted by delete requests and return each product's stock before and after."""
    shop = Extract(spark, data_dir)
    tables = {
        "products": shop.table("db_products"),
        "purchases": shop.table("db_purchases"),
    }
    restocked = orders.cancel_purchases(
        shop.table("api_requests"), create_outputs(spark), **tables
    )
    return restocked.select(
        "product_id",
        F.col("stock").alias("stock_before"),
        "cancelled_purchases",
        "returned_quantity",
        "stock_after",
    )


def bulk_load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer uploads and return each loaded record's status and new ID."""
    shop = Extract(spark, data_dir)
    loaded = bulk.load_customer_uploads(
        shop.table("api_requests"), create_outputs(spark), shop.table("db_customers")
    )
    return loaded.select(*UPLOAD_POSITION, "status", *CUSTOMER.names)


def bulk_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land product uploads in the RAW layer with new IDs and return the RAW table."""
    shop = Extract(spark, data_dir)
    lake = create_lake(shop)
    bulk.land_product_uploads(shop.table("api_requests"), create_outputs(spark), lake)
    return bulk.get_uploaded_products_table(lake).read().drop("snapshot_name")


def bulk_publish_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish purchase uploads and return the decoded messages from the topic."""
    requests = Extract(spark, data_dir).table("api_requests")
    outputs = create_outputs(spark)
    bulk.publish_purchase_uploads(requests, outputs)
    return messages.decode_purchases(outputs.topic("purchases").read()).select(
        *PURCHASE_DETAILS.names
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success count, error count and error messages for each bulk upload."""
    shop = Extract(spark, data_dir)
    return bulk.preview_uploads(shop.table("api_requests"), shop.table("db_customers"))


def land_json_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all uploaded product records as Parquet, including invalid ones, and return the landed rows."""
    uploads = validation.select_requests(
        Extract(spark, data_dir).table("api_requests"), "products", "bulk"
    )
    field_types = {
        name: CATALOGUE[name].dataType for name in validation.FIELD_SPECS["products"]
    }
    raw_schema = schema(seq=LONG, record_index=INT, **field_types, delivery=STRING)
    raw_table = FolderTable(
        spark, new_scratch_path(spark, "uploads"), raw_schema, ("delivery",)
    )
    landing.land_json(
        uploads.select("seq", "body"),
        "products",
        raw_table,
        "uploads",
        create_store(spark),
    )
    return raw_table.read().drop("delivery")


def register_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the requested customers and return each request's status and inserted row."""
    return _run_account_registration(Extract(spark, data_dir), "customers")


def register_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the requested sellers and return each request's status and inserted row."""
    return _run_account_registration(Extract(spark, data_dir), "sellers")


def patch_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial customer updates and flag duplicate emails. A null keeps the existing value."""
    return _run_account_patches(Extract(spark, data_dir), "customers")


def patch_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial seller updates and flag duplicate emails. An explicit null clears the field."""
    return _run_account_patches(Extract(spark, data_dir), "sellers")


def replace_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge full product updates and return the catalogue."""
    shop = Extract(spark, data_dir)
    return records.update_products(
        shop.table("api_requests"), create_outputs(spark), shop.table("db_products")
    )


def replay_customer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay customer creates, updates and deletes as if applied sequentially and return the updated table."""
    shop = Extract(spark, data_dir)
    outputs = create_outputs(spark)
    records.replay_customer_requests(
        shop.table("api_requests"), outputs, shop.table("db_customers")
    )
    return outputs.store.read("customers")


def sync_product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream product requests into the catalogue and return it with each product's ``origin``."""
    shop = Extract(spark, data_dir)
    scratch_path = new_scratch_path(spark, "catalogue")
    topic = FolderTopic(spark, f"{scratch_path}/topic")
    job = CatalogueSync(
        shop.stream("api_requests"), shop.table("db_products"), topic, scratch_path
    )
    job.run()
    created_products = validation.select_requests(
        shop.table("api_requests"), "products", "create"
    ).select(
        new_product_id().alias("product_id"),
        F.concat_ws(":", F.lit("created"), "seq").alias("origin"),
    )
    origin = F.coalesce("origin", F.concat(F.lit("stored:"), "product_id"))
    return (
        job.catalogue.read()
        .join(created_products, "product_id", "left")
        .select(origin.alias("origin"), *CATALOGUE.names)
    )


def delete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested customers, products and sellers and return the remaining primary and foreign keys."""
    shop = Extract(spark, data_dir)
    outputs = create_outputs(spark)
    records.delete_records(
        shop.table("api_requests"), outputs, shop.operational_tables()
    )
    key_dfs = (
        outputs.store.read(entity).select(
            F.lit(entity).alias("entity"),
            F.col(key).cast("string").alias("record_key"),
            *(
                PRIMARY_KEYS[parent]
                for child, parent in FOREIGN_KEYS.values()
                if child == entity
            ),
        )
        for entity, key in PRIMARY_KEYS.items()
    )
    remaining_keys = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), key_dfs
    )
    foreign_key_columns = (
        F.col(f"{name}_id").alias(f"{name}_ref")
        for name in ("product", "customer", "seller")
    )
    return remaining_keys.select("entity", "record_key", *foreign_key_columns)


def change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return change events for the operational customers and products since their last export."""
    shop = Extract(spark, data_dir)
    outputs = create_outputs(spark)
    snapshots = {
        "customers": get_latest_snapshot(shop.table("customer_snapshots")),
        "products": get_curated_products(shop).withColumnRenamed(
            "product_name", "name"
        ),
    }
    publish_tasks = (
        partial(
            records.publish_changes,
            snapshot,
            shop.table(f"db_{entity}"),
            outputs,
            entity,
            _WATCHED_FIELDS[entity],
        )
        for entity, snapshot in snapshots.items()
    )
    return reduce(DataFrame.union, run_concurrently(spark, *publish_tasks))


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in the operational tables that have no matching parent row."""
    return joins.find_foreign_key_violations(
        Extract(spark, data_dir).operational_tables()
    )


def lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary key lookup result for each ``get`` request."""
    shop = Extract(spark, data_dir)
    return browse.answer_get_requests(
        shop.table("api_requests"), shop.operational_tables()
    )


def list_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's page number and position, both overall and within its category."""
    products = (
        Extract(spark, data_dir)
        .table("db_products")
        .select("product_id", "name", "category")
    )
    return browse.with_pagination(
        browse.with_pagination(products, "product_id"), "product_id", within="category"
    )


def list_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of purchases, unfiltered and filtered by customer, by product and by both."""
    purchases = Extract(spark, data_dir).table("db_purchases")
    projected = purchases.select(
        "purchase_id", "customer_id", "product_id", "total_price"
    )
    return browse.get_first_pages(projected, "purchase_id", browse.PURCHASE_FILTERS)


def page_purchases(
    spark: SparkSession,
    data_dir: str,
    passes: Sequence[browse.Paging] = (browse.Paging(0, 100), browse.Paging(3, 20)),
) -> DataFrame:
    """Return all pages of purchases for each filter and each starting offset and page size in ``passes``."""
    purchases = Extract(spark, data_dir).table("db_purchases")
    return browse.get_all_pages(
        purchases, "purchase_id", browse.PURCHASE_FILTERS, passes
    )


def list_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's page number and position in the paginated customer list."""
    customers = (
        Extract(spark, data_dir).table("db_customers").select("customer_id", "email")
    )
    return browse.with_pagination(customers, "customer_id")


def list_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's page number and position in the paginated seller list."""
    sellers = Extract(spark, data_dir).table("db_sellers").select("seller_id", "name")
    return browse.with_pagination(sellers, "seller_id")


def _run_account_registration(shop: Extract, entity: str) -> DataFrame:
    requests = shop.table("api_requests")
    accounts = shop.table(f"db_{entity}")
    return records.register_accounts(
        requests, create_outputs(shop.spark), entity, accounts
    )


def _run_account_patches(shop: Extract, entity: str) -> DataFrame:
    requests = shop.table("api_requests")
    accounts = shop.table(f"db_{entity}")
    return with_duplicate_email_flag(
        records.patch_accounts(requests, create_outputs(shop.spark), entity, accounts)
    )
