"""Jobs that load bulk uploads and SQL dumps. Each also writes a ``load_report`` with one row per upload."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators import uploads
from tillhouse.operators.changes import (
    prepare_account_inserts,
    insert_records,
    with_insert_status,
)
from tillhouse.operators.messages import encode
from tillhouse.operators.validation import FIELD_SPECS
from tillhouse.plans.landing import land_snapshots
from tillhouse.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, schema
from tillhouse.session import checkpointed, run_concurrently
from tillhouse.sources.dumps import DUMP_POSITION_COLUMNS, read_sql_dump
from tillhouse.sources.lake import Lake
from tillhouse.sources.outputs import Outputs
from tillhouse.sources.tables import FolderTable

_UPLOADED_PRODUCT_SCHEMA = schema(
    seq=LONG,
    record_index=INT,
    product_id=STRING,
    product_name=STRING,
    description=STRING,
    category=STRING,
    price=DOUBLE,
    stock_quantity=INT,
    snapshot_ts=TIMESTAMP,
    snapshot_name=STRING,
)


def load_customer_uploads(
    requests: DataFrame, outputs: Outputs, customers: DataFrame
) -> DataFrame:
    """Insert uploaded customers into ``customers`` and return the records of accepted uploads.

    Each record has its ``status`` (inserted or duplicate_email) and its new ``customer_id``.
    """
    records = _validate_uploads(requests, "customers")
    return _load_customers(
        records, uploads.UPLOAD_POSITION, uploads.load_report, outputs, customers
    )


def import_customer_dump(
    lines: DataFrame, outputs: Outputs, customers: DataFrame, imported_at: datetime
) -> DataFrame:
    """Import customers from SQL dumps into ``customers``, treating each file as one upload.

    Customers get new ids and ``imported_at`` as their sign-up time; the dump's own ids and dates are
    ignored. Returns every record with its ``status``: refused, duplicate_email or inserted.
    """
    is_valid = F.lit(True)
    for name in ("first_name", "last_name", "email"):
        is_valid &= FIELD_SPECS["customers"][name].allows(F.col(name))
    dump_records = read_sql_dump(lines).drop("customer_id", "created_at")
    validated = dump_records.withColumns(
        {
            "received_at": timestamp_literal(imported_at),
            "entity": F.lit("customers"),
            "malformed": F.lit(False),
            "error": F.when(
                ~is_valid, F.concat_ws(" ", F.lit("Error at line"), "line_number")
            ),
        }
    )
    records = uploads.with_upload_status(checkpointed(validated), "file_key")
    rejected_records = records.filter(F.col("upload_status") == "refused").withColumn(
        "status", F.lit("refused")
    )
    build_report = partial(uploads.load_counts, position=DUMP_POSITION_COLUMNS)
    insert_results = _load_customers(
        records, DUMP_POSITION_COLUMNS, build_report, outputs, customers
    )
    return insert_results.unionByName(rejected_records, allowMissingColumns=True)


def get_uploaded_products_table(lake: Lake) -> FolderTable:
    """Return the RAW products table with a schema that includes the upload-specific columns."""
    raw_table = lake.raw("products")
    return FolderTable(
        lake.spark, raw_table.path, _UPLOADED_PRODUCT_SCHEMA, raw_table.partition_by
    )


def land_product_uploads(requests: DataFrame, outputs: Outputs, lake: Lake) -> None:
    """Land uploaded products in RAW, as a snapshot named after the run."""
    records = _validate_uploads(requests, "products")
    products = uploads.conform_bulk_products(uploads.select_loaded_records(records))
    land_snapshots(
        products.withColumn("snapshot_name", F.lit(f"bulk_{outputs.run_id}")),
        get_uploaded_products_table(lake),
    )
    outputs.commit({"load_report": uploads.load_report(records)})


def publish_purchase_uploads(requests: DataFrame, outputs: Outputs) -> None:
    """Publish one message per uploaded purchase, without checking catalogue, customer or stock."""
    records = _validate_uploads(requests, "purchases")
    outputs.commit(
        tables={"load_report": uploads.load_report(records)},
        messages={
            "purchases": encode(
                uploads.fill_bulk_purchase_defaults(
                    uploads.select_loaded_records(records)
                )
            )
        },
    )


def preview_uploads(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Dry-run all customer, product and purchase uploads and return the load report without loading any data."""
    validation_tasks = (
        partial(_validate_uploads, requests, entity)
        for entity in ("customers", "products", "purchases")
    )
    customer_records, *other_records = run_concurrently(
        requests.sparkSession, *validation_tasks
    )
    insert_results = with_insert_status(
        customers,
        uploads.select_loaded_records(customer_records),
        uploads.UPLOAD_POSITION,
    )
    customer_records = uploads.with_duplicate_errors(
        customer_records, insert_results, uploads.UPLOAD_POSITION
    )
    return reduce(
        DataFrame.union, map(uploads.load_report, [customer_records, *other_records])
    )


def _validate_uploads(requests: DataFrame, entity: str) -> DataFrame:
    return uploads.with_upload_status(
        checkpointed(uploads.parse_upload_records(requests, entity))
    )


def _load_customers(
    records: DataFrame,
    position: Sequence[str],
    build_report: Callable[[DataFrame], DataFrame],
    outputs: Outputs,
    customers: DataFrame,
) -> DataFrame:
    insert_results = prepare_account_inserts(
        customers,
        uploads.select_loaded_records(records, position),
        "customer_id",
        position,
    )
    outputs.commit(
        {
            "customers": insert_records(
                customers, insert_results.filter(F.col("status") == "inserted")
            ),
            "load_report": build_report(
                uploads.with_duplicate_errors(records, insert_results, position)
            ),
        }
    )
    return insert_results
