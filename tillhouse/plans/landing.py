"""Ingest product files, customer exports and JSON lists into the RAW layer as is."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import floor_time, timestamp_literal
from tillhouse.operators.skew import broadcast_if_small
from tillhouse.operators.validation import parse_request_bodies, extract_bulk_records
from tillhouse.schemas import CUSTOMER, PRODUCT
from tillhouse.session import cached, checkpointed
from tillhouse.sources.arrivals import note_arrival
from tillhouse.sources.stores import Store
from tillhouse.sources.tables import FolderTable, partition_folder

# Datetime patterns for deriving a product snapshot's name from its file timestamp.
MINUTE_SNAPSHOT_FORMAT = "'products_'yyyyMMdd_HHmm"
MICROSECOND_SNAPSHOT_FORMAT = "'products_'yyyyMMdd_HHmmss_SSSSSS"


def land_snapshots(snapshots: DataFrame, raw_table: FolderTable) -> None:
    """Overwrite the RAW partitions present in ``snapshots`` and queue them for promotion."""
    note_arrival(raw_table, raw_table.overwrite_partitions(snapshots))


def snapshot_customers(
    customers: DataFrame, raw_table: FolderTable, export_time: datetime
) -> None:
    """Write a full customer snapshot to the year and month partition of ``export_time``.

    The snapshot overwrites that partition. Empty input leaves the table unchanged.
    """
    snapshot_ts = timestamp_literal(export_time)
    conformed = customers.select(
        *(
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in CUSTOMER
        )
    )
    land_snapshots(
        conformed.withColumns(
            {
                "created_at": floor_time("created_at", timedelta(milliseconds=1)),
                "snapshot_ts": snapshot_ts,
                "year": F.year(snapshot_ts),
                "month": F.month(snapshot_ts),
            }
        ),
        raw_table,
    )


def read_product_file(
    spark: SparkSession, path: str, delivered_at: datetime
) -> DataFrame:
    """Read a supplier's product file and add its delivery time as ``snapshot_ts``."""
    return (
        spark.read.schema(PRODUCT)
        .parquet(path)
        .withColumn("snapshot_ts", timestamp_literal(delivered_at))
    )


def land_products(
    products: DataFrame,
    raw_table: FolderTable,
    name_format: str = MINUTE_SNAPSHOT_FORMAT,
) -> None:
    """Write each product file (the rows sharing a ``snapshot_ts``) as a snapshot named after that timestamp.

    Snapshots accumulate. If names collide, the latest ``snapshot_ts`` is kept regardless of arrival order.
    """
    snapshots = products.withColumn(
        "snapshot_name", F.date_format("snapshot_ts", name_format)
    )
    join_keys = ["snapshot_name", "snapshot_ts"]
    names = [
        row.snapshot_name
        for row in snapshots.select("snapshot_name").distinct().collect()
    ]
    existing = raw_table.read_partitions(
        [partition_folder("snapshot_name", name) for name in names]
    )
    versions = snapshots.select(join_keys).union(existing.select(join_keys))
    latest = checkpointed(
        versions.groupBy("snapshot_name").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    )
    land_snapshots(
        snapshots.join(broadcast_if_small(latest, len(names)), join_keys, "left_semi"),
        raw_table,
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each text file at ``path`` into a single row with a ``body`` column."""
    return spark.read.text(path, wholetext=True).toDF("body")


def land_json(
    documents: DataFrame,
    entity: str,
    raw_table: FolderTable,
    delivery_id: str,
    log_store: Store,
) -> None:
    """Land the records of every ``body`` of the form ``{"<entity>": [records]}`` as one delivery.

    ``raw_table`` is partitioned by ``delivery``, so reusing a ``delivery_id`` overwrites its partition.
    Records are not validated yet: a field of the wrong type becomes null. Besides the entity's fields, the
    table may include ``record_index`` and any column of ``documents``. Malformed documents are written
    intact to the table ``malformed_<delivery_id>`` in ``log_store``.
    """
    extracted = extract_bulk_records(
        documents.withColumn("document", F.col("body")), entity
    )
    with cached(
        extracted.withColumn(
            "document", F.when(F.col("records").isNull(), F.col("document"))
        )
    ) as parsed:
        log_store.reload(
            f"malformed_{delivery_id}",
            parsed.filter(F.col("records").isNull()).drop("records"),
        )
        exploded = parsed.select(
            "*", F.posexplode("records").alias("record_index", "body")
        )
        records = parse_request_bodies(exploded, entity).withColumn(
            "delivery", F.lit(delivery_id)
        )
        raw_table.replace_partitions(
            [partition_folder("delivery", delivery_id)], records
        )
