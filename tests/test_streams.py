"""Check that streaming jobs produce the same results across micro-batches, restarts and batch replays."""

import json
import re
import time
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    arrow_table,
    assert_matches_sql,
    at,
    connect_duckdb,
    collect_sorted_rows,
    table,
)
from tillhouse import schemas
from tillhouse.operators.cleaning import (
    clean_products,
    get_latest_customers,
    with_purchase_date,
)
from tillhouse.operators.rollups import ROLLUPS
from tillhouse.plans.curation import run_curation
from tillhouse.plans.dashboard import WINDOWS
from tillhouse.queries import dashboard_sql, operations_sql, topic_sql
from tillhouse.sources.batch_tables import UpsertTable
from tillhouse.sources.dimensions import Dimensions
from tillhouse.sources.extract import TABLES, Extract
from tillhouse.sources.lake import Lake
from tillhouse.sources.stores import FolderStore
from tillhouse.sources.topics import FolderTopic, read_log_stream
from tillhouse.streaming.catalogue import CatalogueSync, StockAllocation
from tillhouse.streaming.category_sales import CategorySales
from tillhouse.streaming.customers import CustomerRfm, CustomerSessions
from tillhouse.streaming.dedup import PurchaseDeduplication
from tillhouse.streaming.job import BACKFILL_TRIGGER, TriggerConfig
from tillhouse.streaming.landing import PurchaseEnrichment, PurchaseLanding
from tillhouse.streaming.net_sales import NetSales
from tillhouse.streaming.rollups import RollupRefresh


class BatchFeeder:
    """Feed an extract table to a streaming job in micro-batches."""

    def __init__(self, spark, data_dir, work_dir):
        self.shop = Extract(spark, data_dir)
        self.data_dir = data_dir
        self.log = work_dir / "log"
        self.folder = str(work_dir / "job")
        self.log.mkdir()
        self.topic = FolderTopic(spark, str(self.log))
        self.products = clean_products(self.shop.table("product_snapshots"))
        self.customers = get_latest_customers(self.shop.table("customer_snapshots"))

    def stream(self, name):
        return read_log_stream(self.shop.spark, str(self.log), TABLES[name])

    def run(self, job, name="purchase_messages", order_by="msg_offset"):
        """Feed the table in three batches, restarting the job for each.

        Simulates the clock moving backwards after the first batch, and a failure between
        writing and committing the second.
        """
        rows = pq.read_table(self.shop.path(name)).sort_by(order_by)
        batch_size = len(rows) // 3 + 1
        for batch_index in range(3):
            pq.write_table(
                rows.slice(batch_index * batch_size, batch_size),
                self.log / f"{batch_index}.parquet",
            )
            job.run(BACKFILL_TRIGGER)
            if batch_index == 0:
                self.date_ahead(job, batch_id=0)
            if batch_index == 1:
                self.forget_commit(job, batch_id=1)

    def date_ahead(self, job, batch_id):
        """Edit the checkpoint so the batch is replayed with a timestamp in the year 2100."""
        for offset_file in Path(job.checkpoint.removeprefix("file:")).glob(
            f"*/offsets/{batch_id}"
        ):
            offset_file.write_text(
                re.sub(
                    r'(?<="batchTimestampMs":)\d+',
                    "4102444800000",
                    offset_file.read_text(),
                )
            )
            offset_file.with_name(f".{batch_id}.crc").unlink()
        self.forget_commit(job, batch_id)

    def forget_commit(self, job, batch_id):
        commit_files = list(
            Path(job.checkpoint.removeprefix("file:")).glob(f"*/commits/*{batch_id}*")
        )
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()

    def check(self, df, sql):
        assert_matches_sql(df, sql, self.data_dir)


@pytest.fixture
def feed(spark, awkward_extract, tmp_path):
    return BatchFeeder(spark, awkward_extract, tmp_path)


def test_landing(spark, feed):
    job = PurchaseLanding(feed.topic, Lake(spark, feed.folder))
    feed.run(job)
    feed.check(job.purchases.read(), topic_sql.LAND_PURCHASE_STREAM)
    non_purchases_sql = f"SELECT msg_offset, kind FROM ({topic_sql.DECODE_PURCHASES}) WHERE kind <> 'purchase'"
    feed.check(job.set_aside.read().select("msg_offset", "kind"), non_purchases_sql)


def test_enrichment(feed):
    job = PurchaseEnrichment(feed.topic, feed.products, feed.customers, feed.folder)
    feed.run(job)
    feed.check(
        job.purchases.read().drop("purchase_id", "seller_id"),
        topic_sql.ENRICH_PURCHASES,
    )


def test_deduplication(feed):
    job = PurchaseDeduplication(feed.topic, feed.folder)
    feed.run(job)
    feed.check(job.purchases.read(), topic_sql.STREAM_DEDUP_PURCHASES)


def test_net_sales(feed):
    job = NetSales(feed.topic, feed.folder)
    feed.run(job)
    feed.check(job.days.read(), topic_sql.STREAM_NET_SALES)


def test_customer_rfm_report(feed):
    job = CustomerRfm(
        feed.topic,
        with_purchase_date(feed.shop.table("stage_purchases")),
        feed.products,
        feed.folder,
    )
    feed.run(job)
    feed.check(job.report(at("2025-03-08T00:00").date()), topic_sql.STREAM_CUSTOMER_RFM)


def test_sessions(feed):
    job = CustomerSessions(feed.topic, feed.folder)
    feed.run(job)
    feed.check(job.sessions.read(), topic_sql.STREAM_CUSTOMER_SESSIONS)


def test_stock_allocation(feed):
    tables = {
        entity: feed.shop.table(f"db_{entity}")
        for entity in ("products", "customers", "sellers")
    }
    job = StockAllocation(feed.stream("purchase_requests"), feed.folder, **tables)
    feed.run(job, "purchase_requests", "seq")
    feed.check(job.stock.read(), operations_sql.STREAM_STOCK_ALLOCATION)
    accepted_sql = f"SELECT seq, status = 'accepted' AS accepted FROM ({operations_sql.PROCESS_PURCHASE_REQUESTS})"
    feed.check(
        job.decisions.read().selectExpr("seq", "decision = 'accepted' AS accepted"),
        accepted_sql,
    )


def test_catalogue_sync(spark, feed, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "changes"))
    job = CatalogueSync(
        feed.stream("api_requests"), feed.shop.table("db_products"), topic, feed.folder
    )
    feed.run(job, "api_requests", "seq")
    feed.check(
        job.catalogue.read(),
        f"SELECT * EXCLUDE (origin) FROM ({operations_sql.SYNC_PRODUCT_CATALOGUE})",
    )
    change_count_sql = "SELECT count(*) FROM api_requests WHERE entity = 'products' AND verb IN ('create', 'update', 'delete')"
    assert [(topic.read().count() + job.rejected.read().count(),)] == connect_duckdb(
        feed.data_dir
    ).sql(change_count_sql).fetchall()


def test_rollups_with_versions_out_of_order(spark, feed, tmp_path):
    store = FolderStore(spark, str(tmp_path / "rollups"))
    feed.run(
        RollupRefresh(feed.stream("window_rows"), store, feed.folder),
        "window_rows",
        "cnt",
    )
    latest_processed_at = dict(
        collect_sorted_rows(
            feed.shop.table("window_rows")
            .groupBy("product_category")
            .agg(F.max("processed_at"))
        )
    )
    for name in ROLLUPS:
        feed.check(
            store.read(name).drop("updated_at"), getattr(dashboard_sql, name.upper())
        )
        assert (
            set(
                collect_sorted_rows(
                    store.read(name)
                    .groupBy("product_category")
                    .agg(F.max("updated_at"))
                )
            )
            <= latest_processed_at.items()
        )


def test_publish_is_atomic_and_idempotent(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    job = PurchaseLanding(topic, Lake(spark, str(tmp_path / "lake")))
    messages_df = spark.range(2).select(F.lit("{}").alias("payload"))
    topic.publish(messages_df, "first")
    with patch(
        "tillhouse.sources.paths.put_in_place", side_effect=OSError
    ), pytest.raises(OSError):
        topic.publish(messages_df, "second")
    job.run()
    assert job.purchases.read().count() == topic.read().count() == 2
    for delivery_id in ("second", "second", "third"):
        topic.publish(messages_df, delivery_id)
    job.run()
    assert collect_sorted_rows(
        job.purchases.read(), "msg_offset"
    ) == collect_sorted_rows(topic.read().select("msg_offset").distinct())
    assert topic.read().count() == 6

    # Corrupt the first delivery's files to verify that publishing does not read them.
    for file in (tmp_path / "topic/first").glob("*.parquet"):
        file.write_bytes(b"damaged")
    topic.publish(messages_df, "fourth")


class TestCategorySales:
    @pytest.fixture
    def topic(self, spark, tmp_path):
        (tmp_path / "topic").mkdir()
        return FolderTopic(spark, str(tmp_path / "topic"))

    @pytest.fixture
    def job(self, spark, tmp_path, topic):
        dimensions = Dimensions(spark, str(tmp_path / "dimensions"))
        products_df = table(
            spark, schemas.PRODUCT, [{"product_id": "pan", "category": "Kitchen"}]
        )
        dimensions.publish(products_df, table(spark, schemas.CUSTOMER, []))
        return CategorySales(topic, dimensions, str(tmp_path / "job"))

    def send(self, topic, *event_times):
        """Append a segment file to the topic with one purchase per event time."""
        topic_dir = Path(topic.path)
        segment_index = len(list(topic_dir.glob("*.parquet")))
        payloads = [
            {
                "product_id": "pan",
                "price_at_time": 2,
                "purchased_at": at(event_time).isoformat(),
            }
            for event_time in event_times
        ]
        messages = [
            {"msg_offset": 2 * segment_index + n, "payload": json.dumps(payload)}
            for n, payload in enumerate(payloads)
        ]
        pq.write_table(
            arrow_table(schemas.MESSAGE, messages), topic_dir / ".unfinished"
        )
        (topic_dir / ".unfinished").rename(topic_dir / f"{segment_index}.parquet")
        # Segments are read in modification time order, so keep their timestamps distinct.
        time.sleep(0.02)

    def test_late_purchase_updates_only_open_windows(self, topic, job):
        with job.started(TriggerConfig(timedelta(milliseconds=50), max_messages=2)) as (
            enrichment_query,
            sales_query,
        ):
            for event_times in (
                ["10:05"],
                ["10:06", "13:00"],
                ["13:01"],
                ["10:07", "12:20"],
            ):
                self.send(topic, *event_times)
                enrichment_query.processAllAvailable()
                sales_query.processAllAvailable()
            open_windows = sales_query.lastProgress["stateOperators"][0]["numRowsTotal"]
        counts = {
            start.strftime("%H:%M"): count
            for start, count in collect_sorted_rows(
                job.sales.read(), "window_start", "cnt"
            )
        }
        assert counts == {
            **dict.fromkeys(["09:10", "09:20", "09:30", "09:40", "09:50", "10:00"], 2),
            **dict.fromkeys(["12:00"], 1),
            **dict.fromkeys(["12:10", "12:20"], 3),
            **dict.fromkeys(["12:30", "12:40", "12:50", "13:00"], 2),
        }
        assert open_windows == 7

    def test_write_error_fails_batch_without_data_loss(self, spark, topic, job):
        self.send(topic, "10:05")
        with patch.object(UpsertTable, "upsert", side_effect=OSError), pytest.raises(
            StreamingQueryException
        ):
            job.run(BACKFILL_TRIGGER)
        assert not spark.streams.active
        job.run(BACKFILL_TRIGGER)
        assert (
            collect_sorted_rows(
                job.sales.read(), "product_category", "cnt", "total_amount"
            )
            == [("Kitchen", 1, 2.0)] * 6
        )

    def test_max_messages_is_enforced_or_rejected_if_below_segment_size(
        self, topic, job
    ):
        for _ in range(3):
            self.send(topic, "10:05", "10:06")
        with pytest.raises(ValueError, match="files of 2 messages"):
            job.run(TriggerConfig(max_messages=1))
        job.run(TriggerConfig(max_messages=2))
        assert job.set_aside.batches() == [0, 1, 2]
        assert set(collect_sorted_rows(job.sales.read(), "cnt")) == {(6,)}

    def test_running_stream_propagates_dimension_updates_to_reports(
        self, spark, tmp_path, topic
    ):
        lake = Lake(spark, str(tmp_path / "lake"))
        job = CategorySales(topic, lake.dimensions, str(tmp_path / "job"), lake.reports)
        with job.started(TriggerConfig(interval=timedelta(milliseconds=50))) as queries:
            for minute, category in enumerate(("Kitchen", "Cookware", "Kitchen")):
                snapshot = {
                    "product_id": "pan",
                    "product_name": "Pan",
                    "category": category,
                    "snapshot_ts": at(f"02:0{minute}"),
                }
                table(spark, schemas.PRODUCT_SNAPSHOT, [snapshot]).write.parquet(
                    lake.stage("products").path, mode="append"
                )
                run_curation(lake, at("02:00").date())
                self.send(topic, "10:05")
                for query in queries:
                    query.processAllAvailable()
        sales_rows = collect_sorted_rows(
            job.sales.read(), "product_category", "cnt", "dimension_version"
        )
        assert sales_rows == [("Cookware", 1, 2)] * 6 + [("Kitchen", 2, 3)] * 6
        assert collect_sorted_rows(
            lake.reports.read(WINDOWS), "product_category", "cnt"
        ) == [row[:2] for row in sales_rows]
