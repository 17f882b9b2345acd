"""Streaming jobs that update the product catalogue and its stock from requests, in ``seq`` order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.labels import first_matching_label
from tillhouse.operators.changes import select_rejected_requests
from tillhouse.operators.inventory import allocate_stock, check_orders
from tillhouse.operators.messages import build_change_messages
from tillhouse.operators.replay import (
    CHANGE_VERBS,
    apply_product_changes,
    resolve_product_requests,
)
from tillhouse.operators.skew import skew_join
from tillhouse.operators.validation import FIELD_SPECS, select_requests
from tillhouse.schemas import CATALOGUE, LONG, ORDER, REJECTION, STRING, schema
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.batch_tables import BUCKETS, BatchLog, UpsertTable, key_buckets
from tillhouse.sources.topics import Topic
from tillhouse.streaming.job import TriggerConfig, StreamJob, for_each_batch

_DECISION = schema(ORDER, decision=STRING, stock_after=LONG)
_STOCK = schema(
    product_id=STRING,
    accepted=LONG,
    refused=LONG,
    units_sold=LONG,
    stock_left=LONG,
    first_refused_seq=LONG,
)


class CatalogueSync(StreamJob):
    """Merges product creates, full updates and deletes into a catalogue seeded from ``products``.

    Rejected requests are written to ``rejected``, and every accepted change is published to ``topic``.
    """

    def __init__(
        self,
        requests: DataFrame,
        products: DataFrame,
        topic: Topic,
        folder: str,
        num_buckets: int = BUCKETS,
    ) -> None:
        self.requests = requests
        self.products = products
        self.topic = topic
        self.checkpoint = f"{folder}/checkpoint"
        partition = key_buckets("product_id", num_buckets)
        self.catalogue = UpsertTable(
            topic.spark, f"{folder}/catalogue", CATALOGUE, ("product_id",), partition
        )
        self.rejected = BatchLog(topic.spark, f"{folder}/rejected", REJECTION)

    def writers(self, trigger: TriggerConfig) -> dict[str, DataStreamWriter]:
        self.catalogue.seed(self.products)
        return {
            "catalogue": for_each_batch(
                select_requests(self.requests, "products", *CHANGE_VERBS), self._apply
            )
        }

    def _apply(self, requests: DataFrame, batch_id: int) -> None:
        keys = requests.select(F.col("record_key").alias("product_id"))
        with (
            cached(self.catalogue.read(before=batch_id, matching=keys)) as existing,
            cached(resolve_product_requests(existing, requests)) as resolved,
        ):
            accepted = resolved.filter(F.col("reason").isNull())
            deleted = accepted.filter(F.col("verb") == "delete")
            run_concurrently(
                self.topic.spark,
                lambda: self.catalogue.upsert(
                    apply_product_changes(existing, accepted), batch_id, deleted
                ),
                lambda: self.rejected.write(
                    select_rejected_requests(resolved), batch_id
                ),
            )
            messages = build_change_messages(
                accepted.orderBy("seq"),
                "product_id",
                F.col("verb"),
                list(FIELD_SPECS["products"]),
            )
            self.topic.publish(
                messages,
                f"catalogue-{uuid.uuid5(uuid.NAMESPACE_URL, self.checkpoint)}-{batch_id}",
            )


class StockAllocation(StreamJob):
    """Allocates available stock to orders, taking the initial stock levels from ``products``.

    Every order gets a row in ``decisions``: ignored if it is invalid or references an unknown product,
    customer or seller, otherwise accepted or refused. ``stock`` has one row per ordered product.
    """

    def __init__(
        self,
        orders: DataFrame,
        folder: str,
        *,
        products: DataFrame,
        customers: DataFrame,
        sellers: DataFrame,
        num_buckets: int = BUCKETS,
    ) -> None:
        self.orders = orders
        self.products = products
        self.customers = customers
        self.sellers = sellers
        self.checkpoint = f"{folder}/checkpoint"
        self.decisions = BatchLog(orders.sparkSession, f"{folder}/decisions", _DECISION)
        partition = key_buckets("product_id", num_buckets)
        self.stock = UpsertTable(
            orders.sparkSession, f"{folder}/stock", _STOCK, ("product_id",), partition
        )

    def writers(self, trigger: TriggerConfig) -> dict[str, DataStreamWriter]:
        checked = check_orders(self.orders, self.products, self.customers, self.sellers)
        return {"stock": for_each_batch(checked, self._apply)}

    def _apply(self, checked: DataFrame, batch_id: int) -> None:
        eligible = checked.filter("takes_stock")
        current_stock = self.stock.read(
            before=batch_id, matching=eligible.select("product_id")
        )
        orders = skew_join(
            eligible,
            current_stock.select("product_id", "stock_left"),
            "product_id",
            "left",
        )
        is_refused = F.col("stock_after").isNull()
        with cached(
            allocate_stock(
                orders.withColumn("stock", F.coalesce("stock_left", "stock"))
            )
        ) as allocations:
            all_orders = allocations.unionByName(
                checked.filter(~F.col("takes_stock")), allowMissingColumns=True
            )
            decision = first_matching_label(
                {"ignored": ~F.col("takes_stock"), "refused": is_refused}, "accepted"
            )
            self.decisions.write(all_orders.withColumn("decision", decision), batch_id)
            stock_updates = allocations.groupBy("product_id").agg(
                F.count_if(~is_refused).alias("accepted"),
                F.count_if(is_refused).alias("refused"),
                F.sum(F.when(is_refused, 0).otherwise(F.col("quantity"))).alias(
                    "units_sold"
                ),
                F.min(F.coalesce("stock_after", "stock")).alias("stock_left"),
                F.min(F.when(is_refused, F.col("seq"))).alias("first_refused_seq"),
            )
            counters = dict.fromkeys(["accepted", "refused", "units_sold"], F.sum)
            self.stock.accumulate(
                stock_updates,
                batch_id,
                **counters,
                stock_left=F.min,
                first_refused_seq=F.min,
            )
