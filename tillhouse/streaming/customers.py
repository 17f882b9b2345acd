"""Per-customer tables, updated incrementally from the purchase topic."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import floor_time
from tillhouse.functions.money import line_total
from tillhouse.operators.cleaning import (
    clean_purchases,
    filter_valid_purchases,
    with_purchase_date,
)
from tillhouse.operators.joins import join_known_products, not_stored
from tillhouse.operators.messages import fill_event_time, select_purchases
from tillhouse.operators.reports import customer_totals, with_recency
from tillhouse.operators.skew import find_hot_keys, salted_left_join
from tillhouse.schemas import (
    DOUBLE,
    LONG,
    PURCHASE,
    STREAMED_PURCHASE,
    TIMESTAMP,
    schema,
)
from tillhouse.session import cached
from tillhouse.sources.batch_tables import BUCKETS, UpsertTable, key_buckets
from tillhouse.sources.tables import (
    collect_distinct_dates,
    timestamp_range_filter,
    date_filter,
)
from tillhouse.sources.topics import Topic
from tillhouse.streaming.dedup import deduplicate_stream
from tillhouse.streaming.job import (
    TriggerConfig,
    StreamJob,
    for_each_batch,
    read_message_stream,
)

_TOTALS = schema(
    customer_id=LONG, last_purchase=TIMESTAMP, frequency=LONG, monetary=DOUBLE
)
_SESSION = schema(
    customer_id=LONG,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    purchases=LONG,
    revenue=DOUBLE,
)


class CustomerRfm(StreamJob):
    """Updates the recency, frequency and monetary (RFM) report incrementally instead of rebuilding it nightly.

    The report is seeded from ``history``, the earlier purchases with their ``purchase_date``. Streamed
    purchases are deduplicated against both the stream and the history. Each batch reads the history only
    for its own dates, using partition pruning where available and a ``purchased_at`` filter otherwise.
    """

    def __init__(
        self,
        topic: Topic,
        history: DataFrame,
        products: DataFrame,
        folder: str,
        num_buckets: int = BUCKETS,
    ) -> None:
        self.topic = topic
        self.history = history
        self.products = products
        self.checkpoint = f"{folder}/checkpoint"
        partition = key_buckets("customer_id", num_buckets)
        self.totals = UpsertTable(
            topic.spark, f"{folder}/totals", _TOTALS, ("customer_id",), partition
        )

    def report(self, today: date) -> DataFrame:
        """Return the stored totals with recency, which is computed on read because it changes daily."""
        return with_recency(self.totals.read(), today)

    def writers(self, trigger: TriggerConfig) -> dict[str, DataStreamWriter]:
        self.totals.seed(
            customer_totals(
                join_known_products(clean_purchases(self.history), self.products)
            )
        )
        purchases = select_purchases(read_message_stream(self.topic, trigger))
        deduplicated = deduplicate_stream(
            purchases.select(*STREAMED_PURCHASE.names), F.struct(*PURCHASE.names)
        )
        return {
            "totals": for_each_batch(
                filter_valid_purchases(deduplicated).drop("msg_offset"), self._apply
            )
        }

    def countable(self, purchases: DataFrame) -> DataFrame:
        """Return the purchases that reference a known product and are not already in the history.

        The product join is salted because adaptive query execution is disabled for stateful streams.
        """
        dates = collect_distinct_dates(with_purchase_date(purchases), "purchase_date")
        existing = self.history.filter(
            date_filter("purchase_date", dates)
            & timestamp_range_filter("purchased_at", dates)
        )
        hot_keys = find_hot_keys(purchases.select("product_id"))["product_id"]
        known_products = self.products.select("product_id", F.lit(True).alias("known"))
        joined = salted_left_join(
            not_stored(purchases, existing), known_products, "product_id", hot_keys
        )
        return joined.filter("known").drop("known")

    def _apply(self, purchases: DataFrame, batch_id: int) -> None:
        batch_totals = customer_totals(self.countable(purchases))
        self.totals.accumulate(
            batch_totals, batch_id, last_purchase=F.max, frequency=F.sum, monetary=F.sum
        )


class CustomerSessions(StreamJob):
    """Groups each customer's purchases into sessions that end when inactivity exceeds ``gap``.

    Late data is never dropped: a late purchase can extend a stored session or merge two, and the
    superseded sessions are deleted. Spark's session windows would either drop such a purchase
    or rewrite every session in every batch.
    """

    def __init__(
        self,
        topic: Topic,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        num_buckets: int = BUCKETS,
    ) -> None:
        self.topic, self.gap = topic, gap
        self.checkpoint = f"{folder}/checkpoint"
        keys = ("customer_id", "session_start")
        partition = key_buckets("customer_id", num_buckets)
        self.sessions = UpsertTable(
            topic.spark, f"{folder}/sessions", _SESSION, keys, partition
        )

    def writers(self, trigger: TriggerConfig) -> dict[str, DataStreamWriter]:
        purchases = fill_event_time(
            select_purchases(read_message_stream(self.topic, trigger))
        )
        events = purchases.select(
            "customer_id", "purchased_at", line_total().alias("paid")
        )
        return {
            "sessions": for_each_batch(
                events.filter(F.col("customer_id").isNotNull()), self._apply
            )
        }

    def _apply(self, purchases: DataFrame, batch_id: int) -> None:
        # Purchases in the same gap-sized time bucket always share a session. Pre-aggregate them so
        # that even the most active customer contributes only one row per bucket to the merge.
        incoming = purchases.groupBy(
            "customer_id", floor_time("purchased_at", self.gap)
        ).agg(
            F.min("purchased_at").alias("session_start"),
            F.max("purchased_at").alias("session_end"),
            F.count("*").alias("purchases"),
            F.sum("paid").alias("revenue"),
            F.lit(True).alias("is_new"),
        )
        existing = self.sessions.read(
            before=batch_id, matching=purchases.select("customer_id")
        )
        intervals = existing.withColumn("is_new", F.lit(False)).union(
            incoming.select(*_SESSION.names, "is_new")
        )
        with cached(self._with_merged_start(intervals)) as merged:
            sessions = merged.groupBy(
                "customer_id", F.col("merged_start").alias("session_start")
            ).agg(
                F.max("session_end").alias("session_end"),
                F.sum("purchases").alias("purchases"),
                F.sum("revenue").alias("revenue"),
                F.max("is_new").alias("changed"),
            )
            superseded = merged.filter(
                ~F.col("is_new") & (F.col("session_start") != F.col("merged_start"))
            )
            self.sessions.upsert(
                sessions.filter("changed"), batch_id, deleted=superseded
            )

    def _with_merged_start(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("customer_id").orderBy("session_start")
        prev_timeout = (
            F.max("session_end").over(window.rowsBetween(Window.unboundedPreceding, -1))
            + self.gap
        )
        new_start = F.when(
            prev_timeout.isNull() | (F.col("session_start") > prev_timeout),
            F.col("session_start"),
        )
        return intervals.withColumn("opening", new_start).withColumn(
            "merged_start", F.max("opening").over(window)
        )
