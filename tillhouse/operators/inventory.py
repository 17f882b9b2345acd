"""Order validation, pricing, stock allocation in arrival order, and restocking."""

from __future__ import annotations

from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import stable_uuid
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.money import line_total
from tillhouse.operators import arrival_order
from tillhouse.operators.ordering import sum_before, with_running_aggregates
from tillhouse.operators.skew import broadcast_if_small, skew_join
from tillhouse.schemas import LONG, schema
from tillhouse.session import checkpointed

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(arrival_order)

MAX_ORDERS_PER_TASK = 50_000


def check_orders(
    orders: DataFrame, products: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Validate a batch or stream of orders, adding the product's ``stock`` and ``price`` and any ``problem``.

    ``problem`` is the first failed check, in this order: invalid, unknown_product, unknown_customer,
    unknown_seller. ``takes_stock`` is true for orders that pass every check.
    """
    catalogue = products.select(
        "product_id", "price", F.coalesce("stock", F.lit(0)).alias("stock")
    )
    joined = (
        orders.join(catalogue, "product_id", "left")
        .join(
            customers.select("customer_id", F.lit(True).alias("_customer")),
            "customer_id",
            "left",
        )
        .join(
            sellers.select("seller_id", F.lit(True).alias("_seller")),
            "seller_id",
            "left",
        )
    )
    is_invalid = F.col("quantity") < 1
    for required_col in ("product_id", "customer_id", "seller_id", "quantity"):
        is_invalid |= F.col(required_col).isNull()
    failure_conditions = {
        "invalid": is_invalid,
        "unknown_product": F.col("stock").isNull(),
        "unknown_customer": F.col("_customer").isNull(),
        "unknown_seller": F.col("_seller").isNull(),
    }
    validated = joined.select(
        *orders.columns,
        "stock",
        "price",
        first_matching_label(failure_conditions).alias("problem"),
    )
    return validated.withColumn("takes_stock", F.col("problem").isNull())


def resolve_orders(orders: DataFrame) -> DataFrame:
    """Add ``status`` to each validated order, and ``stock_after`` if it is accepted."""
    allocated = allocate_stock(orders.filter(reaches_stock_check()))
    resolved = with_order_status(
        allocated.unionByName(
            orders.filter(~reaches_stock_check()), allowMissingColumns=True
        )
    )
    return resolved.withColumn(
        "stock_after", F.col("stock_after").cast(orders.schema["stock"].dataType)
    )


def reaches_stock_check() -> Column:
    """Return whether a validated order reaches the stock check, which precedes the customer and seller checks."""
    return F.col("takes_stock") | F.col("problem").isin(
        "unknown_customer", "unknown_seller"
    )


def with_order_status(orders: DataFrame) -> DataFrame:
    """Derive ``status`` from ``problem`` and ``stock_after``, and set ``stock_after`` to null for rejected orders."""
    status = F.when(
        reaches_stock_check() & F.col("stock_after").isNull(), "out_of_stock"
    ).otherwise(F.coalesce("problem", F.lit("accepted")))
    return (
        orders.withColumn("status", status)
        .withColumn(
            "stock_after", F.when(F.col("status") == "accepted", F.col("stock_after"))
        )
        .drop("stock", "problem", "takes_stock")
    )


def allocate_stock(
    orders: DataFrame, max_orders_per_task: int = MAX_ORDERS_PER_TASK
) -> DataFrame:
    """Allocate each product's ``stock`` to its orders in ``seq`` order, and add ``stock_after``.

    ``stock_after`` is null if an order exceeds the available stock. Such an order consumes nothing, so a
    later, smaller one can still be filled, which a running sum alone cannot model. An order with
    ``takes_stock`` false is checked against available stock but consumes none. Quantities must be positive.

    A product with few orders is processed in one task. A product with more than ``max_orders_per_task``
    orders first goes through distributed passes, each of which at least halves its stock.
    """
    results = []
    pending = orders.withColumn("stock", F.col("stock").cast("long"))
    while True:
        hot_keys = (
            pending.groupBy("product_id")
            .count()
            .filter(F.col("count") > max_orders_per_task)
        )
        hot_key_count = hot_keys.count()
        if not hot_key_count:
            return reduce(
                DataFrame.unionByName, results, _allocate_per_product(pending)
            )
        hot_keys = broadcast_if_small(checkpointed(hot_keys), hot_key_count)
        results.append(
            _allocate_per_product(pending.join(hot_keys, "product_id", "left_anti"))
        )
        resolved, pending = _allocate_until_stock_halved(
            pending.join(hot_keys, "product_id", "left_semi"), hot_key_count
        )
        results.append(resolved)


def allocate_queued_orders(df: DataFrame, queue: str, order_by: str) -> DataFrame:
    """Add ``stock_after`` to orders in queues that each fit in one task. Rows may also restock ``returned`` units.

    A running sum accepts a queue's orders until the first shortage, and rejects later orders that exceed
    an upper bound on available stock. Only the remaining orders are processed sequentially.
    """
    window = (
        Window.partitionBy(queue)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    quantity = F.col("quantity")
    returned = F.col("returned")
    demand = F.when(F.col("takes_stock"), quantity).otherwise(0)
    balances = df.repartition(queue).withColumn(
        "_left", F.col("stock") + F.sum(returned - demand).over(window) + demand
    )
    stock_at_shortage = F.first(
        F.when(F.col("takes_stock") & (quantity > F.col("_left")), F.col("_left")),
        ignorenulls=True,
    )
    flagged = balances.withColumns(
        {
            "_short": stock_at_shortage.over(window),
            "_back": F.sum(F.abs(returned)).over(window),
        }
    )
    may_be_in_stock = F.coalesce(
        quantity <= F.col("_short") + F.col("_back"), F.lit(True)
    )
    is_pending = F.col("_short").isNotNull() & may_be_in_stock
    stock_after = F.when(
        F.col("_short").isNull() & (quantity <= F.col("_left")),
        F.col("_left") - quantity,
    )
    pending = (
        flagged.filter(is_pending)
        .withColumn("stock", F.col("_short"))
        .select(*df.columns)
    )
    allocated = pending.sortWithinPartitions(queue, order_by).mapInArrow(
        partial(arrival_order.serve_orders, queue=queue),
        schema(pending.schema, stock_after=LONG),
    )
    return (
        flagged.filter(~is_pending)
        .select(*df.columns, stock_after.alias("stock_after"))
        .union(allocated)
    )


def new_purchase_id() -> Column:
    """Return a deterministic purchase id for an order."""
    return stable_uuid("purchase", "received_at", "seq")


def build_ledger_rows(accepted_orders: DataFrame) -> DataFrame:
    """Convert accepted orders to ledger rows.

    A null or zero price defaults to the catalogue ``price``, and a null purchase time defaults to
    ``received_at``.
    """
    return accepted_orders.withColumns(
        {
            "purchase_id": new_purchase_id(),
            "price_at_time": F.coalesce(F.nullif("price_at_time", F.lit(0.0)), "price"),
            "purchase_ts": F.col("received_at"),
            "purchased_at": F.coalesce("purchased_at", "received_at"),
        }
    ).withColumn("total_price", line_total())


def deduct_stock(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Subtract purchased quantities from each product's stock."""
    remaining_stock = (F.col("stock") - F.col("units")).cast(
        products.schema["stock"].dataType
    )
    return (
        _with_purchase_totals(products, purchases)
        .withColumn("stock", remaining_stock)
        .select(*products.columns)
    )


def restock_cancelled_purchases(products: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Add ``cancelled_purchases``, ``returned_quantity`` and ``stock_after`` to each product."""
    return _with_purchase_totals(products, cancelled).select(
        *products.columns,
        F.col("purchases").alias("cancelled_purchases"),
        F.col("units").alias("returned_quantity"),
        (F.col("stock") + F.col("units")).alias("stock_after"),
    )


def _with_purchase_totals(products: DataFrame, purchases: DataFrame) -> DataFrame:
    totals = purchases.groupBy("product_id").agg(
        F.count("*").alias("purchases"), F.sum("quantity").alias("units")
    )
    return products.join(totals, "product_id", "left").fillna(
        {"purchases": 0, "units": 0}
    )


def _allocate_per_product(orders: DataFrame) -> DataFrame:
    return allocate_queued_orders(
        orders.withColumn("returned", F.lit(0)), "product_id", "seq"
    ).drop("returned")


def _allocate_until_stock_halved(
    orders: DataFrame, product_count: int
) -> tuple[DataFrame, DataFrame]:
    """Allocate until less than half of each product's stock remains. Return the resolved and pending orders.

    An order is small if it requests at most half of the stock. As long as every small order is filled
    and every large one rejected, a running sum gives the available stock. The cutoff is the first order
    that breaks this pattern: a small order that cannot be filled, or a large one that can. In both
    cases, less than half of the stock remains after it.
    """
    quantity = F.col("quantity").cast("long")
    takes_stock = F.col("takes_stock")
    is_small = quantity * 2 <= F.col("stock")
    running_totals = with_running_aggregates(
        orders,
        ["seq"],
        ["product_id"],
        taken=sum_before(F.when(takes_stock & is_small, quantity)),
    )
    available = F.col("stock") - F.col("taken")
    in_stock = quantity <= available
    cutoff = F.struct(
        "seq",
        F.when(in_stock, available - quantity).otherwise(available).alias("stock"),
    )
    cutoffs = (
        running_totals.filter(takes_stock & (in_stock != is_small))
        .groupBy("product_id")
        .agg(F.min(cutoff).alias("turn"))
    )
    joined = checkpointed(
        skew_join(
            running_totals,
            broadcast_if_small(cutoffs, product_count),
            "product_id",
            "left",
        )
    )
    after_cutoff = F.col("turn").isNotNull() & (F.col("seq") > F.col("turn.seq"))
    is_pending = after_cutoff & (quantity <= F.col("turn.stock"))
    stock_after = F.when(in_stock & ~after_cutoff, available - quantity).alias(
        "stock_after"
    )
    pending = (
        joined.filter(is_pending)
        .withColumn("stock", F.col("turn.stock"))
        .select(*orders.columns)
    )
    return joined.filter(~is_pending).select(*orders.columns, stock_after), pending
