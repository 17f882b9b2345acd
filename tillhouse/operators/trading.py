"""Stock allocation for orders interleaved with catalogue updates and cancellations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.inventory import (
    MAX_ORDERS_PER_TASK,
    reaches_stock_check,
    allocate_queued_orders,
    with_order_status,
)
from tillhouse.operators.ordering import max_before, sum_before, with_running_aggregates
from tillhouse.operators.skew import skew_join
from tillhouse.session import checkpointed


def arrival(is_order: bool) -> Column:
    """Build a sort key across both request logs: by time, then orders after other requests, then by ``seq``."""
    return F.struct("received_at", F.lit(is_order).alias("is_order"), "seq")


def resolve_trades(
    checked_orders: DataFrame,
    changes: DataFrame,
    returns: DataFrame,
    max_orders_per_task: int = MAX_ORDERS_PER_TASK,
) -> DataFrame:
    """Add ``arrival``, ``status`` and the ``price`` effective on arrival to each order from ``check_orders``.

    ``changes`` holds the accepted product updates and deletes, and ``returns`` the quantities restocked by
    cancellations. Both have ``product_id`` and ``arrival``. A return is ignored if the stock is null.
    """
    deletes = changes.filter(F.col("verb") == "delete").select(
        "product_id", F.col("arrival").alias("deleted_at")
    )
    is_product_deleted = (F.col("arrival") > F.col("deleted_at")) & ~F.col(
        "problem"
    ).eqNullSafe("invalid")
    orders = checkpointed(
        skew_join(
            checked_orders.withColumn("arrival", arrival(is_order=True)),
            deletes,
            "product_id",
            "left",
        )
        .withColumn(
            "problem",
            F.when(is_product_deleted, "unknown_product").otherwise(F.col("problem")),
        )
        .withColumn("takes_stock", F.col("problem").isNull())
        .drop("deleted_at")
    )
    updates = changes.filter(F.col("verb") == "update").select(
        "product_id", "arrival", F.struct("arrival", "stock", "price").alias("update")
    )
    events = orders.filter(reaches_stock_check())
    for other_events in (updates, returns):
        events = events.unionByName(other_events, allowMissingColumns=True)
    sequenced_events = with_running_aggregates(
        events,
        ["arrival"],
        ["product_id"],
        place=sum_before(F.lit(1)),
        latest=max_before("update"),
    )

    def get_effective_value(col_name: str) -> Column:
        return F.when(F.col("latest").isNull(), F.col(col_name)).otherwise(
            F.col("latest")[col_name]
        )

    movements = sequenced_events.filter(F.col("update").isNull()).withColumns(
        {
            # An update overwrites the stock, so it starts an independent segment, identified by "spell".
            "spell": F.concat_ws(
                ":",
                F.coalesce(F.col("latest.arrival.seq").cast("string"), F.lit("")),
                "product_id",
            ),
            "block": F.floor(F.col("place") / max_orders_per_task),
            "price": get_effective_value("price"),
            "stock": F.coalesce(get_effective_value("stock"), F.lit(0)).cast("long"),
            "returned": F.coalesce(
                F.when(get_effective_value("stock").isNotNull(), F.col("returned")),
                F.lit(0),
            ),
            "takes_stock": F.coalesce("takes_stock", F.lit(False)),
        }
    )
    allocations = _allocate_stock_in_blocks(
        checkpointed(movements.select(*orders.columns, "spell", "block", "returned"))
    )
    resolved_orders = allocations.filter(F.col("seq").isNotNull()).select(
        *orders.columns, "stock_after"
    )
    return with_order_status(
        resolved_orders.unionByName(
            orders.filter(~reaches_stock_check()), allowMissingColumns=True
        )
    )


def with_closing_stock(
    products: DataFrame, changes: DataFrame, movements: DataFrame
) -> DataFrame:
    """Compute closing ``stock`` for the updated ``products`` by adding movement ``units`` since their last update."""
    last_updates = (
        changes.filter(F.col("verb") == "update")
        .groupBy("product_id")
        .agg(F.max("arrival").alias("updated"))
    )
    movements_since_update = skew_join(
        movements, last_updates, "product_id", "left"
    ).filter(F.col("updated").isNull() | (F.col("arrival") > F.col("updated")))
    totals = movements_since_update.groupBy("product_id").agg(
        F.sum("units").alias("units")
    )
    closing_stock = F.col("stock") + F.coalesce("units", F.lit(0))
    return (
        products.join(totals, "product_id", "left")
        .withColumn("stock", closing_stock)
        .select(*products.columns)
    )


def _allocate_stock_in_blocks(movements: DataFrame) -> DataFrame:
    """Allocate stock in arrival order within each segment (``spell``), one block per task.

    The blocks of a long segment run in parallel from estimated opening stocks, which are refined until each
    block's opening stock equals the previous block's closing stock. Every iteration finalizes at least one
    more block. Convergence usually takes two or three, because a sold-out block's closing stock does not depend
    on its opening stock, and a block that rejects no orders changes the stock by a fixed amount.
    """

    def allocate_blocks(
        df: DataFrame, opening_stocks: DataFrame, how: str
    ) -> DataFrame:
        joined = df.join(opening_stocks, ["spell", "block"], how).withColumn(
            "stock", F.coalesce("opening", "stock")
        )
        return allocate_queued_orders(
            joined.withColumn("queue", F.concat_ws(":", "block", "spell")),
            "queue",
            "arrival",
        )

    segment_window = Window.partitionBy("spell").orderBy("block")
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = movements.groupBy("spell", "block").agg(F.max("stock").alias("opening"))
    blocks_with_count = blocks.withColumn(
        "blocks", F.count("*").over(Window.partitionBy("spell"))
    )
    opening_stocks = checkpointed(
        blocks_with_count.filter(F.col("blocks") > 1).drop("blocks")
    )
    requested_qty = F.when(F.col("takes_stock"), F.col("quantity"))
    is_rejected = F.col("stock_after").isNull()
    has_converged = opening_stocks.isEmpty()
    while not has_converged:
        block_results = (
            allocate_blocks(movements, opening_stocks, "inner")
            .groupBy("spell", "block", "opening")
            .agg(
                F.sum(
                    F.col("returned")
                    - F.coalesce(F.when(~is_rejected, requested_qty), F.lit(0))
                ).alias("change"),
                (
                    F.min(F.when(is_rejected, requested_qty)) == F.min(requested_qty)
                ).alias("sold_out"),
            )
        )
        cumulative_change = F.coalesce(F.sum("change").over(preceding_window), F.lit(0))
        resets_baseline = F.col("sold_out") | (F.row_number().over(segment_window) == 1)
        baselines = block_results.withColumn(
            "anchor", F.when(resets_baseline, F.col("opening") - cumulative_change)
        )
        lower_bound = F.least(
            F.lag(F.col("opening") + F.col("change")).over(segment_window), F.lit(0)
        )
        carryover_stock = (
            F.last("anchor", ignorenulls=True).over(preceding_window)
            + cumulative_change
        )
        opening_estimate = F.when(carryover_stock.isNull(), F.col("opening")).otherwise(
            F.greatest(carryover_stock, lower_bound)
        )
        revised_openings = checkpointed(
            baselines.select(
                "spell", "block", "opening", opening_estimate.alias("guess")
            )
        )
        has_converged = revised_openings.filter(
            F.col("guess") != F.col("opening")
        ).isEmpty()
        opening_stocks = revised_openings.select(
            "spell", "block", F.col("guess").alias("opening")
        )
    return allocate_blocks(movements, opening_stocks, "left")
