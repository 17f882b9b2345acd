"""Apply a trading day's catalogue changes, orders and cancellations to the same operational tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import (
    delete_records,
    nullify_foreign_key,
    insert_records,
)
from tillhouse.operators.inventory import (
    MAX_ORDERS_PER_TASK,
    check_orders,
    build_ledger_rows,
)
from tillhouse.operators.messages import (
    build_change_messages,
    build_delete_markers,
    build_ledger_messages,
)
from tillhouse.operators.replay import apply_product_changes, resolve_product_requests
from tillhouse.operators.trading import arrival, resolve_trades, with_closing_stock
from tillhouse.operators.validation import FIELD_SPECS, select_requests
from tillhouse.session import checkpointed, run_concurrently
from tillhouse.sources.operational import OperationalTables
from tillhouse.sources.outputs import Outputs


def run_trading(
    shop: OperationalTables,
    run_id: str,
    requests: DataFrame,
    orders: DataFrame,
    max_orders_per_task: int = MAX_ORDERS_PER_TASK,
) -> None:
    """Process ``orders`` and the product changes and cancellations in ``requests`` as if run sequentially.

    Each event sees the effects of all earlier ones: an update sets stock and price for later orders, returned
    stock can be resold, and deleting a product nulls the foreign key on its purchases. The run commits the new
    catalogue and ledger, writes ``rejected_requests`` and ``rejected_orders``, and publishes every accepted change.
    Splitting a day into several runs produces the same tables, and each ``run_id`` is applied only once.
    """
    shop.apply(run_id, partial(_process_trades, requests, orders, max_orders_per_task))


def _process_trades(
    requests: DataFrame,
    orders: DataFrame,
    max_orders_per_task: int,
    outputs: Outputs,
    tables: Mapping[str, DataFrame],
) -> None:
    products = tables["products"]
    arrival_key = arrival(is_order=False)
    cancellations = select_requests(requests, "purchases", "delete").withColumn(
        "seq", arrival_key
    )
    delete_result = delete_records(tables["purchases"], cancellations, "purchase_id")
    first_cancellations = cancellations.groupBy(
        F.col("record_key").alias("purchase_id")
    ).agg(F.min("seq").alias("arrival"))
    existing_purchases = tables["purchases"].select(
        "purchase_id", "product_id", "quantity"
    )
    resolved, cancelled = run_concurrently(
        requests.sparkSession,
        lambda: checkpointed(
            resolve_product_requests(products, requests, arrival_key).withColumn(
                "arrival", F.col("seq")
            )
        ),
        lambda: checkpointed(
            existing_purchases.join(first_cancellations, "purchase_id")
        ),
    )
    changes = resolved.filter(F.col("reason").isNull())
    returns = cancelled.join(products, "product_id").select(
        "product_id",
        "arrival",
        "stock",
        F.col("quantity").cast("long").alias("returned"),
    )

    validated = check_orders(orders, products, tables["customers"], tables["sellers"])
    outcomes = checkpointed(
        resolve_trades(validated, changes, returns, max_orders_per_task)
    )
    new_purchases = build_ledger_rows(outcomes.filter(F.col("status") == "accepted"))
    stock_movements = returns.select(
        "product_id", "arrival", F.col("returned").alias("units")
    ).union(new_purchases.select("product_id", "arrival", -F.col("quantity")))

    rejected = resolved.filter(F.col("reason").isNotNull()).select(
        *delete_result.rejected.columns, "bad_fields"
    )
    rejected = rejected.unionByName(
        delete_result.rejected, allowMissingColumns=True
    ).withColumn("seq", F.col("seq.seq"))
    ledger = nullify_foreign_key(
        insert_records(delete_result.kept, new_purchases),
        changes.filter(F.col("verb") == "delete"),
        "product_id",
    )
    outputs.commit(
        tables={
            "products": with_closing_stock(
                apply_product_changes(products, changes), changes, stock_movements
            ),
            "purchases": ledger,
            "rejected_requests": rejected,
            "rejected_orders": outcomes.filter(F.col("status") != "accepted").select(
                *orders.columns, "status"
            ),
        },
        messages={
            "products": build_change_messages(
                changes.orderBy("seq"),
                "product_id",
                F.col("verb"),
                list(FIELD_SPECS["products"]),
            ),
            "purchases": build_ledger_messages(new_purchases).union(
                build_delete_markers(cancelled)
            ),
        },
    )
