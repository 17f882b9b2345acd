"""Place orders and cancel purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import delete_records, insert_records
from tillhouse.operators.inventory import (
    check_orders,
    resolve_orders,
    build_ledger_rows,
    restock_cancelled_purchases,
    deduct_stock,
)
from tillhouse.operators.messages import build_delete_markers, build_ledger_messages
from tillhouse.operators.validation import select_requests
from tillhouse.session import checkpointed
from tillhouse.sources.outputs import Outputs


def place_orders(
    orders: DataFrame,
    outputs: Outputs,
    *,
    products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Process orders in arrival order and return each with its ``status`` and, if accepted, its price.

    Writes the ``purchases`` ledger, the ``products`` catalogue with stock deducted, and
    ``rejected_orders``. Publishes one message per purchase.
    """
    validated = checkpointed(check_orders(orders, products, customers, sellers))
    outcomes = checkpointed(resolve_orders(validated))
    accepted = build_ledger_rows(outcomes.filter(F.col("status") == "accepted"))
    rejected = outcomes.filter(F.col("status") != "accepted").select(
        *orders.columns, "status"
    )
    outputs.commit(
        tables={
            "purchases": insert_records(purchases, accepted),
            "products": deduct_stock(products, accepted),
            "rejected_orders": rejected,
        },
        messages={"purchases": build_ledger_messages(accepted)},
    )
    return accepted.unionByName(
        rejected.select("seq", "status"), allowMissingColumns=True
    )


def cancel_purchases(
    requests: DataFrame, outputs: Outputs, *, products: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Cancel the purchases referenced by delete requests and return each product's stock movement.

    Removes them from the ``purchases`` ledger, restocks their quantities in the ``products``
    catalogue, and writes ``rejected_requests``. Publishes one delete marker per cancelled purchase.
    Stock is written as a 64-bit integer because restocking can overflow 32 bits.
    """
    delete_result = delete_records(
        purchases, select_requests(requests, "purchases", "delete"), "purchase_id"
    )
    cancelled = checkpointed(
        delete_result.removed.select("purchase_id", "product_id", "quantity")
    )
    restocked = restock_cancelled_purchases(products, cancelled)
    outputs.commit(
        tables={
            "purchases": delete_result.kept,
            "products": restocked.withColumn("stock", F.col("stock_after")).select(
                *products.columns
            ),
            "rejected_requests": delete_result.rejected,
        },
        messages={"purchases": build_delete_markers(cancelled)},
    )
    return restocked
