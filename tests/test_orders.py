import json
import random

import pytest

from tests.support import at, make_request_log, collect_sorted_rows, table
from tillhouse import schemas
from tillhouse.operators.inventory import allocate_stock
from tillhouse.operators.messages import decode_purchases
from tillhouse.plans.orders import cancel_purchases, place_orders
from tillhouse.sources.outputs import Outputs

ORDER_COLUMNS = (
    "seq long, product_id string, stock int, quantity int, takes_stock boolean"
)


def reference_order_outcomes(orders):
    remaining_stock, outcomes = {}, []
    for seq, product, stock, quantity, takes_stock in sorted(orders):
        stock_after = remaining_stock.setdefault(product, stock) - quantity
        outcomes.append((seq, stock_after if stock_after >= 0 else None))
        if takes_stock and stock_after >= 0:
            remaining_stock[product] = stock_after
    return outcomes


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("max_orders_per_task", [0, 40, 10_000])
def test_stock_allocation_matches_sequential_reference(spark, max_orders_per_task):
    rng = random.Random(5)
    initial_stock = {"hot": 700, "plenty": 2**31 - 1, "none": 0, "owed": -3, "few": 10}
    products = rng.choices(list(initial_stock), [12, 2, 1, 1, 2], k=600)
    quantities = [1, 1, 2, 3, 6, 40, 400, 2**31 - 1]
    orders = [
        (
            seq,
            product,
            initial_stock[product],
            rng.choice(quantities),
            rng.random() < 0.9,
        )
        for seq, product in zip(rng.sample(range(10_000), 600), products)
    ]
    allocated_df = allocate_stock(
        spark.createDataFrame(orders, ORDER_COLUMNS), max_orders_per_task
    )
    assert collect_sorted_rows(
        allocated_df, "seq", "stock_after"
    ) == reference_order_outcomes(orders)


@pytest.fixture
def shop(spark):
    return {
        "products": table(
            spark,
            schemas.CATALOGUE,
            [{"product_id": "pan", "stock": 10, "price": 50.0}, {"product_id": "lid"}],
        ),
        "customers": table(spark, schemas.CUSTOMER, [{"customer_id": 1}]),
        "sellers": table(spark, schemas.SELLER, [{"seller_id": 1}]),
        "purchases": table(
            spark,
            schemas.LEDGER,
            [{"purchase_id": "old", "product_id": "gone", "quantity": 2}],
        ),
    }


@pytest.fixture
def orders(spark):
    order_requests = [
        {"quantity": 6},
        {"quantity": 6},
        {"quantity": 4, "customer_id": 2},
        {"quantity": 5, "seller_id": 2},
        {"quantity": 2, "price_at_time": 0.0},
        {"quantity": 1, "price_at_time": 7.0},
        {"quantity": 0},
        {"quantity": 1, "product_id": "pot"},
    ]
    rows = [{**order, "seq": seq} for seq, order in enumerate(order_requests, start=1)]
    return table(
        spark,
        schemas.ORDER,
        rows,
        product_id="pan",
        customer_id=1,
        seller_id=1,
        received_at=at("09:00"),
    )


def test_place_orders_writes_ledger_catalogue_and_topic_idempotently(
    spark, tmp_path, shop, orders
):
    outputs = Outputs.in_folder(spark, str(tmp_path), "first")
    place_orders(orders, outputs, **shop)
    first_run_rows = collect_sorted_rows(outputs.store.read("purchases"))
    place_orders(orders, outputs, **shop)

    ledger_df = outputs.store.read("purchases")
    assert collect_sorted_rows(ledger_df) == first_run_rows
    assert len(set(collect_sorted_rows(ledger_df, "purchase_id"))) == 4
    new_purchases_df = ledger_df.filter("purchase_id != 'old'")
    assert collect_sorted_rows(
        new_purchases_df, "quantity", "total_price", "purchase_ts"
    ) == [
        (1, 7.0, at("09:00")),
        (2, 100.0, at("09:00")),
        (6, 300.0, at("09:00")),
    ]
    assert collect_sorted_rows(
        outputs.store.read("products"), "product_id", "stock"
    ) == [("lid", None), ("pan", 1)]
    assert collect_sorted_rows(
        outputs.store.read("rejected_orders"), "seq", "status"
    ) == [
        (2, "out_of_stock"),
        (3, "unknown_customer"),
        (4, "out_of_stock"),
        (7, "invalid"),
        (8, "unknown_product"),
    ]
    published_df = decode_purchases(outputs.topic("purchases").read())
    assert collect_sorted_rows(
        published_df, *schemas.PURCHASE.names
    ) == collect_sorted_rows(new_purchases_df, *schemas.PURCHASE.names)


def test_cancel_purchases_restores_stock_exactly_once(spark, tmp_path, shop, orders):
    place_outputs, cancel_outputs, rerun_outputs = (
        Outputs.in_folder(spark, str(tmp_path), run_id)
        for run_id in ("place", "cancel", "again")
    )
    place_orders(orders, place_outputs, **shop)
    [(purchase_id,)] = collect_sorted_rows(
        place_outputs.store.read("purchases").filter("quantity = 6"), "purchase_id"
    )
    requests_df = make_request_log(
        spark,
        "purchases",
        *(
            ("delete", key, None)
            for key in (purchase_id, purchase_id, "old", "nope", None)
        ),
    )
    for previous, current in (
        (place_outputs, cancel_outputs),
        (cancel_outputs, rerun_outputs),
    ):
        cancel_purchases(
            requests_df,
            current,
            products=previous.store.read("products"),
            purchases=previous.store.read("purchases"),
        )
        assert collect_sorted_rows(
            current.store.read("products"), "product_id", "stock"
        ) == [("lid", None), ("pan", 7)]
        assert collect_sorted_rows(current.store.read("purchases"), "quantity") == [
            (1,),
            (2,),
        ]

    rejected_df = cancel_outputs.store.read("rejected_requests")
    assert collect_sorted_rows(rejected_df, "seq", "reason") == [
        (2, "repeated_key"),
        (4, "unknown_key"),
        (5, "unknown_key"),
    ]
    ordered_messages = [
        json.loads(payload)
        for _, payload in collect_sorted_rows(
            rerun_outputs.topic("purchases").read(), "msg_offset", "payload"
        )
    ]
    assert [message.get("deleted") for message in ordered_messages] == [
        None,
        None,
        None,
        True,
        True,
    ]
    assert {message["id"] for message in ordered_messages[3:]} == {purchase_id, "old"}
