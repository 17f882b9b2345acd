"""Test a day of trading against a sequential reference implementation, using synthetic requests."""

import json
import random
from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    make_request_log,
    collect_sorted_rows,
    table,
)
from tillhouse import schemas
from tillhouse.plans.trading import run_trading
from tillhouse.queries import operations
from tillhouse.sources.extract import TABLES, Extract
from tillhouse.sources.operational import OperationalTables
from tillhouse.sources.stores import FolderStore
from tillhouse.sources.topics import FolderTopic

PAN = {
    "name": "Pan",
    "description": "",
    "category": "Kitchen",
    "price": 50.0,
    "stock": 10,
}


def make_high_contention_tables(output_dir):
    """Write and return tables with many orders, cancellations and updates for a few products, including timestamp ties."""
    rng = random.Random(3)
    initial_stock = {"hot": 150, "few": 4, "unset": None, "owed": -3, "ending": 30}

    def sample_product_id():
        return rng.choices([*initial_stock, "unknown", None], [14, 3, 2, 2, 3, 1, 1])[0]

    def sample_timestamp():
        return at("2025-03-08T00:00") + timedelta(minutes=20 * rng.randrange(72))

    purchases = [
        {
            "purchase_id": f"p{n}",
            "product_id": sample_product_id(),
            "quantity": rng.choice([1, 2, 7, -1, None]),
        }
        for n in range(90)
    ]
    api_requests = [
        ("purchases", "delete", f"p{rng.randrange(100)}", None) for _ in range(110)
    ]
    api_requests += [
        (
            "products",
            "update",
            key,
            {**PAN, "stock": rng.randint(-2, 12), "price": n + 1},
        )
        for n, key in enumerate([*initial_stock] * 2)
    ]
    api_requests += [("products", "delete", "ending", None)] * 2 + [
        ("products", "create", None, body) for body in (PAN, {})
    ]
    tables = {
        "db_products": [
            {"product_id": key, "stock": stock, "price": 5.0}
            for key, stock in initial_stock.items()
        ],
        "db_purchases": purchases,
        "db_customers": [{"customer_id": 1}],
        "db_sellers": [{"seller_id": 1}],
        "api_requests": [
            {
                "seq": seq,
                "received_at": sample_timestamp(),
                "entity": entity,
                "verb": verb,
                "record_key": key,
                "body": json.dumps(body),
            }
            for seq, (entity, verb, key, body) in enumerate(api_requests)
        ],
        "purchase_requests": [
            {
                "seq": seq,
                "received_at": sample_timestamp(),
                "product_id": sample_product_id(),
                "customer_id": rng.choice([1] * 9 + [2]),
                "seller_id": 1,
                "quantity": rng.choice([1, 1, 2, 3, 9, 0, 2**31 - 1]),
                "price_at_time": rng.choice([None, 0.0, 2.5]),
            }
            for seq in range(500)
        ],
    }
    for name, records in tables.items():
        pq.write_table(
            arrow_table(TABLES[name], records), output_dir / f"{name}.parquet"
        )
    return tables


def reference_trading_results(tables):
    products = {
        f"stored:{row['product_id']}": [row["stock"], row["price"]]
        for row in tables["db_products"]
    }
    purchases = {
        f"stored:{row['purchase_id']}": [row["quantity"], None, row["product_id"], None]
        for row in tables["db_purchases"]
    }
    requests = tables["api_requests"] + tables["purchase_requests"]
    for request in sorted(
        requests,
        key=lambda request: (
            request["received_at"],
            "verb" not in request,
            request["seq"],
        ),
    ):
        key = f"stored:{request.get('record_key', request.get('product_id'))}"
        new_key = f"created:{request['seq']}"
        if "verb" not in request:
            quantity = request["quantity"]
            if (
                key in products
                and 1 <= quantity <= (products[key][0] or 0)
                and request["customer_id"] == 1
            ):
                products[key][0] -= quantity
                price = request["price_at_time"] or products[key][1]
                purchases[new_key] = [
                    quantity,
                    price,
                    request["product_id"],
                    price * quantity,
                ]
        elif request["entity"] == "purchases":
            quantity, _, product_id, _ = purchases.pop(key, [None] * 4)
            if quantity and products.get(f"stored:{product_id}", [None])[0] is not None:
                products[f"stored:{product_id}"][0] += quantity
        elif request["verb"] == "delete":
            if products.pop(key, None):
                for row in purchases.values():
                    row[2] = None if row[2] == request["record_key"] else row[2]
        elif (body := json.loads(request["body"])).get("stock", -1) >= 0 and (
            request["verb"] == "create" or key in products
        ):
            products[new_key if request["verb"] == "create" else key] = [
                body["stock"],
                float(body["price"]),
            ]
    return products, purchases


def test_two_runs_match_sequential_reference(spark, tmp_path):
    expected_products, expected_purchases = reference_trading_results(
        make_high_contention_tables(tmp_path)
    )
    result_df = operations.trading_day_job(spark, str(tmp_path))
    assert dict(result_df.dtypes)["units"] == "bigint"
    assert_same_rows(
        collect_sorted_rows(result_df),
        [("products", key, *row, None, None) for key, row in expected_products.items()]
        + [("purchases", key, *row) for key, row in expected_purchases.items()],
    )


def test_skewed_product_processed_in_blocks_matches_reference(spark, tmp_path):
    expected_products, expected_purchases = reference_trading_results(
        make_high_contention_tables(tmp_path)
    )
    extract = Extract(spark, str(tmp_path))
    shop_tables = OperationalTables(
        spark, str(tmp_path / "shop"), extract.operational_tables()
    )
    run_trading(
        shop_tables,
        "day",
        extract.table("api_requests"),
        extract.table("purchase_requests"),
        max_orders_per_task=25,
    )
    assert_same_rows(
        collect_sorted_rows(shop_tables.current()["products"], "stock", "price"),
        map(tuple, expected_products.values()),
    )
    actual_purchases = collect_sorted_rows(
        shop_tables.current()["purchases"],
        "quantity",
        "price_at_time",
        "product_id",
        "total_price",
    )
    assert_same_rows(actual_purchases, map(tuple, expected_purchases.values()))
    rejected_count = sum(
        shop_tables.results("day").read(name).count()
        for name in ("rejected_requests", "rejected_orders")
    )
    assert (
        rejected_count
        + sum(
            shop_tables.topic(entity).read().count()
            for entity in ("products", "purchases")
        )
        == 624
    )


def test_stock_stays_consistent_across_failures_and_retries(spark, tmp_path):
    initial_tables = {
        "products": table(spark, schemas.CATALOGUE, []),
        "purchases": table(spark, schemas.LEDGER, []),
        "customers": table(spark, schemas.CUSTOMER, [{"customer_id": 1}]),
        "sellers": table(spark, schemas.SELLER, [{"seller_id": 1}]),
    }
    shop_tables = OperationalTables(spark, str(tmp_path), initial_tables)
    empty_requests_df = make_request_log(spark, "products")
    empty_orders_df = table(spark, schemas.ORDER, [])

    def read_stock_and_purchase_totals():
        tables = OperationalTables(spark, str(tmp_path), initial_tables).current()
        return tables["products"].first().stock, collect_sorted_rows(
            tables["purchases"], "total_price"
        )

    run_trading(
        shop_tables,
        "create",
        make_request_log(spark, "products", ("create", None, PAN)),
        empty_orders_df,
    )
    order = {
        "seq": 1,
        "product_id": shop_tables.current()["products"].first().product_id,
        "quantity": 2,
    }
    orders_df = table(
        spark,
        schemas.ORDER,
        [order],
        received_at=at("13:00"),
        customer_id=1,
        seller_id=1,
    )
    original_reload = FolderStore.reload

    def fail_purchases_reload(store, name, df):
        if name == "purchases":
            raise OSError
        original_reload(store, name, df)

    with patch.object(FolderStore, "reload", fail_purchases_reload), pytest.raises(
        OSError
    ):
        run_trading(shop_tables, "buy", empty_requests_df, orders_df)
    assert read_stock_and_purchase_totals() == (10, [])

    with patch.object(shop_tables, "topic", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_trading(shop_tables, "buy", empty_requests_df, orders_df)
    run_trading(shop_tables, "buy", empty_requests_df, orders_df)
    assert read_stock_and_purchase_totals() == (8, [(100.0,)])

    cancellation = (
        "delete",
        shop_tables.current()["purchases"].first().purchase_id,
        None,
    )
    run_trading(
        shop_tables,
        "cancel",
        make_request_log(spark, "purchases", cancellation),
        empty_orders_df,
    )
    assert read_stock_and_purchase_totals() == (10, [])
    assert FolderTopic(spark, str(tmp_path / "topics/purchases")).read().count() == 2
