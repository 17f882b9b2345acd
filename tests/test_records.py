"""Tests for record changes, bulk uploads and listings. All names and addresses are synthetic."""

import json

import pytest

from tests.support import at, make_request_log, collect_sorted_rows, table
from tillhouse import schemas
from tillhouse.operators import browse, uploads
from tillhouse.operators.validation import validate_records
from tillhouse.plans import bulk, records
from tillhouse.plans.staging import promote_snapshots
from tillhouse.sources.lake import Lake
from tillhouse.sources.outputs import Outputs

PAN = {
    "name": "Pan",
    "description": "Iron",
    "category": "Kitchen",
    "price": 19.99,
    "stock": 10,
}
DEPOT = {
    "name": "Depot",
    "email": "depot@shop.example",
    "phone": "555",
    "address": "1 Row",
}


def make_customer(name):
    return {"first_name": name, "last_name": "Lind", "email": f"{name}@shop.example"}


def read_published_payloads(outputs, entity):
    return [
        json.loads(payload)
        for (payload,) in collect_sorted_rows(outputs.topic(entity).read(), "payload")
    ]


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs.in_folder(spark, str(tmp_path), "first")


def test_validation_reports_invalid_fields(spark):
    cases = [
        (PAN, []),
        ({**PAN, "price": 1, "stock": 0, "image": None, "extra": [1]}, []),
        ({**PAN, "price": 0, "stock": -1}, ["price", "stock"]),
        (
            {**PAN, "price": "5", "stock": 2.0, "image": False, "name": 1},
            ["image", "name", "price", "stock"],
        ),
        ({}, ["category", "description", "name", "price", "stock"]),
        ([PAN], ["body"]),
        (json.dumps(PAN) + ",", ["body"]),
        (None, ["body"]),
    ]
    validated_df = validate_records(
        make_request_log(
            spark, "products", *(("create", None, body) for body, _ in cases)
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(validated_df, "seq", "valid", "bad_fields")
    ] == [(not bad_fields, bad_fields) for _, bad_fields in cases]


def test_new_seller_is_assigned_an_id_and_can_be_looked_up(spark, outputs):
    requests_df = make_request_log(
        spark,
        "sellers",
        ("create", None, DEPOT),
        ("create", None, DEPOT),
        ("create", None, {}),
    )
    outcomes_df = records.register_accounts(
        requests_df, outputs, "sellers", table(spark, schemas.SELLER, [])
    )
    assert collect_sorted_rows(outcomes_df, "seq", "status", "seller_id") == [
        (1, "inserted", 1),
        (2, "duplicate_email", None),
        (3, "invalid", None),
    ]
    fetched_df = browse.lookup(
        outputs.store.read("sellers"),
        spark.range(1, 3).toDF("seller_id"),
        ["seller_id"],
    )
    assert collect_sorted_rows(fetched_df, "seller_id", "found", "name") == [
        (1, True, "Depot"),
        (2, False, None),
    ]
    [message] = read_published_payloads(outputs, "sellers")
    assert (message["key"], message["operation"], message["record"]["name"]) == (
        "1",
        "create",
        "Depot",
    )


@pytest.mark.parametrize(
    ("entity", "columns", "phone"),
    [("customers", schemas.CUSTOMER, "555"), ("sellers", schemas.SELLER, None)],
)
def test_explicit_null_clears_field_for_sellers_only(
    spark, outputs, entity, columns, phone
):
    accounts_df = table(
        spark,
        columns,
        [{schemas.PRIMARY_KEYS[entity]: 1, "phone": "555", "email": "a@shop.example"}],
    )
    requests_df = make_request_log(
        spark,
        entity,
        ("update", 1, {"phone": None}),
        ("update", "01", {}),
        ("update", 1, {"email": "a"}),
    )
    records.patch_accounts(requests_df, outputs, entity, accounts_df)
    assert collect_sorted_rows(outputs.store.read(entity), "phone", "email") == [
        (phone, "a@shop.example")
    ]
    assert collect_sorted_rows(
        outputs.store.read("rejected_requests"), "seq", "reason", "bad_fields"
    ) == [
        (2, "unknown_key", []),
        (3, "invalid_body", ["email"]),
    ]


def test_full_update_clears_omitted_image_and_never_inserts(spark, outputs):
    products_df = table(
        spark,
        schemas.CATALOGUE,
        [{"product_id": "p", "image": "old.jpg", "seller_id": 4}],
    )
    records.update_products(
        make_request_log(spark, "products", ("update", "p", PAN), ("update", "q", PAN)),
        outputs,
        products_df,
    )
    stored_df = outputs.store.read("products")
    assert collect_sorted_rows(
        stored_df, "product_id", "name", "image", "seller_id"
    ) == [("p", "Pan", None, 4)]
    assert collect_sorted_rows(
        outputs.store.read("rejected_requests"), "record_key", "reason"
    ) == [("q", "unknown_key")]


def test_deleting_seller_nulls_foreign_keys_in_products_and_purchases(spark, outputs):
    tables = {
        "customers": table(spark, schemas.CUSTOMER, [{"customer_id": 1}]),
        "sellers": table(spark, schemas.SELLER, [{"seller_id": 1}, {"seller_id": 2}]),
        "products": table(
            spark, schemas.CATALOGUE, [{"product_id": "p", "seller_id": 1}]
        ),
        "purchases": table(
            spark,
            schemas.LEDGER,
            [
                {"purchase_id": str(n), "seller_id": n, "customer_id": 1}
                for n in (1, 2, 3)
            ],
        ),
    }
    records.delete_records(
        make_request_log(
            spark, "sellers", *(("delete", key, None) for key in (1, 1, 3))
        ),
        outputs,
        tables,
    )
    assert all(
        outputs.store.read(entity).columns == original_df.columns
        for entity, original_df in tables.items()
    )
    assert collect_sorted_rows(
        outputs.store.read("products"), "product_id", "seller_id"
    ) == [("p", None)]
    assert collect_sorted_rows(
        outputs.store.read("purchases"), "seller_id", "customer_id"
    ) == [(None, 1), (2, 1), (3, 1)]
    rejected_df = outputs.store.read("rejected_requests")
    assert collect_sorted_rows(rejected_df, "seq", "reason") == [
        (2, "repeated_key"),
        (3, "unknown_key"),
    ]
    assert read_published_payloads(outputs, "sellers") == [
        {"key": "1", "operation": "delete", "record": None}
    ]


def test_change_events_contain_new_values(spark, outputs):
    def make_customers_df(phones_by_id):
        return table(
            spark,
            schemas.CUSTOMER,
            [
                {"customer_id": key, "phone": phone}
                for key, phone in phones_by_id.items()
            ],
        )

    records.publish_changes(
        make_customers_df({1: None, 2: None, 3: None}),
        make_customers_df({2: "", 3: None, 4: None}),
        outputs,
        "customers",
        ["phone"],
    )
    assert read_published_payloads(outputs, "customers") == [
        {"key": "1", "operation": "delete", "record": None},
        {"key": "2", "operation": "update", "record": {"phone": ""}},
        {"key": "4", "operation": "create", "record": {"phone": None}},
    ]


def test_customer_uploads_are_reported_and_idempotent(spark, tmp_path, outputs):
    batches = [
        [make_customer("a"), make_customer("b"), make_customer("b")],
        [make_customer("c"), {}, json.dumps(make_customer("d"))],
        [],
        "none",
    ]
    requests_df = make_request_log(
        spark, "customers", *(("bulk", None, {"customers": batch}) for batch in batches)
    )
    bulk.load_customer_uploads(
        requests_df,
        outputs,
        table(spark, schemas.CUSTOMER, [{**make_customer("a"), "customer_id": 7}]),
    )
    customers_df = outputs.store.read("customers")
    assert collect_sorted_rows(
        customers_df, "customer_id", "first_name", "created_at"
    ) == [(7, "a", None), (8, "b", at("12:00"))]
    assert collect_sorted_rows(
        outputs.store.read("load_report"),
        "seq",
        "status",
        "success_count",
        "error_count",
        "errors",
    ) == [
        (
            1,
            "loaded",
            1,
            2,
            [
                "Email already exists: a@shop.example",
                "Email already exists: b@shop.example",
            ],
        ),
        (2, "refused", 0, 2, ["Error at index 1", "Error at index 2"]),
        (3, "loaded", 0, 0, None),
        (4, "malformed", 0, 1, ["Malformed body"]),
    ]
    rerun_outputs = Outputs.in_folder(spark, str(tmp_path), "again")
    bulk.load_customer_uploads(requests_df, rerun_outputs, customers_df)
    assert collect_sorted_rows(
        rerun_outputs.store.read("customers")
    ) == collect_sorted_rows(customers_df)


def test_load_report_lists_every_error_in_record_order(spark):
    requests_df = make_request_log(
        spark, "products", ("bulk", None, {"products": [{}] * 12})
    )
    report_df = uploads.load_report(
        uploads.with_upload_status(
            uploads.parse_upload_records(requests_df, "products")
        )
    )
    assert collect_sorted_rows(report_df, "error_count", "errors") == [
        (12, [f"Error at index {index}" for index in range(12)])
    ]


def test_uploaded_products_are_staged_exactly_once(spark, tmp_path, outputs):
    lake = Lake(spark, str(tmp_path / "lake"))
    for _ in range(2):
        bulk.land_product_uploads(
            make_request_log(
                spark, "products", ("bulk", None, {"products": [PAN, PAN]})
            ),
            outputs,
            lake,
        )
        promote_snapshots(lake, "products")
    staged_df = lake.read_staged("products")
    assert (
        collect_sorted_rows(staged_df, "product_name", "stock_quantity")
        == [("Pan", 10)] * 2
    )
    assert len(set(collect_sorted_rows(staged_df, "product_id"))) == 2


def test_list_records_filters_on_zero_and_empty_string(spark):
    purchases = [
        {"purchase_id": f"{n:02}", "customer_id": n % 2, "product_id": "p" * (n % 3)}
        for n in range(30)
    ]
    ledger_df = table(spark, schemas.LEDGER, purchases)

    def list_purchase_ids(**options):
        return [
            row.purchase_id
            for row in browse.list_records(
                ledger_df, "purchase_id", **options
            ).collect()
        ]

    assert list_purchase_ids(filters={"customer_id": None}, skip=28) == ["28", "29"]
    assert list_purchase_ids(filters={"customer_id": 0}, limit=2) == ["00", "02"]
    assert list_purchase_ids(
        filters={"customer_id": 0, "product_id": ""}, skip=1, limit=2
    ) == ["06", "12"]


@pytest.mark.usefixtures("many_partitions")
def test_pagination_has_no_overlaps_or_gaps(spark):
    paginated_df = browse.with_pagination(spark.range(250), "id")
    assert collect_sorted_rows(paginated_df) == [
        (n, n // 100 + 1, n % 100 + 1) for n in range(250)
    ]
