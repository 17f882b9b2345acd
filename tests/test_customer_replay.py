"""Test the set-based replay against a sequential reference. All names and email addresses are synthetic."""

import json
import random
import re
from unittest.mock import patch

import pytest

from tests.support import (
    collect_records,
    make_request_log,
    collect_sorted_rows,
    sort_rows,
    table,
)
from tillhouse import schemas
from tillhouse.operators import claims
from tillhouse.operators.replay import resolve_customer_requests
from tillhouse.plans.records import replay_customer_requests
from tillhouse.queries import operations
from tillhouse.sources.extract import Extract
from tillhouse.sources.outputs import Outputs

MAX_LENGTHS = {"first_name": 100, "last_name": 100, "email": 255, "phone": 20}


def valid_fields(request):
    try:
        body = json.loads(request["body"])
        fields = {
            name: body[name] for name in MAX_LENGTHS if body.get(name) is not None
        }
    except (TypeError, ValueError, AttributeError):
        return None
    if any(
        not isinstance(value, str) or len(value) > MAX_LENGTHS[name]
        for name, value in fields.items()
    ):
        return None
    if "email" in fields and not re.fullmatch(
        r"[^@\s]+@[^@\s]+\.[^@\s]+", fields["email"], re.ASCII
    ):
        return None
    if request["verb"] == "create" and not {"first_name", "last_name", "email"} <= set(
        fields
    ):
        return None
    return fields


def reference_replay(customers_df, requests_df):
    """Apply requests sequentially and return the final rows and the accepted sequence numbers."""
    existing = {
        str(row["customer_id"]): dict(row) for row in collect_records(customers_df)
    }
    next_id = max((row["customer_id"] for row in existing.values()), default=0) + 1
    created, accepted_seqs = [], []
    changes_df = requests_df.filter(
        "entity = 'customers' AND verb IN ('create', 'update', 'delete')"
    ).orderBy("seq")
    for request in collect_records(changes_df):
        is_create = request["verb"] == "create"
        row = {"phone": None} if is_create else existing.get(request["record_key"])
        fields = {} if request["verb"] == "delete" else valid_fields(request)
        if row is None or fields is None:
            continue
        if any(
            other is not row and other["email"] == fields.get("email")
            for other in [*existing.values(), *created]
        ):
            continue
        accepted_seqs.append((request["seq"],))
        row.update(fields)
        if is_create:
            created.append(
                {
                    **row,
                    "customer_id": next_id + len(created),
                    "created_at": request["received_at"],
                }
            )
        elif request["verb"] == "delete":
            del existing[request["record_key"]]
    final_rows = (
        tuple(row[name] for name in schemas.CUSTOMER.names)
        for row in [*existing.values(), *created]
    )
    return sort_rows(final_rows), accepted_seqs


def address(index):
    return f"user{index}@shop.example"


def make_customer(index):
    return {"first_name": "Ada", "last_name": "Lind", "email": address(index)}


def make_customers_df(spark, count):
    return table(
        spark,
        schemas.CUSTOMER,
        [{**make_customer(index), "customer_id": index} for index in range(count)],
    )


def get_accepted_seqs(customers_df, requests_df, **options):
    return collect_sorted_rows(
        resolve_customer_requests(customers_df, requests_df, **options).filter(
            "reason IS NULL"
        ),
        "seq",
    )


def test_extract_replay_matches_reference(spark, awkward_extract):
    extract = Extract(spark, awkward_extract)
    expected, _ = reference_replay(
        extract.table("db_customers"), extract.table("api_requests")
    )
    assert (
        collect_sorted_rows(operations.replay_customer_requests(spark, awkward_extract))
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("max_claims_per_task", [60, 10_000])
def test_replay_matches_reference_with_many_email_conflicts(spark, max_claims_per_task):
    rng = random.Random(max_claims_per_task)
    verbs = rng.choices(["update", "create", "delete"], [60, 1, 1], k=300)
    requests_df = make_request_log(
        spark,
        "customers",
        *(
            (verb, rng.randrange(12), make_customer(rng.randrange(24)))
            for verb in verbs
        ),
    )
    customers_df = make_customers_df(spark, 12)
    _, expected = reference_replay(customers_df, requests_df)
    assert (
        get_accepted_seqs(
            customers_df, requests_df, max_claims_per_task=max_claims_per_task
        )
        == expected
    )


@pytest.mark.parametrize(("first_wish", "accepted"), [(999, 200), (200, 0)])
def test_chained_email_updates_all_depend_on_first_update(spark, first_wish, accepted):
    updates = [
        ("update", index, {"email": address(index - 1 if index else first_wish)})
        for index in range(200)
    ]
    assert (
        len(
            get_accepted_seqs(
                make_customers_df(spark, 201),
                make_request_log(spark, "customers", *updates),
            )
        )
        == accepted
    )


def test_writes_rejected_requests_and_publishes_changes_in_order(spark, tmp_path):
    requests_df = make_request_log(
        spark,
        "customers",
        ("update", 0, {"email": address(1), "first_name": "Never"}),
        ("delete", 1, None),
        ("update", 1, {"phone": "555"}),
        ("create", None, make_customer(1)),
        ("update", 0, {"phone": "555", "email": None}),
        ("update", 7, {}),
        ("create", None, {"email": address(5)}),
    )
    outputs = Outputs.in_folder(spark, str(tmp_path), "first")
    replay_customer_requests(requests_df, outputs, make_customers_df(spark, 2))
    assert collect_sorted_rows(
        outputs.store.read("customers"), "customer_id", "first_name", "email", "phone"
    ) == [
        (0, "Ada", address(0), "555"),
        (2, "Ada", address(1), None),
    ]
    assert collect_sorted_rows(
        outputs.store.read("rejected_requests"), "seq", "reason"
    ) == [
        (1, "duplicate_email"),
        (3, "already_deleted"),
        (6, "unknown_key"),
        (7, "invalid_body"),
    ]
    messages = [
        json.loads(payload)
        for _, payload in collect_sorted_rows(
            outputs.topic("customers").read(), "msg_offset", "payload"
        )
    ]
    assert [(message["operation"], message["key"]) for message in messages] == [
        ("delete", "1"),
        ("create", "2"),
        ("update", "0"),
    ]


def test_independent_conflicts_resolve_in_single_pass(spark):
    # Within each conflict group, every owner claims the email address just released by the previous owner.
    existing_claims = [
        (-(2**63), f"{group}/{n}", f"{group}/{n + 1}", None, True)
        for group in range(40)
        for n in range(4)
    ]
    new_claims = [
        (40 * n + group, f"{group}/{n}", f"{group}/{n}", None, False)
        for group in range(40)
        for n in range(4)
    ]
    claims_df = spark.createDataFrame(
        existing_claims + new_claims,
        "seq long, owner string, email string, deleted_at long, granted boolean",
    )
    with patch.object(
        claims, "_serve_in_order", wraps=claims._serve_in_order
    ) as resolver_spy:
        assert claims.find_rejected_claims(claims_df, max_claims_per_task=4).isEmpty()
    assert resolver_spy.call_count == 1
