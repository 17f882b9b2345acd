"""Edge-case rows for every table. All names, addresses and malformed strings are synthetic test data.

Values are sampled from small pools so that ties, duplicates, nulls and boundary values often occur together.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import arrow_table, at
from tillhouse.sources.extract import TABLES

ABSENT = object()

PRODUCT_IDS = ["x1", "X1", "x1 ", "", "9", "10", "é", "￮", "😀", "x2", "x3"]
PURCHASE_IDS = [f"id-{number}" for number in range(25)] + ["", "77"]
CUSTOMER_IDS = [0, -3, *range(9001, 9013)]
SELLER_IDS = [0, 9001, 9002, 9003]
CATEGORIES = [
    "",
    " ",
    "a/b=c",
    "A/B=C",
    "50%",
    "Unknown",
    "null",
    "__HIVE_DEFAULT_PARTITION__",
    "😀",
    "z" * 300,
    None,
]
EMAILS = [f"user{number}@shop.example" for number in range(22)] + ["USER1@shop.example"]
BAD_EMAILS = ["a@b", "a b@c.example", "a@@c.example", "a@c.example\n", "", 7]
PHONES = [
    "+1 555 010 0001",
    "15550100001",
    "555-0102",
    "55501",
    "+1 555 000 0000",
    "",
    None,
    None,
]
PRICES = [0.0, -2.5, 10.0, 10.0, 19.75, 1e6, None]
QUANTITIES = [1, 1, 2, 3, 6, 0, -1, 2**31 - 1, None]
TIMES = [
    at(text)
    for text in (
        "2024-02-29T23:59:59.999999",
        "2024-12-31T23:59:59",
        "2025-01-01T00:00",
        "2025-02-01T00:00",
        "2025-02-28T23:59:59.999999",
        "2025-03-01T10:00",
        "2025-03-01T10:10",
        "2025-03-01T10:30",
        "2025-03-01T11:00:00.000001",
        "2025-03-09T08:00",
    )
]
TIME_TEXTS = [ts.isoformat() for ts in TIMES] + [
    "2025-03-01T13:00:00+03:00",
    "2025-03-01T10:30:00",
]
BAD_TIMES = ["2025-03-01", "2025-02-30T10:00:00", "yesterday", 1740823200]
NOT_OBJECTS = [
    None,
    "",
    "[]",
    "null",
    '"{}"',
    '{"id": "id-1"',
    '{"id": "id-1"} x',
    "{}{}",
    "{'id': 'id-1'}",
]

# Entity -> field -> (valid values, invalid values).
FIELDS = {
    "customers": {
        "first_name": (["Ada", "", "😀" * 100], ["a" * 101, 5, None]),
        "last_name": (["Lind", "O'Hare"], [["x"], ABSENT]),
        "email": (EMAILS, BAD_EMAILS),
        "phone": (["555", "", None, ABSENT], ["1" * 21, 555]),
    },
    "sellers": {
        "name": (["Depot", ""], [{"short": "D"}, None]),
        "email": (EMAILS, BAD_EMAILS),
        "phone": (["555", "1" * 40], [False, None]),
        "address": (["1 Row\n2nd floor"], [ABSENT, None]),
    },
    "products": {
        "name": (["Pan", ""], [None, 1]),
        "description": (['say "hi"', "long " * 500], [ABSENT]),
        "category": (CATEGORIES[:-1], [None]),
        "price": ([1, 0.01, 1e20], [0, -1.5, "5", True]),
        "stock": ([0, 7], [-1, 2.0, "3", 2**31]),
        "image": (["a.jpg", None, ABSENT], [False]),
    },
    "purchases": {
        "customer_id": (CUSTOMER_IDS, ["9001", 1.0, 2**63, None]),
        "product_id": (PRODUCT_IDS, [9, 10.0, ["x1"], None]),
        "seller_id": (SELLER_IDS, [True, ABSENT]),
        "quantity": ([1, 2], [0, 1.5, 2**31, "2"]),
        "price_at_time": ([*PRICES, 10, ABSENT], ["10", False]),
        "purchased_at": ([*TIME_TEXTS, None, ABSENT], BAD_TIMES),
    },
}


def write_edge_case_extract(source_dir: str, target_dir: Path, seed: int = 1) -> None:
    """Copy an extract and append edge-case rows without violating its unique keys."""
    for table_name, records in _generate_edge_case_rows(random.Random(seed)).items():
        edge_case_table = arrow_table(TABLES[table_name], records)
        source_table = pq.read_table(
            f"{source_dir}/{table_name}.parquet", schema=edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target_dir / f"{table_name}.parquet",
        )


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[dict]]:
    def sample_fields(**pools) -> dict:
        return {name: rng.choice(pool) for name, pool in pools.items()}

    def generate_purchase() -> dict:
        return sample_fields(
            purchase_id=PURCHASE_IDS + [None] * 20,
            customer_id=[*CUSTOMER_IDS, None],
            product_id=[*PRODUCT_IDS, "x1", "x1", "x1", None],
            seller_id=[*SELLER_IDS, 9999, None],
            quantity=QUANTITIES,
            price_at_time=PRICES,
            purchased_at=[*TIMES, None],
        )

    def generate_customer() -> dict:
        return sample_fields(
            first_name=["Ada", ""],
            last_name=["Lind"],
            email=EMAILS,
            phone=PHONES,
            created_at=[*TIMES, None],
        )

    staged_purchases = [generate_purchase() for _ in range(400)]
    product_snapshot_times = [
        at("2025-01-01T00:00"),
        at("2025-03-01T02:00"),
        at("2025-03-01T02:00:30"),
    ]
    customer_snapshot_times = [at("2025-01-31T02:00"), at("2025-02-28T02:00")]
    product_pools = {
        "product_name": ["Pan", "pan", "", None],
        "category": CATEGORIES,
        "price": PRICES,
    }
    return {
        "stage_purchases": staged_purchases + staged_purchases[:40] + [{}, {}],
        "purchase_messages": _generate_messages(rng, staged_purchases),
        "product_snapshots": [
            sample_fields(
                product_id=[*PRODUCT_IDS, None],
                **product_pools,
                stock_quantity=QUANTITIES,
                snapshot_ts=product_snapshot_times,
            )
            for _ in range(70)
        ],
        "customer_snapshots": [
            {**generate_customer(), "customer_id": key, "snapshot_ts": ts}
            for key in CUSTOMER_IDS
            for ts in customer_snapshot_times
        ],
        "window_rows": _generate_window_rows(rng),
        "raw_files": [_generate_sql_dump(rng, file_index) for file_index in range(8)],
        "db_customers": [
            {**generate_customer(), "customer_id": key, "email": email}
            for key, email in zip(CUSTOMER_IDS[:-2], EMAILS)
        ],
        "db_sellers": [
            {
                "seller_id": key,
                **sample_fields(name=["Depot", None], email=[*EMAILS[:2], None]),
            }
            for key in SELLER_IDS
        ],
        "db_products": [
            {
                "product_id": key,
                **sample_fields(
                    name=["Pan", None],
                    **product_pools,
                    stock=[None, -4, 10, 40],
                    seller_id=[9001, 9999, None],
                ),
            }
            for key in PRODUCT_IDS[:-1]
        ],
        "db_purchases": [
            {
                **generate_purchase(),
                "purchase_id": key,
                **sample_fields(quantity=[1, -1, None]),
            }
            for key in PURCHASE_IDS[5:]
        ],
        "purchase_requests": [
            {**generate_purchase(), "seq": 10**12 - 7 * n, "received_at": TIMES[-1]}
            for n in range(400)
        ],
        "api_requests": [
            {
                **_generate_request(rng),
                "seq": 10**12 + 3 * n,
                "received_at": rng.choice(TIMES),
            }
            for n in range(700)
        ],
    }


def _generate_record(
    rng: random.Random, entity: str, error_rate: float, missing_rate: float = 0.0
) -> dict:
    record = {
        name: rng.choice(invalid if rng.random() < error_rate else valid)
        for name, (valid, invalid) in FIELDS[entity].items()
    }
    return {
        name: value
        for name, value in record.items()
        if value is not ABSENT and rng.random() >= missing_rate
    }


def _generate_messages(rng: random.Random, staged_purchases: list[dict]) -> list[dict]:
    bodies = [
        {
            **_generate_record(rng, "purchases", 0.1),
            "id": rng.choice([*PURCHASE_IDS, 77, 1.5] + [None] * 20),
        }
        for _ in range(250)
    ]
    bodies += [
        {
            "id": rng.choice([*PURCHASE_IDS, None]),
            "deleted": rng.choice([True, True, "true", 1]),
        }
        for _ in range(20)
    ]
    bodies += [{**row, "id": row["purchase_id"]} for row in staged_purchases[:30]]
    payloads = [
        json.dumps(body, default=lambda ts: ts.isoformat())
        for body in bodies + bodies[:40]
    ] + NOT_OBJECTS
    rng.shuffle(payloads)
    return [
        {
            "msg_offset": 5 * index - 10**6,
            "broker_ts": rng.choice(TIMES[5:]),
            "payload": payload,
        }
        for index, payload in enumerate(payloads)
    ]


def _generate_request(rng: random.Random) -> dict:
    entity = rng.choice(list(FIELDS))
    verb = rng.choices(
        ["create", "update", "get", "bulk", "delete"], [10, 16, 4, 6, 1]
    )[0]
    keys = {
        "customers": CUSTOMER_IDS,
        "sellers": SELLER_IDS,
        "products": PRODUCT_IDS,
        "purchases": PURCHASE_IDS,
    }[entity]
    if verb == "bulk":
        records = [_generate_record(rng, entity, 0.03) for _ in range(rng.randrange(5))]
        body = rng.choice(
            [{entity: records}] * 8
            + [{entity: [*records, None]}, {entity: {}}, {"items": records}]
        )
    else:
        body = _generate_record(
            rng, entity, 0.08, 0.4 if verb == "update" and entity != "products" else 0.0
        )
    return {
        "entity": entity if rng.random() < 0.98 else "Customers",
        "verb": verb,
        "record_key": rng.choice([*map(str, keys), "09001", " 9001", None]),
        "body": (
            json.dumps(body, indent=rng.choice([None, 1]))
            if rng.random() < 0.93
            else rng.choice(NOT_OBJECTS)
        ),
    }


def _generate_window_rows(rng: random.Random) -> list[dict]:
    boundary_times = [
        "1969-12-31T23:50",
        "2025-02-05T23:00",
        "2025-02-05T23:10",
        "2025-03-06T23:50",
        "2025-03-07T00:00",
        "2105-12-31T23:00",
    ]
    versions = [
        {
            "product_category": category,
            "window_start": start,
            "window_end": start + timedelta(hours=1),
            "cnt": rng.choice([-1, 0, 3, 500]),
            "total_amount": rng.choice([*PRICES, None]),
            "total_quantity": rng.choice([4, None]),
            "processed_at": processed_at,
        }
        for category in CATEGORIES[:-1]
        for start in rng.sample([*map(at, boundary_times), *TIMES], 6)
        for processed_at in rng.sample(TIMES, 2)
    ]
    return versions + versions[::5]


def _generate_sql_dump(rng: random.Random, file_index: int) -> dict:
    def generate_insert() -> str:
        customer_id = rng.choice(["1", "007", "9" * 20, "-1"])
        first_name = rng.choice(["Ada", "A, B", "Ж);", "O''Hare", ""])
        email = rng.choice(EMAILS + ["nobody"])
        created_at = rng.choice(
            [
                "2024-02-29",
                "2023-02-29",
                "2024-01-01 10:00:00",
                "2024-01-01T10:00:00",
                "2024-1-1",
            ]
        )
        columns = "customer_id, first_name, last_name, email, created_at"
        return f"INSERT INTO customers ({columns}) VALUES ({customer_id}, '{first_name}', 'Lind', '{email}', '{created_at}');"

    sql = "".join(
        generate_insert() + rng.choice(["\n", "\r\n", " ", "\n\n-- "])
        for _ in range(14)
    )
    return {
        "file_key": f"dumps/awkward_{file_index}.sql",
        "modified_at": TIMES[0],
        "content": sql.encode(),
    }
