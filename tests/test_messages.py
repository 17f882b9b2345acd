"""Tests for message decoding and encoding. The malformed payloads are synthetic."""

import os
import subprocess
import sys
from datetime import timedelta
from pathlib import Path

from tests.support import at, collect_records, collect_sorted_rows, table
from tillhouse import schemas
from tillhouse.operators.messages import decode_purchases, encode, fill_event_time
from tillhouse.sources.topics import KafkaTopic, from_kafka_records


def decode(spark, payloads):
    messages = [
        {"msg_offset": offset, "payload": payload}
        for offset, payload in enumerate(payloads)
    ]
    return decode_purchases(
        table(spark, schemas.MESSAGE, messages, broker_ts=at("12:00"))
    ).orderBy("msg_offset")


def assert_field_decodes(spark, field, cases):
    decoded = collect_records(
        decode(
            spark,
            [f'{{"{field}": {raw_value}, "seller_id": 1}}' for raw_value in cases],
        )
    )
    assert dict(zip(cases, (row[field] for row in decoded))) == cases
    assert all(row["seller_id"] == 1 for row in decoded)


def test_payload_must_be_a_single_valid_json_object(spark):
    expected_kinds = {
        " {}\n": "purchase",
        '{"deleted": "true"}': "purchase",
        '{"inner": {"deleted": true}, "Deleted": true}': "purchase",
        '{"deleted": false, "deleted": true}': "delete",
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                "[{}]",
                '"{}"',
                "{",
                "{},{}",
                "{}]",
                "{},0]",
                '{"a": NaN}',
                '{"a": 1,}',
            ],
            "corrupt",
        ),
    }
    assert (
        dict(collect_sorted_rows(decode(spark, expected_kinds), "payload", "kind"))
        == expected_kinds
    )


def test_payloads_exceeding_parser_limits_are_marked_oversized(spark):
    def make_payload(extra_value):
        return f'{{"quantity": 1, "extra": {extra_value}}}'

    expected_kinds = {
        make_payload("[" * 900 + "]" * 900): "purchase",
        make_payload("[" * 1100 + "]" * 1100): "oversized",
        make_payload("7" * 1500): "oversized",
        make_payload('{"' + "k" * 40_000 + '": 1}'): "purchase",
        make_payload('{"' + "k" * 60_000 + '": 1}'): "oversized",
        make_payload('"' + "x" * 21_000_000 + '"'): "oversized",
        make_payload('"' + "[7" * 3000): "corrupt",
        make_payload("[" + "{}, " * 3000): "corrupt",
    }
    assert [
        row.kind for row in decode(spark, expected_kinds).select("kind").collect()
    ] == list(expected_kinds.values())


def test_timestamps_accept_iso_basic_format_and_decimal_comma(spark):
    assert_field_decodes(
        spark,
        "purchased_at",
        {
            '"20250301T100500Z"': at("10:05"),
            '"20250301T1305+0300"': at("10:05"),
            '"2025-03-01T10:05:00,5Z"': at("10:05:00.5"),
            '"2025-03-01T10"': at("10:00"),
            '"20250231T100500Z"': None,
        },
    )


def test_timestamps_accept_iso_ordinal_and_week_dates(spark):
    assert_field_decodes(
        spark,
        "purchased_at",
        {
            '"2025-060T10:05:00Z"': at("10:05"),
            '"2025060T1305+03"': at("10:05"),
            '"2025-W09-6T10:05:00Z"': at("10:05"),
            '"2025W096T10"': at("10:00"),
            '"2025-W01-1T10:00"': at("10:00") - timedelta(days=61),
            '"2024-366T10:00"': at("10:00") - timedelta(days=60),
            **dict.fromkeys(
                [
                    '"2025-366T10"',
                    '"2025-000T10"',
                    '"2025-W53-1T10"',
                    '"2025-W00-1T10"',
                    '"2025-060"',
                ]
            ),
        },
    )


def test_product_ids_decode_from_strings_or_integers(spark):
    large_id = "9" * 45
    assert_field_decodes(
        spark,
        "product_id",
        {
            '" a "': " a ",
            '""': "",
            "456": "456",
            "-4": "-4",
            large_id: large_id,
            "4.0": None,
            "4e2": None,
            "true": None,
            "[4]": None,
        },
    )


def test_integer_fields_are_null_on_overflow_or_type_mismatch(spark):
    assert_field_decodes(
        spark,
        "quantity",
        {
            "2": 2,
            "-2": -2,
            "2147483647": 2**31 - 1,
            "2147483648": None,
            "2.0": None,
            '"2"': None,
        },
    )


def test_prices_accept_any_json_number(spark):
    assert_field_decodes(
        spark,
        "price_at_time",
        {"2": 2.0, "0.1": 0.1, "1e3": 1000.0, '"2"': None, "true": None, "{}": None},
    )


def test_timestamps_require_iso_datetime_and_default_to_utc(spark):
    assert_field_decodes(
        spark,
        "purchased_at",
        {
            '"2025-03-01T10:00:00"': at("10:00"),
            '"2025-03-01T10:00Z"': at("10:00"),
            '"2025-03-01T13:30:00+03:30"': at("10:00"),
            '"2025-03-01T05:00:00-0500"': at("10:00"),
            '"2025-03-01T10:00:00.1234567"': at("10:00:00.123456"),
            '"2025-03-01"': None,
            '"2025-02-30T10:00:00"': None,
            '"now"': None,
            "1740823200": None,
        },
    )


def test_duplicate_json_keys_use_last_value(spark):
    assert_field_decodes(
        spark,
        "product_id",
        {'"é", "product_id": "ж"': "ж", '4, "product_id": null': None},
    )


def test_unpaired_surrogate_does_not_affect_other_fields(spark):
    assert_field_decodes(
        spark, "product_id", {r'"a\ud83d\ude00"': "a😀", r'"a\ud83d"': "a?"}
    )


def test_missing_event_time_falls_back_to_broker_timestamp(spark):
    filled_df = fill_event_time(
        decode(spark, ["{}", '{"purchased_at": "2025-03-01T10:00:00"}'])
    )
    assert collect_sorted_rows(filled_df, "purchased_at", "time_filled") == [
        (at("10:00"), False),
        (at("12:00"), True),
    ]


def test_encode_decode_round_trip(spark):
    edge_case_row = {
        "product_id": '007\n"😀"',
        "customer_id": 2**63 - 1,
        "price_at_time": 0.1 + 0.2,
        "purchased_at": at("10:00:00.000001"),
    }
    purchases_df = table(
        spark, schemas.PURCHASE_DETAILS, [edge_case_row, {"price_at_time": 1e-30}, {}]
    )
    assert collect_sorted_rows(
        decode_purchases(encode(purchases_df)), *purchases_df.columns
    ) == collect_sorted_rows(purchases_df)


def test_unicode_round_trips_when_jvm_default_charset_is_ascii():
    script = """
from tillhouse.operators.messages import decode_purchases, encode
from tillhouse.session import build_session

spark = build_session(master="local[1]", settings={"spark.ui.enabled": "false"})
sent = spark.sql("SELECT decode(X'C3A9D096F09F9880', 'UTF-8') AS product_id")
assert decode_purchases(encode(sent)).first().product_id == sent.first().product_id
"""
    env = {**os.environ, "JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII"}
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        env=env,
        check=True,
        timeout=300,
    )


def test_kafka_records_convert_to_messages_with_unique_offsets(spark):
    records = [
        (0, 5, at("10:00"), "é".encode()),
        (1, 5, at("10:00"), None),
        (0, 6, at("10:01"), b"{}"),
    ]
    messages_df = from_kafka_records(
        spark.createDataFrame(
            records, "partition int, offset long, timestamp timestamp, value binary"
        )
    )
    assert messages_df.schema == schemas.MESSAGE
    assert list(
        dict(collect_sorted_rows(messages_df, "msg_offset", "payload")).values()
    ) == ["é", None, "{}"]


def test_kafka_options_can_be_overridden(spark):
    topic = KafkaTopic(
        spark, "broker.example:9092", "purchases", {"startingOffsets": "latest"}
    )
    assert topic.source_options(10_000) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "purchases",
        "startingOffsets": "latest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "10000",
    }
