"""Test file auditing, reading, promotion and compaction. The corrupt files are synthetic test data."""

import io
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    list_data_files,
    extract_dir,
    collect_sorted_rows,
    table,
)
from tillhouse import schemas
from tillhouse.operators.cleaning import clean_products
from tillhouse.plans.bulk import import_customer_dump
from tillhouse.plans.maintenance import (
    COMPACTED_PURCHASE_SCHEMA,
    compact_purchase_files,
)
from tillhouse.plans.staging import promote_to_stage
from tillhouse.sources import dumps, file_tasks, files
from tillhouse.sources.extract import Extract
from tillhouse.sources.lake import Lake
from tillhouse.sources.outputs import Outputs
from tillhouse.sources.stores import FolderStore
from tillhouse.sources.tables import FolderTable

DAY = "purchases/purchase_date=2025-03-01"
PURCHASE = {
    "customer_id": 1,
    "product_id": "7",
    "seller_id": 2,
    "quantity": 3,
    "price_at_time": 4.5,
    "purchased_at": at("10:00"),
}


def parquet(records):
    sink = io.BytesIO()
    pq.write_table(records, sink)
    return sink.getvalue()


def purchases(count=1, **column_overrides):
    records = arrow_table(schemas.PURCHASE_DETAILS, [PURCHASE] * count)
    return pa.table(
        {**dict(zip(records.column_names, records.columns)), **column_overrides}
    )


def packed(spark, contents):
    rows = [{"file_key": key, "content": content} for key, content in contents.items()]
    return files.list_table_files(
        table(spark, schemas.BINARY_FILE, rows, modified_at=at("10:00"))
    )


def on_disk(spark, root, contents):
    for key, content in contents.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(content)
    return files.list_files(spark, str(root))


BUCKET = {
    f"{DAY}/good.parquet": parquet(purchases(2)),
    f"{DAY}/drifted é %41.parquet": parquet(
        purchases(product_id=pa.array([7], pa.int32()), channel=["web"])
    ),
    f"{DAY}/no_rows.parquet": parquet(purchases(0)),
    f"{DAY}/zero.parquet": b"",
    f"{DAY}/cut.parquet": parquet(purchases())[:-9],
    f"{DAY}/renamed.parquet": parquet(
        purchases().rename_columns({"quantity": "Quantity"}).drop_columns("customer_id")
    ),
    f"{DAY}/good.parquet.crc": b"crc",
    "purchases/purchase_date=2025-3-1/undated.parquet": parquet(purchases()),
    "sellers/any.parquet": parquet(pa.table({"x": [1]})),
    "loose.parquet": b"text",
}


@pytest.fixture(params=["packed", "on_disk"])
def bucket(request, spark, tmp_path):
    return (
        packed(spark, BUCKET)
        if request.param == "packed"
        else on_disk(spark, tmp_path / "raw bucket", BUCKET)
    )


def test_audit_reports_status_for_every_parquet_file(bucket):
    audit_rows = collect_sorted_rows(
        files.audit_files(bucket), "file_key", "verdict", "missing_columns"
    )
    assert {
        key.rsplit("/")[-1].removesuffix(".parquet"): (status, *missing_columns)
        for key, status, missing_columns in audit_rows
    } == {
        **dict.fromkeys(
            ["good", "drifted é %41", "no_rows", "undated", "any"], ("ok",)
        ),
        "zero": ("empty",),
        "cut": ("unreadable",),
        "loose": ("unreadable",),
        "renamed": ("missing_columns", "customer_id", "quantity"),
    }


def test_purchase_date_is_parsed_from_partition_path(bucket):
    expected = [(*PURCHASE.values(), day) for day in [None] + [date(2025, 3, 1)] * 3]
    assert (
        collect_sorted_rows(files.read_raw_purchases(bucket).drop("file_key"))
        == expected
    )


def test_promotion_copies_valid_files_once_and_logs_skipped_files(
    spark, tmp_path, bucket
):
    lake = Lake(spark, str(tmp_path / "lake"))
    assert promote_to_stage(bucket, lake.stage_root, lake.set_aside) == 4
    staged_files = list_data_files(lake.stage_root)
    assert promote_to_stage(bucket, lake.stage_root, lake.set_aside) == 0
    assert list_data_files(lake.stage_root) == staged_files
    assert (tmp_path / "lake/stage" / DAY / "good.parquet").read_bytes() == BUCKET[
        f"{DAY}/good.parquet"
    ]
    assert (
        collect_sorted_rows(lake.read_staged("purchases"))
        == [(None, *PURCHASE.values())] * 4
    )
    reason_counts = Counter(
        reason
        for (reason,) in collect_sorted_rows(
            lake.set_aside.read("skipped_files"), "reason"
        )
    )
    assert reason_counts == {
        "empty": 1,
        "unreadable": 1,
        "missing_columns": 1,
        "not_parquet": 1,
        "other_dataset": 2,
    }


def test_overwritten_raw_file_is_promoted_again(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    for count in (1, 5):
        raw_files_df = on_disk(
            spark, tmp_path / "raw", {f"{DAY}/a.parquet": parquet(purchases(count))}
        )
        assert promote_to_stage(raw_files_df, lake.stage_root, lake.set_aside) == 1
        assert lake.read_staged("purchases").count() == count


def test_product_deduplication_prefers_latest_file_regardless_of_value_order(
    spark, tmp_path
):
    def make_product_file(category, modified_date):
        content = parquet(
            arrow_table(
                schemas.PRODUCT,
                [{"product_id": "1", "product_name": "Pan", "category": category}],
            )
        )
        return {
            "file_key": f"products/{category}.parquet",
            "modified_at": at(f"{modified_date}T00:00"),
            "content": content,
        }

    raw_files_df = table(
        spark,
        schemas.BINARY_FILE,
        [
            make_product_file("Toys", "2025-01-01"),
            make_product_file("Kitchen", "2025-03-01"),
        ],
    )
    lake = Lake(spark, str(tmp_path))
    promote_to_stage(
        files.list_table_files(raw_files_df), lake.stage_root, lake.set_aside
    )
    assert collect_sorted_rows(
        clean_products(lake.read_staged("products")), "category"
    ) == [("Kitchen",)]


def test_file_with_corrupt_pages_is_logged_as_unreadable_on_rewrite(spark, tmp_path):
    content = parquet(arrow_table(schemas.PRODUCT, [{"product_id": "1"}]))
    lake = Lake(spark, str(tmp_path))
    raw_files_df = packed(
        spark, {"products/damaged.parquet": content[:4] + b"\xff" * 30 + content[34:]}
    )
    assert promote_to_stage(raw_files_df, lake.stage_root, lake.set_aside) == 0
    assert collect_sorted_rows(lake.set_aside.read("skipped_files"), "reason") == [
        ("unreadable",)
    ]
    assert list((tmp_path / "stage/products").iterdir()) == []


def test_read_footers_propagates_storage_timeout():
    class TimeoutStream(io.BytesIO):
        def read(self, size=-1):
            raise TimeoutError

    listing = pa.record_batch({"file_key": ["purchases/good.parquet"]})
    source = pa.PythonFile(TimeoutStream(parquet(purchases())), mode="r")
    with patch.object(file_tasks, "_open", return_value=source), pytest.raises(
        TimeoutError
    ):
        list(file_tasks.read_footers(iter([listing])))


def test_dump_import_sets_created_at_to_import_time(spark, tmp_path):
    lines_df = dumps.extract_dump_lines(
        Extract(spark, extract_dir("sf0.01")).table("raw_files")
    )
    outputs = Outputs.in_folder(spark, str(tmp_path), "import")
    import_customer_dump(
        lines_df, outputs, table(spark, schemas.CUSTOMER, []), at("12:00")
    )
    assert set(collect_sorted_rows(outputs.store.read("customers"), "created_at")) == {
        (at("12:00"),)
    }


def test_promotion_rejects_path_traversal_in_file_key(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    raw_files_df = packed(
        spark, {"purchases/../../escaped.parquet": parquet(purchases())}
    )
    assert promote_to_stage(raw_files_df, lake.stage_root, lake.set_aside) == 0
    assert collect_sorted_rows(lake.set_aside.read("skipped_files"), "reason") == [
        ("unsafe_key",)
    ]


def test_failed_casts_return_null(spark):
    cases = [
        ("quantity", pa.array([2, 2**40, None]), [2, None, None]),
        ("quantity", pa.array([2.0, 2.5, float("nan")]), [2, None, None]),
        ("customer_id", pa.array(["12", "guest", ""]), [12, None, None]),
        ("seller_id", pa.array([True, False, None]), [None] * 3),
        ("product_id", pa.array(["a", "b", "a"]).dictionary_encode(), ["a", "b", "a"]),
        ("product_id", pa.array([[1], [], None]), [None] * 3),
        (
            "price_at_time",
            pa.array([Decimal("19.99"), Decimal("0.07"), None]),
            [19.99, 0.07, None],
        ),
        ("price_at_time", pa.array(["1.5", "1,5", None]), [1.5, None, None]),
        (
            "purchased_at",
            pa.array(["2025-03-01 10:00:00", "2025-03-01T13:00:00+03:00", "soon"]),
            [at("10:00"), at("10:00"), None],
        ),
        (
            "purchased_at",
            pa.array([1740823200_000001_999, None, None], pa.timestamp("ns")),
            [at("10:00:00.000001"), None, None],
        ),
        (
            "purchased_at",
            pa.array([datetime(2025, 3, 1, 10)] * 3, pa.timestamp("ms")),
            [at("10:00")] * 3,
        ),
        ("purchased_at", pa.array([1, 2, 3]), [None] * 3),
    ]
    contents = {
        f"{DAY}/{n}.parquet": parquet(purchases(3, **{name: values}))
        for n, (name, values, _) in enumerate(cases)
    }
    expected = [
        (key, *{**PURCHASE, name: value}.values())
        for key, (name, _, values) in zip(contents, cases)
        for value in values
    ]
    assert_same_rows(
        collect_sorted_rows(
            files.read_raw_purchases(packed(spark, contents)).drop("purchase_date")
        ),
        expected,
    )


def test_missing_directory_returns_empty_dataframe(spark, tmp_path):
    assert (
        files.read_raw_purchases(
            files.list_files(spark, str(tmp_path / "absent"))
        ).count()
        == 0
    )


def test_compaction_splits_only_large_partitions_and_logs_corrupt_files(
    spark, tmp_path, many_partitions
):
    valid_bytes = parquet(purchases(2))
    contents = {f"{DAY}/{n}.parquet": valid_bytes for n in range(40)} | {
        f"purchases/{n}.parquet": valid_bytes for n in range(3)
    }
    contents[f"{DAY}/damaged.parquet"] = (
        valid_bytes[:4] + b"\xff" * 40 + valid_bytes[44:]
    )
    target_table = FolderTable(
        spark,
        str(tmp_path / "compacted"),
        COMPACTED_PURCHASE_SCHEMA,
        ("purchase_date",),
    )
    log_store = FolderStore(spark, str(tmp_path / "log"))
    for _ in range(2):
        compact_purchase_files(
            packed(spark, contents),
            target_table,
            log_store,
            bytes_per_file=len(valid_bytes) * 11,
        )
    files_per_partition = Counter(
        key.split("/")[0] for key in list_data_files(target_table.path)
    )
    assert files_per_partition.pop("purchase_date=__HIVE_DEFAULT_PARTITION__") == 1
    assert 2 <= files_per_partition["purchase_date=2025-03-01"] <= 4
    assert target_table.read().count() == 86
    assert collect_sorted_rows(
        log_store.read("skipped_files"), "file_key", "reason"
    ) == [(f"{DAY}/damaged.parquet", "unreadable")]


def test_dump_line_numbers_are_preserved_across_partitions(spark, tmp_path):
    insert_prefix = "INSERT INTO customers (customer_id, first_name, last_name, email, created_at) VALUES "
    lines = [
        (
            f"{insert_prefix}({n}, 'Ada', 'Lind', 'ada@shop.example', '2024-01-01');"
            if n % 3
            else ""
        )
        for n in range(1, 301)
    ]
    (tmp_path / "dump.sql").write_bytes("\r\n".join(lines).encode() + b"\xff")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        customers_df = dumps.read_sql_dump(dumps.read_dump_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_sorted_rows(customers_df, "line_number", "customer_id") == [
        (n, n) for n in range(1, 301) if n % 3
    ]
