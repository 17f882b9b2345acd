"""Test queries on an extract's raw bucket against a reference that reads each file with PyArrow."""

import io
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    extract_dir,
    collect_sorted_rows,
)
from tillhouse import schemas
from tillhouse.queries import files as file_queries
from tillhouse.queries.sales_sql import CATEGORY_SALES
from tillhouse.sources.extract import TABLES


@pytest.fixture(scope="module")
def data_dir():
    return extract_dir("sf0.01")


@pytest.fixture(scope="module")
def opened(data_dir):
    """Return an (audit row, records) pair for each Parquet file."""
    parsed_files = []
    for file in pq.read_table(f"{data_dir}/raw_files.parquet").to_pylist():
        key = file["file_key"]
        content = file["content"]
        entity = file["file_key"].split("/")[0]
        try:
            records = pq.read_table(io.BytesIO(content))
            missing_columns = sorted(
                set(schemas.REQUIRED_COLUMNS.get(entity, []))
                - set(records.column_names)
            )
            status = "missing_columns" if missing_columns else "ok"
            records = [
                {**record, "snapshot_ts": file["modified_at"]}
                for record in records.to_pylist()
            ]
        except pa.ArrowInvalid:
            status, missing_columns, records = (
                "unreadable" if content else "empty",
                [],
                [],
            )
        if key.endswith(".parquet"):
            parsed_files.append(
                ((key, entity, len(content), status, missing_columns), records)
            )
    return parsed_files


def get_valid_records(parsed_files, dataset):
    return [
        {
            **record,
            "file_key": key,
            "product_id": (
                None if record["product_id"] is None else str(record["product_id"])
            ),
        }
        for (key, entity, _, status, _), records in parsed_files
        if (entity, status) == (dataset, "ok")
        for record in records
    ]


def get_partition_date(record):
    partition_value = record["file_key"].split("/")[1].removeprefix("purchase_date=")
    return date.fromisoformat(partition_value) if partition_value[0].isdigit() else None


def test_audit_files_matches_reference(spark, data_dir, opened):
    assert_same_rows(
        collect_sorted_rows(file_queries.audit_files(spark, data_dir)),
        [audit_row for audit_row, _ in opened],
    )


def test_promote_to_stage_matches_reference(spark, data_dir, opened):
    expected = [
        (key, entity, len(records))
        for (key, entity, _, status, _), records in opened
        if status == "ok" and entity in schemas.DATASETS
    ]
    assert_same_rows(
        collect_sorted_rows(file_queries.promote_to_stage(spark, data_dir)), expected
    )


def test_read_raw_purchases_matches_reference(spark, data_dir, opened):
    expected = [
        (
            record["file_key"],
            *(record[name] for name in schemas.PURCHASE_DETAILS.names),
            get_partition_date(record),
        )
        for record in get_valid_records(opened, "purchases")
    ]
    assert_same_rows(
        collect_sorted_rows(file_queries.read_raw_purchases(spark, data_dir)), expected
    )


def test_compact_raw_files_matches_reference(spark, data_dir, opened):
    records_by_date = {}
    for record in get_valid_records(opened, "purchases"):
        records_by_date.setdefault(get_partition_date(record), []).append(record)
    expected = [
        (
            partition_date,
            len({record["file_key"] for record in records}),
            1,
            len(records),
            sum(record["quantity"] or 0 for record in records),
            sum(
                (record["quantity"] or 0) * (record["price_at_time"] or 0.0)
                for record in records
            ),
        )
        for partition_date, records in records_by_date.items()
    ]
    assert_same_rows(
        collect_sorted_rows(file_queries.compact_raw_files(spark, data_dir)), expected
    )


def test_curate_raw_bucket_matches_reference(spark, data_dir, opened, tmp_path):
    records_by_table = {
        "stage_purchases": get_valid_records(opened, "purchases"),
        "product_snapshots": get_valid_records(opened, "products"),
    }
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, records_by_table.get(name, [])),
            tmp_path / f"{name}.parquet",
        )
    assert_matches_sql(
        file_queries.curate_raw_bucket(spark, data_dir), CATEGORY_SALES, str(tmp_path)
    )
