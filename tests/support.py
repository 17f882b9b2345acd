"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources.extract import TABLES

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def extract_dir(scale: str) -> str:
    """Return the directory of the test extract for ``scale``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. For a bare ``HH:MM``, the date defaults to 2025-03-01."""
    return datetime.fromisoformat(
        text if "-" in text else f"2025-03-01T{text}"
    ).replace(tzinfo=timezone.utc)


def table(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping], **defaults
) -> DataFrame:
    """Build a DataFrame from ``records``, filling missing columns from ``defaults`` or with null."""
    return spark.createDataFrame(arrow_table(schema, records, **defaults), schema)


def arrow_table(schema: StructType, records: Iterable[Mapping], **defaults) -> pa.Table:
    """Build an Arrow table from ``records``, filling missing columns from ``defaults`` or with null."""
    return pa.Table.from_pylist(
        [{**defaults, **record} for record in records], to_arrow_schema(schema)
    )


def make_request_log(
    spark: SparkSession, entity: str, *requests: tuple, first_seq: int = 1
) -> DataFrame:
    """Build a sequentially numbered log from (verb, key, body) tuples. Non-null, non-string bodies are JSON-encoded."""
    records = [
        {
            "seq": seq,
            "verb": verb,
            "record_key": None if key is None else str(key),
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
        }
        for seq, (verb, key, body) in enumerate(requests, start=first_seq)
    ]
    return table(
        spark, schemas.REQUEST, records, entity=entity, received_at=at("12:00")
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if given."""
    return sort_rows(
        tuple(record.values())
        for record in collect_records(df.select(*columns or ["*"]))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle. ``df`` must already be collected or checkpointed."""

    def walk_plan(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return walk_plan(node.plan())
        counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        return counts + [
            count
            for i in range(node.children().size())
            for count in walk_plan(node.children().apply(i))
        ]

    return walk_plan(df._jdf.queryExecution().executedPlan())


def list_data_files(directory: str | Path) -> dict[str, int]:
    """Map the relative path of each Parquet or ORC file under a local directory to its modification time."""
    root = Path(str(directory).removeprefix("file:"))
    files = (
        path
        for path in root.rglob("*")
        if path.suffix in (".parquet", ".orc") and path.is_file()
    )
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the extract's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB. Doubles may differ slightly due to summation order."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert [_DUCKDB_TYPES[dtype] for _, dtype in df.dtypes] == list(
        map(str, expected.types)
    )
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order. Naive timestamps are treated as UTC."""
    actual, expected = (
        sorted(map(_normalize_timestamps, rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _normalize_timestamps(row: tuple) -> tuple:
    return tuple(
        value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value
        for value in row
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
