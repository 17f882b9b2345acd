"""Check that every query with reference SQL matches DuckDB on a mix of typical and edge-case rows."""

import importlib
import importlib.util
import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, connect_duckdb, collect_records
from tillhouse.queries.directory import discover_queries


def get_query_sql(query):
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), query.__name__.upper(), None
        )
    return None


@pytest.fixture(scope="module")
def results(request, spark, awkward_extract):
    """Yield a future per selected query. Queries run concurrently because one alone leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == test_query_matches_its_sql.__name__
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(discover_queries()[name], spark, awkward_extract)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in discover_queries().items() if get_query_sql(query)]
)
def test_query_matches_its_sql(results, awkward_extract, name):
    assert_matches_sql(
        results[name].result(), get_query_sql(discover_queries()[name]), awkward_extract
    )


def test_table_stats_match_stored_data(spark, awkward_extract):
    partition_exprs = {
        "stage_purchases": "strftime(purchased_at, '%Y-%m')",
        "window_rows": "window_start::DATE",
        "product_snapshots": "snapshot_ts::DATE",
    }
    stats = collect_records(discover_queries()["table_stats"](spark, awkward_extract))
    assert {row["table_name"] for row in stats} == set(partition_exprs)
    for row in stats:
        counts_sql = f"SELECT count(*), count(DISTINCT [{partition_exprs[row['table_name']]}]) FROM {row['table_name']}"
        assert [(row["row_count"], row["partition_count"])] == connect_duckdb(
            awkward_extract
        ).sql(counts_sql).fetchall()
        assert row["file_count"] >= row["partition_count"]
        assert row["size_bytes"] > 0 and row["last_modified"] is not None


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in query_docs
    ] == []
