"""Tests for how the dashboard tables handle window revisions and expiry."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import at, collect_sorted_rows, table
from tillhouse import schemas
from tillhouse.operators.windows import with_window_date
from tillhouse.plans import dashboard
from tillhouse.sources.stores import FolderStore
from tillhouse.streaming.dashboard import Dashboard

LAST_YEAR = at("2024-01-10T10:00")
THIS_YEAR = at("2025-03-01T10:00")


@pytest.fixture
def board(spark, tmp_path):
    return Dashboard(
        FolderStore(spark, str(tmp_path / "reports")), str(tmp_path / "job")
    )


def window(spark, category, start, amount=5.0):
    row = {
        "window_start": start,
        "window_end": start + timedelta(hours=1),
        "processed_at": start,
        "total_amount": amount,
    }
    return with_window_date(
        table(spark, schemas.WINDOW_VERSION, [row], product_category=category, cnt=1)
    )


def test_unchanged_rollup_rows_keep_updated_at_and_stay_expired(spark, board):
    def get_update_timestamps():
        return set(
            collect_sorted_rows(
                dashboard.read_combined_rollups(board.store),
                "product_category",
                "updated_at",
            )
        )

    board.refresh_rollups(window(spark, "Toys", LAST_YEAR), 0)
    board.refresh_rollups(window(spark, "Books", THIS_YEAR), 1)
    assert get_update_timestamps() == {("Toys", LAST_YEAR), ("Books", THIS_YEAR)}

    dashboard.expire_rollups(board.store, THIS_YEAR)
    board.refresh_rollups(window(spark, "Books", THIS_YEAR), 2)
    assert get_update_timestamps() == {("Books", THIS_YEAR)}

    board.refresh_rollups(
        window(spark, "Toys", LAST_YEAR).withColumn("processed_at", F.lit(THIS_YEAR)), 3
    )
    assert get_update_timestamps() == {("Toys", THIS_YEAR), ("Books", THIS_YEAR)}


def test_quarantined_window_is_counted_after_valid_revision_arrives(spark, board):
    def get_row_counts():
        store = FolderStore(spark, board.store.root)
        return [
            store.read(name).count()
            for name in (dashboard.WINDOWS, dashboard.QUARANTINE, "top_categories")
        ]

    board.deliver(window(spark, "Toys", THIS_YEAR, amount=None), 0)
    assert get_row_counts() == [0, 1, 0]
    assert collect_sorted_rows(board.store.read(dashboard.QUARANTINE), "reason") == [
        ("null_amount",)
    ]
    for _ in range(2):
        board.deliver(window(spark, "Toys", THIS_YEAR), 1)
    assert get_row_counts() == [1, 0, 1]


def test_backfilled_windows_expire_only_by_supplied_timestamp(spark, board):
    later_start = LAST_YEAR + timedelta(minutes=10)
    windows_df = window(spark, "Toys", LAST_YEAR).union(
        window(spark, "Toys", later_start)
    )
    board.deliver(windows_df, 0)
    assert board.store.read(dashboard.WINDOWS).count() == 2

    dashboard.expire_windows(board.store, LAST_YEAR + timedelta(days=30, hours=1))
    assert collect_sorted_rows(board.store.read(dashboard.WINDOWS), "window_start") == [
        (later_start,)
    ]
    board.deliver(windows_df, 1)
    assert collect_sorted_rows(board.store.read(dashboard.WINDOWS), "window_start") == [
        (later_start,)
    ]
    assert collect_sorted_rows(board.store.read("top_categories"), "total_cnt") == [
        (2,)
    ]
