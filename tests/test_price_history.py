"""Tests for price history: as-of joins of purchases to list prices, and snapshot shuffle volume."""

import pytest

from tests.support import at, collect_sorted_rows, get_shuffle_row_counts, table
from tillhouse import schemas
from tillhouse.operators.price_history import (
    discount_by_category,
    build_product_history,
)

JANUARY = at("2025-01-10")
MARCH = at("2025-03-10")
MAY = at("2025-05-10")


def make_snapshots_df(spark, *rows):
    columns = ("product_id", "snapshot_ts", "product_name", "category", "price")
    return table(
        spark, schemas.PRODUCT_SNAPSHOT, [dict(zip(columns, row)) for row in rows]
    )


def purchases(spark, *rows):
    records = [{"product_id": product, "purchased_at": ts} for product, ts in rows]
    return table(spark, schemas.PURCHASE, records, quantity=2, price_at_time=5.0)


def test_as_of_join_handles_duplicates_and_nulls(spark):
    snapshots_df = make_snapshots_df(
        spark,
        ("pan", JANUARY, "Pan", "Kitchen", 10.0),
        ("pan", JANUARY, "Pan", "Kitchen", 10.0),
        ("pan", JANUARY, None, "Outdoor", 99.0),
        ("pan", MARCH, "Pan", "Kitchen", 0.0),
        ("pan", MAY, "Pan", None, 5.0),
        ("pot", None, "Pot", "Kitchen", 7.0),
        ("pot", MARCH, None, None, None),
        (None, JANUARY, "Lid", "Kitchen", 3.0),
    )
    timestamps = [
        at("2025-01-09"),
        JANUARY,
        JANUARY,
        at("2025-03-09"),
        MARCH,
        at("2026-02-01"),
        None,
    ]
    purchases_df = purchases(
        spark,
        *(
            (product, ts)
            for product in ("pan", "pot", "other", None)
            for ts in timestamps
        ),
    )
    assert collect_sorted_rows(
        discount_by_category(purchases_df, build_product_history(snapshots_df))
    ) == [
        ("Kitchen", "2025-01", 2, 2, 20.0, 40.0, 0.5),
        ("Kitchen", "2025-03", 1, 1, 10.0, 20.0, 0.5),
        ("Unknown", "2026-02", 1, 0, 10.0, 10.0, 1.0),
    ]


def test_empty_snapshots_or_purchases_return_no_discounts(spark):
    assert (
        collect_sorted_rows(
            discount_by_category(
                purchases(spark, ("pan", MAY)),
                build_product_history(make_snapshots_df(spark)),
            )
        )
        == []
    )
    history_df = build_product_history(
        make_snapshots_df(spark, ("pan", MAY, "Pan", "Kitchen", 10.0))
    )
    assert collect_sorted_rows(discount_by_category(purchases(spark), history_df)) == []


def make_daily_files(spark):
    """Return a DataFrame with 300 daily snapshots of the same ten products."""
    return spark.range(3000).selectExpr(
        "string(id % 10) AS product_id",
        "timestampadd(DAY, id DIV 10, timestamp'2025-01-01') AS snapshot_ts",
        "'Pan' AS product_name",
        "'Kitchen' AS category",
        "10D AS price",
    )


def test_join_does_not_recompute_history(spark):
    report_df = discount_by_category(
        purchases(spark, ("1", MAY)), build_product_history(make_daily_files(spark))
    )
    assert [row.paid_share for row in report_df.collect()] == [0.5]
    assert sum(get_shuffle_row_counts(report_df)) < 100


@pytest.mark.parametrize(
    ("products", "most_shuffled"), [(10_000, 20_000), (1000, 4100)]
)
def test_history_shuffles_snapshots_once_or_preaggregates_hot_keys(
    spark, products, most_shuffled
):
    snapshots_df = spark.range(20_000, numPartitions=4).selectExpr(
        f"string(least(id DIV 2 + 1, {products})) AS product_id",
        "timestampadd(DAY, id % 2, timestamp'2025-01-01') AS snapshot_ts",
        "'Pan' AS product_name",
        "'Kitchen' AS category",
        "double(id) AS price",
    )
    history_df = build_product_history(snapshots_df)
    prices = {
        (int(row.product_id), row.version): row.price for row in history_df.collect()
    }
    assert (len(prices), prices[1, 2], prices[products, 1], prices[products, 2]) == (
        2 * products,
        1,
        19_998,
        19_999,
    )
    assert sum(get_shuffle_row_counts(history_df)) <= most_shuffled
