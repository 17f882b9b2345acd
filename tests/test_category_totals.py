"""Tests for sales by category and month: exact distinct buyer counts at every grain, and shuffle volume."""

from pyspark.sql import functions as F

from tests.support import at, collect_sorted_rows, get_shuffle_row_counts, table
from tillhouse import schemas
from tillhouse.operators.cleaning import with_purchase_date
from tillhouse.operators.sales_insights import category_month_totals


def totals(spark, *purchases):
    columns = ("customer_id", "product_id", "purchased_at", "quantity", "price_at_time")
    purchases_df = table(
        spark,
        schemas.PURCHASE,
        [dict(zip(columns, purchase)) for purchase in purchases],
    )
    categories = {"pan": "Kitchen", "pot": "Kitchen", "odd": None}
    products_df = table(
        spark,
        schemas.PRODUCT,
        [{"product_id": key, "category": categories[key]} for key in categories],
    )
    return collect_sorted_rows(
        category_month_totals(with_purchase_date(purchases_df), products_df)
    )


def test_counts_distinct_buyers_per_group_with_duplicates_and_nulls(spark):
    january = at("2025-01-31T23:59")
    february = at("2025-02-01T00:00")
    assert totals(
        spark,
        (1, "pan", january, 2, 10.0),
        (1, "pan", january, 2, 10.0),
        (1, "pot", february, 1, None),
        (1, "odd", january, None, 4.0),
        (2, None, january, None, None),
        (None, "pot", february, 3, 1.0),
        (2, "pan", None, 1, 8.0),
    ) == [
        ("category", "Kitchen", None, 5, 2, 9, 29.0, 51.0),
        ("category", "Unknown", None, 2, 2, None, 4.0, None),
        ("category_month", "Kitchen", None, 1, 1, 1, 8.0, 8.0),
        ("category_month", "Kitchen", "2025-01", 2, 1, 4, 20.0, 40.0),
        ("category_month", "Kitchen", "2025-02", 2, 1, 4, 1.0, 3.0),
        ("category_month", "Unknown", "2025-01", 2, 2, None, 4.0, None),
        ("month", None, None, 1, 1, 1, 8.0, 8.0),
        ("month", None, "2025-01", 4, 2, 4, 24.0, 40.0),
        ("month", None, "2025-02", 2, 1, 4, 1.0, 3.0),
        ("total", None, None, 7, 2, 9, 33.0, 51.0),
    ]


def test_empty_input_returns_no_totals(spark):
    assert totals(spark) == []


def test_shuffle_volume_is_not_inflated_by_grains_or_customer_skew(spark):
    purchases_df = spark.range(9000).selectExpr(
        "if(id < 3000, id, 0) AS customer_id",
        "'pan' AS product_id",
        "date'2025-03-01' AS purchase_date",
        "1 AS quantity",
        "2D AS price_at_time",
    )
    products_df = table(
        spark, schemas.PRODUCT, [{"product_id": "pan", "category": "Kitchen"}]
    )
    report_df = category_month_totals(purchases_df, F.broadcast(products_df))
    assert [(row.purchases, row.buyers) for row in report_df.collect()] == [
        (9000, 3000)
    ] * 4
    assert max(get_shuffle_row_counts(report_df)) < 4000
