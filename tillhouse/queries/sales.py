"""Reports on the purchase history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import (
    audits,
    baskets,
    customer_insights,
    identity,
    price_history,
    reports,
    sales_insights,
)
from tillhouse.queries.workspace import (
    get_curated_purchases,
    get_curated_products,
    round_trip_report,
)
from tillhouse.sources.extract import TODAY, Extract


def category_sales(
    spark: SparkSession, data_dir: str, weighted: bool = False
) -> DataFrame:
    """Write and return the sales count and revenue per category."""
    shop = Extract(spark, data_dir)
    sales = reports.product_sales(
        get_curated_purchases(shop), get_curated_products(shop), weighted
    )
    return round_trip_report("category_sales", reports.category_sales(sales))


def weighted_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``category_sales`` with revenue as price times quantity, as in the daily and monthly statistics."""
    return category_sales(spark, data_dir, weighted=True)


def customer_rfm(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Write and return recency, frequency and monetary value (RFM) per customer."""
    shop = Extract(spark, data_dir)
    return round_trip_report(
        "customer_rfm",
        reports.customer_rfm(
            get_curated_purchases(shop), get_curated_products(shop), today
        ),
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all products with sales, ranked by revenue."""
    shop = Extract(spark, data_dir)
    sales = reports.product_sales(
        get_curated_purchases(shop), get_curated_products(shop)
    )
    return round_trip_report("top_products", reports.top_products(sales))


def daily_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily purchase count, item count, revenue and average price from uncleaned staged purchases."""
    return reports.daily_purchase_stats(
        reports.daily_totals(Extract(spark, data_dir).table("stage_purchases"))
    )


def monthly_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly purchase count, item count, revenue and average price from uncleaned staged purchases."""
    return reports.monthly_purchase_stats(
        reports.daily_totals(Extract(spark, data_dir).table("stage_purchases"))
    )


def curation_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly staged row counts and revenue by curation outcome (reported, or the exclusion reason)."""
    shop = Extract(spark, data_dir)
    return audits.audit_curation_outcomes(
        shop.table("stage_purchases"), get_curated_products(shop)
    )


def category_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and month, with subtotals and a grand total."""
    shop = Extract(spark, data_dir)
    return sales_insights.category_month_totals(
        get_curated_purchases(shop), get_curated_products(shop)
    )


def seller_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per seller with the previous month's revenue."""
    shop = Extract(spark, data_dir)
    return sales_insights.seller_monthly_sales(
        get_curated_purchases(shop), shop.table("db_sellers")
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each category and month."""
    shop = Extract(spark, data_dir)
    return sales_insights.top_products_per_category(
        get_curated_purchases(shop), get_curated_products(shop)
    )


def stock_cover(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return days of stock cover per product, using the trailing sales rate at the end of the last full month."""
    shop = Extract(spark, data_dir)
    end_of_last_month = today - timedelta(days=today.day)
    return sales_insights.stock_cover(
        get_curated_purchases(shop), shop.table("db_products"), end_of_last_month
    )


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily purchase counts per category, flagging outliers relative to the preceding four weeks."""
    shop = Extract(spark, data_dir)
    daily_counts = sales_insights.daily_category_counts(
        get_curated_purchases(shop), get_curated_products(shop)
    )
    return sales_insights.daily_sales_anomalies(daily_counts)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each product's name, category and price, with validity intervals."""
    return price_history.build_product_history(
        Extract(spark, data_dir).table("product_snapshots")
    )


def discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices paid with the list prices in effect at purchase time, by category and month."""
    return price_history.discount_by_category(
        get_curated_purchases(Extract(spark, data_dir)),
        product_history(spark, data_dir),
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three checkouts."""
    return baskets.find_frequent_product_pairs(
        Extract(spark, data_dir).table("stage_purchases")
    )


def monthly_purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of customers by purchase count for each month."""
    return customer_insights.monthly_purchase_frequency(
        get_curated_purchases(Extract(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first purchase month."""
    return customer_insights.cohort_retention(
        get_curated_purchases(Extract(spark, data_dir))
    )


def rfm_segments(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    shop = Extract(spark, data_dir)
    return customer_insights.rfm_segments(
        reports.customer_rfm(
            get_curated_purchases(shop), get_curated_products(shop), today
        )
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked, directly or transitively, by a shared current or historical email or phone."""
    shop = Extract(spark, data_dir)
    accounts = (
        shop.table("customer_snapshots")
        .drop("snapshot_ts")
        .unionByName(shop.table("db_customers"))
    )
    return identity.resolve_customer_identities(accounts)
