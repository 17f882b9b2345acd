"""Standard sales reports.

Counts include purchases with a null price, while sums ignore them. The category, customer and product
reports sum unit prices for consistency with the shop's existing dashboards; set ``weighted`` to sum
price times quantity instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import line_total, sale_amount, to_cents
from tillhouse.operators.joins import join_known_products
from tillhouse.operators.ordering import with_row_number


def product_sales(
    purchases: DataFrame, products: DataFrame, weighted: bool = False
) -> DataFrame:
    """Return ``category``, ``purchase_count`` and ``revenue`` for each known product with sales."""
    # Aggregate to one row per product before the join to avoid skew from popular products.
    totals = purchases.groupBy("product_id").agg(
        F.count("*").alias("purchase_count"),
        F.sum(sale_amount(weighted)).alias("revenue"),
    )
    return totals.join(products.select("product_id", "category"), "product_id")


def category_sales(sales: DataFrame) -> DataFrame:
    """Aggregate ``product_sales`` into revenue and sales count per category."""
    return sales.groupBy("category").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("purchase_count").alias("total_sales"),
    )


def top_products(sales: DataFrame) -> DataFrame:
    """Rank ``product_sales`` by descending revenue, adding ``revenue_rank``."""
    order_by = [to_cents("revenue").desc_nulls_last(), "product_id"]
    return with_row_number(sales.drop("category"), "revenue_rank", order_by)


def customer_rfm(
    purchases: DataFrame, products: DataFrame, as_of_date: date, weighted: bool = False
) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value from purchases of known products."""
    return with_recency(
        customer_totals(join_known_products(purchases, products), weighted), as_of_date
    )


def customer_totals(purchases: DataFrame, weighted: bool = False) -> DataFrame:
    """Compute ``last_purchase``, ``frequency`` and ``monetary`` for each customer."""
    return purchases.groupBy("customer_id").agg(
        F.max("purchased_at").alias("last_purchase"),
        F.count("*").alias("frequency"),
        F.sum(sale_amount(weighted)).alias("monetary"),
    )


def with_recency(customers: DataFrame, as_of_date: date) -> DataFrame:
    """Add ``recency``, the number of calendar days from ``last_purchase`` to ``as_of_date``."""
    return customers.withColumn(
        "recency", F.datediff(F.lit(as_of_date), "last_purchase")
    )


def daily_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases by day for the daily and monthly statistics. Null dates are grouped into one row."""
    return purchases.groupBy(F.to_date("purchased_at").alias("purchase_date")).agg(
        F.count("*").alias("total_purchases"),
        F.sum("quantity").alias("total_items"),
        F.sum(line_total()).alias("total_revenue"),
        F.sum("price_at_time").alias("price_sum"),
        F.count("price_at_time").alias("prices"),
    )


def daily_purchase_stats(totals: DataFrame) -> DataFrame:
    """Return purchase count, item count, revenue and mean unit price per day from ``daily_totals``."""
    return _with_mean_price(totals)


def monthly_purchase_stats(totals: DataFrame) -> DataFrame:
    """Return purchase count, item count, revenue and mean unit price per month from ``daily_totals``."""
    sums = (F.sum(name).alias(name) for name in totals.drop("purchase_date").columns)
    return _with_mean_price(
        totals.groupBy(month_label("purchase_date").alias("purchase_month")).agg(*sums)
    )


def _with_mean_price(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_price", F.try_divide("price_sum", "prices")).drop(
        "price_sum", "prices"
    )
