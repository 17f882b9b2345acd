"""Join purchases to the product and customer dimensions, and validate foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import with_purchase_date
from tillhouse.operators.date_blocks import with_date_blocks
from tillhouse.operators.skew import (
    HotKeys,
    is_broadcastable,
    salted_left_join,
    skew_join,
)
from tillhouse.schemas import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    PRODUCT,
    PURCHASE,
    PURCHASE_FACT,
)

UNKNOWN_CATEGORY = "Unknown"


def join_known_products(
    purchases: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Return purchases that match a product, with the requested product attributes."""
    how = "inner" if attributes else "left_semi"
    return skew_join(
        purchases, products.select("product_id", *attributes), "product_id", how
    )


def with_category(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's ``category``, defaulting to 'Unknown' if the product or its category is missing."""
    joined = skew_join(
        purchases, products.select("product_id", "category"), "product_id", "left"
    )
    return joined.fillna({"category": UNKNOWN_CATEGORY})


def purchase_product_facts(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Build the purchase fact table by left joining product attributes and adding date parts.

    Purchases are shuffled once into date blocks, and each product is replicated to the blocks that reference
    it. The result can be written by date without another shuffle, and best sellers do not become hot keys.
    """
    blocked, num_blocks = with_date_blocks(
        purchases.select(*PURCHASE.names), "purchased_at", "block"
    )
    product_blocks = blocked.select("product_id", "block").distinct()
    replicated = product_blocks.join(
        products.select(*PRODUCT.names), "product_id"
    ).repartitionById(num_blocks, "block")
    joined = with_purchase_date(
        blocked.repartitionById(num_blocks, "block").join(
            replicated.hint("shuffle_hash"), ["block", "product_id"], "left"
        )
    )
    date_parts = {
        "purchase_year": F.year,
        "purchase_month": F.month,
        "purchase_day": F.dayofmonth,
    }
    return joined.withColumns(
        {name: extract("purchase_date") for name, extract in date_parts.items()}
    ).select(*PURCHASE_FACT.names)


def enrich_purchases(
    purchases: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add product and customer attributes to a batch or stream, keeping unmatched purchases.

    Both dimensions must have one row per id. ``hot_keys`` is the output of ``find_hot_keys``.
    """
    dimensions = {
        "product_id": products.select(
            "product_id", "product_name", F.col("category").alias("product_category")
        ),
        "customer_id": customers.select(
            "customer_id", "email", F.col("created_at").alias("customer_since")
        ),
    }
    for join_key, dimension in dimensions.items():
        if hot_keys:
            purchases = salted_left_join(
                purchases, dimension, join_key, hot_keys.get(join_key, ())
            )
        else:
            purchases = skew_join(purchases, dimension, join_key, "left")
    return purchases.fillna({"product_category": UNKNOWN_CATEGORY})


def not_stored(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that are not in ``stored``, using null-safe equality on all columns of ``df``.

    If ``df`` is small, a broadcast semi join prefilters ``stored`` to avoid shuffling all of it. Otherwise
    nothing is broadcast, so each task holds only its own partition of either side.
    """
    row_struct = F.struct(*df.columns).alias("_row")
    incoming = df.select(row_struct)
    existing = stored.select(row_struct)
    if is_broadcastable(incoming):
        existing = existing.join(F.broadcast(incoming), "_row", "left_semi")
    return incoming.join(existing.hint("merge"), "_row", "left_anti").select("_row.*")


def find_orphans(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Return the rows of ``child`` whose non-null foreign key has no match in ``parent``."""
    return child.filter(F.col(on).isNotNull()).join(parent.select(on), on, "left_anti")


def find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per foreign key relation and orphaned record in the operational tables."""
    violations = [
        find_orphans(tables[child], tables[parent], PRIMARY_KEYS[parent]).select(
            F.lit(relation).alias("relation"),
            F.col(PRIMARY_KEYS[child]).alias("child_key"),
            F.col(PRIMARY_KEYS[parent]).cast("string").alias("missing_key"),
        )
        for relation, (child, parent) in FOREIGN_KEYS.items()
    ]
    return reduce(DataFrame.union, violations)
