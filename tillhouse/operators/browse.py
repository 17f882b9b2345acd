"""Key lookups and pagination with a stable sort order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import top_per_group, with_row_number
from tillhouse.schemas import PRIMARY_KEYS

PAGE_SIZE = 100

NO_FILTER = {"none": []}
PURCHASE_FILTERS = {
    **NO_FILTER,
    "customer": ["customer_id"],
    "product": ["product_id"],
    "both": ["customer_id", "product_id"],
}

# Maps each entity to the columns used for a record's label, timestamp and amount.
_SUMMARY_COLUMNS = {
    "customers": ("email", "created_at", None),
    "sellers": ("name", "created_at", None),
    "products": ("name", "created_at", "price"),
    "purchases": ("product_id", "purchase_ts", "total_price"),
}


class Paging(NamedTuple):
    """Pagination settings: ``limit`` rows per page, starting at offset ``skip``."""

    skip: int = 0
    limit: int = PAGE_SIZE


def lookup(table: DataFrame, requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``requests`` to ``table`` on ``keys`` and add a ``found`` flag."""
    return requests.join(
        table.withColumn("found", F.lit(True)), list(keys), "left"
    ).fillna({"found": False})


def answer_get_requests(
    requests: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a summary of the requested record for each get request, across all entities."""
    summaries = [
        tables[entity].select(
            F.lit(entity).alias("entity"),
            F.col(PRIMARY_KEYS[entity]).cast("string").alias("record_key"),
            F.col(label_col).alias("label"),
            F.col(time_col).alias("recorded_at"),
            (F.col(amount_col) if amount_col else F.lit(None))
            .cast("double")
            .alias("amount"),
        )
        for entity, (label_col, time_col, amount_col) in _SUMMARY_COLUMNS.items()
    ]
    get_requests = requests.filter(F.col("verb") == "get").select(
        "seq", "entity", "record_key"
    )
    responses = lookup(
        reduce(DataFrame.union, summaries), get_requests, ["entity", "record_key"]
    )
    return responses.select(
        *get_requests.columns, "found", "label", "recorded_at", "amount"
    )


def list_records(
    table: DataFrame,
    key: str,
    filters: Mapping[str, Any] | None = None,
    skip: int = 0,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of rows matching all equality ``filters``, ordered by key. Only ``None`` disables a filter."""
    for name, value in (filters or {}).items():
        if value is not None:
            table = table.filter(F.col(name) == value)
    return table.orderBy(key).offset(skip).limit(limit)


def with_pagination(
    table: DataFrame, key: str, within: str | None = None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add each row's ``page_number`` and ``page_position``, ordered by ``key``.

    If ``within`` is set, rows are paginated separately for each value of that column. The new
    columns are then prefixed with its name, and are null where that column is null.
    """
    numbered = with_row_number(table, "_number", [key], [within] if within else [])
    index = (
        F.when(F.col(within).isNotNull(), F.col("_number") - 1)
        if within
        else F.col("_number") - 1
    )
    prefix = f"{within}_" if within else ""
    return numbered.select(
        *table.columns,
        (F.floor(index / page_size) + 1).alias(f"{prefix}page_number"),
        (index % page_size + 1).cast("int").alias(f"{prefix}page_position"),
    )


def get_first_pages(
    table: DataFrame,
    key: str,
    filters: Mapping[str, Sequence[str]],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the first page and ``total_matches`` of every listing that the named filters can produce."""
    listings = _explode_listings(table, filters)
    totals = listings.groupBy("_listing").agg(F.count("*").alias("total_matches"))
    pages = top_per_group(
        listings, "page_position", page_size, [key], ["_listing"]
    ).join(totals, "_listing")
    return pages.select(
        "_listing.filter_kind", *table.columns, "page_position", "total_matches"
    )


def get_all_pages(
    table: DataFrame,
    key: str,
    filters: Mapping[str, Sequence[str]] = NO_FILTER,
    paging_configs: Sequence[Paging] = (Paging(),),
) -> DataFrame:
    """Return all pages of every listing of the named filters, once for each entry in ``paging_configs``.

    Each output row has its page's ``page_limit`` and ``page_skip``, and a 1-based ``page_position``.
    Row numbers are computed once, by range, regardless of the number of configs and pages.
    """
    if any(paging.skip < 0 or paging.limit < 1 for paging in paging_configs):
        raise ValueError("A page needs a skip of at least 0 and a limit of at least 1")
    numbered = with_row_number(
        _explode_listings(table, filters), "_number", [key], ["_listing"]
    )
    paging_structs = F.array(
        *(
            F.struct(F.lit(skip).cast("long"), F.lit(limit))
            for skip, limit in paging_configs
        )
    )
    index = F.col("_number") - 1
    index_in_page = (index - F.col("_skip")) % F.col("page_limit")
    return (
        numbered.select("*", F.inline(paging_structs).alias("_skip", "page_limit"))
        .filter(index >= F.col("_skip"))
        .select(
            "_listing.filter_kind",
            "page_limit",
            (index - index_in_page).alias("page_skip"),
            (index_in_page + 1).cast("int").alias("page_position"),
            *table.columns,
        )
    )


def _explode_listings(
    table: DataFrame, filters: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Emit each row once per listing it belongs to. A filter is skipped if any of its columns is null."""
    columns = sorted({name for names in filters.values() for name in names})

    def build_listing_key(kind: str, names: Sequence[str]) -> Column:
        values = (
            F.when(F.lit(name in names), F.col(name)).alias(name) for name in columns
        )
        all_non_null = reduce(
            lambda acc, name: acc & F.col(name).isNotNull(), names, F.lit(True)
        )
        return F.when(all_non_null, F.struct(F.lit(kind).alias("filter_kind"), *values))

    listing_keys = F.array(
        *(build_listing_key(kind, names) for kind, names in filters.items())
    )
    return table.withColumn("_listing", F.explode(listing_keys)).filter(
        F.col("_listing").isNotNull()
    )
