"""Common table expressions shared by the DuckDB statements. They assume the time zone is UTC."""

from __future__ import annotations

PURCHASE_COLUMNS = "purchase_id, customer_id, product_id, seller_id, quantity, price_at_time, purchased_at"
IS_VALID_PURCHASE = (
    "customer_id IS NOT NULL AND product_id IS NOT NULL AND purchased_at IS NOT NULL"
)
EMAIL_PATTERN = r"'[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+'"
DATE_TIME_PATTERN = r"'\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?'"


def latest_products_sql(snapshot_table: str) -> str:
    """Return SQL that selects the latest record per product, then drops those missing required fields."""
    return f"""
    SELECT * EXCLUDE (snapshot_ts) FROM (
        FROM {snapshot_table}
        QUALIFY row_number() OVER (
            PARTITION BY product_id
            ORDER BY snapshot_ts DESC, product_name DESC NULLS LAST, category DESC NULLS LAST,
                     price DESC NULLS LAST, stock_quantity DESC NULLS LAST) = 1
    ) WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    """


def json_object(text: str) -> str:
    """Return SQL that casts ``text`` to JSON, yielding null unless it is a well-formed object."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN {text}::JSON END"


def json_field(name: str, sql_type: str, *json_types: str) -> str:
    """Return SQL that extracts a ``doc`` field as ``sql_type``, yielding null unless its type is in ``json_types``."""
    return f"CASE WHEN json_type(doc, '{name}') IN {list(json_types)} THEN try_cast(doc ->> '{name}' AS {sql_type}) END"


def json_text(name: str) -> str:
    """Return SQL that extracts a string field from the ``doc`` column."""
    return json_field(name, "VARCHAR", "VARCHAR")


def json_integer(name: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that extracts an integer field from the ``doc`` column."""
    return json_field(name, sql_type, "BIGINT", "UBIGINT")


def json_number(name: str) -> str:
    """Return SQL that extracts a numeric field from the ``doc`` column."""
    return json_field(name, "DOUBLE", "BIGINT", "UBIGINT", "DOUBLE")


def json_time(name: str) -> str:
    """Return SQL that parses an ISO 8601 field of the ``doc`` column as a timestamp."""
    field_expr = f"doc ->> '{name}'"
    return f"CASE WHEN regexp_full_match({field_expr}, {DATE_TIME_PATTERN}) THEN try_cast({field_expr} AS TIMESTAMPTZ)::TIMESTAMP END"


PRODUCTS_CTE = f"products AS ({latest_products_sql('product_snapshots')})"

STAGED_CTE = "staged AS (SELECT * REPLACE (purchased_at::TIMESTAMP AS purchased_at) FROM stage_purchases)"

PURCHASES_CTE = f"""{STAGED_CTE},
purchases AS (
    SELECT DISTINCT *, purchased_at::DATE AS purchase_date, strftime(purchased_at, '%Y-%m') AS purchase_month,
           price_at_time * quantity AS paid
    FROM staged WHERE {IS_VALID_PURCHASE}
)"""

CATEGORISED_CTE = f"""{PURCHASES_CTE}, {PRODUCTS_CTE},
categorised AS (
    SELECT purchases.*, coalesce(category, 'Unknown') AS category FROM purchases LEFT JOIN products USING (product_id)
)"""

DECODED_CTE = f"""
parsed_messages AS (
    SELECT msg_offset, broker_ts::TIMESTAMP AS broker_ts, {json_object("payload")} AS doc FROM purchase_messages
),
classified AS (
    SELECT msg_offset, broker_ts,
           CASE WHEN doc IS NULL THEN 'corrupt'
                WHEN {json_field("deleted", "BOOLEAN", "BOOLEAN")} THEN 'delete' ELSE 'purchase' END AS kind,
           {json_field("id", "VARCHAR", "VARCHAR", "BIGINT", "UBIGINT")} AS purchase_id,
           CASE WHEN kind = 'purchase' THEN doc END AS doc
    FROM parsed_messages
),
decoded AS (
    SELECT msg_offset, broker_ts, kind, purchase_id, {json_integer("customer_id")} AS customer_id,
           {json_field("product_id", "VARCHAR", "VARCHAR", "BIGINT", "UBIGINT")} AS product_id,
           {json_integer("seller_id")} AS seller_id, {json_integer("quantity", "INTEGER")} AS quantity,
           {json_number("price_at_time")} AS price_at_time, {json_time("purchased_at")} AS purchased_at
    FROM classified
)"""

STREAMED_CTE = """
streamed AS (SELECT *, coalesce(purchased_at, broker_ts) AS event_time FROM decoded WHERE kind = 'purchase')"""
