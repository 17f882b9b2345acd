"""DuckDB SQL equivalents of the queries in ``operations``."""

from tillhouse.queries.common_sql import (
    EMAIL_PATTERN,
    PRODUCTS_CTE,
    json_integer,
    json_number,
    json_object,
    json_text,
    json_time,
)

# Entity -> field -> validation predicate. A trailing "?" marks an optional field that may be missing or null.
_VALIDATION_RULES = {
    "customers": {
        "first_name": f"length({json_text('first_name')}) <= 100",
        "last_name": f"length({json_text('last_name')}) <= 100",
        "email": f"length({json_text('email')}) <= 255 AND regexp_full_match(doc ->> 'email', {EMAIL_PATTERN})",
        "phone?": f"length({json_text('phone')}) <= 20",
    },
    "sellers": {
        **{
            name: f"{json_text(name)} IS NOT NULL"
            for name in ("name", "phone", "address")
        },
        "email": f"regexp_full_match({json_text('email')}, {EMAIL_PATTERN})",
    },
    "products": {
        **{
            name: f"{json_text(name)} IS NOT NULL"
            for name in ("name", "description", "category")
        },
        "price": f"{json_number('price')} > 0",
        "stock": f"{json_integer('stock', 'INTEGER')} >= 0",
        "image?": f"{json_text('image')} IS NOT NULL",
    },
    "purchases": {
        **{
            name: f"{json_integer(name)} IS NOT NULL"
            for name in ("customer_id", "seller_id")
        },
        "product_id": f"{json_text('product_id')} IS NOT NULL",
        "quantity": f"{json_integer('quantity', 'INTEGER')} > 0",
        "price_at_time?": f"{json_number('price_at_time')} IS NOT NULL",
        "purchased_at?": f"{json_time('purchased_at')} IS NOT NULL",
    },
}


def _invalid_fields_sql(entity: str, partial: bool = False) -> str:
    field_checks = []
    for field, rule in sorted(_VALIDATION_RULES[entity].items()):
        name = field.rstrip("?")
        is_allowed_null = (
            f"coalesce(json_type(doc, '{name}'), 'NULL') = 'NULL'"
            if partial or field != name
            else "false"
        )
        field_checks.append(
            f"CASE WHEN ({rule}) OR {is_allowed_null} THEN [] ELSE ['{name}'] END"
        )
    return f"CASE WHEN json_type(doc) = 'OBJECT' THEN {' || '.join(field_checks)} ELSE ['body'] END"


def _uuid_sql(namespace: str, *parts: str) -> str:
    digest = f"sha256(concat_ws('/', '{namespace}', {', '.join(parts)}))"
    return f"left({digest}, 32)::UUID::VARCHAR"


_REQUESTS = f"""
requests AS (
    SELECT seq, received_at::TIMESTAMP AS received_at, entity, verb, record_key, {json_object("body")} AS doc
    FROM api_requests
)"""

_VALIDATION_BY_ENTITY = " ".join(
    f"WHEN '{entity}' THEN {_invalid_fields_sql(entity)}"
    for entity in _VALIDATION_RULES
)

_RECORDS = f"""{_REQUESTS},
uploads AS (
    SELECT *, CASE WHEN json_type(doc -> entity) = 'ARRAY' THEN json_extract(doc -> entity, '$[*]') END AS items
    FROM requests WHERE verb = 'bulk' AND entity IN {list(_VALIDATION_RULES)}
),
submitted AS (
    SELECT seq, received_at, entity, verb, 0 AS record_index, doc FROM requests WHERE verb = 'create'
    UNION ALL
    SELECT seq, received_at, entity, verb, generate_subscripts(items, 1)::INTEGER - 1, unnest(items) FROM uploads
),
records AS (
    SELECT *, CASE entity {_VALIDATION_BY_ENTITY} END AS bad_fields
    FROM submitted WHERE entity IN {list(_VALIDATION_RULES)}
),
loaded AS (FROM records WHERE verb = 'bulk' QUALIFY max(len(bad_fields)) OVER (PARTITION BY seq) = 0)"""

VALIDATE_RECORDS = f"""
WITH {_RECORDS} SELECT seq, record_index, entity, len(bad_fields) = 0 AS valid, bad_fields FROM records
"""

LAND_JSON_PRODUCTS = f"""
WITH {_RECORDS}
SELECT seq, record_index, {json_text("name")} AS name, {json_text("description")} AS description,
       {json_text("category")} AS category, {json_number("price")} AS price,
       {json_integer("stock", "INTEGER")} AS stock, {json_text("image")} AS image
FROM records WHERE entity = 'products' AND verb = 'bulk'
"""

_CUSTOMER_LOAD_STATUS = """
admitted AS (
    SELECT *, CASE WHEN (doc ->> 'email') NOT IN (SELECT email FROM db_customers)
                    AND row_number() OVER (PARTITION BY doc ->> 'email' ORDER BY seq, record_index) = 1
                   THEN 'inserted' ELSE 'duplicate_email' END AS status
    FROM loaded WHERE entity = 'customers'
)"""

BULK_LOAD_CUSTOMERS = f"""
WITH {_RECORDS}, {_CUSTOMER_LOAD_STATUS}
SELECT seq, record_index, status,
       CASE WHEN status = 'inserted' THEN row_number() OVER (PARTITION BY status ORDER BY seq, record_index) END
           + (SELECT coalesce(max(customer_id), 0) FROM db_customers) AS customer_id,
       doc ->> 'first_name' AS first_name, doc ->> 'last_name' AS last_name, doc ->> 'email' AS email,
       doc ->> 'phone' AS phone, CASE WHEN status = 'inserted' THEN received_at END AS created_at
FROM admitted
"""

BULK_LOAD_PRODUCTS = f"""
WITH {_RECORDS}
SELECT seq, record_index, {_uuid_sql("uploaded-product", "received_at", "seq", "record_index")} AS product_id,
       doc ->> 'name' AS product_name, doc ->> 'description' AS description, doc ->> 'category' AS category,
       {json_number("price")} AS price, {json_integer("stock", "INTEGER")} AS stock_quantity,
       date_trunc('second', received_at) AS snapshot_ts
FROM loaded WHERE entity = 'products'
"""

BULK_PUBLISH_PURCHASES = f"""
WITH {_RECORDS}
SELECT {json_integer("customer_id")} AS customer_id, doc ->> 'product_id' AS product_id,
       {json_integer("seller_id")} AS seller_id, {json_integer("quantity", "INTEGER")} AS quantity,
       coalesce({json_number("price_at_time")}, 0) AS price_at_time,
       coalesce({json_time("purchased_at")}, received_at) AS purchased_at
FROM loaded WHERE entity = 'purchases'
"""

LOAD_REPORT = f"""
WITH {_RECORDS}, {_CUSTOMER_LOAD_STATUS},
failures AS (
    SELECT seq, record_index, 'Error at index ' || record_index AS message, true AS refuses
    FROM records WHERE len(bad_fields) > 0
    UNION ALL
    SELECT seq, record_index, 'Email already exists: ' || (doc ->> 'email'), false
    FROM admitted WHERE status = 'duplicate_email'
    UNION ALL SELECT seq, 0, 'Malformed body', true FROM uploads WHERE items IS NULL
),
listed AS (
    SELECT seq, list(message ORDER BY record_index) AS errors, bool_or(refuses) AS refused FROM failures GROUP BY seq
)
SELECT seq, entity, CASE WHEN items IS NULL THEN 'malformed' WHEN refused THEN 'refused' ELSE 'loaded' END AS status,
       CASE WHEN refused THEN 0 ELSE len(items) - coalesce(len(errors), 0) END AS success_count,
       coalesce(len(errors), 0) AS error_count, errors
FROM uploads LEFT JOIN listed USING (seq) WHERE entity <> 'sellers'
"""


def _register_accounts_sql(entity: str, key: str, fields: list[str]) -> str:
    return f"""
    WITH {_REQUESTS},
    creates AS (
        SELECT *, len({_invalid_fields_sql(entity)}) = 0 AS valid FROM requests WHERE entity = '{entity}' AND verb = 'create'
    ),
    decided AS (
        SELECT *, CASE WHEN NOT valid THEN 'invalid'
                       WHEN (doc ->> 'email') IN (SELECT email FROM db_{entity}) THEN 'duplicate_email'
                       WHEN seq > min(seq) OVER (PARTITION BY valid, doc ->> 'email') THEN 'duplicate_email'
                       ELSE 'inserted' END AS status
        FROM creates
    ),
    inserted AS (
        SELECT seq, row_number() OVER (ORDER BY seq) + (SELECT coalesce(max({key}), 0) FROM db_{entity}) AS {key},
               {", ".join(f"doc ->> '{name}' AS {name}" for name in fields)}, received_at AS created_at
        FROM decided WHERE status = 'inserted'
    )
    FROM (SELECT seq, status FROM decided) LEFT JOIN inserted USING (seq)
    """


REGISTER_CUSTOMERS = _register_accounts_sql(
    "customers", "customer_id", ["first_name", "last_name", "email", "phone"]
)

REGISTER_SELLERS = _register_accounts_sql(
    "sellers", "seller_id", ["name", "email", "phone", "address"]
)


def _patch_accounts_sql(
    entity: str, key: str, fields: list[str], update_condition: str
) -> str:
    patched_columns = ", ".join(
        f"coalesce(arg_max([doc ->> '{name}'], seq) FILTER (json_type(doc, '{name}') {update_condition}), "
        f"[t.{name}])[1] AS {name}"
        for name in fields
    )
    return f"""
    WITH {_REQUESTS},
    patches AS (FROM requests WHERE entity = '{entity}' AND verb = 'update' AND len({_invalid_fields_sql(entity, True)}) = 0)
    SELECT *, count(email) OVER (PARTITION BY email) > 1 AS email_clash FROM (
        SELECT {key}, {patched_columns}, t.created_at::TIMESTAMP AS created_at, count(seq) AS patches_applied
        FROM db_{entity} t LEFT JOIN patches ON record_key = {key}::VARCHAR
        GROUP BY {key}, t.created_at, {", ".join(f"t.{name}" for name in fields)}
    )
    """


PATCH_CUSTOMERS = _patch_accounts_sql(
    "customers",
    "customer_id",
    ["first_name", "last_name", "email", "phone"],
    "= 'VARCHAR'",
)

PATCH_SELLERS = _patch_accounts_sql(
    "sellers", "seller_id", ["name", "email", "phone", "address"], "IS NOT NULL"
)

_PRODUCT_BODIES = f"""{_REQUESTS},
bodies AS (
    SELECT seq, received_at, verb, record_key, doc ->> 'name' AS name, doc ->> 'description' AS description,
           doc ->> 'category' AS category, {json_number("price")} AS price, {json_integer("stock", "INTEGER")} AS stock,
           doc ->> 'image' AS image
    FROM requests WHERE entity = 'products' AND len({_invalid_fields_sql("products")}) = 0
)"""

REPLACE_PRODUCTS = f"""
WITH {_PRODUCT_BODIES},
states AS (
    SELECT product_id, NULL::BIGINT AS seq, name, description, category, price, stock, image FROM db_products
    UNION ALL SELECT record_key, seq, name, description, category, price, stock, image FROM bodies WHERE verb = 'update'
)
SELECT s.* EXCLUDE (seq), image_url, seller_id, created_at::TIMESTAMP AS created_at,
       count(seq) OVER (PARTITION BY product_id) AS updates_applied
FROM states s JOIN db_products USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC NULLS LAST) = 1
"""

SYNC_PRODUCT_CATALOGUE = f"""
SELECT 'stored:' || product_id AS origin, * EXCLUDE (updates_applied) FROM ({REPLACE_PRODUCTS})
ANTI JOIN api_requests ON entity = 'products' AND verb = 'delete' AND record_key = product_id
UNION ALL (
    WITH {_PRODUCT_BODIES}
    SELECT 'created:' || seq, {_uuid_sql("product", "received_at", "seq")}, name, description, category, price, stock,
           image, NULL, NULL, received_at
    FROM bodies WHERE verb = 'create'
)
"""

_STORED_KEYS = """
stored AS (
    SELECT 'customers' AS entity, customer_id::VARCHAR AS record_key, email AS label, created_at AS recorded_at,
           NULL::DOUBLE AS amount
    FROM db_customers
    UNION ALL SELECT 'sellers', seller_id::VARCHAR, name, created_at, NULL FROM db_sellers
    UNION ALL SELECT 'products', product_id, name, created_at, price FROM db_products
    UNION ALL SELECT 'purchases', purchase_id, product_id, purchase_ts, total_price FROM db_purchases
)"""

LOOKUP_RECORDS = f"""
WITH {_STORED_KEYS}
SELECT seq, entity, record_key, stored.entity IS NOT NULL AS found, label, recorded_at::TIMESTAMP AS recorded_at, amount
FROM api_requests LEFT JOIN stored USING (entity, record_key) WHERE verb = 'get'
"""


def _null_if_deleted_sql(entity: str, key: str) -> str:
    return f"CASE WHEN {key}::VARCHAR NOT IN (SELECT record_key FROM removed WHERE entity = '{entity}') THEN {key} END"


DELETE_RECORDS = f"""
WITH {_STORED_KEYS},
removed AS (
    FROM stored SEMI JOIN (FROM api_requests WHERE verb = 'delete' AND entity <> 'purchases') USING (entity, record_key)
),
links AS (
    SELECT 'purchases' AS entity, purchase_id AS record_key, product_id, customer_id, seller_id FROM db_purchases
    UNION ALL SELECT 'products', product_id, NULL, NULL, seller_id FROM db_products
)
SELECT entity, record_key, {_null_if_deleted_sql("products", "product_id")} AS product_ref,
       {_null_if_deleted_sql("customers", "customer_id")} AS customer_ref,
       {_null_if_deleted_sql("sellers", "seller_id")} AS seller_ref
FROM stored ANTI JOIN removed USING (entity, record_key) LEFT JOIN links USING (entity, record_key)
"""


def _changes(entity: str, key: str, fields: list[str]) -> str:
    changed_fields = " || ".join(
        f"CASE WHEN b.{name} IS DISTINCT FROM a.{name} THEN ['{name}'] ELSE [] END"
        for name in fields
    )
    return f"""
    SELECT '{entity}' AS entity, {key}::VARCHAR AS record_key,
           CASE WHEN b.{key} IS NULL THEN 'create' WHEN a.{key} IS NULL THEN 'delete' ELSE 'update' END AS operation,
           CASE WHEN operation = 'update' THEN {changed_fields} ELSE [] END AS changed_fields
    FROM exported_{entity} b FULL JOIN db_{entity} a USING ({key})
    WHERE operation <> 'update' OR len(changed_fields) > 0
    """


CHANGE_EVENTS = f"""
WITH {PRODUCTS_CTE},
exported_products AS (SELECT *, product_name AS name FROM products),
exported_customers AS (FROM customer_snapshots QUALIFY snapshot_ts = max(snapshot_ts) OVER ())
{_changes("customers", "customer_id", ["email", "first_name", "last_name", "phone"])}
UNION ALL {_changes("products", "product_id", ["category", "name", "price"])}
"""

FIND_ORPHANS = """
FROM (
    SELECT 'purchase_product' AS relation, purchase_id AS child_key, product_id AS missing_key
    FROM db_purchases ANTI JOIN db_products USING (product_id)
    UNION ALL SELECT 'purchase_customer', purchase_id, customer_id::VARCHAR
    FROM db_purchases ANTI JOIN db_customers USING (customer_id)
    UNION ALL SELECT 'purchase_seller', purchase_id, seller_id::VARCHAR
    FROM db_purchases ANTI JOIN db_sellers USING (seller_id)
    UNION ALL SELECT 'product_seller', product_id, seller_id::VARCHAR
    FROM db_products ANTI JOIN db_sellers USING (seller_id)
) WHERE missing_key IS NOT NULL
"""

LIST_PRODUCTS = """
SELECT product_id, name, category, place // 100 + 1 AS page_number, (place % 100 + 1)::INTEGER AS page_position,
       own_place // 100 + 1 AS category_page_number, (own_place % 100 + 1)::INTEGER AS category_page_position
FROM (
    SELECT *, row_number() OVER (ORDER BY product_id) - 1 AS place,
           CASE WHEN category IS NOT NULL THEN row_number() OVER (PARTITION BY category ORDER BY product_id) - 1
           END AS own_place
    FROM db_products
)
"""

LIST_CUSTOMERS = """
SELECT customer_id, email, place // 100 + 1 AS page_number, (place % 100 + 1)::INTEGER AS page_position
FROM (SELECT *, row_number() OVER (ORDER BY customer_id) - 1 AS place FROM db_customers)
"""

LIST_SELLERS = """
SELECT seller_id, name, place // 100 + 1 AS page_number, (place % 100 + 1)::INTEGER AS page_position
FROM (SELECT *, row_number() OVER (ORDER BY seller_id) - 1 AS place FROM db_sellers)
"""

LIST_PURCHASES = " UNION ALL ".join(
    f"""
    SELECT '{filter_kind}' AS filter_kind, purchase_id, customer_id, product_id, total_price,
           row_number() OVER (PARTITION BY {partition_key} ORDER BY purchase_id)::INTEGER AS page_position,
           count(*) OVER (PARTITION BY {partition_key}) AS total_matches
    FROM db_purchases WHERE ({partition_key}) IS NOT NULL QUALIFY page_position <= 100
    """
    for filter_kind, partition_key in {
        "none": "''",
        "customer": "customer_id",
        "product": "product_id",
        "both": "customer_id || '/' || product_id",
    }.items()
)

CANCEL_PURCHASES = """
WITH cancelled AS (
    FROM db_purchases SEMI JOIN api_requests ON entity = 'purchases' AND verb = 'delete' AND record_key = purchase_id
)
SELECT product_id, stock AS stock_before, count(purchase_id) AS cancelled_purchases,
       coalesce(sum(quantity), 0)::BIGINT AS returned_quantity, stock + returned_quantity AS stock_after
FROM db_products LEFT JOIN cancelled USING (product_id) GROUP BY product_id, stock
"""

_STOCK_ALLOCATION = """
queue AS (
    SELECT seq, product_id, quantity, coalesce(stock, 0)::BIGINT AS stock, price,
           r.customer_id IN (SELECT customer_id FROM db_customers) AS has_customer,
           r.seller_id IN (SELECT seller_id FROM db_sellers) AS has_seller,
           row_number() OVER (PARTITION BY product_id ORDER BY seq) AS turn
    FROM purchase_requests r JOIN db_products USING (product_id)
    WHERE quantity >= 1 AND r.customer_id IS NOT NULL AND r.seller_id IS NOT NULL
),
levels(product_id, turn, on_hand) AS (
    SELECT product_id, turn, stock FROM queue WHERE turn = 1
    UNION ALL
    SELECT product_id, turn + 1,
           CASE WHEN has_customer AND has_seller AND quantity <= on_hand THEN on_hand - quantity ELSE on_hand END
    FROM levels JOIN queue USING (product_id, turn)
),
served AS (FROM queue JOIN levels USING (product_id, turn))"""

PROCESS_PURCHASE_REQUESTS = f"""
WITH RECURSIVE {_STOCK_ALLOCATION},
decided AS (
    SELECT seq, r.quantity, on_hand, coalesce(nullif(price_at_time, 0), price) AS unit_price,
           coalesce(purchased_at, received_at)::TIMESTAMP AS moment,
           CASE WHEN r.product_id IS NULL OR customer_id IS NULL OR seller_id IS NULL OR coalesce(r.quantity, 0) < 1
                    THEN 'invalid'
                WHEN on_hand IS NULL THEN 'unknown_product' WHEN on_hand < r.quantity THEN 'out_of_stock'
                WHEN NOT has_customer THEN 'unknown_customer' WHEN NOT has_seller THEN 'unknown_seller'
                ELSE 'accepted' END AS status
    FROM purchase_requests r LEFT JOIN served USING (seq)
)
FROM (SELECT seq, status FROM decided) LEFT JOIN (
    SELECT seq, (on_hand - quantity)::INTEGER AS stock_after, unit_price AS price_at_time,
           unit_price * quantity AS total_price, moment AS purchased_at
    FROM decided WHERE status = 'accepted'
) USING (seq)
"""

STREAM_STOCK_ALLOCATION = f"""
WITH RECURSIVE {_STOCK_ALLOCATION}
SELECT product_id, count(*) FILTER (quantity <= on_hand) AS accepted, count(*) FILTER (quantity > on_hand) AS refused,
       coalesce(sum(quantity) FILTER (quantity <= on_hand), 0)::BIGINT AS units_sold, stock - units_sold AS stock_left,
       min(seq) FILTER (quantity > on_hand) AS first_refused_seq
FROM served WHERE has_customer AND has_seller GROUP BY product_id, stock
"""

PAGE_PURCHASES = """
WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY filter_kind, if(by_customer, customer_id, NULL), if(by_product, product_id, NULL)
               ORDER BY purchase_id) - 1 AS place
    FROM db_purchases, (VALUES ('none', false, false), ('customer', true, false), ('product', false, true),
                               ('both', true, true)) filters(filter_kind, by_customer, by_product)
    WHERE (customer_id IS NOT NULL OR NOT by_customer) AND (product_id IS NOT NULL OR NOT by_product)
)
SELECT filter_kind, page_limit, first_skip + (place - first_skip) // page_limit * page_limit AS page_skip,
       ((place - first_skip) % page_limit + 1)::INTEGER AS page_position, purchase_id, product_id, customer_id,
       seller_id, quantity, total_price, price_at_time, purchase_ts::TIMESTAMP AS purchase_ts,
       purchased_at::TIMESTAMP AS purchased_at
FROM numbered, (VALUES (0, 100), (3, 20)) passes(first_skip, page_limit) WHERE place >= first_skip
"""
