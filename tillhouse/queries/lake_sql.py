"""DuckDB SQL equivalents of the ``lake`` queries."""

from tillhouse.queries.common_sql import (
    DECODED_CTE,
    IS_VALID_PURCHASE,
    PRODUCTS_CTE,
    PURCHASE_COLUMNS,
    PURCHASES_CTE,
    STAGED_CTE,
    STREAMED_CTE,
    latest_products_sql,
)
from tillhouse.queries.operations_sql import (
    BULK_LOAD_CUSTOMERS,
    BULK_LOAD_PRODUCTS,
    BULK_PUBLISH_PURCHASES,
    PROCESS_PURCHASE_REQUESTS,
)
from tillhouse.queries.sales_sql import (
    CATEGORY_SALES,
    CUSTOMER_RFM,
    STATISTICS,
    TOP_PRODUCTS,
)

_LATEST_SNAPSHOT = "(FROM product_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM product_snapshots))"
_OLDER_SNAPSHOTS = "(FROM product_snapshots WHERE snapshot_ts < (SELECT max(snapshot_ts) FROM product_snapshots))"

DAILY_ETL_JOB = f"""
WITH {STAGED_CTE}, {DECODED_CTE}, {STREAMED_CTE}
SELECT purchased_at::DATE AS purchase_date, {STATISTICS}, count(*) AS fact_rows
FROM (FROM staged UNION ALL SELECT {PURCHASE_COLUMNS} FROM streamed) GROUP BY ALL
"""

INITIAL_LOAD_JOB = f"""
WITH {DECODED_CTE}, {STREAMED_CTE}
SELECT category, count(*) AS total_sales, sum(price_at_time) AS total_revenue
FROM (SELECT DISTINCT {PURCHASE_COLUMNS} FROM streamed WHERE {IS_VALID_PURCHASE})
JOIN ({latest_products_sql(_LATEST_SNAPSHOT)}) USING (product_id) GROUP BY ALL
"""

CURATE_PRODUCTS = latest_products_sql("product_snapshots")

CURATE_CUSTOMERS = """
SELECT customer_id, first_name, last_name, email, phone, created_at::TIMESTAMP AS created_at,
       date_trunc('month', created_at)::DATE AS created_month
FROM customer_snapshots QUALIFY row_number() OVER (PARTITION BY email ORDER BY snapshot_ts DESC, customer_id DESC) = 1
"""

CURATE_PURCHASES = (
    f"WITH {PURCHASES_CTE} SELECT {PURCHASE_COLUMNS}, purchase_date FROM purchases"
)

DAILY_CURATION_JOB = f"""
SELECT 'products' AS table_name, count(*) AS row_count, sum(price) AS amount FROM ({CURATE_PRODUCTS})
UNION ALL SELECT 'customers', count(*), NULL FROM ({CURATE_CUSTOMERS})
UNION ALL SELECT 'purchases', count(*), sum(price_at_time) FROM ({CURATE_PURCHASES})
UNION ALL SELECT 'category_sales', count(*), sum(total_revenue) FROM ({CATEGORY_SALES})
UNION ALL SELECT 'customer_rfm', count(*), sum(monetary) FROM ({CUSTOMER_RFM})
UNION ALL SELECT 'top_products', count(*), sum(revenue) FROM ({TOP_PRODUCTS})
"""

DAILY_REPORTS_JOB = """
WITH totals AS (
    SELECT count(DISTINCT [purchased_at::DATE]) AS day_count,
           count(DISTINCT [strftime(purchased_at, '%Y-%m')]) AS month_count,
           count(*) AS purchases, sum(price_at_time * quantity) AS revenue
    FROM stage_purchases HAVING count(*) > 0
),
runs AS (SELECT *, unnest([DATE '2025-03-07', DATE '2025-03-08']) AS run_date FROM totals)
SELECT 'daily_purchase_stats' AS table_name, run_date, day_count AS row_count, purchases, revenue FROM runs
UNION ALL SELECT 'monthly_purchase_stats', run_date, month_count, purchases, revenue FROM runs
UNION ALL SELECT 'purchase_product_facts', DATE '2025-03-08', purchases, purchases, revenue FROM totals
"""

SNAPSHOT_CUSTOMERS = """
SELECT year(snapshot_ts)::INTEGER AS export_year, month(snapshot_ts)::INTEGER AS export_month, * FROM (
    SELECT * REPLACE (date_trunc('millisecond', created_at::TIMESTAMP) AS created_at),
           unnest([TIMESTAMP '2025-02-28 02:00:00', TIMESTAMP '2025-03-08 02:00:00']) AS snapshot_ts
    FROM db_customers
)
"""

LAND_PRODUCTS = """
SELECT snapshot_name, count(*) AS row_count, count(DISTINCT product_id) AS product_count,
       sum(stock_quantity)::BIGINT AS stock_total
FROM (
    SELECT *, strftime(snapshot_ts, 'products_%Y%m%d_%H%M') AS snapshot_name FROM product_snapshots
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY snapshot_name)
) GROUP BY ALL
"""

MERGE_NEW_PURCHASES = f"""
WITH {STAGED_CTE}, {DECODED_CTE}, {STREAMED_CTE}
SELECT *, purchased_at::DATE AS purchase_date
FROM (FROM staged UNION SELECT {PURCHASE_COLUMNS} FROM streamed)
ANTI JOIN (SELECT purchase_id FROM decoded WHERE kind = 'delete') USING (purchase_id)
WHERE {IS_VALID_PURCHASE}
"""

PURCHASE_PRODUCT_FACTS = f"""
WITH {STAGED_CTE}, {PRODUCTS_CTE}
SELECT *, purchased_at::DATE AS purchase_date, year(purchased_at)::INTEGER AS purchase_year,
       month(purchased_at)::INTEGER AS purchase_month, day(purchased_at)::INTEGER AS purchase_day
FROM staged LEFT JOIN products USING (product_id)
"""

OVERWRITE_PRODUCT_PARTITIONS = f"""
SELECT category, product_id, product_name, price, stock_quantity, load_number FROM (
    SELECT *, 1 AS load_number FROM ({latest_products_sql(_OLDER_SNAPSHOTS)})
    UNION ALL SELECT *, 2 FROM ({latest_products_sql(_LATEST_SNAPSHOT)})
) QUALIFY load_number = max(load_number) OVER (PARTITION BY category)
"""

ERASE_DELETED_CUSTOMERS = """
SELECT customer_id, max(snapshot_ts)::TIMESTAMP AS last_exported, count(*) AS snapshot_rows_removed,
       (SELECT count(*) FROM stage_purchases p WHERE p.customer_id = s.customer_id) AS purchases_detached,
       0::BIGINT AS references_left
FROM customer_snapshots s ANTI JOIN db_customers USING (customer_id) GROUP BY customer_id
"""

REQUESTS_TO_REPORTS_JOB = f"""
WITH {PRODUCTS_CTE},
offered AS (
    SELECT product_id, category, price FROM products
    UNION ALL SELECT product_id, category, price FROM ({BULK_LOAD_PRODUCTS})
),
people AS (
    SELECT created_at::TIMESTAMP AS created_at FROM db_customers
    UNION ALL SELECT created_at FROM ({BULK_LOAD_CUSTOMERS}) WHERE status = 'inserted'
),
sold AS (
    SELECT product_id, quantity, outcome.price_at_time, outcome.purchased_at
    FROM ({PROCESS_PURCHASE_REQUESTS}) outcome JOIN purchase_requests USING (seq) WHERE status = 'accepted'
    UNION ALL
    SELECT product_id, quantity, price_at_time, purchased_at FROM (SELECT DISTINCT * FROM ({BULK_PUBLISH_PURCHASES}))
)
SELECT 'products' AS table_name, category AS bucket, count(*) AS row_count, sum(price) AS amount FROM offered GROUP BY 2
UNION ALL SELECT 'customers', strftime(created_at, '%Y-%m'), count(*), NULL FROM people GROUP BY 2
UNION ALL
SELECT 'purchases', strftime(purchased_at, '%Y-%m-%d'), count(*), sum(price_at_time * quantity) FROM sold GROUP BY 2
UNION ALL
SELECT 'category_sales', category, count(*), sum(price_at_time) FROM sold JOIN offered USING (product_id) GROUP BY 2
"""
