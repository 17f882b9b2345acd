"""DuckDB SQL equivalents of the queries in ``topic``."""

from tillhouse.queries.common_sql import (
    DECODED_CTE,
    IS_VALID_PURCHASE,
    PRODUCTS_CTE,
    PURCHASE_COLUMNS,
    STAGED_CTE,
    STREAMED_CTE,
)

DECODE_PURCHASES = f"WITH {DECODED_CTE} SELECT * EXCLUDE (broker_ts) FROM decoded"

LAND_PURCHASE_STREAM = f"""
WITH {DECODED_CTE}, {STREAMED_CTE} SELECT msg_offset, {PURCHASE_COLUMNS}, purchased_at::DATE AS purchase_date FROM streamed
"""

LATE_PURCHASE_AUDIT = f"""
WITH {DECODED_CTE}, {STREAMED_CTE},
marked AS (
    SELECT msg_offset, event_time,
           max(event_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM streamed
)
SELECT msg_offset, event_time, high_mark, (epoch_us(high_mark) - epoch_us(event_time)) // 1000000 AS seconds_behind,
       (count(*) FILTER (
           time_bucket(INTERVAL 10 MINUTE, event_time) + to_minutes(10 * step) <= high_mark - INTERVAL 10 MINUTE
       ))::INTEGER AS closed_windows
FROM marked, range(1, 7) steps(step) WHERE event_time < high_mark - INTERVAL 10 MINUTE GROUP BY 1, 2, 3
"""

RECONCILE_LEDGER_WITH_TOPIC = f"""
WITH {DECODED_CTE}, {STREAMED_CTE},
sent AS (
    SELECT *, count(*) OVER (PARTITION BY purchase_id) AS copies FROM streamed WHERE purchase_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY msg_offset) = 1
),
marked AS (SELECT purchase_id, count(*) AS marks FROM decoded WHERE kind = 'delete' GROUP BY ALL)
SELECT purchase_id,
       CASE WHEN marks > 0 AND l.purchase_id IS NULL THEN 'cancelled' WHEN marks > 0 THEN 'cancelled_but_stored'
            WHEN copies IS NULL THEN 'not_published' WHEN l.purchase_id IS NULL THEN 'not_stored'
            WHEN (l.customer_id, l.product_id, l.seller_id, l.quantity, l.price_at_time, l.purchased_at::TIMESTAMP)
                IS DISTINCT FROM (s.customer_id, s.product_id, s.seller_id, s.quantity, s.price_at_time, s.purchased_at)
                THEN 'differs'
            ELSE 'matches' END AS status,
       coalesce(copies, 0) AS messages, coalesce(marks, 0) AS markers
FROM db_purchases l FULL JOIN sent s USING (purchase_id) LEFT JOIN marked USING (purchase_id)
"""

ENRICH_PURCHASES = f"""
WITH {DECODED_CTE}, {STREAMED_CTE}, {PRODUCTS_CTE},
customers AS (
    FROM customer_snapshots QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_ts DESC) = 1
)
SELECT msg_offset, customer_id, product_id, quantity, price_at_time, event_time AS purchased_at,
       streamed.purchased_at IS NULL AS time_filled, product_name, coalesce(category, 'Unknown') AS product_category,
       email, created_at::TIMESTAMP AS customer_since
FROM streamed LEFT JOIN products USING (product_id) LEFT JOIN customers USING (customer_id)
"""

# A backlog processed in a single micro-batch has no late-arriving purchases.
STREAM_CATEGORY_SALES = f"""
SELECT product_category, time_bucket(INTERVAL 10 MINUTE, purchased_at) - to_minutes(10 * step) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS cnt, sum(price_at_time) AS total_amount
FROM ({ENRICH_PURCHASES}), range(6) steps(step) GROUP BY 1, 2
"""

STREAM_DEDUP_PURCHASES = f"""
WITH {DECODED_CTE}, {STREAMED_CTE}
SELECT msg_offset, {PURCHASE_COLUMNS} FROM streamed WHERE purchase_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY msg_offset) = 1
UNION ALL SELECT min(msg_offset), {PURCHASE_COLUMNS} FROM streamed WHERE purchase_id IS NULL GROUP BY ALL
"""

STREAM_NET_SALES = f"""
WITH {DECODED_CTE}, {STREAMED_CTE},
counted AS (
    SELECT event_time, price_at_time * quantity AS paid,
           EXISTS (FROM decoded m WHERE m.kind = 'delete' AND m.purchase_id = s.purchase_id) AS marked
    FROM streamed s QUALIFY purchase_id IS NULL OR row_number() OVER (PARTITION BY purchase_id ORDER BY msg_offset) = 1
)
SELECT event_time::DATE AS purchase_date, count(*) AS purchases, count(*) FILTER (marked) AS cancelled,
       coalesce(sum(paid), 0) AS gross_revenue, coalesce(sum(paid) FILTER (NOT marked), 0) AS net_revenue
FROM counted GROUP BY 1
"""

STREAM_CUSTOMER_RFM = f"""
WITH {STAGED_CTE}, {DECODED_CTE}, {STREAMED_CTE}, {PRODUCTS_CTE}
SELECT customer_id, max(purchased_at) AS last_purchase, count(*) AS frequency, sum(price_at_time) AS monetary,
       (DATE '2025-03-08' - max(purchased_at)::DATE)::INTEGER AS recency
FROM (FROM staged UNION SELECT {PURCHASE_COLUMNS} FROM streamed) JOIN products USING (product_id)
WHERE {IS_VALID_PURCHASE} GROUP BY customer_id
"""

STREAM_CUSTOMER_SESSIONS = f"""
WITH {DECODED_CTE}, {STREAMED_CTE},
gaps AS (
    SELECT *, event_time - INTERVAL 30 MINUTE
              > lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) AS opens
    FROM streamed WHERE customer_id IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_time) AS nth FROM gaps)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS purchases,
       sum(price_at_time * quantity) AS revenue
FROM numbered GROUP BY customer_id, nth
"""
