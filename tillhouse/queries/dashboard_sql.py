"""DuckDB SQL equivalents of the ``dashboard`` queries."""

from tillhouse.queries.common_sql import PRODUCTS_CTE, STAGED_CTE

_VERSIONS = """
versions AS (
    SELECT * REPLACE (window_start::TIMESTAMP AS window_start, window_end::TIMESTAMP AS window_end,
                      processed_at::TIMESTAMP AS processed_at)
    FROM window_rows
)"""

_WINDOWS = f"""{_VERSIONS},
windows AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY product_category, window_start ORDER BY processed_at DESC) = 1
)"""

SLIDING_CATEGORY_SALES = f"""
WITH {STAGED_CTE}, {PRODUCTS_CTE}
SELECT coalesce(category, 'Unknown') AS product_category,
       time_bucket(INTERVAL 10 MINUTE, purchased_at) - to_minutes(10 * step) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS cnt, sum(price_at_time) AS total_amount, sum(quantity)::BIGINT AS total_quantity
FROM staged LEFT JOIN products USING (product_id), range(6) steps(step)
WHERE purchased_at IS NOT NULL GROUP BY 1, 2
"""

LATEST_WINDOW_ROWS = f"""
WITH {_WINDOWS}
FROM windows JOIN (
    SELECT product_category, window_start, count(DISTINCT processed_at) AS versions FROM versions GROUP BY ALL
) USING (product_category, window_start)
"""

APPLY_RETENTION = f"""
WITH {_VERSIONS}
SELECT *, window_start::DATE AS window_date FROM versions WHERE window_end + INTERVAL 30 DAY > TIMESTAMP '2025-03-08'
"""

LOAD_WINDOWS_WITH_QUARANTINE = f"""
WITH {_VERSIONS},
decided AS (
    SELECT *, CASE WHEN total_amount IS NULL THEN 'null_amount' WHEN cnt < 0 THEN 'negative_count'
                   WHEN least(window_start, window_end) < TIMESTAMP '1970-01-01'
                     OR greatest(window_start, window_end) >= TIMESTAMP '2106-01-01' THEN 'time_out_of_range'
              END AS reason
    FROM versions
)
SELECT product_category, window_start, window_end, cnt, total_amount,
       CASE WHEN reason IS NULL THEN 'table' ELSE 'quarantine' END AS destination, reason
FROM decided
"""

TOP_CATEGORIES = f"""
WITH {_WINDOWS}
SELECT product_category, sum(cnt)::BIGINT AS total_cnt,
       row_number() OVER (ORDER BY total_cnt DESC, product_category)::INTEGER AS category_rank
FROM windows GROUP BY product_category QUALIFY category_rank <= 5
"""

HOURLY_SALES_PATTERNS = f"""
WITH {_WINDOWS}
SELECT hour(window_start)::INTEGER AS hour_of_day, product_category, avg(total_amount) AS avg_sales,
       sum(cnt)::BIGINT AS total_cnt
FROM windows GROUP BY ALL
"""

ALIGNED_HOURLY_SALES = f"""
WITH {_WINDOWS}
SELECT hour(window_start)::INTEGER AS hour_of_day, product_category, avg(total_amount) AS avg_sales,
       sum(cnt)::BIGINT AS total_cnt
FROM windows WHERE epoch_us(window_start) % 3600000000 = 0 GROUP BY ALL
"""

WEEKLY_SALES_PATTERNS = f"""
WITH {_WINDOWS}
SELECT isodow(window_start)::INTEGER AS day_of_week, product_category, avg(total_amount) AS avg_sales,
       sum(cnt)::BIGINT AS total_cnt
FROM windows GROUP BY ALL
"""

MONTHLY_SALES_TRENDS = f"""
WITH {_WINDOWS}
SELECT strftime(window_start, '%Y-%m') AS year_month, product_category, sum(total_amount) AS total_amount,
       sum(cnt)::BIGINT AS total_cnt, sum(total_amount) FILTER (aligned) AS aligned_amount,
       coalesce(sum(cnt) FILTER (aligned), 0)::BIGINT AS aligned_cnt
FROM (SELECT *, epoch_us(window_start) % 3600000000 = 0 AS aligned FROM windows) GROUP BY 1, 2
"""

CATEGORY_ACTIVITY = f"""
WITH {_WINDOWS}
SELECT *, row_number() OVER (ORDER BY round(total_amount, 2) DESC NULLS LAST, product_category)::INTEGER AS amount_rank
FROM (
    SELECT product_category, count(*) AS records, sum(cnt)::BIGINT AS total_purchases, sum(total_amount) AS total_amount
    FROM windows GROUP BY ALL
)
"""

RECENT_ACTIVITY = f"""
WITH {_WINDOWS}
SELECT date_trunc('hour', window_start) AS hour_start, sum(cnt)::BIGINT AS purchases, sum(total_amount) AS amount,
       row_number() OVER (ORDER BY hour_start DESC) <= 5 AS in_last_five
FROM windows WHERE window_start >= TIMESTAMP '2025-03-07' GROUP BY 1
"""

REFRESH_ROLLUPS = f"""
SELECT 'top' AS rollup_name, category_rank::VARCHAR AS bucket, product_category, total_cnt, NULL::DOUBLE AS amount
FROM ({TOP_CATEGORIES})
UNION ALL SELECT 'hourly', hour_of_day::VARCHAR, product_category, total_cnt, avg_sales FROM ({HOURLY_SALES_PATTERNS})
UNION ALL SELECT 'weekly', day_of_week::VARCHAR, product_category, total_cnt, avg_sales FROM ({WEEKLY_SALES_PATTERNS})
UNION ALL SELECT 'monthly', year_month, product_category, total_cnt, total_amount FROM ({MONTHLY_SALES_TRENDS})
"""

EXPIRE_ROLLUPS = f"""
WITH {_WINDOWS},
updates AS (
    SELECT unnest(['top', 'hourly', 'weekly', 'monthly']) AS rollup_name, product_category, processed_at,
           unnest([NULL, hour(window_start)::VARCHAR, isodow(window_start)::VARCHAR, strftime(window_start, '%Y-%m')])
               AS covered
    FROM windows
),
stamped AS (
    SELECT rollup_name, bucket, product_category, total_cnt, amount, max(processed_at) AS updated_at
    FROM ({REFRESH_ROLLUPS}) JOIN updates USING (rollup_name, product_category)
    WHERE coalesce(covered, bucket) = bucket GROUP BY ALL
)
FROM (VALUES (TIMESTAMP '2025-03-08'), (TIMESTAMP '2025-06-05 12:00'), (TIMESTAMP '2026-02-15')) clocks(as_of), stamped
WHERE updated_at + to_days(if(rollup_name = 'monthly', 365, 90)) > as_of
"""
