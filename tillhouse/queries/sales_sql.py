"""DuckDB SQL equivalents of the reports in ``sales``."""

from tillhouse.queries.common_sql import (
    CATEGORISED_CTE,
    IS_VALID_PURCHASE,
    PRODUCTS_CTE,
    PURCHASE_COLUMNS,
    PURCHASES_CTE,
    STAGED_CTE,
)

STATISTICS = """count(*) AS total_purchases, sum(quantity)::BIGINT AS total_items,
       sum(price_at_time * quantity) AS total_revenue, avg(price_at_time) AS avg_price"""

CATEGORY_SALES = f"""
WITH {PURCHASES_CTE}, {PRODUCTS_CTE}
SELECT category, sum(price_at_time) AS total_revenue, count(*) AS total_sales
FROM purchases JOIN products USING (product_id) GROUP BY ALL
"""

WEIGHTED_CATEGORY_SALES = f"""
WITH {PURCHASES_CTE}, {PRODUCTS_CTE}
SELECT category, sum(paid) AS total_revenue, count(*) AS total_sales
FROM purchases JOIN products USING (product_id) GROUP BY ALL
"""

CUSTOMER_RFM = f"""
WITH {PURCHASES_CTE}, {PRODUCTS_CTE}
SELECT customer_id, max(purchased_at) AS last_purchase, count(*) AS frequency, sum(price_at_time) AS monetary,
       (DATE '2025-03-08' - max(purchase_date))::INTEGER AS recency
FROM purchases JOIN products USING (product_id) GROUP BY customer_id
"""

TOP_PRODUCTS = f"""
WITH {PURCHASES_CTE}, {PRODUCTS_CTE}
SELECT product_id, count(*) AS purchase_count, sum(price_at_time) AS revenue,
       row_number() OVER (ORDER BY round(revenue, 2) DESC NULLS LAST, product_id) AS revenue_rank
FROM purchases JOIN products USING (product_id) GROUP BY product_id
"""

DAILY_PURCHASE_STATS = f"SELECT purchased_at::DATE AS purchase_date, {STATISTICS} FROM stage_purchases GROUP BY ALL"

MONTHLY_PURCHASE_STATS = f"""
SELECT strftime(purchased_at, '%Y-%m') AS purchase_month, {STATISTICS} FROM stage_purchases GROUP BY ALL
"""

CURATION_LOSS_REPORT = f"""
WITH {STAGED_CTE}, {PRODUCTS_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY {PURCHASE_COLUMNS}) AS nth FROM staged)
SELECT strftime(purchased_at, '%Y-%m') AS purchase_month,
       CASE WHEN nth > 1 THEN 'repeat' WHEN purchased_at IS NULL THEN 'no_time'
            WHEN customer_id IS NULL THEN 'no_customer' WHEN product_id IS NULL THEN 'no_product'
            WHEN category IS NULL THEN 'unknown_product' ELSE 'reported' END AS outcome,
       count(*) AS row_count, sum(price_at_time * quantity) AS revenue
FROM numbered LEFT JOIN products USING (product_id) GROUP BY ALL
"""

CATEGORY_MONTH_TOTALS = f"""
WITH {CATEGORISED_CTE}
SELECT ['category_month', 'category', 'month', 'total'][grouping(category, purchase_month) + 1] AS grain,
       category, purchase_month, count(*) AS purchases, count(DISTINCT customer_id) AS buyers,
       sum(quantity)::BIGINT AS items, sum(price_at_time) AS unit_revenue, sum(paid) AS revenue
FROM categorised GROUP BY CUBE (category, purchase_month) HAVING count(*) > 0
"""

SELLER_MONTHLY_SALES = f"""
WITH {PURCHASES_CTE},
statements AS (
    SELECT seller_id, purchase_month, count(*) AS purchases, count(DISTINCT customer_id) AS buyers,
           sum(quantity)::BIGINT AS items, sum(paid) AS revenue,
           strftime(min(purchase_date) - INTERVAL 1 MONTH, '%Y-%m') AS month_before
    FROM purchases WHERE seller_id IS NOT NULL GROUP BY seller_id, purchase_month
)
SELECT s.seller_id, s.purchase_month, db_sellers.name AS seller_name, s.purchases, s.buyers, s.items, s.revenue,
       earlier.revenue AS previous_revenue
FROM statements s
LEFT JOIN statements earlier ON earlier.seller_id = s.seller_id AND earlier.purchase_month = s.month_before
LEFT JOIN db_sellers ON db_sellers.seller_id = s.seller_id
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {PURCHASES_CTE}, {PRODUCTS_CTE}
SELECT category, purchase_month,
       row_number() OVER (
           PARTITION BY category, purchase_month ORDER BY round(sum(paid), 2) DESC NULLS LAST, product_id
       )::INTEGER AS revenue_rank,
       product_id, product_name, count(*) AS purchase_count, sum(paid) AS revenue
FROM purchases JOIN products USING (product_id)
GROUP BY category, purchase_month, product_id, product_name QUALIFY revenue_rank <= 5
"""

STOCK_COVER = f"""
WITH {PURCHASES_CTE}
SELECT product_id, stock,
       coalesce(sum(quantity) FILTER (purchase_month = '2025-02'), 0)::BIGINT AS units_28d,
       max(purchased_at) AS last_sold, 28 * stock::DOUBLE / nullif(units_28d, 0) AS days_of_cover
FROM db_products LEFT JOIN (FROM purchases WHERE quantity > 0) USING (product_id) GROUP BY product_id, stock
"""

DAILY_SALES_ANOMALIES = f"""
WITH {CATEGORISED_CTE},
counts AS (SELECT category, purchase_date, count(*) AS n FROM categorised GROUP BY ALL),
calendar AS (
    SELECT category,
           unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS purchase_date
    FROM counts GROUP BY category
),
compared AS (
    SELECT category, purchase_date, coalesce(n, 0) AS purchases,
           list(coalesce(n, 0)) OVER (
               PARTITION BY category ORDER BY purchase_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS earlier
    FROM calendar LEFT JOIN counts USING (category, purchase_date)
)
SELECT category, purchase_date, purchases, list_avg(earlier) AS expected, list_stddev_samp(earlier) AS spread,
       (purchases - expected) / nullif(spread, 0) AS z_score,
       coalesce(round(abs(z_score), 6) >= 3, false) AS is_anomaly
FROM compared WHERE len(earlier) = 28
"""

_LISTINGS = """
listings AS (
    SELECT product_id, product_name, category, price, snapshot_ts::TIMESTAMP AS valid_from
    FROM product_snapshots WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, snapshot_ts
        ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) = 1
)"""

PRODUCT_HISTORY = f"""
WITH {_LISTINGS},
starts AS (
    FROM listings WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR product_name IS DISTINCT FROM lag(product_name) OVER w
         OR category IS DISTINCT FROM lag(category) OVER w OR price IS DISTINCT FROM lag(price) OVER w
)
SELECT product_id, (row_number() OVER w)::INTEGER AS version, product_name, category, price, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
"""

DISCOUNT_BY_CATEGORY = f"""
WITH {PURCHASES_CTE}, {_LISTINGS}
SELECT coalesce(category, 'Unknown') AS category, purchase_month, count(*) AS purchases,
       count(*) FILTER (price_at_time < price) AS discounted, sum(paid) AS paid_revenue,
       sum(price * quantity) AS list_revenue, paid_revenue / list_revenue AS paid_share
FROM purchases p ASOF JOIN listings l ON p.product_id = l.product_id AND p.purchased_at >= l.valid_from
WHERE quantity > 0 AND price_at_time > 0 AND price > 0 GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH items AS (SELECT DISTINCT customer_id, purchased_at, product_id FROM stage_purchases WHERE {IS_VALID_PURCHASE}),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS checkouts FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.checkouts AS checkouts_a, b.checkouts AS checkouts_b, count(*) / a.checkouts AS confidence,
       count(*) * (SELECT count(DISTINCT (customer_id, purchased_at)) FROM items) / a.checkouts / b.checkouts AS lift
FROM counted a JOIN counted b USING (customer_id, purchased_at)
WHERE a.product_id < b.product_id GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
"""

MONTHLY_PURCHASE_FREQUENCY = f"""
WITH {PURCHASES_CTE},
buyers AS (SELECT purchase_month, customer_id, count(*) AS purchases_per_customer FROM purchases GROUP BY ALL)
SELECT purchase_month, purchases_per_customer, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY purchase_month) AS customer_share
FROM buyers GROUP BY 1, 2
"""

COHORT_RETENTION = f"""
WITH {PURCHASES_CTE},
cohorts AS (
    SELECT customer_id, min(purchase_date) AS first_day, min(purchase_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(purchase_month)) AS cohort_size
    FROM purchases GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', first_day, purchase_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
       sum(paid) AS revenue
FROM purchases JOIN cohorts USING (customer_id) GROUP BY 1, 2, 4
"""

RFM_SEGMENTS = f"""
SELECT *, concat(r_score, f_score, m_score) AS segment FROM (
    SELECT customer_id,
           (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
    FROM (SELECT *, coalesce(round(monetary, 2), 0) AS spend FROM ({CUSTOMER_RFM}))
)
"""

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE accounts AS (
    SELECT customer_id, email, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM (FROM customer_snapshots UNION ALL BY NAME FROM db_customers)
),
contacts AS (
    SELECT customer_id, 'e' || email AS contact FROM accounts WHERE email <> ''
    UNION SELECT customer_id, 'p' || digits FROM accounts WHERE length(digits) >= 7 AND digits NOT LIKE '%0000000'
),
spokes AS (SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b FROM contacts),
links AS (FROM spokes WHERE a <> b UNION SELECT b, a FROM spokes WHERE a <> b),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM accounts WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION SELECT b, origin FROM reached JOIN links ON a = customer_id
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id
"""
