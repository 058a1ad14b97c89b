"""Expected-result SQL (DuckDB) for the exact sales analytics."""

from tillroll.plans.sql_parts import BASKET_SUMS_CTE, CATALOGUE_CTE, LOADED_MEMBERS_CTE, half_up

PRODUCT_RANK_IN_CATEGORY_SQL = f"""
WITH {CATALOGUE_CTE},
sums AS (
    SELECT c.category, c.product_id, c.description, CAST(sum(d.amt) AS DECIMAL(20,2)) AS total_sale
    FROM tran_dtl d JOIN catalogue c ON d.product_id = c.product_id
    GROUP BY c.category, c.product_id, c.description
)
SELECT category, product_id, description, total_sale,
       CAST(rank() OVER (PARTITION BY category ORDER BY total_sale DESC NULLS LAST) AS INTEGER) AS sale_rank
FROM sums
"""

TOP_PRODUCTS_PER_STORE_SQL = """
WITH per AS (
    SELECT h.store_id, d.product_id, CAST(sum(d.qty) AS BIGINT) AS units,
           CAST(sum(d.amt) AS DECIMAL(20,2)) AS sales
    FROM tran_dtl d JOIN tran_hdr h ON d.tran_id = h.tran_id
    WHERE d.product_id IS NOT NULL
    GROUP BY h.store_id, d.product_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY units DESC NULLS LAST, product_id) AS r
    FROM per
)
SELECT store_id, CAST(r AS INTEGER) AS rank, product_id, units, sales FROM ranked WHERE r <= 10
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH per AS (
    SELECT h.tran_id, count(d.tran_id) AS n_lines
    FROM tran_hdr h LEFT JOIN tran_dtl d ON h.tran_id = d.tran_id GROUP BY h.tran_id
)
SELECT n_lines, count(*) AS baskets, count(*) / (SELECT count(*) FROM tran_hdr) AS share
FROM per GROUP BY n_lines
"""

PRODUCT_PAIR_COUNTS_SQL = """
WITH items AS (
    SELECT DISTINCT tran_id, product_id FROM tran_dtl
    WHERE tran_id IS NOT NULL AND product_id IS NOT NULL
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM items a JOIN items b ON a.tran_id = b.tran_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT product_a, product_b, baskets,
       baskets / (SELECT count(DISTINCT tran_id) FROM items) AS support
FROM pairs
"""

IDLE_MEMBERS_SQL = f"""
WITH {LOADED_MEMBERS_CTE}
SELECT member_id, store_id, reg_date FROM loaded_members m
WHERE NOT EXISTS (SELECT 1 FROM tran_hdr h WHERE h.member_id = m.member_id)
"""

UNSOLD_PRODUCTS_SQL = f"""
WITH {CATALOGUE_CTE}
SELECT product_id, description, category, price FROM catalogue c
WHERE NOT EXISTS (SELECT 1 FROM tran_dtl d WHERE d.product_id = c.product_id)
"""

HOME_STORE_SHARE_SQL = f"""
WITH {LOADED_MEMBERS_CTE}
SELECT m.member_id, m.store_id AS home_store_id, count(*) AS baskets,
       count(*) FILTER (WHERE h.store_id = m.store_id) AS home_baskets,
       (count(*) FILTER (WHERE h.store_id = m.store_id)) / count(*) AS home_share
FROM loaded_members m JOIN tran_hdr h ON h.member_id = m.member_id
WHERE m.store_id IS NOT NULL
GROUP BY m.member_id, m.store_id
"""

ANONYMOUS_BASKET_SHARE_SQL = """
SELECT store_id, CAST(year(tran_dt) AS INTEGER) AS year, count(*) AS baskets,
       count(*) FILTER (WHERE member_id IS NULL) AS anonymous,
       (count(*) FILTER (WHERE member_id IS NULL)) / count(*) AS share
FROM tran_hdr GROUP BY store_id, year(tran_dt)
"""

STORE_YEARLY_SALES_SQL = """
WITH per AS (
    SELECT h.store_id, CAST(year(h.tran_dt) AS INTEGER) AS year, count(DISTINCT h.tran_id) AS baskets,
           count(*) AS lines, CAST(sum(d.amt) AS DECIMAL(20,2)) AS sales,
           count(DISTINCT h.member_id) AS members
    FROM tran_dtl d JOIN tran_hdr h ON d.tran_id = h.tran_id
    GROUP BY h.store_id, year(h.tran_dt)
),
cities AS (SELECT store_id, any_value(city) AS city FROM stores GROUP BY store_id HAVING count(*) = 1)
SELECT p.store_id, p.year, c.city, p.baskets, p.lines, p.sales, p.members
FROM per p LEFT JOIN cities c ON p.store_id = c.store_id
"""

CATEGORY_YEARLY_SALES_SQL = f"""
WITH {CATALOGUE_CTE}
SELECT c.category, CAST(year(d.tran_dt) AS INTEGER) AS year, count(*) AS lines,
       CAST(sum(d.qty) AS BIGINT) AS units, CAST(sum(d.amt) AS DECIMAL(20,2)) AS sales,
       count(DISTINCT d.product_id) AS products
FROM tran_dtl d JOIN catalogue c ON d.product_id = c.product_id
GROUP BY c.category, year(d.tran_dt)
"""

MONTHLY_SALES_SQL = f"""
WITH {BASKET_SUMS_CTE}
SELECT CAST(date_trunc('month', tran_dt) AS DATE) AS month, count(*) AS baskets,
       CAST(sum(basket_amt) AS DECIMAL(20,2)) AS sales,
       {half_up('sum(basket_amt)', 'count(basket_amt)')} AS avg_basket
FROM basket_sums GROUP BY 1 ORDER BY month ASC NULLS FIRST
"""

DAILY_SALES_CALENDAR_SQL = """
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
),
hdr_days AS (
    SELECT tran_dt AS day, count(*) AS baskets FROM tran_hdr
    WHERE tran_dt BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' GROUP BY tran_dt
),
line_days AS (
    SELECT h.tran_dt AS day, sum(d.amt) AS sales
    FROM tran_hdr h JOIN tran_dtl d ON h.tran_id = d.tran_id
    WHERE h.tran_dt BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' GROUP BY h.tran_dt
)
SELECT days.day, CAST(CASE WHEN isodow(days.day) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       coalesce(hdr_days.baskets, 0) AS baskets,
       CAST(coalesce(line_days.sales, 0) AS DECIMAL(20,2)) AS sales
FROM days LEFT JOIN hdr_days USING (day) LEFT JOIN line_days USING (day)
"""

WEEKDAY_WEEKEND_SALES_SQL = f"""
WITH typed AS (
    SELECT tran_id, year(tran_dt) AS y,
           CASE WHEN isodow(tran_dt) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
    FROM tran_hdr WHERE tran_dt IS NOT NULL
),
b AS (SELECT y, day_type, count(*) AS baskets FROM typed GROUP BY ALL),
s AS (
    SELECT t.y, t.day_type, sum(d.amt) AS sales
    FROM typed t JOIN tran_dtl d ON t.tran_id = d.tran_id GROUP BY ALL
),
cal AS (
    SELECT year(d) AS y, CASE WHEN isodow(d) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
           count(*) AS days
    FROM range(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 1 DAY) t(d) GROUP BY ALL
)
SELECT CAST(b.y AS INTEGER) AS year, b.day_type, CAST(cal.days AS INTEGER) AS days, b.baskets,
       CAST(coalesce(s.sales, 0) AS DECIMAL(20,2)) AS sales,
       {half_up('b.baskets', 'cal.days')} AS baskets_per_day
FROM b JOIN cal USING (y, day_type) LEFT JOIN s USING (y, day_type)
"""

MEMBER_ACTIVITY_SPAN_SQL = """
SELECT member_id, min(tran_dt) AS first_dt, max(tran_dt) AS last_dt, count(*) AS baskets,
       count(DISTINCT tran_dt) AS active_days, count(DISTINCT store_id) AS stores_visited
FROM tran_hdr WHERE member_id IS NOT NULL GROUP BY member_id
"""

MEMBER_RFM_SQL = """
SELECT h.member_id, CAST(DATE '2025-01-01' - max(h.tran_dt) AS INTEGER) AS recency_days,
       count(DISTINCT h.tran_id) AS frequency, CAST(sum(d.amt) AS DECIMAL(20,2)) AS monetary
FROM tran_hdr h JOIN tran_dtl d ON h.tran_id = d.tran_id
WHERE h.member_id IS NOT NULL AND h.tran_dt < DATE '2025-01-01'
GROUP BY h.member_id
"""

MEMBER_YOY_SALES_SQL = """
WITH y AS (
    SELECT h.member_id, CAST(year(h.tran_dt) AS INTEGER) AS year,
           CAST(sum(d.amt) AS DECIMAL(20,2)) AS yearly_sales
    FROM tran_hdr h JOIN tran_dtl d ON h.tran_id = d.tran_id
    WHERE h.member_id IS NOT NULL AND h.tran_dt IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.member_id, a.year, a.yearly_sales, b.yearly_sales AS prev_sales,
       CAST(a.yearly_sales - b.yearly_sales AS DECIMAL(21,2)) AS change
FROM y a LEFT JOIN y b ON a.member_id = b.member_id AND b.year = a.year - 1
"""

MEMBER_RUNNING_SPEND_SQL = """
WITH per AS (
    SELECT h.member_id, h.tran_dt, count(DISTINCT h.tran_id) AS baskets,
           CAST(coalesce(sum(d.amt), 0) AS DECIMAL(20,2)) AS day_sales
    FROM tran_hdr h JOIN tran_dtl d ON h.tran_id = d.tran_id
    WHERE h.member_id IS NOT NULL AND h.tran_dt IS NOT NULL
    GROUP BY 1, 2
)
SELECT member_id, tran_dt, baskets, day_sales,
       CAST(sum(day_sales) OVER (PARTITION BY member_id ORDER BY tran_dt) AS DECIMAL(30,2)) AS running_total
FROM per
"""

REGISTRATION_COHORT_SALES_SQL = f"""
WITH {LOADED_MEMBERS_CTE}
SELECT CAST(year(m.reg_date) AS INTEGER) AS cohort, CAST(year(h.tran_dt) AS INTEGER) AS year,
       count(DISTINCT m.member_id) AS members, count(DISTINCT h.tran_id) AS baskets,
       CAST(sum(d.amt) AS DECIMAL(20,2)) AS sales
FROM tran_dtl d JOIN tran_hdr h ON d.tran_id = h.tran_id JOIN loaded_members m ON h.member_id = m.member_id
GROUP BY 1, 2
"""

MEMBER_PROFILE_SQL = f"""
WITH {LOADED_MEMBERS_CTE},
act AS (
    SELECT member_id, count(*) AS baskets, min(tran_dt) AS first_dt, max(tran_dt) AS last_dt
    FROM tran_hdr WHERE member_id IS NOT NULL GROUP BY member_id
),
spend AS (
    SELECT h.member_id, CAST(sum(d.amt) AS DECIMAL(20,2)) AS total_sale
    FROM tran_hdr h JOIN tran_dtl d ON h.tran_id = d.tran_id
    WHERE h.member_id IS NOT NULL GROUP BY h.member_id
),
fav AS (
    SELECT member_id, store_id FROM (
        SELECT member_id, store_id,
               row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, store_id) AS r
        FROM tran_hdr WHERE member_id IS NOT NULL AND store_id IS NOT NULL
        GROUP BY member_id, store_id
    ) WHERE r = 1
)
SELECT m.member_id, m.first_name, m.last_name, m.store_id AS home_store_id, m.reg_date,
       coalesce(a.baskets, 0) AS baskets, a.first_dt, a.last_dt, s.total_sale,
       f.store_id AS favourite_store
FROM loaded_members m LEFT JOIN act a USING (member_id) LEFT JOIN spend s USING (member_id)
LEFT JOIN fav f USING (member_id)
"""

STORE_DAILY_SALES_SQL = """
SELECT h.store_id, h.tran_dt, count(DISTINCT h.tran_id) AS baskets, count(d.tran_id) AS lines,
       CAST(coalesce(sum(d.amt), 0) AS DECIMAL(20,2)) AS sales
FROM tran_hdr h LEFT JOIN tran_dtl d ON h.tran_id = d.tran_id
GROUP BY h.store_id, h.tran_dt
"""

MEMBER_CATEGORY_PREFERENCE_SQL = f"""
WITH {CATALOGUE_CTE},
per AS (
    SELECT h.member_id, c.category, CAST(sum(d.amt) AS DECIMAL(20,2)) AS spend
    FROM tran_dtl d JOIN tran_hdr h ON d.tran_id = h.tran_id JOIN catalogue c ON d.product_id = c.product_id
    WHERE h.member_id IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY spend DESC NULLS LAST, category) AS r,
           count(*) OVER (PARTITION BY member_id) AS categories
    FROM per
)
SELECT member_id, category AS top_category, spend AS top_spend, categories FROM ranked WHERE r = 1
"""

PRODUCT_REPEAT_RATE_SQL = """
WITH per AS (
    SELECT d.product_id, h.member_id, count(DISTINCT h.tran_id) AS n
    FROM tran_dtl d JOIN tran_hdr h ON d.tran_id = h.tran_id
    WHERE h.member_id IS NOT NULL AND d.product_id IS NOT NULL GROUP BY 1, 2
)
SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_rate
FROM per GROUP BY product_id
"""

NEW_VS_RETURNING_MONTHLY_SQL = """
WITH mm AS (
    SELECT DISTINCT member_id, CAST(date_trunc('month', tran_dt) AS DATE) AS month
    FROM tran_hdr WHERE member_id IS NOT NULL AND tran_dt IS NOT NULL
),
firsts AS (SELECT member_id, min(month) AS first_month FROM mm GROUP BY member_id)
SELECT month, count(*) AS active, count(*) FILTER (WHERE month = first_month) AS new_members,
       count(*) - count(*) FILTER (WHERE month = first_month) AS returning
FROM mm JOIN firsts USING (member_id) GROUP BY month ORDER BY month
"""

SALES_RECONCILIATION_SQL = f"""
WITH {CATALOGUE_CTE},
flagged AS (
    SELECT d.amt,
           EXISTS (SELECT 1 FROM tran_hdr h WHERE h.tran_id = d.tran_id) AS has_h,
           EXISTS (SELECT 1 FROM catalogue c WHERE c.product_id = d.product_id) AS has_p
    FROM tran_dtl d
),
yearly AS (
    SELECT h.member_id, year(h.tran_dt) AS y, sum(d.amt) AS s, count(*) AS n
    FROM tran_hdr h JOIN tran_dtl d ON h.tran_id = d.tran_id GROUP BY 1, 2
)
SELECT 'member_total' AS measure, CAST(sum(amt) FILTER (WHERE has_h) AS DECIMAL(20,2)) AS amount,
       count(*) FILTER (WHERE has_h) AS line_count FROM flagged
UNION ALL SELECT 'product_total', CAST(sum(amt) FILTER (WHERE has_p) AS DECIMAL(20,2)),
       count(*) FILTER (WHERE has_p) FROM flagged
UNION ALL SELECT 'all_lines', CAST(sum(amt) AS DECIMAL(20,2)), count(*) FROM flagged
UNION ALL SELECT 'gap_no_header', CAST(sum(amt) FILTER (WHERE NOT has_h) AS DECIMAL(20,2)),
       count(*) FILTER (WHERE NOT has_h) FROM flagged
UNION ALL SELECT 'gap_no_product', CAST(sum(amt) FILTER (WHERE NOT has_p) AS DECIMAL(20,2)),
       count(*) FILTER (WHERE NOT has_p) FROM flagged
UNION ALL SELECT 'yearly_total', CAST(sum(s) AS DECIMAL(20,2)), CAST(coalesce(sum(n), 0) AS BIGINT) FROM yearly
"""

MEMBER_CHURN_RISK_SQL = """
WITH per AS (
    SELECT member_id, count(*) AS baskets, count(DISTINCT tran_dt) AS active_days,
           min(tran_dt) AS first_dt, max(tran_dt) AS last_dt
    FROM tran_hdr WHERE member_id IS NOT NULL AND tran_dt < DATE '2025-01-01'
    GROUP BY member_id HAVING count(DISTINCT tran_dt) >= 2
)
SELECT member_id, baskets, active_days, last_dt,
       CAST(DATE '2025-01-01' - last_dt AS INTEGER) AS days_since_last,
       CAST(last_dt - first_dt AS DOUBLE) / (active_days - 1) AS mean_gap_days
FROM per
WHERE (DATE '2025-01-01' - last_dt) > 2.0 * (CAST(last_dt - first_dt AS DOUBLE) / (active_days - 1))
"""
