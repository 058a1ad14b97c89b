"""Expected-result SQL (DuckDB) for the sales reports and their shared inputs."""

from tillroll.plans.sql_parts import BASKET_SUMS_CTE, CATALOGUE_CTE, half_up

MEMBER_TOTAL_SALES_SQL = """
SELECT h.member_id, CAST(sum(d.amt) AS DECIMAL(20,2)) AS total_sale
FROM tran_hdr h JOIN tran_dtl d ON h.tran_id = d.tran_id
GROUP BY h.member_id
ORDER BY total_sale DESC NULLS LAST, h.member_id ASC NULLS FIRST
"""

MEMBER_AVG_BASKET_SQL = f"""
WITH {BASKET_SUMS_CTE}
SELECT member_id, {half_up('sum(basket_amt)', 'count(basket_amt)')} AS avg_sale,
       count(*) AS num_trans
FROM basket_sums GROUP BY member_id
ORDER BY avg_sale DESC NULLS LAST, member_id ASC NULLS FIRST
"""

MEMBER_YEARLY_SALES_SQL = """
SELECT h.member_id, CAST(year(h.tran_dt) AS INTEGER) AS year,
       CAST(sum(d.amt) AS DECIMAL(20,2)) AS yearly_sales
FROM tran_hdr h JOIN tran_dtl d ON h.tran_id = d.tran_id
GROUP BY h.member_id, year(h.tran_dt)
ORDER BY h.member_id ASC NULLS FIRST, year ASC NULLS FIRST
"""

PRODUCT_TOTAL_SALES_SQL = f"""
WITH {CATALOGUE_CTE}
SELECT c.product_id, c.description, CAST(sum(d.amt) AS DECIMAL(20,2)) AS total_sale,
       CAST(sum(d.qty) AS BIGINT) AS total_qty_sold
FROM catalogue c JOIN tran_dtl d ON c.product_id = d.product_id
GROUP BY c.product_id, c.description
ORDER BY total_sale DESC NULLS LAST, c.product_id
"""

PRODUCT_AVG_SALES_SQL = f"""
WITH {CATALOGUE_CTE}
SELECT c.product_id, c.description,
       {half_up('sum(d.amt)', 'count(d.amt)')} AS avg_sale,
       {half_up('sum(d.qty)', 'count(d.qty)')} AS avg_qty_sold
FROM catalogue c JOIN tran_dtl d ON c.product_id = d.product_id
GROUP BY c.product_id, c.description
ORDER BY avg_sale DESC NULLS LAST, c.product_id
"""

MEMBER_LINES_SQL = """
SELECT d.tran_id, h.member_id, h.store_id, h.tran_dt, d.product_id, d.qty, d.amt
FROM tran_dtl d JOIN tran_hdr h ON d.tran_id = h.tran_id
"""

PRODUCT_LINES_SQL = f"""
WITH {CATALOGUE_CTE}
SELECT d.tran_id, d.tran_dt, d.product_id, c.description, c.category, c.price, d.qty, d.amt
FROM tran_dtl d JOIN catalogue c ON d.product_id = c.product_id
"""

BASKET_TOTALS_SQL = f"""
WITH {BASKET_SUMS_CTE}
SELECT tran_id, member_id, store_id, tran_dt, n_lines, basket_qty, basket_amt FROM basket_sums
"""

HEADERS_BY_DATE_SQL = """
SELECT tran_id, tran_dt FROM tran_hdr ORDER BY tran_dt ASC NULLS FIRST, tran_id
"""
