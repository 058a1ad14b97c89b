"""Expected-result SQL (DuckDB) for conforming deliveries and judging them against the mark."""

from tillroll.plans.sql_parts import TYPED_DELIVERIES_CTE, after_mark

TYPED_DAILY_HEADERS_SQL = f"WITH {TYPED_DELIVERIES_CTE} SELECT * FROM typed_hdr"

TYPED_DAILY_LINES_SQL = f"WITH {TYPED_DELIVERIES_CTE} SELECT * FROM typed_dtl"

HIGH_WATER_MARK_SQL = """
SELECT max(tran_dt) AS mark,
       count(*) FILTER (WHERE tran_dt = (SELECT max(tran_dt) FROM tran_hdr)) AS headers_on_mark
FROM tran_hdr
"""

BATCH_FRESHNESS_SQL = f"""
WITH {TYPED_DELIVERIES_CTE}
SELECT delivery, max(tran_dt) AS latest_dt, any_value(m) AS mark,
       {after_mark('max(tran_dt)')} AS fresh
FROM typed_hdr, mark GROUP BY delivery, m
"""

INCREMENTAL_HEADERS_SQL = f"""
WITH {TYPED_DELIVERIES_CTE}
SELECT delivery, tran_id, store_id, member_id, tran_dt
FROM typed_hdr, mark WHERE {after_mark('tran_dt')}
"""

INCREMENTAL_LINES_SQL = f"""
WITH {TYPED_DELIVERIES_CTE},
open_deliveries AS (SELECT DISTINCT delivery FROM typed_hdr, mark WHERE {after_mark('tran_dt')})
SELECT delivery, tran_id, product_id, qty, amt, tran_dt
FROM typed_dtl, mark
WHERE {after_mark('tran_dt')} AND delivery IN (SELECT delivery FROM open_deliveries)
"""

LATE_ROWS_SQL = f"""
WITH {TYPED_DELIVERIES_CTE},
skipped AS (
    SELECT delivery, 'header' AS kind, tran_id, tran_dt FROM typed_hdr, mark
    WHERE tran_dt IS NULL OR tran_dt <= m
    UNION ALL
    SELECT delivery, 'line', tran_id, tran_dt FROM typed_dtl, mark
    WHERE tran_dt IS NULL OR tran_dt <= m
)
SELECT delivery, kind, tran_id, tran_dt,
       CASE WHEN tran_dt IS NULL THEN 'undated'
            WHEN EXISTS (SELECT 1 FROM tran_hdr h WHERE h.tran_id = s.tran_id) THEN 'replay'
            ELSE 'late' END AS reason
FROM skipped s
"""

DELIVERY_PROFILE_SQL = f"""
WITH {TYPED_DELIVERIES_CTE},
h AS (
    SELECT delivery, count(*) AS header_rows, count(DISTINCT tran_id) AS baskets,
           min(tran_dt) AS min_dt, max(tran_dt) AS max_dt,
           count(*) FILTER (WHERE NOT conform_ok) AS bad_h,
           count(tran_id) - count(DISTINCT tran_id) AS repeated_headers
    FROM typed_hdr GROUP BY delivery
),
d AS (
    SELECT delivery, count(*) AS line_rows, count(*) FILTER (WHERE NOT conform_ok) AS bad_d
    FROM typed_dtl GROUP BY delivery
)
SELECT coalesce(h.delivery, d.delivery) AS delivery, coalesce(header_rows, 0) AS header_rows,
       coalesce(line_rows, 0) AS line_rows, coalesce(baskets, 0) AS baskets, min_dt, max_dt,
       coalesce(bad_h, 0) + coalesce(bad_d, 0) AS bad_rows,
       coalesce(repeated_headers, 0) AS repeated_headers
FROM h FULL OUTER JOIN d ON h.delivery = d.delivery
"""

DELIVERY_ARRIVAL_LAG_SQL = f"""
WITH {TYPED_DELIVERIES_CTE},
dated AS (
    SELECT delivery, try_strptime(regexp_extract(delivery, '^d([0-9]{{8}})$', 1), '%Y%m%d')::DATE AS delivery_dt,
           tran_dt
    FROM typed_hdr
)
SELECT delivery, CAST(delivery_dt - tran_dt AS INTEGER) AS lag_days, count(*) AS headers
FROM dated WHERE tran_dt IS NOT NULL
GROUP BY ALL
"""
