"""Expected-result SQL (DuckDB) for the generated tables, recomputing every keyed draw."""

from tillroll.plans.generate import DEFAULT_SEED, run_time_text
from tillroll.plans.sql_parts import CATALOGUE_CTE


def _draw(purpose: str, key: str, lo: str, hi: str, seed: int = DEFAULT_SEED) -> str:
    h = f"('0x' || substr(md5(concat_ws(':', '{seed}', '{purpose}', {key})), 1, 15))::BIGINT"
    return f"({lo} + ({h} % (({hi}) - ({lo}) + 1)))"


GENERATE_HEADERS_SQL = f"""
WITH days AS (
    SELECT CAST(d AS DATE) AS tran_dt FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
),
volume AS (
    SELECT tran_dt, CASE WHEN isodow(tran_dt) >= 6
        THEN {_draw('baskets', 'CAST(tran_dt AS VARCHAR)', '15', '24')}
        ELSE {_draw('baskets', 'CAST(tran_dt AS VARCHAR)', '1', '10')} END AS n
    FROM days
),
baskets AS (
    SELECT tran_dt, strftime(tran_dt, '%Y-%m-%d') || 'T{run_time_text(DEFAULT_SEED)}_' || CAST(i AS VARCHAR) AS tran_id
    FROM volume, range(n) r(i)
),
m AS (
    SELECT member_id, row_number() OVER (ORDER BY member_id) - 1 AS idx
    FROM (SELECT DISTINCT member_id FROM members WHERE member_id IS NOT NULL)
),
s AS (
    SELECT store_id, row_number() OVER (ORDER BY store_id) - 1 AS idx
    FROM (SELECT DISTINCT store_id FROM stores WHERE store_id IS NOT NULL)
),
drawn AS (
    SELECT tran_id, tran_dt,
           {_draw('store', 'tran_id', '0', '(SELECT count(*) FROM s) - 1')} AS si,
           {_draw('member', 'tran_id', '0', '(SELECT count(*) FROM m) - 1')} AS mi
    FROM baskets
)
SELECT tran_id, CAST(s.store_id AS INTEGER) AS store_id, m.member_id, tran_dt
FROM drawn JOIN s ON s.idx = drawn.si JOIN m ON m.idx = drawn.mi
"""

GENERATE_LINES_SQL = f"""
WITH {CATALOGUE_CTE},
p AS (SELECT *, row_number() OVER (ORDER BY product_id) - 1 AS idx FROM catalogue),
per AS (SELECT tran_id, tran_dt, {_draw('lines', 'tran_id', '1', '10')} AS n FROM tran_hdr),
rows AS (SELECT tran_id, tran_dt, j FROM per, range(n) r(j)),
drawn AS (
    SELECT tran_id, tran_dt, j,
           {_draw('product', "tran_id, CAST(j AS VARCHAR)", '0', '(SELECT count(*) FROM p) - 1')} AS pi
    FROM rows
)
SELECT d.tran_id, p.product_id,
       CAST({_draw('qty', "d.tran_id, CAST(d.j AS VARCHAR)", '1', 'p.max_qty')} AS INTEGER) AS qty,
       CAST(p.price * {_draw('qty', "d.tran_id, CAST(d.j AS VARCHAR)", '1', 'p.max_qty')} AS DECIMAL(10,2)) AS amt,
       d.tran_dt
FROM drawn d JOIN p ON p.idx = d.pi
"""
