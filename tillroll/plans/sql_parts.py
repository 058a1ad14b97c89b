"""Shared fragments of the expected-result SQL that states what the jobs return.

This SQL runs in DuckDB over the raw tables registered as views under
their own names.  It is written independently of the Spark plans, row by row
from each job's definition, and the tests compare the two.
"""

# Spellings that mean "no value" once trimmed, compared upper-cased.
MISSING = "('', 'NA', 'N/A', 'NULL', 'NONE', 'NAN')"


def present(col: str) -> str:
    """SQL: the text value is present (not null, not a missing spelling)."""
    return f"({col} IS NOT NULL AND upper(trim({col})) NOT IN {MISSING})"


def clean(col: str) -> str:
    """SQL: trimmed text or NULL when missing."""
    return f"(CASE WHEN {present(col)} THEN trim({col}) END)"


def parse_date(c: str) -> str:
    """SQL: a real date from yyyy-MM-dd or yyyyMMdd text, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END)"
    )


def half_up(total: str, n: str) -> str:
    """SQL: total / n rounded once to cents, half away from zero, as DECIMAL(20,2)."""
    units = f"CAST({total} * 100 AS HUGEINT)"
    q = f"((2 * abs({units}) + {n}) // (2 * {n}))"
    return (
        f"(CASE WHEN {n} > 0 THEN CAST(CAST(sign({units}) * {q} AS DECIMAL(30,0)) "
        f"* CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) END)"
    )


# CTE `catalogue`: the product table as the product load keeps it.
CATALOGUE_CTE = f"""
complete_products AS (
    SELECT * FROM products
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND max_qty IS NOT NULL
      AND {present('description')} AND {present('category')}
),
distinct_products AS (SELECT DISTINCT * FROM complete_products),
single_products AS (
    SELECT product_id FROM distinct_products GROUP BY product_id HAVING count(*) = 1
),
catalogue AS (
    SELECT d.product_id, d.description, d.price, d.category, d.max_qty
    FROM distinct_products d JOIN single_products s USING (product_id)
    WHERE length(d.description) <= 255 AND length(d.category) <= 255
)"""

# CTE `loaded_members`: the member table as the member load keeps it.
LOADED_MEMBERS_CTE = f"""
member_rows AS (
    SELECT *, {parse_date(clean('reg_date'))} AS parsed_reg
    FROM members
    WHERE member_id IS NOT NULL
),
good_members AS (
    SELECT member_id, first_name, last_name, store_id, reg_date FROM member_rows
    WHERE NOT ({clean('reg_date')} IS NOT NULL AND parsed_reg IS NULL)
      AND coalesce(length(first_name), 0) <= 255 AND coalesce(length(last_name), 0) <= 255
),
distinct_members AS (SELECT DISTINCT * FROM good_members),
single_members AS (
    SELECT member_id FROM distinct_members GROUP BY member_id HAVING count(*) = 1
),
loaded_members AS (
    SELECT d.member_id, d.first_name, d.last_name, d.store_id,
           CAST({parse_date(clean('d.reg_date'))} + INTERVAL 3 YEAR AS DATE) AS reg_date
    FROM distinct_members d JOIN single_members s USING (member_id)
)"""

# CTE `basket_sums`: one row per header with lines, with its line totals.
BASKET_SUMS_CTE = """
line_sums AS (
    SELECT tran_id, count(*) AS n_lines, CAST(sum(qty) AS BIGINT) AS basket_qty,
           CAST(sum(amt) AS DECIMAL(20,2)) AS basket_amt
    FROM tran_dtl WHERE tran_id IS NOT NULL GROUP BY tran_id
),
basket_sums AS (
    SELECT h.tran_id, h.member_id, h.store_id, h.tran_dt, l.n_lines, l.basket_qty, l.basket_amt
    FROM tran_hdr h JOIN line_sums l ON h.tran_id = l.tran_id
)"""


def _int_text(c: str, sql_type: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS {sql_type}) END)"


def _money_text(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]{{1,8}}([.][0-9]{{1,2}})?') "
        f"THEN TRY_CAST({c} AS DECIMAL(10,2)) END)"
    )


# CTEs `typed_hdr` and `typed_dtl`: delivery text conformed to the stored types.
TYPED_DELIVERIES_CTE = f"""
hdr_text AS (
    SELECT {clean('delivery')} AS delivery, {clean('tran_id')} AS tran_id,
           {clean('store_id')} AS s, {clean('member_id')} AS m, {clean('tran_dt')} AS d
    FROM daily_hdr
),
hdr_parsed AS (
    SELECT *, {_int_text('s', 'INTEGER')} AS store_id, {_int_text('m', 'BIGINT')} AS member_id,
           {parse_date('d')} AS tran_dt
    FROM hdr_text
),
typed_hdr AS (
    SELECT delivery, tran_id, store_id, member_id, tran_dt,
           NOT (coalesce(length(tran_id) > 255, false)
                OR (s IS NOT NULL AND store_id IS NULL)
                OR (m IS NOT NULL AND member_id IS NULL)
                OR (d IS NOT NULL AND tran_dt IS NULL)) AS conform_ok
    FROM hdr_parsed
),
dtl_text AS (
    SELECT {clean('delivery')} AS delivery, {clean('tran_id')} AS tran_id, {clean('product_id')} AS p,
           {clean('qty')} AS q, {clean('amt')} AS a, {clean('tran_dt')} AS d
    FROM daily_dtl
),
dtl_parsed AS (
    SELECT *, {_int_text('p', 'BIGINT')} AS product_id, {_int_text('q', 'INTEGER')} AS qty,
           {_money_text('a')} AS amt, {parse_date('d')} AS tran_dt
    FROM dtl_text
),
typed_dtl AS (
    SELECT delivery, tran_id, product_id, qty, amt, tran_dt,
           NOT (coalesce(length(tran_id) > 255, false)
                OR (p IS NOT NULL AND product_id IS NULL)
                OR (q IS NOT NULL AND qty IS NULL)
                OR (a IS NOT NULL AND amt IS NULL)
                OR (d IS NOT NULL AND tran_dt IS NULL)) AS conform_ok
    FROM dtl_parsed
),
mark AS (SELECT max(tran_dt) AS m FROM tran_hdr)"""


def after_mark(c: str) -> str:
    """SQL: dated after mark m (every dated row when m is NULL); needs CTE `mark`."""
    return f"(CASE WHEN m IS NULL THEN {c} IS NOT NULL ELSE coalesce({c} > m, false) END)"
