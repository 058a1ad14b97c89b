"""Expected-result SQL (DuckDB) for the dimension loads and dimension checks."""

from tillroll.plans.sql_parts import CATALOGUE_CTE, LOADED_MEMBERS_CTE, present

LOAD_MEMBERS_SQL = f"WITH {LOADED_MEMBERS_CTE} SELECT * FROM loaded_members"

LOAD_PRODUCTS_SQL = f"WITH {CATALOGUE_CTE} SELECT * FROM catalogue"

LOAD_STORES_SQL = "SELECT store_id, city, email FROM stores"

INCOMPLETE_PRODUCTS_SQL = f"""
WITH flagged AS (
    SELECT *, list_filter([
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN NOT {present('description')} THEN 'description' END,
        CASE WHEN price IS NULL THEN 'price' END,
        CASE WHEN NOT {present('category')} THEN 'category' END,
        CASE WHEN max_qty IS NULL THEN 'max_qty' END], lambda x: x IS NOT NULL) AS missing_columns
    FROM products
)
SELECT product_id, description, price, category, max_qty, missing_columns
FROM flagged WHERE len(missing_columns) > 0
"""


def _differs(c: str) -> str:
    return (
        f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 "
        f"THEN '{c}' END"
    )


MEMBER_CONFLICTS_SQL = f"""
WITH distinct_rows AS (
    SELECT member_id, first_name, last_name, store_id, reg_date, count(*) AS n
    FROM members GROUP BY ALL
)
SELECT member_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       list_filter([{_differs('first_name')}, {_differs('last_name')}, {_differs('store_id')},
                    {_differs('reg_date')}], lambda x: x IS NOT NULL) AS differing_columns
FROM distinct_rows GROUP BY member_id HAVING count(*) >= 2
"""

DESCRIPTION_COLLISIONS_SQL = f"""
WITH {CATALOGUE_CTE},
normal AS (
    SELECT lower(trim(regexp_replace(nfc_normalize(description), '[\\s\\x0b\\x85\\p{{Z}}]+', ' ', 'g'))) AS norm,
           product_id
    FROM catalogue
)
SELECT norm AS norm_description, count(DISTINCT product_id) AS product_count,
       list_sort(list(DISTINCT product_id)) AS product_ids
FROM normal WHERE norm IS NOT NULL GROUP BY norm HAVING count(DISTINCT product_id) >= 2
"""
