"""Expected-result SQL (DuckDB) for the integrity checks."""

from tillroll.plans.sql_parts import (
    CATALOGUE_CTE,
    LOADED_MEMBERS_CTE,
    TYPED_DELIVERIES_CTE,
    clean,
    parse_date,
)

# Raw tables, their columns and their primary keys, in table order.
_COLUMNS = {
    "stores": ("store_id", "city", "email"),
    "products": ("product_id", "description", "price", "category", "max_qty"),
    "members": ("member_id", "first_name", "last_name", "store_id", "reg_date"),
    "tran_hdr": ("tran_id", "store_id", "member_id", "tran_dt"),
    "tran_dtl": ("tran_id", "product_id", "qty", "amt", "tran_dt"),
    "daily_hdr": ("delivery", "tran_id", "store_id", "member_id", "tran_dt"),
    "daily_dtl": ("delivery", "tran_id", "product_id", "qty", "amt", "tran_dt"),
}
_KEYS = {"stores": "store_id", "products": "product_id", "members": "member_id", "tran_hdr": "tran_id"}
_TEXT = {
    "stores": ("city", "email"),
    "products": ("description", "category"),
    "members": ("first_name", "last_name", "reg_date"),
    "tran_hdr": ("tran_id",),
    "tran_dtl": ("tran_id",),
}


def _key_block(t: str, k: str) -> str:
    return f"""
SELECT '{t}' AS table_name, CAST(c.k AS VARCHAR) AS key_value, c.row_count, d.distinct_rows
FROM (SELECT {k} AS k, count(*) AS row_count FROM {t} GROUP BY {k}
      HAVING {k} IS NULL OR count(*) > 1) c
JOIN (SELECT {k} AS k, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k}) d
  ON c.k IS NOT DISTINCT FROM d.k"""


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(_key_block(t, k) for t, k in _KEYS.items())

FOREIGN_KEY_VIOLATIONS_SQL = f"""
WITH {LOADED_MEMBERS_CTE}, {CATALOGUE_CTE}
SELECT 'hdr_member' AS reference, CAST(member_id AS VARCHAR) AS child_value, count(*) AS row_count
FROM tran_hdr h
WHERE member_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM loaded_members m WHERE m.member_id = h.member_id)
GROUP BY member_id
UNION ALL
SELECT 'dtl_header', tran_id, count(*) FROM tran_dtl d
WHERE tran_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tran_hdr h WHERE h.tran_id = d.tran_id)
GROUP BY tran_id
UNION ALL
SELECT 'dtl_product', CAST(product_id AS VARCHAR), count(*) FROM tran_dtl d
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalogue c WHERE c.product_id = d.product_id)
GROUP BY product_id
"""


def _type_block(source: str, table: str, column: str, extra: str = "") -> str:
    cond = f"length({column}) > 255" + (f" OR ({extra})" if extra else "")
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, "
        f"count(*) AS row_count FROM {source} WHERE {cond} GROUP BY {column}"
    )


def _type_blocks() -> list[str]:
    blocks = []
    for t, cols in _TEXT.items():
        for c in cols:
            extra = ""
            if (t, c) == ("members", "reg_date"):
                extra = f"{clean(c)} IS NOT NULL AND {parse_date(clean(c))} IS NULL"
            blocks.append(_type_block(t, t, c, extra))
    hdr_rules = {
        "delivery": "",
        "tran_id": "length(tran_id_t) > 255",
        "store_id": "s IS NOT NULL AND store_id_t IS NULL",
        "member_id": "m IS NOT NULL AND member_id_t IS NULL",
        "tran_dt": "d IS NOT NULL AND tran_dt_t IS NULL",
    }
    dtl_rules = {
        "delivery": "",
        "tran_id": "length(tran_id_t) > 255",
        "product_id": "p IS NOT NULL AND product_id_t IS NULL",
        "qty": "q IS NOT NULL AND qty_t IS NULL",
        "amt": "a IS NOT NULL AND amt_t IS NULL",
        "tran_dt": "d IS NOT NULL AND tran_dt_t IS NULL",
    }
    for c, rule in hdr_rules.items():
        blocks.append(_type_block("hdr_checked", "daily_hdr", c, rule))
    for c, rule in dtl_rules.items():
        blocks.append(_type_block("dtl_checked", "daily_dtl", c, rule))
    return blocks


TYPE_VIOLATIONS_SQL = f"""
WITH {TYPED_DELIVERIES_CTE},
hdr_checked AS (
    SELECT r.*, p.tran_id AS tran_id_t, p.s, p.m, p.d, p.store_id AS store_id_t,
           p.member_id AS member_id_t, p.tran_dt AS tran_dt_t
    FROM (SELECT *, row_number() OVER () AS rn FROM daily_hdr) r
    JOIN (SELECT *, row_number() OVER () AS rn FROM hdr_parsed) p USING (rn)
),
dtl_checked AS (
    SELECT r.*, p.tran_id AS tran_id_t, p.p, p.q, p.a, p.d, p.product_id AS product_id_t,
           p.qty AS qty_t, p.amt AS amt_t, p.tran_dt AS tran_dt_t
    FROM (SELECT *, row_number() OVER () AS rn FROM daily_dtl) r
    JOIN (SELECT *, row_number() OVER () AS rn FROM dtl_parsed) p USING (rn)
)
""" + " UNION ALL ".join(_type_blocks())

LINE_RULE_VIOLATIONS_SQL = f"""
WITH {CATALOGUE_CTE},
joined AS (
    SELECT d.tran_id, d.product_id, d.qty, d.amt, c.max_qty,
           CAST(c.price * d.qty AS DECIMAL(20,2)) AS expected_amt
    FROM tran_dtl d JOIN catalogue c ON d.product_id = c.product_id
)
SELECT *, 'qty_over_max' AS rule FROM joined WHERE qty > max_qty
UNION ALL
SELECT *, 'amount_mismatch' AS rule FROM joined WHERE amt <> expected_amt
"""

LINE_DATE_MISMATCHES_SQL = """
SELECT d.tran_id, d.product_id, d.tran_dt AS line_dt, h.tran_dt AS header_dt,
       CAST(d.tran_dt - h.tran_dt AS INTEGER) AS days_apart
FROM tran_dtl d JOIN tran_hdr h ON d.tran_id = h.tran_id
WHERE d.tran_dt <> h.tran_dt
"""

EMPTY_BASKETS_SQL = """
SELECT tran_id, member_id, store_id, tran_dt FROM tran_hdr h
WHERE NOT EXISTS (SELECT 1 FROM tran_dtl d WHERE d.tran_id = h.tran_id)
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {t}"
    for t, cols in _COLUMNS.items()
    for c in cols
)
