"""Loading the member, product and store dimensions.

Raw dimension files are dirty: repeated rows, ids held by rows that disagree,
dates in two layouts or impossible, text over the stored 255 characters, and
several spellings of "missing".  The loads keep every value exactly as given
and drop or quarantine rows instead of repairing them.  Refused rows are kept
whole with the reason, so that they can be corrected at source.

Repeated ids are resolved with one grouped aggregation: an id loads only when
the smallest and largest of its rows (as structs) are equal, i.e. all its rows
are exact copies.  Partial aggregation runs before the shuffle, so an id that
holds a large share of rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import clean_text, fails, is_missing_text, parse_date, too_long
from tillroll.sources.tables import RetailTables
from tillroll.sources.warehouse import Warehouse, default_root

# Registration dates move this many years later on load.
REG_DATE_SHIFT_YEARS = 3

# Copies of one row that are produced at once.
COPIES_AT_ONCE = 10_000

PRODUCT_COLUMNS = ("product_id", "description", "price", "category", "max_qty")
MEMBER_COLUMNS = ("member_id", "first_name", "last_name", "store_id", "reg_date")


def _single_version(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Rows of ids whose rows are all exact copies, one row per id."""
    row = F.struct(*value_cols)
    grouped = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return grouped.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(key, "_lo.*")


# ---------------------------------------------------------------- products

def product_missing_flags(df: DataFrame) -> dict[str, Column]:
    """Per column, whether the value counts as missing."""
    return {
        "product_id": F.col("product_id").isNull(),
        "description": is_missing_text(F.col("description")),
        "price": F.col("price").isNull(),
        "category": is_missing_text(F.col("category")),
        "max_qty": F.col("max_qty").isNull(),
    }


def loaded_products(raw: DataFrame) -> DataFrame:
    """The product table as the load keeps it: complete, one row per id."""
    flags = product_missing_flags(raw)
    any_missing = flags["product_id"]
    for c in PRODUCT_COLUMNS[1:]:
        any_missing = any_missing | flags[c]
    complete = raw.where(~any_missing)
    single = _single_version(complete, "product_id", list(PRODUCT_COLUMNS[1:]))
    return single.where(~too_long(F.col("description")) & ~too_long(F.col("category"))).select(
        *PRODUCT_COLUMNS
    )


def incomplete_product_rows(raw: DataFrame) -> DataFrame:
    """Raw catalogue rows with a missing field, naming the missing fields."""
    flags = product_missing_flags(raw)
    names = F.array_compact(F.array(*[F.when(flags[c], F.lit(c)) for c in PRODUCT_COLUMNS]))
    return raw.select(*PRODUCT_COLUMNS, names.alias("missing_columns")).where(
        F.size("missing_columns") > 0
    )


# ---------------------------------------------------------------- members

def loaded_members(raw: DataFrame) -> DataFrame:
    """The member table as the load keeps it, reg_date parsed and shifted."""
    reg = clean_text(F.col("reg_date"))
    bad = fails(reg, parse_date(reg)) | too_long(F.col("first_name")) | too_long(F.col("last_name"))
    kept = raw.where(F.col("member_id").isNotNull() & ~bad)
    single = _single_version(kept, "member_id", list(MEMBER_COLUMNS[1:]))
    shifted = F.add_months(parse_date(clean_text(F.col("reg_date"))), 12 * REG_DATE_SHIFT_YEARS)
    return single.select(
        "member_id", "first_name", "last_name", "store_id", shifted.alias("reg_date")
    )


def conflicting_members(raw: DataFrame) -> DataFrame:
    """Member ids held by rows that are not all exact copies, and where they differ."""
    value_cols = list(MEMBER_COLUMNS[1:])
    distinct_rows = raw.groupBy(*MEMBER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")]
    for c in value_cols:
        aggs += [
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
            F.count(c).alias(f"_cnt_{c}"),
        ]
    per_id = distinct_rows.groupBy("member_id").agg(*aggs).where(F.col("distinct_rows") >= 2)
    differs = [
        F.when(
            (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
            | ((F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("distinct_rows"))),
            F.lit(c),
        )
        for c in value_cols
    ]
    return per_id.select(
        "member_id",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.array_compact(F.array(*differs)).alias("differing_columns"),
    )


# ---------------------------------------------------------------- refused rows

# Every input row is either loaded or refused.  The first reason that applies names the row:
# incomplete (a product with a missing field, or a row without its key), bad_date (present but no
# real date), over_long, conflict (rows of the id differ), repeat (a further copy of a loaded row).

def _refused(raw: DataFrame, columns: tuple[str, ...], reason: Column, compared: Column) -> DataFrame:
    """Rows of ``raw`` that are not loaded; ids conflict if their ``compared`` rows differ."""
    key = columns[0]
    rows = raw.groupBy(*columns).agg(F.count("*").alias("_n")).withColumn("reason", reason)
    conflicts = rows.where(compared).groupBy(key).agg(F.count("*").alias("_versions")).where("_versions > 1")
    named = rows.join(conflicts, key, "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_versions") > 1, "conflict"), F.lit("repeat")))
    left = named.withColumn("_n", F.col("_n") - (F.col("reason") == "repeat").cast("int")).where("_n > 0")
    blocks = left.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(COPIES_AT_ONCE).cast("long"))))
    copies = blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.least(F.col("_n") - F.col("_from"), F.lit(COPIES_AT_ONCE)).cast("int"))))
    return copies.select(*columns, "reason")


def refused_products(raw: DataFrame) -> DataFrame:
    """Catalogue rows that the product load does not load, with the reason."""
    missing = F.lit(False)
    for flag in product_missing_flags(raw).values():
        missing = missing | flag
    long = too_long(F.col("description")) | too_long(F.col("category"))
    return _refused(raw, PRODUCT_COLUMNS, F.when(missing, "incomplete").when(long, "over_long"), ~missing)


def refused_members(raw: DataFrame) -> DataFrame:
    """Member rows that the member load does not load, with the reason."""
    date = clean_text(F.col("reg_date"))
    long = too_long(F.col("first_name")) | too_long(F.col("last_name"))
    reason = F.when(F.col("member_id").isNull(), "incomplete").when(fails(date, parse_date(date)), "bad_date").when(long, "over_long")
    return _refused(raw, MEMBER_COLUMNS, reason, F.col("reason").isNull())


# ---------------------------------------------------------------- stores

def store_problems(raw: DataFrame) -> dict[str, int]:
    """Counts of null keys, repeated keys and over-long text in a store list."""
    keys = raw.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.greatest(too_long(F.col("city")).cast("int"), too_long(F.col("email")).cast("int"))).alias("long"),
    )
    row = keys.agg(
        F.sum(F.when(F.col("store_id").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(F.col("store_id").isNotNull() & (F.col("n") > 1), 1).otherwise(0)).alias("repeated_keys"),
        F.sum(F.col("long")).alias("long_text"),
    ).first()
    return {k: int(row[k] or 0) for k in ("null_keys", "repeated_keys", "long_text")}


def loaded_stores(raw: DataFrame) -> DataFrame:
    """The store table: values exactly as given, after the key and length checks."""
    problems = store_problems(raw)
    if any(problems.values()):
        raise ValueError(f"store list rejected, nothing written: {problems}")
    return raw.select("store_id", "city", "email")


# ---------------------------------------------------------------- normal form

def _nfc(series):
    import unicodedata

    return series.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def nfc(c: Column) -> Column:
    """Unicode NFC normal form (Spark has no built-in; an Arrow-batched helper)."""
    from pyspark.sql.functions import pandas_udf

    return pandas_udf(_nfc, "string")(c)


def normal_description(c: Column) -> Column:
    """NFC, trimmed, inner white space runs made one space, then lower case."""
    collapsed = F.regexp_replace(nfc(c), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def colliding_descriptions(products: DataFrame) -> DataFrame:
    """Normal forms of descriptions held by two or more distinct product ids."""
    norm = products.select(normal_description(F.col("description")).alias("norm_description"), "product_id")
    grouped = norm.where(F.col("norm_description").isNotNull()).groupBy("norm_description").agg(
        F.array_sort(F.collect_set("product_id")).alias("product_ids")
    )
    return grouped.select(
        "norm_description", F.size("product_ids").cast("bigint").alias("product_count"), "product_ids"
    ).where(F.col("product_count") >= 2)


# ---------------------------------------------------------------- jobs

def _write(spark: SparkSession, tables_dir: str, df: DataFrame, table: str) -> DataFrame:
    return Warehouse(spark, default_root(spark, tables_dir)).replace(df, table)


def load_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw member file into the member table, store the refused rows, and return the table."""
    raw = RetailTables(spark, tables_dir).members
    _write(spark, tables_dir, refused_members(raw), "member_refused")
    return _write(spark, tables_dir, loaded_members(raw), "member")


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw catalogue into the product table, store the refused rows, and return the table."""
    raw = RetailTables(spark, tables_dir).products
    _write(spark, tables_dir, refused_products(raw), "product_refused")
    return _write(spark, tables_dir, loaded_products(raw), "product")


def load_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check and load the store list into the store table and return the table."""
    return _write(spark, tables_dir, loaded_stores(RetailTables(spark, tables_dir).stores), "store")


def load_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the refused member and product rows whole; return table, row id and reason of each."""
    raw = RetailTables(spark, tables_dir)
    members = _write(spark, tables_dir, refused_members(raw.members), "member_refused")
    products = _write(spark, tables_dir, refused_products(raw.products), "product_refused")
    return members.select(F.lit("members").alias("table_name"), F.col("member_id").alias("row_id"), "reason").union(
        products.select(F.lit("products"), "product_id", "reason"))


def incomplete_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows the product load drops for a missing field."""
    return incomplete_product_rows(RetailTables(spark, tables_dir).products)


def member_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ids whose rows disagree, and in which fields."""
    return conflicting_members(RetailTables(spark, tables_dir).members)


def description_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions shared by several loaded products once case and spacing are ignored."""
    return colliding_descriptions(loaded_products(RetailTables(spark, tables_dir).products))
