"""Integrity checks that return the offending rows.

Parquet tables enforce no keys, so the constraints a relational store would
declare are checks here.  Each check reads only the columns it needs and
aggregates before it joins: key counts are combined map-side, and only the
(normally few) offending keys are joined back to their rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.text import clean_text, fails, parse_date, too_long
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.plans.deliveries import conform_headers, conform_lines
from tillroll.plans.dimensions import loaded_members, loaded_products
from tillroll.plans.reports import CATALOGUE_BROADCAST_ROWS
from tillroll.sources.tables import RetailTables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- keys

def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Null keys and keys held by more than one row, with their distinct rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    offending = counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
    offending_keys = offending.select(F.col(key).alias("_k"))
    rows = df.join(offending_keys, df[key].eqNullSafe(offending_keys["_k"]), "left_semi")
    distinct_rows = (
        rows.groupBy(*df.columns)
        .count()
        .groupBy(F.col(key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    joined = offending.join(distinct_rows, offending[key].eqNullSafe(distinct_rows["_k"]), "inner")
    return joined.select(
        F.lit(table_name).alias("table_name"),
        offending[key].cast("string").alias("key_value"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
    )


def primary_key_report(tables: RetailTables) -> DataFrame:
    return _union(
        [key_violations(tables.read(t), t, k) for t, k in schemas.PRIMARY_KEYS.items()]
    )


# ---------------------------------------------------------------- references

def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, reference: str) -> DataFrame:
    """Non-null child values with no parent, with the number of child rows holding each."""
    counts = (
        child.where(F.col(child_key).isNotNull())
        .groupBy(child_key)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_key).alias(child_key)).where(F.col(child_key).isNotNull())
    missing = counts.join(parents, child_key, "left_anti")
    return missing.select(
        F.lit(reference).alias("reference"),
        F.col(child_key).cast("string").alias("child_value"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def foreign_key_report(tables: RetailTables) -> DataFrame:
    hdr, dtl = tables.hdr, tables.dtl
    catalogue = broadcast_if_bounded(
        loaded_products(tables.products), CATALOGUE_BROADCAST_ROWS, bound_by=tables.products
    )
    return _union(
        [
            orphans(hdr, "member_id", loaded_members(tables.members), "member_id", "hdr_member"),
            orphans(dtl, "tran_id", hdr, "tran_id", "dtl_header"),
            orphans(dtl, "product_id", catalogue, "product_id", "dtl_product"),
        ]
    )


# ---------------------------------------------------------------- types

def _offending_values(df: DataFrame, table_name: str, checks: dict[str, Column]) -> DataFrame:
    """Unpivot (column, value) pairs whose check is true and count their rows."""
    pairs = F.array(
        *[
            F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c, bad in checks.items()
        ]
    )
    exploded = df.select(F.explode(F.array_compact(pairs)).alias("p")).select("p.*")
    return exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "value",
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def type_report(tables: RetailTables) -> DataFrame:
    frames = []
    for name in ("stores", "products", "members", "tran_hdr", "tran_dtl"):
        df = tables.read(name)
        checks = {
            f.name: too_long(F.col(f.name))
            for f in schemas.RAW[name].fields
            if f.dataType.simpleString() == "string"
        }
        if name == "members":
            reg = clean_text(F.col("reg_date"))
            checks["reg_date"] = checks["reg_date"] | fails(reg, parse_date(reg))
        frames.append(_offending_values(df, name, checks))
    for name, conform in (("daily_hdr", conform_headers), ("daily_dtl", conform_lines)):
        raw = tables.read(name)
        flags = conform(raw, with_flags=True)
        checks = {c: F.col(f"_bad_{c}") | too_long(F.col(c)) for c in raw.columns}
        frames.append(_offending_values(flags, name, checks))
    return _union(frames)


# ---------------------------------------------------------------- lines

def pricing_rule_breaks(products_raw: DataFrame, dtl: DataFrame) -> DataFrame:
    cat = broadcast_if_bounded(loaded_products(products_raw), CATALOGUE_BROADCAST_ROWS, bound_by=products_raw)
    joined = dtl.join(cat.select("product_id", "price", "max_qty"), "product_id", "inner")
    expected = (F.col("price") * F.col("qty")).cast("decimal(20,2)")
    rules = F.array_compact(
        F.array(
            F.when(F.col("qty") > F.col("max_qty"), F.lit("qty_over_max")),
            F.when(F.col("amt") != expected, F.lit("amount_mismatch")),
        )
    )
    return joined.select(
        "tran_id", "product_id", "qty", "amt", "max_qty",
        expected.alias("expected_amt"),
        F.explode(rules).alias("rule"),
    )


def date_mismatches(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    h = hdr.select("tran_id", F.col("tran_dt").alias("header_dt")).where(F.col("header_dt").isNotNull())
    d = dtl.select("tran_id", "product_id", F.col("tran_dt").alias("line_dt")).where(
        F.col("tran_id").isNotNull() & F.col("line_dt").isNotNull()
    )
    return d.join(h, "tran_id", "inner").where(F.col("line_dt") != F.col("header_dt")).select(
        "tran_id", "product_id", "line_dt", "header_dt",
        F.datediff("line_dt", "header_dt").alias("days_apart"),
    )


def headers_without_lines(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    line_ids = dtl.select("tran_id").where(F.col("tran_id").isNotNull()).distinct()
    return hdr.join(line_ids, "tran_id", "left_anti").select("tran_id", "member_id", "store_id", "tran_dt")


# ---------------------------------------------------------------- profile

def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and exact distinct non-null values for every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(c).alias(f"_nn{i}"), F.count_distinct(c).alias(f"_d{i}")]
    row = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_nn{i}").alias("_nn"),
                    F.col(f"_d{i}").alias("distinct_count"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return row.select(F.col("_rows"), stacked.alias("s")).select(
        F.lit(table_name).alias("table_name"),
        F.col("s.column_name").alias("column_name"),
        F.col("_rows").cast("bigint").alias("row_count"),
        (F.col("_rows") - F.col("s._nn")).cast("bigint").alias("null_count"),
        F.col("s.distinct_count").cast("bigint").alias("distinct_count"),
    )


# ---------------------------------------------------------------- jobs

def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated primary keys in stores, products, members and headers."""
    return primary_key_report(RetailTables(spark, tables_dir))


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child values with no parent on the header-member, line-header and line-product references."""
    return foreign_key_report(RetailTables(spark, tables_dir))


def type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that would not fit the stored types, per table, column and value."""
    return type_report(RetailTables(spark, tables_dir))


def line_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines above their product's quantity cap or not priced at price times quantity."""
    t = RetailTables(spark, tables_dir)
    return pricing_rule_breaks(t.products, t.dtl)


def line_date_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose own date differs from their header's date."""
    t = RetailTables(spark, tables_dir)
    return date_mismatches(t.hdr, t.dtl)


def empty_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers with no lines, which the member reports leave out."""
    t = RetailTables(spark, tables_dir)
    return headers_without_lines(t.hdr, t.dtl)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of every column of every raw table."""
    t = RetailTables(spark, tables_dir)
    return _union([profile_table(t.read(name), name) for name in schemas.RAW])
