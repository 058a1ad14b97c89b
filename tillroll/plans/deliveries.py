"""Daily deliveries: conforming raw text, the stored date mark, and what each
delivery would add or skip.

A delivery is a pair of text tables (headers and lines) named by day.  Rows
are conformed by column name: trimmed, missing spellings mapped to NULL, and
parsed strictly; a present value that does not parse becomes NULL and clears
``conform_ok``.

The mark is the latest stored header date.  It is one value, computed once
with an aggregation and passed to the plans as a literal, so later plans
never re-evaluate it against tables that may have changed meanwhile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import flag_membership
from tillroll.functions.text import clean_text, fails, parse_date, parse_integer, parse_money, too_long
from tillroll.sources.tables import RetailTables


# ---------------------------------------------------------------- conforming

def conform_headers(raw: DataFrame, with_flags: bool = False) -> DataFrame:
    """Typed delivery headers with ``conform_ok``; or raw text plus per-column failure flags."""
    tran_id = clean_text(F.col("tran_id"))
    store_c, member_c, dt_c = (clean_text(F.col(c)) for c in ("store_id", "member_id", "tran_dt"))
    store, member, day = parse_integer(store_c, "int"), parse_integer(member_c, "bigint"), parse_date(dt_c)
    bad = {
        "delivery": F.lit(False),
        "tran_id": too_long(tran_id),
        "store_id": fails(store_c, store),
        "member_id": fails(member_c, member),
        "tran_dt": fails(dt_c, day),
    }
    if with_flags:
        return raw.select(*raw.columns, *[b.alias(f"_bad_{c}") for c, b in bad.items()])
    ok = ~(bad["tran_id"] | bad["store_id"] | bad["member_id"] | bad["tran_dt"])
    return raw.select(
        clean_text(F.col("delivery")).alias("delivery"),
        tran_id.alias("tran_id"),
        store.alias("store_id"),
        member.alias("member_id"),
        day.alias("tran_dt"),
        ok.alias("conform_ok"),
    )


def conform_lines(raw: DataFrame, with_flags: bool = False) -> DataFrame:
    """Typed delivery lines with ``conform_ok``; or raw text plus per-column failure flags."""
    tran_id = clean_text(F.col("tran_id"))
    prod_c, qty_c, amt_c, dt_c = (clean_text(F.col(c)) for c in ("product_id", "qty", "amt", "tran_dt"))
    prod, qty = parse_integer(prod_c, "bigint"), parse_integer(qty_c, "int")
    amt, day = parse_money(amt_c), parse_date(dt_c)
    bad = {
        "delivery": F.lit(False),
        "tran_id": too_long(tran_id),
        "product_id": fails(prod_c, prod),
        "qty": fails(qty_c, qty),
        "amt": fails(amt_c, amt),
        "tran_dt": fails(dt_c, day),
    }
    if with_flags:
        return raw.select(*raw.columns, *[b.alias(f"_bad_{c}") for c, b in bad.items()])
    ok = ~(bad["tran_id"] | bad["product_id"] | bad["qty"] | bad["amt"] | bad["tran_dt"])
    return raw.select(
        clean_text(F.col("delivery")).alias("delivery"),
        tran_id.alias("tran_id"),
        prod.alias("product_id"),
        qty.alias("qty"),
        amt.alias("amt"),
        day.alias("tran_dt"),
        ok.alias("conform_ok"),
    )


# ---------------------------------------------------------------- the mark

def mark_of(hdr: DataFrame) -> dt.date | None:
    """The latest stored header date (None when no header is dated)."""
    return hdr.agg(F.max("tran_dt")).first()[0]


def after_mark(day: Column, mark: dt.date | None) -> Column:
    """Dated after the mark; every dated row when there is no mark."""
    if mark is None:
        return day.isNotNull()
    return day > F.lit(mark)


def mark_literal(mark: dt.date | None) -> Column:
    return F.lit(mark).cast("date")


def mark_summary(hdr: DataFrame) -> DataFrame:
    """One row: the mark and the number of headers dated on it."""
    per_day = hdr.where(F.col("tran_dt").isNotNull()).groupBy("tran_dt").agg(F.count(F.lit(1)).alias("n"))
    return per_day.agg(
        F.max("tran_dt").alias("mark"),
        F.coalesce(F.max_by("n", "tran_dt"), F.lit(0)).cast("bigint").alias("headers_on_mark"),
    )


def freshness(typed_hdr: DataFrame, mark: dt.date | None) -> DataFrame:
    """Per delivery: its latest dated header and whether that is after the mark."""
    per = typed_hdr.groupBy("delivery").agg(F.max("tran_dt").alias("latest_dt"))
    return per.select(
        "delivery",
        "latest_dt",
        mark_literal(mark).alias("mark"),
        F.coalesce(after_mark(F.col("latest_dt"), mark), F.lit(False)).alias("fresh"),
    )


def new_headers(typed_hdr: DataFrame, mark: dt.date | None) -> DataFrame:
    """Headers dated after the mark.  Such a header opens its own delivery's gate."""
    return typed_hdr.where(after_mark(F.col("tran_dt"), mark)).select(
        "delivery", "tran_id", "store_id", "member_id", "tran_dt"
    )


def new_lines(typed_hdr: DataFrame, typed_dtl: DataFrame, mark: dt.date | None) -> DataFrame:
    """Lines dated after the mark, from deliveries whose header gate is open."""
    open_deliveries = typed_hdr.where(after_mark(F.col("tran_dt"), mark)).select("delivery").distinct()
    return (
        typed_dtl.where(after_mark(F.col("tran_dt"), mark))
        .join(open_deliveries, "delivery", "left_semi")
        .select("delivery", "tran_id", "product_id", "qty", "amt", "tran_dt")
    )


def skipped_rows(typed_hdr: DataFrame, typed_dtl: DataFrame, hdr: DataFrame, mark: dt.date | None) -> DataFrame:
    """Delivery rows the mark rule skips, as undated, replay of a stored basket, or late."""
    def skipped(df: DataFrame, kind: str) -> DataFrame:
        cond = F.col("tran_dt").isNull()
        if mark is not None:
            cond = cond | (F.col("tran_dt") <= F.lit(mark))
        return df.where(cond).select("delivery", F.lit(kind).alias("kind"), "tran_id", "tran_dt")

    rows = skipped(typed_hdr, "header").unionByName(skipped(typed_dtl, "line"))
    flagged = flag_membership(rows, "tran_id", hdr, "tran_id", "_stored")
    reason = (
        F.when(F.col("tran_dt").isNull(), "undated")
        .when(F.col("_stored"), "replay")
        .otherwise("late")
    )
    return flagged.select("delivery", "kind", "tran_id", "tran_dt", reason.alias("reason"))


def profile_deliveries(typed_hdr: DataFrame, typed_dtl: DataFrame) -> DataFrame:
    h = typed_hdr.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("header_rows"),
        F.count_distinct("tran_id").alias("baskets"),
        F.min("tran_dt").alias("min_dt"),
        F.max("tran_dt").alias("max_dt"),
        F.sum((~F.col("conform_ok")).cast("int")).alias("_bad_h"),
        (F.count("tran_id") - F.count_distinct("tran_id")).alias("repeated_headers"),
    )
    d = typed_dtl.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum((~F.col("conform_ok")).cast("int")).alias("_bad_d"),
    )
    j = h.join(d, "delivery", "full_outer")
    zero = F.lit(0)
    return j.select(
        "delivery",
        F.coalesce("header_rows", zero).cast("bigint").alias("header_rows"),
        F.coalesce("line_rows", zero).cast("bigint").alias("line_rows"),
        F.coalesce("baskets", zero).cast("bigint").alias("baskets"),
        "min_dt",
        "max_dt",
        (F.coalesce("_bad_h", zero) + F.coalesce("_bad_d", zero)).cast("bigint").alias("bad_rows"),
        F.coalesce("repeated_headers", zero).cast("bigint").alias("repeated_headers"),
    )


def arrival_lag(typed_hdr: DataFrame) -> DataFrame:
    """Per delivery and lag: headers dated that many days before the delivery's day.

    The delivery's day comes from its name (``d`` followed by ``yyyyMMdd``);
    undated headers are left out, and a delivery whose name tells no day has a null lag.
    """
    day = F.try_to_date(F.regexp_extract(F.col("delivery"), r"^d([0-9]{8})$", 1), "yyyyMMdd")
    dated = typed_hdr.select("delivery", day.alias("delivery_dt"), "tran_dt").where(
        F.col("tran_dt").isNotNull()
    )
    return dated.groupBy("delivery", F.datediff("delivery_dt", "tran_dt").alias("lag_days")).agg(
        F.count(F.lit(1)).cast("bigint").alias("headers")
    )


# ---------------------------------------------------------------- jobs

def typed_daily_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery header text conformed to the header schema, with a conform flag."""
    return conform_headers(RetailTables(spark, tables_dir).daily_hdr)


def typed_daily_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery line text conformed to the line schema, with a conform flag."""
    return conform_lines(RetailTables(spark, tables_dir).daily_dtl)


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored header date and the number of headers on it."""
    return mark_summary(RetailTables(spark, tables_dir).hdr)


def batch_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery, whether any header is newer than the stored mark."""
    t = RetailTables(spark, tables_dir)
    return freshness(conform_headers(t.daily_hdr), mark_of(t.hdr))


def incremental_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers each delivery would append when judged alone against the stored mark."""
    t = RetailTables(spark, tables_dir)
    return new_headers(conform_headers(t.daily_hdr), mark_of(t.hdr))


def incremental_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines each delivery would append when judged alone against the stored mark."""
    t = RetailTables(spark, tables_dir)
    return new_lines(conform_headers(t.daily_hdr), conform_lines(t.daily_dtl), mark_of(t.hdr))


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery rows the mark rule skips, with the reason."""
    t = RetailTables(spark, tables_dir)
    return skipped_rows(conform_headers(t.daily_hdr), conform_lines(t.daily_dtl), t.hdr, mark_of(t.hdr))


def delivery_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery, how many headers are dated each number of days before its day."""
    return arrival_lag(conform_headers(RetailTables(spark, tables_dir).daily_hdr))


def delivery_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: rows, baskets, date span, unconformable and repeated rows."""
    t = RetailTables(spark, tables_dir)
    return profile_deliveries(conform_headers(t.daily_hdr), conform_lines(t.daily_dtl))
