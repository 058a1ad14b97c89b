"""Deriving reproducible basket tables from a calendar and the dimensions.

Headers: each calendar day gets a drawn number of baskets (1-10 on weekdays,
15-24 on Saturdays and Sundays); each basket gets a store and a member drawn
uniformly with replacement.  Lines: each header gets 1-10 lines; each line a
product drawn uniformly from the catalogue, a quantity from 1 to the product's
cap, and the amount price x quantity.

Every draw is keyed on the seed and the row it belongs to
(:mod:`tillroll.functions.draw`), and dimension keys are numbered by rank
(:mod:`tillroll.operators.numbering`), so the same seed and inputs give the
same rows on any partitioning or cluster size.  Rows are expanded with
``posexplode`` after the per-day or per-header counts are drawn, in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.draw import draw
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.operators.numbering import number_by_key
from tillroll.plans.analytics import calendar
from tillroll.sources.workspace import new_run_dir

GEN_START = dt.date(2022, 1, 1)
GEN_END = dt.date(2024, 12, 31)
DEFAULT_SEED = 42
# Baskets per day, both ends included: weekdays, then Saturdays and Sundays.
WEEKDAY_BASKETS = (1, 10)
WEEKEND_BASKETS = (15, 24)
# Lines per basket, both ends included.
LINES_PER_BASKET = (1, 10)
# Largest line amount that fits decimal(10,2).
MAX_AMOUNT = "99999999.99"
DIMENSION_BROADCAST_ROWS = 1_000_000


def run_time_text(seed: int) -> str:
    """The time-of-day text shared by every basket id of one run, from the seed."""
    import hashlib

    micros = int(hashlib.md5(f"{seed}:time".encode()).hexdigest()[:12], 16) % (86_400 * 1_000_000)
    secs, us = divmod(micros, 1_000_000)
    h, rem = divmod(secs, 3600)
    m, s = divmod(rem, 60)
    return f"{h:02d}:{m:02d}:{s:02d}.{us:06d}"


def expand(df: DataFrame, count: str, index: str) -> DataFrame:
    """Repeat each row ``count`` times with a 0-based ``index``; a count of 0 gives no rows."""
    return df.select("*", F.posexplode(F.array_repeat(F.lit(0), F.col(count).cast("int"))).alias(index, "_unused")).drop(
        "_unused"
    )


def daily_volume(spark: SparkSession, seed: int, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day with its weekend flag and drawn basket count."""
    days = calendar(spark, start, end).withColumnRenamed("day", "tran_dt")
    weekend = F.weekday("tran_dt") >= 5
    n = F.when(weekend, draw(seed, "baskets", [F.col("tran_dt")], *WEEKEND_BASKETS)).otherwise(
        draw(seed, "baskets", [F.col("tran_dt")], *WEEKDAY_BASKETS)
    )
    return days.select("tran_dt", weekend.cast("int").alias("is_weekend"), n.alias("n"))


def headers(spark: SparkSession, member_ids: DataFrame, store_ids: DataFrame, workdir: str,
            seed: int = DEFAULT_SEED, start: dt.date = GEN_START, end: dt.date = GEN_END) -> DataFrame:
    members = number_by_key(member_ids.select("member_id").where(F.col("member_id").isNotNull()).distinct(),
                            "member_id", f"{workdir}/members")
    stores = number_by_key(store_ids.select("store_id").where(F.col("store_id").isNotNull()).distinct(),
                           "store_id", f"{workdir}/stores")
    n_members = members.count()
    n_stores = stores.count()
    if not n_members or not n_stores:
        raise ValueError("headers need at least one member and one store")
    days = daily_volume(spark, seed, start, end)
    baskets = expand(days, "n", "i")
    tran_id = F.concat(F.date_format("tran_dt", "yyyy-MM-dd"), F.lit("T" + run_time_text(seed) + "_"), F.col("i").cast("string"))
    baskets = baskets.select("tran_dt", tran_id.alias("tran_id"))
    baskets = baskets.select(
        "tran_id",
        "tran_dt",
        draw(seed, "store", [F.col("tran_id")], 0, n_stores - 1).alias("_s"),
        draw(seed, "member", [F.col("tran_id")], 0, n_members - 1).alias("_m"),
    )
    stores_b = broadcast_if_bounded(stores.select(F.col("idx").alias("_s"), "store_id"), DIMENSION_BROADCAST_ROWS)
    out = baskets.join(stores_b, "_s").join(members.select(F.col("idx").alias("_m"), "member_id"), "_m")
    return out.select("tran_id", F.col("store_id").cast("int"), F.col("member_id").cast("bigint"), "tran_dt")


def lines(hdr: DataFrame, catalogue: DataFrame, workdir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    products = number_by_key(catalogue.select("product_id", "price", "max_qty"), "product_id", f"{workdir}/products")
    n_products = products.count()
    if not n_products:
        raise ValueError("lines need a non-empty catalogue")
    per = hdr.select("tran_id", "tran_dt", draw(seed, "lines", [F.col("tran_id")], *LINES_PER_BASKET).alias("_n"))
    rows = expand(per, "_n", "j")
    rows = rows.select("tran_id", "tran_dt", "j", draw(seed, "product", [F.col("tran_id"), F.col("j")], 0, n_products - 1).alias("_p"))
    cat = broadcast_if_bounded(products.withColumnRenamed("idx", "_p"), DIMENSION_BROADCAST_ROWS)
    joined = rows.join(cat, "_p")
    qty = draw(seed, "qty", [F.col("tran_id"), F.col("j")], F.lit(1), F.col("max_qty")).cast("int")
    priced = joined.select("tran_id", "product_id", qty.alias("qty"), "price", "tran_dt")
    exact = (F.col("price") * F.col("qty")).cast("decimal(20,2)")
    amt = F.when(exact > F.lit(MAX_AMOUNT).cast("decimal(20,2)"), F.raise_error(F.lit("line amount exceeds decimal(10,2)"))).otherwise(exact)
    return priced.select("tran_id", F.col("product_id").cast("bigint"), "qty", amt.cast("decimal(10,2)").alias("amt"), "tran_dt")


def generate_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible header table from the calendar, the members and the stores (seed 42)."""
    from tillroll.sources.tables import RetailTables

    t = RetailTables(spark, tables_dir)
    return headers(spark, t.members, t.stores, new_run_dir(spark, "generate_headers"))


def generate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible priced line table for the stored headers and the loaded catalogue (seed 42)."""
    from tillroll.plans.dimensions import loaded_products
    from tillroll.sources.tables import RetailTables

    t = RetailTables(spark, tables_dir)
    return lines(t.hdr, loaded_products(t.products), new_run_dir(spark, "generate_lines"))
