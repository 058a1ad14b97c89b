"""The member and product sales reports and their shared inputs.

Plans aggregate before they join wherever the grouping allows:

* Lines are first summed per basket (``tran_id``).  Partial aggregation runs
  before the shuffle, and the per-basket result is already hash-partitioned on
  ``tran_id``, so joining it to the headers adds no exchange on the line side.
  Member reports then aggregate basket rows, never line rows.
* Product reports sum lines per product first and only then attach the
  catalogue, so a product on a large share of all lines (a carrier bag on
  every tenth line) is combined map-side instead of landing in one task.

Money stays exact: decimal(10,2) amounts sum to decimal(20,2) and means are
rounded once, half-up, by :func:`tillroll.functions.money.half_up_mean`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum, half_up_mean
from tillroll.operators.joins import broadcast_if_bounded
from tillroll.plans.dimensions import loaded_products
from tillroll.sources.tables import RetailTables

# Rows a loaded catalogue may have and still be broadcast to every task.
CATALOGUE_BROADCAST_ROWS = 1_000_000


# ---------------------------------------------------------------- building blocks

def line_sums_per_basket(dtl: DataFrame) -> DataFrame:
    """Per non-null tran_id: line count, units and exact amount of its lines."""
    return (
        dtl.where(F.col("tran_id").isNotNull())
        .groupBy("tran_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("qty").cast("bigint").alias("basket_qty"),
            exact_sum(F.col("amt")).alias("basket_amt"),
        )
    )


def baskets(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    """One row per header with at least one line, with its line totals."""
    return hdr.join(line_sums_per_basket(dtl), "tran_id", "inner").select(
        "tran_id", "member_id", "store_id", "tran_dt", "n_lines", "basket_qty", "basket_amt"
    )


def lines_with_header(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    """Each line that has a header, with the header's member, store and date."""
    return (
        dtl.where(F.col("tran_id").isNotNull())
        .select("tran_id", "product_id", "qty", "amt")
        .join(hdr.select("tran_id", "member_id", "store_id", "tran_dt"), "tran_id", "inner")
        .select("tran_id", "member_id", "store_id", "tran_dt", "product_id", "qty", "amt")
    )


def catalogue(products_raw: DataFrame) -> DataFrame:
    """The loaded catalogue, marked for broadcast when its size allows."""
    return broadcast_if_bounded(loaded_products(products_raw), CATALOGUE_BROADCAST_ROWS, bound_by=products_raw)


def lines_with_product(products_raw: DataFrame, dtl: DataFrame) -> DataFrame:
    """Each line whose product is in the loaded catalogue, with catalogue fields."""
    cat = catalogue(products_raw).select("product_id", "description", "category", "price")
    return dtl.join(cat, "product_id", "inner").select(
        "tran_id", "tran_dt", "product_id", "description", "category", "price", "qty", "amt"
    )


def largest_first(measure: str, key: str) -> list:
    return [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_first()]


# ---------------------------------------------------------------- reports

def total_sales_by_member(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    b = baskets(hdr, dtl)
    out = b.groupBy("member_id").agg(exact_sum(F.col("basket_amt")).alias("total_sale"))
    return out.orderBy(*largest_first("total_sale", "member_id"))


def avg_basket_by_member(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    b = baskets(hdr, dtl)
    out = b.groupBy("member_id").agg(
        F.sum("basket_amt").alias("_s"),
        F.count("basket_amt").alias("_n"),
        F.count(F.lit(1)).alias("num_trans"),
    )
    out = out.select(
        "member_id",
        half_up_mean(F.col("_s"), F.col("_n")).alias("avg_sale"),
        F.col("num_trans").cast("bigint").alias("num_trans"),
    )
    return out.orderBy(*largest_first("avg_sale", "member_id"))


def yearly_sales_by_member(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    b = baskets(hdr, dtl)
    out = b.groupBy("member_id", F.year("tran_dt").alias("year")).agg(
        exact_sum(F.col("basket_amt")).alias("yearly_sales")
    )
    return out.orderBy(F.col("member_id").asc_nulls_first(), F.col("year").asc_nulls_first())


def product_sums(dtl: DataFrame) -> DataFrame:
    return (
        dtl.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("amt").alias("_amt"),
            F.count("amt").alias("_n_amt"),
            F.sum("qty").alias("_qty"),
            F.count("qty").alias("_n_qty"),
        )
    )


def product_totals(products_raw: DataFrame, sums: DataFrame) -> DataFrame:
    cat = catalogue(products_raw).select("product_id", "description")
    out = sums.join(cat, "product_id", "inner").select(
        "product_id",
        "description",
        F.col("_amt").cast("decimal(20,2)").alias("total_sale"),
        F.col("_qty").cast("bigint").alias("total_qty_sold"),
    )
    return out.orderBy(*largest_first("total_sale", "product_id"))


def product_means(products_raw: DataFrame, sums: DataFrame) -> DataFrame:
    cat = catalogue(products_raw).select("product_id", "description")
    out = sums.join(cat, "product_id", "inner").select(
        "product_id",
        "description",
        half_up_mean(F.col("_amt"), F.col("_n_amt")).alias("avg_sale"),
        half_up_mean(F.col("_qty"), F.col("_n_qty")).alias("avg_qty_sold"),
    )
    return out.orderBy(*largest_first("avg_sale", "product_id"))


def total_sales_by_product(products_raw: DataFrame, dtl: DataFrame) -> DataFrame:
    return product_totals(products_raw, product_sums(dtl))


def avg_sales_by_product(products_raw: DataFrame, dtl: DataFrame) -> DataFrame:
    return product_means(products_raw, product_sums(dtl))


# ---------------------------------------------------------------- jobs

def member_total_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per member over all baskets, largest first."""
    t = RetailTables(spark, tables_dir)
    return total_sales_by_member(t.hdr, t.dtl)


def member_avg_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean basket value and basket count per member, largest mean first."""
    t = RetailTables(spark, tables_dir)
    return avg_basket_by_member(t.hdr, t.dtl)


def member_yearly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per member and calendar year of the basket date."""
    t = RetailTables(spark, tables_dir)
    return yearly_sales_by_member(t.hdr, t.dtl)


def product_total_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units sold per product, largest revenue first."""
    t = RetailTables(spark, tables_dir)
    return total_sales_by_product(t.products, t.dtl)


def product_avg_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean line amount and mean line quantity per product, largest mean first."""
    t = RetailTables(spark, tables_dir)
    return avg_sales_by_product(t.products, t.dtl)


def member_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket lines enriched with their header's member, store and date."""
    t = RetailTables(spark, tables_dir)
    return lines_with_header(t.hdr, t.dtl)


def product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket lines enriched with catalogue description, category and price."""
    t = RetailTables(spark, tables_dir)
    return lines_with_product(t.products, t.dtl)


def basket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per basket with lines: member, store, date, lines, units, value."""
    t = RetailTables(spark, tables_dir)
    return baskets(t.hdr, t.dtl)


def headers_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket ids with their dates, in date order (nulls first), then id order."""
    hdr = RetailTables(spark, tables_dir).hdr
    return hdr.select("tran_id", "tran_dt").orderBy(
        F.col("tran_dt").asc_nulls_first(), F.col("tran_id").asc()
    )


# ---------------------------------------------------------------- approximate money

def _float_amt(df: DataFrame) -> DataFrame:
    """Amounts stored as single-precision floats, summed in double precision."""
    return df.withColumn("famt", F.col("amt").cast("float").cast("double"))


def _float_round(value: Column) -> Column:
    """Two decimals as floating-point arithmetic rounds them: ties of the scaled value go to even."""
    return F.rint(value * 100) / 100


def float_money(hdr: DataFrame, dtl: DataFrame, products_raw: DataFrame) -> DataFrame:
    """The five reports over float money, in one long table.  Float values round half to even, mean quantities half away from zero.

    Columns: report, member_id, product_id, year, measure, value.  Comparing
    it with the exact reports shows where float storage and tie rounding move
    a reported figure.
    """
    lines = _float_amt(dtl.where(F.col("tran_id").isNotNull()))
    per_basket = lines.groupBy("tran_id").agg(F.sum("famt").alias("famt"))
    b = hdr.select("tran_id", "member_id", "tran_dt").join(per_basket, "tran_id", "inner")

    def long(df, report, measure, value, member=None, product=None, year=None):
        return df.select(
            F.lit(report).alias("report"),
            (member if member is not None else F.lit(None)).cast("bigint").alias("member_id"),
            (product if product is not None else F.lit(None)).cast("bigint").alias("product_id"),
            (year if year is not None else F.lit(None)).cast("int").alias("year"),
            F.lit(measure).alias("measure"),
            value.cast("double").alias("value"),
        )

    m_total = b.groupBy("member_id").agg(_float_round(F.sum("famt")).alias("v"))
    m_avg = b.groupBy("member_id").agg(_float_round(F.avg("famt")).alias("v"), F.count(F.lit(1)).alias("n"))
    m_year = b.groupBy("member_id", F.year("tran_dt").alias("y")).agg(F.sum("famt").alias("v"))
    cat = catalogue(products_raw).select("product_id")
    p = _float_amt(dtl).join(cat, "product_id", "inner").groupBy("product_id").agg(
        _float_round(F.sum("famt")).alias("total"),
        F.sum("qty").alias("qty"),
        _float_round(F.avg("famt")).alias("avg"),
        F.round(F.avg("qty"), 2).alias("avg_qty"),
    )
    parts = [
        long(m_total, "member_total_sales", "total_sale", F.col("v"), member=F.col("member_id")),
        long(m_avg, "member_avg_basket", "avg_sale", F.col("v"), member=F.col("member_id")),
        long(m_avg, "member_avg_basket", "num_trans", F.col("n"), member=F.col("member_id")),
        long(m_year, "member_yearly_sales", "yearly_sales", F.col("v"), member=F.col("member_id"), year=F.col("y")),
        long(p, "product_total_sales", "total_sale", F.col("total"), product=F.col("product_id")),
        long(p, "product_total_sales", "total_qty_sold", F.col("qty"), product=F.col("product_id")),
        long(p, "product_avg_sales", "avg_sale", F.col("avg"), product=F.col("product_id")),
        long(p, "product_avg_sales", "avg_qty_sold", F.col("avg_qty"), product=F.col("product_id")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def float_money_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five sales reports with approximate float money and tie-to-even rounding."""
    t = RetailTables(spark, tables_dir)
    return float_money(t.hdr, t.dtl, t.products)
