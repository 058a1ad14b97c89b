"""Sales analytics over stored baskets: stores, products, categories, members, time.

Every plan aggregates as early as its grouping allows: lines are summed per
basket (or per product) before any join on a larger key, and member-level
results join the member table only after facts are rolled up per member.
Rollups combine map-side, so a member holding a large share of all baskets,
or a product on a large share of all lines, never lands whole in one task.
Windows only run over rows already aggregated to a bounded grain (the
products of one store, the categories or years or days of one member).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum, half_up_mean
from tillroll.operators.joins import broadcast_if_bounded, spread
from tillroll.operators.ranking import top_k_per_group
from tillroll.plans.dimensions import loaded_members
from tillroll.plans.reports import baskets, catalogue, line_sums_per_basket, yearly_sales_by_member
from tillroll.sources.tables import RetailTables

# Reporting span of the daily calendar, both ends included.
CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)
# Reference date of recency in the RFM report.
RFM_AS_OF = dt.date(2025, 1, 1)
# A member is at risk of lapsing when the days since the last basket exceed
# this many times the member's mean gap between active days.
LAPSE_FACTOR = 2.0
# Products listed per store in the best-seller report.
TOP_PRODUCTS_K = 10
# Fewest baskets a product pair needs to be reported.
PAIR_MIN_BASKETS = 20
# Stores a store list may have to be broadcast.
STORE_BROADCAST_ROWS = 1_000_000


def _month(c):
    return F.trunc(c, "month")


def headers_with_line_sums(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    """Every header, with its line count, units and value (0 / NULL when it has no lines)."""
    return hdr.join(line_sums_per_basket(dtl), "tran_id", "left")


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from start to end, both included, generated in parallel."""
    n = (end - start).days + 1
    return spark.range(0, n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))


def _weekend(c):
    return (F.weekday(c) >= 5).cast("int")


# ---------------------------------------------------------------- products

def rank_products_in_category(products_raw: DataFrame, dtl: DataFrame) -> DataFrame:
    sums = dtl.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        exact_sum(F.col("amt")).alias("total_sale")
    )
    cat = catalogue(products_raw).select("product_id", "category", "description")
    joined = sums.join(cat, "product_id", "inner")
    w = Window.partitionBy("category").orderBy(F.col("total_sale").desc_nulls_last())
    return joined.select(
        "category", "product_id", "description", "total_sale", F.rank().over(w).cast("int").alias("sale_rank")
    )


def best_sellers_per_store(hdr: DataFrame, dtl: DataFrame, k: int = TOP_PRODUCTS_K) -> DataFrame:
    lines = dtl.where(F.col("tran_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "tran_id", "product_id", "qty", "amt"
    )
    joined = lines.join(hdr.select("tran_id", "store_id"), "tran_id", "inner")
    per = joined.groupBy("store_id", "product_id").agg(
        F.sum("qty").cast("bigint").alias("units"), exact_sum(F.col("amt")).alias("sales")
    )
    order = [F.col("units").desc_nulls_last(), F.col("product_id").asc()]
    top = top_k_per_group(per, "store_id", order, k)
    return top.select("store_id", F.col("rank").cast("int").alias("rank"), "product_id", "units", "sales")


def unsold(products_raw: DataFrame, dtl: DataFrame) -> DataFrame:
    sold = dtl.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return catalogue(products_raw).join(sold, "product_id", "left_anti").select(
        "product_id", "description", "category", "price"
    )


def pair_counts(dtl: DataFrame, min_baskets: int = PAIR_MIN_BASKETS) -> DataFrame:
    """Baskets holding each unordered product pair, for pairs with enough support.

    Items below the support threshold cannot be in a frequent pair, so they
    are pruned before pairs are formed (the a-priori rule).  Pairs are formed
    by a self-join on the basket id: adaptive execution splits an oversized
    basket across tasks, and pair counts combine map-side before the shuffle.
    """
    items = (
        dtl.where(F.col("tran_id").isNotNull() & F.col("product_id").isNotNull())
        .select("tran_id", "product_id")
        .distinct()
    )
    n_baskets = items.select("tran_id").distinct().count()
    frequent = items.groupBy("product_id").count().where(F.col("count") >= min_baskets).select("product_id")
    kept = items.join(frequent, "product_id", "left_semi")
    a = kept.select("tran_id", F.col("product_id").alias("product_a"))
    b = kept.select("tran_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "tran_id", "inner").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    return counted.where(F.col("baskets") >= min_baskets).select(
        "product_a",
        "product_b",
        F.col("baskets").cast("bigint").alias("baskets"),
        (F.col("baskets") / F.lit(float(n_baskets) if n_baskets else None)).cast("double").alias("support"),
    )


def category_year_sales(products_raw: DataFrame, dtl: DataFrame) -> DataFrame:
    per_product = (
        dtl.where(F.col("product_id").isNotNull())
        .groupBy("product_id", F.year("tran_dt").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("qty").alias("_units"),
            F.sum("amt").alias("_sales"),
        )
    )
    cat = catalogue(products_raw).select("product_id", "category")
    joined = per_product.join(cat, "product_id", "inner")
    return joined.groupBy("category", "year").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum("_sales").cast("decimal(20,2)").alias("sales"),
        F.count(F.lit(1)).cast("bigint").alias("products"),
    )


def repeat_rate(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    rows = dtl.count()
    lines = dtl.where(F.col("tran_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "tran_id", "product_id"
    )
    members = hdr.where(F.col("member_id").isNotNull()).select("tran_id", "member_id")
    bought = spread(lines, rows, "tran_id").join(members, "tran_id", "inner").distinct()
    purchases = spread(bought.select("product_id", "member_id"), rows, "product_id", "member_id")
    per_member = purchases.groupBy("product_id", "member_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_member.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum((F.col("n") >= 2).cast("int")).alias("repeat_buyers"),
    )
    return out.select(
        "product_id",
        F.col("buyers").cast("bigint").alias("buyers"),
        F.col("repeat_buyers").cast("bigint").alias("repeat_buyers"),
        (F.col("repeat_buyers") / F.col("buyers")).cast("double").alias("repeat_rate"),
    )


# ---------------------------------------------------------------- baskets and stores

def size_distribution(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    per = headers_with_line_sums(hdr.select("tran_id"), dtl)
    counts = per.groupBy(F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")).agg(
        F.count(F.lit(1)).alias("baskets")
    )
    n_headers = hdr.count()
    share = F.col("baskets") / F.lit(float(n_headers) if n_headers else None)
    return counts.select(
        "n_lines", F.col("baskets").cast("bigint").alias("baskets"), share.cast("double").alias("share")
    )


def anonymous_share(hdr: DataFrame) -> DataFrame:
    out = hdr.groupBy("store_id", F.year("tran_dt").alias("year")).agg(
        F.count(F.lit(1)).alias("baskets"), F.sum(F.col("member_id").isNull().cast("int")).alias("anonymous")
    )
    return out.select(
        "store_id",
        "year",
        F.col("baskets").cast("bigint").alias("baskets"),
        F.col("anonymous").cast("bigint").alias("anonymous"),
        (F.col("anonymous") / F.col("baskets")).cast("double").alias("share"),
    )


def unique_store_cities(stores: DataFrame) -> DataFrame:
    """City per store id, only where the id is held by one row."""
    per = stores.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), F.first("city").alias("city"))
    return per.where(F.col("store_id").isNotNull() & (F.col("n") == 1)).select("store_id", "city")


def store_year_sales(hdr: DataFrame, dtl: DataFrame, stores: DataFrame) -> DataFrame:
    b = baskets(hdr, dtl)
    per = b.groupBy("store_id", F.year("tran_dt").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("baskets"),
        F.sum("n_lines").cast("bigint").alias("lines"),
        exact_sum(F.col("basket_amt")).alias("sales"),
        F.count_distinct("member_id").cast("bigint").alias("members"),
    )
    cities = broadcast_if_bounded(unique_store_cities(stores), STORE_BROADCAST_ROWS)
    return per.join(cities, "store_id", "left").select(
        "store_id", "year", "city", "baskets", "lines", "sales", "members"
    )


def store_day_sales(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    per = headers_with_line_sums(hdr, dtl)
    return per.groupBy("store_id", "tran_dt").agg(
        F.count(F.lit(1)).cast("bigint").alias("baskets"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(exact_sum(F.col("basket_amt")), F.lit(0).cast("decimal(20,2)")).alias("sales"),
    )


def month_sales(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    b = baskets(hdr, dtl)
    out = b.groupBy(_month(F.col("tran_dt")).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("baskets"),
        exact_sum(F.col("basket_amt")).alias("sales"),
        half_up_mean(F.sum("basket_amt"), F.count("basket_amt")).alias("avg_basket"),
    )
    return out.orderBy(F.col("month").asc_nulls_first())


def day_calendar_sales(spark: SparkSession, hdr: DataFrame, dtl: DataFrame,
                       start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    in_span = hdr.where(F.col("tran_dt").between(F.lit(start), F.lit(end)))
    per_day = headers_with_line_sums(in_span, dtl).groupBy(F.col("tran_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("_baskets"), F.sum("basket_amt").alias("_sales")
    )
    days = calendar(spark, start, end)
    return days.join(per_day, "day", "left").select(
        "day",
        _weekend(F.col("day")).alias("is_weekend"),
        F.coalesce(F.col("_baskets"), F.lit(0)).cast("bigint").alias("baskets"),
        F.coalesce(F.col("_sales"), F.lit(0)).cast("decimal(20,2)").alias("sales"),
    )


def weekday_weekend(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    dated = hdr.where(F.col("tran_dt").isNotNull())
    day_type = F.when(F.weekday("tran_dt") >= 5, "weekend").otherwise("weekday")
    per = headers_with_line_sums(dated, dtl).groupBy(
        F.year("tran_dt").alias("year"), day_type.alias("day_type")
    ).agg(F.count(F.lit(1)).alias("_baskets"), F.sum("basket_amt").alias("_sales"))
    # Calendar days of each type in each year present: at most 366 rows per year.
    years = per.select("year").distinct()
    days = years.select(
        "year",
        F.explode(F.sequence(F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31)))).alias("d"),
    ).groupBy("year", F.when(F.weekday("d") >= 5, "weekend").otherwise("weekday").alias("day_type")).agg(
        F.count(F.lit(1)).cast("int").alias("days")
    )
    joined = per.join(days, ["year", "day_type"], "inner")
    return joined.select(
        "year",
        "day_type",
        "days",
        F.col("_baskets").cast("bigint").alias("baskets"),
        F.coalesce(F.col("_sales"), F.lit(0)).cast("decimal(20,2)").alias("sales"),
        half_up_mean(F.col("_baskets"), F.col("days")).alias("baskets_per_day"),
    )


def sample_baskets(hdr: DataFrame, dtl: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of headers keyed on (seed, tran_id), with their line totals.

    The keep decision depends only on the seed and the basket id, so it does
    not change with partitioning or with other rows, and the same predicate
    thins the lines before their aggregation and shuffle.
    """
    resolution = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("tran_id")), F.lit(resolution)) / F.lit(float(resolution))
    keep = F.col("tran_id").isNotNull() & (u < F.lit(fraction))
    sampled = hdr.where(keep)
    sums = line_sums_per_basket(dtl.where(keep))
    return sampled.join(sums, "tran_id", "left").select(
        "tran_id",
        "store_id",
        "member_id",
        "tran_dt",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        "basket_amt",
    )


def members_per_store_month(hdr: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact basket counts and HyperLogLog++ distinct-member estimates per store and month."""
    return hdr.groupBy("store_id", _month(F.col("tran_dt")).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("baskets"),
        F.approx_count_distinct("member_id", rsd).cast("bigint").alias("members_est"),
    )


def basket_quantiles(hdr: DataFrame, dtl: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 basket value per store and year (rank error about 1/accuracy)."""
    b = baskets(hdr, dtl).where(F.col("basket_amt").isNotNull())
    q = F.percentile_approx("basket_amt", [0.5, 0.9, 0.99], accuracy)
    per = b.groupBy("store_id", F.year("tran_dt").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")
    )
    return per.select(
        "store_id",
        "year",
        "n",
        F.col("_q")[0].cast("decimal(20,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(20,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(20,2)").alias("p99"),
    )


# ---------------------------------------------------------------- members

def idle(members_raw: DataFrame, hdr: DataFrame) -> DataFrame:
    active = hdr.select("member_id").where(F.col("member_id").isNotNull()).distinct()
    return loaded_members(members_raw).join(active, "member_id", "left_anti").select(
        "member_id", "store_id", "reg_date"
    )


def home_share(members_raw: DataFrame, hdr: DataFrame) -> DataFrame:
    per = hdr.where(F.col("member_id").isNotNull()).groupBy("member_id", "store_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    homes = loaded_members(members_raw).where(F.col("store_id").isNotNull()).select(
        "member_id", F.col("store_id").alias("home_store_id")
    )
    joined = per.join(homes, "member_id", "inner")
    out = joined.groupBy("member_id", "home_store_id").agg(
        F.sum("n").alias("baskets"),
        F.sum(F.when(F.col("store_id") == F.col("home_store_id"), F.col("n")).otherwise(0)).alias("home_baskets"),
    )
    return out.select(
        "member_id",
        "home_store_id",
        F.col("baskets").cast("bigint").alias("baskets"),
        F.col("home_baskets").cast("bigint").alias("home_baskets"),
        (F.col("home_baskets") / F.col("baskets")).cast("double").alias("home_share"),
    )


def activity_span(hdr: DataFrame) -> DataFrame:
    return hdr.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.min("tran_dt").alias("first_dt"),
        F.max("tran_dt").alias("last_dt"),
        F.count(F.lit(1)).cast("bigint").alias("baskets"),
        F.count_distinct("tran_dt").cast("bigint").alias("active_days"),
        F.count_distinct("store_id").cast("bigint").alias("stores_visited"),
    )


def rfm(hdr: DataFrame, dtl: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    b = baskets(hdr.where(F.col("member_id").isNotNull() & (F.col("tran_dt") < F.lit(as_of))), dtl)
    out = b.groupBy("member_id").agg(
        F.max("tran_dt").alias("_last"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        exact_sum(F.col("basket_amt")).alias("monetary"),
    )
    return out.select(
        "member_id", F.datediff(F.lit(as_of), F.col("_last")).cast("int").alias("recency_days"), "frequency", "monetary"
    )


def lapse_risk(hdr: DataFrame, as_of: dt.date = RFM_AS_OF, factor: float = LAPSE_FACTOR) -> DataFrame:
    """Members whose silence since the last basket is long for their own rhythm.

    The mean gap between a member's active days is (last - first) / (active
    days - 1): plain aggregates, so no per-member window or sort is needed
    however many baskets one member holds.
    """
    dated = hdr.where(F.col("member_id").isNotNull() & (F.col("tran_dt") < F.lit(as_of)))
    per = dated.groupBy("member_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("baskets"),
        F.count_distinct("tran_dt").cast("bigint").alias("active_days"),
        F.min("tran_dt").alias("_first"),
        F.max("tran_dt").alias("last_dt"),
    ).where(F.col("active_days") >= 2)
    mean_gap = (F.datediff("last_dt", "_first") / (F.col("active_days") - 1)).cast("double")
    since = F.datediff(F.lit(as_of), F.col("last_dt")).cast("int")
    return per.select(
        "member_id", "baskets", "active_days", "last_dt",
        since.alias("days_since_last"),
        mean_gap.alias("mean_gap_days"),
    ).where(F.col("days_since_last") > F.lit(factor) * F.col("mean_gap_days"))


def year_over_year(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    yearly = yearly_sales_by_member(hdr, dtl).where(
        F.col("member_id").isNotNull() & F.col("year").isNotNull()
    )
    w = Window.partitionBy("member_id").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_sales = F.lag("yearly_sales").over(w)
    with_prev = yearly.select(
        "member_id",
        "year",
        "yearly_sales",
        F.when(prev_year == F.col("year") - 1, prev_sales).alias("prev_sales"),
    )
    return with_prev.select(
        "member_id",
        "year",
        "yearly_sales",
        "prev_sales",
        (F.col("yearly_sales") - F.col("prev_sales")).cast("decimal(21,2)").alias("change"),
    )


def running_spend(hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    b = baskets(hdr.where(F.col("member_id").isNotNull() & F.col("tran_dt").isNotNull()), dtl)
    per_day = b.groupBy("member_id", "tran_dt").agg(
        F.count(F.lit(1)).cast("bigint").alias("baskets"),
        F.coalesce(exact_sum(F.col("basket_amt")), F.lit(0).cast("decimal(20,2)")).alias("day_sales"),
    )
    w = Window.partitionBy("member_id").orderBy("tran_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "member_id", "tran_dt", "baskets", "day_sales", F.sum("day_sales").over(w).cast("decimal(30,2)").alias("running_total")
    )


def cohort_sales(members_raw: DataFrame, hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    b = baskets(hdr.where(F.col("member_id").isNotNull()), dtl)
    per_member_year = b.groupBy("member_id", F.year("tran_dt").alias("year")).agg(
        F.count(F.lit(1)).alias("_baskets"), F.sum("basket_amt").alias("_sales")
    )
    cohorts = loaded_members(members_raw).select("member_id", F.year("reg_date").alias("cohort"))
    joined = per_member_year.join(cohorts, "member_id", "inner")
    return joined.groupBy("cohort", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("members"),
        F.sum("_baskets").cast("bigint").alias("baskets"),
        F.sum("_sales").cast("decimal(20,2)").alias("sales"),
    )


def profile_members(members_raw: DataFrame, hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    with_member = hdr.where(F.col("member_id").isNotNull())
    per_store = with_member.groupBy("member_id", "store_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("tran_dt").alias("_first"), F.max("tran_dt").alias("_last")
    )
    per_member = per_store.groupBy("member_id").agg(
        F.sum("n").cast("bigint").alias("_baskets"),
        F.min("_first").alias("first_dt"),
        F.max("_last").alias("last_dt"),
        # Most baskets first, then the smallest store id; NULL stores never win.
        F.min_by("store_id", F.when(F.col("store_id").isNotNull(), F.struct(-F.col("n"), F.col("store_id")))).alias(
            "favourite_store"
        ),
    )
    spend = baskets(with_member, dtl).groupBy("member_id").agg(exact_sum(F.col("basket_amt")).alias("total_sale"))
    m = loaded_members(members_raw)
    out = m.join(per_member, "member_id", "left").join(spend, "member_id", "left")
    return out.select(
        "member_id",
        "first_name",
        "last_name",
        F.col("store_id").alias("home_store_id"),
        "reg_date",
        F.coalesce(F.col("_baskets"), F.lit(0)).cast("bigint").alias("baskets"),
        "first_dt",
        "last_dt",
        "total_sale",
        F.col("favourite_store").cast("int").alias("favourite_store"),
    )


def category_preference(products_raw: DataFrame, hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    cat = catalogue(products_raw).select("product_id", "category")
    per_basket = (
        dtl.where(F.col("tran_id").isNotNull())
        .join(cat, "product_id", "inner")
        .groupBy("tran_id", "category")
        .agg(F.sum("amt").alias("_amt"))
    )
    members = hdr.where(F.col("member_id").isNotNull()).select("tran_id", "member_id")
    per = per_basket.join(members, "tran_id", "inner").groupBy("member_id", "category").agg(
        F.sum("_amt").cast("decimal(20,2)").alias("spend")
    )
    w = Window.partitionBy("member_id")
    ranked = per.select(
        "*",
        F.row_number().over(w.orderBy(F.col("spend").desc_nulls_last(), F.col("category").asc())).alias("_r"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    return ranked.where(F.col("_r") == 1).select(
        "member_id",
        F.col("category").alias("top_category"),
        F.col("spend").alias("top_spend"),
        F.col("_n").cast("bigint").alias("categories"),
    )


def first_and_returning(hdr: DataFrame) -> DataFrame:
    months = (
        hdr.where(F.col("member_id").isNotNull() & F.col("tran_dt").isNotNull())
        .select("member_id", _month(F.col("tran_dt")).alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("member_id"))
    flagged = months.select("month", (F.col("month") == first).cast("int").alias("_new"))
    out = flagged.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("active"), F.sum("_new").cast("bigint").alias("new_members")
    )
    return out.select("month", "active", "new_members", (F.col("active") - F.col("new_members")).alias("returning")).orderBy(
        "month"
    )


def reconcile(products_raw: DataFrame, hdr: DataFrame, dtl: DataFrame) -> DataFrame:
    headers = hdr.select("tran_id", F.lit(True).alias("_h"))
    cat = catalogue(products_raw).select("product_id", F.lit(True).alias("_p"))
    flagged = dtl.select("tran_id", "product_id", "amt").join(headers, "tran_id", "left").join(cat, "product_id", "left")
    has_h = F.col("_h").isNotNull()
    has_p = F.col("_p").isNotNull()

    def measure(name, cond):
        return F.struct(
            F.lit(name).alias("measure"),
            F.sum(F.when(cond, F.col("amt"))).cast("decimal(20,2)").alias("amount"),
            F.sum(cond.cast("int")).cast("bigint").alias("line_count"),
        )

    totals = flagged.agg(
        F.array(
            measure("member_total", has_h),
            measure("product_total", has_p),
            measure("all_lines", F.lit(True)),
            measure("gap_no_header", ~has_h),
            measure("gap_no_product", ~has_p),
        ).alias("m")
    ).select(F.explode("m").alias("m")).select("m.*")
    yearly = baskets(hdr, dtl).groupBy("member_id", F.year("tran_dt").alias("year")).agg(
        F.sum("basket_amt").alias("_s"), F.sum("n_lines").alias("_n")
    )
    yearly_total = yearly.agg(
        F.lit("yearly_total").alias("measure"),
        F.sum("_s").cast("decimal(20,2)").alias("amount"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("line_count"),
    )
    return totals.select(
        "measure", "amount", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")
    ).unionByName(yearly_total)


# ---------------------------------------------------------------- jobs

def _t(spark, d):
    return RetailTables(spark, d)


def product_rank_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every sold catalogue product within its category by revenue."""
    t = _t(spark, tables_dir)
    return rank_products_in_category(t.products, t.dtl)


def top_products_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products by units in each store."""
    t = _t(spark, tables_dir)
    return best_sellers_per_store(t.hdr, t.dtl)


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets per number of lines, empty baskets included."""
    t = _t(spark, tables_dir)
    return size_distribution(t.hdr, t.dtl)


def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets holding each product pair, for pairs in at least 20 baskets."""
    return pair_counts(_t(spark, tables_dir).dtl)


def idle_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded members who have never made a basket."""
    t = _t(spark, tables_dir)
    return idle(t.members, t.hdr)


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products on no basket line."""
    t = _t(spark, tables_dir)
    return unsold(t.products, t.dtl)


def home_store_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, the share of baskets made at the home store."""
    t = _t(spark, tables_dir)
    return home_share(t.members, t.hdr)


def anonymous_basket_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of baskets without a member per store and year."""
    return anonymous_share(_t(spark, tables_dir).hdr)


def store_yearly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, baskets, lines and distinct members per store and year, with the city."""
    t = _t(spark, tables_dir)
    return store_year_sales(t.hdr, t.dtl, t.stores)


def category_yearly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units, revenue and products sold per category and year."""
    t = _t(spark, tables_dir)
    return category_year_sales(t.products, t.dtl)


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets, revenue and mean basket value per calendar month."""
    t = _t(spark, tables_dir)
    return month_sales(t.hdr, t.dtl)


def daily_sales_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets and sales for every day from 2022-01-01 to 2024-12-31, zeros included."""
    t = _t(spark, tables_dir)
    return day_calendar_sales(spark, t.hdr, t.dtl)


def weekday_weekend_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday against weekend trade per year: days, baskets, sales, baskets per day."""
    t = _t(spark, tables_dir)
    return weekday_weekend(t.hdr, t.dtl)


def member_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: first and last basket date, baskets, active days, stores visited."""
    return activity_span(_t(spark, tables_dir).hdr)


def member_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per member as of 2025-01-01."""
    t = _t(spark, tables_dir)
    return rfm(t.hdr, t.dtl)


def member_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose days since their last basket exceed twice their mean gap (as of 2025-01-01)."""
    return lapse_risk(_t(spark, tables_dir).hdr)


def member_yoy_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's yearly sales next to the previous year's."""
    t = _t(spark, tables_dir)
    return year_over_year(t.hdr, t.dtl)


def member_running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's cumulative spend by basket date."""
    t = _t(spark, tables_dir)
    return running_spend(t.hdr, t.dtl)


def registration_cohort_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per registration-year cohort and sales year."""
    t = _t(spark, tables_dir)
    return cohort_sales(t.members, t.hdr, t.dtl)


def member_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per loaded member with activity, spend and favourite store."""
    t = _t(spark, tables_dir)
    return profile_members(t.members, t.hdr, t.dtl)


def store_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets, lines and sales per store and day."""
    t = _t(spark, tables_dir)
    return store_day_sales(t.hdr, t.dtl)


def member_category_preference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's favourite category by spend."""
    t = _t(spark, tables_dir)
    return category_preference(t.products, t.hdr, t.dtl)


def product_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the members who bought it in two or more baskets."""
    t = _t(spark, tables_dir)
    return repeat_rate(t.hdr, t.dtl)


def new_vs_returning_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, members shopping for the first time against returning members."""
    return first_and_returning(_t(spark, tables_dir).hdr)


def sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether member, yearly and product totals account for the same money."""
    t = _t(spark, tables_dir)
    return reconcile(t.products, t.hdr, t.dtl)


def approx_members_by_store_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct members per store and month (HyperLogLog++)."""
    return members_per_store_month(_t(spark, tables_dir).hdr)


def basket_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile basket value per store and year."""
    t = _t(spark, tables_dir)
    return basket_quantiles(t.hdr, t.dtl)


def basket_sample_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent basket sample, stratified by store through the per-basket draw."""
    t = _t(spark, tables_dir)
    return sample_baskets(t.hdr, t.dtl)
