"""The nightly job: take new deliveries and bring the sales reports up to date by what they changed.

Behind the reports stands a small table of sums, per member and year, per product and per
delivery.  All of them add up, so a night adds the difference that its deliveries
make: it reads the new rows, the stored rows of the same baskets, and the sums, but
does not add up older baskets again.

The new sums are published last, in one write.  A run that dies before leaves the old
ones, and the next run finds the same deliveries not yet counted.  The log's runs are named in the
order in which they ran; a store kept by this job is not fed by a stream as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.money import half_up_mean
from tillroll.operators.joins import rows_matching
from tillroll.plans import reports
from tillroll.plans.deliveries import conform_headers, conform_lines
from tillroll.plans.ingest import RECOVERY, BasketStore, Ingestor
from tillroll.sources.tables import RetailTables
from tillroll.sources.warehouse import Warehouse
from tillroll.sources.workspace import new_run_dir

# Sums by kind: "member" (key: member, year), "product" (key: product), "step" (key: place in the log, 0 for
# the first stored tables).  n counts baskets of members, and 1 for each step.
SUMS = "kind string, key bigint, year int, amt decimal(28,2), n_amt bigint, qty bigint, n_qty bigint, n bigint"
_ADDED = ("amt", "n_amt", "qty", "n_qty", "n")


def take_new_deliveries(store: BasketStore, daily_hdr: DataFrame, daily_dtl: DataFrame, members: DataFrame, products: DataFrame) -> int:
    """Ingest the deliveries that the store has not taken before, in name order; returns how many there were."""
    seen = store.spark.createDataFrame([(r["delivery"],) for r in store.log()], "delivery string").distinct()
    new = [conform(rows.join(F.broadcast(seen), "delivery", "left_anti")) for conform, rows in ((conform_headers, daily_hdr), (conform_lines, daily_dtl))]
    if not any(rows.limit(1).count() for rows in new):
        return 0
    ingestor = Ingestor(store, members.select("member_id"), products.select("product_id"))
    return len(ingestor.apply_all(ingestor.prepare(*new)))


# ---------------------------------------------------------------- sums

def _steps(store: BasketStore) -> list:
    """The log's rows in the order in which they were applied; the first is step 1."""
    return sorted(store.log(), key=lambda r: (r["run"], r["seq"]))


def _sums(df: DataFrame, kind: str, **columns) -> DataFrame:
    """``df`` in the columns of ``SUMS``; those not given are 0, or null if they are keys."""
    types = dict(c.strip().split(" ") for c in SUMS.split(", "))
    given = {"kind": F.lit(kind)} | columns
    return df.select(*(F.coalesce(given[c], F.lit(0)).cast(t).alias(c) if c in _ADDED and c in given else
                       given.get(c, F.lit(0 if c in _ADDED else None)).cast(t).alias(c) for c, t in types.items()))


def _member_sums(hdr: DataFrame, dtl: DataFrame, sign: int = 1) -> DataFrame:
    sums = reports.baskets(hdr, dtl).groupBy("member_id", F.year("tran_dt").alias("year")).agg(
        F.sum("basket_amt").alias("amt"), F.count("basket_amt").alias("n_amt"), F.count("*").alias("n"))
    return _sums(sums, "member", key=F.col("member_id"), year=F.col("year"), **{c: sign * F.col(c) for c in ("amt", "n_amt", "n")})


def changes(store: BasketStore, counted: int) -> DataFrame:
    """What the steps from number ``counted`` on add to the sums."""
    log = _steps(store)
    steps = store.spark.createDataFrame([(k, r["delivery"], r["attempt"]) for k, r in enumerate(log, 1)], "step int, batch string, attempt string")

    def stepped(base: DataFrame, table: str) -> DataFrame:
        rows, extra = base.withColumn("step", F.lit(0)), store.appended(table)
        return rows if extra is None else rows.unionByName(extra.join(F.broadcast(steps), ["batch", "attempt"]).drop("batch", "attempt"))

    hdr, dtl = stepped(store.base_hdr, "tran_hdr"), stepped(store.base_dtl, "tran_dtl")
    is_new = F.col("step") >= counted
    new_lines = dtl.where(is_new)
    if counted:
        touched = store.cut(hdr.where(is_new).select("tran_id").union(new_lines.select("tran_id")).distinct(), "touched_baskets")
        hdr, dtl = (store.cut(rows_matching(rows, "tran_id", touched), "touched_rows") for rows in (hdr, dtl))

    parts = [_member_sums(hdr, dtl)]
    if counted:
        parts.append(_member_sums(hdr.where(~is_new), dtl.where(~is_new), -1))
    parts.append(_sums(reports.product_sums(new_lines), "product", key=F.col("product_id"),
                       amt=F.col("_amt"), n_amt=F.col("_n_amt"), qty=F.col("_qty"), n_qty=F.col("_n_qty")))
    # A line counts from the step on that brought the later of the line and its header.
    first = hdr.groupBy("tran_id").agg(F.min("step").alias("from_step"))
    lines = dtl.groupBy("tran_id", "step").agg(F.sum("amt").alias("amt"), F.count("amt").alias("n_amt"))
    gained = lines.join(first, "tran_id").withColumn("step", F.greatest("step", "from_step")).where(is_new)
    parts.append(_sums(gained, "step", key=F.col("step"), amt=F.col("amt"), n_amt=F.col("n_amt")))
    parts.append(_sums(store.spark.range(counted, len(log) + 1), "step", key=F.col("id"), n=F.lit(1)))
    total = parts[0]
    for part in parts[1:]:
        total = total.union(part)
    return total


def added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy("kind", "key", "year").agg(*(F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in _ADDED))


# ---------------------------------------------------------------- reports

def reports_from(sums: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The five sales reports, by name."""
    years = sums.where("kind = 'member'").withColumnRenamed("key", "member_id")
    members = years.groupBy("member_id").agg(*(F.sum(c).alias(c) for c in ("amt", "n_amt", "n")))
    sold = sums.where("kind = 'product'").select(
        F.col("key").alias("product_id"), F.when(F.col("n_amt") > 0, F.col("amt")).alias("_amt"), F.col("n_amt").alias("_n_amt"),
        F.when(F.col("n_qty") > 0, F.col("qty")).alias("_qty"), F.col("n_qty").alias("_n_qty"))
    amount = F.when(F.col("n_amt") > 0, F.col("amt")).cast(schemas.MONEY_SUM)
    return {
        "member_total_sales": members.select("member_id", amount.alias("total_sale")).orderBy(*reports.largest_first("total_sale", "member_id")),
        "member_avg_basket": members.select("member_id", half_up_mean(F.col("amt"), F.col("n_amt")).alias("avg_sale"), F.col("n").alias("num_trans")).orderBy(
            *reports.largest_first("avg_sale", "member_id")),
        "member_yearly_sales": years.select("member_id", "year", amount.alias("yearly_sales")).orderBy("member_id", "year"),
        "product_total_sales": reports.product_totals(products, sold),
        "product_avg_sales": reports.product_means(products, sold),
    }


def running_totals(store: BasketStore, sums: DataFrame) -> DataFrame:
    """Per delivery taken: status, and the stored headers, lines and sales right after it."""
    steps = [(0, None, None, store.base_hdr.count(), store.base_dtl.count())]
    steps += [(k, None if RECOVERY in r["run"] else r["delivery"], r["status"], r["headers_appended"], r["lines_appended"]) for k, r in enumerate(_steps(store), 1)]
    log = store.spark.createDataFrame(steps, "key bigint, delivery string, status string, headers bigint, lines bigint")
    gained = sums.where("kind = 'step' and n_amt > 0").select("key", "amt")
    so_far = Window.orderBy("key")  # one row per delivery
    total = lambda c, kind: F.sum(c).over(so_far).cast(kind)
    return log.join(gained, "key", "left").select(
        "delivery", "status", total("headers", "bigint").alias("headers_stored"), total("lines", "bigint").alias("lines_stored"),
        total("amt", schemas.MONEY_SUM).alias("sales")).where("delivery is not null")


def refresh(store: BasketStore, products: DataFrame) -> DataFrame:
    """Bring reports and totals up to date with the store's log; returns the totals.

    Nothing is written if no delivery came and no basket was recovered since the last time.
    """
    warehouse = Warehouse(store.spark, store.root)
    known = warehouse.read("sales_sums") if warehouse.exists("sales_sums") else None
    counted = known.where("kind = 'step' and n > 0").count() if known else 0
    if counted <= len(store.log()):
        change = changes(store, counted)
        sums = store.cut(added_up(known.union(change) if known else change), "new_sums")
        for name, report in reports_from(sums, products).items():
            warehouse.replace(report, f"reports/{name}")
        warehouse.replace(running_totals(store, sums), "nightly_totals")
        warehouse.replace(sums, "sales_sums")
    return warehouse.read("nightly_totals")


def nightly_run(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Take the deliveries that have arrived since the last run, refresh the five sales reports, and report all deliveries so far.

    ``store_dir`` is the folder that earlier nights left; by default a new store begins at the stored tables.
    """
    t = RetailTables(spark, tables_dir)
    store = BasketStore(spark, t.hdr, t.dtl, store_dir or new_run_dir(spark, "nightly_run"))
    take_new_deliveries(store, t.daily_hdr, t.daily_dtl, t.members, t.products)
    return refresh(store, t.products)
