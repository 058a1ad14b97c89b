"""Jobs that mend the retail store: member corrections and lost baskets.

Each job continues what earlier runs left in the store and can be run again: a
second run over the same input changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.joins import flag_membership, rows_matching
from tillroll.plans.deliveries import conform_headers, conform_lines
from tillroll.plans.dimensions import REG_DATE_SHIFT_YEARS, loaded_members
from tillroll.plans.ingest import DTL_COLS, HDR_COLS, RECOVERY, BasketStore, Outcome
from tillroll.plans.landing import split_files, typed_records
from tillroll.plans.nightly import take_new_deliveries
from tillroll.sources.tables import RetailTables
from tillroll.sources.warehouse import Warehouse, default_root
from tillroll.sources.workspace import new_run_dir

# ---------------------------------------------------------------- members

def updated_members(members: DataFrame, files: DataFrame) -> DataFrame:
    """``members`` after the records of landed member files, the last record of each id winning."""
    records = typed_records(split_files(files.where(F.col("file_name").startswith("member"))), "member", exact_text=True).where("reason is null")
    values = F.struct("first_name", "last_name", "store_id", F.add_months("reg_date", 12 * REG_DATE_SHIFT_YEARS).alias("reg_date"))
    last = records.groupBy("member_id").agg(F.max_by(values, F.struct("file_name", "place")).alias("v")).select("member_id", "v.*")
    return members.join(last, "member_id", "left_anti").unionByName(last)


def update_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the landed member files to the loaded member table and store it as the current one."""
    files = spark.read.parquet(f"{tables_dir.rstrip('/')}/landed_files.parquet")
    members = loaded_members(RetailTables(spark, tables_dir).members)
    return Warehouse(spark, default_root(spark, tables_dir)).replace(updated_members(members, files), "member")


# ---------------------------------------------------------------- lost baskets

def lost_baskets(final_hdr: DataFrame, typed_hdr: DataFrame, typed_dtl: DataFrame, members: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Baskets of deliveries that ``final_hdr`` lacks, one row each with a reason if they can't be recovered, and their lines.

    A basket is taken as the first delivery, by name, has it.
    """
    lost = typed_hdr.where("tran_id is not null").join(final_hdr.select("tran_id"), "tran_id", "left_anti")
    first = lost.groupBy("tran_id").agg(F.min("delivery").alias("delivery"))
    fields = F.struct("store_id", "member_id", "tran_dt")
    heads = flag_membership(lost.join(first, ["tran_id", "delivery"], "left_semi"), "member_id", members, "member_id", "known")
    heads = heads.groupBy("tran_id", "delivery").agg(
        F.min(fields).alias("head"), F.max(fields).alias("other"), F.every("conform_ok").alias("fits"),
        F.every(F.col("known") | F.col("member_id").isNull()).alias("known"))
    lines = typed_dtl.join(first, ["tran_id", "delivery"], "left_semi")
    sums = flag_membership(lines, "product_id", products, "product_id", "known").groupBy("tran_id").agg(
        F.count("*").alias("line_count"), F.sum("amt").cast(schemas.MONEY_SUM).alias("amount"), F.every("conform_ok").alias("lines_fit"),
        F.every(F.col("known") | F.col("product_id").isNull()).alias("products_known"))
    reason = F.when(~F.col("fits") | ~F.col("lines_fit"), "value does not fit").when(
        ~F.col("head").eqNullSafe(F.col("other")), "header rows differ").when(F.col("head.tran_dt").isNull(), "no date").when(
        ~F.col("known"), "unknown member").when(~F.col("products_known"), "unknown product")
    baskets = heads.join(sums, "tran_id", "left").select(
        "tran_id", "delivery", "head.*", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"), "amount", reason.alias("reason"))
    return baskets, lines


def recover_into(store: BasketStore, typed_hdr: DataFrame, typed_dtl: DataFrame, members: DataFrame, products: DataFrame) -> DataFrame:
    """Append the lost baskets that are sound to ``store``, keep the others with reasons, and return the recovered ones."""
    baskets, lines = lost_baskets(store.hdr(), typed_hdr, typed_dtl, members, products)
    baskets = store.cut(baskets, "lost_baskets")  # the quarantined ones stay here, with their reason
    found = baskets.where("reason is null").drop("reason")
    per = found.groupBy("delivery").agg(F.count("*").alias("h"), F.sum("line_count").alias("l"), F.max("tran_dt").alias("day")).orderBy("delivery").collect()
    if per:
        heads = found.select("delivery", F.lit("header").alias("kind"), *HDR_COLS)
        rows = heads.unionByName(rows_matching(lines, "tran_id", found).select("delivery", F.lit("line").alias("kind"), *DTL_COLS), allowMissingColumns=True)
        attempt = store.append(rows, [r["delivery"] for r in per])
        store.write_log(f"{len(store.log()):012d}{RECOVERY}{uuid.uuid4().hex}", [
            Outcome(k, r["delivery"], None, r["day"], True, "appended", r["h"], r["l"], attempt=attempt) for k, r in enumerate(per)])
    return found


def recover_lost_baskets(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Recover baskets that ingestion left out because they came late or their delivery was rejected.

    Deliveries that the store in ``store_dir`` (by default a new one) has not taken are ingested first.
    """
    t = RetailTables(spark, tables_dir)
    store = BasketStore(spark, t.hdr, t.dtl, store_dir or new_run_dir(spark, "recover_lost_baskets"))
    take_new_deliveries(store, t.daily_hdr, t.daily_dtl, t.members, t.products)
    return recover_into(store, conform_headers(t.daily_hdr), conform_lines(t.daily_dtl), t.members, t.products)
