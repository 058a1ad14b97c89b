"""Building the retail store from scratch.

Parents before children: declare the namespace and five typed tables, load
members, products and stores, derive headers from the loaded members and
stores, then lines from the stored headers and loaded products.  Each table is
checked (keys, references, text lengths) before it is written; a failed check
stops the setup before anything further is written.  Every step replaces its
table whole (as a new version) with rows that depend only on the inputs and
the seed.  A finished setup records digests of its inputs, the seed and the
versions it wrote; run again with all of these unchanged, it writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import too_long
from tillroll.plans import generate
from tillroll.plans.dimensions import loaded_members, loaded_products, loaded_stores
from tillroll.plans.quality import key_violations, orphans
from tillroll.sources.tables import RetailTables
from tillroll.sources.warehouse import STORED, Warehouse, default_root
from tillroll.sources.workspace import new_run_dir

NAMESPACE = "retail"


class CheckFailed(RuntimeError):
    pass


def check_before_write(df: DataFrame, table: str, key: str | None, references=()) -> None:
    """Fail unless ``df`` has unique non-null keys, no orphans and no over-long text."""
    problems = {}
    if key:
        problems["key"] = key_violations(df, table, key).limit(1).count()
    for child_key, parent, parent_key in references:
        problems[f"ref {child_key}"] = orphans(df, child_key, parent, parent_key, child_key).limit(1).count()
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if text_cols:
        cond = F.lit(False)
        for c in text_cols:
            cond = cond | too_long(F.col(c))
        problems["text"] = df.where(cond).limit(1).count()
    bad = {k: v for k, v in problems.items() if v}
    if bad:
        raise CheckFailed(f"{table}: checks failed, nothing more written: {bad}")


def input_digest(t: RetailTables, seed: int) -> str:
    """The seed, and the number of rows and a sum of row hashes for each input table."""
    parts = [str(seed)]
    for df in (t.members, t.products, t.stores):
        parts += map(str, df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())
    return " ".join(parts)


def _stored_counts(spark: SparkSession, warehouse: Warehouse, namespace: str) -> DataFrame:
    counts = []
    for table in STORED:
        warehouse.refresh(namespace, table)
        counts.append((table, warehouse.read(table).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def build(spark: SparkSession, t: RetailTables, warehouse: Warehouse, seed: int = generate.DEFAULT_SEED,
          namespace: str = NAMESPACE) -> DataFrame:
    warehouse.declare(namespace)
    digest = input_digest(t, seed)
    state = lambda: (digest, *(warehouse.current(table).rpartition("/")[2] for table in STORED))
    if warehouse.exists("setup_state") and tuple(warehouse.read("setup_state").first()) == state():
        return _stored_counts(spark, warehouse, namespace)
    member = loaded_members(t.members)
    check_before_write(member, "member", "member_id")
    member = warehouse.replace(member, "member")
    product = loaded_products(t.products)
    check_before_write(product, "product", "product_id")
    product = warehouse.replace(product, "product")
    store = loaded_stores(t.stores)
    check_before_write(store, "store", "store_id")
    store = warehouse.replace(store, "store")

    hdr = generate.headers(spark, member, store, new_run_dir(spark, "setup_numbering"), seed)
    check_before_write(hdr, "tran_hdr", "tran_id", [("member_id", member, "member_id")])
    hdr = warehouse.replace(hdr, "tran_hdr")
    dtl = generate.lines(hdr, product, new_run_dir(spark, "setup_numbering"), seed)
    check_before_write(dtl, "tran_dtl", None, [("tran_id", hdr, "tran_id"), ("product_id", product, "product_id")])
    warehouse.replace(dtl, "tran_dtl")
    warehouse.replace(spark.createDataFrame([state()], ["inputs", *STORED]), "setup_state")
    return _stored_counts(spark, warehouse, namespace)


def retail_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the retail store from the raw member, product and store files (seed 42)."""
    t = RetailTables(spark, tables_dir)
    return build(spark, t, Warehouse(spark, default_root(spark, tables_dir)))
