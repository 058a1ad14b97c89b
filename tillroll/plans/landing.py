"""Loading landed comma-separated files into typed tables.

A row of the input is one file: its name, which starts with the table it is
meant for, and its text.  Values bind to columns by the names in the file's own
header, so column order does not matter and extra columns are ignored.  A file
that names no known table, has no header or lacks a column is refused whole.  A
record is set aside if its field count differs from the header's, a value does
not fit its column, or a needed value is missing; the others are loaded,
repeated ones included.  What is refused or set aside is kept with the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillroll import schemas
from tillroll.functions.csv_text import csv_fields, csv_records
from tillroll.functions.text import clean_text, fails, parse_date, parse_integer, parse_money, too_long
from tillroll.sources.warehouse import Warehouse, default_root
from tillroll.sources.workspace import new_run_dir

# Tables that files may be meant for, and the columns that no record may leave empty.
TARGETS = {
    "member": (schemas.MEMBERS, ("member_id",)),
    "product": (schemas.PRODUCTS, tuple(schemas.PRODUCTS.names)),
    "tran_hdr": (schemas.TRAN_HDR, ("tran_id",)),
    "tran_dtl": (schemas.TRAN_DTL, ()),
}


def _first(cases: list[tuple[Column, Column | str]]) -> Column:
    """The value of the first condition that holds, else null."""
    return F.coalesce(*(F.when(condition, value) for condition, value in cases))


def split_files(files: DataFrame) -> DataFrame:
    """Rows (file_name, target, content, header, records, refusal), one per file."""
    target = _first([(F.col("file_name").startswith(t), t) for t in TARGETS])
    split = files.select("file_name", target.alias("target"), "content", csv_records(F.col("content")).alias("all"))
    split = split.withColumn("header", csv_fields(F.get("all", F.lit(0))))
    lacking = [(F.col("target") == t) & (F.size(F.array_except(F.array(*map(F.lit, schema.names)), "header")) > 0)
               for t, (schema, _) in TARGETS.items()]
    refusal = _first([(F.col("target").isNull(), "no known table"), (F.size("all") == 0, "no header"),
                      (reduce(Column.__or__, lacking), "missing column")])
    records = F.when(F.size("all") > 1, F.slice("all", F.lit(2), F.size("all") - 1))
    return split.select("file_name", "target", "content", "header", records.alias("records"), refusal.alias("refusal"))


def _typed(clean: Column, kind: DataType) -> Column:
    name = kind.simpleString()
    if name == "string":
        return clean
    if name == "date":
        return parse_date(clean)
    return parse_money(clean) if name.startswith("decimal") else parse_integer(clean, name)


def typed_records(split: DataFrame, target: str, exact_text: bool = False) -> DataFrame:
    """Rows (file_name, place, record, reason, the columns of ``target``); reason is null if the record fits.

    ``place`` counts a file's records.  ``exact_text`` keeps the white space around text values.
    """
    schema, needed = TARGETS[target]
    rows = split.where((F.col("target") == target) & F.col("refusal").isNull()).select(
        "file_name", "header", F.posexplode("records").alias("place", "record")).withColumn("fields", csv_fields(F.col("record")))
    place = {c: F.array_position("header", F.lit(c)).cast("int") - 1 for c in schema.names}
    texts = rows.select("file_name", "place", "record", "header", "fields", (F.size("fields") != F.size("header")).alias("uneven"),
                        *(clean_text(F.get("fields", place[c])).alias(c) for c in schema.names))
    typed = {f.name: _typed(F.col(f.name), f.dataType) for f in schema.fields}
    reason = _first([(F.col("uneven"), "field count"),
                     *((fails(F.col(c), typed[c]), f"{c} does not fit") for c in schema.names),
                     *((too_long(F.col(f.name)), f"{f.name} is too long") for f in schema.fields if f.dataType.simpleString() == "string"),
                     *((F.col(c).isNull(), f"{c} is missing") for c in needed)])
    if exact_text:
        typed |= {f.name: F.when(F.col(f.name).isNotNull(), F.get("fields", place[f.name])) for f in schema.fields if f.dataType.simpleString() == "string"}
    return texts.select("file_name", "place", "record", reason.alias("reason"), *(typed[c].alias(c) for c in schema.names))


def load_landed(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the files' records as ``landed_<table>`` and what does not load as ``landed_refused``.

    Returns one row per file: file_name, target, status, records, loaded,
    quarantined and amount, the sum of the loaded lines.
    """
    spark = files.sparkSession
    path = new_run_dir(spark, "landing")
    split_files(files).write.parquet(path)
    split = spark.read.parquet(path)

    counts, refused = [], split.where("refusal is not null").select("file_name", "target", "refusal", F.col("content").alias("record"))
    for target, (schema, _) in TARGETS.items():
        typed = typed_records(split, target)
        loaded = warehouse.replace(typed.where("reason is null").select("file_name", *schema.names), f"landed_{target}")
        amount = F.sum("amt") if "amt" in schema.names else F.lit(None)
        counts.append(loaded.groupBy("file_name").agg(F.count("*").alias("loaded"), amount.cast(schemas.MONEY_SUM).alias("amount")))
        refused = refused.union(typed.where("reason is not null").select("file_name", F.lit(target), "reason", "record"))
    refused = warehouse.replace(refused.withColumnRenamed("refusal", "reason"), "landed_refused")

    aside = refused.groupBy("file_name").agg(F.count("*").alias("quarantined"))
    taken = F.col("refusal").isNull()
    count = lambda c: F.when(taken, F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint")
    return split.join(reduce(DataFrame.union, counts), "file_name", "left").join(aside, "file_name", "left").select(
        "file_name", "target", F.when(taken, "loaded").otherwise("refused").alias("status"),
        count(F.when(F.col("records").isNotNull(), F.size("records"))).alias("records"),
        count(F.col("loaded")).alias("loaded"), count(F.col("quarantined")).alias("quarantined"), "amount")


def load_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed files of ``tables_dir`` into typed tables and report on each file."""
    files = spark.read.parquet(f"{tables_dir.rstrip('/')}/landed_files.parquet")
    return load_landed(files, Warehouse(spark, default_root(spark, tables_dir)))
