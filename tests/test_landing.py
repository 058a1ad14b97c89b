"""Rows and files that loads refuse: reasons, counts, and agreement with a plain CSV reader."""

from __future__ import annotations

import csv
import io
import os
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from table_checks import table_folders
from tillroll import schemas
from tillroll.functions.csv_text import csv_fields, csv_records
from tillroll.plans.dimensions import loaded_members, loaded_products, refused_members, refused_products
from tillroll.plans.landing import load_csv_files, load_landed
from tillroll.sources.tables import RetailTables
from tillroll.sources.warehouse import Warehouse
from tillroll.sources.workspace import new_run_dir


def test_refused_rows_have_the_first_reason(spark):
    members = spark.createDataFrame(
        [(1, "Ann", "ONE", 1, "2020-02-29"), (2, "Bo", "TWO", 1, "2019-02-30"), (2, "Bo", "TWO", 1, "2019-02-30"),
         (3, "C" * 256, "THREE", 1, None), (4, "Di", "FOUR", 1, None), (4, "Di", "FOUR", 2, None), (4, "Di", "FOUR", 2, None),
         (5, "Ed", "FIVE", 1, "NA"), (5, "Ed", "FIVE", 1, "NA"), (5, "Ed", "FIVE", 1, "NA")], schemas.RAW_MEMBERS)
    got = Counter((r["member_id"], r["reason"]) for r in refused_members(members).collect())
    assert got == {(2, "bad_date"): 2, (3, "over_long"): 1, (4, "conflict"): 3, (5, "repeat"): 2}
    products = spark.createDataFrame(
        [(1, "Tea", D("1"), "A", 1), (1, "Tea", None, "A", 1), (2, "x" * 256, D("1"), "A", 1), (2, "Rice", D("1"), "A", 1)],
        schemas.PRODUCTS)
    got = {(r["product_id"], r["description"][:4], r["reason"]) for r in refused_products(products).collect()}
    assert got == {(1, "Tea", "incomplete"), (2, "xxxx", "over_long"), (2, "Rice", "conflict")}


def test_loaded_and_refused_rows_add_up(spark, data_root):
    for folder in table_folders():
        t = RetailTables(spark, f"{data_root}/{folder}")
        assert refused_members(t.members).count() + loaded_members(t.members).count() == t.members.count()
        assert refused_products(t.products).count() + loaded_products(t.products).count() == t.products.count()


def test_landed_files_bind_by_name_and_keep_what_does_not_fit(spark):
    # Made-up files with deliberately broken records.
    files = [
        ("tran_dtl_daily_1.csv", "\ufeffamt,extra,tran_id,product_id,qty,tran_dt\r\n1.50,x,t1,7,1,20250401\r\n\r\n,,,,,\r\n1.505,x,t1,7,1,\r\n1,x,t1\r\n"),
        ("product_daily_1.csv", 'product_id,description,price,category,max_qty\n1,"Tea, ""green""\nleaf",2.5,Drinks,5\n2,NA,1,Home,3'),
        ("member_daily_1.csv", "member_id,first_name\n1,Ann\n"),
        ("tran_hdr_daily_1.csv", ""), ("tran_hdr_daily_2.csv", "tran_id,store_id,member_id,tran_dt"), ("other.csv", "a\n1\n"), ("tran_hdr_3", None),
    ]
    warehouse = Warehouse(spark, new_run_dir(spark, "test-landing"))
    report = load_landed(spark.createDataFrame(files, "file_name string, content string"), warehouse)
    assert {tuple(r) for r in report.collect()} == {
        ("tran_dtl_daily_1.csv", "tran_dtl", "loaded", 4, 2, 2, D("1.50")), ("product_daily_1.csv", "product", "loaded", 2, 1, 1, None),
        ("member_daily_1.csv", "member", "refused", 0, 0, 0, None), ("tran_hdr_daily_1.csv", "tran_hdr", "refused", 0, 0, 0, None),
        ("tran_hdr_daily_2.csv", "tran_hdr", "loaded", 0, 0, 0, None), ("other.csv", None, "refused", 0, 0, 0, None),
        ("tran_hdr_3", "tran_hdr", "refused", 0, 0, 0, None)}
    assert warehouse.read("landed_product").first()["description"] == 'Tea, "green"\nleaf'
    assert warehouse.read("landed_refused").count() == 7


def test_a_quote_inside_a_value_is_text(spark):
    text = 'a,b\n5" pipe,1\n"6"" pipe, long\nand thin",2\n7" pipe,"x,y"\n"open,3\n'
    files = spark.createDataFrame([(text,)], "content string").select(F.explode(csv_records(F.col("content"))).alias("r"))
    got = [r[0] for r in files.select(csv_fields(F.col("r"))).collect()]
    assert got == [["a", "b"], ['5" pipe', "1"], ['6" pipe, long\nand thin', "2"], ['7" pipe', "x,y"], ['"open', "3"]]


def test_record_counts_match_a_plain_reader(spark, data_root):
    for folder in table_folders():
        if not os.path.exists(f"{data_root}/{folder}/landed_files.parquet"):
            continue
        contents = {r["file_name"]: r["content"] for r in spark.read.parquet(f"{data_root}/{folder}/landed_files.parquet").collect()}
        report = load_csv_files(spark, f"{data_root}/{folder}").collect()
        assert len(report) == len(contents)
        for r in (r for r in report if r["status"] == "loaded"):
            header, *rows = [x for x in csv.reader(io.StringIO(contents[r["file_name"]].lstrip("\ufeff"), newline="")) if x]
            assert r["records"] == len(rows) == r["loaded"] + r["quarantined"]
            assert r["quarantined"] >= sum(len(x) != len(header) for x in rows)
