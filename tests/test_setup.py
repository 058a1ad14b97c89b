"""Stored reports and the from-scratch setup: contents, counts and reruns."""

from __future__ import annotations

from collections import Counter

from tillroll.plans import generate, setup, storage
from tillroll.plans.dimensions import loaded_members, loaded_products, loaded_stores
from tillroll.sources.tables import RetailTables
from tillroll.sources.warehouse import Warehouse
from tillroll.sources.workspace import new_run_dir


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_stored_reports_equal_the_reports_and_reruns_keep_them(spark, data_root):
    t = RetailTables(spark, f"{data_root}/sf0.001")
    wh = Warehouse(spark, new_run_dir(spark, "test-reports"))
    counts = dict(storage.write_reports(spark, t, wh).collect())
    first = {name: bag(wh.read(f"reports/{name}")) for name in storage.SALES_REPORTS}
    for name, build in storage.SALES_REPORTS.items():
        assert first[name] == bag(build(t))
        assert counts[name] == sum(first[name].values())
    storage.write_reports(spark, t, wh)
    assert {name: bag(wh.read(f"reports/{name}")) for name in storage.SALES_REPORTS} == first


def test_setup_counts_and_rerun(spark, data_root):
    t = RetailTables(spark, f"{data_root}/sf0.001")
    wh = Warehouse(spark, new_run_dir(spark, "test-setup"))
    counts = dict(setup.build(spark, t, wh, seed=5, namespace="setup_test").collect())
    assert counts["member"] == loaded_members(t.members).count()
    assert counts["product"] == loaded_products(t.products).count()
    assert counts["store"] == loaded_stores(t.stores).count()
    days = generate.daily_volume(spark, 5, generate.GEN_START, generate.GEN_END)
    assert counts["tran_hdr"] == days.agg({"n": "sum"}).first()[0]
    assert counts["tran_dtl"] >= counts["tran_hdr"]
    tables = {name: bag(wh.read(name)) for name in ("member", "product", "store", "tran_hdr", "tran_dtl")}
    versions = [wh.current(name) for name in tables]
    again = dict(setup.build(spark, t, wh, seed=5, namespace="setup_test").collect())
    assert again == counts
    assert [wh.current(name) for name in tables] == versions
    assert {name: bag(wh.read(name)) for name in tables} == tables
    assert spark.table("setup_test.tran_hdr").count() == counts["tran_hdr"]
