"""Nightly ingestion, member corrections, recovered baskets and offers, on small made-up tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from itertools import combinations
from types import SimpleNamespace

import pytest

from tillroll import schemas
from tillroll.plans import nightly, offers, upkeep
from tillroll.plans.ingest import BasketStore
from tillroll.plans.storage import SALES_REPORTS
from tillroll.sources.warehouse import Warehouse
from tillroll.sources.workspace import new_run_dir

OLD = dt.date(2024, 12, 31)
# Delivery, basket, store, member, date; then delivery, basket, product, quantity, amount, date.
HEADERS = [("d1", "a", "1", "7", "2025-01-01"), ("d1", "late", "1", "", "2024-12-30"),
           ("d2", "b", "2", "7", "20250102"), ("d2", "c", "2", "99", "2025-01-02"),
           ("d3", "d", "1", "NA", "2025-01-03"), ("d3", "gap", "1", "7", "2025-01-03"), ("d3", "a", "1", "7", "2025-01-01"),
           ("d4", "e", "1", "7", "2025-02-30"), ("d4", "f", "1", "7", "2025-01-04"), ("d4", "f", "2", "7", "2025-01-04")]
LINES = [("d1", "a", "3", "1", "2.50", "2025-01-01"), ("d1", "late", "3", "2", "5.00", "2024-12-30"), ("d1", "late", "3", "2", "5.00", "2024-12-30"),
         ("d2", "b", "4", "1", "1.00", "2025-01-02"), ("d2", "c", "3", "1", "2.50", "2025-01-02"),
         ("d3", "d", "4", "3", "3.00", "2025-01-03"), ("d3", "a", "3", "1", "2.50", "2025-01-01")]


@pytest.fixture(scope="module")
def tables(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    return {
        "hdr": table([("old", 1, 7, OLD)], schemas.TRAN_HDR), "dtl": table([("old", 3, 1, Decimal("2.50"), OLD), ("gap", 3, 1, Decimal("9.00"), OLD)], schemas.TRAN_DTL),
        "members": table([(7,)], "member_id bigint"), "products": table([(3, "pen", Decimal("2.50"), "desk", 5), (4, "cup", Decimal("1.00"), "kitchen", 5)], schemas.PRODUCTS),
        "daily_hdr": table(HEADERS, schemas.RAW["daily_hdr"]), "daily_dtl": table(LINES, schemas.RAW["daily_dtl"]),
    }


def nights(spark, tables, *runs):
    """The store after runs that each find the deliveries up to a name, how many each took, and the last run's totals."""
    store, taken = BasketStore(spark, tables["hdr"], tables["dtl"], new_run_dir(spark, "test")), []
    for last in runs:
        taken.append(nightly.take_new_deliveries(store, *(tables[t].where(f"delivery <= '{last}'") for t in ("daily_hdr", "daily_dtl")),
                                                 tables["members"], tables["products"]))
        totals = nightly.refresh(store, tables["products"])
    return store, taken, totals


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def assert_reports_match_the_store(spark, tables, store):
    """The stored reports equal those computed anew from all stored baskets."""
    whole = SimpleNamespace(hdr=store.hdr(), dtl=store.dtl(), products=tables["products"])
    for name, build in SALES_REPORTS.items():
        want, got = build(whole), Warehouse(spark, store.root).read(f"reports/{name}")
        assert got.dtypes == want.dtypes, name
        assert rows(got) == rows(want), name


def test_nights_add_up_to_one_run(spark, tables):
    once, taken, totals = nights(spark, tables, "d9")
    assert taken == [4]
    want = [("d1", "appended", 2, 3, Decimal("5.00")), ("d2", "rejected", 2, 3, Decimal("5.00")),
            ("d3", "appended", 4, 4, Decimal("17.00")), ("d4", "rejected", 4, 4, Decimal("17.00"))]
    assert rows(totals) == want
    assert_reports_match_the_store(spark, tables, once)
    left = sorted((r["batch"], r["kind"], r["tran_id"] or "", r["reason"]) for r in once.left_out().collect())
    assert left[:3] == [("d1", "header", "late", "not after the mark")] + 2 * [("d1", "line", "late", "not after the mark")]
    assert len(left) + 3 + 2 == len(HEADERS) + len(LINES)

    split, taken, totals = nights(spark, tables, "d1", "d1", "d9")
    assert taken == [1, 0, 3]
    assert rows(totals) == want
    assert rows(split.dtl()) == rows(once.dtl())
    assert_reports_match_the_store(spark, tables, split)


def test_a_night_that_died_before_its_sums_is_counted_by_the_next(spark, tables, monkeypatch):
    store, _, before = nights(spark, tables, "d1")
    args = [tables[t] for t in ("daily_hdr", "daily_dtl", "members", "products")]
    replace = Warehouse.replace

    def dies(self, df, table):
        if table == "sales_sums":
            raise OSError("lost")
        return replace(self, df, table)

    nightly.take_new_deliveries(store, *args)
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(Warehouse, "replace", dies)
        nightly.refresh(store, tables["products"])
    assert nightly.take_new_deliveries(store, *args) == 0
    assert [r["sales"] for r in nightly.refresh(store, tables["products"]).orderBy("delivery").collect()][-1] == Decimal("17.00")
    assert_reports_match_the_store(spark, tables, store)


def test_lost_baskets_are_recovered_once(spark, tables):
    store, _, _ = nights(spark, tables, "d9")
    args = [tables["members"], tables["products"]]
    typed = upkeep.conform_headers(tables["daily_hdr"]), upkeep.conform_lines(tables["daily_dtl"])
    reasons = {r["tran_id"]: r["reason"] for r in upkeep.lost_baskets(store.hdr(), *typed, *args)[0].collect()}
    assert reasons == {"late": None, "b": None, "c": "unknown member", "e": "value does not fit", "f": "header rows differ"}
    got = sorted(map(tuple, upkeep.recover_into(store, *typed, *args).collect()))
    assert got == [("b", "d2", 2, 7, dt.date(2025, 1, 2), 1, Decimal("1.00")), ("late", "d1", 1, None, dt.date(2024, 12, 30), 2, Decimal("10.00"))]
    assert store.hdr().count() == 6 and store.dtl().count() == 7
    assert upkeep.recover_into(store, *typed, *args).count() == 0
    assert [r["sales"] for r in nightly.refresh(store, tables["products"]).orderBy("delivery").collect()] == [Decimal(x) for x in ("5.00", "5.00", "17.00", "17.00")]
    assert_reports_match_the_store(spark, tables, store)


def test_the_last_record_of_a_member_wins(spark):
    head = "member_id,first_name,last_name,store_id,reg_date\n"
    files = [("member_daily_20250402_1.csv", head + "1,Ann,LATER,3,2024-02-29\n9,x,y,z,2024-01-01\n"),
             ("member_daily_20250401_1.csv", head + '1,Ann,FIRST,3,\n2," Bo ","TWO\nLINES",NA,20240101\n1,Ann,SECOND,3,\n'),
             ("tran_hdr_daily_20250401_1.csv", "tran_id\n5\n"), ("member_daily_20250403_1.csv", "member_id\n3\n")]
    members = spark.createDataFrame([(1, "Ann", "OLD", 1, OLD), (3, "Cy", "STAYS", None, None)], schemas.MEMBERS)
    landed = spark.createDataFrame(files, "file_name string, content string")
    once = upkeep.updated_members(members, landed)
    want = [(1, "Ann", "LATER", 3, dt.date(2027, 2, 28)), (2, " Bo ", "TWO\nLINES", None, dt.date(2027, 1, 1)), (3, "Cy", "STAYS", None, None)]
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, upkeep.updated_members(once, landed).collect())) == want


@pytest.mark.parametrize("lines, pairs", [(offers.BLOCK_LINES, offers.BLOCK_PAIRS), (100, 7)])
def test_offers_equal_a_plain_version(spark, monkeypatch, lines, pairs):
    monkeypatch.setattr(offers, "BLOCK_LINES", lines)
    monkeypatch.setattr(offers, "BLOCK_PAIRS", pairs)
    baskets = {f"t{k}": {k % 3, 3 + k % 4, 7 + k % 2, 5} for k in range(60)}
    member = {t: (k % 7 if k % 5 else None) for k, t in enumerate(baskets)}
    hdr = spark.createDataFrame([(t, 1, m, OLD) for t, m in member.items()], schemas.TRAN_HDR)
    dtl = spark.createDataFrame([(t, p, 1, None, OLD) for t, ps in baskets.items() for p in ps for _ in (1, 2)], schemas.TRAN_DTL)
    products = spark.createDataFrame([(p,) for p in range(8)], "product_id bigint")  # 8 is no longer offered
    got = offers.recommended(hdr.where("tran_id < 't2'"), dtl, offers.product_affinity(dtl, 4), products, 2).collect()

    holds, both, bought = defaultdict(int), defaultdict(int), defaultdict(set)
    for t, ps in baskets.items():
        for p in ps:
            holds[p] += 1
        for pair in combinations(sorted(ps), 2):
            both[pair] += 1
        if member[t] is not None and t < "t2":
            bought[member[t]] |= ps
    want = []
    for m, own in bought.items():
        score = {q: sum(n / (holds[p] + holds[q] - n) for p in own if (n := both[min(p, q), max(p, q)]) >= 4) for q in set(range(8)) - own}
        best = sorted((-round(s, 9), q) for q, s in score.items() if s > 0)[:2]
        want += [(m, rank, q, -s) for rank, (s, q) in enumerate(best, 1)]
    assert want and sorted((r[0], r[1], r[2], round(r[3], 9)) for r in got) == sorted(want)


def test_purchases_meet_close_products_in_blocks(spark):
    hdr, dtl = spark.createDataFrame([("t", 1, 7, OLD)], schemas.TRAN_HDR), spark.createDataFrame([("t", 3, 1, None, OLD)], schemas.TRAN_DTL)
    affinity = spark.createDataFrame([(p, q, 0.5) for p in range(20) for q in range(20) if p != q], "product_id bigint, other bigint, affinity double")
    got = offers.recommended(hdr, dtl, affinity, spark.range(20).toDF("product_id"))
    # A join would make a row of each purchase and each product close to it.
    assert "CoGroup" in got._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(7, k + 1, q, 0.5) for k, q in enumerate([0, 1, 2, 4, 5, 6, 7, 8, 9, 10])]
