"""Hand-made baskets covering repeats, empty baskets, NULL members and half-cent means."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.plans import reports
from tillroll import schemas


def day(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def golden(spark):
    products = spark.createDataFrame(
        [
            (10, "Tea", D("2.50"), "Drinks", 5),
            (11, "Tea", D("1.25"), "Drinks", 5),
            (12, "Lentils", D("8.00"), "Pantry", 1),
            (13, "Sponge", D("3.00"), "Home", 3),
        ],
        schemas.PRODUCTS,
    )
    hdr = spark.createDataFrame(
        [
            ("t1", 1, 1, day("2022-12-31")),
            ("t2", 2, 1, day("2023-01-01")),
            ("t3", 1, 2, day("2023-01-01")),
            ("t4", 1, 1, day("2023-01-02")),
            ("t5", 3, None, day("2023-01-02")),
            ("t6", 3, 3, day("2023-01-02")),
        ],
        schemas.TRAN_HDR,
    )
    dtl = spark.createDataFrame(
        [
            ("t1", 10, 2, D("5.00"), day("2022-12-31")),
            ("t1", 10, 2, D("5.00"), day("2022-12-31")),
            ("t1", 11, 1, D("1.25"), day("2022-12-31")),
            ("t2", 12, 1, D("8.00"), day("2023-01-01")),
            ("t3", 11, 4, D("5.00"), day("2023-01-01")),
            ("t5", 10, 1, D("2.50"), day("2023-01-02")),
        ],
        schemas.TRAN_DTL,
    )
    return products, hdr, dtl


def test_member_total_sales(golden):
    _, hdr, dtl = golden
    assert [tuple(r) for r in reports.total_sales_by_member(hdr, dtl).collect()] == [
        (1, D("19.25")), (2, D("5.00")), (None, D("2.50")),
    ]


def test_member_avg_basket_rounds_once_half_up(golden):
    _, hdr, dtl = golden
    assert [tuple(r) for r in reports.avg_basket_by_member(hdr, dtl).collect()] == [
        (1, D("9.63"), 2), (2, D("5.00"), 1), (None, D("2.50"), 1),
    ]


def test_member_yearly_sales_uses_header_year(golden):
    _, hdr, dtl = golden
    assert [tuple(r) for r in reports.yearly_sales_by_member(hdr, dtl).collect()] == [
        (None, 2023, D("2.50")), (1, 2022, D("11.25")), (1, 2023, D("8.00")), (2, 2023, D("5.00")),
    ]


def test_product_reports_keep_equal_descriptions_apart(golden):
    products, _, dtl = golden
    assert [tuple(r) for r in reports.total_sales_by_product(products, dtl).collect()] == [
        (10, "Tea", D("12.50"), 5), (12, "Lentils", D("8.00"), 1), (11, "Tea", D("6.25"), 5),
    ]
    assert [tuple(r) for r in reports.avg_sales_by_product(products, dtl).collect()] == [
        (12, "Lentils", D("8.00"), D("1.00")), (10, "Tea", D("4.17"), D("1.67")), (11, "Tea", D("3.13"), D("2.50")),
    ]


def test_basket_with_only_null_amounts_counts_but_has_no_mean(spark):
    hdr = spark.createDataFrame([("a", 1, 7, day("2023-01-01")), ("b", 1, 7, day("2023-01-02"))], schemas.TRAN_HDR)
    dtl = spark.createDataFrame(
        [("a", 1, 1, None, day("2023-01-01")), ("b", 1, 1, D("1.00"), day("2023-01-02"))], schemas.TRAN_DTL
    )
    assert [tuple(r) for r in reports.avg_basket_by_member(hdr, dtl).collect()] == [(7, D("1.00"), 2)]


def test_exact_mean_with_large_count(spark):
    # 100.00 over 20,001 lines is 0.004999...: exact half-up gives 0.00, not 0.01.
    from pyspark.sql import functions as F

    from tillroll.functions.money import half_up_mean

    row = spark.range(1).select(
        half_up_mean(F.lit(D("100.00")).cast("decimal(20,2)"), F.lit(20001)).alias("m"),
        half_up_mean(F.lit(D("-0.05")).cast("decimal(20,2)"), F.lit(2)).alias("neg"),
    ).first()
    assert row["m"] == D("0.00")
    assert row["neg"] == D("-0.03")


def test_float_money_stays_within_a_cent_of_exact(spark, data_root):
    from tillroll.sources.tables import RetailTables

    t = RetailTables(spark, f"{data_root}/sf0.001")
    approx = {
        r["member_id"]: r["value"]
        for r in reports.float_money(t.hdr, t.dtl, t.products)
        .where("report = 'member_total_sales'")
        .collect()
    }
    exact = {r["member_id"]: r["total_sale"] for r in reports.total_sales_by_member(t.hdr, t.dtl).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - float(v)) <= 0.011
