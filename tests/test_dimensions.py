"""Dimension loads: parsing, shifting and quarantine."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tillroll import schemas
from tillroll.plans.dimensions import (
    colliding_descriptions,
    conflicting_members,
    incomplete_product_rows,
    loaded_members,
    loaded_products,
    loaded_stores,
)


def test_members_dates_shift_and_quarantine(spark):
    raw = spark.createDataFrame(
        [
            (1, "Ann", "ONE", 1, "2020-02-29"),
            (2, "Bo", "TWO", 1, " 20190105 "),
            (3, "Cy", "THREE", 1, "n/a"),
            (4, "Di", "FOUR", 1, "2019-02-30"),  # impossible date: quarantined
            (5, "Ed", "FIVE", 1, "2018-01-01"),
            (5, "Ed", "FIVE", 1, "2018-01-01"),  # exact repeat: counts once
            (6, "Flo", "SIX", 1, "2018-01-01"),
            (6, "Flo", "SIXX", 2, "2018-01-01"),  # conflicting id: quarantined
            (7, "G" * 256, "SEVEN", 1, "2018-01-01"),  # over-long name: quarantined
        ],
        schemas.RAW_MEMBERS,
    )
    got = {r["member_id"]: r["reg_date"] for r in loaded_members(raw).collect()}
    assert got == {1: dt.date(2023, 2, 28), 2: dt.date(2022, 1, 5), 3: None, 5: dt.date(2021, 1, 1)}
    conflicts = {r["member_id"]: (r["row_count"], r["distinct_rows"], r["differing_columns"])
                 for r in conflicting_members(raw).collect()}
    assert conflicts == {6: (2, 2, ["last_name", "store_id"])}


def test_products_drop_incomplete_and_conflicting(spark):
    raw = spark.createDataFrame(
        [
            (10, "Tea", D("2.50"), "Drinks", 5),
            (11, "Tea", D("1.25"), "NA", 5),
            (12, "  ", D("1.00"), "Pantry", 1),
            (13, "Soap", None, "Home", 3),
            (14, "Rice", D("1.00"), "Pantry", 5),
            (14, "Rice", D("1.10"), "Pantry", 5),
            (15, "Bag", D("0.10"), "Home", 5),
            (15, "Bag", D("0.10"), "Home", 5),
        ],
        schemas.PRODUCTS,
    )
    assert sorted(r["product_id"] for r in loaded_products(raw).collect()) == [10, 15]
    missing = {r["product_id"]: r["missing_columns"] for r in incomplete_product_rows(raw).collect()}
    assert missing == {11: ["category"], 12: ["description"], 13: ["price"]}


def test_description_collisions_ignore_case_and_spacing_not_accents(spark):
    cat = spark.createDataFrame(
        [(1, "Cafe  Latte", D("1"), "A", 1), (2, " cafe latte", D("1"), "A", 1), (3, "Café Latte", D("1"), "A", 1),
         (4, "Café latte", D("1"), "A", 1)],
        schemas.PRODUCTS,
    )
    got = {r["norm_description"]: r["product_ids"] for r in colliding_descriptions(cat).collect()}
    assert got == {"cafe latte": [1, 2], "café latte": [3, 4]}


def test_store_list_with_repeated_key_is_refused(spark):
    raw = spark.createDataFrame([(1, "A", None), (1, "B", "b@example.test")], schemas.STORES)
    try:
        loaded_stores(raw)
    except ValueError as e:
        assert "repeated_keys" in str(e)
    else:
        raise AssertionError("a repeated store id must fail the load")
