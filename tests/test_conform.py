"""Conforming delivery text: trimming, missing spellings, strict parsing, flags."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tillroll import schemas
from tillroll.plans.deliveries import conform_headers, conform_lines


def test_header_text_conforms_by_rule(spark):
    raw = spark.createDataFrame(
        [
            ("d1", " t1 ", " 7 ", "NULL", " 20250102 "),
            ("d1", "t2", "+3", "n/a", "2025-01-02"),
            ("d1", "t3", "x", "12", "2025-02-30"),  # bad store and impossible date
            ("d1", "NA", "2147483648", "", None),  # store too large for int
            ("d1", "t" * 256, "1", "1", "2025-01-02"),  # over-long id is kept but flagged
        ],
        schemas.DAILY_HDR,
    )
    rows = [tuple(r) for r in conform_headers(raw).collect()]
    assert rows == [
        ("d1", "t1", 7, None, dt.date(2025, 1, 2), True),
        ("d1", "t2", 3, None, dt.date(2025, 1, 2), True),
        ("d1", "t3", None, 12, None, False),
        ("d1", None, None, None, None, False),
        ("d1", "t" * 256, 1, 1, dt.date(2025, 1, 2), False),
    ]


def test_line_amounts_must_fit_two_decimals(spark):
    raw = spark.createDataFrame(
        [
            ("d1", "t1", "5", "2", "2.5", "2025-01-02"),
            ("d1", "t1", "5", "2", "2.505", "2025-01-02"),
            ("d1", "t1", "5", "2", "123456789.00", "2025-01-02"),
            ("d1", "t1", "5", "two", "1.00", "2025-01-02"),
            ("d1", "t1", " NaN ", "1", "1e3", "2025-01-02"),
        ],
        schemas.DAILY_DTL,
    )
    rows = [(r["product_id"], r["qty"], r["amt"], r["conform_ok"]) for r in conform_lines(raw).collect()]
    assert rows == [
        (5, 2, D("2.50"), True),
        (5, 2, None, False),
        (5, 2, None, False),
        (5, None, D("1.00"), False),
        (None, 1, None, False),
    ]
