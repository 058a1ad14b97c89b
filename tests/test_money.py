"""Exact half-up means against Python's decimal arithmetic, on random sums and counts."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tillroll.functions.money import half_up_mean


def test_half_up_mean_matches_decimal_rounding(spark):
    rng = random.Random(7)
    cases = []
    for _ in range(400):
        n = rng.choice([1, 2, 3, 7, 8, 400, 20001, rng.randint(1, 10**6), rng.randint(10**8, 10**12)])
        cents = rng.randint(-(10**15), 10**15)
        if rng.random() < 0.3:
            # put the exact mean on a half cent
            cents = (2 * rng.randint(-(10**6), 10**6) + 1) * n // 2 if n % 2 == 0 else cents
        cases.append((Decimal(cents).scaleb(-2), n))
    df = spark.createDataFrame(cases, "total decimal(20,2), n bigint")
    got = df.select("total", "n", half_up_mean(F.col("total"), F.col("n")).alias("m")).collect()
    for r in got:
        expected = (r["total"] / Decimal(r["n"])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r["m"] == expected, (r["total"], r["n"])


def test_half_up_mean_of_integers_and_empty_groups(spark):
    df = spark.createDataFrame([(5, 3), (1, 8), (0, 0)], "total bigint, n bigint")
    got = [r["m"] for r in df.select(half_up_mean(F.col("total"), F.col("n")).alias("m")).collect()]
    assert got == [Decimal("1.67"), Decimal("0.13"), None]
