"""Personal offers: products that go well with what a member buys.

Two products are close if baskets that hold one often hold the other.  A member's
score for a product is the sum of its closeness to all products the member has
bought: the table of purchases times the table of close products.  Nearly every product
is close to some purchase of a member, so the single terms of the sums are never rows.
Both tables are cut into blocks, the purchases by member and the close products by the
offered product; each pair of blocks is multiplied in one task, which keeps the best
offers of each member, and the best of all blocks are ranked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import spread
from tillroll.operators.ranking import top_k_per_group
from tillroll.plans.analytics import PAIR_MIN_BASKETS, pair_counts
from tillroll.plans.reports import catalogue
from tillroll.sources.tables import RetailTables
from tillroll.sources.workspace import new_run_dir

OFFERS = 10
# Basket lines behind a block of purchases, and pairs of products in a block of close products (16 bytes each).
BLOCK_LINES = 2_000_000
BLOCK_PAIRS = 8_000_000


def product_affinity(dtl: DataFrame, min_baskets: int = PAIR_MIN_BASKETS) -> DataFrame:
    """Rows (product_id, other, affinity), both ways: baskets with both products over baskets with either."""
    counts = dtl.where("tran_id is not null and product_id is not null").select("tran_id", "product_id").distinct().groupBy("product_id").count()
    side = lambda name: F.broadcast(counts.select(F.col("product_id").alias(f"product_{name}"), F.col("count").alias(f"n_{name}")))
    pairs = pair_counts(dtl, min_baskets).join(side("a"), "product_a").join(side("b"), "product_b")
    affinity = (F.col("baskets") / (F.col("n_a") + F.col("n_b") - F.col("baskets"))).alias("affinity")
    both = F.explode(F.array(F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("other")),
                             F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("other")))).alias("p")
    return pairs.select(both, affinity).select("p.*", "affinity")


def recommended(hdr: DataFrame, dtl: DataFrame, affinity: DataFrame, products: DataFrame, k: int = OFFERS) -> DataFrame:
    """The ``k`` best products of the catalogue ``products`` that each member has not bought: member_id, rank, product_id, score."""
    rows = dtl.count()
    n_members, n_offers = -(-rows // BLOCK_LINES) or 1, -(-affinity.count() // BLOCK_PAIRS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    heads = hdr.where("member_id is not null").select("tran_id", "member_id")
    lines = spread(dtl.where("product_id is not null").select("tran_id", "product_id"), rows, "tran_id")
    bought = spread(lines.join(heads, "tran_id").select("member_id", "product_id"), rows, "member_id", "product_id").distinct()
    bought = bought.select(dealt("member_id", n_members).alias("i"), every(n_offers).alias("j"), "member_id", "product_id")
    offered = affinity.join(F.broadcast(products.select(F.col("product_id").alias("other"))), "other")
    close = offered.groupBy(dealt("other", n_offers).alias("j"), "product_id").agg(F.sort_array(F.collect_list(F.struct("other", "affinity"))).alias("c"))
    close = close.select(every(n_members).alias("i"), "j", "product_id", F.col("c.other").alias("others"), F.col("c.affinity").alias("affinities"))

    def multiply(purchases: pd.DataFrame, close: pd.DataFrame) -> pd.DataFrame:
        return best_offers(purchases, close, k)

    offers = bought.groupBy("i", "j").cogroup(close.groupBy("i", "j")).applyInPandas(multiply, "member_id bigint, product_id bigint, score double")
    best = top_k_per_group(offers, "member_id", [F.desc(F.round("score", 10)), F.asc("product_id")], k)
    return best.select("member_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")


def best_offers(purchases: pd.DataFrame, close: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best products not yet bought, per member: member_id, product_id, score.

    ``purchases`` has distinct rows (member_id, product_id); ``close`` has, per
    product_id, the arrays ``others`` and ``affinities``.
    """
    if purchases.empty or close.empty:
        return pd.DataFrame({"member_id": [], "product_id": [], "score": []})
    offers = np.unique(np.concatenate(close["others"].tolist()))
    terms = {}
    for product, others, affinities in zip(close["product_id"], close["others"], close["affinities"]):
        places = np.searchsorted(offers, others)
        if 4 * len(places) > len(offers):  # whole rows add up faster than scattered places
            row = np.zeros(len(offers) + 1)
            row[places] = affinities
            places, affinities = slice(None), row
        terms[product] = places, affinities

    purchases = purchases.sort_values("member_id")
    members, products = purchases["member_id"].to_numpy(), purchases["product_id"].to_numpy()
    own = np.searchsorted(offers, products)
    own[offers[np.minimum(own, len(offers) - 1)] != products] = len(offers)  # one place more, for products not on offer
    starts = np.flatnonzero(np.append(True, members[1:] != members[:-1]))
    best, scores = [], []
    for start, stop in zip(starts, np.append(starts[1:], len(members))):
        score = np.zeros(len(offers) + 1)
        for product in products[start:stop].tolist():
            if product in terms:
                places, affinities = terms[product]
                score[places] += affinities
        score[own[start:stop]] = 0
        last = min(k, len(score))
        least = np.partition(score, -last)[-last]
        near = np.flatnonzero((score > 0) & (score >= least - 1e-9))  # scores that are equal once rounded
        near = near[np.lexsort((near, -score[near].round(10)))[:k]]
        best.append(near)
        scores.append(score[near])
    return pd.DataFrame({"member_id": np.repeat(members[starts], [len(b) for b in best]),
                         "product_id": offers[np.concatenate(best)], "score": np.concatenate(scores)})


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each member, the ten products not yet bought that go best with what they buy."""
    t = RetailTables(spark, tables_dir)
    path = new_run_dir(spark, "offers")
    product_affinity(t.dtl).write.parquet(path)
    return recommended(t.hdr, t.dtl, spark.read.parquet(path), catalogue(t.products))
