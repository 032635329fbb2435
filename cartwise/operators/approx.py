"""Bounded-memory estimates for sizing and dashboards over very large tables.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, Apache
  DataSketches) with 2^16 buckets, a relative standard error near 0.4%; the
  sketches are small, built per partition and merged, and a pair is counted
  through a 64-bit hash of both ids, so no pair table is built.
* Quantiles use the Greenwald-Khanna sketch of ``percentile_approx``; the
  rank error is ``1/accuracy`` of the row count.
* Heavy products: a single-pass frequent-items sketch nominates candidates
  (every product above the support threshold is among them), then one
  filtered pass counts just those candidates exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.interactions import union_order_lines
from cartwise.operators.profiling import basket_sizes

QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def _hll(col, lg_config_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def approx_dataset_volumes(orders: DataFrame, prior: DataFrame, train: DataFrame,
                           lg_config_k: int = 16) -> DataFrame:
    users = orders.agg(_hll(F.col("user_id"), lg_config_k).alias("users"))
    lines = union_order_lines(prior, train)
    line_stats = lines.agg(
        _hll(F.col("product_id"), lg_config_k).alias("products"),
        F.count(F.lit(1)).alias("lines"))
    pair_key = F.xxhash64("user_id", "product_id")
    pairs = (lines.where(F.col("product_id").isNotNull())
             .join(orders.select("order_id", "user_id").distinct(), "order_id")
             .agg(_hll(pair_key, lg_config_k).alias("pairs")))
    u = users.first()["users"]
    ls = line_stats.first()
    p = pairs.first()["pairs"]
    return orders.sparkSession.createDataFrame(
        [(int(u), int(ls["products"]), int(p), int(ls["lines"]))],
        "users bigint, products bigint, pairs bigint, lines bigint")


def approx_basket_size_quantiles(prior: DataFrame, accuracy: int = 10_000) -> DataFrame:
    sizes = basket_sizes(prior)
    qs = F.percentile_approx("basket_size", QUANTILES, accuracy)
    row = sizes.agg(qs.alias("v")).first()["v"] or [None] * len(QUANTILES)
    return prior.sparkSession.createDataFrame(
        [(q, None if v is None else int(v)) for q, v in zip(QUANTILES, row)],
        "q double, basket_size bigint")


def approx_heavy_products(prior: DataFrame, share: float = 0.01,
                          slack: float = 0.001) -> DataFrame:
    """Products holding at least ``share`` of history lines with a product."""
    lines = prior.where(F.col("product_id").isNotNull()).select("product_id")
    support = max(share - slack, 1e-6)
    cand_row = lines.stat.freqItems(["product_id"], support).first()
    candidates = [int(c) for c in (cand_row[0] or [])]
    if not candidates:
        return prior.sparkSession.createDataFrame([], "product_id bigint, purchases bigint")
    key = F.when(F.col("product_id").isin(candidates), F.col("product_id"))
    counts = lines.groupBy(key.alias("product_id")).agg(F.count(F.lit(1)).alias("purchases"))
    counts = counts.collect()
    total = sum(r["purchases"] for r in counts)
    keep = [(r["product_id"], int(r["purchases"])) for r in counts
            if r["product_id"] is not None and r["purchases"] >= share * total]
    return prior.sparkSession.createDataFrame(keep, "product_id bigint, purchases bigint")
