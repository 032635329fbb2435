"""Joins that stay balanced when a few keys carry a large share of the rows.

``skew_aware_join`` finds the keys holding at least ``min_share`` of the
big side (at most ``1 / min_share`` of them, so the list is bounded), joins
their rows against a broadcast of only the matching rows of the small side,
and joins all other rows with an ordinary shuffle join.  A heavy key then
never lands in a single shuffle partition, with or without adaptive skew
handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_share: float = 0.001) -> list:
    """Keys holding at least ``min_share`` of ``df``'s rows (at most 1/min_share keys)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    if total == 0:
        return []
    threshold = max(1, int(min_share * total))
    return [r[key] for r in counts.where(F.col("_n") >= threshold).select(key).collect()]


def skew_aware_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                    min_share: float = 0.001, hot: list | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with heavy keys of ``big`` joined by broadcast.

    ``small`` must hold few rows per key (it is typically keyed by ``key``), so
    its rows for the hot keys form a bounded broadcast.  ``hot`` passes keys
    already found by ``hot_keys``.
    """
    if hot is None:
        hot = hot_keys(big, key, min_share)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_part = big.where(is_hot).join(F.broadcast(small.where(is_hot)), key, how)
    cold_part = big.where(~is_hot).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
