"""Descriptive statistics as one aggregate row.

``describe`` matches the usual notebook summary: count, mean, sample standard
deviation, min, the 25th/50th/75th percentiles with linear interpolation
between order statistics, and max.  Spark's exact ``percentile`` keeps a
count per distinct value and merges partial results, so it stays cheap when
values repeat (basket sizes, order counts, day gaps) and runs in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DESCRIBE_COLUMNS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def describe_aggs(value: Column | str) -> list[Column]:
    v = F.col(value) if isinstance(value, str) else value
    q = F.percentile(v.cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return [
        F.count(v).cast("bigint").alias("count"),
        F.avg(v.cast("double")).alias("mean"),
        F.stddev_samp(v.cast("double")).alias("std"),
        F.min(v).cast("double").alias("min"),
        q.alias("_q"),
        F.max(v).cast("double").alias("max"),
    ]


def describe(df: DataFrame, value: str, extra: list[Column] | None = None) -> DataFrame:
    """One row: count, mean, std, min, p25, p50, p75, max (plus ``extra`` aggregates)."""
    row = df.agg(*describe_aggs(value), *(extra or []))
    cols = [
        "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    ]
    rest = [c for c in row.columns if c not in {"count", "mean", "std", "min", "_q", "max"}]
    return row.select(*cols, *rest)
