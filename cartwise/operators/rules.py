"""Association rules: which products are bought together in one order."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import freeze

RULES = "antecedent array<bigint>, consequent bigint, baskets bigint, support double, confidence double, lift double"


def association_rules(purchases: DataFrame, min_baskets: int = 5, min_support: float = 0.001) -> DataFrame:
    """One rule per frequent set of two or more products and each product in it.

    ``purchases`` holds (order_id, product_id) rows, repeats allowed.  A set is
    frequent if at least ``min_baskets`` baskets and a share of ``min_support`` hold
    all of it.  Every part of a frequent set is frequent too, so the baskets of
    antecedent and consequent are found among the frequent sets themselves.
    """
    baskets = freeze(purchases.select("order_id", "product_id").distinct().groupBy("order_id")
                     .agg(F.collect_list("product_id").alias("items")), "baskets")
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], RULES)
    least = max(min_baskets, math.ceil(round(min_support * n, 6)))
    # Half a basket less than the threshold, so that rounding cannot move it.
    sets = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / n)).fit(baskets).freqItemsets
    sets = freeze(sets.select(F.sort_array("items").alias("items"), F.col("freq").alias("baskets")), "frequent_sets")
    rules = sets.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    one = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("with"))
    confidence = F.col("baskets") / F.col("given")
    return (rules.join(sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("given")), "antecedent")
            .join(one, "consequent")
            .select("antecedent", "consequent", "baskets", (F.col("baskets") / n).alias("support"),
                    confidence.alias("confidence"), (confidence / (F.col("with") / n)).alias("lift")))
