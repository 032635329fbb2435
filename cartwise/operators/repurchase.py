"""Which earlier purchases a shopper will buy again: features of shopper-product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.interactions import join_orders
from cartwise.session import freeze

FEATURES = ["order_share", "orders_since", "reorder_rate"]


def repurchase_features(history: DataFrame, orders: DataFrame, reorder_rates: DataFrame) -> DataFrame:
    """(user_id, product_id, order_share, orders_since, reorder_rate) for all a shopper bought.

    ``order_share`` is the part of the shopper's orders that hold the product and
    ``orders_since`` how many order numbers lie between the last of these and the
    last one; ``reorder_rates`` has one rate per product.
    """
    lines = join_orders(history.where(F.col("product_id").isNotNull()).select("order_id", "product_id"), orders,
                        "user_id", "order_number").distinct()
    # One row per shopper, order and product, written once: shoppers and pairs are both counted from it.
    lines = freeze(lines, "history_baskets")
    users = (lines.groupBy("user_id", "order_id").agg(F.max("order_number").alias("number")).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("orders"), F.max("number").alias("latest")))
    pairs = lines.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("held"), F.max("order_number").alias("last"))
    return (pairs.join(users, "user_id").join(reorder_rates.select("product_id", "reorder_rate"), "product_id")
            .select("user_id", "product_id", (F.col("held") / F.col("orders")).alias("order_share"),
                    (F.col("latest") - F.col("last")).cast("double").alias("orders_since"), "reorder_rate"))
