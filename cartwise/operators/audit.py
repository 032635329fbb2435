"""How far recommendation lists narrow what shoppers see."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import freeze


def product_heads(purchases: DataFrame, products: DataFrame, share: int = 10) -> DataFrame:
    """(product_id, head, department_id) of every product bought.

    Head products are the first ``1 / share`` of them by number of buyers, ties by id.
    """
    buyers = freeze(purchases.select("user_id", "product_id").distinct().groupBy("product_id").count(), "buyers")
    head = (buyers.orderBy(F.col("count").desc(), "product_id").limit(buyers.count() // share)
            .select("product_id", F.lit(True).alias("head")))
    return freeze(buyers.select("product_id").join(head, "product_id", "left")
                  .join(products.select("product_id", "department_id"), "product_id", "left")
                  .select("product_id", F.coalesce("head", F.lit(False)).alias("head"), "department_id"), "heads")


def audit_lists(lists: DataFrame, heads: DataFrame) -> DataFrame:
    """One row of figures for any table of (user_id, product_id) listings, repeats ignored.

    ``users`` with a product, ``listings``, distinct ``products``, their ``coverage``
    of all products bought, ``head_share`` of the listings and ``mean_departments``
    per user.
    """
    rows = freeze(lists.select("user_id", "product_id").distinct().join(heads, "product_id", "left"), "listings")
    per_user = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("head").alias("in_head"),
                                           F.countDistinct("department_id").alias("departments"))
    users = per_user.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("n"), F.lit(0)).alias("listings"),
                         F.sum("in_head").alias("in_head"), F.avg("departments").alias("mean_departments"))
    # Both sides are a single row.
    return users.join(rows.select("product_id").distinct().agg(F.count(F.lit(1)).alias("products"))).select(
        "users", "listings", "products", F.try_divide("products", F.lit(heads.count())).alias("coverage"),
        F.try_divide("in_head", "listings").alias("head_share"), "mean_departments")
