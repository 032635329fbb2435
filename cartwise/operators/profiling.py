"""Exploratory analytics over the raw export, as aggregate tables.

Each function answers one question of the exploratory notebook with a
distributed aggregate.  "Orders" always means basket_orders with repeated
rows counted once; "history lines" are order_products_prior rows, repeats
kept.  Results that are a single row stay one-row DataFrames.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.ranking import global_row_number
from cartwise.functions.stats import describe
from cartwise.operators.interactions import deal_by_shopper, distinct_orders, join_orders
from cartwise.session import freeze

WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _share(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def orders_per_user(orders: DataFrame) -> DataFrame:
    return distinct_orders(orders, "user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"))


def orders_per_user_stats(orders: DataFrame) -> DataFrame:
    per_user = orders_per_user(orders)
    five = F.sum(F.when(F.col("orders") >= 5, 1).otherwise(0))
    out = describe(per_user, "orders", [F.coalesce(five, F.lit(0)).cast("bigint")
                                        .alias("users_5plus")])
    return out.withColumn("share_5plus", _share(F.col("users_5plus"), F.col("count")))


def basket_sizes(prior: DataFrame) -> DataFrame:
    """(order_id, basket_size): non-null product lines per history order, repeats counted."""
    return prior.groupBy("order_id").agg(F.count("product_id").cast("bigint").alias("basket_size"))


def basket_size_stats(prior: DataFrame) -> DataFrame:
    return describe(basket_sizes(prior), "basket_size")


def histogram(values: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed, empty bins kept.

    Only the minimum and maximum reach the driver.  A bin index is computed
    arithmetically and then nudged so membership follows the published bin
    edges ``lo + b*w`` exactly.
    """
    spark = values.sparkSession
    bounds = values.agg(F.min(F.col(value).cast("double")).alias("lo"),
                        F.max(F.col(value).cast("double")).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return edges.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"),
                            F.lit(0).cast("bigint").alias("count"))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col(value).cast("double")
    raw = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))

    def lower_of(b):
        return F.lit(lo) + b.cast("double") * F.lit(width)

    fixed = (F.when((raw > 0) & (x < lower_of(raw)), raw - 1)
             .when((raw < bins - 1) & (x >= lower_of(raw + 1)), raw + 1)
             .otherwise(raw))
    counts = (values.where(F.col(value).isNotNull()).select(fixed.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    return (edges.join(counts, "bin", "left")
            .select("bin", lower_of(F.col("bin")).alias("lower"),
                    lower_of(F.col("bin") + 1).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def global_reorder_rate(prior: DataFrame) -> DataFrame:
    return prior.agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                     F.avg(F.col("reordered").cast("double")).alias("reorder_rate"))


def line_stats(prior: DataFrame) -> DataFrame:
    """(product_id, purchases, reorders) over all history lines, those without a product as a row of their own.

    One partial-aggregated pass over the lines; every per-product table and line
    total below can be taken from this small table.
    """
    return prior.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("purchases"),
        F.sum(F.col("reordered").cast("bigint")).cast("bigint").alias("reorders"))


def product_stats(prior: DataFrame) -> DataFrame:
    """(product_id, purchases, reorders) over history lines with a product, repeats counted."""
    return line_stats(prior.where(F.col("product_id").isNotNull()))


def reorder_rate_of_lines(lines: DataFrame) -> DataFrame:
    """``global_reorder_rate`` from ``line_stats``; ``reordered`` is never null."""
    return lines.agg(F.coalesce(F.sum("purchases"), F.lit(0)).alias("lines"),
                     F.try_divide(F.sum("reorders"), F.sum("purchases")).alias("reorder_rate"))


def reorder_rate_of(stats: DataFrame) -> DataFrame:
    return stats.select("product_id", F.col("purchases").alias("total"), "reorders",
                        (F.col("reorders") / F.col("purchases")).alias("reorder_rate"))


def product_reorder_rate(prior: DataFrame) -> DataFrame:
    return reorder_rate_of(product_stats(prior))


def product_reorder_stats(prior: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    return describe(reorder_rate_of(stats if stats is not None else product_stats(prior)),
                    "reorder_rate")


def product_purchases(prior: DataFrame) -> DataFrame:
    """(product_id, purchases) over history lines with a product, repeats counted."""
    return product_stats(prior).select("product_id", "purchases")


def popularity_curve(prior: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    counts = (stats if stats is not None else product_stats(prior)).select("product_id",
                                                                          "purchases")
    ranked = global_row_number(counts, [F.col("purchases").desc(), F.col("product_id").asc()],
                               "rank")
    return ranked.select("product_id", "purchases", "rank",
                         F.log1p(F.col("purchases").cast("double")).alias("log_purchases"))


def item_support_coverage(prior: DataFrame, threshold: int = 5,
                          stats: DataFrame | None = None) -> DataFrame:
    counts = stats if stats is not None else product_stats(prior)
    return counts.agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.coalesce(F.sum(F.when(F.col("purchases") >= threshold, 1).otherwise(0)), F.lit(0))
        .cast("bigint").alias("products_5plus"),
    ).withColumn("share_5plus", _share(F.col("products_5plus"), F.col("products")))


def popularity_concentration(prior: DataFrame, top_share: float = 0.1,
                             stats: DataFrame | None = None) -> DataFrame:
    """Share of history lines held by the top floor(top_share * n) products.

    The sum of the t largest counts does not depend on how ties are cut, so it
    is computed from the frequency table of count values (few distinct values,
    even for a huge catalog) instead of a full ranking.
    """
    counts = stats if stats is not None else product_stats(prior)
    spark = prior.sparkSession
    freq = counts.groupBy("purchases").agg(F.count(F.lit(1)).alias("mult"))
    totals = counts.agg(F.count(F.lit(1)).alias("n"), F.sum("purchases").alias("total")).first()
    n = int(totals["n"])
    total = int(totals["total"] or 0)
    t = int(math.floor(n * top_share))
    if t <= 0 or total == 0:
        return spark.createDataFrame([(n, t, 0.0)], "products bigint, top_products bigint, share double")
    before = Window.orderBy(F.col("purchases").desc()).rowsBetween(Window.unboundedPreceding, -1)
    taken = (freq.withColumn("_before", F.coalesce(F.sum("mult").over(before), F.lit(0)))
             .withColumn("_take", F.greatest(F.least(F.col("mult"), F.lit(t) - F.col("_before")),
                                             F.lit(0))))
    top = taken.agg(F.sum(F.col("_take") * F.col("purchases")).alias("top")).first()["top"]
    return spark.createDataFrame([(n, t, float(top) / total)],
                                 "products bigint, top_products bigint, share double")


def orders_by_weekday(orders: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return (distinct_orders(orders, "order_dow").groupBy("order_dow")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
            .select("order_dow", F.try_element_at(names, F.col("order_dow") + 1).alias("day"), "orders"))


def orders_by_hour(orders: DataFrame) -> DataFrame:
    return (distinct_orders(orders, "order_hour_of_day").groupBy("order_hour_of_day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders")))


def order_gap_stats(orders: DataFrame, within: float = 30) -> DataFrame:
    o = distinct_orders(orders, "days_since_prior_order")
    gap = F.col("days_since_prior_order")
    out = describe(o, "days_since_prior_order", [
        F.sum(F.when(gap <= within, 1).otherwise(0)).alias("_within"),
        F.count(F.lit(1)).alias("_all"),
    ])
    return (out.withColumn("share_30", _share(F.col("_within"), F.col("count")))
            .withColumn("null_share", _share(F.col("_all") - F.col("count"), F.col("_all")))
            .drop("_within", "_all"))


def catalog(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Products with aisle and department names (inner joins; the two dimensions are fixed-size)."""
    return (products.join(F.broadcast(aisles), "aisle_id")
            .join(F.broadcast(departments), "department_id")
            .select("product_id", "product_name", "aisle_id", "aisle", "department_id", "department"))


def catalog_enrich(prior: DataFrame, products: DataFrame, aisles: DataFrame,
                   departments: DataFrame, broadcast_rows: int = 5_000_000) -> DataFrame:
    """History lines with product, aisle and department names; unknown products drop.

    The catalog is broadcast when its row count is under ``broadcast_rows`` (so
    the hot product causes no skew); beyond that the join shuffles and AQE
    splits skewed partitions.
    """
    cat = catalog(products, aisles, departments)
    if products.count() <= broadcast_rows:
        cat = F.broadcast(cat)
    return prior.join(cat, "product_id").select(
        "order_id", "product_id", "add_to_cart_order", "reordered", "product_name",
        "aisle_id", "aisle", "department_id", "department")


def top_departments(prior: DataFrame, products: DataFrame, aisles: DataFrame,
                    departments: DataFrame, k: int = 15, stats: DataFrame | None = None
                    ) -> DataFrame:
    """The k departments with the most history lines of catalog products.

    Lines are first counted per product (partial aggregation absorbs the hot
    product), then the one-row-per-product table is joined to the catalog, so
    no line-level join is needed; the result equals counting enriched lines.
    """
    counts = (stats if stats is not None else product_stats(prior)).select("product_id",
                                                                          "purchases")
    per_dept = (counts.join(catalog(products, aisles, departments), "product_id")
                .groupBy("department").agg(F.sum("purchases").cast("bigint").alias("lines")))
    top = per_dept.orderBy(F.col("lines").desc(), F.col("department").asc()).limit(k)
    # At most k rows: the ordered window below runs over a bounded table.
    order = Window.orderBy(F.col("lines").desc(), F.col("department").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "department", "lines")


def user_diversity_stats(prior: DataFrame, orders: DataFrame) -> DataFrame:
    lines = join_orders(prior.select("order_id", "product_id"), orders, "user_id").select("user_id", "product_id")
    per_user = deal_by_shopper(lines, prior).groupBy("user_id").agg(F.countDistinct("product_id").alias("n"))
    out = describe(per_user, "n", [F.sum(F.when(F.col("n") >= 5, 1).otherwise(0)).alias("_five")])
    return out.withColumn("share_5plus", _share(F.col("_five"), F.col("count"))).drop("_five")


def last_basket_sizes(train: DataFrame, orders: DataFrame) -> DataFrame:
    lines = join_orders(train.select("order_id", "product_id"), orders, "user_id")
    return lines.groupBy("user_id").agg(F.count("product_id").alias("n"))


def last_basket_stats(train: DataFrame, orders: DataFrame, list_len: int = 20) -> DataFrame:
    out = describe(last_basket_sizes(train, orders), "n")
    return out.withColumn("recall_ceiling_20", F.try_divide(
        F.least(F.lit(float(list_len)), F.col("p50")), F.col("p50")))


def active_users(orders: DataFrame, within: float = 30) -> DataFrame:
    o = distinct_orders(orders, "user_id", "order_number", "days_since_prior_order")
    gap = F.col("days_since_prior_order")
    last = (o.groupBy("user_id")
            .agg(F.max(F.when(gap.isNotNull(), F.struct(F.col("order_number"), gap.alias("g"))))
                 .alias("_last"))
            .select("user_id", F.col("_last.g").alias("last_gap")))
    return last.agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count("last_gap").cast("bigint").alias("users_with_gap"),
        F.coalesce(F.sum(F.when(F.col("last_gap") <= within, 1).otherwise(0)), F.lit(0))
        .cast("bigint").alias("active"))


def dataset_volumes(orders: DataFrame, prior: DataFrame, products: DataFrame, lines: int | None = None) -> DataFrame:
    """One row of headline sizes; ``lines`` spares counting the history if it is known."""
    o = orders.agg(F.countDistinct("user_id").alias("users"),
                   F.countDistinct("order_id").alias("orders")).first()
    p = products.agg(F.countDistinct("product_id").alias("products")).first()["products"]
    lines = prior.count() if lines is None else lines
    users, n_orders = int(o["users"]), int(o["orders"])
    denom = users * int(p)
    sparsity = 1.0 - lines / denom if denom else None
    return prior.sparkSession.createDataFrame(
        [(users, n_orders, int(p), int(lines), sparsity)],
        "users bigint, orders bigint, products bigint, lines bigint, sparsity double")


def summary_row(volumes, per_user_stats, coverage, active, reorder, concentration,
                last_basket, spark) -> DataFrame:
    """Assemble the one-row summary from already computed one-row tables (as Rows)."""
    row = (volumes["users"], volumes["products"], volumes["lines"], volumes["sparsity"],
           per_user_stats["users_5plus"], per_user_stats["share_5plus"],
           coverage["products_5plus"], coverage["share_5plus"], active["active"],
           reorder["reorder_rate"], concentration["share"], last_basket["p50"])
    return spark.createDataFrame([row], (
        "users bigint, products bigint, lines bigint, sparsity double, users_5plus bigint, "
        "share_5plus double, products_5plus bigint, products_share_5plus double, active bigint, "
        "reorder_rate double, top10_share double, last_basket_median double"))


def dataset_summary(orders: DataFrame, prior: DataFrame, train: DataFrame,
                    products: DataFrame) -> DataFrame:
    """One row combining the headline single-row results; reads every table once."""
    lines = freeze(line_stats(prior), "line_stats")
    orders = freeze(distinct_orders(orders, "user_id", "order_number", "days_since_prior_order"), "orders")
    stats = lines.where(F.col("product_id").isNotNull())
    reorder = reorder_rate_of_lines(lines).first()
    return summary_row(dataset_volumes(orders, prior, products, reorder["lines"]).first(),
                       orders_per_user_stats(orders).first(),
                       item_support_coverage(prior, stats=stats).first(),
                       active_users(orders).first(), reorder,
                       popularity_concentration(prior, stats=stats).first(),
                       last_basket_stats(train, orders).first(), prior.sparkSession)
