"""From raw order lines to user-item interactions, vocabularies and matrices.

Orders arrive with exact repeated rows; rows equal in ``order_id`` are copies,
so a distinct over the columns a job needs yields one row per order.
Vocabularies number the ids seen in purchases 0..n-1 in ascending numeric
order and are always DataFrames, never driver dictionaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.ranking import global_row_number
from cartwise.session import freeze

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]
ORDER_COLUMNS = ["user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
                 "days_since_prior_order"]
#: Lines that one task joins with their orders, or whose pairs of shopper and product it aggregates.
TASK_LINES = 500_000
#: Up to this many partitions Spark writes a shuffle row by row.  Beyond, each task first sorts all the
#: rows it has read, and one file of an export may hold tens of millions of lines.
UNSORTED_PARTITIONS = 200


def _tasks(rows: int) -> int:
    return max(1, min(UNSORTED_PARTITIONS, -(-rows // TASK_LINES)))


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order with ``order_id`` and the given columns (all when none given).

    The export repeats some order rows verbatim and rows equal in
    ``order_id`` are equal throughout, so a hash ``distinct`` over the needed
    columns is exact; it keeps the aggregation in generated code, unlike
    ``dropDuplicates``, which would carry string columns through ``first()``.
    """
    cols = ["order_id", *[c for c in columns if c != "order_id"]] if columns else orders.columns
    return orders.select(*cols).distinct()


def union_order_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """History plus latest-order lines, repeats, nulls and orphans kept."""
    return prior.select(LINE_COLUMNS).unionByName(train.select(LINE_COLUMNS))


def join_orders(lines: DataFrame, orders: DataFrame, *columns: str) -> DataFrame:
    """Lines of known orders with the given columns of their order, in tasks of bounded size.

    Both tables compress so well that Spark would let one task sort tens of millions
    of rows.  Dealt out by ``order_id`` beforehand, orders are also deduplicated and
    joined after a single shuffle.
    """
    tasks = _tasks(lines.count() + orders.count())
    return lines.repartition(tasks, "order_id").join(
        distinct_orders(orders.repartition(tasks, "order_id"), *columns), "order_id")


def order_lines_with_user(lines: DataFrame, orders: DataFrame,
                          order_columns: list[str] | None = None) -> DataFrame:
    """Lines with their order's shopper and timing; lines of unknown orders drop.

    ``order_columns`` limits the order attributes carried (all by default), so
    the order scan and its dedupe read only what a job uses.
    """
    cols = order_columns or ORDER_COLUMNS
    return join_orders(lines, orders, *cols).select(*LINE_COLUMNS, *cols)


def purchases(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(order_id, user_id, product_id) of lines with a known order and a product."""
    bought = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    return join_orders(bought, orders, "user_id").select("order_id", "user_id", "product_id")


def deal_by_shopper(df: DataFrame, lines: DataFrame) -> DataFrame:
    """``df``, made from ``lines``, dealt out by ``user_id`` in tasks of bounded size.

    Order lines compress so well that a task may read tens of millions of them; its
    table of distinct pairs would then grow with the export.
    """
    return df.repartition(_tasks(lines.count()), "user_id")


def distinct_interactions(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) purchase pairs."""
    return deal_by_shopper(purchases(lines, orders).select("user_id", "product_id"), lines).distinct()


def interaction_counts(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Purchase lines per (user_id, product_id); repeated lines count again."""
    pairs = purchases(lines, orders).select("user_id", "product_id")
    return (deal_by_shopper(pairs, lines).groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("count")))


def min_support_filter(counts: DataFrame, min_user_interactions: int = 1,
                       min_item_interactions: int = 1) -> DataFrame:
    """Keep pairs whose user and item totals both reach their threshold.

    Totals are computed once on all pairs (not iterated to a fixed point).  The
    counts are written first, since totals and filter both read them.  So is the
    list of items that stay: Spark then knows its size and broadcasts it if it is
    small, which spares a shuffle on ``product_id``, where a hot item has a row
    for nearly every user.
    """
    if min_user_interactions > 1 or min_item_interactions > 1:
        counts = freeze(counts, "interaction_counts")
    kept = counts
    if min_user_interactions > 1:
        users = (counts.groupBy("user_id").agg(F.sum("count").alias("_s"))
                 .where(F.col("_s") >= min_user_interactions).select("user_id"))
        kept = kept.join(users, "user_id", "left_semi")
    if min_item_interactions > 1:
        items = (counts.groupBy("product_id").agg(F.sum("count").alias("_s"))
                 .where(F.col("_s") >= min_item_interactions).select("product_id"))
        kept = kept.join(freeze(items, "supported_items"), "product_id", "left_semi")
    return kept.select("user_id", "product_id", "count")


def fit_vocabulary(ids: DataFrame, id_col: str) -> DataFrame:
    """(id, idx): distinct non-null ids numbered 0.. in ascending order."""
    distinct = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    return global_row_number(distinct, ["id"], out="idx").select("id", "idx")


def fit_vocabularies(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User and item vocabularies from (user_id, product_id) interactions."""
    return fit_vocabulary(interactions, "user_id"), fit_vocabulary(interactions, "product_id")


def id_vocabulary(user_vocab: DataFrame, item_vocab: DataFrame) -> DataFrame:
    """Both vocabularies as one table keyed by kind ('user' or 'item') and id."""
    return (user_vocab.select(F.lit("user").alias("kind"), "id", "idx")
            .unionByName(item_vocab.select(F.lit("item").alias("kind"), "id", "idx")))


class UnknownIdError(ValueError):
    """Raised when ``on_unknown='error'`` meets an id outside the vocabulary."""


def encode_ids(pairs: DataFrame, user_vocab: DataFrame, item_vocab: DataFrame,
               on_unknown: str = "drop", user_col: str = "user_id",
               item_col: str = "product_id") -> DataFrame:
    """Replace raw ids by vocabulary indices ``user_idx`` and ``item_idx``.

    ``on_unknown``: ``drop`` removes rows with an unknown id, ``null`` keeps them
    with a null index, ``error`` raises if any exists.  Other columns pass
    through.
    """
    if on_unknown not in ("drop", "null", "error"):
        raise ValueError(f"on_unknown must be drop, null or error, not {on_unknown!r}")
    how = "inner" if on_unknown == "drop" else "left"
    users = user_vocab.select(F.col("id").alias(user_col), F.col("idx").alias("user_idx"))
    items = item_vocab.select(F.col("id").alias(item_col), F.col("idx").alias("item_idx"))
    out = pairs.join(users, user_col, how).join(items, item_col, how)
    if on_unknown == "error":
        bad = out.where(F.col("user_idx").isNull() | F.col("item_idx").isNull()).limit(1).count()
        if bad:
            raise UnknownIdError("pairs hold user or item ids outside the vocabulary")
    rest = [c for c in pairs.columns if c not in (user_col, item_col)]
    return out.select("user_idx", "item_idx", *rest)


def encode_pairs(pairs: DataFrame, user_vocab: DataFrame, item_vocab: DataFrame,
                 label: int = 1, on_unknown: str = "drop") -> DataFrame:
    """(user_idx, item_idx, label) for raw (user_id, product_id) pairs."""
    enc = encode_ids(pairs.select("user_id", "product_id"), user_vocab, item_vocab, on_unknown)
    return enc.select("user_idx", "item_idx", F.lit(label).cast("int").alias("label"))


def known_id_filter(lines: DataFrame, user_vocab: DataFrame, item_vocab: DataFrame) -> DataFrame:
    """Keep lines whose user and product both appear in the fitted vocabularies."""
    return (lines.join(user_vocab.select(F.col("id").alias("user_id")), "user_id", "left_semi")
            .join(item_vocab.select(F.col("id").alias("product_id")), "product_id", "left_semi"))


def matrix_cells(counts: DataFrame, user_vocab: DataFrame, item_vocab: DataFrame,
                 binary: bool = False) -> DataFrame:
    """Coordinate rows of the counts whose ids the vocabularies know, with the matrix size."""
    value = F.lit(1.0) if binary else F.col("count").cast("double")
    return (encode_ids(counts, user_vocab, item_vocab, "drop")
            .select("user_idx", "item_idx", value.alias("value"),
                    F.lit(user_vocab.count()).cast("bigint").alias("n_users"),
                    F.lit(item_vocab.count()).cast("bigint").alias("n_items")))


def user_item_matrix(counts: DataFrame, min_user_interactions: int = 1,
                     min_item_interactions: int = 1, binary: bool = False
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sparse user-item matrix as coordinate rows, with vocabularies fitted on survivors.

    Returns ``(cells, user_vocab, item_vocab)``; ``cells`` has ``user_idx,
    item_idx, value, n_users, n_items``.  Only the two vocabulary sizes reach
    the driver.
    """
    kept = freeze(min_support_filter(counts, min_user_interactions, min_item_interactions), "matrix_counts")
    user_vocab, item_vocab = fit_vocabularies(kept)
    return matrix_cells(kept, user_vocab, item_vocab, binary), user_vocab, item_vocab


def sparse_user_vectors(cells: DataFrame) -> DataFrame:
    """Matrix cells as one row per user: ``user_idx``, ``size``, ``indices``, ``values``.

    Indices ascend; a vector holds at most one entry per catalog item.
    """
    row = F.sort_array(F.collect_list(F.struct(F.col("item_idx").cast("int").alias("item_idx"), "value")))
    return (cells.groupBy("user_idx", "n_items").agg(row.alias("cells"))
            .select("user_idx", F.col("n_items").cast("int").alias("size"),
                    F.col("cells.item_idx").alias("indices"), F.col("cells.value").alias("values")))
