"""Jobs that turn order lines into interactions, vocabularies, features and pairs.

Reference SQL constants state the deterministic results; results that depend
on seeded draws (negatives, samples, splits) are checked by invariant tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import features as ft
from cartwise.operators import interactions as ix
from cartwise.operators.sampling import (eval_user_sample as _eval_user_sample,
                                         sample_fraction as _sample_fraction,
                                         train_val_test_split as _split)
from cartwise.plans.context import Workload
from cartwise.session import fresh_work_dir
from cartwise.sources import pairs_io

# SQL building blocks shared by the reference SQL statements below.
_ORDERS = "o AS (SELECT DISTINCT * FROM basket_orders)"
_LINES = ("l AS (SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_prior "
          "UNION ALL SELECT order_id, product_id, add_to_cart_order, reordered "
          "FROM order_products_train)")
_PAIRS = ("p AS (SELECT DISTINCT o.user_id, l.product_id FROM l JOIN o USING (order_id) "
          "WHERE l.product_id IS NOT NULL)")


def union_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return ix.union_order_lines(w.tables.prior, w.tables.train)


UNION_ORDER_LINES_SQL = f"WITH {_LINES} SELECT * FROM l"


def order_lines_with_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).lines_with_user


ORDER_LINES_WITH_USER_SQL = f"""
WITH {_ORDERS}, {_LINES}
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.eval_set,
       o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order
FROM l JOIN o USING (order_id)
"""


def distinct_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return ix.distinct_interactions(w.lines, w.tables.orders)


DISTINCT_INTERACTIONS_SQL = f"WITH {_ORDERS}, {_LINES}, {_PAIRS} SELECT user_id, product_id FROM p"


def interaction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return ix.interaction_counts(w.lines, w.tables.orders)


_COUNTS = ("c AS (SELECT o.user_id, l.product_id, COUNT(*)::BIGINT AS count FROM l "
           "JOIN o USING (order_id) WHERE l.product_id IS NOT NULL GROUP BY o.user_id, l.product_id)")

INTERACTION_COUNTS_SQL = f"WITH {_ORDERS}, {_LINES}, {_COUNTS} SELECT * FROM c"


def min_support_filter(spark: SparkSession, base_dir: str, min_user: int = 5,
                       min_item: int = 5) -> DataFrame:
    w = Workload(spark, base_dir)
    return ix.min_support_filter(ix.interaction_counts(w.lines, w.tables.orders), min_user, min_item)


_KEPT = ("k AS (SELECT * FROM c WHERE user_id IN (SELECT user_id FROM c GROUP BY user_id "
         "HAVING SUM(count) >= 5) AND product_id IN (SELECT product_id FROM c GROUP BY product_id "
         "HAVING SUM(count) >= 5))")

MIN_SUPPORT_FILTER_SQL = f"WITH {_ORDERS}, {_LINES}, {_COUNTS}, {_KEPT} SELECT * FROM k"


def _history_vocabularies(w: Workload) -> tuple[DataFrame, DataFrame]:
    hist = w.history().select("user_id", "product_id")
    return ix.fit_vocabulary(hist, "user_id"), ix.fit_vocabulary(hist, "product_id")


def known_id_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-order lines whose user and product the history vocabularies know."""
    w = Workload(spark, base_dir)
    users, items = _history_vocabularies(w)
    return ix.known_id_filter(w.latest(), users, items).select("order_id", "user_id", "product_id")


KNOWN_ID_FILTER_SQL = f"""
WITH {_ORDERS},
h AS (SELECT o.user_id, l.product_id FROM order_products_prior l JOIN o USING (order_id)
      WHERE l.product_id IS NOT NULL),
n AS (SELECT l.order_id, o.user_id, l.product_id FROM order_products_train l JOIN o USING (order_id)
      WHERE l.product_id IS NOT NULL)
SELECT order_id, user_id, product_id FROM n
WHERE user_id IN (SELECT user_id FROM h) AND product_id IN (SELECT product_id FROM h)
"""


def id_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return ix.id_vocabulary(w.user_vocab, w.item_vocab)


ID_VOCABULARY_SQL = f"""
WITH {_ORDERS}, {_LINES}, {_PAIRS}
SELECT 'user' AS kind, user_id AS id, (ROW_NUMBER() OVER (ORDER BY user_id) - 1)::BIGINT AS idx
FROM (SELECT DISTINCT user_id FROM p)
UNION ALL
SELECT 'item' AS kind, product_id AS id, (ROW_NUMBER() OVER (ORDER BY product_id) - 1)::BIGINT AS idx
FROM (SELECT DISTINCT product_id FROM p)
"""


def encode_pairs(spark: SparkSession, base_dir: str, on_unknown: str = "drop") -> DataFrame:
    """Latest-order purchase pairs encoded with the history vocabularies."""
    w = Workload(spark, base_dir)
    users, items = _history_vocabularies(w)
    pairs = w.latest().select("user_id", "product_id").distinct()
    return ix.encode_pairs(pairs, users, items, label=1, on_unknown=on_unknown)


ENCODE_PAIRS_SQL = f"""
WITH {_ORDERS},
h AS (SELECT o.user_id, l.product_id FROM order_products_prior l JOIN o USING (order_id)
      WHERE l.product_id IS NOT NULL),
uv AS (SELECT user_id, ROW_NUMBER() OVER (ORDER BY user_id) - 1 AS user_idx
       FROM (SELECT DISTINCT user_id FROM h)),
iv AS (SELECT product_id, ROW_NUMBER() OVER (ORDER BY product_id) - 1 AS item_idx
       FROM (SELECT DISTINCT product_id FROM h)),
n AS (SELECT DISTINCT o.user_id, l.product_id FROM order_products_train l JOIN o USING (order_id)
      WHERE l.product_id IS NOT NULL)
SELECT uv.user_idx::BIGINT AS user_idx, iv.item_idx::BIGINT AS item_idx, 1::INT AS label
FROM n JOIN uv USING (user_id) JOIN iv USING (product_id)
"""


def user_item_matrix(spark: SparkSession, base_dir: str, min_user: int = 5, min_item: int = 5,
                     binary: bool = True) -> DataFrame:
    w = Workload(spark, base_dir)
    cells, _, _ = ix.user_item_matrix(ix.interaction_counts(w.lines, w.tables.orders),
                                      min_user, min_item, binary)
    return cells


USER_ITEM_MATRIX_SQL = f"""
WITH {_ORDERS}, {_LINES}, {_COUNTS}, {_KEPT},
uv AS (SELECT user_id, ROW_NUMBER() OVER (ORDER BY user_id) - 1 AS user_idx
       FROM (SELECT DISTINCT user_id FROM k)),
iv AS (SELECT product_id, ROW_NUMBER() OVER (ORDER BY product_id) - 1 AS item_idx
       FROM (SELECT DISTINCT product_id FROM k))
SELECT uv.user_idx::BIGINT AS user_idx, iv.item_idx::BIGINT AS item_idx, 1.0::DOUBLE AS value,
       (SELECT COUNT(*) FROM uv)::BIGINT AS n_users, (SELECT COUNT(*) FROM iv)::BIGINT AS n_items
FROM k JOIN uv USING (user_id) JOIN iv USING (product_id)
"""


def vocabulary_io(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write both vocabularies, read them back with integer ids and indices."""
    w = Workload(spark, base_dir)
    out = fresh_work_dir(spark, "vocabularies")
    pairs_io.write_vocabularies(w.user_vocab, w.item_vocab, out)
    users, items = pairs_io.read_vocabularies(spark, out)
    return ix.id_vocabulary(users, items)


VOCABULARY_IO_SQL = ID_VOCABULARY_SQL


def user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return ft.user_features(ix.order_lines_with_user(w.lines, w.tables.orders,
                                                     ft.FEATURE_ORDER_COLUMNS))


def _features_sql(lines: str) -> str:
    return f"""
SELECT user_id, COUNT(DISTINCT order_id)::BIGINT AS n_orders, COUNT(*)::BIGINT AS n_items,
       COUNT(DISTINCT product_id)::BIGINT AS n_unique_items, AVG(reordered::DOUBLE) AS reorder_rate,
       AVG(add_to_cart_order::DOUBLE) AS avg_add_to_cart, AVG(order_dow::DOUBLE) AS avg_order_dow,
       AVG(order_hour_of_day::DOUBLE) AS avg_order_hour
FROM (SELECT x.order_id, x.product_id, x.add_to_cart_order, x.reordered, o.user_id, o.order_dow,
             o.order_hour_of_day
      FROM {lines} x JOIN o USING (order_id))
GROUP BY user_id"""


USER_FEATURES_SQL = f"WITH {_ORDERS}, {_LINES} {_features_sql('l')}"


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scale all shoppers' features with statistics fitted on history only."""
    t = Workload(spark, base_dir).tables
    return ft.history_scaled_features(t.prior, t.train, t.orders)[0]


def _standardize_sql(fit: str, apply: str) -> str:
    stats = ", ".join(
        f"AVG({c}::DOUBLE) AS m_{c}, CASE WHEN COALESCE(STDDEV_POP({c}::DOUBLE), 0) = 0 THEN 1.0 "
        f"ELSE STDDEV_POP({c}::DOUBLE) END AS s_{c}" for c in ft.FEATURES)
    cols = ", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in ft.FEATURES)
    return f"""fh AS ({fit}), fa AS ({apply}), s AS (SELECT {stats} FROM fh)
SELECT user_id, {cols} FROM fa, s"""


STANDARDIZE_FEATURES_SQL = (
    f"WITH {_ORDERS}, {_LINES}, "
    + _standardize_sql(_features_sql("order_products_prior"), _features_sql("l")))


def pairs_with_features(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return ft.pairs_with_features(w.pairs, standardize_features(spark, base_dir), w.user_vocab)


def negative_sampling(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).negatives(1, 42)


def labelled_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).labelled_pairs(2, 42)


def sample_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sample_fraction(Workload(spark, base_dir).pairs, 0.2, 42)


def train_val_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return _split(Workload(spark, base_dir).pairs, 0.1, 0.1, 42)


def eval_user_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    splits = Workload(spark, base_dir).splits
    test = splits.where(F.col("split") == "test").drop("split")
    return _eval_user_sample(test, 5000, 42)


def pairs_parquet_io(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the three splits as one table partitioned by split and read it back."""
    splits = Workload(spark, base_dir).splits
    out = fresh_work_dir(spark, "pairs")
    pairs_io.write_pairs(splits, out)
    return pairs_io.read_pairs(spark, out)
