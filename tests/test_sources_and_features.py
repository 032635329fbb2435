"""Reading the export, validation, vocabularies, matrices, features and the logistic model."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from cartwise.operators import interactions as ix
from cartwise.sources.tables import MissingColumnError, read_table

ORDERS = [(10, 1, "prior", 1, 2, 8, None), (20, 2, "prior", 1, 3, 10, None),
          (30, 3, "prior", 1, 1, 14, None)]
LINES = [(10, 100, 1, 0), (10, 101, 2, 1), (20, 100, 1, 0), (30, 101, 1, 1), (30, 102, 2, 0),
         (30, 103, 3, 0)]
ORDERS_DDL = ("order_id long, user_id long, eval_set string, order_number int, order_dow int, "
              "order_hour_of_day int, days_since_prior_order double")
LINES_DDL = "order_id long, product_id long, add_to_cart_order int, reordered int"


@pytest.fixture
def bundle(spark):
    return (spark.createDataFrame(ORDERS, ORDERS_DDL), spark.createDataFrame(LINES, LINES_DDL))


def test_tasks_that_join_lines_with_orders_stay_small(spark, monkeypatch):
    monkeypatch.setattr(ix, "TASK_LINES", 500)
    orders = spark.range(1000).select(F.col("id").alias("order_id"), (F.col("id") % 7).alias("user_id"))
    lines = spark.range(4000).select((F.col("id") % 1000).alias("order_id"), F.col("id").alias("product_id")).coalesce(1)
    found = ix.purchases(lines, orders.union(orders)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == 4000
    assert max(r["count"] for r in found) < 1000


def test_joins_of_lines_and_orders_keep_to_partitions_that_need_no_sort(spark, monkeypatch):
    monkeypatch.setattr(ix, "TASK_LINES", 1)
    lines = spark.range(300).select((F.col("id") % 50).alias("order_id"), F.col("id").alias("product_id"))
    orders = spark.range(50).select(F.col("id").alias("order_id"), F.col("id").alias("user_id"))
    found = ix.distinct_interactions(lines, orders)
    assert found.rdd.getNumPartitions() == 200
    assert found.count() == 300


def test_missing_column_names_table_and_column(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    spark.createDataFrame(LINES, LINES_DDL).drop("reordered").write.parquet(
        os.path.join(folder, "order_products_prior.parquet"))
    with pytest.raises(MissingColumnError, match="order_products_prior.*reordered"):
        read_table(spark, folder, "order_products_prior")


def test_csv_binds_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="export-csv-")
    df = spark.createDataFrame(LINES, LINES_DDL)
    (df.select("reordered", "product_id", "order_id", "add_to_cart_order",
               F.lit("x").alias("extra"))
     .coalesce(1).write.option("header", True).csv(os.path.join(folder, "order_products_prior.csv")))
    back = read_table(spark, folder, "order_products_prior", fmt="csv")
    assert back.columns == ["order_id", "product_id", "add_to_cart_order", "reordered"]
    assert sorted(map(tuple, back.collect())) == sorted(LINES)


def test_vocabulary_orders_ids_numerically(spark):
    ids = spark.createDataFrame([(2,), (10,), (700,), (10,)], "user_id long")
    vocab = {r.id: r.idx for r in ix.fit_vocabulary(ids, "user_id").collect()}
    assert vocab == {2: 0, 10: 1, 700: 2}


def test_encode_unknown_modes(spark):
    users = spark.createDataFrame([(5, 0)], "id long, idx long")
    items = spark.createDataFrame([(9, 0)], "id long, idx long")
    pairs = spark.createDataFrame([(5, 9), (6, 9)], "user_id long, product_id long")
    assert ix.encode_pairs(pairs, users, items).count() == 1
    assert ix.encode_pairs(pairs, users, items, on_unknown="null").count() == 2
    with pytest.raises(ix.UnknownIdError):
        ix.encode_pairs(pairs, users, items, on_unknown="error")


def test_support_filter_is_single_pass(spark):
    # user 2 totals 3 before filtering but only 1 after item 8 is removed: still kept
    counts = spark.createDataFrame([(1, 7, 5), (2, 7, 1), (2, 8, 2), (3, 8, 1)],
                                   "user_id long, product_id long, count long")
    kept = sorted(map(tuple, ix.min_support_filter(counts, 3, 4).collect()))
    assert kept == [(1, 7, 5), (2, 7, 1)]


def test_matrix_shape_and_filter(spark, bundle):
    orders, lines = bundle
    counts = ix.interaction_counts(lines, orders)
    cells, users, items = ix.user_item_matrix(counts, 1, 2, binary=True)
    rows = cells.collect()
    assert {r.n_items for r in rows} == {2} and {r.n_users for r in rows} == {3}
    assert sorted(r.id for r in items.collect()) == [100, 101]
    full, _, _ = ix.user_item_matrix(counts)
    assert full.count() == 6


def _numpy_logistic(x, y, w):
    """Newton's method on 0.5|beta|^2 + sum_i w_i logloss_i (intercept unpenalised)."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) + reg @ beta
        hess = xb.T @ (xb * (w * p * (1 - p))[:, None]) + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_skew_aware_join_equals_plain_join(spark):
    from cartwise.functions.joins import hot_keys, skew_aware_join
    big_rows = [(1, i) for i in range(300)] + [(k, k) for k in range(2, 60)] + [(None, 7)]
    big = spark.createDataFrame(big_rows, "user_id long, v long")
    small = spark.createDataFrame([(k, k * 10) for k in range(1, 50)], "user_id long, w long")
    assert hot_keys(big, "user_id", 0.1) == [1]
    for how in ("inner", "left"):
        plain = sorted(map(tuple, big.join(small, "user_id", how).collect()),
                       key=lambda t: tuple((x is None, x) for x in t))
        split = sorted(map(tuple, skew_aware_join(big, small, "user_id", how, 0.1).collect()),
                       key=lambda t: tuple((x is None, x) for x in t))
        assert plain == split


def test_tasks_that_pair_shoppers_and_products_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(ix, "TASK_LINES", 3)
    lines = spark.createDataFrame([(n % 5, n % 4, 1, 0) for n in range(20)], LINES_DDL)
    orders = spark.createDataFrame([(n, n % 3) for n in range(5)], "order_id long, user_id long")
    for df in (ix.distinct_interactions(lines, orders), ix.interaction_counts(lines, orders)):
        assert df.rdd.getNumPartitions() == 7
    assert {tuple(r) for r in ix.interaction_counts(lines, orders).collect()} == {
        (u, p, 2 if u < 2 else 1) for u in range(3) for p in range(4)}
