"""Network scoring against NumPy, catalog top-K against brute force, model round trips."""

from __future__ import annotations

import math
import os
import tempfile
from dataclasses import replace

import numpy as np
import pytest
from cartwise.operators import network as nw


def _vocab(spark, n):
    return spark.createDataFrame([(i * 3 + 1, i) for i in range(n)], "id long, idx long")


def _random_model(spark, n_users=12, n_items=30, dim=3, hidden=(5, 4), activation="relu",
                  batchnorm=True, seed=0):
    rng = np.random.default_rng(seed)
    users = spark.createDataFrame([(i, rng.normal(size=dim).tolist()) for i in range(n_users)],
                                  "idx long, vec array<double>")
    items = spark.createDataFrame([(i, rng.normal(size=dim).tolist()) for i in range(n_items)],
                                  "idx long, vec array<double>")
    layers, fan_in = [], 2 * dim
    for width in hidden:
        layer = nw.DenseLayer(rng.normal(size=(width, fan_in)), rng.normal(size=width))
        if batchnorm:
            layer.bn_gamma = rng.uniform(0.5, 1.5, width)
            layer.bn_beta = rng.normal(size=width)
            layer.bn_mean = rng.normal(size=width)
            layer.bn_var = rng.uniform(0.5, 2.0, width)
        layers.append(layer)
        fan_in = width
    model = nw.NetworkModel(users, items, layers, rng.normal(size=fan_in), 0.3, activation,
                            0.0, dim, n_users, n_items)
    return model, users, items


def test_standin_logit_formula(spark):
    model = nw.standin_network(_vocab(spark, 9), _vocab(spark, 7))
    pairs = spark.createDataFrame([(u, i) for u in range(9) for i in range(7)],
                                  "user_idx long, item_idx long")
    for r in nw.score_pairs(model, pairs).collect():
        u, i = r.user_idx, r.item_idx
        want = max(math.cos(u) + math.cos(i), 0) + max(math.sin(u) + math.sin(i), 0) - 1
        assert math.isclose(r.logit, want, abs_tol=1e-12)


def test_a_task_takes_more_items_the_less_a_pair_costs(spark):
    ids = spark.range(3).selectExpr("id", "id AS idx")
    plain = nw.standin_network(ids, ids)
    deep = replace(plain, layers=[plain.layers[0], nw.DenseLayer(np.ones((400, 400)), np.zeros(400))])
    assert nw.block_shape(plain)[1] > 50_000 > 5_000 > nw.block_shape(deep)[1]


def test_item_blocks_give_the_same_top_k(spark):
    model, _, _ = _random_model(spark)
    users = spark.range(12).withColumnRenamed("id", "user_idx")
    whole = nw.catalog_top_k(model, users, 4).collect()
    blocked = nw.catalog_top_k(model, users, 4, block_rows=7).collect()

    def rows(result):
        return sorted((r.user_idx, r.rank, r.item_idx) for r in result)

    assert rows(whole) == rows(blocked)


@pytest.mark.parametrize("batchnorm", [False, True])
def test_save_and_load_keep_architecture_and_scores(spark, batchnorm):
    model, _, _ = _random_model(spark, activation="tanh", batchnorm=batchnorm)
    path = os.path.join(tempfile.mkdtemp(prefix="model-test-"), "m")
    nw.save_model(model, path)
    loaded = nw.load_model(spark, path)
    assert loaded.architecture() == model.architecture()
    assert loaded.activation == "tanh" and loaded.batchnorm == batchnorm
    pairs = spark.createDataFrame([(u, u * 2) for u in range(12)], "user_idx long, item_idx long")
    a = {(r.user_idx, r.item_idx): r.logit for r in nw.score_pairs(model, pairs).collect()}
    b = {(r.user_idx, r.item_idx): r.logit for r in nw.score_pairs(loaded, pairs).collect()}
    assert a == b


def test_missing_model_is_an_error(spark):
    with pytest.raises(nw.MissingModelError):
        nw.load_model(spark, os.path.join(tempfile.mkdtemp(), "absent"))


def test_bce_loss_matches_formula(spark):
    rows = [(0.3, 1), (-2.0, 0), (4.0, 1), (0.0, 0)]
    df = spark.createDataFrame(rows, "logit double, label int")
    out = {r.pos_weight: r for r in nw.bce_loss(df, [None, 3.0]).collect()}

    def sp(t):
        return math.log1p(math.exp(t))

    for w in (1.0, 3.0):
        want = sum(w * y * sp(-z) + (1 - y) * sp(z) for z, y in rows) / len(rows)
        assert math.isclose(out[w].loss, want, rel_tol=1e-12) and out[w].rows == 4
