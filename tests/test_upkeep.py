"""Stored interactions, repeat purchases and the audit of lists."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cartwise.operators.repurchase import FEATURES
from cartwise.operators.rules import association_rules
from cartwise.plans import upkeep
from cartwise.sources.interaction_store import InteractionStore
from conftest import assert_same_rows, run_sql


@pytest.mark.parametrize("job, sql", [(upkeep.refresh_interactions, upkeep.REFRESH_INTERACTIONS_SQL),
                                      (upkeep.recommendation_bias_audit, upkeep.RECOMMENDATION_BIAS_AUDIT_SQL)])
def test_jobs_match_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, sql))


def test_deliveries_count_once_and_keep_indices(spark, tmp_path):
    schema = "order_id long, user_id long, product_id long"
    first = spark.createDataFrame([(1, 20, 7), (1, 20, 7), (2, 30, 9)], schema)
    second = spark.createDataFrame([(3, 10, 9), (4, 20, 7), (4, 20, 8)], schema)
    store = InteractionStore(spark, str(tmp_path))
    assert store.apply(first) and store.apply(second)
    want = {(20, 7, 0, 0, 3, False), (30, 9, 1, 1, 1, False), (10, 9, 2, 1, 1, True), (20, 8, 0, 2, 1, True)}
    assert set(map(tuple, store.read().collect())) == want
    assert not store.apply(second.orderBy("product_id")) and not store.apply(first)
    # A delivery that stopped before its last table leaves the state before it in use.
    (tmp_path / "state-000000003-stopped" / "counts").mkdir(parents=True)
    assert set(map(tuple, store.read().collect())) == want
    assert store.apply(second.limit(1)) and len(store.deliveries()) == 3


def test_a_delivery_is_read_for_its_fingerprint_and_its_counts_only(spark, tmp_path):
    rows, schema = spark.sparkContext.accumulator(0), "order_id long, user_id long, product_id long"

    def counted(batches):
        for batch in batches:
            rows.add(len(batch))
            yield batch

    store = InteractionStore(spark, str(tmp_path))
    for lines in [(1, 20, 7), (2, 30, 9)], [(3, 10, 9), (4, 20, 8)]:
        assert store.apply(spark.createDataFrame(lines, schema).mapInPandas(counted, schema))
    assert rows.value == 8


@pytest.mark.parametrize("min_support, least", [(0.001, 5), (0.05, 10)])
def test_rules_match_a_count_of_all_sets(spark, min_support, least):
    rng = np.random.default_rng(2)
    baskets = [set((rng.zipf(1.3, rng.integers(1, 8)) % 12).tolist()) for _ in range(200)]
    rows = [(i, p) for i, b in enumerate(baskets) for p in b] + [(0, next(iter(baskets[0])))]
    held = Counter(c for b in baskets for n in range(1, len(b) + 1) for c in combinations(sorted(b), n))
    want = {}
    for items, n in held.items():
        for one in items if len(items) > 1 and n >= least else ():
            rest = tuple(p for p in items if p != one)
            want[rest, one] = (n, n / 200, n / held[rest], n / held[rest] / (held[one,] / 200))
    got = {(tuple(r.antecedent), r.consequent): (r.baskets, r.support, r.confidence, r.lift) for r in association_rules(
        spark.createDataFrame(rows, "order_id long, product_id long"), 5, min_support).collect()}
    assert set(got) == set(want) and len(want) > 20
    assert all(got[k] == pytest.approx(v) for k, v in want.items())


FEATURES_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM basket_orders),
h AS (SELECT DISTINCT o.*, l.product_id FROM order_products_prior l JOIN o USING (order_id) WHERE l.product_id IS NOT NULL),
u AS (SELECT user_id, COUNT(DISTINCT order_id) AS n, MAX(order_number) AS latest FROM h GROUP BY user_id),
r AS (SELECT product_id, AVG(reordered) AS rate FROM order_products_prior GROUP BY product_id),
b AS (SELECT DISTINCT o.user_id, l.product_id FROM order_products_train l JOIN o USING (order_id))
SELECT h.user_id, h.product_id, COUNT(*) / ANY_VALUE(u.n) AS order_share,
       ANY_VALUE(u.latest) - MAX(h.order_number) AS orders_since, ANY_VALUE(r.rate) AS reorder_rate,
       ANY_VALUE(e.eval_set) AS eval_set, (h.user_id, h.product_id) IN (SELECT (user_id, product_id) FROM b) AS label
FROM h JOIN u USING (user_id) JOIN r USING (product_id)
JOIN (SELECT DISTINCT user_id, eval_set FROM basket_orders WHERE eval_set <> 'prior') e USING (user_id)
GROUP BY h.user_id, h.product_id
"""


def test_repurchase_scores_are_those_of_the_optimum(spark, sf0001, tmp_path):
    rows = run_sql(sf0001, FEATURES_SQL)
    known = rows[rows.eval_set == "train"]
    x = rows[FEATURES].astype(float)
    x = (x - x.loc[known.index].mean()) / x.loc[known.index].std(ddof=0)
    a, y = np.column_stack([x.loc[known.index], np.ones(len(known))]), known.label.astype(float).to_numpy()
    share, w = np.where(y == 1, len(y) / 2 / y.sum(), len(y) / 2 / (1 - y).sum()), np.zeros(4)
    penalty = np.diag([1.0, 1.0, 1.0, 0.0])
    for _ in range(50):  # Newton's method on 0.5 |w|^2 + sum of weighted log losses
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve((a.T * (share * p * (1 - p))) @ a + penalty, a.T @ (share * (p - y)) + penalty @ w)
    new = rows[rows.eval_set == "test"]
    want = 1 / (1 + np.exp(-(x.loc[new.index].to_numpy() @ w[:3] + w[3])))
    got = {(r.user_id, r.product_id): r.score
           for r in upkeep.run_repurchase_prediction(spark, sf0001, str(tmp_path)).collect()}
    assert len(got) == len(new) > 0
    assert [got[k] for k in zip(new.user_id, new.product_id)] == pytest.approx(want, rel=1e-4)
    lists = spark.read.parquet(f"{tmp_path}/lists")
    assert lists.groupBy("user_id").count().where("count > 10").isEmpty()
