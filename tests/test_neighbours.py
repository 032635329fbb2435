"""Product neighbours against a plain count over all pairs of products."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from cartwise.operators.neighbours import neighbour_lists, similar_products
from cartwise.plans import neighbours as jobs
from conftest import assert_same_rows, run_sql


def plain_neighbours(purchases: list[tuple[int, int]], k: int) -> dict:
    items, buyers, common = defaultdict(set), Counter(p for _, p in purchases), Counter()
    for user, product in purchases:
        items[user].add(product)
    for bought in items.values():
        common.update(permutations(bought, 2))
    near = defaultdict(list)
    for (a, b), n in common.items():
        near[a].append((-Fraction(n * n, buyers[b]), b, n))
    return {(a, rank): (b, n) for a, found in near.items() for rank, (_, b, n) in enumerate(sorted(found)[:k], 1)}


@pytest.mark.parametrize("unit_pairs", [1 << 20, 50])  # 50: the active shopper's work is cut into units
def test_neighbours_match_plain_count(spark, unit_pairs):
    rng = np.random.default_rng(0)
    purchases = {(int(u), int(p) * 3) for u, p in zip(rng.integers(0, 40, 500), rng.zipf(1.4, 500) % 60)}
    purchases |= {(99, p * 3) for p in range(60)} | {(100, 1000)}  # one buys everything, one a lonely product
    rows = similar_products(spark.createDataFrame(sorted(purchases), "user_id long, product_id long"), 10, unit_pairs)
    got = {(r.product_id, r["rank"]): (r.similar_product_id, r.common_buyers) for r in rows.collect()}
    assert got == plain_neighbours(sorted(purchases), 10)


def test_neighbours_in_other_blocks_are_found(spark):
    rng = np.random.default_rng(1)
    purchases = sorted({(int(u), int(p) * 3) for u, p in zip(rng.integers(0, 60, 800), rng.zipf(1.3, 800) % 50)})
    rows = similar_products(spark.createDataFrame(purchases, "user_id long, product_id long"), 4, block_products=7)
    got = {(r.product_id, r["rank"]): (r.similar_product_id, r.common_buyers) for r in rows.collect()}
    assert got == plain_neighbours(purchases, 4)


def test_lists_sum_the_similarities(spark):
    near = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.25), (2, 3, 0.5), (2, 1, 0.5)],
                                 "product_id long, similar_product_id long, similarity double")
    bought = spark.createDataFrame([(7, 1), (7, 2), (8, 9)], "user_id long, product_id long")
    rows = neighbour_lists(bought, near, 2).orderBy("user_id", "rank").collect()
    assert [tuple(r) for r in rows] == [(7, 1, 3, 0.75), (7, 2, 1, 0.5)]


@pytest.mark.parametrize("job, sql", [(jobs.similar_products, jobs.SIMILAR_PRODUCTS_SQL),
                                      (jobs.neighbour_holdout_eval, jobs.NEIGHBOUR_HOLDOUT_EVAL_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_jobs_match_reference_sql(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    assert_same_rows(job(spark, folder), run_sql(folder, sql))
