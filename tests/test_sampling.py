"""Seeded sampling: exact sizes, no overlap with positives, and partition independence."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwise.functions.ranking import global_row_number, hash_segments
from cartwise.operators.sampling import (eval_user_sample, negative_sampling, sample_fraction,
                                         train_val_test_split)
from cartwise.plans.context import Workload


def _positives(spark, rows):
    return spark.createDataFrame(rows, "user_idx long, item_idx long")


BUNDLE = [(0, 0), (0, 1), (1, 0), (2, 1), (2, 2), (2, 3)]


def test_negative_counts_and_no_positive(spark):
    neg = negative_sampling(_positives(spark, BUNDLE), 4, n_negatives=2, seed=42).collect()
    per_user = Counter(r.user_idx for r in neg)
    assert per_user == {0: 4, 1: 2, 2: 6}
    bought = set(BUNDLE)
    assert all((r.user_idx, r.item_idx) not in bought for r in neg)
    assert all(0 <= r.item_idx < 4 and r.label == 0 for r in neg)
    # user 2 has a single candidate, so all six draws repeat it (with replacement)
    assert {r.item_idx for r in neg if r.user_idx == 2} == {0}
    # user 1 has three candidates for two draws: without replacement
    u1 = [r.item_idx for r in neg if r.user_idx == 1]
    assert len(set(u1)) == 2


def test_saturated_user_gets_none(spark):
    pos = _positives(spark, [(0, 0), (0, 1), (0, 2), (1, 0)])
    neg = negative_sampling(pos, 3, 1, 42).collect()
    assert all(r.user_idx == 1 for r in neg) and len(neg) == 1


def test_negatives_are_uniform_enough(spark):
    pos = _positives(spark, [(u, 0) for u in range(3000)])
    neg = negative_sampling(pos, 4, 1, 7).collect()
    counts = Counter(r.item_idx for r in neg)
    assert set(counts) == {1, 2, 3}
    assert all(abs(c - 1000) < 150 for c in counts.values())


def test_negatives_do_not_depend_on_partitioning(spark):
    rows = [(u, i) for u in range(40) for i in range(u % 7 + 1)]
    a = negative_sampling(_positives(spark, rows).repartition(1), 30, 2, 5).collect()
    b = negative_sampling(_positives(spark, rows).repartition(7), 30, 2, 5).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))


def _pairs(spark, n=1003):
    rows = [(i % 37, i % 101, i % 2) for i in range(n)] + [(1, 1, 1)] * 5
    return spark.createDataFrame(rows, "user_idx long, item_idx long, label int")


@pytest.mark.parametrize("frac", [0.2, 0.5, 0.0035])
def test_sample_fraction_exact_size_and_submultiset(spark, frac):
    pairs = _pairs(spark)
    n = pairs.count()
    got = sample_fraction(pairs, frac, 42).collect()
    assert len(got) == round(frac * n)
    src = Counter(map(tuple, pairs.collect()))
    assert not (Counter(map(tuple, got)) - src)


def test_sample_fraction_of_one_is_identity(spark):
    pairs = _pairs(spark, 50)
    assert sample_fraction(pairs, 1.0, 1).count() == 55


def test_sample_same_under_any_partitioning(spark):
    pairs = _pairs(spark)
    a = Counter(map(tuple, sample_fraction(pairs.repartition(1), 0.3, 9).collect()))
    b = Counter(map(tuple, sample_fraction(pairs.repartition(11), 0.3, 9).collect()))
    assert a == b


def test_split_sizes_disjoint_and_complete(spark):
    pairs = _pairs(spark)
    n = pairs.count()
    rows = train_val_test_split(pairs, 0.1, 0.2, 3).collect()
    sizes = Counter(r.split for r in rows)
    assert sizes["test"] == math.floor(n * 0.2)
    assert sizes["val"] == math.floor(n * 0.1)
    assert sizes["train"] == n - sizes["test"] - sizes["val"]
    back = Counter((r.user_idx, r.item_idx, r.label) for r in rows)
    assert back == Counter(map(tuple, pairs.collect()))


@pytest.mark.parametrize("bad", [0.0, 0.5, 0.7, -0.1])
def test_split_rejects_bad_fractions(spark, bad):
    with pytest.raises(ValueError):
        train_val_test_split(_pairs(spark, 10), bad, 0.1)


def test_eval_user_sample_caps_users_and_keeps_rows(spark):
    rows = [(u, i, 1) for u in range(50) for i in range(3)]
    test = spark.createDataFrame(rows, "user_idx long, item_idx long, label int")
    drawn = eval_user_sample(test, 20, 42).collect()
    users = {r.user_idx for r in drawn}
    assert len(users) == 20 and len(drawn) == 60
    assert eval_user_sample(test, 0, 42).count() == 150
    assert eval_user_sample(test, 500, 42).count() == 150


def test_global_row_number_matches_sorted_order(spark):
    values = [(v * 7919 % 1009, v) for v in range(500)]
    df = spark.createDataFrame(values, "k long, v long").repartition(5)
    got = global_row_number(df, [F.col("k").desc(), F.col("v")], "pos", partitions=6).collect()
    expect = sorted(values, key=lambda t: (-t[0], t[1]))
    by_pos = sorted(got, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(500))
    assert [(r.k, r.v) for r in by_pos] == expect


def test_cutting_at_exact_sizes_reads_each_row_once(spark):
    df = spark.range(5000).select("id", F.xxhash64("id").bitwiseAND((1 << 60) - 1).alias("h"))
    seg, _ = hash_segments(df, "h", ["id"], lambda n: [1234, 3000], bucket_bits=6)
    seg.agg(F.sum("_segment")).collect()
    plan = seg._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Range (") == 1 and "Window" not in plan


def test_hash_segments_cut_exactly(spark):
    df = spark.range(5000).select(F.col("id"), F.xxhash64("id").bitwiseAND((1 << 60) - 1)
                                  .alias("h"))
    seg, n = hash_segments(df, "h", ["id"], lambda n: [1234, 1234 + 77], bucket_bits=6)
    counts = Counter(r._segment for r in seg.collect())
    assert n == 5000 and counts == {0: 1234, 1: 77, 2: 5000 - 1311}
    order = sorted(df.collect(), key=lambda r: (r.h, r.id))
    first = {r.id for r in order[:1234]}
    assert first == {r.id for r in seg.where("_segment = 0").collect()}


def test_negatives_read_encoded_pairs_that_were_written_once(spark, sf0001):
    plan = Workload(spark, sf0001).negatives(1, 42)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
