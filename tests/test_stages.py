"""Whole stages and estimates, held against exact figures worked out in DuckDB."""

from __future__ import annotations

import pytest
from cartwise.plans import exploration, stages
from conftest import run_sql

PURCHASED = """
SELECT DISTINCT o.user_id, l.product_id FROM (
  SELECT order_id, product_id FROM order_products_prior
  UNION ALL SELECT order_id, product_id FROM order_products_train) l
JOIN basket_orders o USING (order_id) WHERE l.product_id IS NOT NULL AND o.user_id IS NOT NULL
"""
REJECTED = """
SELECT (SELECT COUNT(*) FROM basket_orders WHERE order_id IS NULL OR user_id IS NULL)
     + (SELECT COUNT(*) FROM order_products_prior WHERE order_id IS NULL OR product_id IS NULL)
     + (SELECT COUNT(*) FROM order_products_train WHERE order_id IS NULL OR product_id IS NULL) AS n
"""


@pytest.fixture(scope="module")
def preprocessed(spark, odd_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("preprocess"))
    stages.run_preprocess(spark, odd_dir, out, on_invalid="quarantine")
    return out


def test_split_stage_has_exact_sizes_and_needs_its_input(spark, preprocessed, tmp_path):
    total = spark.read.parquet(f"{preprocessed}/pairs").count()
    splits = stages.run_sample_split(spark, preprocessed, str(tmp_path), frac=0.5)
    sizes = {r["split"]: r["count"] for r in splits.groupBy("split").count().collect()}
    kept = round(total * 0.5)
    held = int(kept * 0.1)
    assert sizes == {"train": kept - 2 * held, "val": held, "test": held}
    with pytest.raises(Exception, match="nowhere"):
        stages.run_sample_split(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_fitted_matrix_keeps_its_rows_and_columns(spark, tmp_path):
    schema = "user_id long, product_id long, count long"
    history = spark.createDataFrame([(10, 7, 2), (10, 9, 3), (20, 9, 4), (30, 7, 1)], schema)
    latest = spark.createDataFrame([(20, 7, 2), (20, 8, 5), (40, 9, 6), (10, 9, 1)], schema)
    fitted = str(tmp_path / "fitted")
    with pytest.raises(Exception, match="fitted"):
        stages.transform_user_item_matrix(latest, fitted)
    stages.fit_user_item_matrix(history, fitted, min_user_interactions=2)
    # User 30 is not fitted, user 40 and product 8 are new, and user 10 has too few new purchases.
    assert [tuple(r) for r in stages.transform_user_item_matrix(latest, fitted).collect()] == [(1, 0, 2.0, 2, 2)]


def test_estimates_are_close_to_exact_figures(spark, sf0001):
    exact = run_sql(sf0001, f"""
        SELECT (SELECT COUNT(DISTINCT user_id) FROM basket_orders) AS users, ({PURCHASED.replace(
            'SELECT DISTINCT o.user_id, l.product_id', 'SELECT COUNT(DISTINCT (o.user_id, l.product_id))')}) AS pairs""")
    got = exploration.approx_dataset_volumes(spark, sf0001).first()
    assert got.users == pytest.approx(exact["users"][0], rel=0.02)
    assert got.pairs == pytest.approx(exact["pairs"][0], rel=0.02)

    sizes = sorted(run_sql(sf0001, "SELECT COUNT(*) AS n FROM order_products_prior GROUP BY order_id")["n"])
    for r in exploration.approx_basket_size_quantiles(spark, sf0001).collect():
        assert sizes[int((len(sizes) - 1) * (r.q - 0.01))] <= r.basket_size
        assert r.basket_size <= sizes[min(int(len(sizes) * (r.q + 0.01)), len(sizes) - 1)]

    heavy = run_sql(sf0001, """
        SELECT product_id, COUNT(*) AS n FROM order_products_prior WHERE product_id IS NOT NULL GROUP BY ALL
        HAVING COUNT(*) >= 0.01 * (SELECT COUNT(product_id) FROM order_products_prior)""")
    assert {tuple(r) for r in exploration.approx_heavy_products(spark, sf0001).collect()} == set(
        heavy.itertuples(index=False, name=None))
