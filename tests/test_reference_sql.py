"""Every job with a reference SQL statement gives the same rows as DuckDB."""

from __future__ import annotations

import tempfile

import pytest

from cartwise.plans import exploration, interactions, models, serving, stages
from cartwise.streaming import popularity as stream_popularity
from cartwise.streaming import requests as stream_requests
from conftest import assert_same_rows, run_sql

CASES = {
    "table_profile": (exploration.table_profile, exploration.TABLE_PROFILE_SQL),
    "basket_scan": (exploration.basket_scan, exploration.BASKET_SCAN_SQL),
    "validate_inputs": (exploration.validate_inputs, exploration.VALIDATE_INPUTS_SQL),
    "dataset_volumes": (exploration.dataset_volumes, exploration.DATASET_VOLUMES_SQL),
    "orders_per_user_stats": (exploration.orders_per_user_stats,
                              exploration.ORDERS_PER_USER_STATS_SQL),
    "basket_size_stats": (exploration.basket_size_stats, exploration.BASKET_SIZE_STATS_SQL),
    "histogram": (exploration.histogram, exploration.HISTOGRAM_SQL),
    "orders_per_user_histogram_30": (exploration.orders_per_user_histogram_30,
                                     exploration.ORDERS_PER_USER_HISTOGRAM_30_SQL),
    "basket_size_histogram": (exploration.basket_size_histogram,
                              exploration.BASKET_SIZE_HISTOGRAM_SQL),
    "log_popularity_histogram": (exploration.log_popularity_histogram,
                                 exploration.LOG_POPULARITY_HISTOGRAM_SQL),
    "order_gap_histogram": (exploration.order_gap_histogram, exploration.ORDER_GAP_HISTOGRAM_SQL),
    "global_reorder_rate": (exploration.global_reorder_rate, exploration.GLOBAL_REORDER_RATE_SQL),
    "product_reorder_rate": (exploration.product_reorder_rate,
                             exploration.PRODUCT_REORDER_RATE_SQL),
    "product_reorder_stats": (exploration.product_reorder_stats,
                              exploration.PRODUCT_REORDER_STATS_SQL),
    "popularity_curve": (exploration.popularity_curve, exploration.POPULARITY_CURVE_SQL),
    "item_support_coverage": (exploration.item_support_coverage,
                              exploration.ITEM_SUPPORT_COVERAGE_SQL),
    "popularity_concentration": (exploration.popularity_concentration,
                                 exploration.POPULARITY_CONCENTRATION_SQL),
    "orders_by_weekday": (exploration.orders_by_weekday, exploration.ORDERS_BY_WEEKDAY_SQL),
    "orders_by_hour": (exploration.orders_by_hour, exploration.ORDERS_BY_HOUR_SQL),
    "order_gap_stats": (exploration.order_gap_stats, exploration.ORDER_GAP_STATS_SQL),
    "catalog_enrich": (exploration.catalog_enrich, exploration.CATALOG_ENRICH_SQL),
    "top_departments": (exploration.top_departments, exploration.TOP_DEPARTMENTS_SQL),
    "user_diversity_stats": (exploration.user_diversity_stats,
                             exploration.USER_DIVERSITY_STATS_SQL),
    "last_basket_stats": (exploration.last_basket_stats, exploration.LAST_BASKET_STATS_SQL),
    "active_users": (exploration.active_users, exploration.ACTIVE_USERS_SQL),
    "dataset_summary": (exploration.dataset_summary, exploration.DATASET_SUMMARY_SQL),
    "union_order_lines": (interactions.union_order_lines, interactions.UNION_ORDER_LINES_SQL),
    "order_lines_with_user": (interactions.order_lines_with_user,
                              interactions.ORDER_LINES_WITH_USER_SQL),
    "distinct_interactions": (interactions.distinct_interactions,
                              interactions.DISTINCT_INTERACTIONS_SQL),
    "interaction_counts": (interactions.interaction_counts, interactions.INTERACTION_COUNTS_SQL),
    "min_support_filter": (interactions.min_support_filter, interactions.MIN_SUPPORT_FILTER_SQL),
    "known_id_filter": (interactions.known_id_filter, interactions.KNOWN_ID_FILTER_SQL),
    "id_vocabulary": (interactions.id_vocabulary, interactions.ID_VOCABULARY_SQL),
    "encode_pairs": (interactions.encode_pairs, interactions.ENCODE_PAIRS_SQL),
    "user_item_matrix": (interactions.user_item_matrix, interactions.USER_ITEM_MATRIX_SQL),
    "vocabulary_io": (interactions.vocabulary_io, interactions.VOCABULARY_IO_SQL),
    "user_features": (interactions.user_features, interactions.USER_FEATURES_SQL),
    "standardize_features": (interactions.standardize_features,
                             interactions.STANDARDIZE_FEATURES_SQL),
    "build_user_item_matrix": (stages.build_user_item_matrix, stages.BUILD_USER_ITEM_MATRIX_SQL),
    "sparse_user_vectors": (stages.sparse_user_vectors, stages.SPARSE_USER_VECTORS_SQL),
    "apply_user_item_matrix": (stages.apply_user_item_matrix, stages.APPLY_USER_ITEM_MATRIX_SQL),
    "build_user_features": (stages.build_user_features, stages.BUILD_USER_FEATURES_SQL),
    "popularity_holdout_eval": (models.popularity_holdout_eval,
                                models.POPULARITY_HOLDOUT_EVAL_SQL),
    "ground_truth": (models.ground_truth, models.GROUND_TRUTH_SQL),
    "precision_at_k": (models.precision_at_k, models.PRECISION_AT_K_SQL),
    "recall_at_k": (models.recall_at_k, models.RECALL_AT_K_SQL),
    "ndcg_at_k": (models.ndcg_at_k, models.NDCG_AT_K_SQL),
    "map_at_k": (models.map_at_k, models.MAP_AT_K_SQL),
    "item_popularity": (models.item_popularity, models.ITEM_POPULARITY_SQL),
    "popularity_recommend": (models.popularity_recommend, models.POPULARITY_RECOMMEND_SQL),
    "mlp_score_pairs": (models.mlp_score_pairs, models.MLP_SCORE_PAIRS_SQL),
    "bce_loss": (models.bce_loss, models.BCE_LOSS_SQL),
    "mlp_catalog_topk": (models.mlp_catalog_topk, models.MLP_CATALOG_TOPK_SQL),
    "ranking_metrics": (models.ranking_metrics, models.RANKING_METRICS_SQL),
    "model_comparison": (models.model_comparison, models.MODEL_COMPARISON_SQL),
    "model_io": (models.model_io, models.MODEL_IO_SQL),
    "request_validation": (serving.request_validation, serving.REQUEST_VALIDATION_SQL),
    "cold_start_users": (serving.cold_start_users, serving.COLD_START_USERS_SQL),
    "recommend_for_users": (serving.recommend_for_users, serving.RECOMMEND_FOR_USERS_SQL),
    "serve_recommendations_batch": (serving.serve_recommendations_batch,
                                    serving.SERVE_RECOMMENDATIONS_BATCH_SQL),
    "stream_item_popularity": (stream_popularity.stream_item_popularity,
                               stream_popularity.STREAM_ITEM_POPULARITY_SQL),
    "stream_recommend_requests": (stream_requests.stream_recommend_requests,
                                  stream_requests.STREAM_RECOMMEND_REQUESTS_SQL),
}

# Jobs whose input handling (repeats, nulls, orphans) the small odd tables exercise most.
ODD_CASES = ["table_profile", "validate_inputs", "dataset_volumes", "orders_per_user_stats",
             "basket_size_stats", "order_gap_stats", "catalog_enrich", "active_users",
             "distinct_interactions", "interaction_counts", "id_vocabulary", "user_features",
             "popularity_holdout_eval", "ground_truth", "request_validation",
             "cold_start_users", "serve_recommendations_batch", "sparse_user_vectors",
             "apply_user_item_matrix"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    expected = run_sql(sf001, sql)
    assert_same_rows(job(spark, sf001), expected, list(expected.columns))


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    expected = run_sql(odd_dir, sql)
    assert_same_rows(job(spark, odd_dir), expected, list(expected.columns))


REPORT_TABLES = {
    "dataset_volumes": exploration.DATASET_VOLUMES_SQL,
    "orders_per_user_stats": exploration.ORDERS_PER_USER_STATS_SQL,
    "orders_per_user_hist": exploration.HISTOGRAM_SQL,
    "orders_per_user_hist_30": exploration.ORDERS_PER_USER_HISTOGRAM_30_SQL,
    "basket_size_stats": exploration.BASKET_SIZE_STATS_SQL,
    "basket_size_hist_40": exploration.BASKET_SIZE_HISTOGRAM_SQL,
    "product_reorder_rate": exploration.PRODUCT_REORDER_RATE_SQL,
    "popularity_curve": exploration.POPULARITY_CURVE_SQL,
    "log_popularity_hist": exploration.LOG_POPULARITY_HISTOGRAM_SQL,
    "order_gap_hist": exploration.ORDER_GAP_HISTOGRAM_SQL,
    "top_departments": exploration.TOP_DEPARTMENTS_SQL,
    "active_users": exploration.ACTIVE_USERS_SQL,
    "dataset_summary": exploration.DATASET_SUMMARY_SQL,
}


def test_report_tables_match_reference_sql(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="eda-report-")
    index = {r.table_name: r.rows for r in stages.run_eda_report(spark, odd_dir, out).collect()}
    assert len(index) == 22
    for name, sql in REPORT_TABLES.items():
        expected = run_sql(odd_dir, sql)
        assert_same_rows(spark.read.parquet(f"{out}/{name}"), expected, list(expected.columns))
        assert index[name] == len(expected)
