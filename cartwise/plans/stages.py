"""Whole batch stages: preprocess, split, matrix, features, training, evaluation.

Each ``run_*`` function reads its inputs, writes its outputs under
``out_dir`` (overwriting, so a rerun after a stop never appends) and returns
its main table read back from storage.  The ``(spark, base_dir)`` functions
run a stage on an export folder with its default parameters, writing into a
fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import baselines as bl
from cartwise.operators import features as ft
from cartwise.operators import interactions as ix
from cartwise.operators import metrics as mt
from cartwise.operators import network as nw
from cartwise.operators import profiling as pf
from cartwise.operators.sampling import eval_user_sample, negative_sampling, sample_and_split
from cartwise.operators.training import TrainConfig, train_network
from cartwise.operators.validation import InvalidInputError, quarantine, validate_inputs
from cartwise.functions.stats import describe
from cartwise.plans.interactions import _ORDERS, _LINES, _features_sql, _standardize_sql
from cartwise.session import freeze, fresh_work_dir, read_written
from cartwise.sources import pairs_io
from cartwise.sources.schemas import RAW_ORDER_TABLES, TABLES
from cartwise.sources.tables import column_figures, load_basket_tables, table_path

K = 10


# ----------------------------------------------------------------- import

def run_import(spark: SparkSession, export_dir: str, out_dir: str) -> DataFrame:
    """Take the six tables of an export, CSV or Parquet, into typed Parquet tables.

    ``out_dir`` can then serve every job as its export folder.  Fails before any
    write, naming table and column, if a declared column is missing.  Returns the
    figures of every imported column, to compare with those of the source.
    """
    for name, df in load_basket_tables(spark, export_dir).by_name().items():
        df.write.mode("overwrite").parquet(table_path(out_dir, name))
    return column_figures(load_basket_tables(spark, out_dir, "parquet"))


IMPORT_FIGURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{f.name}' AS column_name, COUNT(*) AS row_count,
       COUNT(*) - COUNT({f.name}) AS nulls, COUNT(DISTINCT {f.name}) AS distinct_values,
       SUM({f"LENGTH({f.name})" if f.dataType.simpleString() == "string" else f.name})::DOUBLE AS total
FROM {table}""" for table in RAW_ORDER_TABLES for f in TABLES[table].fields)


# ------------------------------------------------------------- preprocess

def run_preprocess(spark: SparkSession, base_dir: str, out_dir: str, n_negatives: int = 1,
                   seed: int = 42, on_invalid: str = "fail") -> DataFrame:
    """Raw tables -> validated lines -> vocabularies -> labelled pairs.

    ``on_invalid='fail'`` stops before any write when a key column is missing
    or holds nulls; ``'quarantine'`` writes such rows, with their table name,
    to ``quarantine`` and continues with the rest.
    """
    if on_invalid not in ("fail", "quarantine"):
        raise ValueError("on_invalid must be 'fail' or 'quarantine'")
    t = load_basket_tables(spark, base_dir)
    report = validate_inputs({"basket_orders": t.orders, "order_products_prior": t.prior,
                              "order_products_train": t.train}, report_only=True)
    invalid = [(r["table_name"], r["column_name"]) for r in report.collect() if not r["valid"]]
    if invalid and on_invalid == "fail":
        raise InvalidInputError("invalid input columns: "
                                + ", ".join(f"{a}.{b}" for a, b in invalid))
    orders, bad_orders = quarantine(t.orders, ["order_id", "user_id"], "basket_orders")
    prior, bad_prior = quarantine(t.prior, ["order_id", "product_id"], "order_products_prior")
    train, bad_train = quarantine(t.train, ["order_id", "product_id"], "order_products_train")
    (bad_orders.unionByName(bad_prior).unionByName(bad_train)
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))

    lines = ix.union_order_lines(prior, train)
    interactions = ix.distinct_interactions(lines, orders).transform(freeze)
    user_vocab, item_vocab = ix.fit_vocabularies(interactions)
    pairs_io.write_vocabularies(user_vocab, item_vocab, out_dir)
    user_vocab, item_vocab = pairs_io.read_vocabularies(spark, out_dir)
    positives = ix.encode_pairs(interactions, user_vocab, item_vocab, label=1).transform(freeze)
    negatives = negative_sampling(positives.select("user_idx", "item_idx"), item_vocab.count(),
                                  n_negatives, seed)
    pairs = positives.unionByName(negatives)
    pairs.write.mode("overwrite").parquet(f"{out_dir}/pairs")
    return read_written(spark, f"{out_dir}/pairs", pairs)


def preprocess_interaction_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_preprocess(spark, base_dir, fresh_work_dir(spark, "preprocess"),
                          on_invalid="quarantine")


# ------------------------------------------------------------------ split

def run_sample_split(spark: SparkSession, pre_dir: str, out_dir: str, frac: float = 0.2,
                     val_frac: float = 0.1, test_frac: float = 0.1, seed: int = 42) -> DataFrame:
    """Exact seeded sample and split of the pairs table; one table partitioned by split."""
    pairs = pairs_io.read_table(spark, f"{pre_dir}/pairs")
    pairs_io.read_vocabularies(spark, pre_dir)  # both vocabularies must exist
    splits = sample_and_split(pairs.select("user_idx", "item_idx", "label"), frac, val_frac,
                              test_frac, seed)
    pairs_io.write_pairs(splits, f"{out_dir}/splits")
    return pairs_io.read_pairs(spark, f"{out_dir}/splits")


def sample_split_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    pre = fresh_work_dir(spark, "preprocess")
    run_preprocess(spark, base_dir, pre, on_invalid="quarantine")
    return run_sample_split(spark, pre, fresh_work_dir(spark, "split"))


# ----------------------------------------------------------------- matrix

MATRIX_SETTINGS_SCHEMA = "min_user_interactions int, min_item_interactions int, binary boolean"


def fit_user_item_matrix(counts: DataFrame, out_dir: str, min_user_interactions: int = 1,
                         min_item_interactions: int = 1, binary: bool = False) -> DataFrame:
    """Write the matrix with what later data needs: vocabularies, thresholds and kind of value."""
    spark = counts.sparkSession
    cells, users, items = ix.user_item_matrix(counts, min_user_interactions,
                                              min_item_interactions, binary)
    pairs_io.write_vocabularies(users, items, out_dir)
    settings = spark.createDataFrame([(min_user_interactions, min_item_interactions, binary)],
                                     MATRIX_SETTINGS_SCHEMA)
    pairs_io.write_table(settings.coalesce(1), f"{out_dir}/settings")
    cells.write.mode("overwrite").parquet(f"{out_dir}/matrix")
    return read_written(spark, f"{out_dir}/matrix", cells)


def transform_user_item_matrix(counts: DataFrame, fitted_dir: str) -> DataFrame:
    """Cells of new interaction counts in the rows and columns of a fitted matrix.

    The saved thresholds apply to the totals of the new data; users and products
    that the fitted matrix lacks drop.  Fails if nothing was fitted in ``fitted_dir``.
    """
    spark = counts.sparkSession
    fit = pairs_io.read_table(spark, f"{fitted_dir}/settings").first()
    users, items = pairs_io.read_vocabularies(spark, fitted_dir)
    kept = ix.min_support_filter(counts, fit["min_user_interactions"], fit["min_item_interactions"])
    return ix.matrix_cells(kept, users, items, fit["binary"])


def run_user_item_matrix(spark: SparkSession, base_dir: str, out_dir: str,
                         min_user_interactions: int = 1, min_item_interactions: int = 1,
                         binary: bool = False) -> DataFrame:
    t = load_basket_tables(spark, base_dir)
    counts = ix.interaction_counts(ix.union_order_lines(t.prior, t.train), t.orders)
    return fit_user_item_matrix(counts, out_dir, min_user_interactions, min_item_interactions, binary)


def build_user_item_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_user_item_matrix(spark, base_dir, fresh_work_dir(spark, "matrix"))


BUILD_USER_ITEM_MATRIX_SQL = f"""
WITH {_ORDERS}, {_LINES},
c AS (SELECT o.user_id, l.product_id, COUNT(*) AS cnt FROM l JOIN o USING (order_id)
      WHERE l.product_id IS NOT NULL GROUP BY o.user_id, l.product_id),
uv AS (SELECT user_id, ROW_NUMBER() OVER (ORDER BY user_id) - 1 AS user_idx
       FROM (SELECT DISTINCT user_id FROM c)),
iv AS (SELECT product_id, ROW_NUMBER() OVER (ORDER BY product_id) - 1 AS item_idx
       FROM (SELECT DISTINCT product_id FROM c))
SELECT uv.user_idx::BIGINT AS user_idx, iv.item_idx::BIGINT AS item_idx, c.cnt::DOUBLE AS value,
       (SELECT COUNT(*) FROM uv)::BIGINT AS n_users, (SELECT COUNT(*) FROM iv)::BIGINT AS n_items
FROM c JOIN uv USING (user_id) JOIN iv USING (product_id)
"""


def sparse_user_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shopper's purchase counts as one sparse vector, ready for estimators."""
    return ix.sparse_user_vectors(build_user_item_matrix(spark, base_dir))


SPARSE_USER_VECTORS_SQL = f"""
WITH m AS ({BUILD_USER_ITEM_MATRIX_SQL})
SELECT user_idx, n_items::INT AS size, list(item_idx::INT ORDER BY item_idx) AS indices,
       list(value ORDER BY item_idx) AS values
FROM m GROUP BY user_idx, n_items
"""


def apply_user_item_matrix(spark: SparkSession, base_dir: str, min_user_interactions: int = 5,
                           min_item_interactions: int = 5) -> DataFrame:
    """Latest orders in the rows and columns of a matrix fitted on the order history."""
    t = load_basket_tables(spark, base_dir)
    fitted = fresh_work_dir(spark, "fitted_matrix")
    fit_user_item_matrix(ix.interaction_counts(t.prior, t.orders), fitted, min_user_interactions,
                         min_item_interactions)
    return transform_user_item_matrix(ix.interaction_counts(t.train, t.orders), fitted)


def _supported_sql(name: str, lines: str) -> str:
    """CTEs ``<name>_all`` and ``<name>``: counts per pair, and those with enough support."""
    return f"""
{name}_all AS (SELECT o.user_id, l.product_id, COUNT(*) AS cnt FROM {lines} l JOIN o USING (order_id)
               WHERE l.product_id IS NOT NULL GROUP BY o.user_id, l.product_id),
{name} AS (SELECT * FROM {name}_all
           WHERE user_id IN (SELECT user_id FROM {name}_all GROUP BY user_id HAVING SUM(cnt) >= 5)
             AND product_id IN (SELECT product_id FROM {name}_all GROUP BY product_id HAVING SUM(cnt) >= 5))"""


APPLY_USER_ITEM_MATRIX_SQL = f"""
WITH {_ORDERS}, {_supported_sql("history", "order_products_prior")},
{_supported_sql("latest", "order_products_train")},
uv AS (SELECT user_id, ROW_NUMBER() OVER (ORDER BY user_id) - 1 AS user_idx
       FROM (SELECT DISTINCT user_id FROM history)),
iv AS (SELECT product_id, ROW_NUMBER() OVER (ORDER BY product_id) - 1 AS item_idx
       FROM (SELECT DISTINCT product_id FROM history))
SELECT uv.user_idx::BIGINT AS user_idx, iv.item_idx::BIGINT AS item_idx, latest.cnt::DOUBLE AS value,
       (SELECT COUNT(*) FROM uv)::BIGINT AS n_users, (SELECT COUNT(*) FROM iv)::BIGINT AS n_items
FROM latest JOIN uv USING (user_id) JOIN iv USING (product_id)
"""


# --------------------------------------------------------------- features

def run_user_features(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Seven features per shopper, standardised once; writes features and scaler."""
    t = load_basket_tables(spark, base_dir)
    lines = ix.order_lines_with_user(ix.union_order_lines(t.prior, t.train), t.orders,
                                     ft.FEATURE_ORDER_COLUMNS)
    raw = ft.user_features(lines).transform(freeze)
    scaler = ft.fit_scaler(raw)
    scaler.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/scaler")
    scaled = scaler.transform(raw)
    scaled.write.mode("overwrite").parquet(f"{out_dir}/features")
    return read_written(spark, f"{out_dir}/features", scaled)


def build_user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_user_features(spark, base_dir, fresh_work_dir(spark, "features"))


BUILD_USER_FEATURES_SQL = (f"WITH {_ORDERS}, {_LINES}, "
                           + _standardize_sql(_features_sql("l"), _features_sql("l")))


def history_scaled_features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, ft.FeatureScaler]:
    """All shoppers' features scaled with statistics fitted on history lines only."""
    t = load_basket_tables(spark, base_dir)
    return ft.history_scaled_features(t.prior, t.train, t.orders)


# --------------------------------------------------------------- logistic

def run_logistic_propensity(spark: SparkSession, base_dir: str, pre_dir: str, split_dir: str,
                            out_dir: str) -> DataFrame:
    features, scaler = history_scaled_features(spark, base_dir)
    user_vocab, _ = pairs_io.read_vocabularies(spark, pre_dir)
    train = pairs_io.read_pairs(spark, f"{split_dir}/splits", "train").drop("split")
    pwf = ft.pairs_with_features(train, features, user_vocab).transform(freeze)
    model = bl.fit_logistic(pwf)
    model.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    scaler.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/scaler")
    encoded = features.join(user_vocab.select(F.col("id").alias("user_id"),
                                              F.col("idx").alias("user_idx")), "user_id")
    model.propensity(encoded).write.mode("overwrite").parquet(f"{out_dir}/propensity")
    return spark.read.parquet(f"{out_dir}/propensity")


def logreg_propensity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pre = fresh_work_dir(spark, "preprocess")
    run_preprocess(spark, base_dir, pre, on_invalid="quarantine")
    split = fresh_work_dir(spark, "split")
    run_sample_split(spark, pre, split)
    return run_logistic_propensity(spark, base_dir, pre, split, fresh_work_dir(spark, "logistic"))


# --------------------------------------------------------------- training

def run_training(spark: SparkSession, pre_dir: str, split_dir: str, out_dir: str,
                 cfg: TrainConfig | None = None) -> tuple[nw.NetworkModel, DataFrame]:
    """Train on the saved splits; ``model`` then holds the network and its vocabularies."""
    cfg = cfg or TrainConfig()
    users, items = pairs_io.read_vocabularies(spark, pre_dir)
    train = pairs_io.read_pairs(spark, f"{split_dir}/splits", "train")
    val = pairs_io.read_pairs(spark, f"{split_dir}/splits", "val")
    pairs_io.write_vocabularies(users, items, f"{out_dir}/model")
    return train_network(spark, train, val, users.select("idx"), items.select("idx"), cfg, out_dir)


def train_mlp_recommender(spark: SparkSession, base_dir: str) -> DataFrame:
    pre = fresh_work_dir(spark, "preprocess")
    run_preprocess(spark, base_dir, pre, on_invalid="quarantine")
    split = fresh_work_dir(spark, "split")
    run_sample_split(spark, pre, split)
    _, history = run_training(spark, pre, split, fresh_work_dir(spark, "train"))
    return history


def mlp_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the full labelled pairs (random 90/10 train/validation rows)."""
    pre = fresh_work_dir(spark, "preprocess")
    run_preprocess(spark, base_dir, pre, on_invalid="quarantine")
    pairs = pairs_io.read_table(spark, f"{pre}/pairs")
    split = fresh_work_dir(spark, "split")
    splits = sample_and_split(pairs, 1.0, 0.1, 0.1, 42).withColumn(
        "split", F.when(F.col("split") == "test", "train").otherwise(F.col("split")))
    pairs_io.write_pairs(splits, f"{split}/splits")
    _, history = run_training(spark, pre, split, fresh_work_dir(spark, "train"))
    return history


# ------------------------------------------------------------- evaluation

def run_evaluation(spark: SparkSession, base_dir: str, pre_dir: str, split_dir: str,
                   model: nw.NetworkModel, out_dir: str, k: int = K, max_users: int = 5000,
                   seed: int = 42) -> DataFrame:
    """Popularity, logistic and network lists for the same sampled test users."""
    splits = pairs_io.read_pairs(spark, f"{split_dir}/splits")
    train = splits.where(F.col("split") == "train").drop("split")
    test = splits.where(F.col("split") == "test").drop("split")
    sampled_from = test.select("user_idx").distinct().count()
    drawn = eval_user_sample(test, max_users, seed).transform(freeze)
    test_users = drawn.select("user_idx").distinct()
    n_test_users = test_users.count()
    truth = drawn.where(F.col("label") == 1).select("user_idx", "item_idx")

    user_vocab, _ = pairs_io.read_vocabularies(spark, pre_dir)
    pop = bl.popularity_recommend(train, test_users, k)
    features, _ = history_scaled_features(spark, base_dir)
    pwf = ft.pairs_with_features(train, features, user_vocab).transform(freeze)
    logit = bl.fit_logistic(pwf)
    encoded = features.join(user_vocab.select(F.col("id").alias("user_id"),
                                              F.col("idx").alias("user_idx")), "user_id")
    test_feats = encoded.join(test_users, "user_idx", "left_semi")
    log_recs = bl.logistic_recommend(logit, pwf, k, users=test_feats)
    net = nw.catalog_top_k(model, test_users, k).select("user_idx", "rank", "item_idx")

    rows = None
    for name, recs in (("popularity", pop), ("logistic", log_recs), ("mlp", net)):
        m = mt.ranking_metrics(recs.select("user_idx", "rank", "item_idx"), truth, k,
                               user="user_idx", item="item_idx")
        one = m.select(F.lit(name).alias("model"), F.lit(k).cast("int").alias("top_k"),
                       F.lit(n_test_users).cast("bigint").alias("test_users"),
                       F.lit(sampled_from).cast("bigint").alias("sampled_from"), *mt.METRICS)
        rows = one if rows is None else rows.unionByName(one)
    result = rows.collect()
    report = {"top_k": k, "test_users": n_test_users, "sampled_from": sampled_from,
              "models": {r["model"]: {m: r[m] for m in mt.METRICS} for r in result}}
    (spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "value string")
     .coalesce(1).write.mode("overwrite").text(f"{out_dir}/report_json"))
    spark.createDataFrame(result, rows.schema).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def evaluate_models(spark: SparkSession, base_dir: str) -> DataFrame:
    pre = fresh_work_dir(spark, "preprocess")
    run_preprocess(spark, base_dir, pre, on_invalid="quarantine")
    split = fresh_work_dir(spark, "split")
    run_sample_split(spark, pre, split)
    model, _ = run_training(spark, pre, split, fresh_work_dir(spark, "train"))
    return run_evaluation(spark, base_dir, pre, split, model, fresh_work_dir(spark, "evaluate"))


# -------------------------------------------------------------------- EDA

def run_eda_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write every exploratory summary table; return (table_name, rows) of what was written.

    Three small intermediates are computed once and written to the shared
    folder: distinct orders, per-order basket sizes and per-product line counts.
    Every summary derives from them, so the large line table is scanned only
    for the tables that need line-level detail.
    """
    t = load_basket_tables(spark, base_dir)
    orders = ix.distinct_orders(t.orders).transform(freeze)
    sizes = pf.basket_sizes(t.prior).transform(freeze)
    lines = pf.line_stats(t.prior).transform(freeze)
    stats = lines.where(F.col("product_id").isNotNull())
    reorder_rate = pf.reorder_rate_of_lines(lines)
    per_user = pf.orders_per_user(orders)
    curve = pf.popularity_curve(t.prior, stats=stats)
    tables = {
        "dataset_volumes": pf.dataset_volumes(orders, t.prior, t.products, reorder_rate.first()["lines"]),
        "orders_per_user_stats": pf.orders_per_user_stats(orders),
        "orders_per_user_hist": pf.histogram(per_user, "orders", 50),
        "orders_per_user_hist_30": pf.histogram(per_user.where(F.col("orders") <= 30), "orders", 30),
        "basket_size_stats": describe(sizes, "basket_size"),
        "basket_size_hist_40": pf.histogram(sizes.where(F.col("basket_size") <= 40),
                                            "basket_size", 40),
        "global_reorder_rate": reorder_rate,
        "product_reorder_rate": pf.reorder_rate_of(stats),
        "product_reorder_stats": pf.product_reorder_stats(t.prior, stats=stats),
        "popularity_curve": curve,
        "log_popularity_hist": pf.histogram(curve, "log_purchases", 50),
        "item_support_coverage": pf.item_support_coverage(t.prior, stats=stats),
        "popularity_concentration": pf.popularity_concentration(t.prior, stats=stats),
        "orders_by_weekday": pf.orders_by_weekday(orders),
        "orders_by_hour": pf.orders_by_hour(orders),
        "order_gap_stats": pf.order_gap_stats(orders),
        "order_gap_hist": pf.histogram(orders.select("days_since_prior_order"),
                                       "days_since_prior_order", 30),
        "top_departments": pf.top_departments(t.prior, t.products, t.aisles, t.departments,
                                              stats=stats),
        "user_diversity_stats": pf.user_diversity_stats(t.prior, orders),
        "last_basket_stats": pf.last_basket_stats(t.train, orders),
        "active_users": pf.active_users(orders),
    }
    written = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        written[name] = read_written(spark, f"{out_dir}/{name}", df)
    summary = pf.summary_row(*[written[n].first() for n in (
        "dataset_volumes", "orders_per_user_stats", "item_support_coverage", "active_users",
        "global_reorder_rate", "popularity_concentration", "last_basket_stats")], spark)
    summary.write.mode("overwrite").parquet(f"{out_dir}/dataset_summary")
    written["dataset_summary"] = read_written(spark, f"{out_dir}/dataset_summary", summary)
    return spark.createDataFrame([(name, df.count()) for name, df in written.items()],
                                 "table_name string, rows bigint")


def eda_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_eda_report(spark, base_dir, fresh_work_dir(spark, "eda"))
