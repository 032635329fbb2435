"""Jobs around served models: stored interactions kept current, repeat purchases, basket rules, an audit of lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.operators import baselines as bl
from cartwise.operators import interactions as ix
from cartwise.operators.audit import audit_lists, product_heads
from cartwise.operators.features import fit_scaler
from cartwise.operators.profiling import product_reorder_rate
from cartwise.operators.repurchase import FEATURES, repurchase_features
from cartwise.operators.rules import association_rules
from cartwise.plans.context import Workload
from cartwise.plans.models import _HIST, _O, _POP_LIST, _popularity_list
from cartwise.plans.neighbours import NEIGHBOUR_LISTS_SQL, run_neighbour_evaluation
from cartwise.session import freeze, fresh_work_dir, read_written
from cartwise.sources.interaction_store import InteractionStore
from cartwise.sources.tables import load_basket_tables

# ------------------------------------------------------------ interactions


def refresh_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order history as first load, then the latest orders as a delivery on top of it."""
    w = Workload(spark, base_dir)
    store = InteractionStore(spark, fresh_work_dir(spark, "interactions"))
    store.apply(w.history())
    store.apply(w.latest())
    return store.read()


def _ranked_sql(column: str) -> str:
    """Indices by id: first those of the history, then the new ones."""
    return f"""(SELECT {column}, ROW_NUMBER() OVER (ORDER BY MIN(late), {column}) - 1 AS idx
               FROM lines GROUP BY {column})"""


REFRESH_INTERACTIONS_SQL = f"""
WITH {_O},
lines AS (SELECT o.user_id, l.product_id, l.late FROM (
            SELECT order_id, product_id, 0 AS late FROM order_products_prior UNION ALL
            SELECT order_id, product_id, 1 FROM order_products_train) l JOIN o USING (order_id)
          WHERE l.product_id IS NOT NULL)
SELECT c.user_id, c.product_id, u.idx AS user_idx, i.idx AS item_idx, c.count, c.late = 1 AS added
FROM (SELECT user_id, product_id, COUNT(*) AS count, MIN(late) AS late FROM lines GROUP BY ALL) c
JOIN {_ranked_sql("user_id")} u USING (user_id) JOIN {_ranked_sql("product_id")} i USING (product_id)
"""


# --------------------------------------------------------- repeat purchases

def run_repurchase_prediction(spark: SparkSession, base_dir: str, out_dir: str, k: int = 10) -> DataFrame:
    """Learn from shoppers whose latest order is known, score those whose latest order is not.

    Writes ``coefficients``, ``scaler``, ``scores`` and ``lists`` (the ``k`` best per
    shopper).  Empty if the known orders do not show both outcomes.
    """
    t = load_basket_tables(spark, base_dir)
    features = freeze(repurchase_features(t.prior, t.orders, product_reorder_rate(t.prior)), "repurchase_features")
    latest = t.orders.where(F.col("eval_set").isin("train", "test")).select("user_id", "eval_set").distinct()
    bought = ix.distinct_interactions(t.train, t.orders).withColumn("bought", F.lit(1))
    known = freeze(features.join(latest.where("eval_set = 'train'"), "user_id", "left_semi")
                   .join(bought, ["user_id", "product_id"], "left")
                   .withColumn("label", F.coalesce("bought", F.lit(0))).drop("bought"), "known_outcomes")
    open_pairs = features.join(latest.where("eval_set = 'test'"), "user_id", "left_semi")
    if known.select("label").distinct().count() < 2:
        scores = open_pairs.select("user_id", "product_id", F.lit(0.0).alias("score")).where(F.lit(False))
    else:
        scaler = fit_scaler(known, FEATURES)
        scaler.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/scaler")

        def scaled(df: DataFrame) -> DataFrame:
            return df.withColumns({c: (F.col(c) - scaler.means[c]) / scaler.stds[c] for c in FEATURES})

        model = bl.fit_balanced_rows(scaled(known).withColumn("_rows", F.lit(1)), FEATURES)
        model.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/coefficients")
        scores = scaled(open_pairs).select("user_id", "product_id", model.probability().alias("score"))
    scores.write.mode("overwrite").parquet(f"{out_dir}/scores")
    scores = read_written(spark, f"{out_dir}/scores", scores)
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id")
    (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
     .write.mode("overwrite").parquet(f"{out_dir}/lists"))
    return scores


def predict_repurchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_repurchase_prediction(spark, base_dir, fresh_work_dir(spark, "repurchases"))


# ------------------------------------------------------------ basket rules

def basket_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought together in one order, over history and latest orders."""
    w = Workload(spark, base_dir)
    return association_rules(ix.purchases(w.lines, w.tables.orders))


# -------------------------------------------------------------------- audit

def recommendation_bias_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, the popularity list and neighbour lists of all shoppers, side by side."""
    w = Workload(spark, base_dir)
    history = freeze(ix.distinct_interactions(w.tables.prior, w.tables.orders), "history")
    out = fresh_work_dir(spark, "neighbours")
    run_neighbour_evaluation(spark, base_dir, out)
    popular = bl.same_list_for_all(history.select("user_id").distinct(), _popularity_list(w), user="user_id",
                                   item="product_id")
    heads, rows = product_heads(history, w.tables.products), None
    for name, lists in (("purchases", history), ("popularity", popular), ("neighbours", spark.read.parquet(f"{out}/lists"))):
        one = audit_lists(lists, heads).select(F.lit(name).alias("source"), "*")
        rows = one if rows is None else rows.unionByName(one)
    return rows


RECOMMENDATION_BIAS_AUDIT_SQL = f"""
WITH {_O}, {_POP_LIST}, {NEIGHBOUR_LISTS_SQL},
hist AS (SELECT DISTINCT user_id, product_id FROM ({_HIST})),
head AS (SELECT product_id, ROW_NUMBER() OVER (ORDER BY n DESC, product_id) <= (SELECT COUNT(*) // 10 FROM pop) AS top FROM pop),
listed AS (SELECT 'purchases' AS source, user_id, product_id FROM hist
           UNION ALL SELECT 'popularity', u.user_id, lst.product_id FROM (SELECT DISTINCT user_id FROM hist) u, lst
           UNION ALL SELECT 'neighbours', user_id, product_id FROM lists),
d AS (SELECT source, AVG(n) AS mean_departments FROM (
        SELECT source, user_id, COUNT(DISTINCT department_id) AS n FROM listed LEFT JOIN products USING (product_id)
        GROUP BY ALL) GROUP BY source)
SELECT source, COUNT(DISTINCT user_id) AS users, COUNT(*) AS listings, COUNT(DISTINCT product_id) AS products,
       COUNT(DISTINCT product_id) / (SELECT COUNT(*) FROM pop) AS coverage, AVG(top::INT) AS head_share, ANY_VALUE(mean_departments) AS mean_departments
FROM listed JOIN head USING (product_id) JOIN d USING (source) GROUP BY source
"""
