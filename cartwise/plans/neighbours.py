"""Jobs on product neighbours: similar products, and how well lists made from them predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import baselines as bl
from cartwise.operators import interactions as ix
from cartwise.operators import metrics as mt
from cartwise.operators.neighbours import neighbour_lists
from cartwise.operators.neighbours import similar_products as nearest_products
from cartwise.plans.context import Workload
from cartwise.plans.models import K, _popularity_list, metrics_sql, _O, _POP_LIST, _POP_RECS, _TRUTH
from cartwise.session import freeze, fresh_work_dir, read_written

MIN_SUPPORT = 5  # purchases that a shopper and a product need to count


def _supported_purchases(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) of the shoppers and products with enough purchases."""
    counts = ix.interaction_counts(lines, orders)
    return freeze(ix.min_support_filter(counts, MIN_SUPPORT, MIN_SUPPORT).select("user_id", "product_id"), "purchases")


def similar_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's ten nearest others over all purchases."""
    w = Workload(spark, base_dir)
    return nearest_products(_supported_purchases(w.lines, w.tables.orders))


def _similar_sql(name: str, lines: str) -> str:
    """CTEs ``<name>_cells`` (supported purchases) and ``<name>`` (their ten nearest products)."""
    return f"""
{name}_all AS (SELECT o.user_id, l.product_id, COUNT(*) AS n FROM ({lines}) l JOIN o USING (order_id)
               WHERE l.product_id IS NOT NULL GROUP BY ALL),
{name}_cells AS (SELECT user_id, product_id FROM {name}_all
                 WHERE user_id IN (SELECT user_id FROM {name}_all GROUP BY user_id HAVING SUM(n) >= {MIN_SUPPORT})
                   AND product_id IN (SELECT product_id FROM {name}_all GROUP BY product_id HAVING SUM(n) >= {MIN_SUPPORT})),
{name}_buyers AS (SELECT product_id, COUNT(*) AS n FROM {name}_cells GROUP BY product_id),
{name}_pairs AS (SELECT a.product_id AS a, b.product_id AS b, COUNT(*) AS c
                 FROM {name}_cells a JOIN {name}_cells b ON a.user_id = b.user_id AND a.product_id <> b.product_id
                 GROUP BY ALL),
{name} AS (SELECT a AS product_id, ROW_NUMBER() OVER (PARTITION BY a ORDER BY (c * c)::DOUBLE / y.n DESC, b)::INT AS rank,
                  b AS similar_product_id, c AS common_buyers, c / SQRT(x.n::DOUBLE * y.n) AS similarity
           FROM {name}_pairs JOIN {name}_buyers x ON x.product_id = a JOIN {name}_buyers y ON y.product_id = b
           QUALIFY rank <= 10)"""


SIMILAR_PRODUCTS_SQL = f"""
WITH {_O}, {_similar_sql("near", "SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train")}
SELECT * FROM near
"""


def run_neighbour_evaluation(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Learn neighbours on history and score their lists, and the popularity list, on the latest orders.

    Writes ``neighbours`` and ``lists``; returns one row per model.
    """
    w = Workload(spark, base_dir)
    history = _supported_purchases(w.tables.prior, w.tables.orders)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return read_written(spark, f"{out_dir}/{name}", df)

    neighbours = written(nearest_products(history), "neighbours")
    lists = written(neighbour_lists(history, neighbours, K), "lists")
    truth = freeze(w.latest().select("user_id", "product_id").distinct(), "truth")
    popular = bl.same_list_for_all(truth.select("user_id").distinct(), _popularity_list(w), user="user_id",
                                   item="product_id")
    rows = None
    for name, recs in (("neighbours", lists), ("popularity", popular)):
        one = mt.per_user_metrics(recs, truth, K).agg(
            F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"),
            *[F.avg(m).alias(m) for m in mt.METRICS]).select(F.lit(name).alias("model"), "*")
        rows = one if rows is None else rows.unionByName(one)
    return rows


def neighbour_holdout_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_neighbour_evaluation(spark, base_dir, fresh_work_dir(spark, "neighbours"))


_MEANS = ("COUNT(*) AS users, SUM(hits)::BIGINT AS hits, AVG(precision_at_k) AS precision_at_k, "
          "AVG(recall_at_k) AS recall_at_k, AVG(ndcg_at_k) AS ndcg_at_k, AVG(map_at_k) AS map_at_k")

# CTEs ending in ``lists``: each shopper's ten products by summed similarity, learned on history.
NEIGHBOUR_LISTS_SQL = f"""{_similar_sql("near", "SELECT * FROM order_products_prior")},
scores AS (SELECT c.user_id, near.similar_product_id AS product_id, ROUND(SUM(near.similarity), 9) AS score
           FROM near_cells c JOIN near USING (product_id) GROUP BY ALL),
lists AS (SELECT user_id, product_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank
          FROM scores WHERE score > 0 QUALIFY rank <= {K})"""

NEIGHBOUR_HOLDOUT_EVAL_SQL = f"""
WITH {_O}, {_POP_LIST}, {NEIGHBOUR_LISTS_SQL},
nm AS (WITH {metrics_sql("SELECT user_id, rank, product_id FROM lists", _TRUTH)} SELECT * FROM per_user),
pm AS (WITH {metrics_sql(_POP_RECS, _TRUTH)} SELECT * FROM per_user)
SELECT 'neighbours' AS model, {_MEANS} FROM nm UNION ALL SELECT 'popularity', {_MEANS} FROM pm
"""
