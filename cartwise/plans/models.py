"""Recommender jobs: popularity, logistic propensity, the embedding network and metrics.

The network jobs here use the fixed two-dimensional network of
``standin_network`` so their results are reproducible to the last digit;
``train_mlp_recommender`` produces a learned model with the same interfaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import baselines as bl
from cartwise.operators import interactions as ix
from cartwise.operators import metrics as mt
from cartwise.operators import network as nw
from cartwise.plans.context import Workload
from cartwise.plans.interactions import pairs_with_features as _pairs_with_features
from cartwise.session import freeze, fresh_work_dir

K = 10

# ----------------------------------------------------------- reference SQL


def metrics_sql(recs: str, truth: str, k: int = K) -> str:
    """CTEs ending in ``per_user(user_id, hits, precision_at_k, recall_at_k, ndcg_at_k, map_at_k)``.

    ``recs`` yields (user_id, rank, product_id); ``truth`` yields (user_id, product_id).
    """
    return f"""
recs AS ({recs}),
truth AS (SELECT DISTINCT user_id, product_id FROM ({truth}) WHERE product_id IS NOT NULL),
nr AS (SELECT user_id, COUNT(*) AS n_rel FROM truth GROUP BY user_id),
hit AS (SELECT r.user_id, r.rank, r.product_id FROM recs r
        JOIN truth t ON r.user_id = t.user_id AND r.product_id = t.product_id
        WHERE r.rank BETWEEN 1 AND {k}),
hc AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY rank) AS cum FROM hit),
agg AS (SELECT user_id, COUNT(*) AS hits, COUNT(DISTINCT product_id) AS dhits,
               SUM(1.0 / LOG2(rank + 1)) AS dcg, SUM(cum::DOUBLE / rank) AS ap
        FROM hc GROUP BY user_id),
idcg AS (SELECT r AS m, SUM(1.0 / LOG2(r + 1)) OVER (ORDER BY r) AS idcg FROM range(1, {k} + 1) t(r)),
per_user AS (
  SELECT nr.user_id, COALESCE(agg.hits, 0)::BIGINT AS hits,
         COALESCE(agg.hits, 0)::DOUBLE / {k} AS precision_at_k,
         COALESCE(agg.dhits, 0)::DOUBLE / nr.n_rel AS recall_at_k,
         COALESCE(agg.dcg, 0) / idcg.idcg AS ndcg_at_k,
         COALESCE(agg.ap, 0) / LEAST(nr.n_rel, {k}) AS map_at_k
  FROM nr LEFT JOIN agg USING (user_id) JOIN idcg ON idcg.m = LEAST(nr.n_rel, {k}))"""


_O = "o AS (SELECT DISTINCT order_id, user_id FROM basket_orders)"
_HIST = ("SELECT o.user_id, l.product_id FROM order_products_prior l JOIN o USING (order_id) "
         "WHERE l.product_id IS NOT NULL")
_TRUTH = ("SELECT o.user_id, l.product_id FROM order_products_train l JOIN o USING (order_id) "
          "WHERE l.product_id IS NOT NULL")
_POP_LIST = f"""
pop AS (SELECT product_id, COUNT(DISTINCT user_id) AS n FROM ({_HIST}) GROUP BY product_id),
lst AS (SELECT product_id, ROW_NUMBER() OVER (ORDER BY n DESC, product_id) AS rank FROM pop
        QUALIFY rank <= {K}),
tu AS (SELECT DISTINCT user_id FROM ({_TRUTH}))"""
_POP_RECS = "SELECT tu.user_id, lst.rank, lst.product_id FROM tu, lst"

# Vocabularies over all purchase pairs and the fixed network's logit.
_VOCAB = """
ol AS (SELECT order_id, product_id FROM order_products_prior
       UNION ALL SELECT order_id, product_id FROM order_products_train),
pp AS (SELECT DISTINCT o.user_id, ol.product_id FROM ol JOIN o USING (order_id)
       WHERE ol.product_id IS NOT NULL),
uv AS (SELECT user_id, ROW_NUMBER() OVER (ORDER BY user_id) - 1 AS user_idx
       FROM (SELECT DISTINCT user_id FROM pp)),
iv AS (SELECT product_id, ROW_NUMBER() OVER (ORDER BY product_id) - 1 AS item_idx
       FROM (SELECT DISTINCT product_id FROM pp))"""


def _logit_sql(u: str, i: str, act: str = "relu") -> str:
    if act == "tanh":
        return f"(TANH(COS({u}) + COS({i})) + TANH(SIN({u}) + SIN({i})) - 1)"
    return f"(GREATEST(COS({u}) + COS({i}), 0) + GREATEST(SIN({u}) + SIN({i}), 0) - 1)"


_NET_TOPK = f"""
sc AS (SELECT uv.user_idx, iv.item_idx, {_logit_sql('uv.user_idx', 'iv.item_idx')} AS logit
       FROM uv, iv),
topk AS (SELECT user_idx, item_idx, logit,
                ROW_NUMBER() OVER (PARTITION BY user_idx ORDER BY logit DESC, item_idx) AS rank
         FROM sc QUALIFY rank <= {K})"""
_NET_RECS = ("SELECT uv.user_id, topk.rank, iv.product_id FROM topk JOIN uv USING (user_idx) "
             "JOIN iv USING (item_idx)")


# ------------------------------------------------------------- popularity

def _popularity_list(w: Workload, k: int = K) -> list:
    pairs = ix.distinct_interactions(w.tables.prior, w.tables.orders)
    pop = pairs.groupBy("product_id").agg(F.count("user_id").alias("n"))
    return bl.top_items(pop, k, item="product_id", score="n")


def _popularity_per_user(w: Workload, k: int = K) -> DataFrame:
    truth = w.latest().select("user_id", "product_id")
    users = truth.select("user_id").distinct()
    recs = bl.same_list_for_all(users, _popularity_list(w, k), user="user_id", item="product_id")
    return mt.per_user_metrics(recs, truth, k)


def popularity_holdout_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-10 by distinct history buyers, scored on each shopper's latest order."""
    per_user = _popularity_per_user(Workload(spark, base_dir))
    return per_user.agg(F.count(F.lit(1)).cast("bigint").alias("users"),
                        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"),
                        *[F.avg(m).alias(m) for m in mt.METRICS])


POPULARITY_HOLDOUT_EVAL_SQL = f"""
WITH {_O}, {_POP_LIST}, {metrics_sql(_POP_RECS, _TRUTH)}
SELECT COUNT(*)::BIGINT AS users, SUM(hits)::BIGINT AS hits, AVG(precision_at_k) AS precision_at_k,
       AVG(recall_at_k) AS recall_at_k, AVG(ndcg_at_k) AS ndcg_at_k, AVG(map_at_k) AS map_at_k
FROM per_user
"""


def precision_at_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return _popularity_per_user(Workload(spark, base_dir)).select("user_id", "precision_at_k")


def recall_at_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return _popularity_per_user(Workload(spark, base_dir)).select("user_id", "recall_at_k")


def ndcg_at_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return _popularity_per_user(Workload(spark, base_dir)).select("user_id", "ndcg_at_k")


def map_at_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_popularity_per_user(Workload(spark, base_dir))
            .select("user_id", F.col("map_at_k").alias("ap_at_k")))


def _per_user_sql(column: str, alias: str | None = None) -> str:
    return (f"WITH {_O}, {_POP_LIST}, {metrics_sql(_POP_RECS, _TRUTH)} "
            f"SELECT user_id, {column}{' AS ' + alias if alias else ''} FROM per_user")


PRECISION_AT_K_SQL = _per_user_sql("precision_at_k")
RECALL_AT_K_SQL = _per_user_sql("recall_at_k")
NDCG_AT_K_SQL = _per_user_sql("ndcg_at_k")
MAP_AT_K_SQL = _per_user_sql("map_at_k", "ap_at_k")


def ground_truth(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.ground_truth(Workload(spark, base_dir).latest())


GROUND_TRUTH_SQL = f"""
WITH {_O}
SELECT user_id, list_sort(list(DISTINCT product_id)) AS items,
       COUNT(DISTINCT product_id)::INT AS n_relevant
FROM ({_TRUTH}) GROUP BY user_id
"""


def item_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return bl.item_popularity(Workload(spark, base_dir).positives)


ITEM_POPULARITY_SQL = f"""
WITH {_O}, {_VOCAB}
SELECT iv.item_idx::BIGINT AS item_idx, COUNT(*)::BIGINT AS count
FROM pp JOIN iv USING (product_id) GROUP BY iv.item_idx
"""


def popularity_recommend(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    users = w.user_vocab.select(F.col("idx").alias("user_idx"))
    return bl.popularity_recommend(w.positives, users, K)


POPULARITY_RECOMMEND_SQL = f"""
WITH {_O}, {_VOCAB},
c AS (SELECT iv.item_idx, COUNT(*) AS n FROM pp JOIN iv USING (product_id) GROUP BY iv.item_idx),
lst AS (SELECT item_idx, n, ROW_NUMBER() OVER (ORDER BY n DESC, item_idx) AS rank FROM c
        QUALIFY rank <= {K})
SELECT uv.user_idx::BIGINT AS user_idx, lst.rank::INT AS rank, lst.item_idx::BIGINT AS item_idx,
       lst.n::DOUBLE AS score
FROM uv, lst
"""


# --------------------------------------------------------------- logistic

def _logistic(spark: SparkSession, base_dir: str):
    pwf = _pairs_with_features(spark, base_dir).transform(freeze)
    return bl.fit_logistic(pwf), pwf


def logreg_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    model, _ = _logistic(spark, base_dir)
    return model.to_frame(spark)


def logreg_recommend(spark: SparkSession, base_dir: str) -> DataFrame:
    model, pwf = _logistic(spark, base_dir)
    return bl.logistic_recommend(model, pwf, K)


# ---------------------------------------------------------------- network

def _standin(w: Workload, activation: str = "relu") -> nw.NetworkModel:
    return nw.standin_network(w.user_vocab, w.item_vocab, activation)


def mlp_score_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return nw.score_pairs(_standin(w), w.positives.select("user_idx", "item_idx"))


MLP_SCORE_PAIRS_SQL = f"""
WITH {_O}, {_VOCAB}
SELECT uv.user_idx::BIGINT AS user_idx, iv.item_idx::BIGINT AS item_idx,
       {_logit_sql('uv.user_idx', 'iv.item_idx')} AS logit
FROM pp JOIN uv USING (user_id) JOIN iv USING (product_id)
"""


def bce_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    scored = nw.score_pairs(_standin(w), w.positives)
    return nw.bce_loss(scored, [1.0, 3.0])


BCE_LOSS_SQL = f"""
WITH {_O}, {_VOCAB},
s AS (SELECT {_logit_sql('uv.user_idx', 'iv.item_idx')} AS z
      FROM pp JOIN uv USING (user_id) JOIN iv USING (product_id))
SELECT w.pos_weight, COUNT(*)::BIGINT AS rows, AVG(w.pos_weight * LN(1 + EXP(-s.z))) AS loss
FROM s, (SELECT 1.0::DOUBLE AS pos_weight UNION ALL SELECT 3.0::DOUBLE) w
GROUP BY w.pos_weight
"""


def mlp_catalog_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    users = w.user_vocab.select(F.col("idx").alias("user_idx"))
    return nw.catalog_top_k(_standin(w), users, K).select("user_idx", "rank", "item_idx", "logit")


MLP_CATALOG_TOPK_SQL = f"""
WITH {_O}, {_VOCAB}, {_NET_TOPK}
SELECT user_idx::BIGINT AS user_idx, rank::INT AS rank, item_idx::BIGINT AS item_idx, logit FROM topk
"""


def _network_recs_raw(w: Workload) -> DataFrame:
    users = w.user_vocab.select(F.col("idx").alias("user_idx"))
    top = nw.catalog_top_k(_standin(w), users, K)
    return w.decode_users(w.decode_items(top)).select("user_id", "rank", "product_id")


def ranking_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean metrics of the network's lists, matched to ground-truth users by key."""
    w = Workload(spark, base_dir)
    return mt.ranking_metrics(_network_recs_raw(w), w.latest().select("user_id", "product_id"), K)


RANKING_METRICS_SQL = f"""
WITH {_O}, {_VOCAB}, {_NET_TOPK}, {metrics_sql(_NET_RECS, _TRUTH)}
SELECT COUNT(*)::BIGINT AS users, AVG(precision_at_k) AS precision_at_k,
       AVG(recall_at_k) AS recall_at_k, AVG(ndcg_at_k) AS ndcg_at_k, AVG(map_at_k) AS map_at_k
FROM per_user
"""


def model_comparison(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Popularity list and network on the same ground-truth users; JSON keyed by model."""
    w = Workload(spark, base_dir)
    truth = w.latest().select("user_id", "product_id")
    users = truth.select("user_id").distinct()
    pop = bl.same_list_for_all(users, _popularity_list(w), user="user_id", item="product_id")
    rows = []
    for name, recs in (("popularity", pop), ("network", _network_recs_raw(w))):
        m = mt.ranking_metrics(recs, truth, K)
        rows.append(m.select(F.lit(name).alias("model"), F.lit(K).cast("int").alias("top_k"),
                             F.col("users").alias("test_users"), *mt.METRICS))
    result = rows[0].unionByName(rows[1])
    out_dir = out_dir or fresh_work_dir(spark, "model_comparison")
    figures = [c for c in result.columns if c != "model"]
    # One row per model, so one small object: {"popularity": {...}, "network": {...}}.
    entries = F.collect_list(F.struct("model", F.struct(*figures)))
    result.agg(F.to_json(F.map_from_entries(entries)).alias("value")) \
        .write.mode("overwrite").text(f"{out_dir}/comparison_json")
    kinds = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in result.schema if f.name != "model")
    saved = spark.read.text(f"{out_dir}/comparison_json").select(
        F.explode(F.from_json("value", f"map<string, struct<{kinds}>>")).alias("model", "figures"))
    return saved.select("model", "figures.*")


MODEL_COMPARISON_SQL = f"""
WITH {_O}, {_POP_LIST}, {_VOCAB}, {_NET_TOPK},
pm AS (WITH {metrics_sql(_POP_RECS, _TRUTH)} SELECT * FROM per_user),
nm AS (WITH {metrics_sql(_NET_RECS, _TRUTH)} SELECT * FROM per_user)
SELECT 'popularity' AS model, {K}::INT AS top_k, COUNT(*)::BIGINT AS test_users,
       AVG(precision_at_k) AS precision_at_k, AVG(recall_at_k) AS recall_at_k,
       AVG(ndcg_at_k) AS ndcg_at_k, AVG(map_at_k) AS map_at_k FROM pm
UNION ALL
SELECT 'network', {K}::INT, COUNT(*)::BIGINT, AVG(precision_at_k), AVG(recall_at_k),
       AVG(ndcg_at_k), AVG(map_at_k) FROM nm
"""


def model_io(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the tanh network and reload it; both copies score every positive pair."""
    w = Workload(spark, base_dir)
    model = _standin(w, "tanh")
    path = fresh_work_dir(spark, "model")
    nw.save_model(model, path)
    loaded = nw.load_model(spark, path)
    if loaded.architecture() != model.architecture():
        raise AssertionError("architecture changed in the round trip")
    pairs = w.positives.select("user_idx", "item_idx")
    before = nw.score_pairs(model, pairs).withColumnRenamed("logit", "logit_before")
    after = nw.score_pairs(loaded, pairs).withColumnRenamed("logit", "logit_after")
    return before.join(after, ["user_idx", "item_idx"]).select(
        "user_idx", "item_idx", "logit_before", "logit_after")


MODEL_IO_SQL = f"""
WITH {_O}, {_VOCAB}
SELECT uv.user_idx::BIGINT AS user_idx, iv.item_idx::BIGINT AS item_idx,
       {_logit_sql('uv.user_idx', 'iv.item_idx', 'tanh')} AS logit_before,
       {_logit_sql('uv.user_idx', 'iv.item_idx', 'tanh')} AS logit_after
FROM pp JOIN uv USING (user_id) JOIN iv USING (product_id)
"""
