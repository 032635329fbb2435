"""Request-side jobs: validation, cold-start report and batch answers.

The model is the fixed network over the purchase vocabularies (see
``standin_network``); a trained model can be passed to the stage functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import network as nw
from cartwise.operators import serving as sv
from cartwise.plans.context import Workload
from cartwise.plans.models import _O, _VOCAB, _logit_sql
from cartwise.session import freeze, fresh_work_dir


def request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return sv.request_validation(w.requests, w.user_vocab)


REQUEST_VALIDATION_SQL = f"""
WITH {_O}, {_VOCAB}, r AS (SELECT DISTINCT * FROM rec_requests),
c AS (SELECT r.user_id,
             CASE WHEN r.user_id IS NULL THEN 'null_user'
                  WHEN r.k IS NULL OR r.k < 1 OR r.k > 50 THEN 'bad_k'
                  WHEN r.user_id NOT IN (SELECT user_id FROM uv) THEN 'unknown_user'
                  ELSE 'ok' END AS outcome
      FROM r)
SELECT outcome, COUNT(*)::BIGINT AS requests, COUNT(DISTINCT user_id)::BIGINT AS users
FROM c GROUP BY outcome
"""


def cold_start_users(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return sv.cold_start_users(w.requests, w.user_vocab)


COLD_START_USERS_SQL = f"""
WITH {_O}, {_VOCAB}, r AS (SELECT DISTINCT * FROM rec_requests WHERE user_id IS NOT NULL)
SELECT user_id, COUNT(*)::BIGINT AS requests, MIN(requested_at) AS first_requested_at,
       MAX(requested_at) AS last_requested_at
FROM r WHERE user_id NOT IN (SELECT user_id FROM uv) GROUP BY user_id
"""


def recommend_for_users(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    w = Workload(spark, base_dir)
    model = nw.standin_network(w.user_vocab, w.item_vocab)
    return sv.recommend_for_users(model, w.requests, w.user_vocab, w.item_vocab, k)


RECOMMEND_FOR_USERS_SQL = f"""
WITH {_O}, {_VOCAB},
ru AS (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL),
ku AS (SELECT uv.user_id, uv.user_idx FROM uv JOIN ru USING (user_id)),
sc AS (SELECT ku.user_id, iv.item_idx, iv.product_id,
              {_logit_sql('ku.user_idx', 'iv.item_idx')} AS logit FROM ku, iv),
top AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY logit DESC, item_idx) AS rank
        FROM sc QUALIFY rank <= 10)
SELECT user_id, TRUE AS known, rank::INT AS rank, product_id, 1 / (1 + EXP(-logit)) AS score
FROM top
UNION ALL
SELECT user_id, FALSE, 0, NULL, NULL FROM ru WHERE user_id NOT IN (SELECT user_id FROM uv)
"""


def serve_requests(spark: SparkSession, requests: DataFrame, model: nw.NetworkModel,
                   user_vocab: DataFrame, item_vocab: DataFrame, out_dir: str) -> DataFrame:
    """Validate and answer a batch of requests; write rejects and dated answers.

    Writes ``rejected`` (request columns and a reason) and ``answers``
    partitioned by request date, each overwritten on a rerun.
    """
    distinct, hot = sv.prepare_requests(requests)
    classified = sv.classify_requests(distinct, user_vocab, hot_users=hot).transform(freeze)
    sv.rejected_requests(classified).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    answers = sv.answer_requests(model, classified, item_vocab, hot_users=hot)
    (answers.withColumn("request_date", F.to_date("requested_at"))
     .write.mode("overwrite").partitionBy("request_date").parquet(f"{out_dir}/answers"))
    return (spark.read.parquet(f"{out_dir}/answers")
            .select("request_id", "user_id", "rank", "product_id", "score"))


def serve_recommendations_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    model = nw.standin_network(w.user_vocab, w.item_vocab)
    out = fresh_work_dir(spark, "serve_batch")
    return serve_requests(spark, w.requests, model, w.user_vocab, w.item_vocab, out)


SERVE_RECOMMENDATIONS_BATCH_SQL = f"""
WITH {_O}, {_VOCAB}, r AS (SELECT DISTINCT * FROM rec_requests),
v AS (SELECT r.request_id, r.user_id, r.k, uv.user_idx FROM r JOIN uv USING (user_id)
      WHERE r.k BETWEEN 1 AND 50),
vu AS (SELECT DISTINCT user_id, user_idx FROM v),
sc AS (SELECT vu.user_id, iv.product_id,
              1 / (1 + EXP(-{_logit_sql('vu.user_idx', 'iv.item_idx')})) AS score FROM vu, iv),
rk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank
       FROM sc QUALIFY rank <= 50)
SELECT v.request_id, v.user_id, rk.rank::INT AS rank, rk.product_id, rk.score
FROM v JOIN rk USING (user_id) WHERE rk.rank <= v.k
"""
