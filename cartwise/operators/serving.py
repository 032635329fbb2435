"""Answering top-K recommendation requests in batch.

Requests are validated before any scoring: a null user, a list length outside
1..50 (or null) and a user unknown to the model are rejected with a reason.
Each distinct requesting user is scored once, for the longest list any of
their requests asks for; the list is packed into one array row per user and
each request slices its own length from it.  One user may issue a large
share of all requests, so joins from requests to per-user tables send the
heavy users' rows through a broadcast of just their rows and shuffle the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.joins import hot_keys, skew_aware_join
from cartwise.operators import network as nw
from cartwise.session import freeze

MAX_K = 50


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Repeated deliveries are identical rows sharing a request_id; keep one."""
    return requests.dropDuplicates(["request_id"])


def classify_requests(requests: DataFrame, user_vocab: DataFrame, max_k: int = MAX_K,
                      hot_users: list | None = None) -> DataFrame:
    """Add ``user_idx`` (null if unknown) and ``outcome``: the first failing check, or 'ok'.

    ``hot_users`` are user ids found by ``hot_keys`` on the same requests.
    """
    vocab = user_vocab.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    known = skew_aware_join(requests, vocab, "user_id", "left", hot=hot_users)
    outcome = (F.when(F.col("user_id").isNull(), "null_user")
               .when(F.col("k").isNull() | (F.col("k") < 1) | (F.col("k") > max_k), "bad_k")
               .when(F.col("user_idx").isNull(), "unknown_user")
               .otherwise("ok"))
    return known.withColumn("outcome", outcome)


def request_validation(requests: DataFrame, user_vocab: DataFrame, max_k: int = MAX_K
                       ) -> DataFrame:
    """Requests and distinct users per validation outcome.

    Requests are first counted per (user, k valid?) with map-side partial
    aggregation, so the join to the vocabulary carries at most two rows per
    user however many requests one user sends.
    """
    k = F.col("k")
    per_user = (distinct_requests(requests)
                .groupBy("user_id", (k.isNotNull() & (k >= 1) & (k <= max_k)).alias("k_ok"))
                .agg(F.count(F.lit(1)).alias("n")))
    vocab = user_vocab.select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    outcome = (F.when(F.col("user_id").isNull(), "null_user")
               .when(~F.col("k_ok"), "bad_k")
               .when(F.col("known").isNull(), "unknown_user")
               .otherwise("ok"))
    return (per_user.join(vocab, "user_id", "left").withColumn("outcome", outcome)
            .groupBy("outcome").agg(F.sum("n").cast("bigint").alias("requests"),
                                    F.countDistinct("user_id").cast("bigint").alias("users")))


def prepare_requests(requests: DataFrame) -> tuple[DataFrame, list]:
    """Distinct requests written once, and the user ids holding a large share of them."""
    distinct = distinct_requests(requests).transform(freeze)
    return distinct, hot_keys(distinct, "user_id")


REJECT_REASONS = {"null_user": "null user", "bad_k": "k out of 1..50 or null",
                  "unknown_user": "unknown user"}


def rejected_requests(classified: DataFrame) -> DataFrame:
    reason = F.col("outcome")
    for key, text in REJECT_REASONS.items():
        reason = F.when(F.col("outcome") == key, F.lit(text)).otherwise(reason)
    return (classified.where(F.col("outcome") != "ok")
            .select("request_id", "user_id", "k", "channel", "requested_at", "received_at",
                    reason.alias("reason")))


def cold_start_users(requests: DataFrame, user_vocab: DataFrame) -> DataFrame:
    """Requesting users unknown to the vocabulary, with request count and time span.

    Requests are aggregated per user first, so the anti join sees one row per
    user however many requests a user makes.
    """
    per_user = (distinct_requests(requests).where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                                        F.min("requested_at").alias("first_requested_at"),
                                        F.max("requested_at").alias("last_requested_at")))
    return per_user.join(user_vocab.select(F.col("id").alias("user_id")), "user_id", "left_anti")


def user_lists(model: nw.NetworkModel, users: DataFrame, item_vocab: DataFrame, k: int,
               rank_by: str = "logit") -> DataFrame:
    """(user_idx, recs) with recs the ranked array of (rank, product_id, logit) structs."""
    top = nw.catalog_top_k(model, users, k, rank_by=rank_by)
    items = item_vocab.select(F.col("idx").alias("item_idx"), F.col("id").alias("product_id"))
    decoded = top.join(items, "item_idx")
    return decoded.groupBy("user_idx").agg(F.array_sort(F.collect_list(
        F.struct("rank", "product_id", "logit"))).alias("recs"))


def _sigmoid(c):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def recommend_for_users(model: nw.NetworkModel, user_ids: DataFrame, user_vocab: DataFrame,
                        item_vocab: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, known, rank, product_id, score) for raw user ids.

    Known users get their top min(k, n_items) products with probability scores;
    an unknown user gets one row with rank 0 and known = false.
    """
    vocab = user_vocab.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    users = user_ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    resolved = users.join(vocab, "user_id", "left")
    known = resolved.where(F.col("user_idx").isNotNull())
    lists = user_lists(model, known.select("user_idx"), item_vocab, k)
    answered = (known.join(lists, "user_idx").select("user_id", F.explode("recs").alias("r"))
                .select("user_id", F.lit(True).alias("known"), F.col("r.rank").alias("rank"),
                        F.col("r.product_id").alias("product_id"),
                        _sigmoid(F.col("r.logit")).alias("score")))
    unknown = resolved.where(F.col("user_idx").isNull()).select(
        "user_id", F.lit(False).alias("known"), F.lit(0).cast("int").alias("rank"),
        F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("double").alias("score"))
    return answered.unionByName(unknown)


def answer_requests(model: nw.NetworkModel, classified: DataFrame, item_vocab: DataFrame,
                    max_k: int = MAX_K, hot_users: list | None = None) -> DataFrame:
    """(request_id, user_id, rank, product_id, score, requested_at) for valid requests.

    Items are ranked by probability, ties by product id (item indices follow
    product ids, so the index order is the same).
    """
    valid = classified.where(F.col("outcome") == "ok")
    need = valid.groupBy("user_idx").agg(F.max("k").alias("_kmax"))
    kmax = need.agg(F.max("_kmax")).first()[0]
    if kmax is None:
        return valid.select("request_id", "user_id", F.lit(0).alias("rank"),
                            F.lit(None).cast("bigint").alias("product_id"),
                            F.lit(None).cast("double").alias("score"), "requested_at").where("false")
    # One row per requesting user; written once because both sides of the
    # skew-aware join read it.
    lists = user_lists(model, need.select("user_idx"), item_vocab, min(int(kmax), max_k),
                       rank_by="probability").transform(freeze)
    hot_idx = None
    if hot_users is not None:
        hot_idx = [r["user_idx"] for r in valid.where(F.col("user_id").isin(hot_users))
                   .select("user_idx").distinct().collect()] if hot_users else []
    joined = skew_aware_join(valid, lists, "user_idx", hot=hot_idx)
    picked = joined.select("request_id", "user_id", "requested_at",
                           F.explode(F.slice("recs", 1, F.col("k"))).alias("r"))
    return picked.select("request_id", "user_id", F.col("r.rank").cast("int").alias("rank"),
                         F.col("r.product_id").alias("product_id"),
                         _sigmoid(F.col("r.logit")).alias("score"), "requested_at")
