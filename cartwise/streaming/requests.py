"""Answering recommendation requests as they arrive, each request id exactly once.

Requests are read as a file stream in arrival order.  Each micro-batch
(``foreachBatch``) drops repeated deliveries inside the batch, then drops
request ids already handled by earlier batches by an anti join against the
``handled`` table.  That table is partitioned by request date and a repeated
delivery carries the same request time, so the anti join reads only the
dates present in the batch, however long the stream has run, and no
unbounded state is kept in the stream.

Every write of batch ``n`` goes to its own ``batch=n`` partition in overwrite
mode, and earlier-batch filters use ``batch < n``.  A batch replayed after a
stop therefore replaces its own partial output and never repeats or loses an
answer; the checkpoint location records which batches are committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.joins import hot_keys
from cartwise.operators import network as nw
from cartwise.operators import serving as sv
from cartwise.plans.context import Workload
from cartwise.plans.serving import SERVE_RECOMMENDATIONS_BATCH_SQL
from cartwise.session import fresh_work_dir
from cartwise.sources import schemas
from cartwise.sources.pairs_io import _require
from cartwise.sources.tables import streamed_files


def requests_stream(spark: SparkSession, folder: str, file_glob: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.REQUESTS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


HANDLED = "request_id bigint, request_date date, batch bigint"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        _require(spark, path)
        return True
    except FileNotFoundError:
        return False


def run_stream_recommend_requests(spark: SparkSession, folder: str, model: nw.NetworkModel,
                                  user_vocab: DataFrame, item_vocab: DataFrame, out_dir: str,
                                  checkpoint_dir: str, file_glob: str = "rec_requests.parquet",
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    handled_path = f"{out_dir}/handled"
    answers_path = f"{out_dir}/answers"
    rejected_path = f"{out_dir}/rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        received = (sv.distinct_requests(batch)
                    .withColumn("request_date", F.to_date("requested_at")).persist())
        fresh = received
        dates = [r[0] for r in fresh.select("request_date").distinct().collect()]
        if _exists(spark, handled_path) and dates:
            # With its schema declared, a folder that a stopped first write left empty is an empty table.
            earlier = (spark.read.schema(HANDLED).parquet(handled_path)
                       .where(F.col("request_date").isin(dates) & (F.col("batch") < batch_id))
                       .select("request_id"))
            fresh = fresh.join(earlier, "request_id", "left_anti")
        hot = hot_keys(fresh, "user_id")
        classified = sv.classify_requests(fresh.drop("request_date"), user_vocab,
                                          hot_users=hot).persist()
        part = f"batch={batch_id}"
        sv.rejected_requests(classified).write.mode("overwrite").parquet(f"{rejected_path}/{part}")
        sv.answer_requests(model, classified, item_vocab, hot_users=hot).drop("requested_at") \
            .write.mode("overwrite").parquet(f"{answers_path}/{part}")
        (classified.select("request_id", F.to_date("requested_at").alias("request_date"),
                           F.lit(batch_id).alias("batch"))
         .write.mode("overwrite").partitionBy("request_date", "batch")
         .option("partitionOverwriteMode", "dynamic").parquet(handled_path))
        classified.unpersist()
        received.unpersist()

    stream = requests_stream(spark, folder, file_glob, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not _exists(spark, answers_path):
        return spark.createDataFrame(
            [], "request_id bigint, user_id bigint, rank int, product_id bigint, score double")
    return spark.read.parquet(answers_path).select("request_id", "user_id", "rank", "product_id",
                                                   "score")


def stream_recommend_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    model = nw.standin_network(w.user_vocab, w.item_vocab)
    out = fresh_work_dir(spark, "stream_requests")
    folder, file_glob = streamed_files(spark, base_dir, "rec_requests")
    return run_stream_recommend_requests(spark, folder, model, w.user_vocab, w.item_vocab,
                                         out, f"{out}/_checkpoint", file_glob)


STREAM_RECOMMEND_REQUESTS_SQL = SERVE_RECOMMENDATIONS_BATCH_SQL
