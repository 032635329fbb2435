"""Per-product purchase and repeat-purchase counts kept current as lines stream in.

History lines are read as a file stream; a stateful aggregation keeps one
small row per product in the state store, and each micro-batch overwrites a
snapshot table with the complete current counts.  Offsets and state live in
the checkpoint location, so a stopped query resumes where it stopped without
counting any line twice, whatever the micro-batch boundaries are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.plans.exploration import PRODUCT_REORDER_RATE_SQL
from cartwise.session import fresh_work_dir
from cartwise.sources import schemas
from cartwise.sources.tables import streamed_files


def lines_stream(spark: SparkSession, folder: str, file_glob: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.ORDER_LINES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def running_product_counts(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("total"),
                 F.sum(F.col("reordered").cast("bigint")).cast("bigint").alias("reorders")))


def run_stream_item_popularity(spark: SparkSession, folder: str, out_dir: str,
                               checkpoint_dir: str, file_glob: str = "order_products_prior.parquet",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the line files to completion and return the final per-product counts."""
    snapshot = f"{out_dir}/product_counts"

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot)

    counts = running_product_counts(lines_stream(spark, folder, file_glob, max_files_per_trigger))
    query = (counts.writeStream.outputMode("complete").foreachBatch(write_snapshot)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return (spark.read.parquet(snapshot)
            .withColumn("reorder_rate", F.col("reorders") / F.col("total")))


def stream_item_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    out = fresh_work_dir(spark, "stream_popularity")
    folder, file_glob = streamed_files(spark, base_dir, "order_products_prior")
    return run_stream_item_popularity(spark, folder, out, f"{out}/_checkpoint", file_glob)


STREAM_ITEM_POPULARITY_SQL = PRODUCT_REORDER_RATE_SQL
