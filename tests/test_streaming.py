"""Streaming jobs equal their batch forms whatever the batch boundaries, across restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq

from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwise.operators import network as nw
from cartwise.operators.profiling import product_reorder_rate
from cartwise.operators.serving import answer_requests, classify_requests, distinct_requests
from cartwise.plans.context import Workload
from cartwise.sources import schemas
from cartwise.sources.tables import read_table
from cartwise.streaming.popularity import run_stream_item_popularity, stream_item_popularity
from cartwise.streaming.requests import run_stream_recommend_requests, stream_recommend_requests


def _write_file(df, path):
    pq.write_table(df.toArrow(), path)


def _split_into_files(df, folder, name, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files whose names follow ``order_col`` order."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        chunk = ranked.where(F.col("_part") == p).drop("_part")
        _write_file(chunk, os.path.join(folder, f"{name}-{p:03d}.parquet"))


def test_stream_popularity_equals_batch_and_resumes(spark, sf0001):
    lines = read_table(spark, sf0001, "order_products_prior")
    folder = tempfile.mkdtemp(prefix="stream-lines-")
    staged = os.path.join(folder, "in")
    _split_into_files(lines.withColumn("_row", F.monotonically_increasing_id()), staged, "lines",
                      4, "_row")
    for path in os.listdir(staged):
        table = pq.read_table(os.path.join(staged, path)).drop(["_row"])
        pq.write_table(table, os.path.join(staged, path))
    out = os.path.join(folder, "out")
    ckpt = os.path.join(folder, "ckpt")
    late = os.path.join(folder, "late.parquet")
    os.rename(os.path.join(staged, "lines-004.parquet"), late)
    part = run_stream_item_popularity(spark, staged, out, ckpt, "lines-*", max_files_per_trigger=1)
    assert 0 < part.agg(F.sum("total")).first()[0] < lines.where("product_id is not null").count()
    os.rename(late, os.path.join(staged, "lines-004.parquet"))
    first = run_stream_item_popularity(spark, staged, out, ckpt, "lines-*",
                                       max_files_per_trigger=1)
    expected = sorted(map(tuple, product_reorder_rate(lines).collect()))
    assert sorted(map(tuple, first.select("product_id", "total", "reorders", "reorder_rate")
                      .collect())) == expected
    again = run_stream_item_popularity(spark, staged, out, ckpt, "lines-*",
                                       max_files_per_trigger=1)
    assert sorted(map(tuple, again.select("product_id", "total", "reorders", "reorder_rate")
                      .collect())) == expected


def test_stream_requests_answers_each_request_once(spark, sf0001):
    w = Workload(spark, sf0001)
    model = nw.standin_network(w.user_vocab, w.item_vocab)
    requests = w.requests
    folder = tempfile.mkdtemp(prefix="stream-requests-")
    staged = os.path.join(folder, "in")
    _split_into_files(requests, staged, "requests", 5, "received_at")
    # the same deliveries arriving again in a later file
    _write_file(requests.limit(40), os.path.join(staged, "requests-900.parquet"))
    out = os.path.join(folder, "out")
    got = run_stream_recommend_requests(spark, staged, model, w.user_vocab, w.item_vocab, out,
                                        os.path.join(folder, "ckpt"), "requests-*",
                                        max_files_per_trigger=2)
    classified = classify_requests(distinct_requests(requests), w.user_vocab)
    batch = answer_requests(model, classified, w.item_vocab).drop("requested_at")
    key = ["request_id", "rank"]
    assert got.count() == batch.count()
    assert got.groupBy(key).count().where("count > 1").count() == 0
    diff = got.select(*key, "product_id").exceptAll(batch.select(*key, "product_id"))
    assert diff.count() == 0


def test_streams_read_tables_of_several_files(spark):
    base = tempfile.mkdtemp(prefix="stream-folders-")
    for name, rows, schema in (
            ("basket_orders", [(1, 7, "prior", 1, 0, 8, None)], schemas.TABLES["basket_orders"]),
            ("order_products_prior", [(1, 10, 1, 0), (1, 11, 2, 1), (1, 10, 3, 1)], schemas.ORDER_LINES),
            ("order_products_train", [(1, 11, 1, 0)], schemas.ORDER_LINES),
            ("products", [(10, "a", 1, 1)], schemas.TABLES["products"]),
            ("aisles", [(1, "x")], schemas.TABLES["aisles"]),
            ("departments", [(1, "p")], schemas.TABLES["departments"]),
            ("rec_requests", [(n, 7, 1, "app", datetime(2026, 11, 1), datetime(2026, 11, 2)) for n in (1, 2)],
             schemas.REQUESTS)):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{base}/{name}.parquet")
    counts = stream_item_popularity(spark, base).orderBy("product_id").collect()
    assert [tuple(r) for r in counts] == [(10, 2, 1, 0.5), (11, 1, 1, 1.0)]
    answers = stream_recommend_requests(spark, base)
    assert {r.request_id for r in answers.collect()} == {1, 2}
