"""Quality selection by importance resampling over hashed n-grams.

Two generative models describe text as draws of hashed n-grams: one counts the
n-grams of documents labelled good (the target), the other those of all
documents (the raw text).  A document's log weight is the sum, over its
n-grams, of the log ratio of the two models.  Adding standard Gumbel noise and
taking the ``k`` largest draws ``k`` documents without replacement in
proportion to their weights.

Tokens are runs of letters and digits or runs of punctuation.  The n-grams are
single tokens and pairs of neighbours; a token that repeats the one before it
gives the same pair whatever the token is, so that repetition is a feature of
its own.

``k`` follows from the labels: it is the number of documents whose weight
reaches the level that ``target_share`` of the labelled good documents reach.
Half of these make the target model and the other half set the level, so that
it holds for documents which the model has not seen.
Counts cover every document; only the good examples of the target model are a
sample, of at most ``max_labelled`` labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.ranking import global_row_number
from cartwise.llm.text import read_table, runs, text_bytes, text_slices, unused_name
from cartwise.session import freeze, ship_package

BUCKETS = 10_000
MAX_LABELLED = 50_000
TARGET_SHARE = 0.998
SEED = 17

# 1 for letters, digits and all bytes of non-ASCII characters, 2 for punctuation, 0 for space.
_KIND = np.full(256, 2, dtype=np.uint8)
_KIND[:33] = 0
_KIND[127:] = 1
for _a, _b in ("09", "AZ", "az"):
    _KIND[ord(_a):ord(_b) + 1] = 1

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_REPEAT = np.uint64(0x94D049BB133111EB)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def ngram_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every n-gram of the texts."""
    data, offsets = text_bytes(texts)
    starts, ends, doc = runs(_KIND[data], offsets)
    if not len(starts):
        return np.empty(0, dtype=np.int64), doc
    # Polynomial hash of each token, weighted by the place of a byte within its token.
    lengths = ends - starts
    inside = np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
    place = inside - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, dtype=np.uint64))
    sums = np.add.reduceat((data[inside].astype(np.uint64) + np.uint64(1)) * powers[place],
                           np.r_[0, np.cumsum(lengths)[:-1]])
    token = _mixed(sums)
    follows = np.flatnonzero(doc[1:] == doc[:-1])
    left, right = token[follows], token[follows + 1]
    pair = np.where(left == right, _REPEAT, _mixed(left * _BASE + right))
    grams = np.r_[token, pair] % np.uint64(buckets)
    return grams.astype(np.int64), np.r_[doc, doc[follows + 1]]


def _ngram_counts(docs: DataFrame, good_ids: np.ndarray, buckets: int) -> DataFrame:
    """n-gram counts per bucket over all documents and over those with the given ids."""
    good = docs.sparkSession.sparkContext.broadcast(good_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(buckets, dtype=np.int64), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                gram, doc = ngram_buckets(part["text"], buckets)
                raw += np.bincount(gram, minlength=buckets)
                ids = part["doc_id"]
                is_good = (np.isin(np.asarray(pc.fill_null(ids, 0)), good.value)
                           & np.asarray(pc.is_valid(ids)))
                target += np.bincount(gram[is_good[doc]], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(raw),
                                          pa.array(target)], ["bucket", "raw", "target"])

    parts = docs.mapInArrow(run, "bucket bigint, raw bigint, target bigint")
    return parts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def _sets_level(seed: int) -> Column:
    """Whether a labelled document sets the level instead of making the target model."""
    return F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id").cast("bigint")), F.lit(2)) == 1


def fit_log_ratio(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS,
                  max_labelled: int = MAX_LABELLED, seed: int = SEED) -> np.ndarray:
    """Log ratio of target to raw probability for each bucket, with add-one smoothing.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good).  At most
    ``max_labelled`` labelled rows, drawn by a hash of their id, tell which
    documents are good.  Without good examples every ratio is zero.
    """
    ship_package(docs.sparkSession)
    sample = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "quality").limit(max_labelled))
    good = np.array([r[0] for r in sample.where("quality = 1").where(~_sets_level(seed))
                     .select("doc_id").collect()],
                    dtype=np.int64)
    counts = np.zeros((2, buckets))
    for r in _ngram_counts(_narrow(docs), good, buckets).collect():  # one small row per bucket
        counts[:, r["bucket"]] = r["target"], r["raw"]
    if not counts[0].sum():
        return np.zeros(buckets)
    target, raw = counts + 1.0
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def _narrow(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def log_weights(texts: pa.Array, log_ratio: np.ndarray) -> np.ndarray:
    """Summed log ratio of each text's n-grams; 0 for a text without any."""
    gram, doc = ngram_buckets(texts, len(log_ratio))
    return np.bincount(doc, weights=log_ratio[gram], minlength=len(texts)).astype(np.float64)


def _weighed(docs: DataFrame, log_ratio: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(log_weights(part["text"], log_ratio))],
                    ["doc_id", "log_weight"])

    return _narrow(docs).mapInArrow(run, "doc_id bigint, log_weight double")


def gumbel(seed: int, *keys: Column | str) -> Column:
    """Standard Gumbel noise fixed by the seed and the row's keys."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def _size_of_draw(scored: DataFrame, labels: DataFrame, target_share: float, seed: int) -> int:
    """How many documents reach the weight that ``target_share`` of held-out good ones reach."""
    good = labels.where("quality = 1").where(_sets_level(seed)).select(F.col("doc_id").alias("good_id")).distinct()
    level = (scored.join(good, F.col("doc_id") == F.col("good_id"))
             .agg(F.percentile_approx("log_weight", 1 - target_share, 10_000)).first()[0])
    return scored.count() if level is None else scored.where(F.col("log_weight") >= level).count()


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None,
             target_share: float = TARGET_SHARE, buckets: int = BUCKETS,
             max_labelled: int = MAX_LABELLED, seed: int = SEED
             ) -> tuple[DataFrame, tuple[np.ndarray, float]]:
    """Weigh every document and find where the ``k`` largest noisy weights end.

    Returns one row per document (``doc_id``, ``log_weight``, ``draw``,
    ``kept``), the log ratios and the smallest kept ``draw``.  ``draw`` is the weight plus
    Gumbel noise; rows that tie with the ``k``-th are kept, so repeated rows
    share their fate.  Null and empty texts weigh 0 and are drawn like others.
    With no good label every document is kept.
    """
    ratio = fit_log_ratio(docs, labels, buckets, max_labelled, seed)
    scored = freeze(_weighed(docs, ratio)
                    .withColumn("draw", F.col("log_weight") + gumbel(seed, "doc_id")), "weights")
    if k is None:
        k = _size_of_draw(scored, labels, target_share, seed)
    ranked = global_row_number(scored.select("draw"), [F.col("draw").desc()])
    last = ranked.where(F.col("rank") == k - 1).select("draw").first()
    least = last[0] if last else (float("-inf") if k > 0 else float("inf"))
    return scored.withColumn("kept", F.col("draw") >= F.lit(least)), (ratio, least)


def keep_resampled(docs: DataFrame, labels: DataFrame, seed: int = SEED, **options) -> DataFrame:
    """The rows of ``docs`` that ``resample`` keeps, with all their columns.

    Weights are computed anew while filtering, so texts are not shuffled.
    """
    _, (ratio, least) = resample(docs, labels, seed=seed, **options)
    noise, text = unused_name(docs, "noise"), unused_name(docs, "plain_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                draw = log_weights(part[text], ratio) + np.asarray(part[noise])
                yield part.select(names).filter(pa.array(draw >= least))

    names = docs.columns
    return (docs.withColumn(noise, gumbel(seed, F.col("doc_id").cast("bigint")))
            .withColumn(text, F.col("text").cast("string")).mapInArrow(run, docs.schema))


def importance_resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and verdict of the quality selection for every document."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))[0]
