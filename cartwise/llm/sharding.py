"""A uniform random shuffle of rows into shards whose sizes are exact.

Drawing a shard for every row on its own would leave shard sizes to chance.
Here the table's partitions first learn how many of their rows go to each
shard: the matrix of these counts is drawn from the multivariate
hypergeometric distribution, which is how a uniform permutation of all rows
spreads them.  Each partition then permutes its own rows and deals them out by
its row of the matrix, rows are exchanged once, and each shard permutes what
it received.  Every order of all rows is equally likely, and no step needs
more than a partition's row numbers at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.text import read_table, unused_name
from cartwise.session import freeze, ship_package

SHARDS = 8
SEED = 31
#: Rows that a shard permutes in one task; larger shards are permuted in several ranges.
RANGE_ROWS = 50_000
#: The same for the bytes of text in its rows.
RANGE_BYTES = 128 << 20

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def shard_sizes(n_rows: int, shards: int) -> np.ndarray:
    """Sizes that differ by one at most."""
    return np.array([n_rows // shards + (s < n_rows % shards) for s in range(shards)], dtype=np.int64)


def draw_good(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good: the hypergeometric law for any numbers.

    NumPy's own draw ends at a billion rows.  Here the probabilities around the
    most likely count follow from each other by ratios; those left out, over 40
    standard deviations away, are below what a float can add.
    """
    low, high = max(0, n - bad), min(n, good)
    share = good / max(1, good + bad)
    reach = 40 * int(np.sqrt(n * share * (1 - share)) + 2)
    low, high = max(low, int(n * share) - reach), min(high, int(n * share) + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(n - k) - np.log(k + 1) - np.log(bad - n + k + 1)
    logs = np.r_[0.0, np.cumsum(steps)]
    summed = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(summed, rng.random() * summed[-1], side="right"))


def communication_matrix(rows_of: dict[int, int], shards: int, seed: int) -> dict[int, np.ndarray]:
    """For each partition, how many of its rows each shard gets (one small row per partition)."""
    left = shard_sizes(sum(rows_of.values()), shards)
    matrix = {}
    for part in sorted(rows_of):
        rng = np.random.default_rng([seed, part])
        counts, want, rest = np.zeros(shards, dtype=np.int64), rows_of[part], int(left.sum())
        for s in range(shards):
            rest -= int(left[s])
            counts[s] = draw_good(rng, int(left[s]), rest, want)
            want -= int(counts[s])
        left = left - counts
        matrix[part] = counts
    return matrix


def _deal(seed: int):
    """A column function from row number and its partition's counts to the shard, in permuted order."""
    dealt: dict[int, np.ndarray] = {}

    def shards_of(part: int, counts: np.ndarray) -> np.ndarray:
        if part not in dealt:
            dealt.clear()  # rows of a partition mostly come together
            labels = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            dealt[part] = np.random.default_rng([seed, part, 1]).permutation(labels)
        return dealt[part]

    @F.pandas_udf("int")
    def deal(row: pd.Series, counts: pd.Series) -> pd.Series:
        numbers = row.to_numpy(dtype=np.int64)
        parts, places = numbers >> _ROW_BITS, numbers & ((1 << _ROW_BITS) - 1)
        out = np.empty(len(numbers), dtype=np.int32)
        for part in np.unique(parts):
            own = parts == part
            out[own] = shards_of(int(part), counts.iloc[int(np.argmax(own))])[places[own]]
        return pd.Series(out)

    return deal


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED,
                        range_rows: int = RANGE_ROWS) -> DataFrame:
    """All rows of ``docs`` with ``shard`` (from 0) and ``slot`` (place in the shard, from 0).

    Shard sizes differ by one at most and slots leave no gaps.  The input is
    written once to the shared checkpoint folder, which fixes its partitions
    and the order in them, so a task that runs again deals its rows the same way.
    Nulls, repeated rows and any columns are fine, but for columns named
    ``shard`` or ``slot``, which are replaced.
    """
    ship_package(docs.sparkSession)
    row, span, draw, start, part, counts = (unused_name(docs, n) for n in (
        "row_no", "range_no", "draw", "start", "part_no", "shard_counts"))
    docs = docs.drop("shard", "slot")
    kept = freeze(docs.withColumn(row, F.monotonically_increasing_id()), "shard_input")
    kept = kept.withColumn(part, F.shiftright(row, _ROW_BITS))
    texts = [F.coalesce(F.octet_length(f"`{f.name}`"), F.lit(0)).cast("bigint")
             for f in docs.schema if f.dataType.typeName() in ("string", "binary")]
    found = kept.groupBy(part).agg(F.count(F.lit(1)), F.sum(sum(texts, F.lit(0)))).collect()
    rows_of, n_bytes = {r[0]: r[1] for r in found}, sum(r[2] for r in found)
    matrix = [(p, c.tolist()) for p, c in communication_matrix(rows_of, shards, seed).items()]
    # Written, so that the planner knows its size: one short row for each partition.
    table = freeze(docs.sparkSession.createDataFrame(matrix, f"{part} bigint, {counts} array<bigint>"), "matrix")

    # Within a shard, rows are ordered by a random number.  Equal ranges of it are sorted apart.
    ranges = max(1, -(-sum(rows_of.values()) // (shards * range_rows)), -(-n_bytes // (shards * RANGE_BYTES)))
    dealt = (kept.join(table, part).withColumn("shard", _deal(seed)(row, counts)).drop(part, counts)
             .withColumn(draw, F.shiftrightunsigned(F.xxhash64(F.lit(seed), row), 33))
             .withColumn(span, F.shiftright(F.col(draw) * ranges, 31)))
    before = Window.partitionBy("shard").orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", span).count()
              .select("shard", span, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(start)))
    place = F.row_number().over(Window.partitionBy("shard", span).orderBy(draw, row))
    return (dealt.withColumn("slot", place.cast("bigint") - 1).join(starts, ["shard", span])
            .select(*[F.col(f"`{c}`") for c in docs.columns], "shard",
                    (F.col("slot") + F.col(start)).alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, with size and checksum of the text that went there."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_into_shards(read_table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
