"""Global positions in a total order without funnelling rows into one task.

``Window.orderBy`` without ``partitionBy`` moves every row to a single
partition.  The helpers here keep the work spread out:

* ``global_row_number`` range-partitions rows on the sort key, sorts inside
  each partition, writes the result once to the shared checkpoint folder, and turns
  per-partition row counts (one small row per partition) into offsets.
* ``hash_segments`` serves seeded sampling and splitting: rows are ordered by
  a uniform hash, so equal-width hash buckets are balanced.  Only the few
  buckets that straddle a cut are ranked, to find the row at the cut; all rows
  then get their segment by comparison with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.hashing import HASH_BITS
from cartwise.session import checkpoint_root, freeze

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_row_number(df: DataFrame, order: Sequence[Column | str], out: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order``.

    ``order`` must be a total order over the rows (break every tie), otherwise
    positions among tied rows are arbitrary.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    frozen = (df.repartitionByRange(n_parts, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .transform(freeze))
    counts = frozen.groupBy(F.shiftright("_mid", _PART_SHIFT).alias("_pid")).count()
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, so the ordered window and the
    # broadcast below stay small whatever the data size.
    offsets = counts.select("_pid", F.coalesce(F.sum("count").over(before), F.lit(0))
                            .alias("_offset"))
    ranked = frozen.join(F.broadcast(offsets),
                         F.shiftright(frozen["_mid"], _PART_SHIFT) == offsets["_pid"])
    local = F.col("_mid").bitwiseAND(F.lit((1 << _PART_SHIFT) - 1))
    return ranked.withColumn(out, (F.col("_offset") + local).cast("bigint")).drop(
        "_mid", "_pid", "_offset")


def hash_segments(df: DataFrame, hash_col: str, ties: Sequence[str], cuts_of_n,
                  bucket_bits: int = 16, out: str = "_segment") -> tuple[DataFrame, int]:
    """Split rows, ordered by ``(hash_col, *ties)``, at positions ``cuts_of_n(n)``.

    ``cuts_of_n`` receives the row count and returns non-decreasing cut
    positions; segment ``s`` holds positions ``[cut[s-1], cut[s])``.  Returns
    the frame with an integer ``out`` column and the row count.  ``df`` is read
    twice to find the cuts, so its rows should be written already.
    """
    bucket = F.shiftright(F.col(hash_col), HASH_BITS - bucket_bits)
    # At most 2**bucket_bits small rows reach the driver.
    counts = sorted((int(r[0]), int(r[1])) for r in df.groupBy(bucket.alias("_bucket")).count().collect())
    n = sum(c for _, c in counts)
    cuts = [int(c) for c in cuts_of_n(n)]

    places: dict[int, tuple[int, int]] = {}  # cut -> its bucket and 1-based place in there
    start = 0
    for b, count in counts:
        places |= {c: (b, c - start + 1) for c in cuts if start <= c < start + count}
        start += count
    order = [hash_col, *ties]
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    at_cut = {(r["_bucket"], r["_place"]): r for r in
              df.select(*order, bucket.alias("_bucket")).where(F.col("_bucket").isin([b for b, _ in places.values()]))
              .withColumn("_place", place).where(F.col("_place").isin([p for _, p in places.values()])).collect()
              } if places else {}

    def from_cut(cut: int) -> Column:
        if cut not in places:
            return F.lit(int(cut <= 0))
        row = at_cut[places[cut]]
        first = F.struct(*[F.lit(row[c]).cast(df.schema[c].dataType).alias(c) for c in order])
        own = F.col(hash_col)  # settles nearly every row alone, at a fraction of the time
        return ((own > row[hash_col]) | ((own == row[hash_col]) & (F.struct(*order) >= first))).cast("int")

    return df.withColumn(out, sum((from_cut(c) for c in cuts), F.lit(0))), n
