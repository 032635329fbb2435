"""Purchase counts and vocabularies that grow by deliveries without renumbering.

Each delivery gives a new state folder, complete once its ``delivery`` table is
written, which comes last; the highest complete state counts.  A stop midway
leaves the state before it in use, and the next attempt takes a new folder.  A
delivery is recognised by a fingerprint that does not depend on the order of its
lines, and applied once.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators.interactions import fit_vocabulary
from cartwise.session import read_written
from cartwise.sources.pairs_io import read_vocabularies, write_vocabularies
from cartwise.sources.tables import path_exists

KEYS = {"user_id": "user", "product_id": "item"}


def fingerprint(purchases: DataFrame) -> str:
    """Equal for the same rows in any order: their number and two sums of row hashes."""
    row = purchases.agg(F.count(F.lit(1)), *[
        F.sum(F.xxhash64(F.lit(salt), "order_id", "user_id", "product_id").cast("decimal(38,0)")) for salt in (1, 2)]).first()
    return ":".join(str(v or 0) for v in row)


class InteractionStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _states(self) -> list[str]:
        """Folders of complete states, the latest last."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
        return [f"{self.root}/{n}" for n in names
                if re.match(r"state-\d{9}-", n) and path_exists(self.spark, f"{self.root}/{n}/delivery/_SUCCESS")]

    def deliveries(self) -> list[str]:
        """Fingerprints of the deliveries applied so far."""
        return [self.spark.read.parquet(f"{s}/delivery").first()["fingerprint"] for s in self._states()]

    def read(self) -> DataFrame:
        """(user_id, product_id, user_idx, item_idx, count, added) of the current state.

        ``added`` marks pairs that the first delivery did not have.
        """
        state = self._states()[-1]
        df = self.spark.read.parquet(f"{state}/counts")
        for (column, kind), vocab in zip(KEYS.items(), read_vocabularies(self.spark, state)):
            df = df.join(vocab.select(F.col("id").alias(column), F.col("idx").alias(f"{kind}_idx")), column)
        return df.select("user_id", "product_id", "user_idx", "item_idx", "count", "added")

    def apply(self, purchases: DataFrame) -> bool:
        """Add a delivery of (order_id, user_id, product_id) lines; False if it was applied before.

        Ids that are new get the next free indices in ascending order.
        """
        states, mark = self._states(), fingerprint(purchases)
        if mark in self.deliveries():
            return False
        counts = purchases.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("count"))
        counts = counts.withColumn("added", F.lit(bool(states)))
        if states:
            before = self.spark.read.parquet(f"{states[-1]}/counts")
            counts = before.unionByName(counts).groupBy("user_id", "product_id").agg(
                F.sum("count").alias("count"), F.bool_and("added").alias("added"))
        folder = f"{self.root}/state-{len(states) + 1:09d}-{uuid.uuid4().hex[:8]}"
        counts.write.parquet(f"{folder}/counts")
        # Ids are taken from the written counts, so that the delivery is not aggregated again for each vocabulary.
        counts = read_written(self.spark, f"{folder}/counts", counts)
        if states:
            vocabularies = []
            for column, vocab in zip(KEYS, read_vocabularies(self.spark, states[-1])):
                new = fit_vocabulary(counts.join(vocab.select(F.col("id").alias(column)), column, "left_anti"), column)
                vocabularies.append(vocab.unionByName(new.withColumn("idx", F.col("idx") + vocab.count())))
        else:
            vocabularies = [fit_vocabulary(counts, column) for column in KEYS]
        write_vocabularies(*vocabularies, folder)
        self.spark.createDataFrame([(mark,)], "fingerprint string").coalesce(1).write.parquet(f"{folder}/delivery")
        return True
