"""Shared derived tables for the jobs of one export folder.

Jobs read the raw export and derive the same intermediate tables (purchase
lines, interactions, vocabularies, labelled pairs).  ``Workload`` builds each
of them lazily, once per job, so one job never plans the same derivation
twice.  Vocabularies and pairs are written once to the shared checkpoint folder because
their numbering must not change if a stage is recomputed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import interactions as ix
from cartwise.operators.sampling import negative_sampling, sample_and_split
from cartwise.sources.tables import BasketTables, load_basket_tables, load_requests
from cartwise.session import checkpoint_root, freeze


class Workload:
    def __init__(self, spark: SparkSession, base_dir: str, n_negatives: int = 1, seed: int = 42):
        self.spark = spark
        self.base_dir = base_dir
        self.n_negatives = n_negatives
        self.seed = seed
        checkpoint_root(spark)

    @cached_property
    def tables(self) -> BasketTables:
        return load_basket_tables(self.spark, self.base_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return load_requests(self.spark, self.base_dir)

    @cached_property
    def lines(self) -> DataFrame:
        return ix.union_order_lines(self.tables.prior, self.tables.train)

    @cached_property
    def lines_with_user(self) -> DataFrame:
        return ix.order_lines_with_user(self.lines, self.tables.orders)

    @cached_property
    def interactions(self) -> DataFrame:
        """Distinct (user_id, product_id) over both line tables."""
        return ix.distinct_interactions(self.lines, self.tables.orders).transform(freeze)

    @cached_property
    def vocabularies(self) -> tuple[DataFrame, DataFrame]:
        return ix.fit_vocabularies(self.interactions)

    @property
    def user_vocab(self) -> DataFrame:
        return self.vocabularies[0]

    @property
    def item_vocab(self) -> DataFrame:
        return self.vocabularies[1]

    @cached_property
    def n_items(self) -> int:
        return self.item_vocab.count()

    @cached_property
    def written_positives(self) -> DataFrame:
        """``positives`` for jobs that read them more than once."""
        return self.positives.transform(freeze)

    @cached_property
    def positives(self) -> DataFrame:
        """(user_idx, item_idx, label=1) for every distinct purchase pair."""
        return ix.encode_pairs(self.interactions, self.user_vocab, self.item_vocab, label=1)

    def negatives(self, n_negatives: int | None = None, seed: int | None = None) -> DataFrame:
        n_neg = self.n_negatives if n_negatives is None else n_negatives
        return negative_sampling(self.written_positives.select("user_idx", "item_idx"), self.n_items,
                                 n_neg, self.seed if seed is None else seed)

    def labelled_pairs(self, n_negatives: int | None = None, seed: int | None = None
                       ) -> DataFrame:
        pairs = self.written_positives.unionByName(self.negatives(n_negatives, seed))
        return pairs.transform(freeze)

    @cached_property
    def pairs(self) -> DataFrame:
        return self.labelled_pairs()

    @cached_property
    def splits(self) -> DataFrame:
        """The default sample (20%) and 80/10/10 split of the labelled pairs."""
        return sample_and_split(self.pairs, 0.2, 0.1, 0.1, self.seed).transform(freeze)

    def history(self) -> DataFrame:
        """(order_id, user_id, product_id) of history lines with a known order and product."""
        return ix.purchases(self.tables.prior, self.tables.orders)

    def latest(self) -> DataFrame:
        """(order_id, user_id, product_id) of latest-order lines with a known order and product."""
        return ix.purchases(self.tables.train, self.tables.orders)

    def decode_items(self, df: DataFrame) -> DataFrame:
        items = self.item_vocab.select(F.col("idx").alias("item_idx"),
                                       F.col("id").alias("product_id"))
        return df.join(items, "item_idx")

    def decode_users(self, df: DataFrame) -> DataFrame:
        users = self.user_vocab.select(F.col("idx").alias("user_idx"),
                                       F.col("id").alias("user_id"))
        return df.join(users, "user_idx")
