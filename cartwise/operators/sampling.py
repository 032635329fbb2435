"""Seeded sampling: negatives, exact-size samples, splits and user draws.

Every random choice is keyed by the seed and the row's own keys (a hash of
(seed, purpose, keys) for rows, a generator seeded with (seed, user) for a
user's negatives), so results are the same under any partitioning and
survive task retries.

Negative sampling never forms the user x catalog product.  For a user with
sorted bought item indices ``p_0 < p_1 < ...`` the ``r``-th unbought item is
``r + #{j : p_j - j <= r}``; drawing ranks ``r`` in ``[0, C)`` with
``C = n_items - P`` and resolving them by binary search over ``p_j - j``
gives uniform draws over the candidates in ``O((P + draws) log P)`` per user.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.hashing import hash60
from cartwise.functions.ranking import hash_segments
from cartwise.session import freeze, ship_package

PAIR_COLUMNS = ["user_idx", "item_idx", "label"]


def _negatives_kernel(n_items: int, n_negatives: int, seed: int):
    """Per user: draw candidate ranks, then map rank r to item r + #{j : p_j - j <= r}.

    The generator is keyed by (seed, user), so a user's draws do not depend on
    which task or batch handles the user.
    """
    def kernel(batches):
        for pdf in batches:
            users, items = [], []
            for uid, bought in zip(pdf["user_idx"].to_numpy(), pdf["items"].to_numpy()):
                p = np.unique(np.asarray(bought, dtype=np.int64))
                c = n_items - len(p)
                d = n_negatives * len(p)
                if c <= 0 or d <= 0:
                    continue
                rng = np.random.default_rng([seed, int(uid)])
                if c >= d:
                    ranks = rng.choice(c, size=d, replace=False)
                else:
                    ranks = rng.integers(0, c, size=d)
                keys = p - np.arange(len(p), dtype=np.int64)
                items.append(ranks + np.searchsorted(keys, ranks, side="right"))
                users.append(np.full(d, uid, dtype=np.int64))
            if items:
                yield pd.DataFrame({"user_idx": np.concatenate(users),
                                    "item_idx": np.concatenate(items).astype(np.int64)})

    return kernel


def negative_sampling(positives: DataFrame, n_items: int, n_negatives: int = 1,
                      seed: int = 42) -> DataFrame:
    """``n_negatives * P`` label-0 pairs per user, uniform over unbought items.

    ``positives``: distinct (user_idx, item_idx) with item indices in
    ``[0, n_items)``.  Without replacement when there are at least as many
    candidates as draws, with replacement otherwise; a user who bought every
    item gets none.  One shuffle gathers each user's bought items (bounded by
    the catalog); one Arrow-batched NumPy pass draws and resolves the ranks.
    """
    spark = positives.sparkSession
    schema = "user_idx bigint, item_idx bigint, label int"
    if n_negatives <= 0:
        return spark.createDataFrame([], schema)
    ship_package(spark)
    per_user = (positives.groupBy("user_idx")
                .agg(F.collect_list(F.col("item_idx").cast("bigint")).alias("items")))
    drawn = per_user.mapInPandas(_negatives_kernel(n_items, n_negatives, seed),
                                 "user_idx bigint, item_idx bigint")
    return drawn.select("user_idx", "item_idx", F.lit(0).cast("int").alias("label"))


def with_occurrence(df: DataFrame, cols: list[str], seed: int, purpose: str) -> DataFrame:
    """Number repeated identical rows 0, 1, ... so that each is a row of its own, and draw its hash ``_h``.

    The rows are written once to the shared checkpoint folder: the exact-size cuts
    count rows per hash bucket and then select rows, and all passes then read the
    same table instead of repeating the shuffle and the hashes.
    """
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    numbered = counted.select(*cols, F.explode(F.sequence(F.lit(0), F.col("_n").cast("int") - 1)).alias("_occ"))
    return numbered.withColumn("_h", hash60(seed, purpose, *cols, "_occ")).transform(freeze)


def _sample_keyed(keyed: DataFrame, cols: list[str], frac: float) -> DataFrame:
    seg, _ = hash_segments(keyed, "_h", [*cols, "_occ"], lambda n: [round(frac * n)])
    return seg.where(F.col("_segment") == 0).drop("_h", "_segment")


def sample_fraction(pairs: DataFrame, frac: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ``round(frac * n)`` rows (half to even), without replacement."""
    if frac >= 1:
        return pairs
    cols = pairs.columns
    return _sample_keyed(with_occurrence(pairs, cols, seed, "sample"), cols, frac).select(*cols)


def check_split_fractions(val_frac: float, test_frac: float) -> None:
    for name, value in (("val_frac", val_frac), ("test_frac", test_frac)):
        if not (0 < value < 0.5):
            raise ValueError(f"{name} must lie in (0, 0.5), got {value}")


def _split_keyed(keyed: DataFrame, cols: list[str], val_frac: float, test_frac: float) -> DataFrame:
    def cuts(n: int) -> list[int]:
        n_test = int(math.floor(n * test_frac))
        n_val = int(math.floor(n * val_frac))
        return [n_test, n_test + n_val]

    seg, _ = hash_segments(keyed, "_h", [*cols, "_occ"], cuts)
    split = (F.when(F.col("_segment") == 0, "test").when(F.col("_segment") == 1, "val")
             .otherwise("train"))
    return seg.select(*cols, split.alias("split"))


def train_val_test_split(pairs: DataFrame, val_frac: float = 0.1, test_frac: float = 0.1,
                         seed: int = 42) -> DataFrame:
    """Add ``split``: the first floor(n*test) rows of a seeded permutation are
    'test', the next floor(n*val) 'val', the rest 'train'."""
    check_split_fractions(val_frac, test_frac)
    cols = pairs.columns
    return _split_keyed(with_occurrence(pairs, cols, seed, "split"), cols, val_frac, test_frac)


def sample_and_split(pairs: DataFrame, frac: float = 0.2, val_frac: float = 0.1,
                     test_frac: float = 0.1, seed: int = 42) -> DataFrame:
    """Exact seeded sample, then exact seeded split; the two draws are independent.

    Repeated rows are numbered once and keep their numbers through both steps.
    """
    check_split_fractions(val_frac, test_frac)
    cols = pairs.columns
    keyed = with_occurrence(pairs, cols, seed, "sample" if frac < 1 else "split")
    if frac < 1:
        sample = _sample_keyed(keyed, cols, frac)
        keyed = freeze(sample.withColumn("_h", hash60(seed, "split", *cols, "_occ")), "sample")
    return _split_keyed(keyed, cols, val_frac, test_frac)


def eval_user_sample(test_rows: DataFrame, max_users: int = 5000, seed: int = 42) -> DataFrame:
    """All test rows of up to ``max_users`` distinct users drawn without replacement.

    The draw is a top-``max_users`` by hash (a bounded distributed top-k), and
    the chosen users, at most ``max_users`` rows, are broadcast to the semi join.
    """
    if max_users <= 0:
        return test_rows
    users = test_rows.select("user_idx").distinct()
    chosen = (users.withColumn("_h", hash60(seed, "eval-users", "user_idx"))
              .orderBy("_h", "user_idx").limit(max_users).select("user_idx"))
    return test_rows.join(F.broadcast(chosen), "user_idx", "left_semi")
