"""Portable, seeded pseudo-random numbers as column expressions.

A draw is the first 60 bits of ``md5('<seed>:<purpose>:<key>:...')`` read as a
non-negative bigint.  It depends only on the seed, a purpose label and the
row's own keys, never on partitioning, task order or the cluster, so a
re-executed task reproduces the same draw.  Different purposes give
independent streams (sampling and splitting must not correlate).  The same
number is available in SQL engines that have ``md5``, which lets tests state
exact expectations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def hash_key(seed: int, purpose: str, *keys: Column | str) -> Column:
    parts = [F.lit(str(seed)), F.lit(purpose)]
    parts += [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    return F.concat_ws(":", *parts)


def hash60(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform integer in [0, 2**60) determined by seed, purpose and keys."""
    digest = F.md5(hash_key(seed, purpose, *keys))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def hash_below(n: Column, seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform integer in [0, n) for n >= 1 (modulo bias below 2**-40 for n < 2**20)."""
    return F.pmod(hash60(seed, purpose, *keys), n.cast("bigint"))


def hash60_sql(seed: int, purpose: str, *key_sql: str) -> str:
    """The same number as a DuckDB SQL expression over the given key expressions."""
    keys = ", ".join([f"'{seed}'", f"'{purpose}'"] + [f"CAST({k} AS VARCHAR)" for k in key_sql])
    return f"CAST(('0x' || substr(md5(concat_ws(':', {keys})), 1, 15)) AS BIGINT)"
