"""Vector codes against plain k-means on whole arrays of integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cartwise.llm.vector_codes import compress_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, ints string, code int"


def vectors(n: int, width: int = 8) -> list:
    x = np.random.default_rng(3).normal(0, 0.2, (n, width)).round(2)
    return [(i * 7 % n, v.tolist(), None if i % 5 == 0 else i % 3, "x", 1) for i, v in enumerate(x)]


def plain_codes(rows: list, parts: int = 4) -> list:
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    ints = [[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in rows]
    rows = sorted(zip(rows, ints), key=lambda r: (r[0][0] is None, r[0][0] or 0, r[1]))
    codes, errors = [""] * len(rows), np.zeros(len(rows), dtype=np.int64)
    for x in np.split(np.array([r[1] for r in rows]), parts, axis=1):
        book = x[:256].copy()
        for step in range(5):
            distance = ((x[:, None] - book[None]) ** 2).sum(axis=2)
            near = distance.argmin(axis=1)
            if step < 4:
                for k in set(near.tolist()):
                    book[k] = x[near == k].sum(axis=0) // np.count_nonzero(near == k)
        codes = [c + f"{k:02x}" for c, k in zip(codes, near)]
        errors += distance.min(axis=1)
    return [(r[0][0], r[0][2], c, int(e)) for r, c, e in zip(rows, codes, errors)]


# Made up: unusable vectors, repeated rows, a null id and a large component.
ODD = [(1, None, 0, "x", 1), (2, [None] * 8, 0, "x", 1), (3, [math.nan] * 8, 0, "x", 1), (4, [math.inf] * 8, 0, "x", 1),
       (None, [0.5] * 8, None, None, None), (5, [-60.0, *[0.0] * 7], 1, "x", 1), *vectors(300)[:3]]


@pytest.mark.parametrize("rows", [vectors(900) + ODD, vectors(40), ODD])
def test_codes_match_plain_k_means(spark, rows):
    codes, _ = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = [(r.vec_id, r.label, r.code, r.error) for r in codes.collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, plain_codes(rows)))


def test_empty_table(spark):
    codes, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.size == 0


def test_vectors_that_cannot_be_cut_are_reported(spark):
    with pytest.raises(ValueError, match="3 components"):
        compress_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 0, "x", 1)], SCHEMA))
