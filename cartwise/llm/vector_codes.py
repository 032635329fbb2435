"""Compressing vectors to short codes: one codebook per part of the vector.

Components become integers, and every vector is cut into equal parts.  A part is
replaced by the number of its nearest codebook entry.  Codebooks start as parts
of the vectors with the smallest ids and are refined by a few rounds of k-means.

Distances come from value dictionaries.  Integers repeat a lot within one
dimension, so the squared differences of every distinct value to all entries are
tabulated once; a part's distances are then rows gathered from those tables and
added up.  All arithmetic is on integers, so results do not depend on how Spark
splits the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.text import read_table
from cartwise.session import freeze, ship_package

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
BLOCK_ROWS = 512  # a block's distances to all entries stay in the processor's cache


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``ints`` = floor(scale * component).

    Rows whose vector is null or holds a null or non-finite component drop.
    """
    infinite = F.lit(float("inf"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite))
    return (vectors.where(F.col("embedding").isNotNull() & whole)
            .select("vec_id", "label", F.transform(
                "embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("ints")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) != len(column) * width or (np.diff(column.offsets.to_numpy()) != width).any():
        raise ValueError(f"all vectors must have {width} components")
    return flat.reshape(len(column), width)


def nearest_entries(ints: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest codebook entry, ties to the lower number, and the squared distance."""
    tables, codes = [], []
    for values, entries in zip(ints.T, book.T):
        known, code = np.unique(values, return_inverse=True)
        tables.append((known[:, None] - entries[None]) ** 2)
        codes.append(code)
    if sum(int(t.max(initial=0)) for t in tables) < 2 ** 31:
        tables = [t.astype(np.int32) for t in tables]
    best, error = np.empty(len(ints), dtype=np.int64), np.empty(len(ints), dtype=np.int64)
    for at in range(0, len(ints), BLOCK_ROWS):
        block = slice(at, at + BLOCK_ROWS)
        distance = tables[0][codes[0][block]]
        for table, code in zip(tables[1:], codes[1:]):
            distance += table[code[block]]
        best[block] = distance.argmin(axis=1)
        error[block] = distance.min(axis=1)
    return best, error


def _refined(ints: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks moved to the mean, rounded down, of the parts nearest to each entry."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            for part, x in enumerate(np.split(_matrix(batch["ints"], parts * width), parts, axis=1)):
                near, _ = nearest_entries(x, books[part])
                np.add.at(sums[part], near, np.column_stack([x, np.ones(len(x), dtype=np.int64)]))
        part, entry = np.nonzero(sums[:, :, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), *map(pa.array, sums[part, entry].T)],
            ["part", "entry", *(f"s{i}" for i in range(width + 1))])

    columns = [f"s{i}" for i in range(width + 1)]
    totals = (ints.select("ints").mapInArrow(run, ", ".join(f"{c} bigint" for c in ["part", "entry", *columns]))
              .groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in columns]).collect())
    books = books.copy()
    for part, entry, *total, count in totals:  # at most parts * entries rows
        books[part, entry] = np.array(total, dtype=np.int64) // count
    return books


def fit_codebooks(ints: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array of shape (parts, entries, width), from ``integer_vectors``.

    Fewer vectors than ``entries`` give as many entries as there are vectors.
    Vectors that share an id start in the order of their components.
    """
    ship_package(ints.sparkSession)
    first = [r["ints"] for r in ints.orderBy(F.col("vec_id").asc_nulls_last(), "ints").limit(entries)
             .select("ints").collect()]
    if not first:
        return np.empty((parts, 0, 0), dtype=np.int64)
    if len(first[0]) % parts or not first[0]:
        raise ValueError(f"vectors of {len(first[0])} components cannot be cut into {parts} equal parts")
    books = np.stack(np.split(np.array(first, dtype=np.int64), parts, axis=1))
    for _ in range(rounds):
        books = _refined(ints, books)
    return books


def encode_vectors(ints: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits per part) and ``error`` (squared distance)."""
    ship_package(ints.sparkSession)
    parts, _, width = books.shape
    digits = np.array([f"{i:02x}" for i in range(256)], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["ints"], parts * width)
            code, error = np.full(len(x), "", dtype=object), np.zeros(len(x), dtype=np.int64)
            for values, book in zip(np.split(x, parts, axis=1), books):
                near, distance = nearest_entries(values, book)
                code += digits[near]
                error += distance
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(code, pa.string()),
                                              pa.array(error)], ["vec_id", "label", "code", "error"])

    kind = ints.schema["label"].dataType.simpleString()
    return ints.mapInArrow(run, f"vec_id bigint, label {kind}, code string, error bigint")


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks that decode them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; any of them may be
    null and rows may repeat.  All vectors that are kept must have the same number
    of components, a multiple of the number of parts.  Sums are exact while
    squared distances stay below 2**63.  An empty table gives an empty result.
    """
    ints = freeze(integer_vectors(vectors), "integer_vectors")
    books = fit_codebooks(ints)
    return encode_vectors(ints, books), books


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings as codes, with the error of each and of all vectors that share its label."""
    codes, books = compress_vectors(read_table(spark, folder, "embeddings"))
    codes = freeze(codes, "vector_codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
