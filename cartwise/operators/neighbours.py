"""Product neighbours: which products the same shoppers buy, and lists made from them.

The number of common buyers of two products is a cell of the product of the
user-item matrix with itself.  Products are dealt into blocks of bounded size, and
each task counts one block against another, so that its counts fit in memory
however many shoppers there are.  It hands on the closest products only: pairs
are never written or shuffled, and a purchase is sent once per block of products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.interactions import fit_vocabulary
from cartwise.operators.network import BROADCAST_LIMIT_BYTES
from cartwise.session import freeze, ship_package

NEIGHBOURS = 10
#: Products of a block; a task holds a count for each two products of its two blocks.
BLOCK_PRODUCTS = 4096
#: Pairs that are counted together.
UNIT_PAIRS = 1 << 20
#: Purchases that one task turns into scores, and bytes of a neighbour in memory.
TASK_PURCHASES, NEIGHBOUR_BYTES = 250_000, 24

#: Purchases of many shoppers from two blocks: how many each shopper has of either, and their places in the block.
PACKED = pa.schema([("left_block", pa.int32()), ("right_block", pa.int32()),
                    *((f"{side}_{what}", pa.binary()) for what in ("sizes", "places") for side in ("left", "right"))])


def _deal_purchases(blocks: int):
    """Pack shoppers' ``items`` for each two blocks; item ``i`` is in block ``i % blocks`` at place ``i // blocks``."""
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, lengths = batch["items"].flatten().to_numpy(), batch["items"].value_lengths().to_numpy()
            shopper, block = np.repeat(np.arange(len(lengths)), lengths), items % blocks
            sizes, places = [], []
            for b in range(blocks):
                own = block == b
                sizes.append(np.bincount(shopper[own], minlength=len(lengths)).astype(np.uint16))
                places.append((items[own] // blocks).astype(np.uint16).tobytes())
            rows = []
            for a in range(blocks):
                for b in range(a, blocks):
                    some = (sizes[a] > 0) | (sizes[b] > 0)
                    if some.any():
                        rows.append((a, b, sizes[a][some].tobytes(), sizes[b][some].tobytes(), places[a], places[b]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PACKED)], schema=PACKED)

    return kernel


def _add_pairs(counts: np.ndarray, sizes: list[np.ndarray], places: list[np.ndarray], unit_pairs: int) -> None:
    """Count each shopper's left places against the right ones, about ``unit_pairs`` pairs at a time."""
    width = np.repeat(sizes[1], sizes[0])
    begin = np.repeat(np.cumsum(sizes[1]) - sizes[1], sizes[0])
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(width) // unit_pairs)) + 1).tolist(), len(width)]
    for s, e in zip(cuts, cuts[1:]):
        w = width[s:e]
        right = np.arange(w.sum()) + np.repeat(begin[s:e] - np.cumsum(w) + w, w)
        np.add.at(counts.reshape(-1), np.repeat(places[0][s:e] * counts.shape[1], w) + places[1][right], 1)


def _closest(counts: np.ndarray, buyers: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` largest ``count**2 / buyers``, exact ties to the smaller column."""
    found = [np.empty((2, 0), np.int64)]
    step = max(1, UNIT_PAIRS // counts.shape[1])
    for at in range(0, len(counts), step):
        part = counts[at:at + step].astype(np.int64)
        value = part * part / np.maximum(buyers, 1)
        least = np.partition(value, -k, axis=1)[:, -k, None] if k < value.shape[1] else 0.0
        # Rounding may have moved a value across the limit, so those next to it are compared exactly too.
        row, column = np.nonzero((part > 0) & (value >= least * (1 - 1e-12)))
        top, keys = part[row, column] ** 2, []
        for _ in range(3):
            whole, rest = np.divmod(top, buyers[column])
            keys.append(-whole)
            top = rest << 31
        order = np.lexsort((column, *keys[::-1], row))
        row, column = row[order], column[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(np.stack([at + row[first], column[first]]))
    return tuple(np.concatenate(found, axis=1))


def _count_blocks(blocks: int, products: int, k: int, unit_pairs: int):
    def kernel(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = [part.as_py() for part in key]
        lengths = [len(range(block, products, blocks)) for block in pair]
        counts, buyers = np.zeros(lengths, np.int32), [np.zeros(n, np.int64) for n in lengths]
        for batch in batches:
            for row in batch.to_pylist():
                sizes, places = ([np.frombuffer(row[f"{side}_{what}"], np.uint16).astype(np.int64)
                                  for side in ("left", "right")] for what in ("sizes", "places"))
                for total, own in zip(buyers, places):
                    total += np.bincount(own, minlength=len(total))
                _add_pairs(counts, sizes, places, unit_pairs)
        if pair[0] == pair[1]:
            np.fill_diagonal(counts, 0)
        for own, other in ((0, 1), (1, 0))[:len(set(pair))]:
            grid = counts if own == 0 else counts.T
            row, column = _closest(grid, buyers[other], k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.astype(np.int64)) for a in (row * blocks + pair[own], column * blocks + pair[other],
                                                        grid[row, column], buyers[own][row], buyers[other][column])],
                ["item", "other", "common_buyers", "buyers", "other_buyers"])

    return kernel


def _exact_ratio(top: Column, bottom: Column) -> list[Column]:
    """Keys that sort like top / bottom without rounding, for ``bottom`` below 2**31.

    The whole part and 62 binary digits of the fraction: two different fractions
    with such denominators cannot agree in all of them.
    """
    keys = []
    for _ in range(3):
        keys.append(F.call_function("div", top, bottom))
        top = F.shiftleft(F.pmod(top, bottom), 31)
    return keys


def similar_products(purchases: DataFrame, k: int = NEIGHBOURS, unit_pairs: int = UNIT_PAIRS,
                     block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Each product's ``k`` nearest others by cosine similarity of their buyers.

    ``purchases`` holds distinct (user_id, product_id) rows.  Returns (product_id,
    rank, similar_product_id, common_buyers, similarity).  Ties are exact ones and go
    to the smaller id; products without common buyers are absent.
    """
    ship_package(purchases.sparkSession)
    numbers = freeze(fit_vocabulary(purchases, "product_id"), "products")  # ascending, so ties by number are ties by id
    products = numbers.count()
    blocks = max(1, -(-products // block_products))
    lists = (purchases.join(numbers.withColumnRenamed("id", "product_id"), "product_id")
             .groupBy("user_id").agg(F.collect_list("idx").alias("items")))
    pair = ["left_block", "right_block"]
    packed = lists.select("items").mapInArrow(
        _deal_purchases(blocks), "left_block int, right_block int, left_sizes binary, right_sizes binary, "
                                 "left_places binary, right_places binary")
    found = (packed.repartition(blocks * (blocks + 1), *pair).groupBy(*pair)
             .applyInArrow(_count_blocks(blocks, products, k, unit_pairs),
                           "item bigint, other bigint, common_buyers bigint, buyers bigint, other_buyers bigint"))
    common, n = F.col("common_buyers"), F.col("other_buyers")
    closest = Window.partitionBy("item").orderBy(*[key.desc() for key in _exact_ratio(common * common, n)], "other")
    ids = [numbers.select(F.col("idx").alias(c), F.col("id").alias(name))
           for c, name in (("item", "product_id"), ("other", "similar_product_id"))]
    return (found.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k)
            .join(ids[0], "item").join(ids[1], "other")
            .select("product_id", "rank", "similar_product_id", "common_buyers",
                    (common / F.sqrt(F.col("buyers").cast("double") * n)).alias("similarity")))


def neighbour_lists(purchases: DataFrame, neighbours: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, product_id, score): products that the neighbours of a shopper's purchases suggest.

    A product's score is the sum of its similarities to the shopper's products that
    list it.  Neighbours are packed into one row per product and brought to the
    purchases, which are dealt out by shopper beforehand: scores, many times the
    purchases, are summed and ranked where they arise.
    """
    packed = freeze(neighbours.groupBy("product_id").agg(
        F.collect_list(F.struct("similar_product_id", "similarity")).alias("near")), "packed_neighbours")
    if neighbours.count() * NEIGHBOUR_BYTES <= BROADCAST_LIMIT_BYTES:
        packed = F.broadcast(packed)
    parts = max(1, -(-purchases.count() // TASK_PURCHASES))
    scores = (purchases.select("user_id", "product_id").repartition(parts, "user_id").join(packed, "product_id")
              .select("user_id", F.inline("near")).groupBy("user_id", "similar_product_id")
              .agg(F.round(F.sum("similarity"), 9).alias("score")).where("score > 0"))
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "similar_product_id")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", "rank", F.col("similar_product_id").alias("product_id"), "score"))
