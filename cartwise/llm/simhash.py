"""Near-duplicate documents by SimHash fingerprints and an index of byte positions.

A document's fingerprint has 64 bits: bit ``i`` is set when more than half of
its word shingles have bit ``i`` set in their XXH64.  Documents whose
fingerprints differ in few bits are near-duplicates.

**Finding pairs.** ``d`` differing bits touch at most ``d`` of the eight
bytes, so two linked fingerprints share at least ``8 - d`` bytes at the same
positions.  The inverted index lists every fingerprint under each choice of
``7 - d`` byte positions with the bytes found there.  Every list in which two
fingerprints meet is one match of the pair; matches are tallied, and a pair
with fewer than the ``8 - d`` matches that a linked one is bound to have goes.
What is left is verified by its bit distance.

Lists of single bytes would hold a share of all pairs that grows with the
square of the input; lists of several bytes stay short.  Only many near copies
of one text make a list long.  There each fingerprint looks up the values
within reach instead of meeting every other one, so linked pairs keep all
their matches and a list costs its length, not its square.

Equal fingerprints are collapsed first; groups of exact copies of any size
are one entry of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.text import read_table, text_slices, unused_name, word_spans
from cartwise.session import freeze, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Up to this length, all pairs of an index list are tallied; beyond, only those within reach.
SHORT_LIST = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _bit_majority(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of hashes: the 64 bits set in more than half of them.

    Bits are counted eight at a time in the bytes of a 64-bit sum, over at most
    255 hashes so that no byte overflows.
    """
    lengths = np.diff(np.r_[starts, len(hashes)])
    blocks = -(-lengths // 255)
    first = np.r_[0, np.cumsum(blocks)[:-1]]
    cuts = np.repeat(starts, blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(first, blocks))
    ones = np.empty((len(starts), 64), dtype=np.int64)
    low_bits = np.uint64(0x0101010101010101)
    for i in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(i)) & low_bits, cuts)
        ones[:, i::8] = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > lengths[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints_of(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text as uint64; a text without words has zero."""
    data, starts, ends, doc = word_spans(texts)
    out = np.zeros(len(texts), dtype=np.uint64)
    if not len(starts):
        return out
    # One buffer with a single space between words: a shingle is then one slice.
    lengths = ends - starts
    packed_ends = np.cumsum(lengths + 1)
    packed_starts = packed_ends - lengths - 1
    buffer = np.full(packed_ends[-1], 32, dtype=np.uint8)
    inside = np.ones(len(buffer), dtype=bool)
    inside[packed_ends - 1] = False
    steps = np.zeros(len(data) + 1, dtype=np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    buffer[inside] = _LOWER[data[np.cumsum(steps[:-1], dtype=np.int8).astype(bool)]]

    per_doc = np.bincount(doc, minlength=len(texts))
    last = np.cumsum(per_doc)[doc] - 1
    first_of_doc = last - per_doc[doc] + 1
    index = np.arange(len(doc))
    stop = np.minimum(index + shingle_words - 1, last)
    whole = (index + shingle_words - 1 <= last) | (index == first_of_doc)
    text, digest = buffer.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], HASH_SEED)
                       for a, b in zip(packed_starts[whole].tolist(),
                                       (packed_ends[stop[whole]] - 1).tolist())], dtype=np.uint64)
    owner = doc[whole]
    begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    out[owner[begins]] = _bit_majority(hashes, begins)
    return out


def fingerprint_table(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (the 64 bits as a signed bigint) for every row of ``docs``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                prints = fingerprints_of(part["text"], shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints)],
                                                 ["doc_id", "fingerprint"])

    narrow = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return narrow.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _mask(positions: tuple[int, ...]) -> int:
    return sum(255 << (8 * byte) for byte in positions)


def _flips(free_bytes: tuple[int, ...], max_bits: int) -> np.ndarray:
    """All changes of one to ``max_bits`` bits within the free bytes."""
    bits = [np.uint64(1) << np.uint64(8 * byte + i) for byte in free_bytes for i in range(8)]
    return np.array([np.bitwise_or.reduce(c) for n in range(1, max_bits + 1)
                     for c in combinations(bits, n)], dtype=np.uint64)


def _matches_in_lists(choices: list[tuple[int, ...]], max_bits: int):
    """Pairs that meet in index lists, which arrive in the order of choice and bytes."""
    masks = np.array([_mask(c) for c in choices], dtype=np.uint64)
    flips = [_flips(tuple(set(range(8)) - set(c)), max_bits) for c in choices]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choice, prints = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        for batch in batches:
            choice = np.r_[choice, np.asarray(batch["choice"], dtype=np.int64)]
            prints = np.r_[prints, np.asarray(batch["fingerprint"], dtype=np.int64).view(np.uint64)]
            starts = list_starts(choice, prints)
            if len(starts) > 1:  # the last list may go on in the next batch
                end = starts[-1]
                yield from matches(choice[:end], prints[:end], starts[:-1])
                choice, prints = choice[end:], prints[end:]
        if len(prints):
            yield from matches(choice, prints, list_starts(choice, prints))

    def list_starts(choice: np.ndarray, prints: np.ndarray) -> np.ndarray:
        held = prints & masks[choice]
        return np.flatnonzero(np.r_[len(prints) > 0, (choice[1:] != choice[:-1]) | (held[1:] != held[:-1])])

    def matches(choice: np.ndarray, prints: np.ndarray, starts: np.ndarray):
        sizes = np.diff(np.r_[starts, len(prints)])
        number, size = np.repeat(np.arange(len(sizes)), sizes), np.repeat(sizes, sizes)
        short = (size > 1) & (size <= SHORT_LIST)
        members, number = prints[short], number[short]
        for step in range(1, SHORT_LIST):
            at = np.flatnonzero(number[step:] == number[:-step])
            if not len(at):
                break
            yield pairs(members[at], members[at + step])
        for n in np.unique(choice[size > SHORT_LIST]):
            members = np.sort(prints[(size > SHORT_LIST) & (choice == n)])
            for flip in flips[n]:
                wanted = members ^ flip
                at = np.minimum(np.searchsorted(members, wanted), len(members) - 1)
                hit = (members[at] == wanted) & (members < wanted)
                if hit.any():
                    yield pairs(members[hit], wanted[hit])

    def pairs(one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(one, other).view(np.int64)),
                                           pa.array(np.maximum(one, other).view(np.int64))], ["a", "b"])

    return run


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits."""
    if not 1 <= max_bits <= 4:
        raise ValueError("max_bits must be 1 to 4")
    ship_package(prints.sparkSession)
    shared = 8 - max_bits
    choices = list(combinations(range(8), shared - 1))
    signed = [m - 2 ** 64 if m >= 2 ** 63 else m for m in map(_mask, choices)]
    postings = prints.select("fingerprint").distinct().select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m))
                                              for m in signed])).alias("choice", "bytes"))
    lists = postings.repartition("choice", "bytes").sortWithinPartitions("choice", "bytes")
    matches = lists.select("choice", "fingerprint").mapInArrow(_matches_in_lists(choices, max_bits),
                                                               "a bigint, b bigint")
    # ``shared`` equal bytes hold as many choices of one byte less.
    tallied = matches.groupBy("a", "b").agg(F.count(F.lit(1)).alias("matches"))
    return (tallied.where(F.col("matches") >= shared)
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (bigint), ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``max_bits`` bits reach, itself included.  Texts without words (null, empty
    or white space) have fingerprint zero and link like any other.  Rows with a
    null id take part and get their group's smallest id, null if it has none.
    Repeated rows stay repeated; other columns are ignored.
    """
    prints = freeze(fingerprint_table(docs, shingle_words), "fingerprints")
    found = freeze(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    parts = connected_components(linked_fingerprints(found, max_bits))
    member = found.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("part"))
    lowest = member.groupBy("part").agg(F.min("first_id").alias("component_id"))
    names = freeze(member.join(lowest, "part").select("fingerprint", "component_id"), "groups")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of their near-duplicate group.

    All columns stay as they are.  Rows without an id cannot be told apart and
    all stay; rows that repeat the kept id stay too.  The list of dropped ids is
    written first, so the planner knows its size: texts are only shuffled when
    the list is too long to broadcast.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    gone = unused_name(docs, "dropped_id")
    dropped = freeze(groups.where("doc_id <> component_id")
                     .select(F.col("doc_id").alias(gone)).distinct(), "dropped_ids")
    return docs.join(dropped, docs["doc_id"] == F.col(gone), "left_anti")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
