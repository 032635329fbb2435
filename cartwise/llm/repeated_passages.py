"""Removing passages that occur more than once in a corpus, byte for byte.

Every byte covered by a string of ``length`` bytes that also starts anywhere else
goes.  Such strings are found by sorting suffixes (``cartwise.llm.suffix_buckets``),
which needs all equal strings in one place.  Spark brings them there by anchors:
the anchor of a string is its piece of ``GRAM`` bytes with the lowest hash, so equal
strings have equal anchors.  Neighbouring strings mostly share an anchor, which
makes one region of them.

Regions whose anchor occurs once need no sorting.  Neither do anchors whose
regions are all the same text: everything there repeats.  The other regions,
mostly at the ends of copied passages, are cut out of their documents and sorted
in pools of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.suffix_buckets import equal_prefixes
from cartwise.llm.text import read_table, runs, text_bytes, text_slices
from cartwise.session import freeze, ship_package

LENGTH = 200
GRAM = 48
#: Regions sorted together; a region has at most ``2 * LENGTH`` bytes.
POOL_REGIONS = 8_000

_CHUNK = 1 << 20
_PLACE_BITS = np.uint64(21)  # enough for a place in a chunk and the bytes that follow it
_BASE = 0x9E3779B97F4A7C15

_REGIONS = "doc_id bigint, text_hash bigint, anchor bigint, region bigint, start bigint, strings int"


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    def series(base: int) -> np.ndarray:
        steps = np.full(2 * _CHUNK, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps)
    return series(_BASE), series(pow(_BASE, -1, 2 ** 64))


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    up, down = _powers()
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((data + np.uint64(1)) * down[:len(data)])))
    value = (total[gram:] - total[:-gram]) * up[:len(data) - gram + 1]
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of ``width`` values from each position on."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:])


def anchored_regions(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM
                     ) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with a common anchor: text number, first start, number of strings, anchor hash."""
    for at in range(0, max(len(data) - length + 1, 0), _CHUNK):
        piece = data[at:at + _CHUNK + length - 1]
        hashes = _gram_hashes(piece, gram)
        places = np.arange(len(hashes), dtype=np.uint64)
        keys = (hashes >> _PLACE_BITS << _PLACE_BITS) | places
        anchor = (_lowest(keys, length - gram + 1) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        # Strings that would run over the end of their text do not exist.
        over = np.zeros(len(anchor) + 1, dtype=np.int64)
        np.add.at(over, np.clip(np.maximum(offsets[:-1], offsets[1:] - length + 1) - at, 0, len(anchor)), 1)
        np.add.at(over, np.clip(offsets[1:] - at, 0, len(anchor)), -1)
        kind = np.where(np.cumsum(over[:-1]) > 0, 0, anchor + 1)
        first, end, _ = runs(kind, np.unique(np.clip(offsets - at, 0, len(anchor))))
        yield (np.searchsorted(offsets, first + at, side="right") - 1, first + at, end - first,
               hashes[anchor[first]].view(np.int64))


def _identified(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``text_hash``: rows equal in all of them lose the same bytes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


def _regions(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_bytes(part["text"])
                view = memoryview(np.ascontiguousarray(data))
                for text, start, strings, anchor in anchored_regions(data, offsets, length):
                    digest = xxhash.xxh3_64_intdigest
                    region = np.fromiter((digest(view[a:b]) for a, b in zip(
                        start.tolist(), (start + strings + length - 1).tolist())), np.uint64, len(start))
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(text)), part["text_hash"].take(pa.array(text)), pa.array(anchor),
                         pa.array(region.view(np.int64)), pa.array(start - offsets[text]),
                         pa.array(strings.astype(np.int32))],
                        ["doc_id", "text_hash", "anchor", "region", "start", "strings"])

    return texts.select("doc_id", "text_hash", "text").mapInArrow(run, _REGIONS)


def _same_document(a: DataFrame, b: DataFrame):
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])


def _cut_out(regions: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add the bytes of each region, taken from one document that holds it."""
    wanted = (regions.groupBy("at.doc_id", "at.text_hash")
              .agg(F.collect_list(F.struct("anchor", "region", "copies", "at.start", "at.strings")).alias("wanted")))
    found = texts.join(wanted, _same_document(texts, wanted)).select(
        F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("w"))
    return found.select("w.anchor", "w.region", "w.copies", "w.strings",
                        F.expr(f"substring(text, cast(w.start + 1 as int), w.strings + {length - 1})").alias("bytes"))


def _sort_pool(length: int):
    def run(pool: pd.DataFrame) -> pd.DataFrame:
        strings = pool["strings"].to_numpy(dtype=np.int64)
        begin = np.cumsum(strings + length - 1) - (strings + length - 1)
        bucket = equal_prefixes(np.frombuffer(b"".join(pool["bytes"]), dtype=np.uint8), length)
        owner = np.repeat(np.arange(len(pool)), strings)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        bucket = bucket[begin[owner] + place]
        copies = np.bincount(bucket, weights=pool["copies"].to_numpy()[owner])
        first, end, _ = runs((copies[bucket] > 1).view(np.uint8), np.append(np.flatnonzero(place == 0), len(owner)))
        return pd.DataFrame({"anchor": pool["anchor"].to_numpy()[owner[first]],
                             "region": pool["region"].to_numpy()[owner[first]],
                             "first": place[first], "strings": end - first})
    return run


_REPEATS = "anchor bigint, region bigint, first int, strings int"


def _repeats_by_digest(regions: DataFrame, length: int) -> DataFrame:
    """Repeated strings of anchors with too many regions for one pool: counted string by string."""
    strings = regions.select("anchor", "region", "copies", "bytes", F.explode(F.expr("sequence(0, strings - 1)"))
                             .alias("first"))
    strings = freeze(strings.select("anchor", "region", "copies", "first",
                                    F.md5(F.expr(f"substring(bytes, first + 1, {length})")).alias("digest")), "strings")
    repeated = strings.groupBy("anchor", "digest").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    return (strings.join(repeated, ["anchor", "digest"], "left_semi")
            .select("anchor", "region", "first", F.lit(1).alias("strings")))


def _repeats(hits: DataFrame, texts: DataFrame, length: int, pool_regions: int) -> DataFrame:
    """Which strings repeat in the regions of anchors that have more than one."""
    regions = freeze(hits.groupBy("anchor", "region").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_hash", "start", "strings")).alias("at")),
        "regions")
    crowded = freeze(regions.groupBy("anchor").count().where(F.col("count") > pool_regions).select("anchor"), "crowded")
    pools = max(1, -(-regions.count() // pool_regions))
    cut = freeze(_cut_out(regions, texts, length), "region_bytes")
    pooled = (cut.join(crowded, "anchor", "left_anti")
              .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(pools)).alias("pool"))
              .applyInPandas(_sort_pool(length), _REPEATS))
    return pooled.unionByName(_repeats_by_digest(cut.join(crowded, "anchor", "left_semi"), length))


def repeated_spans(texts: DataFrame, length: int = LENGTH, pool_regions: int = POOL_REGIONS) -> DataFrame:
    """Per document with repeated strings, the array ``spans`` of their (start, end) bytes."""
    found = freeze(_regions(texts, length), "anchored_regions")
    anchors = freeze(found.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("region") != F.max("region")).alias("differ"))
        .where("n > 1").drop("n"), "repeated_anchors")
    hits = freeze(found.join(anchors, "anchor"), "repeated_regions")
    repeats = _repeats(hits.where("differ"), texts, length, pool_regions)
    some = (hits.where("differ").drop("strings").join(repeats, ["anchor", "region"])
            .select("doc_id", "text_hash", (F.col("start") + F.col("first")).alias("start"), "strings"))
    spans = hits.where("not differ").select("doc_id", "text_hash", "start", "strings").unionByName(some)
    span = F.struct("start", (F.col("start") + F.col("strings") + (length - 1)).alias("end"))
    return spans.groupBy("doc_id", "text_hash").agg(F.collect_set(span).alias("spans"))


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            data, offsets = text_bytes(part["text"])
            spans = part["spans"]
            owner = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
            begin, end = (spans.flatten().field(i).to_numpy() + offsets[owner] for i in (0, 1))
            steps = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(steps, begin, 1)
            np.add.at(steps, end, -1)
            gone = np.cumsum(steps[:-1]) > 0
            first, _, text = runs(gone.view(np.uint8), offsets)
            kept = np.concatenate(([0], np.cumsum(~gone)))[offsets]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.diff(kept)),
                 pa.array(np.bincount(text, minlength=len(spans))),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(spans), [
                     None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])]).cast(pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, pool_regions: int = POOL_REGIONS) -> DataFrame:
    """Every document without its repeated passages: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``.

    Bytes covered by a string of ``length`` bytes that also starts elsewhere, in
    the same document or another, are removed; all strings are judged on the
    input.  ``kept`` is binary, since a cut may fall inside a character.  Null
    texts count as empty and texts below ``length`` bytes stay whole.  Repeated
    rows are copies of each other like any other rows.  Other columns are ignored
    and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = _identified(docs)
    spans = repeated_spans(texts, length, pool_regions)
    return (texts.join(spans, _same_document(texts, spans), "left").select(texts["doc_id"], "text", "spans")
            .mapInArrow(_cut_texts, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 200 bytes and more that repeat, as digests of what is left."""
    return (remove_repeated_passages(read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
