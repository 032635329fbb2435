"""Fill-in-middle documents: texts rearranged so that a model learns to fill gaps.

A text is cut twice between units (a run of ASCII letters, or any other single
character).  Its parts are then written with a marker before each: prefix,
suffix, middle (``psm``) or suffix, prefix, middle (``spm``); some texts stay
``plain``.

All texts of a batch are rearranged at once, by displacement.  A difference
array notes, at each cut, by how much the shift of the following bytes changes;
its running sum is every byte's shift, and one scatter writes the output.
Restoring finds the markers, works out the same shifts and gathers the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartwise.llm.text import read_table, text_bytes, text_slices
from cartwise.session import ship_package

PREFIX, SUFFIX, MIDDLE = (np.frombuffer(m, dtype=np.uint8) for m in (b"<P>", b"<S>", b"<M>"))
MARK = 3  # bytes of a marker
FORMS = ("plain", "psm", "spm")
PLAIN, PSM, SPM = range(3)


def _draw(seed: int, doc_id: Column, group: int) -> Column:
    """The ``group``-th 32 bits of the SHA-256 of ``seed:doc_id``, as a bigint."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("bigint")


def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a unit starts at each byte."""
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    inside = np.zeros(len(data), dtype=bool)
    inside[1:] = letter[1:] & letter[:-1]
    inside[offsets[:-1][offsets[:-1] < len(data)]] = False
    return ~inside & ((data & 0xC0) != 0x80)


def _before(marks: np.ndarray) -> np.ndarray:
    """How many marks lie before each position, the end included."""
    return np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))


def _shifts(sizes: int, at: list[np.ndarray], change: list[np.ndarray]) -> np.ndarray:
    """Running sum of the difference array with the given changes."""
    steps = np.zeros(sizes + 1, dtype=np.int64)
    for where, amount in zip(at, change):
        np.add.at(steps, where, amount)
    return np.cumsum(steps[:-1])


def _part_shifts(offsets: np.ndarray, first: np.ndarray, second: np.ndarray,
                 form: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shift of each byte into the output, where texts begin there, and where parts begin.

    ``first`` and ``second`` are the cuts; parts come as rows prefix, suffix, middle.
    """
    start, end = offsets[:-1], offsets[1:]
    moved = form != PLAIN
    grown = np.concatenate(([0], np.cumsum(3 * MARK * moved)))
    prefix, middle, suffix = first - start, second - first, end - second
    spm = form == SPM
    base = start + grown[:-1]
    parts = np.stack([base + MARK + spm * (suffix + MARK),
                      base + MARK + ~spm * (prefix + MARK),
                      base + 3 * MARK + prefix + suffix])
    to_prefix = np.where(moved, parts[0], base) - start
    to_middle = np.where(moved, parts[2], base + prefix) - first
    to_suffix = np.where(moved, parts[1], base + prefix + middle) - second
    previous = np.concatenate(([0], to_suffix[:-1]))
    shift = _shifts(offsets[-1], [start, first, second],
                    [to_prefix - previous, to_middle - to_prefix, to_suffix - to_middle])
    return shift, offsets + grown, parts


def rearrange(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, second: np.ndarray,
              form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the rearranged texts."""
    shift, out_offsets, parts = _part_shifts(offsets, first, second, form)
    out = np.empty(out_offsets[-1], dtype=np.uint8)
    out[np.arange(len(data)) + shift] = data
    moved = np.flatnonzero(form != PLAIN)
    for begins, marker in zip(parts, (PREFIX, SUFFIX, MIDDLE)):
        out[(begins[moved] - MARK)[:, None] + np.arange(MARK)] = marker
    return out, out_offsets


def restore(out: np.ndarray, out_offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the original texts, from the rearranged ones and their forms."""
    moved = form != PLAIN
    owner = np.repeat(moved, np.diff(out_offsets))
    marks = np.flatnonzero((out[:-2] == PREFIX[0]) & (out[2:] == PREFIX[2]) & owner[:-2]
                           & np.isin(out[1:-1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])
                           ).reshape(-1, 3) if len(out) >= MARK else np.empty((0, 3), dtype=np.int64)
    begin, end = out_offsets[:-1][moved], out_offsets[1:][moved]
    lead, tail, middle = marks[:, 1] - begin - MARK, marks[:, 2] - marks[:, 1] - MARK, end - marks[:, 2] - MARK
    prefix = np.where(form[moved] == SPM, tail, lead)
    offsets = out_offsets - np.concatenate(([0], np.cumsum(3 * MARK * moved)))
    first, second = offsets[:-1].copy(), offsets[:-1].copy()
    first[moved] += prefix
    second[moved] += prefix + middle
    shift, _, _ = _part_shifts(offsets, first, second, form)
    return out[np.arange(offsets[-1]) + shift], offsets


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data)).cast(pa.string())


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: int = 1
                   ) -> DataFrame:
    """``doc_id`` and the rearranged text of every document, with what was done to it.

    Returns ``doc_id``, ``n`` (units), ``form`` (plain, psm or spm),
    ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``.  Draws
    depend on ``seed`` and ``doc_id`` alone, so repeated rows come out alike; a
    null id draws as an empty one.  Texts that hold a marker, null texts and
    empty ones stay plain; null counts as empty.  Other columns are ignored and
    an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_bytes(part["text"])
                start, end = offsets[:-1], offsets[1:]
                units = _unit_starts(data, offsets)
                at, before = np.append(np.flatnonzero(units), len(data)), _before(units)
                n = before[end] - before[start]
                cut1, cut2 = (part[c].to_numpy(zero_copy_only=False) % (n + 1) for c in ("h1", "h2"))
                first = np.minimum(at[before[start] + np.minimum(cut1, cut2)], end)
                second = np.minimum(at[before[start] + np.maximum(cut1, cut2)], end)
                form = part["form"].to_numpy(zero_copy_only=False).astype(np.int64)
                out, out_offsets = rearrange(data, offsets, first, second, form)
                chars = _before((data & 0xC0) != 0x80)
                plain = form == PLAIN
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n), pa.array(np.array(FORMS)[form]),
                     pa.array(chars[first] - chars[start], mask=plain),
                     pa.array(chars[second] - chars[first], mask=plain), _strings(out, out_offsets)],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    text, h = F.coalesce(F.col("text").cast("string"), F.lit("")), [_draw(seed, F.col("doc_id"), g) for g in range(4)]
    plain = (text == "") | text.rlike("<[PSM]>") | (h[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, PLAIN).when(h[3] % 100 < spm_percent, SPM).otherwise(PSM)
    return (docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), h[0].alias("h1"), h[1].alias("h2"),
                        form.alias("form"))
            .mapInArrow(run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
                             "output string"))


def restore_texts(rows: DataFrame) -> DataFrame:
    """Add the original text as ``restored``, worked out from ``output`` and ``form`` alone."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "output"):
                form = np.searchsorted(FORMS, part["form"].to_numpy(zero_copy_only=False).astype(str))
                texts = restore(*text_bytes(part["output"]), form)
                yield pa.RecordBatch.from_arrays([*part.columns, _strings(*texts)],
                                                 [*part.schema.names, "restored"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("restored", StringType())]))


def gap_filling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged, with digests of the outputs and of the texts restored from them."""
    rows = restore_texts(fill_in_middle(read_table(spark, folder, "documents")))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))
