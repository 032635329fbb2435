"""Fill-in-middle texts against a plain per-text version, and restored exactly."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from cartwise.llm.fill_in_middle import fill_in_middle, restore_texts

SCHEMA = "doc_id bigint, text string, output string, form string, h1 int"
# Made up: nulls, empty and very long texts, markers, parts of markers, repeated rows, clashing columns.
TEXTS = [None, "", "a", "é", "two words", "<P>", "x <M> y", "<P", "<<S", ">P>", "M>", "中文 text \U0001f600!",
         "line\nbreaks\r\n\tand tabs", "word, word; " * 20_000]
ROWS = [(i, t, "x", "y", 1) for i, t in enumerate(TEXTS * 8)]
ROWS += [(3, "é", "x", "y", 1), (None, "a null id", None, None, None), (None, None, None, None, None)]


def rearranged(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    rows = restore_texts(fill_in_middle(spark.createDataFrame(ROWS, SCHEMA))).collect()
    want = [(*rearranged(r[0], r[1]), r[1] or "") for r in ROWS]
    assert {r[2] for r in want} == {"plain", "psm", "spm"}
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, want))


@pytest.mark.parametrize("plain, spm, forms", [(100, 0, {"plain"}), (0, 100, {"spm"}), (0, 0, {"psm"})])
def test_shares_of_forms(spark, plain, spm, forms):
    docs = spark.createDataFrame([(i, "some text") for i in range(50)], "doc_id bigint, text string")
    assert {r.form for r in fill_in_middle(docs, plain, spm).collect()} == forms


def test_every_cut_is_equally_likely(spark):
    docs = spark.createDataFrame([(i, "abc def") for i in range(4000)], "doc_id bigint, text string")
    prefix = [r.prefix_chars for r in fill_in_middle(docs, 0, 0).collect()]
    # Three units have four places for a cut, and the smaller of two draws has chances 7, 5, 3 and 1 in 16.
    share = np.bincount(np.searchsorted([0, 3, 4, 7], prefix)) / len(prefix)
    assert np.allclose(share, np.array([7, 5, 3, 1]) / 16, atol=0.03)


def test_empty_table(spark):
    assert restore_texts(fill_in_middle(spark.createDataFrame([], SCHEMA))).count() == 0
