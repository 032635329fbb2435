"""Removal of repeated passages against a plain count of all strings of the length."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwise.llm.repeated_passages import anchored_regions, remove_repeated_passages
from cartwise.llm.suffix_buckets import equal_prefixes

SCHEMA = "doc_id bigint, text string, spans string, start int, text_hash string"
LENGTH = 200


def prose(n: int, salt: int) -> str:
    return " ".join("w%d" % i for i in np.random.default_rng(salt).integers(0, 5000, n))


# Made up: passages that repeat within and across texts, with other text close by or none.
PASSAGE = prose(60, 0)
TEXTS = [None, "", "short", "a" * 199, "a" * 200, "b" * 201, "c" * 1000 + "d", "ab" * 300, prose(400, 1), prose(400, 1),
         prose(30_000, 2), prose(50, 3) + PASSAGE + prose(50, 4), PASSAGE, PASSAGE[:199], "x" + PASSAGE[1:],
         "é" * 150, "中" + "é" * 150, prose(20, 5) + "\n" + PASSAGE + "\n" + PASSAGE]
TEXTS += [prose(6, 100 + i) + PASSAGE + prose(9, 200 + i) for i in range(60)]
ROWS = [(i, t, "x", 1, "y") for i, t in enumerate(TEXTS)]
ROWS += [(8, prose(400, 1), "x", 1, "y"), (None, PASSAGE, None, None, None), (None, None, None, None, None)]


def brute(texts: list[bytes], length: int) -> list[tuple[int, int, int, bytes]]:
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(int)) == 1))
        out.append((len(t), int(gone.sum()), spans, np.frombuffer(t, dtype=np.uint8)[~gone].tobytes()))
    return out


@pytest.mark.parametrize("pool_regions", [8000, 10])  # 10: most regions are in crowded anchors
def test_repeated_bytes_go(spark, pool_regions):
    rows = remove_repeated_passages(spark.createDataFrame(ROWS, SCHEMA), LENGTH, pool_regions).collect()
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows)
    assert got == Counter((r[0], *b) for r, b in zip(ROWS, brute([(r[1] or "").encode() for r in ROWS], LENGTH)))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.binary(max_size=300), st.integers(8, 70), st.integers(1, 4))
def test_equal_prefixes_have_equal_numbers(data, length, letters):
    data = bytes(b % letters for b in data)
    number = equal_prefixes(np.frombuffer(data, dtype=np.uint8), length)
    prefix = [(data + bytes(length))[i:i + length] for i in range(len(data))]
    assert len(set(zip(prefix, number.tolist()))) == len(set(prefix)) == len(set(number.tolist()))


def test_equal_strings_share_their_anchor_and_all_are_covered():
    texts = [t.encode() for t in TEXTS[8:] if len(t or "") > 0]
    offsets = np.cumsum([0, *map(len, texts)])
    anchors, count = {}, 0
    for regions in anchored_regions(np.frombuffer(b"".join(texts), dtype=np.uint8), offsets):
        for text, start, strings, anchor in zip(*regions):
            for at in range(start - offsets[text], start - offsets[text] + strings):
                assert anchors.setdefault(texts[text][at:at + LENGTH], anchor) == anchor
                count += 1
    assert count == sum(max(0, len(t) - LENGTH + 1) for t in texts)
