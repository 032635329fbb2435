"""Packing against an exhaustive search, and token ids against the tokenizer itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartwise.llm.bins import best_fit, pack
from cartwise.llm.packing import default_tokenizer, pack_sequences
from cartwise.llm.tokens import WordEncoder

# Made up: punctuation, apostrophes, special tokens, letters that change their length in lower case.
TEXTS = ["", " x", "a  b ", "It's DON'T <|endoftext|>x <|ENDOFTEXT|>", "İstanbul é. ñ!! a.b.c 12.5% ...", "İİ tail",
         "é. Áx\t\x0b\x0c\r\n y\x1cz", "x" * 3000, "don't' x's. 's", "中文。 字! \U0001f600", "é. ok", None]


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """Least bins and fill of the last one for every subset of the items."""
    best = [(len(lengths) + 1, 0)] * (1 << len(lengths))
    best[0] = (0, capacity)
    for done, (bins, used) in enumerate(best):
        for i, n in enumerate(lengths):
            if not done >> i & 1:
                after = (bins, used + n) if used + n <= capacity else (bins + 1, n)
                best[done | 1 << i] = min(best[done | 1 << i], after)
    return best[-1][0]


def test_few_items_take_the_fewest_bins():
    rng = random.Random(1)
    cases = [([110, 108, 50, 23, 23, 23, 23, 15, 15, 10], 200)]
    for _ in range(300):
        capacity = rng.choice([20, 50, 100])
        cases.append(([rng.randint(1, capacity * 2 // 3) for _ in range(rng.randint(1, 9))], capacity))
    for lengths, capacity in cases:
        packed = pack(lengths, capacity)
        assert sorted(sum(packed, [])) == sorted(lengths) and max(map(sum, packed)) <= capacity
        assert len(packed) == fewest_bins(lengths, capacity)
    assert len(best_fit(*cases[0])) == 3


@pytest.mark.parametrize("low, high", [(2, 4096), (1500, 4096), (1200, 1500)])
def test_large_packings_end_and_lose_nothing(low, high):
    lengths = np.random.default_rng(0).integers(low, high, 5000).tolist()
    packed = pack(lengths, 4096)
    assert sorted(sum(packed, [])) == sorted(lengths) and max(map(sum, packed)) <= 4096


def test_ids_are_those_of_the_tokenizer(spark, monkeypatch):
    path = default_tokenizer()
    encode = Tokenizer.from_file(path).encode
    want = [np.array(encode(t or "", add_special_tokens=False).ids, dtype="<u4").tobytes() for t in TEXTS]
    monkeypatch.setattr("cartwise.llm.tokens.MEMO_WORDS", 5)  # words are forgotten and met again
    encoder = WordEncoder(path)
    for _ in range(3):
        assert encoder.encode(pa.array(TEXTS)) == want
        assert encoder.encode(pa.array(TEXTS).slice(3, 4)) == want[3:7]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    end = (1).to_bytes(4, "little")
    assert {r.doc_id: r.ids_crc32 for r in pack_sequences(docs, path).collect()} == {
        i: zlib.crc32(ids + end) for i, ids in enumerate(want)}
