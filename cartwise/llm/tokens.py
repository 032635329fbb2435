"""Token ids of texts, put together from the ids of their words.

The tokenizer splits at white space and lower-cases, so a text's ids are the
ids of its words in a row.  Arrow cuts a whole slice of texts into words and
numbers the different ones; only those are looked up, and NumPy then writes out
the ids of all texts at once.  A process remembers words it has met: the latest
ones, and those of the time before that still turn up.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered from the present and, as many again, from the time before.
MEMO_WORDS = 250_000

_MARKS = string.punctuation


class WordEncoder:
    """Encodes texts with a word-level BPE file; ids come as little-endian uint32 bytes."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._memo: dict[str, bytes] = {"": b""}
        self._earlier: dict[str, bytes] = {}

    def _encode_singly(self, words: list[str]) -> None:
        for word, encoding in zip(words, self._tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self._memo[word] = np.array(encoding.ids, dtype="<u4").tobytes()

    def _encode(self, words: list[str]) -> None:
        """Learn new words; those of letters only go through the tokenizer as one text."""
        letters = [w for w in words if w.isalpha()]
        self._encode_singly([w for w in words if not w.isalpha()])
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = (np.flatnonzero(self._ends_word[ids]) + 1) * 4
        if len(ends) != len(letters):  # a letter that lower case turns into several signs
            self._encode_singly(letters)
            return
        flat, ends = ids.tobytes(), ends.tolist()
        self._memo.update(zip(letters, (flat[a:b] for a, b in zip([0, *ends], ends))))

    def _known(self, words: list[str]) -> dict[str, bytes]:
        """The memo, once it holds all the given words."""
        if len(self._memo) > MEMO_WORDS:
            self._earlier, self._memo = self._memo, {"": b""}
        memo, earlier = self._memo, self._earlier
        new = [w for w in words if w not in memo]
        memo.update((w, earlier[w]) for w in new if w in earlier)
        self._encode([w for w in new if w not in earlier])
        return memo

    def _parts(self, words: pa.Array) -> tuple[list[str], np.ndarray]:
        """Distinct parts of different words, and two part numbers for each word.

        Punctuation after a letter or digit is a part of its own; part 0 is empty.
        """
        plain = pc.ascii_lower(words)
        stems = pc.ascii_rtrim(plain, characters=_MARKS)
        # Special tokens are matched as written, so words that may hold one stay as they are.
        special = pc.match_substring(words, "<|")
        cut = pc.and_(pc.match_substring_regex(stems, "[0-9a-z]$"), pc.invert(special))
        whole = pc.if_else(special, words, plain)
        stems = pc.if_else(cut, stems, whole).dictionary_encode()
        sizes = [pc.binary_length(a).to_numpy() for a in (whole, stems.dictionary)]
        code = stems.indices.to_numpy()
        marked = np.flatnonzero(sizes[0] > sizes[1][code])
        marks = [w[n:] for w, n in zip(
            whole.take(pa.array(marked)).cast(pa.binary()).to_numpy(zero_copy_only=False).tolist(),
            sizes[1][code[marked]].tolist())]
        number = {m: i for i, m in enumerate(sorted(set(marks)), 1)}
        parts = np.zeros((len(words), 2), dtype=np.int64)
        parts[:, 0] = code + len(number) + 1
        parts[marked, 1] = [number[m] for m in marks]
        return ["", *(m.decode() for m in number), *stems.dictionary.to_numpy(zero_copy_only=False).tolist()], parts

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; ``ascii_split_whitespace`` cuts at the six white-space bytes only."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        names, parts = self._parts(words.dictionary)
        found = list(map(self._known(names).__getitem__, names))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat, starts = np.frombuffer(b"".join(found), dtype="<u4"), np.cumsum(sizes) - sizes
        part = parts[words.indices.to_numpy()].ravel()
        ends = np.concatenate(([0], np.cumsum(sizes[part])))
        ids = flat[np.repeat(starts[part] - ends[:-1], sizes[part]) + np.arange(ends[-1])].tobytes()
        cuts = (ends[2 * (split.offsets.to_numpy() - split.offsets[0].as_py())] * 4).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per process, so that its memory of words serves all tasks.

    Spark runs a task per core, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)
