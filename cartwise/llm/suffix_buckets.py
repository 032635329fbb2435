"""Sorting suffixes by bucket-pointer refinement, as deep as a given length.

Suffixes start in buckets of equal first bytes; a suffix's pointer is the place
of its bucket in the order.  A bucket whose suffixes agree on ``depth`` bytes is
refined by sorting them on the pointers of the suffixes ``depth`` bytes later,
which are known already.  Refined pointers replace the old ones and serve the
next round, so each round doubles the depth.
"""

from __future__ import annotations

import numpy as np

GRAM = 8  # bytes that the first buckets share: one machine word


def _first_words(data: np.ndarray) -> np.ndarray:
    """The ``GRAM`` bytes from each position on as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(GRAM, dtype=np.uint8)])
    word = np.zeros(len(data), dtype=np.uint64)
    for i in range(GRAM):
        word = (word << np.uint64(8)) | padded[i:i + len(data)]
    return word


def _regroup(order: np.ndarray, places: np.ndarray, keys: np.ndarray, pointer: np.ndarray) -> np.ndarray:
    """Sort the suffixes at ``places`` of the order by ``keys``; returns places still in shared buckets."""
    by_key = np.argsort(keys, kind="stable")
    keys = keys[by_key]
    order[places] = order[places][by_key]
    opens = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    sizes = np.diff(np.append(opens, len(keys)))
    pointer[order[places]] = np.repeat(places[opens], sizes)
    return places[np.repeat(sizes > 1, sizes)]


def equal_prefixes(data: np.ndarray, length: int) -> np.ndarray:
    """A number for each position, equal exactly where ``length`` bytes from there on are equal.

    ``length`` is at least ``GRAM``.  The data count as continued by zero bytes.
    """
    size = len(data)
    data = np.concatenate([data, np.zeros(length, dtype=np.uint8)])
    order, pointer = np.arange(len(data)), np.empty(len(data), dtype=np.int64)
    shared = _regroup(order, np.arange(len(data)), _first_words(data), pointer)
    depth = GRAM
    while depth < length and len(shared):
        step = min(depth, length - depth)
        suffix = order[shared]
        later = pointer[np.minimum(suffix + step, len(data) - 1)]
        shared = _regroup(order, shared, pointer[suffix] * len(data) + later, pointer)
        depth += step
    return pointer[:size]
