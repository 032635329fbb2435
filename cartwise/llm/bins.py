"""Packing lengths into as few bins as possible: bin completion with best-fit incumbents.

Lengths are small integers, so a set of items is a table of counts per length
and the largest item that fits a gap is found with one bit operation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

#: Items that the search may try, besides eight for each to be packed, before it settles for the best packing so far.
SEARCH_STEPS = 50_000


class Stock:
    """Item counts per length, with a bit set for every length in stock."""

    def __init__(self, lengths: Iterable[int]):
        self.counts = Counter(lengths)
        self.mask = sum(1 << n for n in self.counts)

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.mask ^= 1 << length

    def put(self, length: int) -> None:
        self.counts[length] += 1
        self.mask |= 1 << length

    def largest(self, room: int) -> int:
        """The largest length in stock of at most ``room``; 0 if there is none."""
        return max((self.mask & ((2 << room) - 1)).bit_length() - 1, 0) if room > 0 else 0


def best_fit(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each item goes to the fullest bin that still takes it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0
    for length in sorted(lengths, reverse=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(length)
        room -= length
        by_room.setdefault(room, []).append(at)
        rooms |= 1 << room
    return bins


class _Search:
    """Completes bins one by one; ``steps`` bounds the items it tries."""

    def __init__(self, lengths: list[int], capacity: int, steps: int):
        self.stock, self.capacity, self.steps = Stock(lengths), capacity, steps

    def _available(self, room: int, chosen: tuple[int, ...]) -> int:
        """The largest length of at most ``room`` in stock that ``chosen`` does not use up."""
        item = self.stock.largest(room)
        while item and self.stock.counts[item] <= chosen.count(item):
            item = self.stock.largest(item - 1)
        return item

    def _exact(self, total: int, limit: int, chosen: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        """``chosen`` with every choice of further items, none above ``limit``, that add up to ``total``."""
        if not total:
            yield chosen
            return
        item = self._available(min(total, limit), chosen)
        while item and self.steps > 0:
            self.steps -= 1
            yield from self._exact(total - item, item, (*chosen, item))
            item = self._available(item - 1, chosen)

    def _dominated(self, filling: tuple[int, ...], waste: int) -> bool:
        """Whether one item outside could take the place of one or two in the filling and leave smaller ones over."""
        places = [(n, n) for n in set(filling)]
        if len(filling) <= 12:
            places += [(a + b - 1, a + b) for a, b in combinations(filling, 2)]
        return any(self._available(size + waste, filling) > least for least, size in places)

    def fillings(self, room: int, spare: int) -> Iterator[tuple[int, ...]]:
        """Undominated ways to fill ``room`` with at most ``spare`` waste, the least waste first.

        Found one at a time; the stock must be as it was whenever the next is asked for.
        """
        first = 0 if self._available(room, ()) else room
        for waste in range(first, min(room, spare) + 1):
            self.steps -= 1
            if self.steps < 0:
                return
            for filling in self._exact(room - waste, room, ()):
                if not self._dominated(filling, waste):
                    yield filling

    def complete(self, goal: int) -> list[list[int]] | None:
        """A packing into at most ``goal`` bins, or None if the search finds none.

        Depth-first: the largest item left opens a bin and its fillings are tried in
        turn.  A filling may waste no more than ``goal`` bins can still spare.
        """
        stock = self.stock
        spare = goal * self.capacity - sum(n * k for n, k in stock.counts.items())
        path: list[tuple[int, Iterator[tuple[int, ...]], tuple[int, ...]]] = []
        descend = spare >= 0
        while descend or path:
            if descend:
                top = stock.largest(self.capacity)
                if not top:
                    return [[t, *f] for t, _, f in path]
                stock.take(top)
                tries = self.fillings(self.capacity - top, spare)
            else:
                top, tries, filling = path.pop()
                for item in filling:
                    stock.put(item)
                spare += self.capacity - top - sum(filling)
            filling = next(tries, None)
            descend = filling is not None
            if not descend:
                stock.put(top)
                continue
            for item in filling:
                stock.take(item)
            spare -= self.capacity - top - sum(filling)
            path.append((top, tries, filling))
        return None


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Lengths grouped into bins: best fit, improved by bin completion while a bin can be saved."""
    best = best_fit(lengths, capacity)
    least = max(-(-sum(lengths) // capacity), sum(2 * n > capacity for n in lengths))
    while len(best) > least:
        better = _Search(lengths, capacity, SEARCH_STEPS + 8 * len(lengths)).complete(len(best) - 1)
        if better is None:
            break
        best = better
    return best
