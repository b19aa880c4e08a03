"""Token ids of texts put together from units that are each encoded once.

Units are parts of a text that no token spans, such as words. Most texts repeat
their words, so looking ids up is far cheaper than encoding every word again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain, islice

import numpy as np

KEPT_UNITS = 1_500_000


class Codes(dict):
    """Numbers units in the order in which they are first looked up."""

    def __missing__(self, unit: str) -> int:
        self[unit] = code = len(self)
        return code


class UnitIds:
    """``encode`` turns a list of units into a list of id lists. Memory is bounded by ``limit`` units."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = KEPT_UNITS):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.codes, self.ids, self.edges = Codes(), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def numbers(self, units: Iterable[str], count: int) -> np.ndarray:
        """Each unit's number, for ``put_together``. Numbers hold until the next call."""
        if len(self.codes) > self.limit:
            self.clear()
        known = len(self.codes)
        codes = np.fromiter(map(self.codes.__getitem__, units), np.int64, count)
        if len(self.codes) > known:
            found = self.encode(list(islice(self.codes, known, None)))
            self.edges = np.concatenate([self.edges, self.edges[-1] + np.cumsum(list(map(len, found)))])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        return codes

    def put_together(self, codes: np.ndarray, sizes: list[int] | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts in a row, and the number of ids of each, from their units' numbers and number of units."""
        starts = self.edges[codes]
        lengths = self.edges[codes + 1] - starts
        after = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(starts - after[:-1], lengths) + np.arange(after[-1])]
        return ids, np.diff(after[np.cumsum([0, *sizes])])

    def of(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text."""
        sizes = list(map(len, texts))
        return self.put_together(self.numbers(chain.from_iterable(texts), sum(sizes)), sizes)
