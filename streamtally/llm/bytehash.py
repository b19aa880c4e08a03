"""Hashes of many substrings of a byte array at once.

The hash of a substring is a polynomial in its bytes modulo 2**64. Running sums
give it for any start and end in constant time. It doesn't depend on where the
substring stands.
"""

from __future__ import annotations

import numpy as np

from streamtally.llm.common import in_worker

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the hash over all bits, for use as an order or a bucket."""
    h = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]), dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n + 1`` powers of the base and of its inverse; a worker keeps one set, the longest it needed."""
    kept = in_worker(("powers",), dict)
    if len(kept.get("up", ())) <= n:
        kept.clear()
        size = 1 << max(20, n.bit_length())
        kept["up"], kept["down"] = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)
    return kept["up"], kept["down"]


class ByteHashes:
    """Running sums over ``data`` (uint8); ``seed`` chooses the hash function."""

    def __init__(self, data: np.ndarray, seed: int = 1):
        n = len(data)
        up, down = powers(n)
        values = np.random.default_rng(seed).integers(0, 2**64, 256, dtype=np.uint64)
        self.down = down
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data] * up[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from each start to each end (exclusive)."""
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all substrings of ``size`` bytes."""
        n = max(len(self.sums) - size, 0)
        return (self.sums[size:] - self.sums[:n]) * self.down[:n]


def word_table(separators: bytes) -> np.ndarray:
    """Byte table that lower-cases A-Z and turns the separators into blanks."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 32
    return table


def words_of(texts: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words, one blank between each two: (bytes, starts, ends, text of each word).

    Equal runs of words are equal substrings, whatever stood between the words.
    """
    data = table[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    blank = data == 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    # Where each text's bytes begin among those kept.
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    edges = np.concatenate([[0], np.cumsum(sizes)])
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    data = data[keep]
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    owner = np.searchsorted(kept_before[edges], starts, side="right") - 1
    return data, starts, ends, owner
