"""Words of a text as positions and 64-bit hashes, computed with array operations."""

from __future__ import annotations

import numpy as np

from zoneflow.llm.grams import mix

BASE = 0x9E3779B97F4A7C15
MODULUS = 1 << 64
#: Turns A-Z into a-z and leaves all other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values lie in any of the (first, last) ranges."""
    chosen = np.zeros(256, bool)
    for first, last in ranges:
        chosen[first : last + 1] = True
    return chosen


#: Bytes of words between white space, and of words made of digits, letters and all characters beyond ASCII.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def word_spans(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the one after its last, for UTF-8 data."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


#: First two bytes of characters whose scripts put no spaces between words: Thai to Tibetan, Myanmar, Khmer, and Chinese and Japanese.
UNSPACED = np.zeros(1 << 16, bool)
for low, high in ((0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xEFBC, 0xEFBF), (0xF0A0, 0xF0BF)):
    UNSPACED[low : high + 1] = True


def split_unspaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same words, but with every character of scripts without spaces as a word of its own."""
    at = np.flatnonzero(data >= 0xE0)
    at = at[UNSPACED[data[at].astype(np.int64) << 8 | data[at + 1]]] if len(at) else at
    if not len(at):
        return starts, ends
    cuts = np.union1d(at, at + np.where(data[at] >= 0xF0, 4, 3))
    return np.union1d(starts, np.setdiff1d(cuts, ends, assume_unique=True)), np.union1d(ends, np.setdiff1d(cuts, starts, assume_unique=True))


class WordHasher:
    """Hashes words, and runs of consecutive words, of one text after another."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each data[start:end], the same wherever the word stands."""
        if len(data) >= len(self.powers):
            size = 2 * len(data) + 4096
            ones = [np.full(size, base, np.uint64) for base in (BASE, pow(BASE, -1, MODULUS))]
            for values in ones:
                values[0] = 1
            self.powers, self.inverses = (np.cumprod(values, dtype=np.uint64) for values in ones)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])

    @staticmethod
    def runs(words: np.ndarray, length: int) -> np.ndarray:
        """Hash of every run of `length` consecutive words; of fewer words, none."""
        count = len(words) - length + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        total = np.zeros(count, np.uint64)
        for k in range(length):
            total = total * np.uint64(BASE) + words[k : k + count]
        return mix(total)
