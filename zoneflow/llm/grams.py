"""Hashed character n-grams of a text, computed with array operations."""

from __future__ import annotations

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class CharGrams:
    """Buckets of the n-grams of `shortest` to `longest` characters within each word.

    Words are runs of letters and digits in lower case.  A gram may take in the gap before or after its
    word, so that the start and the end of a word differ from its middle, but it never spans two words.
    """

    def __init__(self, shortest: int, longest: int, buckets: int):
        self.shortest, self.longest, self.buckets = shortest, longest, buckets
        self.in_word = np.array([chr(code).isalnum() for code in range(0x10000)] + [True])

    def of(self, text: str) -> np.ndarray:
        """The bucket of every n-gram in the text, repeats included; empty without letters or digits."""
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        word = self.in_word[np.minimum(codes, 0x10000)]
        keep = word | np.concatenate(([False], word[:-1])) | np.concatenate((word[1:], [False]))
        word, codes = word[keep], np.where(word, codes, 0)[keep].astype(np.uint64)
        found = []
        rolled, inner = codes.copy(), np.ones(len(codes), bool)
        for size in range(1, self.longest + 1):
            if size > 1:  # grow every gram by one character; what was its last one is now inside
                rolled = rolled[:-1] * MULTIPLIER + codes[size - 1 :]
                inner = inner[:-1] & (word[size - 2 : -1] if size > 2 else True)
            if size >= self.shortest:
                valid = inner & (word[: len(inner)] | word[size - 1 :]) if size < 3 else inner
                found.append(mix(rolled[valid] + np.uint64(size)) % np.uint64(self.buckets))
        return np.concatenate(found).astype(np.int64)
