"""Fuzzy keys from the perfect binary Golay code.

Every 23-bit word lies within 3 bits of exactly one of the code's 4096 codewords.  Two words one bit apart
mostly share that codeword; where they don't, the codeword of one is still among those of the other's
neighbours, of which there are at most six.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
#: Coefficients of the generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word, read as a polynomial, by the generator."""
    words = words.copy()
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return words


def corrections() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each word's upper 12 bits, and the bits to flip for each of the 2048 remainders."""
    errors = np.array([sum(1 << bit for bit in bits) for weight in range(4) for bits in combinations(range(LENGTH), weight)])
    flips = np.zeros(1 << CHECK_BITS, np.int64)
    flips[remainders(errors)] = errors
    return remainders(np.arange(1 << (LENGTH - CHECK_BITS)) << CHECK_BITS), flips


UPPER, FLIPS = corrections()


def codewords(words: np.ndarray) -> np.ndarray:
    """Number (0 to 4095) of the codeword nearest to each 23-bit word."""
    leftover = UPPER[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))
    return (words ^ FLIPS[leftover]) >> CHECK_BITS


def neighbour_codewords(words: np.ndarray, width: int) -> np.ndarray:
    """Codewords nearest to each word and to each of its variants with one of the lowest `width` bits flipped.

    One row per word: its own codeword first, then those of the variants, with repeats set to -1.
    """
    variants = words[:, None] ^ np.concatenate(([0], 1 << np.arange(width)))
    found = codewords(variants)
    order = found.argsort(axis=1, kind="stable")
    ordered = np.take_along_axis(found, order, 1)
    repeated = np.zeros(found.shape, bool)
    np.put_along_axis(repeated, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
    return np.where(repeated, -1, found)
