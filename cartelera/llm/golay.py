"""Nearby codewords of the binary Golay code, as keys for words that may differ in a bit.

The [23, 12] Golay code is perfect: each 23-bit word lies within three bits of exactly one codeword, so
decoding maps a word to one of 4,096 indices. Two words that differ in one bit either decode alike or
each decodes to a neighbour's index of the other. So a word's keys are the indices it and its one-bit
neighbours decode to (one or six in the full code), and they always hold the index of such a twin.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0xC75
LENGTH, CHECK_BITS = 23, 11


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of the words by the generator; 0 for codewords."""
    rest = np.array(words, np.int64)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << bit - CHECK_BITS, 0)
    return rest


def _corrections() -> np.ndarray:
    """The error pattern of up to three bits behind each syndrome."""
    patterns = np.array([sum(1 << b for b in bits) for k in range(4) for bits in combinations(range(LENGTH), k)])
    table = np.empty(len(patterns), np.int64)
    table[syndromes(patterns)] = patterns
    return table


def nearest_index(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to each word."""
    words = np.asarray(words, np.int64)
    return (words ^ _corrections()[syndromes(words)]) >> CHECK_BITS


def key_table(bits: int) -> np.ndarray:
    """A row for each word of ``bits`` bits: its own index, then those of its one-bit neighbours, then -1."""
    words = np.arange(1 << bits)
    own = nearest_index(words)
    near = np.sort(np.stack([own[words ^ 1 << b] for b in range(bits)], axis=1), axis=1)
    repeated = np.diff(near, axis=1, prepend=-1) == 0
    near = -np.sort(-np.where(repeated | (near == own[:, None]), -1, near), axis=1)
    return np.column_stack([own, near[:, (near >= 0).any(axis=0)]])
