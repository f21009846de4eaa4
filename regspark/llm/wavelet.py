"""A wavelet matrix: how many members of a class come before a position."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Answers rank queries on a long sequence of small numbers.

    Level by level, from the highest bit of the values to the lowest, the bits
    are stored and the sequence is split stably into those with 0 and those with
    1.  Bits are packed into words of 64 with a running count, so a level takes
    about a fifth of a byte per value.
    """

    def __init__(self, values: np.ndarray, n_bits: int):
        self.levels = []
        for bit in reversed(range(n_bits)):
            ones = (values >> bit) & 1 == 1
            packed = np.zeros(len(values) // 64 * 8 + 8, np.uint8)
            packed[:(len(values) + 7) // 8] = np.packbits(ones, bitorder="little")
            words = packed.view(np.uint64)
            before = np.zeros(len(words), np.int64)
            np.cumsum(np.bitwise_count(words[:-1]), out=before[1:])
            zeros = len(values) - int(ones.sum())
            self.levels.append((bit, words, before, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` numbers equal ``value``, for every end."""
        ends, start = np.asarray(ends), np.zeros(1, np.int64)
        for bit, words, before, zeros in self.levels:
            def ones(at):
                mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                return before[at >> 6] + np.bitwise_count(words[at >> 6] & mask)

            if value >> bit & 1:
                ends, start = zeros + ones(ends), zeros + ones(start)
            else:
                ends, start = ends - ones(ends), start - ones(start)
        return ends - start
