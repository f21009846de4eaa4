"""Hashes of words and word runs, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_TEXT = 12 << 20  # bytes of text that a task works on at a time
PIECE = 1 << 21  # bytes hashed at a time
_BASE = 0x9E3779B97F4A7C15
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[65:91] = _BYTES[97:123]


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def by_text_size(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = BATCH_TEXT
                 ) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``most`` bytes in column ``text``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *np.flatnonzero(np.diff(part)) + 1, len(part)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(start, end - start)


def hash_words(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words start (one end more).

    Words are what ASCII blanks separate; ``lower`` reads A to Z as a to z.
    A word's hash is the difference of two running sums over the bytes, so the
    work is a few passes over pieces of text, whatever the lengths of texts.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    table = _LOWER_BYTES if lower else _BYTES
    hashes, firsts, at = [], [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and not _IS_BLANK[data[end - 1]]:  # a piece ends with a blank
            end += 1
        piece = data[at:end]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], _IS_BLANK[piece], [True]])))
        starts, ends = edges[::2], edges[1::2]
        powers, inverses = _powers(max(PIECE, 1 << (len(piece) - 1).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(table[piece] * powers[:len(piece)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * inverses[starts]))
        firsts.append(starts + at)
        at = end
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.searchsorted(np.concatenate(firsts), np.concatenate([[0], text_ends]))
    return np.concatenate(hashes), bounds


def hash_runs(words: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; empty for fewer words."""
    n = len(words) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    runs = np.full(n, seed + 1, np.uint64)
    for i in range(width):
        runs = (runs ^ words[i:i + n]) * np.uint64(_BASE)
        runs ^= runs >> np.uint64(32)
    return mix(runs)
