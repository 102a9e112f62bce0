"""Hashes of all words in a batch of texts, computed on the batch's bytes at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, without collisions."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def word_hashes(texts: pa.Array, piece: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """64-bit hashes of the words of each text, A-Z taken as a-z.

    Words are separated by ASCII white space; a null text has none. Yields (index of
    the first text, hashes, bounds) for runs of texts of about ``piece`` bytes: text i of
    a run has ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + piece, "right")) - 1)
        x, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        word = (x != 32) & ((x - np.uint8(9)) > 4)
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        inner = at[:-1][at[:-1] < len(x)]
        begins[inner] = word[inner]
        starts = np.flatnonzero(begins)
        if len(starts):
            powers, inverse = _powers_up_to(len(x))
            small = x + ((x - np.uint8(65)) < 26) * np.uint8(32) + np.uint8(1)
            sums = np.add.reduceat(np.where(word, small, np.uint8(0)) * powers, starts)
            hashes = mix(sums * inverse[starts])
        else:
            hashes = np.zeros(0, np.uint64)
        yield first, hashes, np.searchsorted(starts, at)
        first = last
