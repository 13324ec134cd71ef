"""Hashes of words and word shingles for whole Arrow columns, in numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return; A to Z count as lower case.  Hashes depend on the text
alone, so every task and every run gets the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Most text bytes that are hashed at once; longer texts are taken alone.
SLICE_BYTES = 1 << 18


def _table() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256)
    codes[65:91] += 32
    values = mix((codes + 1).astype(np.uint64) * BASE)
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    return values, space


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


VALUES, SPACE = _table()


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, INVERSE):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    up, down = _powers(max(SLICE_BYTES * 2, 1 << max(n - 1, 1).bit_length()))
    return up[:n], down[:n]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, offsets) over slices of a text column; null counts as empty."""
    texts = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return
    data = np.frombuffer(texts.buffers()[2], np.uint8) if offsets[-1] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word; none reaches from one text into the next."""
    n = len(data)
    space = SPACE[data]
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    edges = offsets[:-1][offsets[:-1] < n]
    before[edges] = True
    after[edges[edges > 0] - 1] = True
    return np.flatnonzero(~space & before), np.flatnonzero(~space & after)


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words start (one more entry than texts)."""
    starts, ends = word_spans(data, offsets)
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up, out=total[1:])
    hashes = mix((total[ends + 1] - total[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, text after text, and where each text's start.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    counts = np.diff(bounds)
    have = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(have)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * BASE) | np.uint64(1)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(size):
        rolled += padded[k : k + len(words)] * factors[k]
    first = np.repeat(bounds[:-1] - out_bounds[:-1], have)
    out = rolled[first + np.arange(out_bounds[-1])]
    for t in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[bounds[t] : bounds[t + 1]]
        out[out_bounds[t]] = (own * factors[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), out_bounds


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text of a column, in row order."""
    for _, data, offsets in text_slices(column):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets), size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = np.sort(hashes[a:b])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own
