"""Text columns as numpy arrays: word boundaries and rolling (Rabin-Karp) hashes.

All arithmetic is modulo 2**64 with an odd base, so the hash of any window comes from two
prefix sums and one multiplication by an inverse power. Symbols are mixed to random 64-bit
values first, which keeps structured text from colliding.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 20

#: True for the bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: True for all ASCII characters but letters and digits.
IS_MARK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit integers evenly over the 64-bit range, differently for each seed."""
    x = values.astype(np.uint64) + np.uint64((seed + 1) * BASE % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mixed(np.arange(256))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..size-1 of the base and of its inverse."""
    up = np.full(size, BASE, dtype=np.uint64)
    down = np.full(size, pow(BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(10, int(size).bit_length()))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """The hash of ``codes[i:i + width]`` for every i where such a window fits."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(min(len(codes), CHUNK + width))
    out = np.empty(n, dtype=np.uint64)
    for at in range(0, n, CHUNK):
        part = codes[at:at + CHUNK + width - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[:len(part)])])
        here = len(part) - width + 1
        out[at:at + here] = (sums[width:] - sums[:here]) * down[:here]
    return out


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               gaps: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word.

    Words are the longest runs without a byte marked in ``gaps``; they never cross texts.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~gaps[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every word."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK, "right")))
        first, last = int(starts[at]), int(ends[to - 1])
        up, down = powers(last - first)
        sums = np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(BYTE_CODES[data[first:last]] * up[:last - first])])
        s, e = starts[at:to] - first, ends[at:to] - first
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mixed(out)


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of ``width`` that begins at one of the distinct ``starts``."""
    step = np.zeros(size + 1, dtype=np.int32)
    step[starts] += 1
    step[starts + width] -= 1
    return np.cumsum(step[:-1]) > 0
