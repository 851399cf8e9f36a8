"""Vectorised hashes of words and byte strings in Arrow text columns.

The hash of a byte string is a polynomial modulo 2**64, taken from running sums,
so the hash of any span of a text costs one subtraction and one product. A final
mixing step spreads it over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers_for(base: int, size: int) -> np.ndarray:
    return powers(base, 1 << max(20, int(size).bit_length()))[:size]


class SpanHashes:
    """Hashes of any spans of one byte array."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers_for(BASE, len(data)), out=self.sums[1:])
        self.back = powers_for(INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of each window of ``width`` bytes."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.back[:len(self.sums) - width])


def text_chunks(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 20
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of whole rows with about ``size`` bytes of text: rows, their bytes, and each row's bounds.

    Nulls count as empty. One longer text makes a run of its own.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, end - at), data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def word_bounds(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes without ASCII white space; none crosses a position in ``breaks``."""
    solid = ~IS_SPACE[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    inner = breaks[(breaks > 0) & (breaks < len(data))]
    begins[inner] = solid[inner]
    stops[inner - 1] = solid[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1
