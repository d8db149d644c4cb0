"""Vectorised words of Arrow text columns.

A word is a longest stretch of bytes other than space and the control
characters 9 to 13, taken unchanged from the UTF-8 text.  Every word gets a
64-bit code that depends on its bytes alone, so any task gives the same word the
same code.  All functions work on whole Arrow columns with numpy; nothing
loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _byte_codes(salt: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03) + np.uint64(salt))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int, base: int = int(_BASE)) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        up = np.full(size, base, dtype=np.uint64)
        down = np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        have = _POWERS[base] = (np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64))
    return have[0][:n], have[1][:n]


def release_memory() -> None:
    """Give back what earlier stages have left in this worker process: powers and Arrow's free blocks."""
    _POWERS.clear()
    pa.default_memory_pool().release_unused()


def span_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               base: int = int(_BASE)) -> np.ndarray:
    """A 64-bit code of every values[start:end], equal for equal contents."""
    up, down = powers(len(values) + 1, base)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=total[1:], dtype=np.uint64)
    sums = (total[ends] - total[starts]) * down[starts]
    return mix(sums + (ends - starts).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                  size: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` text bytes, or one longer row."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(lengths), 0
        while at < len(lengths):
            done = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, done + size, side="right")))
            yield batch.slice(at, end - at)
            at = end


class Words:
    """The words of a text column: codes, byte spans and the first word of each row."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[offsets[0]:offsets[-1]]
        self.rows = offsets - offsets[0]
        letter = ~_SPACES[self.data]
        edge = np.zeros(len(letter) + 1, dtype=bool)
        edge[self.rows] = True
        first = letter & edge[:-1]
        first[1:] |= letter[1:] & ~letter[:-1]
        last = letter & edge[1:]
        last[:-1] |= letter[:-1] & ~letter[1:]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        #: words of row i are first[i] to first[i + 1]
        self.first = np.searchsorted(self.starts, self.rows)

    def codes(self, lower: bool = False, salt: int = 0) -> np.ndarray:
        """Word codes; ``lower`` reads A-Z as a-z."""
        table = _byte_codes(salt)
        if lower:
            table = table.copy()
            table[65:91] = table[97:123]
        return span_codes(table[self.data], self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def joined(self, row: int, keep: np.ndarray | None = None) -> bytes:
        """Words of a row joined by single spaces, all or those marked in ``keep``."""
        a, b = self.rows[row], self.rows[row + 1]
        words = self.data[a:b].tobytes().split()
        if keep is not None:
            words = [words[i] for i in np.flatnonzero(keep).tolist()]
        return b" ".join(words)
