"""Words of whole Arrow text columns as 64-bit hashes, a block of texts at a time.

A word is a maximal run of bytes outside a separator class. The classes used here
treat every byte above 0x7F as a letter, so working on UTF-8 bytes finds the same
words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Texts are hashed in blocks of about this many bytes, so that a task's memory
#: does not depend on how many rows an Arrow batch holds.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is set for the bytes of the given closed ranges."""
    mask = np.zeros(256, dtype=bool)
    for low, high in ranges:
        mask[low : high + 1] = True
    return mask


#: Space and the control characters from tab to carriage return.
SPACES = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII character but digits and letters.
NOT_ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    if base not in known or len(known[base]) < n:
        steps = np.full(max(n, 2 * BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known[base] = np.cumprod(steps)
    return known[base]


@dataclass
class Words:
    """Words of a block of texts; text i holds words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    #: Byte position of each word in `data`, and of each text's start and end.
    starts: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of runs of `size` words within one text, and each run's first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        rolled = run_hash([self.hashes[k : n + k] for k in range(size)])
        left = np.repeat(self.first[1:], self.counts())[:n] - np.arange(n)
        inside = np.flatnonzero(left >= size)
        return rolled[inside], inside


def run_hash(words: list) -> np.ndarray:
    """Order-dependent hash of equally long columns of word hashes."""
    rolled = np.zeros(len(words[0]), np.uint64)
    for word in words:
        rolled = rolled * np.uint64(_BASE) + word
    return mix64(rolled + np.uint64(len(words)))


def word_hashes(texts: pa.Array, separators: np.ndarray, lower: bool = True) -> Words:
    """Hash the words of a string column; `lower` maps A-Z to a-z first."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    values = mix64(np.arange(1, 257, dtype=np.uint64))
    values[separators] = 0
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    if len(starts):
        spread = values[data] * _powers(_BASE, len(data))[: len(data)]
        hashes = mix64(np.add.reduceat(spread, starts) * _powers(_INVERSE, len(data))[starts])
    else:
        hashes = np.empty(0, np.uint64)
    return Words(hashes, np.searchsorted(starts, bounds), starts, bounds, data)


def blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows whose texts hold about BLOCK_BYTES."""
    sizes = np.asarray(pa.compute.binary_length(batch.column(column)).fill_null(0))
    ends = np.cumsum(sizes, dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, side="right")))
        yield batch.slice(row, stop - row)
        row = stop
