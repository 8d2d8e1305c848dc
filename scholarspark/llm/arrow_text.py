"""Vectorised views of text columns inside Arrow batches: words, their hashes and word-sequence hashes.

Words are runs of bytes other than ASCII white space. All work is on byte
arrays of a few megabytes at a time, so memory does not depend on how many
documents a batch holds (one document is the least that is taken at once).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

# Words of more bytes are hashed one by one.
_LONG_WORD = 256

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds at most ``max_bytes`` (or a single row)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


class Words:
    """Where the words of each row lie: byte ``starts`` and ``ends``; row r has words ``first[r]`` to ``first[r + 1]``."""

    def __init__(self, column: pa.Array):
        self.data, self.rows = text_bytes(column)
        inside = ~SPACE[self.data]
        joined = np.zeros(len(inside) + 1, bool)  # byte i continues the word of byte i - 1
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.rows] = False
        self.starts = np.flatnonzero(inside & ~joined[:-1])
        self.ends = np.flatnonzero(inside & ~joined[1:]) + 1
        self.first = np.searchsorted(self.starts, self.rows)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        long = np.flatnonzero(lengths > _LONG_WORD)
        if len(long):
            # Sums of powers repeat for some pairs of long words, so these few are hashed one by one.
            found = np.array([xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]]) for i in long], np.uint64)
            short = Words.__new__(Words)
            short.data, short.starts, short.ends = self.data, self.starts, np.where(lengths > _LONG_WORD, self.starts + 1, self.ends)
            out = short.hashes()
            out[long] = found
            return out
        powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
        edges = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=edges[1:])
        within = np.arange(edges[-1]) - np.repeat(edges[:-1], lengths)
        at = within + np.repeat(self.starts, lengths)
        return mixed(np.add.reduceat(_BYTE_VALUES[self.data[at]] * powers[within], edges[:-1]))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def sequence_hashes(words: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of ``n`` consecutive entries of ``words`` (rows are not told apart); other seeds give other hashes."""
    words = mixed(words + np.uint64(seed)) if seed else words
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out = out * _STEP + words[k : len(words) - n + 1 + k]
    return mixed(out)
