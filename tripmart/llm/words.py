"""Word spans and word hashes of many texts at once, for use inside Spark tasks.

Texts are handled as UTF-8 bytes in blocks of about a megabyte, so that memory stays bounded
whatever the number of rows in a batch; only a single text longer than that makes a larger block.
A word is a run of bytes other than white space (0x20 and 0x09 to 0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: A random 64-bit value per byte, and an odd base with its inverse modulo 2^64.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for ``size`` positions at least."""
    return _powers(max(BLOCK_BYTES * 2, 1 << int(size - 1).bit_length()) if size > 1 else BLOCK_BYTES * 2)


class Block:
    """Some rows' texts, end to end: ``data[starts[i]:starts[i + 1]]`` is row ``first + i``."""

    def __init__(self, first: int, data: np.ndarray, starts: np.ndarray):
        self.first, self.data, self.starts = first, data, starts
        self.rows = len(starts) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of set bytes; a run never crosses texts."""
        n = len(inside)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        cut = np.zeros(n + 1, bool)
        cut[self.starts] = True
        before = np.concatenate(([False], inside[:-1])) & ~cut[:n]
        after = np.concatenate((inside[1:], [False])) & ~cut[1:]
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(~WHITE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes, equal for equal bytes wherever they stand."""
        up, down = powers(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in blocks of about ``size`` bytes; null counts as empty."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def windows(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``width`` consecutive words of one text, and the index of its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += hashes[k : k + n] * np.uint64(pow(_BASE, 2 * k + 3, 2**64))
    at = np.flatnonzero(rows[:n] == rows[width - 1 :])
    return mix(total[at]), at


def whole(texts: pa.Array) -> Block:
    """All texts of a column as one block."""
    return next(blocks(texts, 1 << 62), Block(0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))


def slices(batch: pa.RecordBatch, *texts: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose ``texts`` hold about ``size`` bytes together."""
    total = np.zeros(batch.num_rows, np.int64)
    for name in texts:
        total += pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(total) // size
    edges = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [batch.num_rows]))
    for a, b in zip(edges[:-1], edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as hashes, and the rows they belong to.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    starts, ends = block.words()
    rows, hashes = block.row_of(starts), block.hashes(starts, ends)
    grams, at = windows(hashes, rows, width)
    parts = [(grams, rows[at])]
    words = np.bincount(rows, minlength=block.rows)
    for few in range(1, width):
        if (words == few).any():
            grams, at = windows(hashes, rows, few)
            short = words[rows[at]] == few
            parts.append((grams[short], rows[at][short]))
    grams, of = (np.concatenate(x) for x in zip(*parts))
    _, first = np.unique(mix(grams ^ mix(of.astype(np.uint64))), return_index=True)
    first.sort()
    order = first[np.argsort(of[first], kind="stable")]
    return grams[order], of[order]
