"""Words and fingerprints of many texts at once, on the bytes that Arrow hands to a task.

A batch of texts is one byte buffer with offsets, so words are found and hashed for all texts
together with NumPy instead of one Python string at a time.  Words are runs of bytes outside a
separator table; in UTF-8 every byte of a non-ASCII character is 0x80 or above, so a table of single
bytes is exact for separator classes made of ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Several arrays of 8 bytes a byte are made for each block, so small blocks keep a worker small.
BLOCK_BYTES = 250_000
_ODD = 0x9E3779B97F4A7C15  # the golden ratio in 64 bits; odd, so it has an inverse
_MASK = (1 << 64) - 1
#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters.
NON_ALPHANUMERIC = np.array([c < 0x80 and not chr(c).isalnum() for c in range(256)])
LOWER = np.array([c + 32 if 0x41 <= c <= 0x5A else c for c in range(256)], dtype=np.uint8)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES[LOWER]


@dataclass
class Block:
    """Consecutive texts of a batch: rows ``first`` to ``first + len(offsets) - 1``, nulls as empty texts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into runs of rows of about ``limit`` bytes; a longer text is a block of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Block(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


@dataclass
class Words:
    """Byte ranges of the words of a block; text i has words ``first[i]`` to ``first[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(block: Block, separators: np.ndarray = WHITESPACE) -> Words:
    """Every maximal run of non-separator bytes; words end where their text ends."""
    inside = ~separators[block.data]
    if not len(inside):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(block.rows + 1, np.int64))
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = np.unique(block.offsets[1:-1])
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, block.offsets))


class _PowerTables(dict):
    """Tables by base; each process makes its own, so they never travel with a function that Spark sends."""

    def __reduce__(self):
        return _PowerTables, ()


_powers = _PowerTables()


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n + n // 8, 2 * BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``range_hash`` gives the hash of any range."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_ODD, len(values)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the value ranges [start, end); equal ranges have equal hashes wherever they lie."""
    inverse = _powers_of(pow(_ODD, -1, 1 << 64), len(sums))
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + lengths * np.uint64(0xD6E8FEB86659FD93))


def byte_values(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """A random 64-bit value for each byte, with A-Z as a-z if ``lower``."""
    return (_LOWER_VALUES if lower else _BYTE_VALUES)[data]


def word_hashes(block: Block, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return range_hash(prefix_hash(byte_values(block.data, lower)), words.starts, words.ends)


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Start of every window of ``length`` consecutive items that stays within one text."""
    n = int(first[-1])
    if n < length:
        return np.zeros(0, np.int64)
    inside = np.zeros(n + 1, np.int64)
    fits = first[1:] - first[:-1] >= length
    np.add.at(inside, first[:-1][fits], 1)
    np.add.at(inside, first[1:][fits] - length + 1, -1)
    return np.flatnonzero(np.cumsum(inside[:-1]))


def covered(starts: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` items lie in any of the windows."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + length, -1)
    return np.cumsum(depth[:-1]) > 0
