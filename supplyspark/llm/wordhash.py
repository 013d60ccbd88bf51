"""Hashes of words and word shingles for whole Arrow batches of texts.

Words are the longest runs of anything but a space or one of the control
characters 0x09 to 0x0D. A polynomial hash over running byte sums gives every
word of a batch at once, so no Python code runs per word. Texts are taken in
blocks of a few megabytes to keep memory flat however long a batch is; a text
longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


class WordBlock(NamedTuple):
    """Words of the texts ``first`` to ``last`` (exclusive) of a batch."""

    first: int
    last: int
    hashes: np.ndarray  # uint64, one per word
    bounds: np.ndarray  # words of text i lie in bounds[i] .. bounds[i + 1]
    data: np.ndarray  # the block's bytes
    starts: np.ndarray  # byte where each word starts
    ends: np.ndarray  # byte after each word
    sums: np.ndarray  # running sums behind the hashes

    def prefixes(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of every word."""
        return _span_hashes(self.sums, self.starts, np.minimum(self.starts + size, self.ends))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


@lru_cache(maxsize=2)
def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def word_blocks(texts: pa.Array | pa.ChunkedArray, lower: bool = True) -> Iterator[WordBlock]:
    """Word hashes of a text column, block by block. Null texts have no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        yield _hash_block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], lower)
        first = last


def _hash_block(first: int, last: int, data: np.ndarray, offsets: np.ndarray, lower: bool) -> WordBlock:
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return WordBlock(first, last, none.astype(np.uint64), np.zeros(last - first + 1, np.int64), data, none, none,
                         np.zeros(1, np.uint64))
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes(lower)[data] * _powers(_BASE, _table_size(data))[: len(data)], out=sums[1:])
    return WordBlock(first, last, _span_hashes(sums, starts, ends), np.searchsorted(starts, offsets), data, starts,
                     ends, sums)


def _table_size(data: np.ndarray) -> int:
    return 1 << max(20, len(data).bit_length())


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, _table_size(sums[1:]))[starts])


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct shingle hashes, sorted; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    length = min(size, len(words))
    joined = np.full(count, length, dtype=np.uint64)
    for k in range(length):
        joined = joined * np.uint64(0x2545F4914F6CDD1D) + words[k : k + count]
    return np.unique(mix(joined))
