"""Vectorised access to text columns inside Arrow tasks.

A task receives Arrow batches of whole texts.  These helpers view a string column as one
byte array with row offsets, cut it into blocks of bounded size, and find and hash words
for a whole block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
ASCII_SPACE = np.zeros(256, dtype=bool)
ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Byte table that lower-cases A-Z only.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its row offsets (rows + 1); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, kind)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple]:
    """``(first, last, data, offsets)`` of consecutive rows with about ``max_bytes`` of text."""
    data, offsets = utf8(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), rows)
        part = offsets[first:last + 1]
        yield first, last, data[part[0]:part[-1]], part - part[0]
        first = last


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true bytes that never cross a row.

    Returns the runs' starts and ends, and per row the index of its first run (rows + 1).
    """
    size = len(inside)
    if not size:
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[heads] = inside[heads]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    tails = heads[1:] - 1
    closes[tails] = inside[tails]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, from one prefix sum over the block."""
    size = 1 << max(20, int(len(data) + 1).bit_length())
    power, inverse = _powers(size)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words, A-Z lower-cased, and each row's first word."""
    starts, ends, first = spans(~ASCII_SPACE[data], offsets)
    return hash_spans(ASCII_LOWER[data], starts, ends), first


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of ``size`` consecutive words.

    A row with fewer words has its whole sequence as its one shingle; without words it has none.
    """
    multiplier = np.uint64(0xFF51AFD7ED558CCD)
    count = max(0, len(words) - size + 1)
    rolled = np.zeros(count, np.uint64)
    for k in range(size):
        rolled = rolled * multiplier + words[k:k + count]
    rolled = mix(rolled)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            own = np.sort(rolled[a:b - size + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for word in words[a:b]:
                whole = whole * multiplier + word
            out.append(mix(whole + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
