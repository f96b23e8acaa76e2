"""Vectorised word splitting and hashing over the bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = [0x20, *range(0x09, 0x0E)]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)

# Byte classes: everything but white space; and letters only (all non-ASCII bytes count as letters).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[SPACES] = False
LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def whole_text(text: str | Column) -> Column:
    """The text itself, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def slices(column: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a text column into runs of whole texts of about ``max_bytes`` (a longer text
    comes alone).  Yields the bytes of each run and its texts' offsets (one more than texts)."""
    if isinstance(column, pa.ChunkedArray):
        for chunk in column.chunks:
            yield from slices(chunk, max_bytes)
        return
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        yield data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * _BASE
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of ``kind`` bytes that stays inside one text."""
    inside = np.concatenate([kind[data], [False]])
    before = np.concatenate([[False], inside[:-1]])
    border = np.zeros(len(inside), bool)
    border[offsets] = True
    starts = np.flatnonzero(inside & (~before | border))
    ends = np.flatnonzero(before & (~inside | border))
    return starts, ends


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z read as a-z."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE), dtype=np.uint64)
    letters = LOWER[data[place + np.repeat(starts, lengths)]].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(letters * powers[place], first))
