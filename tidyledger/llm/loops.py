"""Find words that repeat periodically, and collapse each repetition to its first period.

Words are appended to a stream.  Once a block of 1, 2, 4, ... words is complete, a catcher waits for
it: every appended word completes one suffix of each of these lengths, and the suffix is compared with
the blocks that lie two to four block lengths back.  A match is half of a possible square; it is
stretched to both sides as far as words one period apart agree, and squares of one period that
overlap merge into one run.  All comparisons are between hashes, those of 2^k words made from those of 2^(k-1),
so a word costs a few steps per block length, and a batch of texts advances in one go: texts follow
one another in the stream, each ended by a word that occurs nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.tokens import mix, slices, words

BASE = np.uint64(0xD6E8FEB86659FD93)
BATCH_BYTES = 1 << 19  # texts of about this size together advance in one go
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class RunCatcher:
    """The periodic runs of a growing stream of words, each given as a 64-bit hash.

    A run is a stretch whose smallest period fits into it at least ``powers`` (2 or more) times, which is
    ``least_length`` words or longer, and which no neighbouring word extends.  ``longest_text`` bounds
    the length of any run, where it is known.
    """

    def __init__(self, powers: int = 2, least_length: int = 2, longest_text: int | None = None):
        if powers < 2:
            raise ValueError("a run holds its period at least twice")
        self.powers, self.least_length, self.longest = powers, least_length, longest_text
        # names[k] holds the hash of the 2^k words from each place on.
        self.names = [np.empty(0, np.uint64)]
        self.caught = np.empty((2, 0), np.int64)  # start and period of all repetitions met so far

    def append(self, hashes: np.ndarray) -> None:
        """Append words; it makes no difference whether they come one by one or together."""
        done = [len(n) for n in self.names]
        self.names[0] = np.concatenate([self.names[0], hashes])
        size, level = 1, 0
        while 2 * size <= min(len(self.names[0]), self.longest or len(self.names[0])):
            if level + 1 == len(self.names):
                self.names.append(np.empty(0, np.uint64))
                done.append(0)
            lower, known = self.names[level], len(self.names[level + 1])
            both = mix(lower[known:len(lower) - size] * BASE + lower[known + size:])
            self.names[level + 1] = np.concatenate([self.names[level + 1], both])
            size, level = 2 * size, level + 1
        for level, first in enumerate(done):
            self._catch(level, first)

    def _catch(self, level: int, first: int) -> None:
        """Compare the suffixes of 2^level words that start at ``first`` or later with earlier blocks."""
        names, size = self.names[level], 1 << level
        if level and self.powers * 2 * size > (self.longest or len(self.names[0])):
            return
        suffix = np.arange(first, len(names))
        for back in (1, 2, 3) if level == 0 else (2, 3):
            block = (suffix // size - back) * size
            ok = block >= 0
            ok[ok] = names[block[ok]] == names[suffix[ok]]
            again = ok.copy()
            again[size:] &= ~ok[:-size]  # the block before matches at the same distance
            block, period = block[again], suffix[again] - block[again]
            for copy in range(2, self.powers):  # further copies, as far as they are complete
                at = block + copy * period
                same = (at >= len(names)) | (names[np.minimum(at, len(names) - 1)] == names[block])
                block, period = block[same], period[same]
            self._keep(block, period, size)

    def _keep(self, block: np.ndarray, period: np.ndarray, size: int) -> None:
        """Stretch matches of ``size`` words and remember those that are runs or can still become one."""
        # A match within a run of a period no longer than the block only repeats that run.
        start, length, _ = self.runs(size)
        if len(start) and len(block):
            order = np.argsort(start)
            start, end = start[order], np.maximum.accumulate((start + length)[order])
            at = np.searchsorted(start, block, "right") - 1
            new = (at < 0) | (end[at] < block + period + size)
            block, period = block[new], period[new]
        start = block - self._agree(block, period, -1)
        length = period + self._agree(start, period, 1)
        alive = (length >= self.powers * period) | (start + length == len(self.names[0]))
        if alive.any():
            self.caught = np.unique(np.concatenate([self.caught, np.stack([start, period])[:, alive]], axis=1), axis=1)

    def _agree(self, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on (``step`` 1) or before it (-1) equal those one period later."""
        count = np.zeros(len(at), np.int64)
        for level in reversed(range(len(self.names))):
            names, size = self.names[level], 1 << level
            rows = np.arange(len(at))
            while len(rows):
                low = at[rows] + count[rows] if step > 0 else at[rows] - count[rows] - size
                inside = (low >= 0) & (low + period[rows] < len(names))
                rows, low = rows[inside], low[inside]
                same = names[low] == names[low + period[rows]]
                rows = rows[same]
                count[rows] += size
        return count

    def runs(self, longest_period: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and period of all runs, by start, then period."""
        start, period = self.caught[:, self.caught[1] <= (longest_period or len(self.names[0]))]
        length = period + self._agree(start, period, 1)
        enough = length >= np.maximum(self.least_length, self.powers * period)
        start, length, period = start[enough], length[enough], period[enough]
        # A run also has the multiples of its period; then all of them span the same words.
        order = np.lexsort([period, length, start])
        start, length, period = start[order], length[order], period[order]
        first = np.ones(len(start), bool)
        first[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
        start, length, period = start[first], length[first], period[first]
        order = np.lexsort([period, start])
        return start[order], length[order], period[order]


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, case kept."""
    if not len(start):
        return np.empty(0, np.uint64)
    length = end - start
    first = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(first, length)
    powers = np.cumprod(np.full(int(length.max()), BASE), dtype=np.uint64)
    return mix(np.add.reduceat((data[place + np.repeat(start, length)].astype(np.uint64) + np.uint64(1)) * powers[place], first))


def marks(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` places lies in one of the ranges, which may overlap."""
    change = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def collapse(data: np.ndarray, offsets: np.ndarray, powers: int, least_length: int) -> tuple[pa.Array, pa.Array]:
    """The collapsed texts and the runs of several texts, given by their bytes and offsets."""
    texts = len(offsets) - 1
    start, end = words(data, offsets)
    text = np.searchsorted(offsets, start, "right") - 1
    count = np.bincount(text, minlength=texts)
    # In the stream each text is followed by a word of its own; so word i of text t stands at i + t.
    stream = np.empty(len(start) + texts, np.uint64)
    stream[np.arange(len(start)) + text] = hash_words(data, start, end)
    closing = np.cumsum(count) + np.arange(texts)
    stream[closing] = mix(np.arange(1, texts + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
    catcher = RunCatcher(powers, least_length, int(count.max()))
    catcher.append(stream)
    first, length, period = catcher.runs()
    owner = np.searchsorted(closing, first)

    kept = np.flatnonzero(~marks(first + period - owner, first + length - owner, len(start)))
    last = np.append(np.diff(text[kept]) != 0, True)[:len(kept)]
    spaced = np.where(last, end[kept], end[kept] + 1)  # a word takes one space along, unless it is its text's last
    out = data.copy()
    out[end[kept][~last]] = ord(" ")
    shown = marks(start[kept], spaced, len(data))
    sizes = np.append(0, np.cumsum(shown))[offsets]
    collapsed = pa.LargeStringArray.from_buffers(texts, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(out[shown])).cast(pa.string())

    base = np.append(0, closing[:-1] + 1)[owner]
    found = pa.StructArray.from_arrays([pa.array(first - base), pa.array(length), pa.array(period)], fields=list(RUNS.value_type))
    per_text = np.append(0, np.cumsum(np.bincount(owner, minlength=texts))).astype(np.int32)
    return collapsed, pa.ListArray.from_arrays(pa.array(per_text), found)


def collapse_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", powers: int = 4, least_length: int = 6) -> DataFrame:
    """``docs`` with each periodic run of words cut down to its first period, and ``runs_col``, the runs
    that were found, by start, then period: number of the first word (from 0), length and period in words.

    Words are runs of anything but white space, compared exactly; in the result one space separates them.
    A word goes if any run holds it after that run's first period.  A null text stays null and has
    no runs, like an empty one.  Other columns and repeated rows stay as they are; an empty table gives an
    empty result.  A text is held in one task, together with some 150 bytes for each of its words.
    """
    if runs_col in docs.columns:
        raise ValueError(f"docs already has a column {runs_col}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, texts = batch.schema.get_field_index(text_col), batch.column(text_col)
            first = 0
            for data, offsets in slices(texts.fill_null(""), BATCH_BYTES):
                collapsed, found = collapse(data, offsets, powers, least_length)
                part = batch.slice(first, len(collapsed))
                first += len(collapsed)
                columns = part.columns
                columns[at] = pc.if_else(columns[at].is_null(), pa.scalar(None, pa.string()), collapsed)
                yield pa.RecordBatch.from_arrays([*columns, found], [*batch.schema.names, runs_col])

    kind = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return docs.mapInArrow(run, docs.withColumn(runs_col, F.lit(None).cast(kind)).schema)
