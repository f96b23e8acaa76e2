"""Mine hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

The search uses an inverted multi-index.  Vectors are cut in two halves, each half is assigned to the nearest of a
few codewords, and the pairs of codewords form cells.  For an anchor, a cell's score cannot exceed the sum of two
half scores: the inner product with the codeword plus the length of the anchor's half times the radius of the
codeword's members.  A heap merges the two sorted lists of half scores and visits cells in falling order
of that sum; once it lies below everything still wanted, the result is certified to be exact.

Rows are dealt by hash into segments of bounded size, each with an index of its own, and anchors into
blocks.  Each segment meets each block in a task, and the best rows of all segments are merged.  So a label or a cell
that holds most rows burdens no single task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.operators.sizing import materialize

CODEWORDS = 16
SAMPLE_ROWS = 10_000       # rows that the codewords are fitted on
SEGMENT_ROWS = 1 << 14
BLOCK_ANCHORS = 1 << 10
ROWS_AT_ONCE = 512
FOUND = "anchor_id long, positive_id long, positive_score double, found_id long, score double"


def fit_codewords(sample: np.ndarray, count: int = CODEWORDS, rounds: int = 10) -> np.ndarray:
    """``count`` codewords for the rows of ``sample`` (k-means from evenly spaced rows)."""
    words = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)].copy()
    for _ in range(rounds):
        nearest = nearest_word(sample, words)
        for k in np.unique(nearest):
            words[k] = sample[nearest == k].mean(axis=0)
    return words


def nearest_word(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words ** 2).sum(axis=1) - 2 * rows @ words.T, axis=1)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of half scores by falling sum: the sum and the place of either half."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


@dataclass
class ScoreWindow:
    """The best ``count`` rows found so far with a score from ``low`` to ``high`` hundredths."""

    low: float
    high: float
    count: int
    scores: np.ndarray
    ids: np.ndarray

    @property
    def wanted(self) -> float:
        """Rows below this score cannot enter any more."""
        low = self.low / 100 - abs(self.low) * 1e-12 if np.isfinite(self.low) else self.low
        return max(low, self.scores[-1]) if len(self.scores) == self.count else low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        some = (scores >= self.wanted) & (100 * scores >= self.low) & (100 * scores <= self.high)
        if some.any():
            scores, ids = np.append(self.scores, scores[some]), np.append(self.ids, ids[some])
            best = np.lexsort([ids, -scores])[:self.count]
            self.scores, self.ids = scores[best], ids[best]


class MultiIndex:
    """The rows of one segment in the cells of two codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        half = codebooks[0].shape[1]
        self.books, self.radii, codes = codebooks, [], []
        for part, book in zip((vectors[:, :half], vectors[:, half:]), codebooks, strict=True):
            code = nearest_word(part, book)
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, np.linalg.norm(part - book[code], axis=1))
            self.radii.append(radius)
            codes.append(code)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.at = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def visit(self, anchor: np.ndarray, highest: float) -> Iterator[tuple[float, np.ndarray]]:
        """Rows by falling bound of their cells, some cells at a time, without those that must score above ``highest``."""
        half = self.books[0].shape[1]
        parts = anchor[:half], anchor[half:]
        middle = [book @ part for book, part in zip(self.books, parts, strict=True)]
        # The sums are rounded, so bounds are a little wider than they need to be.
        reach = [np.linalg.norm(part) * radius * (1 + 1e-9) + 1e-9 * np.abs(m).max() for part, radius, m in zip(parts, self.radii, middle, strict=True)]
        rows, size, top = [], 0, -np.inf
        for bound, i, j in cells_by_bound(middle[0] + reach[0], middle[1] + reach[1]):
            cell = i * len(middle[1]) + j
            first, last = self.at[cell], self.at[cell + 1]
            if first == last or middle[0][i] - reach[0][i] + middle[1][j] - reach[1][j] > highest:
                continue
            top = max(top, bound)
            rows.append(np.arange(first, last))
            size += last - first
            if size >= ROWS_AT_ONCE:
                yield top, np.concatenate(rows)
                rows, size, top = [], 0, -np.inf
        if rows:
            yield top, np.concatenate(rows)

    def search(self, anchor_id: int, anchor: np.ndarray, label: int, same_label: bool, windows: list[ScoreWindow]) -> None:
        """Fill the windows with the best rows of the anchor's label, or of all others."""
        for bound, rows in self.visit(anchor, max(w.high for w in windows) / 100):
            if bound < min(w.wanted for w in windows):
                return
            rows = rows[((self.labels[rows] == label) == same_label) & (self.ids[rows] != anchor_id)]
            scores = self.vectors[rows] @ anchor
            for window in windows:
                window.add(scores, self.ids[rows])


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def search_segments(rows: DataFrame, anchors: DataFrame, codebooks: list[np.ndarray], count: int, same_label: bool) -> DataFrame:
    """The best ``count`` rows for every anchor and each of its windows.

    ``anchors`` holds anchor_id, anchor_label, anchor (its vector) and ``windows``, a list of (positive_id, positive_score, low, high)."""
    blocks = 1 + anchors.count() // BLOCK_ANCHORS
    segments = 1 + rows.count() // SEGMENT_ROWS
    left = rows.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(segments)).alias("segment"), F.explode(numbers(blocks)).alias("block"))
    right = anchors.withColumns({"block": F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)), "segment": F.explode(numbers(segments))})

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(found) and len(asked):
            index = MultiIndex(found.column("id").to_numpy(), found.column("label").to_numpy(), matrix(found.column("vector")), codebooks)
            for row, vector in zip(asked.drop_columns(["anchor"]).to_pylist(), matrix(asked.column("anchor")), strict=True):
                windows = [ScoreWindow(w["low"], w["high"], count, np.empty(0), np.empty(0, np.int64)) for w in row["windows"]]
                index.search(row["anchor_id"], vector, row["anchor_label"], same_label, windows)
                for w, got in zip(row["windows"], windows, strict=True):
                    out += [(row["anchor_id"], w["positive_id"], w["positive_score"], i, s) for i, s in zip(got.ids.tolist(), got.scores.tolist(), strict=True)]
        columns = list(zip(*out, strict=True)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
        names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})

    found = left.groupBy("segment", "block").cogroup(right.groupBy("segment", "block")).applyInArrow(search, FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its ``positives`` most similar rows of the same label, the ``negatives`` most
    similar rows of other labels whose score lies within ``window`` percent of the positive's.

    Scores are inner products in double precision; ties go to the smaller id.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.  Ids and labels are whole numbers.  Rows with a null
    id or label, or a vector that is null or holds null or non-finite components take no part; of rows that share an id,
    the one with the smallest label and vector counts.  An empty table, or one without anchors, gives an empty result.  All vectors have the same
    length.  Codewords are fitted on ``SAMPLE_ROWS`` rows; they decide how fast a search ends, not what it finds.
    """
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
    rows = materialize(rows.withColumn("_anchor", F.coalesce(anchors, F.lit(False))).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), "_anchor")).alias("r"))
        .select("id", "r.*"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    points = matrix(sample.column("vector")) if len(sample) else np.zeros((1, 2))
    half = (points.shape[1] + 1) // 2
    codebooks = [fit_codewords(points[:, :half]), fit_codewords(points[:, half:])]

    asked = rows.filter("_anchor").select(F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor"))
    number = F.lit(None).cast("long")
    whole = F.array(F.struct(number.alias("positive_id"), F.lit(None).cast("double").alias("positive_score"),
                             F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    nearest = search_segments(rows, asked.withColumn("windows", whole), codebooks, positives, True)
    wanted = materialize(nearest.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.col("score") * window[0]).alias("low"), (F.col("score") * window[1]).alias("high"))).alias("windows")))
    found = search_segments(rows, asked.join(wanted, "anchor_id"), codebooks, negatives, False)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
