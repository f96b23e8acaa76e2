"""Near-duplicate texts by SimHash fingerprints compared bit plane by bit plane.

A text's fingerprint has a bit set where more than half of the 64-bit hashes of its word
shingles have it set.  Fingerprints within ``radius`` bits of each other are linked.  The
64 bits are cut into ``radius + 2`` bands: two fingerprints within the radius agree in two
bands at least, so each fingerprint is filed under every pair of its bands and only rows of
one bucket are compared.  Inside a task the fingerprints are stored as 64 vertical bit
planes; one word operation then updates 64 distances, kept in carry-save counters, and words
in which every distance has passed the radius are abandoned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.linking import connected_components, split_buckets, unite, whole_runs
from tidyledger.llm.tokens import whole_text
from tidyledger.operators.sizing import materialize

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
SHIFTS = 256


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The SimHash of one text; 0 for a text without words."""
    found = WORD.findall(text.lower())
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    last = ends[min(shingle_words, len(found)) - 1:].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[i:j], SEED) for i, j in zip(starts, last, strict=False)),
                         np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``node`` (the id), ``text_key`` (a hash of the text) and ``code`` (the fingerprint as a signed
    long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py(), shingle_words) for t in batch.column(2).cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.array(codes, np.uint64).view(np.int64))], ["node", "text_key", "code"])

    rows = docs.select(F.col(id_col).cast("long").alias("node"), F.xxhash64(text_col).alias("text_key"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(run, "node long, text_key long, code long")


def bit_planes(codes: np.ndarray) -> np.ndarray:
    """64 rows of packed words: word w of plane k holds bit k of codes 64w to 64w+63."""
    padded = np.zeros(-(-len(codes) // 64) * 64 + 64, "<u8")
    padded[:len(codes)] = codes
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def close_pairs(codes: np.ndarray, buckets: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers with equal (adjacent) buckets and codes within ``radius`` bits.

    Row i is compared with row i + shift for growing shifts, 64 rows to a word and many
    shifts at a time.
    """
    count, planes = len(codes), bit_planes(codes)
    after = np.searchsorted(buckets, buckets, "right") - np.arange(count)  # rows left in the bucket
    width = max(1, int(radius).bit_length())
    for first in range(1, int(after.max(initial=0)), SHIFTS):
        word, shift, wanted = [], [], []
        for d in range(first, min(first + SHIFTS, int(after.max()))):
            bits = np.packbits(after > d, bitorder="little")
            bits = np.pad(bits, (0, -len(bits) % 8)).view("<u8")
            used = np.flatnonzero(bits)
            word.append(used)
            shift.append(np.full(len(used), d))
            wanted.append(bits[used])
        word, shift, far = np.concatenate(word), np.concatenate(shift), ~np.concatenate(wanted)
        # A counter starts so that it overflows once a distance passes the radius.
        start = 2 ** width - 1 - radius
        sums = [np.full(len(word), np.uint64(0xFFFFFFFFFFFFFFFF) if start >> k & 1 else np.uint64(0)) for k in range(width)]
        for k, plane in enumerate(planes):
            there, by = word + shift // 64, (shift % 64).astype(np.uint64)
            moved = plane[there] >> by
            np.bitwise_or(moved, plane[np.minimum(there + 1, len(plane) - 1)] << (np.uint64(64) - by), out=moved, where=by > 0)
            carry = plane[word] ^ moved
            for s in sums:
                s[:], carry = s ^ carry, s & carry
            far |= carry
            if k % 8 == 7:
                open_ = far != np.uint64(0xFFFFFFFFFFFFFFFF)
                if not open_.all():
                    word, shift, far, sums = word[open_], shift[open_], far[open_], [s[open_] for s in sums]
                if not len(word):
                    break
        if len(word):
            near, bit = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            left = word[near] * 64 + bit
            yield left, left + shift[near]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    radius: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex digits),
    ``component_id``, the smallest id reachable by links, and ``text_key``, a hash of the text, which
    tells rows with one id apart.

    A null text counts as empty, and texts without words have fingerprint zero.  Rows with
    equal fingerprints are linked; rows repeated under one id stay separate rows of one
    component.  Rows without an id get a fingerprint and no component.  An empty table gives
    an empty result, and other columns are not read.
    """
    if not 0 <= radius <= 30:
        raise ValueError("radius must be between 0 and 30")
    coded = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    classes = coded.filter("node is not null").groupBy("code").agg(F.min("node").alias("node"))

    edges_at = np.linspace(0, 64, radius + 3).astype(int)
    bands = [(1 << int(hi)) - (1 << int(lo)) for lo, hi in zip(edges_at[:-1], edges_at[1:], strict=True)]
    masks = [int(np.array(x | y, np.uint64).view(np.int64)) for x, y in combinations(bands, 2)]
    filed = classes.select("node", "code", F.explode(F.array(
        *[F.xxhash64(F.lit(k), F.col("code").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)])).alias("bucket"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(frames):
            node, roots = frame["node"].to_numpy(), np.arange(len(frame))
            for a, b in close_pairs(frame["code"].to_numpy().view(np.uint64), frame["bucket"].to_numpy(), radius):
                unite(roots, a, b)
            linked = np.flatnonzero(roots != np.arange(len(frame)))
            yield pd.DataFrame({"a": node[linked], "b": node[roots[linked]]})

    links = (split_buckets(filed).select("bucket", "node", "code").repartition("bucket").sortWithinPartitions("bucket")
             .mapInPandas(compare, "a long, b long"))
    components = connected_components(links)
    classes = classes.join(components, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return (coded.join(classes, "code", "left")
            .select(F.col("node").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("node").isNotNull(), F.col("component_id")).alias("component_id"), "text_key"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                         radius: int = 4) -> DataFrame:
    """``docs`` without the rows whose component has a smaller id; columns stay as they are.  Rows with
    a null id stay, and of rows with one id only those with a near duplicate go."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, radius)
    gone = found.filter(F.col("component_id") != F.col(id_col)).select(
        F.col(id_col).alias("_gone"), F.col("text_key").alias("_gone_text"))
    return docs.join(gone, (docs[id_col] == gone["_gone"]) & (F.xxhash64(docs[text_col]) == gone["_gone_text"]), "left_anti")
