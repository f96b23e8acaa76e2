"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is the value of a polynomial whose coefficients are its bytes.  The
fingerprint of two joined pieces follows from theirs, by shifting the first by the length of
the second: f(xy) = f(x) * r^|y| + f(y).  So a huge document is hashed in chunks side by side
and the chunk values are combined, in whatever order they were computed.  Equal fingerprints
only make candidates: their texts are then compared chunk by chunk before any counts as a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.linking import join_groups
from tidyledger.llm.tokens import slices, whole_text
from tidyledger.operators.sizing import fits_broadcast, materialize
from tidyledger.operators.skew import hot_keys

# Two prime moduli below 2^31 (products fit 64 bits) with a base each.
PRIMES = ((2147483647, 1103515245), (2147483629, 214013))
CHUNK_BYTES = 256
CHUNK_CHARS = 1 << 16
# Up to this many shared fingerprints (8 bytes each) go to every task, so that texts need no shuffle.
SHARED_PRINTS = 1_000_000


def powers(base: int, exponents: np.ndarray, prime: int) -> np.ndarray:
    """base ** exponents modulo prime, by repeated squaring."""
    out, square, left = np.ones(len(exponents), np.uint64), np.uint64(base), exponents.astype(np.uint64)
    while left.any():
        out = np.where(left & np.uint64(1), out * square % np.uint64(prime), out)
        square, left = square * square % np.uint64(prime), left >> np.uint64(1)
    return out


def combine(first: np.ndarray, second: np.ndarray, second_length: np.ndarray, prime: int, base: int) -> np.ndarray:
    """Fingerprints of joined pieces from those of their parts."""
    return (first * powers(base, second_length, prime) + second) % np.uint64(prime)


def fingerprints(data: np.ndarray, offsets: np.ndarray, prime: int, base: int, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """The fingerprint of each text in ``data``: all chunks of all texts are hashed together, one
    byte of each at a time, then neighbouring pieces of a text are joined in pairs until one is left."""
    lengths = np.diff(offsets)
    chunks = np.maximum(1, -(-lengths // chunk_bytes))
    text = np.repeat(np.arange(len(lengths)), chunks)
    start = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)) * chunk_bytes
    size = np.clip(offsets[text + 1] - start, 0, chunk_bytes)
    order = np.argsort(-size, kind="stable")
    value, ends = np.zeros(len(text), np.uint64), np.searchsorted(-size[order], -np.arange(chunk_bytes), "left")
    sorted_start, hashed = start[order], np.zeros(len(text), np.uint64)
    for i in range(int(size.max(initial=0))):
        live = ends[i]
        hashed[:live] = (hashed[:live] * np.uint64(base) + data[sorted_start[:live] + i] + np.uint64(1)) % np.uint64(prime)
    value[order] = hashed
    while len(text) > len(lengths):
        first = np.searchsorted(text, text)
        left = (np.arange(len(text)) - first) % 2 == 0
        paired = np.flatnonzero(left[:-1] & (text[1:] == text[:-1]))
        value[paired] = combine(value[paired], value[paired + 1], size[paired + 1], prime, base)
        size[paired] += size[paired + 1]
        text, value, size = text[left], value[left], size[left]
    return value


def one_space(text: Column) -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def fingerprinted(texts: DataFrame, keep: list[str], primes: tuple = PRIMES) -> DataFrame:
    """The columns ``keep`` of ``texts`` with ``print``, the fingerprint of its column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.empty(0, np.int64)]
            for data, offsets in slices(batch.column("text")):
                high, low = (fingerprints(data, offsets, *p) for p in primes)
                values.append((high << np.uint64(32) | low).view(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(np.concatenate(values))], [*keep, "print"])

    schema = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep)
    return texts.mapInArrow(run, f"{schema}, print long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", primes: tuple = PRIMES) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``keep_id`` (the smallest id with the same text),
    ``group_size``, ``kept``, ``text_sha256`` of the text with white space runs as one space, and
    ``text_key``, a hash of the text as it is, which tells rows with one id apart.

    Texts are equal when they are the same after that replacement; a null text is an empty
    one.  Rows that repeat the kept id with its text are all marked kept, since nothing tells
    them apart.  Where all ids of a group are null, so is ``keep_id``, and none is kept.  An empty
    table gives an empty result, and other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                        one_space(whole_text(text_col)).alias("text"))
    digests = materialize(fingerprinted(texts.withColumn("sha", F.sha2("text", 256)), ["id", "text_key", "sha"], primes))

    hot = hot_keys(digests, "print")
    shared = materialize(digests.groupBy("print").count().filter("count > 1").select("print"))
    suspects = fingerprinted(texts, ["text"], primes)
    if fits_broadcast(shared, SHARED_PRINTS):
        suspects = suspects.join(F.broadcast(shared), "print", "left_semi")
    else:
        suspects = join_groups(suspects, shared, ["print"], hot)
    chunks = suspects.select("print", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.floor(F.char_length("text") / CHUNK_CHARS).cast("int")),
        lambda i: F.substring("text", i * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS)))).alias("chunk", "part"))
    # Equal texts have one value per chunk, and each task passes on only the least and greatest value it met.
    # The last chunk of a text is never full, so it also tells texts of different lengths apart.
    differ = (chunks.groupBy("print", "chunk").agg(F.min("part").alias("low"), F.max("part").alias("high"))
              .filter("low <> high").select("print").distinct().withColumn("differ", F.lit(True)))
    # Different texts with one fingerprint are told apart by their SHA-256.
    marked = materialize(join_groups(digests, differ, ["print"], hot, "left")
                         .withColumn("apart", F.when(F.col("differ"), F.col("sha")).otherwise(F.lit(""))).drop("differ"))
    groups = marked.groupBy("print", "apart").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return (join_groups(marked, groups, ["print", "apart"], hot)
            .select(F.col("id").alias(id_col), "keep_id", "group_size", F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
                    F.col("sha").alias("text_sha256"), "text_key"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text a smaller id has too; columns stay as they are.  Rows with a
    null id stay, and of rows with one id only those with a repeated text go."""
    gone = exact_duplicates(docs, id_col, text_col).filter("not kept").select(F.col(id_col).alias("_gone"), F.col("text_key").alias("_gone_text"))
    return docs.join(gone, (docs[id_col] == gone["_gone"]) & (F.xxhash64(docs[text_col]) == gone["_gone_text"]), "left_anti")
