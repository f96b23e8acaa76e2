"""Near-duplicate embeddings by cross-polytope hashing.

A unit vector is turned by random signs and fast Hadamard transforms; its hash is the axis, with
sign, that it then lies closest to.  Two such hashes name a bucket, and each vector is also filed
under the buckets it nearly fell into (multiprobe), in several independent tables.  Vectors that
share a bucket are candidates, and their exact cosine decides.  At a cosine of 0.98 in 64
dimensions one table finds 95% of the pairs, and the four used by default miss about one in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.linking import connected_components, split_buckets, unite, whole_runs
from tidyledger.llm.tokens import mix
from tidyledger.operators.sizing import materialize

TABLES = 4
PROBES = 3
ROWS_AT_ONCE = 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row (its length a power of two), scaled to keep lengths."""
    size, half = x.shape[1], 1
    while half < size:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), size)
        half *= 2
    return x / np.sqrt(size)


def turned(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rows after a pseudo-random rotation: three rounds of random signs and a Hadamard transform."""
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], x.shape[1]))
    return x


def bucket_numbers(units: np.ndarray, tables: int = TABLES, probes: int = PROBES, hashes: int = 2, seed: int = 0) -> np.ndarray:
    """The ``tables * probes`` buckets of each unit vector."""
    padded = np.zeros((len(units), 1 << max(1, (units.shape[1] - 1).bit_length())))
    padded[:, :units.shape[1]] = units
    rng, out = np.random.default_rng(seed), []
    near = min(3, padded.shape[1])
    choices = [c for c in product(range(near), repeat=hashes) if sum(c) < near]
    for table in range(tables):
        cost, code = np.zeros((len(units), len(choices))), np.full((len(units), len(choices)), np.uint64(table))
        for k in range(hashes):
            at = turned(padded, rng)
            axes = np.argsort(-np.abs(at), axis=1, kind="stable")[:, :near]
            height = np.take_along_axis(at, axes, 1)
            for i, choice in enumerate(choices):
                cost[:, i] += (np.abs(height[:, 0]) - np.abs(height[:, choice[k]])) ** 2
                code[:, i] = mix(code[:, i] * np.uint64(1 << 20) + (axes[:, choice[k]] * 2 + (height[:, choice[k]] > 0)).astype(np.uint64))
        out.append(np.take_along_axis(code, np.argsort(cost, axis=1, kind="stable")[:, :probes], 1))
    return np.concatenate(out, axis=1).view(np.int64)


def units_of(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps the squares of tiny and huge components in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def links_in_bucket(rows: pd.DataFrame, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row to others of its bucket (copies counted), and each row's group there.  A pair that
    shares several buckets counts in the least of them only, and a pair of one piece only where
    the piece meets itself."""
    units, copies = units_of(rows["vector"]), rows["copies"].to_numpy()
    filed, home = np.stack(rows["buckets"].to_numpy()), rows["home"].iloc[0]
    piece, alone = rows["piece"].to_numpy(), rows["piece"].to_numpy() == rows["other"].to_numpy()
    links, roots = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for first in range(0, len(rows), ROWS_AT_ONCE):
        a, b = np.nonzero(units[first:first + ROWS_AT_ONCE] @ units[first:].T >= least_cosine)
        a, b = a + first, b + first
        pair = (a < b) & ((piece[a] != piece[b]) | alone[a])
        a, b = a[pair], b[pair]
        for i in range(0, len(a), 1 << 14):
            x, y = a[i:i + (1 << 14)], b[i:i + (1 << 14)]
            shared = (filed[x][:, :, None] == filed[y][:, None, :]).any(axis=2)
            here = np.where(shared, filed[x], np.iinfo(np.int64).max).min(axis=1) == home
            np.add.at(links, x[here], copies[y[here]])
            np.add.at(links, y[here], copies[x[here]])
        unite(roots, a, b)
    return links, roots


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str | None = "label", tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """One row per row of ``vectors``: ``id_col``, ``n_links`` (other rows within the cosine),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is its own).

    Only vectors with the same label are compared, or all if ``label_col`` is None.  Vectors that are
    null, empty or zero, hold a null or non-finite component, or have a null label link with
    nothing, and neither do vectors of different lengths.  Equal vectors are compared once and
    counted as often as they occur.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("node"), F.col(vector_col).alias("vector"),
                          (F.col(label_col) if label_col else F.lit(0)).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    sound = F.coalesce(F.col("label").isNotNull() & F.col("node").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = materialize(rows.filter(sound).groupBy("label", "vector").agg(F.min("node").alias("node"), F.count("*").alias("copies")))

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, same in frame.groupby(frame["vector"].map(len)):
                numbers = bucket_numbers(units_of(same["vector"]), tables, probes)
                yield same.assign(buckets=list(mix(numbers.view(np.uint64) ^ same["place"].to_numpy().view(np.uint64)[:, None]).view(np.int64)))

    kind = classes.schema["vector"].dataType.simpleString()
    filed = (classes.select("node", "copies", "vector", F.xxhash64("label", F.size("vector")).alias("place"))
             .mapInPandas(file, f"node long, copies long, vector {kind}, place long, buckets array<long>")
             .withColumn("bucket", F.explode(F.array_distinct("buckets"))).withColumn("home", F.col("bucket")).drop("place"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(frames):
            frame = frame[frame["bucket"].duplicated(keep=False)]
            for _, bucket in frame.groupby("bucket", sort=False):
                links, roots = links_in_bucket(bucket, least_cosine)
                node = bucket["node"].to_numpy()
                some = links + (roots != np.arange(len(node))) > 0
                if some.any():
                    yield pd.DataFrame({"node": node, "links": links, "root": node[roots]})[some]

    found = materialize(split_buckets(filed).repartition("bucket").sortWithinPartitions("bucket")
                        .mapInPandas(compare, "node long, links long, root long"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = (classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(components, "node", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = rows.filter(sound).join(known, ["label", "vector"]).select("node", "n_links", "component_id")
    rest = rows.filter(~sound).select("node", F.lit(0).cast("long").alias("n_links"), F.col("node").alias("component_id"))
    return linked.unionByName(rest).select(F.col("node").alias(id_col), "n_links", "component_id",
                                           (F.col("node") == F.col("component_id")).alias("kept"))
