"""Linking rows into groups: buckets of bounded size and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.sizing import materialize
from tidyledger.operators.skew import hot_keys, in_list

PIECE_ROWS = 2048


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], hot: list, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``groups``, which holds each key once, without a crowded task.

    Rows whose first key column is one of the ``hot`` values are dealt over all partitions of the shuffle,
    and each of these gets a copy of the groups with that value.  ``rows`` must come from stored tables
    without a shuffle in between, so that a task run again deals them alike.
    """
    tasks, is_hot = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), in_list(on[0], hot)
    dealt = rows.withColumn("_task", F.when(is_hot, F.pmod(F.monotonically_increasing_id(), F.lit(tasks))).otherwise(F.lit(0)).cast("int"))
    copied = groups.withColumn("_task", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(tasks - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(copied, [*on, "_task"], how).drop("_task")


def split_buckets(rows: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Split crowded buckets without losing a pair.

    ``rows`` holds ``bucket`` (long) and ``node`` (long).  A bucket of more than
    ``piece_rows`` rows is cut into pieces by a hash of the node, and every two pieces
    (and each piece with itself) meet in a bucket of their own.  So no task receives a
    whole crowded bucket, and all its pairs are still compared.  ``piece`` and ``other``
    say which piece a row is in and which one it meets.
    """
    crowded = (rows.groupBy("bucket").count().filter(F.col("count") > piece_rows)
               .select("bucket", F.ceil(F.col("count") / piece_rows).cast("int").alias("pieces")))
    pieces = F.coalesce("pieces", F.lit(1))
    placed = (rows.join(crowded, "bucket", "left")
              .withColumn("piece", F.pmod(F.xxhash64("node"), pieces).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1))))
    pair = F.xxhash64("bucket", F.least("piece", "other"), F.greatest("piece", "other"))
    return placed.withColumn("bucket", F.when(F.col("pieces").isNull(), F.col("bucket")).otherwise(pair)).drop("pieces")


def whole_runs(frames: Iterator[pd.DataFrame], key: str = "bucket") -> Iterator[pd.DataFrame]:
    """Regroup frames sorted by ``key`` so that no run of equal keys is cut."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        keys = frame[key].to_numpy()
        if not len(keys):
            continue
        cut = int(np.flatnonzero(keys == keys[-1])[0])
        if cut or held and held[-1][key].iloc[-1] != keys[0]:
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
            held = []
        held.append(frame.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair (a, b) in ``roots``, where every row of a group names
    the group's first row."""
    while len(a):
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(roots, high, low)
        while not np.array_equal(above := roots[roots], roots):
            roots[:] = above


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``edges`` holds pairs of longs ``a``, ``b``.  Returns ``node`` and ``component`` for
    every node that reaches a smaller one; others are their own component.  Each round
    points the larger neighbours of a node, then its smaller ones, to its smallest
    neighbour, and writes the result to the shared folder; paths shrink to stars in a
    logarithmic number of rounds, and nothing is gathered on the driver.
    """
    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct())
    seen, now = None, summary(edges)
    while now != seen:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        # The smallest node of a large group has most of its links.
        larger = (join_groups(edges, lowest.withColumnRenamed("a", "b"), ["b"], hot_keys(edges, "b"))
                  .select("a", F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
                   .select("e.a", F.col("e.low").alias("b")).filter("a > b").distinct())
        edges = materialize(smaller)
        seen, now = now, summary(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
