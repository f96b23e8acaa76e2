"""Change folders of a streamed target table, and their compaction.

A streaming job writes the rows each micro-batch changed to
``<target>/changes/batch_id=<n>``; a reader merges them into the current table.  The
merge reads every batch ever written, so ``compact`` writes the merged table once to
``<target>/snapshots/upto=<n>`` and then records ``n`` in ``<target>/compacted``.
Readers take the latest recorded snapshot and only the change folders after it.  A
snapshot whose write did not finish is never recorded, so readers never see it.
Nothing is deleted: folders older than the latest snapshot can be dropped by the
storage's retention rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tidyledger.session import join_path


def latest_snapshot(spark: SparkSession, target: str) -> int | None:
    """The batch id covered by the latest complete snapshot, if any."""
    try:
        marks = spark.read.schema("upto long").parquet(join_path(target, "compacted"))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return marks.agg(F.max("upto")).first()[0]


def read_changes(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Rows a reader merges: the latest snapshot and the change folders after it.

    Every row carries ``batch_id``; snapshot rows keep the batch of the change they came from.
    """
    changes = spark.read.schema(schema).parquet(join_path(target, "changes"))
    upto = latest_snapshot(spark, target)
    if upto is None:
        return changes
    snapshot = spark.read.parquet(join_path(target, "snapshots", f"upto={upto}"))
    return snapshot.select(*changes.columns).unionByName(changes.filter(F.col("batch_id") > upto))


def compact(spark: SparkSession, target: str, schema: T.StructType,
            merge: Callable[[DataFrame], DataFrame]) -> int | None:
    """Write ``merge`` of everything written so far as a snapshot and record it.

    ``merge`` turns change rows (with ``batch_id``) into the current table and keeps a
    ``batch_id`` column.  Returns the last batch the snapshot covers (None when no batch
    was written).  Safe to run while the stream writes: batches after the bound stay
    change folders for the next compaction.
    """
    rows = read_changes(spark, target, schema)
    upto = rows.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    merged = merge(rows.filter(F.col("batch_id") <= upto))
    merged.write.mode("overwrite").parquet(join_path(target, "snapshots", f"upto={upto}"))
    spark.createDataFrame([(int(upto),)], "upto long").write.mode("append").parquet(join_path(target, "compacted"))
    return int(upto)
