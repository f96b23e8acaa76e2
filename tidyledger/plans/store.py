"""Stored intermediate and result tables.

Recipes write each clean table (and the de-duplicated stage behind it) once and read
it back.  That cuts the logical plan, so statistics joined back onto rows do not
multiply the plan, and a lost executor recomputes from stored files, not from raw feeds.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidyledger.session import join_path, setting, shared_dir


def path_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and modification time of a table's path, which change when it is rewritten."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = files.getContentSummary(jvm_path)
    return content.getLength(), content.getFileCount(), files.getFileStatus(jvm_path).getModificationTime()


# Partition folders that a task writes to side by side; beyond that it sorts its remaining rows by folder.
OPEN_FILES = 100


class TableStore:
    """Parquet tables under one root folder.

    Every write goes to a version folder of its own, which Spark marks with ``_SUCCESS`` once it
    is complete.  So frames that read an earlier version stay readable, and applications that
    share the root never touch each other's files.  Old versions are left for the owner of the
    folder to expire.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return join_path(self.root, name)

    def new_version(self, name: str) -> str:
        return join_path(self.path(name), f"version={time.time_ns()}-{uuid.uuid4().hex}")

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = self.new_version(name)
        # Measures seldom repeat, so looking each value up in a dictionary costs more than it saves.
        plain = {f"parquet.enable.dictionary#{f.name}": "false" for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
        with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
            df.write.options(compression="zstd", **plain).partitionBy(*partition_by or []).parquet(path)
        return self.spark.read.option("basePath", path).parquet(path).select(*df.columns)


def default_store(spark: SparkSession, source_dir: str) -> TableStore:
    """Store for the tables built from one folder of feeds, under the shared folder."""
    where = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(where.encode()).hexdigest()[:12]
    return TableStore(spark, join_path(shared_dir(spark), "tidyledger", tag))
