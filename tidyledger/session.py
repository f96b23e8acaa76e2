"""Spark session and shared working folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state lives in RocksDB on local disk, not in the executor heap, and is
    # snapshotted into the checkpoint folder.
    STATE_STORE: ROCKSDB,
}


def build_session(master: str | None = None, app_name: str = "tidyledger",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    On a cluster pass nothing for ``master`` and let ``spark-submit`` decide; set
    ``spark.sql.shuffle.partitions`` to match the data size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Give one setting of the session another value for a while."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


_PRIVATE_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It comes from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local session without one gets a fresh private folder; a cluster session must name
    a shared folder, since executors can be lost and tables must outlive them.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _PRIVATE_DIRS:
        return _PRIVATE_DIRS[app]
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tidyledger-")
    sc.setCheckpointDir(folder)
    _PRIVATE_DIRS[app] = folder
    return folder


def join_path(*parts: str) -> str:
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out = f"{out}/{part.strip('/')}"
    return out
