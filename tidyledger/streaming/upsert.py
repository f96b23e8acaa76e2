"""Keep a table of the first record per transaction while the sales feed streams in.

Each micro-batch is reduced on its own to the record with the smallest file position
per transaction and written to a folder named by the batch id, overwritten if the batch
is replayed, so a restart neither loses nor duplicates anything.  Readers take, per
transaction, the record with the smallest position over all change folders (merge on
read).  The stream itself keeps no state, however many transactions it has seen.
``compact_upserted`` snapshots the table so readers skip the folders it covers
(``streaming.changes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidyledger.session import join_path
from tidyledger.streaming.changes import compact, read_changes
from tidyledger.sources.feeds import SALES_FEED

RECORD_SCHEMA = T.StructType(list(SALES_FEED.fields) + [
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType())])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
POSITION = ["file_name", "line_no"]


def first_records(records: DataFrame) -> DataFrame:
    """Per txn_id, the record with the smallest (file_name, line_no)."""
    row = F.struct(*[F.col(c) for c in RECORD_COLUMNS])
    return records.groupBy(F.col("txn_id").alias("_key")).agg(
        F.min_by(row, F.struct(*[F.col(c) for c in POSITION])).alias("_row")).select("_row.*")


def _write_changes(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        first_records(batch).write.mode("overwrite").parquet(join_path(target, "changes", f"batch_id={batch_id}"))
    return write


def start_sales_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream over the Parquet files under ``source``.

    Files are taken oldest first, ``files_per_batch`` at a time.  With
    ``available_now`` the query stops once every present file is merged.
    """
    stream = (spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_write_changes(target))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """The target table: one row per txn_id with its first record."""
    return first_records(read_changes(spark, target, RECORD_SCHEMA).select(*RECORD_COLUMNS))


def compact_upserted(spark: SparkSession, target: str) -> int | None:
    """Snapshot the target table so readers skip the change folders it covers."""
    def merge(rows: DataFrame) -> DataFrame:
        keyed = rows.groupBy(F.col("txn_id").alias("_key")).agg(F.min_by(
            F.struct(*[F.col(c) for c in RECORD_COLUMNS], "batch_id"),
            F.struct(*[F.col(c) for c in POSITION])).alias("_row"))
        return keyed.select("_row.*")
    return compact(spark, target, RECORD_SCHEMA, merge)
