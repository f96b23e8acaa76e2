"""Monthly gross revenue and sale counts, kept current while clean sales stream in.

Month totals live in Spark's checkpointed state; no watermark is set, so a late sale
still updates its own month.  Sums are taken as decimals, so totals do not depend on
how the stream was cut into batches.  Each batch writes the months it changed to a
folder named by the batch id; readers take each month's row from the latest batch.
``compact_month_totals`` snapshots the totals so readers skip the folders it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidyledger.plans.sales import CLEAN_SCHEMA
from tidyledger.session import join_path
from tidyledger.streaming.changes import compact, read_changes


MONTH_SCHEMA = T.StructType([
    T.StructField("sale_month", T.StringType()), T.StructField("gross_revenue", T.DecimalType(38, 6)),
    T.StructField("sales", T.LongType()),
])


def month_totals(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("sale_month").isNotNull()).groupBy("sale_month").agg(
        F.sum(F.col("gross_revenue").cast("decimal(38,6)")).alias("gross_revenue"),
        F.count(F.lit(1)).alias("sales"))


def _write_changes(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(target, "changes", f"batch_id={batch_id}"))
    return write


def start_monthly_revenue(spark: SparkSession, source: str, target: str, checkpoint: str,
                          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the month-totals stream over clean sales files under ``source``."""
    stream = (spark.readStream.schema(CLEAN_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    writer = (month_totals(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_write_changes(target)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_month_totals(spark: SparkSession, target: str) -> DataFrame:
    """Current totals: per month, the row written by the latest batch."""
    latest = _latest_per_month(read_changes(spark, target, MONTH_SCHEMA))
    return latest.select("sale_month", F.col("gross_revenue").cast("double").alias("gross_revenue"),
                         F.col("sales").cast("bigint").alias("sales"))


def compact_month_totals(spark: SparkSession, target: str) -> int | None:
    """Snapshot the month totals so readers skip the change folders it covers."""
    return compact(spark, target, MONTH_SCHEMA, _latest_per_month)


def _latest_per_month(rows: DataFrame) -> DataFrame:
    """Per month, the row written by the latest batch (with its batch_id)."""
    latest = F.max_by(F.struct("gross_revenue", "sales", "batch_id"), F.col("batch_id"))
    return rows.groupBy("sale_month").agg(latest.alias("_t")).select("sale_month", "_t.*")
