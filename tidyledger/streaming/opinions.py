"""Join each customer opinion to its sale while both feeds stream in.

The join is Spark's stream-to-stream join without a watermark: either side waits in the state store for as long as it
takes, so nothing is dropped for lateness.  That state grows with both feeds, so it is kept in RocksDB on local disk, also
in sessions whose state stores are held in memory.  It delivers every pair of records as soon as both have arrived.  A second query
lists the opinions themselves.  Records can be replaced by others with a smaller file position; so readers take, per
opinion, the pair with the smallest positions, whatever the order in which the records came.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyledger.session import ROCKSDB, STATE_STORE, join_path, setting

SALES = "txn_id string, channel string, ship_status string, delivery_days bigint, file_name string, line_no bigint, arrived_at timestamp"
OPINIONS = "feedback_id string, txn_id string, nps double, ticket_open string, file_name string, line_no bigint, arrived_at timestamp"
RESULT = ["feedback_id", "txn_id", "nps", "ticket_open", "channel", "ship_status", "delivery_days", "sale_arrived_at", "feedback_arrived_at"]
OPINION_PLACE = "struct<file_name: string, line_no: bigint>"
PAIRS = ", ".join(["feedback_id string, txn_id string, nps double, ticket_open string, feedback_arrived_at timestamp", f"opinion_place {OPINION_PLACE}",
                   "channel string, ship_status string, delivery_days bigint, sale_arrived_at timestamp", f"sale_place {OPINION_PLACE}"])


def start_feedback_join(spark: SparkSession, sales: str, opinions: str, target: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True) -> list[StreamingQuery]:
    """Start the join over the Parquet files under ``sales`` and ``opinions``; both queries resume from ``checkpoint``.

    With ``available_now`` they stop once every present file is taken in."""
    def feed(source: str, schema: str, name: str) -> DataFrame:
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
        return rows.withColumn(f"{name}_place", F.struct("file_name", "line_no")).drop("file_name", "line_no")

    def start(rows: DataFrame, name: str) -> StreamingQuery:
        writer = rows.writeStream.format("parquet").option("path", join_path(target, name)).option("checkpointLocation", join_path(checkpoint, name))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()

    rated = feed(opinions, OPINIONS, "opinion").withColumnRenamed("arrived_at", "feedback_arrived_at")
    sold = feed(sales, SALES, "sale").withColumnRenamed("arrived_at", "sale_arrived_at")
    with setting(spark, STATE_STORE, ROCKSDB):
        return [start(rated.select("feedback_id", "opinion_place"), "opinions"), start(rated.join(sold, "txn_id"), "pairs")]


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows delivered so far; none before the first delivery."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_feedback_join(spark: SparkSession, target: str) -> DataFrame:
    """Every kept opinion with its kept sale, as far as both have arrived."""
    pairs = _read(spark, join_path(target, "pairs"), PAIRS)
    seen = _read(spark, join_path(target, "opinions"), f"feedback_id string, opinion_place {OPINION_PLACE}")
    details = F.struct(*[c for c in RESULT if c != "feedback_id"])
    # Pairs of an opinion record that another one has replaced no longer count.
    rows = pairs.select("feedback_id", "opinion_place", "sale_place", details.alias("row")).unionByName(seen.distinct(), allowMissingColumns=True)
    best = rows.groupBy("feedback_id").agg(F.min("opinion_place").alias("kept"), F.min_by("row", F.when(
        F.col("row").isNotNull(), F.struct("opinion_place", "sale_place"))).alias("row"), F.min(F.when(F.col("row").isNotNull(), F.col("opinion_place"))).alias("paired"))
    return best.filter(F.col("kept") == F.col("paired")).select("feedback_id", "row.*").select(*RESULT)
