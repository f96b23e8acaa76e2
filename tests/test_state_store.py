"""Records that wait for their partner in a stream."""

from pyspark.sql import functions as F

from tests.fixtures import sales_rows
from tidyledger.session import ROCKSDB, STATE_STORE, setting
from tidyledger.streaming.opinions import start_feedback_join


def test_waiting_records_are_kept_on_disk(spark, tmp_path):
    with setting(spark, STATE_STORE, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        at = F.timestamp_seconds(F.lit(0))
        sales = sales_rows(spark, [{}]).select("txn_id", "channel", "ship_status", "delivery_days", "file_name", "line_no", at.alias("arrived_at"))
        sales.write.parquet(f"{tmp_path}/sales/0")
        sales.select(F.lit("FB-1").alias("feedback_id"), "txn_id", F.lit(9.0).alias("nps"), F.lit("No").alias("ticket_open"),
                     "file_name", "line_no", "arrived_at").write.parquet(f"{tmp_path}/opinions/0")
        queries = start_feedback_join(spark, f"{tmp_path}/sales/*", f"{tmp_path}/opinions/*", f"{tmp_path}/target", f"{tmp_path}/checkpoint")
        for query in queries:
            query.awaitTermination()
    assert ROCKSDB in (tmp_path / "checkpoint/pairs/offsets/0").read_text()
