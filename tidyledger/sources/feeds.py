"""Readers for the raw retail feeds and their declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidyledger.session import join_path

POSITION = ["file_name", "line_no"]

SALES_FEED = T.StructType([
    T.StructField("txn_id", T.StringType()), T.StructField("sku", T.StringType()),
    T.StructField("sale_date", T.StringType()), T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()), T.StructField("shipping_cost", T.DoubleType()),
    T.StructField("delivery_days", T.LongType()), T.StructField("ship_status", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("channel", T.StringType()),
])
STOCK_FEED = T.StructType([
    T.StructField("sku", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("stock", T.DoubleType()), T.StructField("unit_cost", T.DoubleType()),
    T.StructField("reorder_point", T.LongType()), T.StructField("lead_time", T.StringType()),
    T.StructField("warehouse", T.StringType()), T.StructField("last_review", T.StringType()),
])
FEEDBACK_FEED = T.StructType([
    T.StructField("feedback_id", T.StringType()), T.StructField("txn_id", T.StringType()),
    T.StructField("product_rating", T.LongType()), T.StructField("logistics_rating", T.LongType()),
    T.StructField("nps", T.DoubleType()), T.StructField("customer_age", T.LongType()),
    T.StructField("recommends", T.StringType()), T.StructField("ticket_open", T.StringType()),
    T.StructField("comment_text", T.StringType()),
])
LABEL_MAP = T.StructType([
    T.StructField("domain", T.StringType()), T.StructField("variant", T.StringType()),
    T.StructField("canonical", T.StringType()),
])

FEEDS = {
    "txn_feed": (SALES_FEED, POSITION + ["arrived_at"]),
    "stock_feed": (STOCK_FEED, POSITION),
    "feedback_feed": (FEEDBACK_FEED, POSITION + ["arrived_at"]),
    "label_map": (LABEL_MAP, []),
}


def data_columns(name: str) -> list[str]:
    return [f.name for f in FEEDS[name][0].fields]


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has cores (a file
    written as one large row group, say) so that the per-row work before the first
    shuffle runs in parallel; inputs that already split pass unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def table_path(source_dir: str, name: str) -> str:
    return join_path(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; feeds are checked against their declared
    columns so that a missing column fails at once rather than deep in a job."""
    df = spark.read.parquet(table_path(source_dir, name))
    if name in FEEDS:
        schema, extra = FEEDS[name]
        wanted = [f.name for f in schema.fields] + extra
        missing = [c for c in wanted if c not in df.columns]
        if missing:
            raise ValueError(f"{name}: missing columns {missing}")
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields], *extra)
    return df
