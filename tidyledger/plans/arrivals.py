"""How late sales records reach the landing zone, per sale month.

Monthly revenue figures keep moving while late records arrive; this report shows, per
sale month, how many sales and how much revenue arrived more than a given number of
days after the sale, and the longest delay.  It tells how long a month's figures stay
provisional and how far back a streaming job must keep months open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.numeric import count_true, ratio


def kept_arrivals(txn_feed: DataFrame) -> DataFrame:
    """Arrival time of the record that curation keeps for each transaction: the first
    by ``(file_name, line_no)``.  One grouped ``min_by``, combined on the map side."""
    return txn_feed.groupBy("txn_id").agg(
        F.min_by("arrived_at", F.struct("file_name", "line_no")).alias("arrived_at"))


def late_arrivals(sales: DataFrame, txn_feed: DataFrame, days: int = 7) -> DataFrame:
    """Per sale month: sales, those whose kept record arrived more than ``days`` days
    after the sale date (UTC calendar days), their share, gross and late revenue, the
    late share of revenue and the longest delay in days.  Sales without a date drop out.

    Both join sides hold one row per transaction, so the join neither multiplies rows
    nor concentrates a key; only four columns of the clean sales are shuffled.
    """
    dated = sales.filter(F.col("sale_date").isNotNull()).select("txn_id", "sale_date", "sale_month",
                                                               "gross_revenue")
    lag = F.datediff(F.to_date("arrived_at"), F.col("sale_date"))
    joined = dated.join(kept_arrivals(txn_feed), "txn_id", "left").withColumn("_lag", lag)
    is_late = F.col("_lag") > days
    agg = joined.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("sales"),
        count_true(is_late).alias("late_sales"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum(F.when(is_late, F.col("gross_revenue")).otherwise(F.lit(0.0))).alias("late_revenue"),
        F.max("_lag").alias("max_lag_days"))
    return agg.select(
        "sale_month", "sales", "late_sales", ratio(F.col("late_sales"), F.col("sales")).alias("late_rate"),
        "gross_revenue", "late_revenue",
        ratio(F.col("late_revenue"), F.col("gross_revenue")).alias("late_revenue_share"),
        F.col("max_lag_days").cast("int").alias("max_lag_days"),
    ).orderBy("sale_month")
