"""Analyses of the clean sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.numeric import count_true, ratio
from tidyledger.functions.stats import median
from tidyledger.operators.quantiles import exact_median
from tidyledger.operators.rank import flag_first, ranked
from tidyledger.plans import labels as L
from tidyledger.operators.scalars import with_scalars


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Gross revenue, median delivery time, and late and unknown-status counts and rates."""
    agg = sales.agg(
        F.count(F.lit(1)).alias("sales"), F.sum("gross_revenue").alias("gross_revenue"),
        median("delivery_days").alias("median_delivery_days"),
        count_true(F.col("is_late")).alias("late_sales"),
        F.count_if(F.col("ship_status") == L.STATUS_UNKNOWN).alias("unknown_status"))
    return agg.select("sales", "gross_revenue", "median_delivery_days", "late_sales",
                      ratio(F.col("late_sales"), F.col("sales")).alias("late_rate"), "unknown_status",
                      ratio(F.col("unknown_status"), F.col("sales")).alias("unknown_status_rate"))


def late_by_city(sales: DataFrame, min_sales: int = 5) -> DataFrame:
    """Per city with at least ``min_sales`` sales: late rate and median delivery time, worst first."""
    agg = sales.filter(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("sales"), count_true(F.col("is_late")).alias("_late"),
        median("delivery_days").alias("median_delivery_days"),
    ).filter(F.col("sales") >= min_sales).withColumn("late_rate", ratio(F.col("_late"), F.col("sales")))
    return ranked(agg, [F.desc("late_rate"), F.asc("city")]).select(
        "city", "sales", "late_rate", "median_delivery_days", "rank")


def status_counts(sales: DataFrame) -> DataFrame:
    return sales.groupBy("ship_status").agg(F.count(F.lit(1)).alias("sales"))


def revenue_by_channel(sales: DataFrame) -> DataFrame:
    """Gross revenue, median shipping share and revenue share per channel, marking the
    top earner and the costliest shipper (ties to the smallest channel name)."""
    agg = sales.filter(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("gross_revenue").alias("gross_revenue"))
    # shipping shares are ratios: exact median in bounded memory
    med = exact_median(sales, "shipping_pct", ["channel"], name="median_shipping_pct")
    agg = agg.join(med, "channel", "left")
    total = agg.agg(F.sum("gross_revenue").alias("_total"))
    out = with_scalars(agg, total).withColumn(
        "revenue_share", ratio(F.col("gross_revenue"), F.col("_total")))
    out = flag_first(out, [F.desc_nulls_last("gross_revenue"), F.asc("channel")], "top_earner")
    out = flag_first(out, [F.desc_nulls_last("median_shipping_pct"), F.asc("channel")], "costliest_shipping")
    return out.select("channel", "sales", "gross_revenue", "median_shipping_pct", "revenue_share",
                      "top_earner", "costliest_shipping")


def monthly_revenue(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("sale_month").isNotNull()).groupBy("sale_month").agg(
        F.sum("gross_revenue").alias("gross_revenue"), F.count(F.lit(1)).alias("sales"))


def reliable_by_month(sales: DataFrame) -> DataFrame:
    """Per sale month: sales, reliable (unrepaired) sales and their share, and how many
    rows each repair flag marks, to see whether the exports get cleaner over time.
    Sales without a date drop out."""
    flags = ["quantity_imputed", "shipping_cost_imputed", "delivery_days_imputed", "city_invalid"]
    agg = sales.filter(F.col("sale_month").isNotNull()).groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("sales"), count_true(F.col("reliable")).alias("reliable_sales"),
        *[count_true(F.col(f)).alias(f) for f in flags])
    return agg.select("sale_month", "sales", "reliable_sales",
                      ratio(F.col("reliable_sales"), F.col("sales")).alias("reliable_share"),
                      *flags).orderBy("sale_month")
