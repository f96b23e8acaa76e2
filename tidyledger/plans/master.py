"""Integration of clean sales, inventory and feedback into one master row per sale."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyledger.functions.numeric import rate
from tidyledger.functions.stats import median
from tidyledger.operators.audit import AuditLog
from tidyledger.operators.impute import attach
from tidyledger.operators.quantiles import exact_median
from tidyledger.operators.joins import assert_same_count, checked_left_join
from tidyledger.operators.skew import HOT_SHARE
from tidyledger.plans import labels as L
from tidyledger.plans.store import TableStore

MASTER_SCHEMA = T.StructType([
    T.StructField("txn_id", T.StringType()), T.StructField("sku", T.StringType()),
    T.StructField("sale_month", T.StringType()), T.StructField("channel", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("warehouse", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("quantity", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()), T.StructField("gross_revenue", T.DoubleType()),
    T.StructField("delivery_days", T.DoubleType()), T.StructField("is_late", T.BooleanType()),
    T.StructField("sla_gap", T.DoubleType()), T.StructField("unit_cost", T.DoubleType()),
    T.StructField("unit_cost_imputed", T.BooleanType()), T.StructField("unit_margin", T.DoubleType()),
    T.StructField("margin_pct", T.DoubleType()), T.StructField("margin", T.DoubleType()),
    T.StructField("is_orphan", T.BooleanType()), T.StructField("revenue_at_risk", T.DoubleType()),
    T.StructField("has_feedback", T.BooleanType()), T.StructField("product_rating", T.DoubleType()),
    T.StructField("logistics_rating", T.DoubleType()), T.StructField("nps", T.DoubleType()),
    T.StructField("nps_segment", T.StringType()), T.StructField("ticket_open", T.BooleanType()),
    T.StructField("recommends", T.StringType()), T.StructField("review_age_days", T.IntegerType()),
    T.StructField("reorder_ratio", T.DoubleType()), T.StructField("category_ticket_rate", T.DoubleType()),
    T.StructField("sale_reliable", T.BooleanType()), T.StructField("inventory_reliable", T.BooleanType()),
])
MASTER_COLUMNS = [f.name for f in MASTER_SCHEMA.fields]


# Clean sales columns the master carries; the rest stay in the clean sales table.
SALES_COLUMNS = ["txn_id", "sku", "sale_month", "channel", "city", "quantity", "unit_price", "gross_revenue",
                 "delivery_days", "is_late", "sla_gap"]


@dataclass
class Integrated:
    master: DataFrame
    log: DataFrame


def feedback_per_sale(feedback: DataFrame) -> DataFrame:
    """One row per sale: mean ratings and NPS, any ticket, the most frequent answer
    (ties: smallest) and the segment of the mean NPS.  Opinions without a sale drop out.

    A plain grouped aggregate: partial aggregation runs before the shuffle, so even a
    sale rated millions of times costs one row per task."""
    return (feedback.filter(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
        F.avg("product_rating").alias("product_rating"),
        F.avg(F.col("logistics_rating").cast("double")).alias("logistics_rating"),
        F.avg("mean_rating").alias("_mean_rating"),
        F.avg("nps").alias("nps"),
        F.bool_or("ticket_open").alias("ticket_open"),
        F.mode("recommends", deterministic=True).alias("recommends"),
    ).withColumn("nps_segment", L.nps_segment(F.col("nps"))))


def join_sources(sales: DataFrame, inventory: DataFrame, feedback: DataFrame) -> DataFrame:
    """Sales left-joined to inventory on SKU (a repeated SKU fails) and to per-sale feedback.

    A few SKUs can carry a large share of all sales; their rows meet their inventory
    rows by broadcast, so only the long tail of SKUs is shuffled."""
    inv = inventory.select("sku", "category", "warehouse", F.col("unit_cost").alias("_known_cost"),
                           "review_age_days", "reorder_ratio",
                           F.col("reliable").alias("inventory_reliable"))
    facts = sales.select(*SALES_COLUMNS, F.col("reliable").alias("sale_reliable"))
    joined = checked_left_join(facts, inv, ["sku"], "_matched", what="inventory", hot_share=HOT_SHARE)
    fb = feedback_per_sale(feedback)
    return joined.join(fb, "txn_id", "left").withColumns({
        "is_orphan": ~F.col("_matched"),
        "has_feedback": F.col("_mean_rating").isNotNull(),
    }).drop("_matched", "_mean_rating")


def margin_basis(joined: DataFrame) -> DataFrame:
    """Rows that define the median margin: known cost and a positive price."""
    return joined.filter(F.col("_known_cost").isNotNull() & (F.col("unit_price") > 0)).select(
        (100 * (F.col("unit_price") - F.col("_known_cost")) / F.col("unit_price")).alias("margin_pct"))


def derive_master(joined: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Margins (orphan costs estimated from the median margin), revenue at risk and the
    category ticket rate.  Margin percents are ratios whose distinct values grow with
    the data, so their exact median uses the bounded-memory quantile operator."""
    basis = margin_basis(joined)
    m = (exact_median(basis, "margin_pct", name="_median_margin") if accuracy is None
         else basis.agg(median("margin_pct", accuracy).alias("_median_margin")))
    ticket = joined.filter(F.col("category").isNotNull()).groupBy("category").agg(
        rate(F.col("ticket_open")).alias("category_ticket_rate"))
    cost = F.coalesce(F.col("_known_cost"), F.col("unit_price") * (1 - F.col("_median_margin") / 100))
    out = attach(attach(joined, m), ticket, ["category"]).withColumns({
        "unit_cost_imputed": F.col("_known_cost").isNull(),
        "unit_cost": cost,
    }).withColumn("unit_margin", F.col("unit_price") - F.col("unit_cost")).withColumns({
        "margin_pct": F.when(F.col("unit_price") > 0, 100 * F.col("unit_margin") / F.col("unit_price")),
        "margin": F.col("unit_margin") * F.col("quantity"),
        "revenue_at_risk": F.when(F.col("is_orphan"), F.col("gross_revenue")).otherwise(F.lit(0.0)),
    })
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MASTER_SCHEMA.fields])


def master_audit(joined: DataFrame, master: DataFrame) -> AuditLog:
    log = AuditLog()
    log.measure("master", master, rows=F.count(F.lit(1)), orphans=F.count_if("is_orphan"),
                with_feedback=F.count_if("has_feedback"), cost_imputed=F.count_if("unit_cost_imputed"))
    c = F.col
    log.add("integration", "sku", "left join sales to inventory; unmatched sales flagged is_orphan", c("orphans"))
    log.add("integration", "txn_id", "left join feedback rolled up per sale", c("with_feedback"))
    log.add("features", "margin", "price minus cost, times quantity", c("rows"))
    log.add("features", "unit_cost", "missing cost estimated from the median known margin", c("cost_imputed"))
    log.add("features", "sla_gap", "delivery days minus the promised days, as the promise gap", c("rows"))
    log.add("features", "revenue_at_risk", "gross revenue of orphan sales",
            c("orphans"))
    log.add("features", "category_ticket_rate", "share of the category's sales with a ticket", c("rows"))
    return log


def build_master(spark: SparkSession, sales: DataFrame, inventory: DataFrame, feedback: DataFrame,
                 store: TableStore, accuracy: int | None = None) -> Integrated:
    """Join the clean tables into the master table, written partitioned by month.

    The joined rows are stored once before the margin median and the category rates
    are taken, so neither statistic re-runs the joins.  Each task writes its rows to the
    months they belong to, so the table is not shuffled for it.  Row counts are checked
    after the joins: one master row per clean sale.
    """
    joined = store.write("stage/master", join_sources(sales, inventory, feedback))
    assert_same_count(joined, sales, "master after joins")
    master = store.write("master", derive_master(joined, accuracy), partition_by=["sale_month"])
    return Integrated(master, master_audit(joined, master).to_frame(spark))
