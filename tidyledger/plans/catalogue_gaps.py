"""Sold products that the catalogue lacks, with the catalogue entries they may be typing errors of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.near_keys import one_error_apart


def uncatalogued_skus(master: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per sold SKU without a catalogue entry: sales, revenue at risk, first and last month,
    how many catalogue SKUs are one typing error away, and the one of them that sells most."""
    missing = master.filter(F.col("is_orphan") & F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("revenue_at_risk").alias("revenue_at_risk"),
        F.min("sale_month").alias("first_month"), F.max("sale_month").alias("last_month"))
    sold = master.filter(~F.col("is_orphan")).groupBy(F.col("sku").alias("candidate")).agg(F.count(F.lit(1)).alias("_sold"))
    pairs = one_error_apart(missing, inventory.select(F.col("sku").alias("candidate")), "sku", "candidate")
    ranked = F.struct(-F.coalesce(F.col("_sold"), F.lit(0)), F.col("candidate"))
    found = pairs.join(sold, "candidate", "left").groupBy("sku").agg(
        F.count(F.lit(1)).alias("candidates"), F.min_by("candidate", ranked).alias("likely_sku"))
    return missing.join(found, "sku", "left").select(
        "sku", "sales", "revenue_at_risk", "first_month", "last_month",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "likely_sku")
