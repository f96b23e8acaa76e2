"""Sales whose unit price looks like a slipped decimal point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.numeric import ratio
from tidyledger.operators.impute import attach
from tidyledger.operators.quantiles import uneven_group_medians
from tidyledger.operators.skew import hot_keys, split_left_join

FEWEST_PRICES = 3


def price_slips(sales: DataFrame, factor: float = 100) -> DataFrame:
    """Sales priced at least ``factor`` times above or below the median price of their SKU, with their share
    of the month's revenue.  SKUs with fewer than three priced sales are left out."""
    priced = sales.filter(F.col("sku").isNotNull() & (F.col("unit_price") > 0)).select(
        "txn_id", "sku", "sale_month", "unit_price", "gross_revenue")
    usual = uneven_group_medians(priced, "unit_price", "sku", "median_price").filter(F.col("rows") >= FEWEST_PRICES).drop("rows")
    compared = split_left_join(priced, usual, "sku", hot_keys(priced, "sku")).withColumn("price_ratio", F.col("unit_price") / F.col("median_price"))
    slipped = compared.filter((F.col("price_ratio") >= factor) | (F.col("price_ratio") <= 1 / factor))
    months = sales.filter(F.col("sale_month").isNotNull()).groupBy("sale_month").agg(F.sum("gross_revenue").alias("_month"))
    return attach(slipped, months, ["sale_month"]).select(
        "txn_id", "sku", "sale_month", "unit_price", "median_price", "price_ratio", "gross_revenue",
        ratio(F.col("gross_revenue"), F.col("_month")).alias("month_share"))
