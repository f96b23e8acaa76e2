"""Forecast the monthly demand of each product.

A product's level is its mean over the last twelve months, months without sales included.  A single product sells too
little to show a trend of its own, so all levels are raised or lowered by the trend they share: the mean of the last
three months over that of the twelve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.scalars import with_scalars

YEAR = 12
AHEAD = 3


def monthly_units(sales: DataFrame) -> DataFrame:
    """Units per SKU and month; ``month`` is the month's first day."""
    known = sales.filter(F.col("sku").isNotNull() & F.col("sale_month").isNotNull())
    return known.groupBy("sku", F.to_date(F.concat("sale_month", F.lit("-01"))).alias("month")).agg(F.sum("quantity").alias("units"))


def forecast(units: DataFrame, first_month) -> DataFrame:
    """Expected units of every SKU sold before ``first_month`` for that month and the two after it."""
    past = units.filter(F.col("month") < F.lit(first_month))
    since = lambda months: F.when(F.col("month") >= F.add_months(F.lit(first_month), -months), F.col("units")).otherwise(0.0)
    trend = past.agg(F.coalesce(F.try_divide(F.sum(since(AHEAD)) / AHEAD, F.sum(since(YEAR)) / YEAR), F.lit(1.0)).alias("_trend"))
    levels = with_scalars(past.groupBy("sku").agg((F.sum(since(YEAR)) / YEAR).alias("_level")), trend)
    months = F.explode(F.array(*[F.add_months(F.lit(first_month), i) for i in range(AHEAD)]))
    return levels.select("sku", months.alias("month"), F.greatest(F.col("_level") * F.col("_trend"), F.lit(0.0)).alias("expected_units"))


def demand_forecast(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The last three months as forecast from those before, with what sold, and the forecast for the next three."""
    units = monthly_units(sales)
    last = units.agg(F.max("month").alias("last")).select("last", F.add_months("last", 1 - AHEAD), F.add_months("last", 1)).first()
    tried = forecast(units, last[1]).join(units, ["sku", "month"], "left").fillna(0.0, subset=["units"])
    label = F.date_format("month", "yyyy-MM").alias("month")
    return tried.select("sku", label, "expected_units", "units"), forecast(units, last[2]).select("sku", label, "expected_units")
