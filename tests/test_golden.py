"""The composite score of a table with known defect counts.

A 10,000-row sales table with 8.34% and 16.83% nulls in two columns, no duplicates,
8 city spellings that collapse to 6, 0.5% outliers in one of four numeric columns and
1,377 rule-breaking rows scores 94.43 (completeness 97.483, uniqueness 100,
consistency 95.833, validity 75.164).  The rows are made up for the test.
"""

from pyspark.sql import functions as F

from tests.fixtures import label_map
from tidyledger.operators.profile import health_score
from tidyledger.plans.sales import sales_health_spec

N = 10_000
CITIES = ["BOG", "Bogotá", "Cali", "Medellín", "MED", "Barranquilla", "Bucaramanga"]


def golden_sales(spark):
    i = F.col("id")
    bad_qty = i < 100                     # 100 sentinel quantities
    bad_city = (i >= 87) & (i < 87 + 1290)  # 1,290 channel names; 13 overlap the quantities
    city = F.when(bad_city, F.lit("Ventas_Web")).otherwise(
        F.element_at(F.array(*[F.lit(c) for c in CITIES]), (i % len(CITIES) + 1).cast("int")))
    return spark.range(N).select(
        F.concat(F.lit("TRX-"), i.cast("string")).alias("txn_id"),
        F.lit("PROD-1").alias("sku"),
        F.lit("1/2/2025").alias("sale_date"),
        F.when(bad_qty, F.lit(-5)).otherwise(i % 20 + 1).cast("bigint").alias("quantity"),
        (i % 50 + 1).cast("double").alias("unit_price"),
        F.when(i % 10000 >= 10000 - 834, F.lit(None)).otherwise(i % 30 + 1).cast("double").alias("shipping_cost"),
        F.when(i < 50, F.lit(999)).otherwise(i % 10 + 1).cast("bigint").alias("delivery_days"),
        F.when(i >= N - 1683, F.lit(None)).otherwise(F.lit("Entregado")).alias("ship_status"),
        city.alias("city"),
        F.lit("Online").alias("channel"),
    )


def test_golden_health_score(spark):
    row = health_score(golden_sales(spark), sales_health_spec(label_map(spark))).collect()[0]
    assert row.completeness == 97.48
    assert row.uniqueness == 100.0
    assert row.consistency == 95.83
    assert row.validity == 75.16
    assert row.health_score == 94.43
    assert row.grade == "Excelente"
