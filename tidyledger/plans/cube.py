"""Headline figures for every selection of channel, city, warehouse and category.

The master is read once, to add up its finest cells; all wider selections come from those cells, whose
number depends on the dimensions and not on the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.plans.reports import DIMENSIONS, label_missing

SUMS = ["gross_revenue", "revenue_at_risk", "margin", "nps_sum"]
COUNTS = ["sales", "late_sales", "loss_sales", "orphan_sales", "feedback_sales", "nps_sales"]
FIGURES = ["sales", "gross_revenue", "revenue_at_risk", "margin", "late_sales", "loss_sales", "orphan_sales",
           "feedback_sales", "nps_sales", "nps_sum"]


def master_cube(master: DataFrame) -> DataFrame:
    """One row per combination of single values (or null: unrestricted) that any sale matches."""
    totals = {"gross_revenue": F.col("gross_revenue"), "revenue_at_risk": F.col("revenue_at_risk"), "margin": F.col("margin"), "nps_sum": F.col("nps")}
    cells = label_missing(master).groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("sales"), F.count_if("is_late").alias("late_sales"), F.count_if(F.col("margin") < 0).alias("loss_sales"),
        F.count_if("is_orphan").alias("orphan_sales"), F.count_if("has_feedback").alias("feedback_sales"), F.count("nps").alias("nps_sales"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in totals.items()])
    wide = cells.cube(*DIMENSIONS).agg(*[F.sum(c).alias(c) for c in COUNTS], *[F.round(F.sum(c), 4).alias(c) for c in SUMS])
    return wide.filter("sales > 0").select(*DIMENSIONS, *FIGURES)  # a cube over no rows still has its grand total


def selection_figures(cube: DataFrame, **chosen: list[str] | None) -> DataFrame:
    """One row of figures for the chosen members, as in ``selection_figures(cube, city=["Cali", "Bogota"])``.

    A dimension without a choice is unrestricted; an empty choice matches nothing.  Only the cube is read."""
    if unknown := set(chosen) - set(DIMENSIONS):
        raise ValueError(f"not a dimension of the cube: {sorted(unknown)}")
    for dimension in DIMENSIONS:
        members = chosen.get(dimension)
        column = F.col(dimension)
        cube = cube.filter(column.isNull() if members is None else column.isin(list(members)) if members else F.lit(False))
    return cube.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in FIGURES])
