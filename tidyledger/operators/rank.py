"""Ranking over aggregated results.

These windows have no partition key, so they run on one task: use them only on
aggregates whose row count is bounded by a dimension (channels, cities, zones,
warehouses, categories).  ``top_k`` first cuts an aggregate of any size to ``k`` rows
with a distributed ordered take.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, k: int, order: list[Column], name: str = "rank") -> DataFrame:
    return ranked(df.orderBy(*order).limit(k), order, name)


def flag_first(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """True on the row that comes first by ``order`` (end ``order`` with the key)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)) == 1)
