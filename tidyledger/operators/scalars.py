"""Attach one-row statistics to every row without a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` (a frame of at most one row, such as a global
    aggregate) to every row of ``df``.

    The statistics become one scalar subquery, run once before the main job and
    inlined as a constant: no join, no shuffle.  An empty frame gives nulls.  The subquery
    stands in one column that the others are taken from, as each mention of it would be
    computed anew.
    """
    packed = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("_s")).scalar()
    return df.withColumn("_scalars", packed).withColumns(
        {c: F.col("_scalars")[c] for c in one_row.columns}).drop("_scalars")
