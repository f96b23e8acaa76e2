"""Numeric helpers that are safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero on the decimal value, the same on every engine.

    ``round`` on a double can land on either side of a tie depending on binary
    representation; going through a wide decimal makes the rule explicit.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col.cast("decimal(38,12)"), places).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def rate(flag: Column) -> Column:
    """Share of rows where a boolean is true (nulls count as false), as an aggregate."""
    return F.avg(F.coalesce(flag, F.lit(False)).cast("int"))


def count_true(flag: Column) -> Column:
    return F.count_if(F.coalesce(flag, F.lit(False)))
