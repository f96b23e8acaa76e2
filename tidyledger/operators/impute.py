"""Statistics that fill missing values: medians and modes.

Every statistic is an aggregate joined back onto the rows, never a window: a window
over a handful of groups would put the whole table on a handful of tasks.  Global
statistics are one-row frames, broadcast by construction.  Grouped statistics have
one row per group; they are materialised once and broadcast when their row count
proves them small, and joined with a shuffle only when it does not.

The rows and the statistic both read the input; feed them a stored table (or one cut
off with ``checkpoint``) rather than a long lazy chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.stats import median
from tidyledger.operators.scalars import with_scalars
from tidyledger.operators.sizing import attach_stats


def global_median(df: DataFrame, value: Column | str, name: str, accuracy: int | None = None) -> DataFrame:
    """One row holding the median of ``value`` (null when there is no value)."""
    return df.agg(median(value, accuracy).alias(name))


def group_medians(df: DataFrame, value: Column | str, by: list[str], name: str,
                  accuracy: int | None = None) -> DataFrame:
    """One row per non-null group with the median of ``value``."""
    return df.filter(_all_not_null(by)).groupBy(*by).agg(median(value, accuracy).alias(name))


def attach(df: DataFrame, stats: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Put statistics on each row: a scalar for a one-row frame, else a left equi-join
    on ``by`` (null keys never match), broadcast when the groups are few."""
    if not by:
        return with_scalars(df, stats)
    return attach_stats(df, stats, by, "left")


def mode_value(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row with the most frequent non-null value; ties go to the smallest."""
    return df.agg(F.mode(F.col(column), deterministic=True).alias(name))


def _all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
