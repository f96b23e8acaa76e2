"""Clip values to interquartile fences computed per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.stats import quantiles
from tidyledger.operators.quantiles import exact_quantiles
from tidyledger.operators.sizing import attach_stats


def iqr_fences(df: DataFrame, column: str, by: list[str], k: float = 1.5,
               floor: float | None = None, accuracy: int | None = None) -> DataFrame:
    """Per non-null group: ``lo = p25 - k*IQR`` (raised to ``floor``) and ``hi = p75 + k*IQR``."""
    if accuracy is None:
        q = exact_quantiles(df, column, [0.25, 0.75], by, name="_q")
    else:
        keyed = df
        for b in by:
            keyed = keyed.filter(F.col(b).isNotNull())
        q = keyed.groupBy(*by).agg(quantiles(column, [0.25, 0.75], accuracy).alias("_q"))
    p25, p75 = F.col("_q")[0], F.col("_q")[1]
    lo = p25 - F.lit(k) * (p75 - p25)
    if floor is not None:
        lo = F.greatest(F.lit(float(floor)), lo)
    return q.select(*by, lo.alias(f"_lo_{column}"), (p75 + F.lit(k) * (p75 - p25)).alias(f"_hi_{column}"))


def clip_to_fences(df: DataFrame, column: str, fences: DataFrame, by: list[str],
                   flag: str | None = None) -> DataFrame:
    """Clip ``column`` to its group's fences; nulls and rows without fences stay as they are."""
    lo, hi, v = F.col(f"_lo_{column}"), F.col(f"_hi_{column}"), F.col(column)
    joined = attach_stats(df, fences, by, "left")
    below, above = F.coalesce(v < lo, F.lit(False)), F.coalesce(v > hi, F.lit(False))
    out = joined.withColumns({
        **({flag: below | above} if flag else {}),
        column: F.when(below, lo).when(above, hi).otherwise(v).cast("double"),
    })
    return out.drop(f"_lo_{column}", f"_hi_{column}")
