"""Exact quantiles in bounded memory.

Spark's exact ``percentile`` keeps one counter per distinct value of a group in one
task, which is fine for quantities, days or prices in cents but not for ratios whose
distinct values grow with the data.  This operator finds the same interpolated
quantiles by narrowing ranges of values:

1. per group, the number of values, the least and the greatest;
2. the range is cut into ``buckets`` parts of equal width, and the values in each are
   counted; only the parts that hold a wanted rank are kept, tightened to their own
   least and greatest value;
3. step 2 repeats inside the kept parts until each holds a single distinct value; parts
   that do are not read again.

Every pass combines on the map side: a task sends at most one row per group and bucket,
and no task ever receives the values themselves, however many there are.  A pass divides
the spread by ``buckets``, so two or three passes do for ordinary measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.operators.sizing import join_stats, materialize

BUCKETS = 4096


def exact_quantiles(df: DataFrame, column: str | Column, probs: list[float], by: list[str] | None = None,
                    name: str = "q", buckets: int = BUCKETS) -> DataFrame:
    """Per group of ``by`` (or overall), an array ``name`` of the exact quantiles of
    ``column`` at ``probs`` (linear interpolation, nulls and NaN skipped; null when there
    is no value).  Groups with a null key are left out."""
    by = by or []
    value = (F.col(column) if isinstance(column, str) else column).cast("double")
    values = df.select(*by, value.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    for b in by:
        values = values.filter(F.col(b).isNotNull())
    whole = values.groupBy(*by).agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"), F.count(F.lit(1)).alias("_n"))
    one_range = F.struct("lo", "hi", F.lit(0).cast("long").alias("before"), F.col("_n").alias("count"))
    state = materialize(whole.select(*by, "_n", F.array(one_range).alias("_ranges")))
    open_ranges = F.bool_or(F.exists("_ranges", lambda r: r["lo"] < r["hi"]))
    while state.agg(open_ranges).first()[0]:
        state = materialize(_narrow(values, state, probs, by, buckets))
    return state.select(*by, F.array(*[_interpolate(p) for p in probs]).alias(name))


def exact_median(df: DataFrame, column: str | Column, by: list[str] | None = None, name: str = "median") -> DataFrame:
    return exact_quantiles(df, column, [0.5], by, "_qs").select(*(by or []), F.col("_qs")[0].alias(name))


def _narrow(values: DataFrame, state: DataFrame, probs: list[float], by: list[str], buckets: int) -> DataFrame:
    """``state`` with each range replaced by those of its buckets that hold a wanted rank."""
    every = state.select(*by, "_n", F.explode("_ranges").alias("_range"))
    is_open = F.col("_range.lo") < F.col("_range.hi")
    ranges, settled = every.filter(is_open), every.filter(~is_open).select(*by, "_n", "_range.*")
    joined = join_stats(values, ranges, by) if by else values.crossJoin(F.broadcast(ranges))
    v, lo, hi = F.col("_v"), F.col("_range.lo"), F.col("_range.hi")
    # Values outside all ranges drop out.  The least and the greatest value always part, so each
    # pass makes progress; where the width overflows, the undefined shares belong to the upper end.
    share = F.nanvl(F.try_divide(v - lo, hi - lo), F.lit(1.0))
    bucket = (F.when(v == lo, 0).when(v == hi, buckets - 1)
              .otherwise(F.least(F.floor(share * buckets), F.lit(buckets - 1))).cast("int"))
    cells = (joined.filter(v.between(lo, hi))
             .groupBy(*by, "_n", F.col("_range.before").alias("_before"), bucket.alias("_bucket"))
             .agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"), F.count(F.lit(1)).alias("count")))
    earlier = Window.partitionBy(*by, "_before").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_before") + F.coalesce(F.sum("count").over(earlier), F.lit(0))
    wanted = F.array(*[rank for p in probs for rank in _ranks(p)])
    return (cells.withColumn("before", before)
            .filter(F.exists(wanted, lambda k: (k >= F.col("before")) & (k < F.col("before") + F.col("count"))))
            .select(*by, "_n", "lo", "hi", "before", "count").unionByName(settled)
            .groupBy(*by, "_n").agg(F.collect_list(F.struct("lo", "hi", "before", "count")).alias("_ranges")))


def _place(p: float) -> Column:
    return (F.col("_n") - 1).cast("double") * F.lit(float(p))


def _ranks(p: float) -> tuple[Column, Column]:
    """The 0-based ranks on both sides of quantile ``p``."""
    return F.floor(_place(p)).cast("long"), F.ceil(_place(p)).cast("long")


def _value_at(rank: Column) -> Column:
    return F.get(F.filter("_ranges", lambda r: (rank >= r["before"]) & (rank < r["before"] + r["count"])), F.lit(0))["lo"]


def _interpolate(p: float) -> Column:
    """Quantile ``p`` from ranges that each hold one distinct value."""
    floor, ceil = _ranks(p)
    return _value_at(floor) + (_place(p) - floor) * (_value_at(ceil) - _value_at(floor))


# Groups above this many rows are narrowed by ranges; smaller ones fit into a task whatever their values.
HEAVY_ROWS = 1_000_000


def uneven_group_medians(df: DataFrame, column: str, key: str, name: str = "median", heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Exact medians of groups whose sizes differ widely: ``key``, ``name`` and ``rows`` (values per group).

    Most groups are small and take one aggregate.  Those of more than ``heavy_rows`` values, of which there can be
    few, go through ``exact_median``, so no task ever holds the values of a crowded group."""
    values = df.select(key, column).dropna()
    rows = materialize(values.groupBy(key).agg(F.count(F.lit(1)).alias("rows")))
    heavy = rows.filter(F.col("rows") > heavy_rows).select(key, "rows")
    if heavy.isEmpty():
        return values.groupBy(key).agg(F.median(column).alias(name), F.count(F.lit(1)).alias("rows"))
    few = join_stats(values, heavy.select(key), [key], "left_anti")
    light = few.groupBy(key).agg(F.median(column).alias(name), F.count(F.lit(1)).alias("rows"))
    crowded = join_stats(values, heavy.select(key), [key], "left_semi")
    return light.unionByName(exact_median(crowded, column, [key], name).join(heavy, key))
