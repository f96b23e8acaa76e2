"""Keep one row per business key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are counted in this many groups to find those that repeat too often for one task.
KEY_GROUPS = 65_536
# Rows of one group of keys that a task can take.
CROWDED_ROWS = 1_000_000


def keep_first(df: DataFrame, key: list[str], order: list[str], crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """Keep, per ``key``, the row that comes first by ``order``.

    Dropping identical rows and then keeping the first row per key gives the same
    survivor, so one aggregate does both.  It sorts its rows, so they are shuffled by key
    first: what a task sorts is then a shuffle partition, however much one input file holds.
    Only rows of keys repeated very often are reduced inside each task before the shuffle,
    so that they never land whole on one reducer.  Rows that tie on ``order`` are compared
    by their other columns.  Every column is shuffled once.
    """
    missing = [c for c in key + order if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    group = F.pmod(F.xxhash64(*key), F.lit(KEY_GROUPS))
    crowded = [r[0] for r in df.groupBy(group.alias("_group")).count().filter(F.col("count") > crowded_rows).collect()]
    if not crowded:
        return _first_rows(df.repartition(*key), key, order)
    often = group.isin(crowded)
    return _first_rows(df.filter(~often).repartition(*key), key, order).unionByName(_first_rows(df.filter(often), key, order))


def _first_rows(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    values = [c for c in dict.fromkeys([*order, *df.columns]) if c not in key]
    first = F.min(F.struct(*values)) if values else F.lit(None)
    return df.groupBy(*key).agg(first.alias("_row")).select(
        *[F.col(c) if c in key else F.col(f"_row.{c}") for c in df.columns])
