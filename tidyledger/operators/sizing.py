"""Joins of a large table to a per-group statistics table.

Statistics computed per group of a dimension (a category, a channel, a column name)
have one row per group.  Joining them back to the rows with a shuffle would send all
rows of a group to one reducer, and a dimension with a handful of values puts a third
of the table on one task.  ``attach_stats`` materialises the statistics once, counts
them and broadcasts them only when the count proves them small; above that bound the
usual shuffle join is used, where each reducer holds many groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.session import shared_dir

# Statistics tables up to this many rows are broadcast.
BROADCAST_ROWS = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads no more than that)."""
    return df.limit(max_rows + 1).count() <= max_rows


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's shared checkpoint folder, so a
    size check and the joins that follow do not compute it again."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def attach_stats(rows: DataFrame, stats: DataFrame, on: list[str], how: str = "inner",
                 max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` joined to per-group ``stats`` on ``on``; ``stats`` must hold each key once."""
    return join_stats(rows, materialize(stats), on, how, max_rows)


def join_stats(rows: DataFrame, stats: DataFrame, on: list[str], how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``attach_stats`` for ``stats`` that are already written."""
    side = F.broadcast(stats) if fits_broadcast(stats, max_rows) else stats
    return rows.join(side, on, how)
