"""Left joins that keep hot keys off the shuffle.

A fact table whose key is very uneven (one product carrying a tenth or a third of all
sales) makes a sort-merge join put that key's rows on one reducer.  ``hot_keys`` finds
the keys holding more than a given share of the rows with one grouped count, which
combines on the map side.  At most ``1 / share`` keys can pass that test, so the list is
bounded whatever the table size.  ``split_left_join`` then joins the rows of those keys
to their (at most ``1 / share``) dimension rows by broadcast, where no fact row moves,
and joins every other row with an ordinary shuffle join.  No row is dropped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys above this share of the fact rows take the broadcast path: at most 100 keys.
HOT_SHARE = 0.01


def hot_keys(fact: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Non-null values of ``key`` held by more than ``share`` of the rows of ``fact``.

    The result holds at most ``1 / share`` values, so collecting it is safe.
    """
    if not 0 < share < 1:
        raise ValueError("share must lie strictly between 0 and 1")
    # Counting all rows (null keys included) needs none of the columns, so it costs little beside the grouped count.
    least = share * fact.count()
    rows = fact.groupBy(key).count().filter(F.col(key).isNotNull() & (F.col("count") > least)).select(key).collect()
    return [r[0] for r in rows]


def in_list(column: str, values: list) -> F.Column:
    """True where ``column`` is one of ``values``; false (never null) otherwise."""
    if not values:
        return F.lit(False)
    return F.coalesce(F.col(column).isin(values), F.lit(False))


def split_left_join(fact: DataFrame, dim: DataFrame, key: str, hot: list) -> DataFrame:
    """``fact`` left-joined to ``dim`` on ``key``, with rows of the ``hot`` keys joined
    by broadcast and the rest by the planner's usual strategy.

    ``dim`` must hold each key at most once; then the broadcast side has at most
    ``len(hot)`` rows.  The two parts have the same columns in the same order.
    """
    is_hot = in_list(key, hot)
    stays = is_hot | F.col(key).isNull()  # a null key matches nothing and need not move either
    hot_part = fact.filter(stays).join(F.broadcast(dim.filter(is_hot)), key, "left")
    cold_part = fact.filter(~stays).join(dim.filter(~is_hot), key, "left")
    return hot_part.unionByName(cold_part)
