"""Joins that check the row-count promise they make."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.skew import hot_keys, split_left_join


class DuplicateKeyError(ValueError):
    """A dimension holds a key more than once, so a left join would multiply rows."""


def assert_unique(df: DataFrame, key: list[str], what: str = "table") -> None:
    """Fail when any value of ``key`` occurs twice.  Runs one aggregate job."""
    dup = df.groupBy(*key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        shown = {k: dup[0][k] for k in key}
        raise DuplicateKeyError(f"{what}: key {shown} occurs {dup[0]['count']} times")


def checked_left_join(fact: DataFrame, dim: DataFrame, key: list[str], marker: str,
                      what: str = "dimension", hot_share: float | None = None) -> DataFrame:
    """Left equi-join that keeps every fact row exactly once.

    The dimension key is verified unique first.  ``marker`` is true where a dimension
    row matched.  The dimension is not broadcast by hint: adaptive execution broadcasts
    it when its runtime size allows.  With ``hot_share`` (single-column keys), fact keys
    above that share of the rows are joined by broadcast of their few dimension rows and
    only the remaining rows are shuffled (see ``operators.skew``).
    """
    assert_unique(dim, key, what)
    marked = dim.withColumn(marker, F.lit(True))
    if hot_share is not None and len(key) == 1:
        joined = split_left_join(fact, marked, key[0], hot_keys(fact, key[0], hot_share))
    else:
        joined = fact.join(marked, key, "left")
    return joined.withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))


def assert_same_count(left: DataFrame, right: DataFrame, what: str) -> None:
    a, b = left.count(), right.count()
    if a != b:
        raise AssertionError(f"{what}: {a} rows, expected {b}")
