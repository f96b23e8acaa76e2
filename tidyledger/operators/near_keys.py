"""Find keys that differ by a single typing error.

Two keys are one error apart when one character was inserted, deleted or replaced, or two neighbours were
swapped.  Such keys always become equal once one character is left out of either or both.  So every key is
listed under itself and under each of its shortened forms, and only keys that share a form meet: an ordinary
equi-join instead of a comparison of all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened_forms(key: Column) -> Column:
    """``key`` itself and every form with one character left out, with that character and its place."""
    whole = F.array(F.struct(key.alias("form"), F.lit(0).alias("place"), F.lit("").alias("left_out")))
    places = F.when(F.length(key) > 0, F.sequence(F.lit(1), F.length(key))).otherwise(F.array().cast("array<int>"))
    return F.concat(whole, F.transform(places, lambda i: F.struct(
        F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key))).alias("form"),
        i.alias("place"), F.substring(key, i, F.lit(1)).alias("left_out"))))


def one_error_apart(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Each pair of a ``left_col`` value and a ``right_col`` value that are one typing error apart, once.

    Characters are Unicode code points.  Equal keys are no pair; null keys have no partner."""
    def forms(df: DataFrame, column: str, side: str) -> DataFrame:
        keys = df.select(F.col(column).alias(column)).filter(F.col(column).isNotNull()).distinct()
        return keys.select(column, F.inline(shortened_forms(F.col(column)))).withColumnsRenamed(
            {"place": f"_{side}_place", "left_out": f"_{side}_left_out"})

    apart = F.abs(F.col("_a_place") - F.col("_b_place"))
    either_whole = (F.col("_a_place") == 0) != (F.col("_b_place") == 0)
    both_short = (F.col("_a_place") > 0) & (F.col("_b_place") > 0)
    swapped = (apart == 1) & (F.col("_a_left_out") == F.col("_b_left_out"))
    # The forms are many times the keys that their size is judged by, so neither side may be broadcast.
    return (forms(left, left_col, "a").join(forms(right, right_col, "b").hint("merge"), "form")
            .filter((F.col(left_col) != F.col(right_col)) & (either_whole | both_short & ((apart == 0) | swapped)))
            .select(left_col, right_col).distinct())
