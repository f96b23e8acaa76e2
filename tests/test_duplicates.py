"""Counts of repeated rows and keys."""

import pytest

from tidyledger.operators.profile import duplicate_profile


def test_duplicates_shuffle_digests_of_any_key(spark, capsys):
    df = spark.createDataFrame([(None, "a"), ("a", None), ("a", "b"), ("a", "b"), (None, "a")], "k string, v string")
    profile = duplicate_profile(df, ["k"])
    assert tuple(profile.first()) == (5, 2, 3, pytest.approx(60.0))
    profile.explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("_key_a" in line for line in exchanges)
