"""The hot-key split join gives exactly the rows of a plain left join."""

from pyspark.sql import functions as F

from tidyledger.operators.joins import checked_left_join
from tidyledger.operators.skew import hot_keys, split_left_join


def _facts(spark):
    # One key holds well over a third of the rows; null keys, keys missing from the
    # dimension and a repeated cold key are mixed in.
    rows = [(i, "HOT") for i in range(40)] + [(100 + i, f"K{i % 7}") for i in range(50)]
    rows += [(200, None), (201, None), (202, "MISSING"), (203, "K1")]
    return spark.createDataFrame(rows, "id long, sku string")


def _dim(spark):
    rows = [("HOT", "a"), ("K0", "b"), ("K1", "c"), ("K2", None), ("K3", "d"), ("UNSOLD", "e"), (None, "f")]
    return spark.createDataFrame(rows, "sku string, category string")


def _sorted(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_hot_keys_finds_only_keys_above_the_share(spark):
    facts = _facts(spark)
    assert hot_keys(facts, "sku", 0.2) == ["HOT"]
    assert sorted(hot_keys(facts, "sku", 0.05)) == ["HOT", "K0", "K1", "K2", "K3", "K4", "K5", "K6"]
    assert hot_keys(facts.filter(F.lit(False)), "sku", 0.01) == []


def test_hot_keys_groups_the_facts_once(spark, monkeypatch):
    facts, plans = _facts(spark), []
    frame = type(facts)
    monkeypatch.setattr(frame, "collect", lambda self, collect=frame.collect: (
        plans.append(self._jdf.queryExecution().optimizedPlan().toString()), collect(self))[1])
    assert hot_keys(facts, "sku", 0.2) == ["HOT"]
    assert sum(plan.count("Aggregate [sku") for plan in plans) == 1


def test_split_join_equals_plain_left_join(spark):
    facts, dim = _facts(spark), _dim(spark)
    plain = facts.join(dim, "sku", "left").select("id", "sku", "category")
    for share in (0.2, 0.05, 0.5):
        split = split_left_join(facts, dim, "sku", hot_keys(facts, "sku", share)).select("id", "sku", "category")
        assert _sorted(split) == _sorted(plain)


def test_hot_part_is_broadcast(spark):
    facts, dim = _facts(spark), _dim(spark)
    plan = split_left_join(facts, dim, "sku", ["HOT"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_checked_join_with_hot_share_marks_matches(spark):
    facts, dim = _facts(spark), _dim(spark).filter(F.col("sku").isNotNull())
    out = checked_left_join(facts, dim, ["sku"], "_matched", hot_share=0.2)
    assert out.count() == facts.count()
    unmatched = {r["sku"] for r in out.filter(~F.col("_matched")).collect()}
    assert unmatched == {None, "MISSING", "K4", "K5", "K6"}
