"""The bounded-memory exact quantiles equal Spark's exact percentile."""

import random

from pyspark.sql import functions as F

from tests.compare import close
from tidyledger.operators import quantiles
from tidyledger.operators.profile import outlier_profile
from tidyledger.operators.quantiles import exact_median, exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _check(spark, rows, buckets):
    df = spark.createDataFrame(rows, "g string, v double")
    ours = {r.g: r.q for r in exact_quantiles(df, "v", PROBS, ["g"], buckets=buckets).collect()}
    ref = {r.g: r.q for r in df.filter(F.col("g").isNotNull() & F.col("v").isNotNull()).groupBy("g").agg(
        F.percentile("v", F.array(*[F.lit(p) for p in PROBS])).alias("q")).collect()}
    assert set(ours) == set(ref)
    for g in ref:
        assert all(close(a, b) for a, b in zip(ours[g], ref[g])), (g, ours[g], ref[g])


def test_matches_percentile_with_ties_nulls_and_small_groups(spark):
    rnd = random.Random(7)
    rows = [("a", float(rnd.randint(1, 5))) for _ in range(3000)]            # heavy ties
    rows += [("b", rnd.random() * 1000) for _ in range(5000)]                 # continuous
    rows += [("c", 3.0)] + [("d", 1.0), ("d", 2.0)] + [("e", None), ("e", 4.0)]
    rows += [(None, 1.0), ("f", None)]
    _check(spark, rows, buckets=16)        # few buckets take several passes
    _check(spark, rows, buckets=4096)


def test_matches_percentile_on_skewed_and_extreme_values(spark):
    rnd = random.Random(8)
    rows = [("skew", 10.0 ** rnd.randint(-6, 9)) for _ in range(300)]
    rows += [("ends", x) for x in (-1.7e308, -1.0, 0.0, -0.0, 5e-324, 1.0, 1.7e308)]
    rows += [("constant", 2.5)] * 50
    _check(spark, rows, buckets=4096)


def test_global_median(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 10]], "v double")
    assert exact_median(df, "v").collect()[0].median == 2.5


def test_no_values_give_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    assert exact_quantiles(df, "v", [0.25, 0.5]).collect()[0].q == [None, None]


def test_outliers_of_all_columns_are_counted_in_one_pass(spark, capsys):
    df = spark.range(101).selectExpr("id a", "if(id = 0, 1e6, id % 5) b", "if(id < 5, null, 1.5D) same")
    counted = outlier_profile(df)
    assert [(r.position, r.column_name, r.outliers, r.outlier_pct) for r in counted.collect()] == [(0, "a", 0, 0.0), (1, "b", 1, 0.99)]
    counted.explain()
    assert "Join" not in capsys.readouterr().out


def test_settled_quantiles_are_not_searched_again(spark):
    passes = "array(named_struct('lo', 2D, 'hi', 2D, 'before', 0L, 'count', 3L), named_struct('lo', 5D, 'hi', 6D, 'before', 3L, 'count', 2L)) _ranges"
    state = spark.sql(f"select 5L _n, {passes}")
    unsettled = spark.createDataFrame([(5.0,), (6.0,)], "_v double")
    ranges = quantiles._narrow(unsettled, state, [0.25, 1.0], [], 16).first()["_ranges"]
    assert sorted(map(tuple, ranges)) == [(2.0, 2.0, 0, 3), (6.0, 6.0, 4, 1)]
