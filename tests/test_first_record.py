"""The first record per key."""

from tidyledger.operators.dedup import keep_first


def test_first_record_is_kept_with_each_column_moved_once(spark, capsys):
    df = spark.createDataFrame([("a", "f", 2, 5.0), ("a", "f", 1, None), (None, "g", 1, 1.0), (None, "f", 3, 2.0)], "k string, file string, line int, v double")
    first = keep_first(df, ["k"], ["file", "line"])
    assert first.columns == df.columns and sorted(map(tuple, first.collect()), key=str) == [("a", "f", 1, None), (None, "f", 3, 2.0)]
    first.explain()
    assert "min_by" not in capsys.readouterr().out


def test_records_are_sorted_once_after_the_shuffle(spark, capsys):
    df = spark.createDataFrame([("a", "f", 2, "x"), ("a", "f", 1, "y")], "k string, file string, line int, v string")
    keep_first(df, ["k"], ["file", "line"]).explain()
    plan = capsys.readouterr().out
    assert plan.count(" Sort [") == 1 and plan.index(" Sort [") < plan.index("Exchange ")


def test_keys_repeated_very_often_give_the_same_records(spark):
    df = spark.range(300).selectExpr("if(id < 200, 'often', string(id)) k", "'f' file", "int(1000 - id) line", "string(id) v")
    first = keep_first(df, ["k"], ["file", "line"], crowded_rows=100)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, keep_first(df, ["k"], ["file", "line"]).collect()))
    assert first.filter("k = 'often'").first()["v"] == "199" and first.count() == 101
