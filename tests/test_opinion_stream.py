"""Opinions meet their sales in any order of arrival.  All records are made up for the test."""

import datetime as dt
import itertools

import pytest

from tidyledger.streaming.opinions import OPINIONS, SALES, read_feedback_join, start_feedback_join

AT = dt.datetime(2025, 1, 1)
# The later T1 of f1 replaces that of f2; opinion B moves from T1 to a sale that never comes, C has none.
SOLD = [("T1", "App", "Entregado", 3, "f2", 1, AT), ("T2", "Online", None, None, "f2", 2, AT), ("T1", "Web", "Perdido", 9, "f1", 5, AT), ("T2", "Online", None, None, "f2", 2, AT)]
RATED = [("A", "T1", -50.0, "Si", "g2", 1, AT), ("B", "T1", 10.0, "No", "g2", 2, AT), ("C", None, 1.0, None, "g1", 1, AT), ("B", "T9", 20.0, "No", "g1", 3, AT), ("D", "T2", None, None, "g3", 1, AT)]
EXPECTED = [("A", "T1", -50.0, "Si", "Web", "Perdido", 9, AT, AT), ("D", "T2", None, None, "Online", None, None, AT, AT)]


@pytest.mark.parametrize("sales_first", [True, False])
def test_result_does_not_depend_on_order_or_restarts(spark, tmp_path, sales_first):
    assert read_feedback_join(spark, f"{tmp_path}/target").count() == 0
    landings = [[("sales", SOLD[:2], SALES)], [("opinions", RATED[:3], OPINIONS)], [("sales", SOLD[2:], SALES), ("opinions", RATED[3:], OPINIONS)]]
    order = landings if sales_first else landings[::-1]
    for name, rows, schema in (("sales", [], SALES), ("opinions", [], OPINIONS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/start")
    for i, (name, rows, schema) in enumerate(itertools.chain(*order)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}/{i}")
        for query in start_feedback_join(spark, f"{tmp_path}/sales/*", f"{tmp_path}/opinions/*", f"{tmp_path}/target", f"{tmp_path}/checkpoint"):
            query.awaitTermination()
    assert sorted(map(tuple, read_feedback_join(spark, f"{tmp_path}/target").collect())) == EXPECTED
