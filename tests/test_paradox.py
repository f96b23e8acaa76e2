"""The paradox flag does not depend on how rows are partitioned."""

from tidyledger.plans.questions import stock_nps_quadrant


def test_flags_are_stable_with_an_odd_number_of_categories(spark):
    rows = [(c, False, ratio + i / 7, nps + i / 3, 10.0) for c, ratio, nps in [("A", 3.0, 5.0), ("B", 2.0, 20.0), ("C", 1.0, 50.0)]
            for i in range(30)]
    flags = set()
    for parts in (1, 2, 3, 7):
        df = spark.createDataFrame(rows, "category string, is_orphan boolean, reorder_ratio double, nps double, margin_pct double")
        flags.add(tuple((r.category, r.paradox) for r in stock_nps_quadrant(df.repartition(parts)).orderBy("category").collect()))
    assert flags == {(("A", True), ("B", False), ("C", False))}
