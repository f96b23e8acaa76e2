"""Reports over chosen members, fingerprints and counts, on small made-up tables."""

from pyspark.sql import functions as F

from tidyledger import jobs
from tidyledger.plans.quality import fingerprint
from tidyledger.plans.reports import keep_members, select_members
from tidyledger.plans.sales_analysis import late_by_city, status_counts

SALES = [("Cali", "Online", "Entregado", True, 9.0)] * 3 + [("Cali", "App", "Perdido", False, 1.0)] * 3 + [
    ("Bogota", "Online", "Entregado", None, None), (None, "Online", "Entregado", True, 5.0), ("Cali", None, "Perdido", True, 5.0)]


def sales(spark):
    return spark.createDataFrame(SALES, "city string, channel string, ship_status string, is_late boolean, delivery_days double")


def test_selection_matches_values_and_never_nulls(spark):
    df = sales(spark)
    assert keep_members(df).count() == keep_members(df, city=None).count() == len(SALES)
    assert keep_members(df, city=[]).count() == 0
    assert keep_members(df, city=["Cali", "Bogota"]).count() == 8
    assert keep_members(df, city=["Cali"], channel=["Online"]).count() == 3


def test_reports_over_a_selection(spark):
    online = keep_members(sales(spark), channel=["Online"])
    assert {tuple(r) for r in status_counts(online).collect()} == {("Entregado", 5)}
    assert [tuple(r) for r in late_by_city(online, min_sales=1).collect()] == [("Cali", 3, 1.0, 9.0, 1), ("Bogota", 1, 0.0, None, 2)]


def test_job_takes_members(spark, small_dir):
    everything = {r.channel: r.sales for r in jobs.revenue_by_channel(spark, small_dir).collect()}
    app = jobs.revenue_by_channel(spark, small_dir, channel=["App"]).collect()
    assert [(r.channel, r.sales, r.revenue_share) for r in app] == [("App", everything["App"], 1.0)]


def test_master_can_be_selected_by_segment(spark):
    rows = [("App", None, "Norte", "Tablets", "Promotor", False), ("App", "Cali", None, "Tablets", None, True)]
    master = spark.createDataFrame(rows, "channel string, city string, warehouse string, category string, nps_segment string, is_orphan boolean")
    assert [r.city for r in select_members(master, segments=["Promotor"]).collect()] == ["(Sin dato)"]
    assert select_members(master, cities=["Cali"], exclude_orphans=True).count() == 0


def test_fingerprint_ignores_order_but_not_values_or_copies(spark):
    df = spark.range(50).withColumn("x", F.when(F.col("id") % 3 > 0, F.col("id") * 2))
    one = fingerprint(df).first()
    assert one == fingerprint(df.repartition(7).orderBy(F.desc("id"))).first() and one.rows == 50
    others = [df.limit(49), df.unionByName(df.limit(1)), df.withColumn("x", F.coalesce("x", F.lit(0)))]
    assert len({one.fingerprint, *[fingerprint(o).first().fingerprint for o in others]}) == 4
    assert fingerprint(df.limit(0)).first().fingerprint == "0:0"
