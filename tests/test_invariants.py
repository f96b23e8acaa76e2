"""Invariants of the curated tables on the smallest sample."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tidyledger import jobs
from tidyledger.plans import questions as B
from tidyledger.plans.catalog import catalog_for


@pytest.fixture(scope="module")
def cat(spark, small_dir):
    return catalog_for(spark, small_dir)


def test_one_clean_row_per_key(cat):
    for curated, key, feed in [(cat.sales(), "txn_id", "txn_feed"), (cat.feedback(), "feedback_id", "feedback_feed")]:
        clean = curated.clean
        assert clean.count() == cat.feed(feed).select(key).distinct().count()
        assert clean.select(key).distinct().count() == clean.count()


def test_master_keeps_every_sale(cat):
    master, sales = cat.master().master, cat.sales().clean
    assert master.count() == sales.count()
    assert master.select("txn_id").distinct().count() == sales.count()


def test_backed_plus_at_risk_is_gross(cat):
    r = B.risk_summary(cat.master().master).collect()[0]
    assert abs(r.backed_revenue + r.revenue_at_risk - r.total_revenue) < 1e-6 * max(1.0, r.total_revenue)


def test_reports_do_not_depend_on_partitioning(cat):
    master = cat.master().master
    for report in [B.loss_summary, B.zone_correlation, B.stock_nps_quadrant, B.warehouse_risk_index]:
        a = [tuple(r) for r in report(master).collect()]
        b = [tuple(r) for r in report(master.repartition(7, "sku")).collect()]
        assert same_rows(a, b)


def test_audit_logs_have_their_steps(cat):
    assert cat.sales().log.count() == 17
    assert cat.inventory().log.count() == 13
    assert cat.feedback().log.count() == 9
    assert cat.master().log.count() == 7
    removed = cat.sales().log.filter(F.col("step") == 1).collect()[0].affected
    assert removed == cat.feed("txn_feed").count() - cat.sales().clean.count()


def test_health_improves_after_cleaning(spark, small_dir):
    card = jobs.quality_scorecard(spark, small_dir).filter(F.col("metric") == "health_score").collect()
    assert {r.dataset for r in card} == {"sales", "inventory", "feedback"}
    assert all(r.after > r.before for r in card)


def test_csv_round_trip_is_identical(spark, small_dir):
    rows = jobs.export_csv_roundtrip(spark, small_dir).collect()
    assert len(rows) == 10
    assert all(r.identical and r.rows_written == r.rows_read for r in rows)


def test_filter_selections(spark, small_dir):
    everything = jobs.filter_master(spark, small_dir)
    assert everything.count() == jobs.build_master(spark, small_dir).count()
    assert jobs.filter_master(spark, small_dir, channels=[]).count() == 0
    online = jobs.filter_master(spark, small_dir, channels=["Online"], exclude_orphans=True)
    assert online.filter((F.col("channel") != "Online") | F.col("is_orphan")).count() == 0


def test_executive_report_is_one_row(spark, small_dir):
    rows = jobs.executive_report(spark, small_dir).collect()
    assert len(rows) == 1


def test_approximate_profiles_stay_within_rank_bounds(spark, small_dir):
    """The rank of each approximate quartile is within 1% of the rows of the exact one."""
    feeds = {"sales": "txn_feed", "inventory": "stock_feed", "feedback": "feedback_feed"}
    approx = jobs.outlier_profile_approx(spark, small_dir).collect()
    assert {r.dataset for r in approx} == set(feeds)
    for r in approx:
        values = sorted(v for v, in catalog_for(spark, small_dir).feed(feeds[r.dataset]).select(r.column_name).dropna().collect())
        for share, value in ((0.25, r.p25), (0.75, r.p75)):
            rank, slack = share * (len(values) - 1), 0.01 * len(values) + 1
            assert bisect_left(values, value) <= rank + slack and bisect_right(values, value) >= rank - slack
