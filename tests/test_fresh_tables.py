"""Stored tables follow their feeds, and frames returned earlier stay readable."""

import pyarrow.parquet as pq
import pytest

from tidyledger import jobs
from tidyledger.plans.store import TableStore

FEEDS = ["txn_feed", "stock_feed", "feedback_feed", "landing_lines", "label_map"]


@pytest.fixture
def feeds(small_dir, tmp_path):
    for name in FEEDS:
        pq.write_table(pq.read_table(f"{small_dir}/{name}.parquet"), tmp_path / f"{name}.parquet")
    return tmp_path


def test_changed_feed_gives_new_results_and_keeps_old_frames(spark, feeds):
    before, quarantined = jobs.curate_sales(spark, str(feeds)), jobs.landing_quarantine(spark, str(feeds))
    rows, bad = before.count(), quarantined.count()
    table = pq.read_table(feeds / "txn_feed.parquet")
    pq.write_table(table.slice(0, table.num_rows // 2), feeds / "txn_feed.parquet")
    pq.write_table(pq.read_table(feeds / "landing_lines.parquet").slice(0, 1), feeds / "landing_lines.parquet")
    spark.catalog.refreshByPath(str(feeds))
    after = jobs.curate_sales(spark, str(feeds))
    keys = set(table.slice(0, table.num_rows // 2).column("txn_id").to_pylist())
    assert {r.txn_id for r in after.select("txn_id").collect()} == keys
    assert jobs.landing_quarantine(spark, str(feeds)).count() == 0
    assert before.count() == rows and quarantined.count() == bad


def test_rebuild_keeps_frames_returned_before(spark, feeds):
    kpis = jobs.sales_kpis(spark, str(feeds))
    jobs.executive_report(spark, str(feeds)).collect()
    assert kpis.count() == 1


def test_two_stores_with_one_root_do_not_clash(spark, tmp_path):
    one, two = TableStore(spark, str(tmp_path)), TableStore(spark, str(tmp_path))
    first = one.write("t", spark.range(3))
    second = two.write("t", spark.range(5))
    assert (first.count(), second.count()) == (3, 5)


def test_curation_stores_log_and_health(spark, feeds):
    jobs.build_master(spark, str(feeds))
    log = [tuple(r) for r in jobs.integration_log(spark, str(feeds)).collect()]
    master = jobs.build_master(spark, str(feeds))
    assert [r[:2] for r in log] == list(enumerate(
        ["sku", "txn_id", "margin", "unit_cost", "sla_gap", "revenue_at_risk", "category_ticket_rate"], 1))
    assert log[0][3] == master.filter("is_orphan").count() and log[2][3] == master.count()
