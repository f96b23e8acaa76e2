"""Hand-worked audit counts, log classes, previews and digests on made-up rows."""

from tests.fixtures import label_map, sales_rows
from tidyledger import jobs
from tidyledger.operators.profile import outlier_profile
from tidyledger.plans.feedback import curate_feedback
from tidyledger.plans.quality import classified_logs
from tidyledger.plans.sales import curate_sales, sales_health_spec
from tidyledger.plans.store import TableStore


def counts(log, column):
    return [r.affected for r in log.filter(log.column_name == column).orderBy("step").collect()]


def test_sales_stage_keeps_no_raw_copy_that_the_log_can_do_without(spark, tmp_path):
    raw = sales_rows(spark, [{"sku": "A1", "sale_date": "1/2/2024"}, {"sku": " a1", "sale_date": "31/2/2024"}, {"sku": "b2", "sale_date": None}, {"sku": None}])
    done = curate_sales(spark, raw, label_map(spark), TableStore(spark, str(tmp_path)))
    assert not {"file_name", "line_no", "_date_raw"} & set(done.stage.columns)
    assert {r._sku_raw for r in done.stage.collect()} == {None, " a1", "b2"}
    assert counts(done.log, "sku") == [1] and counts(done.log, "sale_date") == [1]


def test_years_are_no_outliers(spark, tmp_path):
    days = [{"sale_date": f"1/2/{2024 + i // 8}"} for i in range(9)] + [{"sale_date": "1/2/1999"}, {"sale_date": "1/2/2023"}] * 2
    clean = curate_sales(spark, sales_rows(spark, days), label_map(spark), TableStore(spark, str(tmp_path))).clean
    profiled = lambda **kw: {r.column_name for r in outlier_profile(clean, **kw).collect()}
    assert "sale_year" in profiled() and "sale_year" not in profiled(exclude=sales_health_spec(label_map(spark)).exclude_outliers)


def test_preview_and_digest_of_a_selection(spark, small_dir):
    rows = jobs.preview_rows(spark, small_dir, n=2).collect()
    assert len(rows) == 8 and all(r.key in r.row for r in rows)
    whole, app = jobs.subset_digest(spark, small_dir).first(), jobs.subset_digest(spark, small_dir, channels=["App"]).first()
    assert whole.share_of_all == 1.0 and app.channels == 1 and 0 < app.sales < whole.sales
    assert app.sales == jobs.filter_master(spark, small_dir, channels=["App"]).count()
