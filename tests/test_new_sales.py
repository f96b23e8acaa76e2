"""Refreshing the clean sales with landed exports, on made-up rows."""

from tests.fixtures import SALES_RAW, label_map, sales_rows
from tidyledger.plans.refresh import refresh_sales, restated_sales
from tidyledger.plans.sales import curate_sales
from tidyledger.plans.store import TableStore
from tidyledger.sources.landing_csv import Ingested

BAD = "file_name string, line_no long, reason string, line string"


def landed(spark, rows):
    unkeyed = [("new.csv", 9, "missing_txn_id", ",PROD-1")]
    return Ingested(sales_rows(spark, rows).select(*SALES_RAW.names), spark.createDataFrame([("new.csv", 3, "field_count", "x")], BAD),
                    spark.createDataFrame(unkeyed, BAD))


def test_refresh_tells_new_from_restated_sales(spark, tmp_path):
    feed = sales_rows(spark, [{"txn_id": "A", "shipping_cost": None}, {"txn_id": "B", "shipping_cost": 4.0}, {"txn_id": "C", "shipping_cost": 4.0}])
    new = [{"txn_id": "D", "shipping_cost": 8.0, "file_name": "a.csv"}, {"txn_id": "E", "shipping_cost": 8.0}, {"txn_id": "F", "shipping_cost": 8.0},
           {"txn_id": "B", "quantity": 50, "file_name": "a.csv"}, {"txn_id": None}]
    before = curate_sales(spark, feed, label_map(spark), TableStore(spark, f"{tmp_path}/old")).clean
    done = refresh_sales(spark, feed, landed(spark, new), label_map(spark), TableStore(spark, f"{tmp_path}/new"))
    found = {r.txn_id: r for r in restated_sales(before, done.curated.clean).collect()}
    # The first record of B counts although the landed file sorts first; the filled-in cost of A follows the new median.
    assert {k: r.change for k, r in found.items()} == {"A": "restated", "D": "new", "E": "new", "F": "new"}
    assert (found["A"].net_revenue_before, found["A"].net_revenue_after) == (6.0, 2.0)
    assert found["D"].gross_revenue_before is None and found["D"].gross_revenue_after == 10.0
    assert {r.reason for r in done.quarantine.collect()} == {"field_count", "missing_txn_id"}

    # Landing the files in another order, or once more, changes nothing, and older tables stay readable.
    again = refresh_sales(spark, feed, landed(spark, new[::-1] + new), label_map(spark), TableStore(spark, f"{tmp_path}/new"))
    rows = [sorted(map(tuple, restated_sales(before, d.curated.clean).collect())) for d in (done, again)]
    assert rows[0] == rows[1]


def test_nothing_landed_restates_nothing(spark, tmp_path):
    feed = sales_rows(spark, [{"txn_id": "A"}, {"txn_id": "B", "shipping_cost": None, "delivery_days": None, "quantity": None}])
    before = curate_sales(spark, feed, label_map(spark), TableStore(spark, f"{tmp_path}/old")).clean
    done = refresh_sales(spark, feed, landed(spark, []), label_map(spark), TableStore(spark, f"{tmp_path}/new"))
    assert restated_sales(before, done.curated.clean).count() == 0 and done.curated.clean.count() == 2
