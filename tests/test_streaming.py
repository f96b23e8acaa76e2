"""Streaming jobs give the batch answer after restarts, late files and replays.

The records are made up for the test: a few transactions re-sent in later files,
one file that arrives after files with larger names, a null transaction id and a
sale without a month.
"""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tidyledger.plans.sales import CLEAN_SCHEMA
from tidyledger.streaming.monthly import compact_month_totals, month_totals, read_month_totals, start_monthly_revenue
from tidyledger.streaming.upsert import RECORD_SCHEMA, compact_upserted, read_upserted, start_sales_upsert

ARRIVED = dt.datetime(2024, 1, 1)


def _record(txn, file_name, line_no, qty):
    return (txn, "SKU-1", "2024-01-05", qty, 10.0, 1.0, 3, "Entregado", "Lima", "Online",
            file_name, line_no, ARRIVED)


SLICES = [
    [_record("T1", "f2.csv", 1, 1), _record("T2", "f2.csv", 2, 2), _record("T1", "f2.csv", 3, 9)],
    [_record("T3", "f3.csv", 1, 3), _record("T2", "f3.csv", 2, 8), _record(None, "f3.csv", 3, 4)],
    # arrives last but sorts first: its records replace the ones seen so far
    [_record("T3", "f1.csv", 7, 5), _record("T4", "f1.csv", 8, 6), _record(None, "f1.csv", 9, 7)],
]


def _first_by_position(rows):
    best = {}
    for r in rows:
        key, pos = r[0], (r[10], r[11])
        if key not in best or pos < (best[key][10], best[key][11]):
            best[key] = r
    return sorted(best.values(), key=lambda r: (r[0] is None, r[0] or ""))


def _run(query):
    query.awaitTermination(120)
    assert query.exception() is None


def test_upsert_survives_restarts_and_late_files(spark):
    root = tempfile.mkdtemp(prefix="stream-upsert-")
    source, target, checkpoint = f"{root}/in", f"{root}/out", f"{root}/chk"
    seen = []
    for i, rows in enumerate(SLICES):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{source}/{i:04d}")
        seen += rows
        # a fresh start from the same checkpoint per slice, as after a lost driver
        _run(start_sales_upsert(spark, f"{source}/*", target, checkpoint))
        want = [tuple(r) for r in _first_by_position(seen)]
        assert _upserted(spark, target) == want
        if i >= 1:  # snapshots mid-way and at the end: readers merge the latest with later batches
            assert compact_upserted(spark, target) is not None
            assert _upserted(spark, target) == want


def _upserted(spark, target):
    return sorted((tuple(r) for r in read_upserted(spark, target).collect()), key=lambda r: (r[0] is None, r[0] or ""))


def _clean_rows(spark, months_and_revenue):
    base = {f.name: None for f in CLEAN_SCHEMA.fields}
    rows = []
    for i, (month, revenue) in enumerate(months_and_revenue):
        row = dict(base, txn_id=f"T{i}", sale_month=month, gross_revenue=revenue)
        rows.append(tuple(row[f.name] for f in CLEAN_SCHEMA.fields))
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_month_totals_follow_late_sales(spark):
    root = tempfile.mkdtemp(prefix="stream-months-")
    source, target, checkpoint = f"{root}/in", f"{root}/out", f"{root}/chk"
    slices = [[("2024-01", 10.0), ("2024-02", 5.5)],
              [("2024-02", 0.1), ("2024-03", 2.0), (None, 99.0)],
              [("2024-01", 0.2), ("2024-01", None)]]  # a late January sale and one without revenue
    everything = None
    for i, rows in enumerate(slices):
        part = _clean_rows(spark, rows)
        part.coalesce(1).write.parquet(f"{source}/{i:04d}")
        everything = part if everything is None else everything.unionByName(part)
        _run(start_monthly_revenue(spark, f"{source}/*", target, checkpoint))
        want = {r["sale_month"]: (float(r["gross_revenue"]) if r["gross_revenue"] is not None else None, r["sales"])
                for r in month_totals(everything).collect()}
        got = _months(spark, target)
        assert got == want
        if i >= 1:  # snapshots mid-way (then a late sale for a month it covers) and at the end
            assert compact_month_totals(spark, target) is not None
            assert _months(spark, target) == want
    assert got["2024-01"] == (float(Decimal("10.2")), 3)
    assert everything.filter(F.col("sale_month").isNull()).count() == 1


def _months(spark, target):
    return {r["sale_month"]: (r["gross_revenue"], r["sales"]) for r in read_month_totals(spark, target).collect()}
