"""Stock snapshots, carrier bills and demand on small made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidyledger.plans import demand, snapshots
from tidyledger.plans.store import TableStore

HISTORY = "snapshot_date date, sku string, warehouse string, stock double, unit_cost double, file_name string, line_no long"


def test_changes_turn_one_snapshot_into_the_next(spark, tmp_path):
    rng, rows, state = random.Random(1), [], {f"PROD-{i}": ("Norte", 5.0, 1.0) for i in range(800, 1400)}
    for month in range(1, 6):
        for sku in rng.sample(sorted(state), 3):
            state[sku] = (rng.choice(["Norte", None]), rng.choice([None, 0.0, 7.0]), rng.choice([None, 1.0]))
        state.pop(rng.choice(sorted(state)))
        state[f"NEW{month}"] = ("Sur", None, None)
        rows += [(dt.date(2025, month, 28), f" {k.lower()}\t", *v, "f", i) for i, (k, v) in enumerate(state.items())]
    history = spark.createDataFrame(rows + [(*r[:3], 99.0, 9.0, "g", 1) for r in rows[::7]], HISTORY)  # records sent again
    changes = snapshots.snapshot_changes(history, TableStore(spark, str(tmp_path))).collect()
    held = {}
    for day, sku, *values, _, _ in rows:
        held.setdefault(day, {})[sku.strip().upper()] = tuple(values)
    days = sorted(held)
    for before, after in zip(days, days[1:]):
        applied = dict(held[before])
        for r in (c for c in changes if c.snapshot_date == after):
            assert r.previous_date == before and applied.get(r.sku) == (None if r.change == "added" else (r.warehouse_before, r.stock_before, r.unit_cost_before))
            applied.pop(r.sku, None)
            if r.change != "removed":
                applied[r.sku] = (r.warehouse_after, r.stock_after, r.unit_cost_after)
        assert applied == held[after]
    _, prints = snapshots.store_snapshots(history, TableStore(spark, f"{tmp_path}/again"))
    assert snapshots.changed_ranges(prints).count() < 0.8 * prints.count()  # ranges that stayed the same are not read again


def test_forecasts_ignore_what_comes_later(spark):
    sales = spark.createDataFrame([(f"P{i % 3}", f"2025-{m:02d}", float(i % 4)) for m in range(1, 10) for i in range(12)], "sku string, sale_month string, quantity double")
    tried, following = demand.demand_forecast(sales)
    late = F.when(F.col("sale_month") > "2025-06", F.col("quantity") * 50).otherwise(F.col("quantity"))
    changed, later = demand.demand_forecast(sales.withColumn("quantity", late))
    told = lambda df: sorted((r.sku, r.month, r.expected_units) for r in df.collect())
    assert told(tried) == told(changed) and len(told(tried)) == 9 and told(following) != told(later)
    assert {r.month for r in following.collect()} == {"2025-10", "2025-11", "2025-12"}
    assert demand.demand_forecast(sales.limit(0))[0].count() == 0
