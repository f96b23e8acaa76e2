"""Dated stock snapshots: what changed between them, what stood still, and what was sold beyond them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.functions import upper_key
from tidyledger.operators.dedup import keep_first
from tidyledger.operators.sizing import attach_stats
from tidyledger.plans.store import TableStore
from tidyledger.sources.feeds import POSITION

VALUES = ["warehouse", "stock", "unit_cost"]


def clean_snapshots(history: DataFrame) -> DataFrame:
    """One row per snapshot and SKU: the first record by file and line."""
    keyed = history.select("snapshot_date", upper_key(F.col("sku")).alias("sku"), *VALUES, *POSITION)
    return keep_first(keyed, ["snapshot_date", "sku"], POSITION).drop(*POSITION)


# --- changes from one snapshot to the next ------------------------------------------
#
# Neighbouring SKUs share a range (their code without its last two characters) and ranges share a
# part (without the last four), which is a folder of the stored table.

def store_snapshots(history: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """The clean snapshots, stored by date and part, and a stored fingerprint of each snapshot's ranges."""
    code = F.col("sku")
    placed = clean_snapshots(history).withColumns({
        "range": F.substring(code, F.lit(1), F.length(code) - 2), "part": F.concat(F.lit("p"), F.substring(code, F.lit(1), F.length(code) - 4))})
    rows = store.write("snapshots/rows", placed.hint("rebalance", "snapshot_date", "part"), partition_by=["snapshot_date", "part"])
    cells = ["sku", *VALUES, *[F.col(c).isNull() for c in VALUES]]
    prints = rows.groupBy("snapshot_date", "part", "range").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*cells).cast("decimal(38,0)")).alias("sum"), F.bit_xor(F.xxhash64(F.lit(1), *cells)).alias("xor"))
    return rows, store.write("snapshots/fingerprints", prints)


def changed_ranges(prints: DataFrame) -> DataFrame:
    """The ranges whose fingerprint differs from the one in the snapshot before, with both dates."""
    dates = prints.select("snapshot_date").distinct()
    pairs = dates.withColumn("previous_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date"))).dropna()
    mark = F.struct("rows", "sum", "xor")
    later = prints.join(F.broadcast(pairs), "snapshot_date").select("snapshot_date", "previous_date", "part", "range", mark.alias("_later"))
    earlier = (prints.withColumnRenamed("snapshot_date", "previous_date").join(F.broadcast(pairs), "previous_date")
               .select("snapshot_date", "previous_date", "part", "range", mark.alias("_earlier")))
    both = later.join(earlier, ["snapshot_date", "previous_date", "part", "range"], "full")
    return both.filter(~F.col("_later").eqNullSafe(F.col("_earlier"))).drop("_later", "_earlier")


def snapshot_changes(history: DataFrame, store: TableStore) -> DataFrame:
    """SKUs that were added, removed or changed from each snapshot to the next, with their values in both.

    Only ranges with different fingerprints are read again; all other parts stay untouched."""
    rows, prints = store_snapshots(history, store)
    ranges = store.write("snapshots/changed", changed_ranges(prints))
    sides = {}
    for side, date in (("before", "previous_date"), ("after", "snapshot_date")):
        some = attach_stats(rows.withColumnRenamed("snapshot_date", date), ranges, [date, "part", "range"])
        sides[side] = some.select("snapshot_date", "previous_date", "sku", F.struct(*VALUES).alias(side))
    both = sides["before"].join(sides["after"], ["snapshot_date", "previous_date", "sku"], "full")
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(~F.col("before").eqNullSafe(F.col("after")), "changed"))
    values = [F.col(f"{side}.{v}").alias(f"{v}_{side}") for v in VALUES for side in ("before", "after")]
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select("snapshot_date", "sku", "previous_date", "change", *values)


# --- stock against sales --------------------------------------------------------------

def daily_units(sales: DataFrame) -> DataFrame:
    """Units sold per SKU and day; however often a SKU sells, it has one row a day."""
    dated = sales.filter(F.col("sku").isNotNull() & F.col("sale_date").isNotNull())
    return dated.groupBy("sku", "sale_date").agg(F.sum("quantity").alias("units"))


def frozen_stock(history: DataFrame, sales: DataFrame, min_days: int = 90) -> DataFrame:
    """SKUs whose stock has not moved for at least ``min_days`` up to the latest snapshot, and what they sold since."""
    clean = clean_snapshots(history)
    dates = clean.select("snapshot_date").distinct().withColumn("_back", F.row_number().over(Window.orderBy(F.desc("snapshot_date"))))
    by_sku = Window.partitionBy("sku").orderBy("_back")
    numbered = clean.join(F.broadcast(dates), "snapshot_date").withColumn("_last", F.first(F.struct("_back", *VALUES, "snapshot_date")).over(by_sku))
    same = numbered.filter((F.col("_last._back") == 1) & (F.col("_last.stock") > 0) & (F.col("stock") == F.col("_last.stock")))
    run = same.withColumn("_place", F.row_number().over(by_sku)).filter("_back = _place")
    frozen = run.groupBy("sku").agg(F.min("snapshot_date").alias("frozen_since"), F.first("_last").alias("_last")).select(
        "sku", F.col("_last.warehouse").alias("warehouse"), F.col("_last.stock").alias("stock"),
        (F.col("_last.stock") * F.col("_last.unit_cost")).alias("stock_value"), "frozen_since",
        F.datediff("_last.snapshot_date", "frozen_since").alias("frozen_days"), F.col("_last.snapshot_date").alias("_until"))
    frozen = frozen.filter(F.col("frozen_days") >= min_days)
    sold = daily_units(sales).join(frozen.select("sku", "frozen_since", "_until"), "sku").filter(
        (F.col("sale_date") > F.col("frozen_since")) & (F.col("sale_date") <= F.col("_until"))).groupBy("sku").agg(F.sum("units").alias("units_sold"))
    return frozen.drop("_until").join(sold, "sku", "left").fillna(0.0, subset=["units_sold"])


def oversold_sales(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales that the last stock snapshot before them could not cover, with what was missing."""
    known = clean_snapshots(history).filter(F.col("stock") >= 0).select(
        "sku", F.col("snapshot_date").alias("at"), F.lit(1).alias("_kind"), F.struct("snapshot_date", "stock").alias("_snapshot"), F.lit(None).cast("double").alias("units"))
    days = daily_units(sales).select("sku", F.col("sale_date").alias("at"), F.lit(0).alias("_kind"), F.lit(None).cast("struct<snapshot_date: date, stock: double>").alias("_snapshot"), "units")
    # A snapshot shows the end of its day, so it comes after that day's sales.
    so_far = Window.partitionBy("sku").orderBy("at", "_kind")
    placed = known.unionByName(days).withColumn("_snapshot", F.last("_snapshot", ignorenulls=True).over(so_far)).filter(
        (F.col("_kind") == 0) & F.col("_snapshot").isNotNull()).select("sku", F.col("at").alias("sale_date"), "_snapshot.*", "units")
    since = Window.partitionBy("sku", "snapshot_date").orderBy("sale_date")
    short = placed.withColumn("units_since", F.sum("units").over(since)).filter(F.col("units_since") > F.col("stock")).drop("units")
    return sales.select("txn_id", "sku", "sale_date", "is_late").join(short, ["sku", "sale_date"]).select(
        "txn_id", "sku", "sale_date", "snapshot_date", "stock", "units_since", (F.col("units_since") - F.col("stock")).alias("shortfall"), "is_late")

