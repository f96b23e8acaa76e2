"""Take newly landed sales exports into the clean sales table.

The refreshed table follows from the feed and the landed lines alone: known records come before landed ones, and
within each by file and line.  So repeating a refresh, or landing files in several batches, gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.plans.curated import Curated
from tidyledger.plans.sales import DATA, curate_sales
from tidyledger.plans.store import TableStore
from tidyledger.sources.feeds import POSITION
from tidyledger.sources.landing_csv import Ingested

# Figures whose change restates a sale, and how far apart two values count as different.
WATCHED = ["quantity", "shipping_cost", "delivery_days"]
TOLERANCE = 1e-6
SHOWN = ["delivery_days", "gross_revenue", "net_revenue"]


@dataclass
class Refreshed:
    curated: Curated
    quarantine: DataFrame


def refresh_sales(spark: SparkSession, feed: DataFrame, landed: Ingested, label_map: DataFrame, store: TableStore) -> Refreshed:
    """Clean sales over the feed and the landed lines, and the lines that could not be taken in, with the reason."""
    keyed = landed.rows.filter(F.col("txn_id").isNotNull())
    records = feed.select(*DATA, *POSITION, F.lit(0).alias("landed")).unionByName(keyed.select(*DATA, *POSITION, F.lit(1).alias("landed")))
    quarantine = store.write("quarantine", landed.quarantine.unionByName(landed.unkeyed))
    return Refreshed(curate_sales(spark, records, label_map, store, order=["landed", *POSITION]), quarantine)


def _differs(column: str) -> Column:
    before, after = F.col(f"_before.{column}"), F.col(column)
    return (before.isNull() != after.isNull()) | F.coalesce(F.abs(before - after) > TOLERANCE, F.lit(False))


def restated_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sales that are new in ``after`` and those whose figures changed, with their values in both tables."""
    columns = list(dict.fromkeys(WATCHED + SHOWN))
    known = before.select("txn_id", F.struct(*columns).alias("_before"))
    changed = F.lit(False)
    for column in WATCHED:
        changed = changed | _differs(column)
    both = after.select("txn_id", "sale_month", *columns).join(known, "txn_id", "left").withColumn(
        "change", F.when(F.col("_before").isNull(), F.lit("new")).when(changed, F.lit("restated")))
    pairs = [c for name in SHOWN for c in (F.col(f"_before.{name}").alias(f"{name}_before"), F.col(name).alias(f"{name}_after"))]
    return both.filter(F.col("change").isNotNull()).select("txn_id", "change", "sale_month", *pairs)
