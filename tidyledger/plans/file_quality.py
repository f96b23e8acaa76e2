"""Data quality of the raw sales feed per source export file.

The feed-level profiles say how dirty the sales feed is; this report says where the
dirt comes from, so the team that owns an export can be asked to fix it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.skew import HOT_SHARE, hot_keys, split_left_join
from tidyledger.plans.sales import sales_health_spec


def sales_quality_by_file(txn_feed: DataFrame, label_map: DataFrame, hot_share: float = HOT_SHARE) -> DataFrame:
    """One row per export file of the raw sales feed.

    * ``rows``: records received from the file;
    * ``copies``: records that repeat a line already loaded from the same file (the
      same ``(file_name, line_no)`` loaded twice);
    * ``resent``: lines whose transaction was first received at an earlier position
      ``(file_name, line_no)`` of the feed, so curation drops them;
    * ``lines_breaking``: lines that break any business rule of the sales feed;
    * ``duplicate_pct`` (copies and re-sent lines over rows) and ``breaking_pct``
      (breaking lines over lines), in percent;
    * first and last arrival time of the file's records.

    Files are ordered by copies, re-sent and breaking lines together, most first.  The
    first position of each transaction is one grouped minimum; it is joined back with
    hot transactions split off by broadcast, so a transaction re-sent millions of times
    does not load one task.  Copies of a line are folded by a grouped count on
    ``(file_name, line_no)`` before the per-file totals.
    """
    spec = sales_health_spec(label_map)
    position = F.struct("file_name", "line_no")
    broken = F.lit(False)
    for rule in spec.rules.values():
        broken = broken | F.coalesce(rule, F.lit(False))
    first = txn_feed.groupBy("txn_id").agg(F.min(position).alias("_first"))
    base = spec.prepare(txn_feed.select("txn_id", "file_name", "line_no", "arrived_at", "quantity",
                                        "unit_price", "shipping_cost", "delivery_days", "city"))
    marked = split_left_join(base, first, "txn_id", hot_keys(txn_feed, "txn_id", hot_share)).select(
        "file_name", "line_no", "arrived_at",
        (position != F.col("_first")).alias("_resent"),
        broken.alias("_broken"))
    lines = marked.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_n"), F.bool_or("_resent").alias("_resent"),
        F.bool_or("_broken").alias("_broken"),
        F.min("arrived_at").alias("_first_at"), F.max("arrived_at").alias("_last_at"))
    per_file = lines.groupBy("file_name").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("_lines"),
        F.count_if("_resent").alias("resent"), F.count_if("_broken").alias("lines_breaking"),
        F.min("_first_at").alias("first_arrival"), F.max("_last_at").alias("last_arrival"))
    copies = F.col("rows") - F.col("_lines")
    return per_file.select(
        "file_name", "rows", copies.alias("copies"), "resent", "lines_breaking",
        ((copies + F.col("resent")) * 100.0 / F.col("rows")).alias("duplicate_pct"),
        (F.col("lines_breaking") * 100.0 / F.col("_lines")).alias("breaking_pct"),
        "first_arrival", "last_arrival",
    ).orderBy(F.desc(copies + F.col("resent") + F.col("lines_breaking")), F.asc("file_name"))
