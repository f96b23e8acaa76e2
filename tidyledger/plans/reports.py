"""Master-table filters, facets and the one-row digests behind the board report and
the narrative recommendations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.functions.numeric import count_true, ratio
from tidyledger.operators.rank import ranked
from tidyledger.plans import labels as L
from tidyledger.operators.scalars import with_scalars
from tidyledger.plans.questions import (
    ONLINE,
    is_loss,
    loss_summary,
    risk_summary,
    stalest_warehouse,
    stock_nps_quadrant,
    zone_correlation,
)

DIMENSIONS = ["channel", "city", "warehouse", "category"]
FACETS = ["channel", "city", "warehouse", "category", "nps_segment"]
FILTER_COLUMNS = ["txn_id", "channel", "city", "warehouse", "category", "is_orphan", "gross_revenue", "margin"]


def label_missing(master: DataFrame) -> DataFrame:
    """Null channel, city, warehouse and category become the label ``(Sin dato)``."""
    return master.fillna(L.NO_DATA, subset=DIMENSIONS)


# Selections that hold for all tables, and the column each one restricts where a table has it.
SELECTIONS = {"channels": "channel", "cities": "city", "warehouses": "warehouse", "categories": "category", "segments": "nps_segment"}
MEMBER_COLUMNS = ["channel", "city", "warehouse", "category", "nps_segment"]
RECORD_KEYS = {"sales": "txn_id", "inventory": "sku", "feedback": "feedback_id"}


def keep_members(df: DataFrame, **chosen: list[str] | None) -> DataFrame:
    """Keep the rows whose columns hold one of the values chosen for them, as in
    ``keep_members(sales, channel=["Online"])``.  ``None`` means no filter and an empty list
    no rows; nulls never match.  ``channels``, ``cities``, ``warehouses``, ``categories`` and ``segments`` are
    selections over all tables: a table without that column stays whole."""
    for name, values in chosen.items():
        column = SELECTIONS.get(name, name)
        if values is not None and (name not in SELECTIONS or column in df.columns):
            df = df.filter(F.col(column).isin(list(values)) if values else F.lit(False))
    return df


def select_members(master: DataFrame, channels: list[str] | None = None, cities: list[str] | None = None,
                   warehouses: list[str] | None = None, categories: list[str] | None = None,
                   segments: list[str] | None = None, exclude_orphans: bool = False) -> DataFrame:
    """Keep the rows that match every given selection (``None``: no filter; an empty
    list: no rows), after labelling missing dimension values.  All master columns stay."""
    out = keep_members(label_missing(master), channel=channels, city=cities, warehouse=warehouses,
                       category=categories, nps_segment=segments)
    if exclude_orphans:
        out = out.filter(~F.col("is_orphan"))
    return out


def filter_members(tables: dict[str, DataFrame], **selections: list[str] | None) -> DataFrame:
    """The rows of the clean tables that the selections leave, with their key and the columns that can be selected."""
    if unknown := set(selections) - set(SELECTIONS):
        raise ValueError(f"not a selection: {sorted(unknown)}")
    parts = [keep_members(df, **selections).select(
        F.lit(name).alias("dataset"), F.col(RECORD_KEYS[name]).alias("record_id"),
        *[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in MEMBER_COLUMNS]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def filter_master(master: DataFrame, **selections) -> DataFrame:
    return select_members(master, **selections).select(*FILTER_COLUMNS)


def facet_values(master: DataFrame) -> DataFrame:
    """Sorted distinct non-null values of each filterable dimension, with their position.

    Values are ranked within each dimension after ``distinct``, so only the distinct
    values (bounded by the dimensions' cardinality) reach the window."""
    long = master.select(*[F.col(c).cast("string") for c in FACETS]).unpivot(
        [], FACETS, "dimension", "value").filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("dimension").orderBy(F.col("value").cast("binary"))
    return long.withColumn("position", F.row_number().over(w).cast("int"))


def _paradox_list(quadrant: DataFrame) -> DataFrame:
    return quadrant.agg(F.array_join(F.sort_array(F.collect_list(
        F.when(F.col("paradox"), F.col("category")))), ", ").alias("paradox_categories"))


def executive_report(master: DataFrame) -> DataFrame:
    """One row of the five findings and the headline figures, even when parts are empty."""
    loss = loss_summary(master).select("loss_sales", "loss_skus", "total_loss")
    worst = zone_correlation(master).filter(F.col("rank") == 1).select(
        F.col("zone").alias("worst_zone"), F.col("r").alias("worst_zone_r"))
    risk = risk_summary(master).select("revenue_at_risk", "at_risk_share")
    paradox = _paradox_list(stock_nps_quadrant(master))
    stalest = stalest_warehouse(master).filter(F.col("rank") == 1).select(
        F.col("warehouse").alias("stalest_warehouse"))
    head = master.agg(
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("gross_revenue"), F.lit(0.0)).alias("gross_revenue"),
        (100 * ratio(count_true(F.col("is_orphan")), F.count(F.lit(1)))).alias("orphan_pct"),
        (100 * ratio(count_true(F.col("is_late")), F.count(F.lit(1)))).alias("late_pct"),
        F.avg(F.when(F.col("has_feedback"), F.col("nps"))).alias("mean_nps"))
    one = loss
    for part in (worst, risk, paradox, stalest, head):
        one = with_scalars(one, part)
    return one.select("loss_sales", "loss_skus", "total_loss", "worst_zone", "worst_zone_r", "revenue_at_risk",
                      "at_risk_share", "paradox_categories", "stalest_warehouse", "sales", "gross_revenue",
                      "orphan_pct", "late_pct", "mean_nps")


def _real(column: str) -> Column:
    """A dimension value that is neither null nor the missing-value label."""
    return F.when(F.col(column) != F.lit(L.NO_DATA), F.col(column))


def subset_digest(master: DataFrame, subset: DataFrame) -> DataFrame:
    """One-row statistical digest of a filtered subset of the master table."""
    loss, fb = is_loss(), F.col("has_feedback")
    online = F.col("channel") == ONLINE
    n = F.count(F.lit(1))
    agg = subset.agg(
        n.alias("sales"), F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("revenue_at_risk").alias("revenue_at_risk"),
        F.avg(F.when(~F.col("is_orphan"), F.col("margin_pct"))).alias("mean_margin_pct"),
        F.count_if(loss).alias("loss_sales"), F.coalesce(F.sum(F.when(loss, F.col("margin"))), F.lit(0.0)).alias("total_loss"),
        ratio(F.count_if(online), n).alias("online_share_all"),
        ratio(F.count_if(online & loss), F.count_if(loss)).alias("online_share_loss"),
        F.avg("delivery_days").alias("mean_delivery_days"),
        ratio(count_true(F.col("is_late")), n).alias("late_rate"),
        ratio(count_true(F.col("is_orphan")), n).alias("orphan_rate"),
        ratio(F.count_if(fb), n).alias("feedback_rate"),
        ratio(F.count_if(fb & (F.col("nps_segment") == L.DETRACTOR)), F.count_if(fb)).alias("detractor_rate"),
        ratio(F.count_if(fb & F.coalesce(F.col("ticket_open"), F.lit(False))), F.count_if(fb)).alias("ticket_rate"),
        F.avg("nps").alias("mean_nps"),
        *[F.count_distinct(_real(d)).alias(f"{d}_n") for d in DIMENSIONS])
    total = master.agg(F.count(F.lit(1)).alias("_all"))
    paradox = _paradox_list(stock_nps_quadrant(subset, drop_without_nps=True))
    return with_scalars(with_scalars(agg, total), paradox).select(
        "sales", ratio(F.col("sales"), F.col("_all")).alias("share_of_all"), "gross_revenue", "revenue_at_risk",
        "mean_margin_pct", "loss_sales", "total_loss", "online_share_all", "online_share_loss",
        "mean_delivery_days", "late_rate", "orphan_rate", "feedback_rate", "detractor_rate", "ticket_rate",
        "mean_nps", F.col("channel_n").alias("channels"), F.col("city_n").alias("cities"),
        F.col("warehouse_n").alias("warehouses"), F.col("category_n").alias("categories"), "paradox_categories")


TOP_LISTS = [
    # (list name, dimension, metric column, ascending)
    ("lowest_margin_categories", "category", "_margin", True),
    ("slowest_cities", "city", "_days", False),
    ("late_cities", "city", "_late", False),
    ("channels_by_revenue", "channel", "_gross", False),
    ("channels_by_risk", "channel", "_risk", False),
    ("stalest_warehouses", "warehouse", "_age", False),
]


def subset_top_lists(subset: DataFrame, k: int = 3) -> DataFrame:
    """Six top-``k`` lists over a subset, computed in one grouping-sets aggregate."""
    dims = sorted({d for _, d, _, _ in TOP_LISTS})
    keyed = subset.select(*[_real(d).alias(d) for d in dims], "is_orphan", "margin_pct", "delivery_days",
                          "is_late", "gross_revenue", "revenue_at_risk", "review_age_days")
    agg = keyed.groupingSets([[d] for d in dims], *dims).agg(
        F.grouping_id().alias("_gid"),
        F.avg(F.when(~F.col("is_orphan"), F.col("margin_pct"))).alias("_margin"),
        F.avg("delivery_days").alias("_days"),
        F.avg(F.coalesce(F.col("is_late"), F.lit(False)).cast("int")).alias("_late"),
        F.sum("gross_revenue").alias("_gross"), F.sum("revenue_at_risk").alias("_risk"),
        F.avg("review_age_days").alias("_age"))
    parts = []
    for name, dim, metric, asc in TOP_LISTS:
        others = [d for d in dims if d != dim]
        mask = F.col(dim).isNotNull()
        for o in others:
            mask = mask & F.col(o).isNull()
        part = agg.filter(mask & F.col(metric).isNotNull() & (F.col("_gid") == _gid(dims, dim))).select(
            F.lit(name).alias("list"), F.col(dim).alias("name"), F.col(metric).cast("double").alias("value"))
        parts.append(part.withColumn("_asc", F.lit(asc)))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    key = F.when(F.col("_asc"), F.col("value")).otherwise(-F.col("value"))
    w = Window.partitionBy("list").orderBy(key, F.col("name"))
    return long.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "list", "rank", "name", "value")


def _gid(dims: list[str], dim: str) -> int:
    """grouping_id of the set that groups by ``dim`` alone (bit set = not grouped)."""
    gid = 0
    for d in dims:
        gid = (gid << 1) | (0 if d == dim else 1)
    return gid


__all__ = ["executive_report", "facet_values", "filter_master", "filter_members", "keep_members", "label_missing", "ranked",
           "select_members", "subset_digest", "subset_top_lists"]
