"""The five management questions, answered on the master table.

Which sales lose money, where slow delivery hurts satisfaction, how much revenue has
no catalogue entry, which categories are overstocked yet disliked, and which
warehouses run on stale stock counts.  Every function takes the master table (one row
per sale) and returns a small aggregate; null group keys are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.numeric import count_true, ratio
from tidyledger.functions.stats import median, safe_corr, safe_intercept, safe_slope
from tidyledger.operators.rank import flag_first, ranked, top_k
from tidyledger.operators.scalars import with_scalars
from tidyledger.operators.sizing import materialize

ONLINE = "Online"
CONCENTRATION = 1.3
ZONE_SEPARATOR = " · "
OVERPRICING, QUALITY = "sobreprecio", "calidad de producto"
MARGIN_APPROX_ACCURACY = 10_000


def is_loss() -> Column:
    return F.coalesce(F.col("margin") < 0, F.lit(False))


# --- which sales lose money -------------------------------------------------------

def loss_summary(master: DataFrame) -> DataFrame:
    """Loss-making sales: count, SKUs, total loss and whether Online is over-represented."""
    loss = is_loss()
    agg = master.agg(
        F.count_if(loss).alias("loss_sales"),
        F.count_distinct(F.when(loss, F.col("sku"))).alias("loss_skus"),
        F.coalesce(F.sum(F.when(loss, F.col("margin"))), F.lit(0.0)).alias("total_loss"),
        F.count_if(loss & (F.col("channel") == ONLINE)).alias("_online_loss"),
        F.count_if(F.col("channel") == ONLINE).alias("_online"),
        F.count(F.lit(1)).alias("_rows"))
    share_loss = F.coalesce(ratio(F.col("_online_loss"), F.col("loss_sales")), F.lit(0.0))
    share_all = ratio(F.col("_online"), F.col("_rows"))
    return agg.select("loss_sales", "loss_skus", "total_loss", share_loss.alias("online_share_loss"),
                      share_all.alias("online_share_all"),
                      F.coalesce(share_loss > CONCENTRATION * share_all, F.lit(False)).alias("concentrated"))


def loss_channel_mix(master: DataFrame) -> DataFrame:
    """Each channel's share of all sales and of loss-making sales, in long form."""
    per = master.filter(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(is_loss()).alias("_loss"))
    totals = master.agg(F.count(F.lit(1)).alias("_all_total"), F.count_if(is_loss()).alias("_loss_total"))
    joined = with_scalars(per, totals)
    return joined.select("channel", F.inline(F.array(
        F.struct(F.lit("all").alias("scope"),
                 F.coalesce(ratio(F.col("_all"), F.col("_all_total")), F.lit(0.0)).alias("share")),
        F.struct(F.lit("loss").alias("scope"),
                 F.coalesce(ratio(F.col("_loss"), F.col("_loss_total")), F.lit(0.0)).alias("share")))))


def _loss_by(master: DataFrame, key: str) -> DataFrame:
    return master.filter(is_loss() & F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("margin").alias("loss"), F.count(F.lit(1)).alias("loss_sales"))


def loss_by_channel(master: DataFrame) -> DataFrame:
    return ranked(_loss_by(master, "channel"), [F.asc("loss"), F.asc("channel")]).select(
        "channel", "loss", "loss_sales", "rank")


def top_loss_skus(master: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` SKUs with the largest summed loss; profitable sales do not offset it."""
    return top_k(_loss_by(master, "sku"), k, [F.asc("loss"), F.asc("sku")]).select(
        "sku", "loss", "loss_sales", "rank")


def top_loss_categories(master: DataFrame, k: int = 10) -> DataFrame:
    return top_k(_loss_by(master, "category"), k, [F.asc("loss"), F.asc("category")]).select(
        "category", "loss", "loss_sales", "rank")


def thinnest_margins(master: DataFrame, k: int = 12) -> DataFrame:
    """Categories with the lowest mean margin percent among catalogued sales."""
    agg = master.filter(~F.col("is_orphan") & F.col("category").isNotNull() & F.col("margin_pct").isNotNull()
                        ).groupBy("category").agg(F.avg("margin_pct").alias("mean_margin_pct"),
                                                  F.count(F.lit(1)).alias("sales"))
    return top_k(agg, k, [F.asc("mean_margin_pct"), F.asc("category")]).select(
        "category", "mean_margin_pct", "sales", "rank")


def margin_median_approx(master: DataFrame, accuracy: int = MARGIN_APPROX_ACCURACY) -> DataFrame:
    """Approximate median margin percent over catalogued sales with a known cost and a
    positive price: rank error at most ``1/accuracy`` of the count, in bounded memory."""
    basis = master.filter(~F.col("is_orphan") & ~F.col("unit_cost_imputed") & (F.col("unit_price") > 0))
    pct = 100 * (F.col("unit_price") - F.col("unit_cost")) / F.col("unit_price")
    return basis.agg(F.count(F.lit(1)).alias("sales_used"),
                     F.percentile_approx(pct, 0.5, accuracy).alias("median_margin_pct"))


# --- where slow delivery hurts satisfaction -----------------------------------------

def zone_base(master: DataFrame) -> DataFrame:
    """Sales with feedback, a delivery time and an NPS, keyed by city · warehouse."""
    return master.filter(F.col("has_feedback") & F.col("delivery_days").isNotNull() & F.col("nps").isNotNull()
                         & F.col("city").isNotNull() & F.col("warehouse").isNotNull()).withColumn(
        "zone", F.concat(F.col("city"), F.lit(ZONE_SEPARATOR), F.col("warehouse")))


def zone_stats(master: DataFrame) -> DataFrame:
    y, x = F.col("nps"), F.col("delivery_days")
    return zone_base(master).groupBy("zone").agg(
        F.count(F.lit(1)).alias("n"), safe_corr(y, x).alias("r"),
        (F.max(x) > F.min(x)).alias("_varies"), safe_slope(y, x).alias("slope"),
        safe_intercept(y, x).alias("intercept"))


def _ranked_zones(master: DataFrame, min_rows: int) -> DataFrame:
    kept = zone_stats(master).filter((F.col("n") >= min_rows) & F.col("_varies") & F.col("r").isNotNull())
    return ranked(kept, [F.asc("r"), F.asc("zone")])


def zone_correlation(master: DataFrame, min_rows: int = 8) -> DataFrame:
    """Per zone, Pearson r of delivery days and NPS, most negative first."""
    return _ranked_zones(master, min_rows).select("zone", "n", "r", "rank")


def worst_zone_trend(master: DataFrame, min_rows: int = 8) -> DataFrame:
    """Least-squares line of NPS on delivery days in the zone with the most negative r.

    The line comes from the same per-zone aggregate as the correlation, so no second
    pass over the zone's rows is needed."""
    return _ranked_zones(master, min_rows).filter(F.col("rank") == 1).select("zone", "n", "slope", "intercept")


def late_by_warehouse(master: DataFrame) -> DataFrame:
    agg = master.filter(F.col("has_feedback") & F.col("warehouse").isNotNull()).groupBy("warehouse").agg(
        F.count(F.lit(1)).alias("sales"), count_true(F.col("is_late")).alias("_late")
    ).withColumn("late_rate", ratio(F.col("_late"), F.col("sales")))
    return ranked(agg, [F.desc("late_rate"), F.asc("warehouse")]).select("warehouse", "sales", "late_rate", "rank")


def worst_nps_zones(master: DataFrame, min_rows: int = 8, k: int = 8) -> DataFrame:
    agg = zone_base(master).groupBy("zone").agg(
        F.count(F.lit(1)).alias("n"), median("delivery_days").alias("median_delivery_days"),
        F.avg("nps").alias("mean_nps"), count_true(F.col("is_late")).alias("_late"),
    ).filter(F.col("n") >= min_rows).withColumn("late_rate", ratio(F.col("_late"), F.col("n")))
    return top_k(agg, k, [F.asc("mean_nps"), F.asc("zone")]).select(
        "zone", "n", "median_delivery_days", "mean_nps", "late_rate", "rank")


# --- revenue without a catalogue entry ----------------------------------------------

def risk_summary(master: DataFrame) -> DataFrame:
    agg = master.agg(F.count(F.lit(1)).alias("sales"),
                     F.coalesce(F.sum("gross_revenue"), F.lit(0.0)).alias("total_revenue"),
                     F.coalesce(F.sum("revenue_at_risk"), F.lit(0.0)).alias("revenue_at_risk"),
                     count_true(F.col("is_orphan")).alias("orphans"))
    return agg.select("sales", "total_revenue", "revenue_at_risk",
                      (F.col("total_revenue") - F.col("revenue_at_risk")).alias("backed_revenue"),
                      F.when(F.col("total_revenue") == 0, F.lit(0.0)).otherwise(
                          F.col("revenue_at_risk") / F.col("total_revenue")).alias("at_risk_share"),
                      "orphans", ratio(F.col("orphans"), F.col("sales")).alias("orphan_rate"))


def risk_by_channel(master: DataFrame) -> DataFrame:
    agg = master.filter(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.coalesce(F.sum(F.when(~F.col("is_orphan"), F.col("gross_revenue"))), F.lit(0.0)).alias("backed_revenue"),
        F.sum("revenue_at_risk").alias("revenue_at_risk"))
    return flag_first(agg, [F.desc_nulls_last("revenue_at_risk"), F.asc("channel")], "most_at_risk").select(
        "channel", "backed_revenue", "revenue_at_risk", "most_at_risk")


def risk_by_month(master: DataFrame) -> DataFrame:
    agg = master.filter(F.col("sale_month").isNotNull()).groupBy("sale_month").agg(
        F.sum("revenue_at_risk").alias("revenue_at_risk"), F.sum("gross_revenue").alias("total_revenue"))
    return agg.withColumn("at_risk_share", F.when(F.col("total_revenue") > 0,
                                                  F.col("revenue_at_risk") / F.col("total_revenue"))
                          .otherwise(F.lit(0.0)))


def orphan_rate_by_channel(master: DataFrame) -> DataFrame:
    agg = master.filter(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("sales"), count_true(F.col("is_orphan")).alias("orphans")
    ).withColumn("orphan_rate", ratio(F.col("orphans"), F.col("sales")))
    return ranked(agg, [F.desc("orphan_rate"), F.asc("channel")]).select(
        "channel", "sales", "orphans", "orphan_rate", "rank")


# --- overstocked yet disliked categories --------------------------------------------

def stock_nps_quadrant(master: DataFrame, drop_without_nps: bool = False) -> DataFrame:
    """Per category over catalogued sales: mean reorder ratio, NPS and margin percent
    (sales weigh, not SKUs).  ``paradox`` marks a ratio at or above the median of the
    category means and an NPS below theirs.  ``drop_without_nps`` leaves categories
    without any NPS out before the medians are taken."""
    agg = master.filter(~F.col("is_orphan") & F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("sales"), F.avg("reorder_ratio").alias("mean_reorder_ratio"),
        F.avg("nps").alias("mean_nps"), F.avg("margin_pct").alias("mean_margin_pct"))
    if drop_without_nps:
        agg = agg.filter(F.col("mean_nps").isNotNull())
    # Means are computed once and compared rounded: the median category must equal its own mean.
    agg = materialize(agg.withColumns({c: F.round(c, 9) for c in ("mean_reorder_ratio", "mean_nps", "mean_margin_pct")}))
    medians = agg.agg(median("mean_reorder_ratio").alias("_ratio_median"),
                      median("mean_nps").alias("_nps_median"))
    paradox = F.coalesce((F.col("mean_reorder_ratio") >= F.col("_ratio_median"))
                         & (F.col("mean_nps") < F.col("_nps_median")), F.lit(False))
    return with_scalars(agg, medians).select(
        "category", "sales", "mean_reorder_ratio", "mean_nps", "mean_margin_pct", paradox.alias("paradox"))


def paradox_cause(quadrant: DataFrame) -> DataFrame:
    """Overpricing when paradox categories earn a higher mean margin than the rest,
    product quality otherwise; null with no paradox category."""
    agg = quadrant.agg(
        F.count_if("paradox").alias("paradox_categories"),
        F.avg(F.when(F.col("paradox"), F.col("mean_margin_pct"))).alias("paradox_margin"),
        F.avg(F.when(~F.col("paradox"), F.col("mean_margin_pct"))).alias("rest_margin"))
    cause = (F.when(F.col("paradox_categories") == 0, F.lit(None).cast("string"))
             .when(F.coalesce(F.col("paradox_margin") > F.col("rest_margin"), F.lit(False)), F.lit(OVERPRICING))
             .otherwise(F.lit(QUALITY)))
    return agg.select("paradox_categories", "paradox_margin", "rest_margin", cause.alias("cause"))


def paradox_detail(quadrant: DataFrame, fallback_k: int = 8) -> DataFrame:
    """Reorder ratio and NPS of the paradox categories in long form; with none, of the
    ``fallback_k`` categories with the lowest NPS."""
    paradox = quadrant.filter("paradox").withColumn("basis", F.lit("paradox"))
    lowest = top_k(quadrant.filter(F.col("mean_nps").isNotNull()), fallback_k,
                   [F.asc("mean_nps"), F.asc("category")]).drop("rank").withColumn("basis", F.lit("lowest_nps"))
    none = quadrant.agg(F.count_if("paradox").alias("_n"))
    lowest = with_scalars(lowest, none).filter(F.col("_n") == 0).drop("_n")
    chosen = paradox.unionByName(lowest)
    return chosen.select("category", "basis", F.inline(F.array(
        F.struct(F.lit("reorder_ratio").alias("metric"), F.col("mean_reorder_ratio").alias("value")),
        F.struct(F.lit("nps").alias("metric"), F.col("mean_nps").alias("value"))))).select(
        "category", "metric", "value", "basis")


# --- warehouses that run on stale counts --------------------------------------------

def warehouse_risk_rows(master: DataFrame) -> DataFrame:
    """Per warehouse: sales, mean review age over its sales and ticket rate over its
    sales with feedback, in one aggregate; incomplete warehouses are dropped."""
    fb = F.col("has_feedback")
    return master.filter(F.col("warehouse").isNotNull()).groupBy("warehouse").agg(
        F.count(F.lit(1)).alias("sales"), F.avg("review_age_days").alias("mean_review_age_days"),
        ratio(F.count_if(fb & F.coalesce(F.col("ticket_open"), F.lit(False))), F.count_if(fb)).alias("ticket_rate"),
    ).filter(F.col("mean_review_age_days").isNotNull() & F.col("ticket_rate").isNotNull())


def warehouse_risk_index(master: DataFrame, k: int = 5) -> DataFrame:
    rows = warehouse_risk_rows(master)
    top_age = rows.agg(F.max("mean_review_age_days").alias("_max_age"))
    index = F.when(F.col("_max_age") == 0, F.col("ticket_rate")).otherwise(
        F.col("mean_review_age_days") / F.col("_max_age") + F.col("ticket_rate"))
    scored = with_scalars(rows, top_age).withColumn("risk_index", index)
    return top_k(scored, k, [F.desc("risk_index"), F.asc("warehouse")]).select(
        "warehouse", "sales", "mean_review_age_days", "ticket_rate", "risk_index", "rank",
        (F.col("rank") == 1).alias("priority"))


def stalest_warehouse(master: DataFrame) -> DataFrame:
    return ranked(warehouse_risk_rows(master),
                  [F.desc("mean_review_age_days"), F.desc("ticket_rate"), F.asc("warehouse")]).select(
        "warehouse", "mean_review_age_days", "ticket_rate", "rank")
