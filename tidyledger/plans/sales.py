"""Curation of the raw sales feed into one clean, flagged row per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyledger.functions import month_label, parse_date, quarter_label, strip_ws, title_case, upper_key
from tidyledger.functions.stats import median
from tidyledger.functions.text import norm_key
from tidyledger.operators.audit import AuditLog
from tidyledger.operators.canonical import canonicalize, lookup_join
from tidyledger.operators.dedup import keep_first
from tidyledger.operators.impute import attach, global_median, group_medians
from tidyledger.operators.profile import HealthSpec, compare_health, health_score
from tidyledger.plans import labels as L
from tidyledger.plans.curated import Curated
from tidyledger.plans.store import TableStore
from tidyledger.sources.feeds import POSITION, data_columns

DATA = data_columns("txn_feed")
DATE_FORMATS = ["d/M/yyyy", "yyyy-MM-dd"]

CLEAN_SCHEMA = T.StructType([
    T.StructField("txn_id", T.StringType()), T.StructField("sku", T.StringType()),
    T.StructField("sale_date", T.DateType()), T.StructField("sale_year", T.IntegerType()),
    T.StructField("sale_month", T.StringType()), T.StructField("sale_quarter", T.StringType()),
    T.StructField("quantity", T.DoubleType()), T.StructField("unit_price", T.DoubleType()),
    T.StructField("shipping_cost", T.DoubleType()), T.StructField("delivery_days", T.DoubleType()),
    T.StructField("ship_status", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("quantity_imputed", T.BooleanType()),
    T.StructField("shipping_cost_imputed", T.BooleanType()),
    T.StructField("delivery_days_imputed", T.BooleanType()),
    T.StructField("city_invalid", T.BooleanType()), T.StructField("gross_revenue", T.DoubleType()),
    T.StructField("net_revenue", T.DoubleType()), T.StructField("shipping_pct", T.DoubleType()),
    T.StructField("is_late", T.BooleanType()), T.StructField("sla_gap", T.DoubleType()),
    T.StructField("sale_age_days", T.IntegerType()), T.StructField("reliable", T.BooleanType()),
])
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]
FLAGS = ["quantity_imputed", "shipping_cost_imputed", "delivery_days_imputed", "city_invalid"]


def sales_health_spec(label_map: DataFrame) -> HealthSpec:
    """Key, synonyms and business rules used to score a sales table, raw or clean."""
    city = L.city_lookup(label_map)
    return HealthSpec(
        key=["txn_id"],
        synonyms={"city": city},
        exclude_outliers=("sale_year",),
        prepare=lambda df: lookup_join(df, norm_key(F.col("city")), city, "_rule_city"),
        rules=sales_rules(),
    )


def sales_rules() -> dict:
    """Business rules; a null value breaks none of them."""
    return {
        "negative_quantity": F.col("quantity") < 0,
        "nonpositive_price": F.col("unit_price") <= 0,
        "negative_shipping": F.col("shipping_cost") < 0,
        "negative_days": F.col("delivery_days") < 0,
        "sentinel_days": F.col("delivery_days") >= L.DAYS_SENTINEL,
        "channel_as_city": F.col("city").isNotNull() & F.coalesce(F.col("_rule_city_invalid"), F.lit(False)),
    }


def stage_sales(raw: DataFrame, label_map: DataFrame, order: list[str] = POSITION) -> DataFrame:
    """De-duplicate and normalise: everything that needs no statistic of the table.

    Keeps the first record per transaction by ``order`` (file position), trims and upper-cases the
    SKU, parses the date, maps the city, and nulls (with a flag) the quantity, shipping
    and delivery values that the imputers will fill.  What the audit log needs of the raw
    forms travels along in underscore columns: a raw SKU only where it was changed.  The
    columns of ``order`` have done their work and are not kept.
    """
    first = keep_first(raw.select(*DATA, *order), ["txn_id"], order).select(*DATA)
    parsed = parse_date(F.col("sale_date"), DATE_FORMATS)
    days = F.col("delivery_days")
    bad_days = F.coalesce((days < 0) | (days >= L.DAYS_SENTINEL), F.lit(False))
    bad_qty = F.coalesce(F.col("quantity") < 0, F.lit(False))
    staged = first.withColumns({
        "_sku_raw": F.when(F.col("sku") != upper_key(F.col("sku")), F.col("sku")),
        "_city_raw": F.col("city"), "_date_given": F.col("sale_date").isNotNull(),
        "_status_null": F.col("ship_status").isNull(),
        "sku": upper_key(F.col("sku")),
        "sale_date": parsed,
        "quantity_imputed": bad_qty,
        "quantity": F.when(bad_qty, F.lit(None)).otherwise(F.col("quantity")).cast("double"),
        "shipping_cost_imputed": F.col("shipping_cost").isNull(),
        "ship_status": F.coalesce(title_case(strip_ws(F.col("ship_status"))), F.lit(L.STATUS_UNKNOWN)),
        "delivery_days_imputed": bad_days,
        "delivery_days": F.when(bad_days, F.lit(None)).otherwise(days).cast("double"),
    })
    staged = canonicalize(staged, "city", L.city_lookup(label_map), fallback="title", flag="city_invalid")
    return staged.withColumns({
        "sale_year": F.year("sale_date"),
        "sale_month": month_label(F.col("sale_date")),
        "sale_quarter": quarter_label(F.col("sale_date")),
    })


def fill_sales(stage: DataFrame, null_group: str = "keep", accuracy: int | None = None) -> DataFrame:
    """Fill the nulled values from statistics of the staged table and derive features.

    Quantity takes the overall median; shipping cost the channel median, then the
    median of the filled column; delivery days the city median, then the median of
    the filled column.  Every statistic is computed from ``stage`` itself, so the plan
    reads the stored stage a fixed number of times.  ``null_group="overwrite"`` also
    replaces valid delivery days of rows without a city, as a grouped transform that
    yields nothing for a null key would.
    """
    qty = global_median(stage, "quantity", "_qty_median", accuracy)
    ship = group_medians(stage, "shipping_cost", ["channel"], "_ship_group", accuracy)
    days = group_medians(stage, "delivery_days", ["city"], "_days_group", accuracy)

    ship_first = F.coalesce(F.col("shipping_cost"), F.col("_ship_group"))
    if null_group == "overwrite":
        days_first = F.when(F.col("city").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("delivery_days"), F.col("_days_group")))
    else:
        days_first = F.coalesce(F.col("delivery_days"), F.col("_days_group"))
    grouped = attach(attach(stage, ship, ["channel"]), days, ["city"]).withColumns({
        "_ship_first": ship_first, "_days_first": days_first})
    fallback = grouped.agg(
        median(F.col("_ship_first"), accuracy).alias("_ship_fallback"),
        median(F.col("_days_first"), accuracy).alias("_days_fallback"))
    latest = stage.agg(F.max("sale_date").alias("_latest"))
    filled = attach(attach(attach(grouped, qty), fallback), latest).withColumns({
        "quantity": F.coalesce(F.col("quantity"), F.col("_qty_median")),
        "shipping_cost": F.coalesce(F.col("_ship_first"), F.col("_ship_fallback")),
        "delivery_days": F.coalesce(F.col("_days_first"), F.col("_days_fallback")),
    })
    gross = F.col("quantity") * F.col("unit_price")
    featured = filled.withColumn("gross_revenue", gross).withColumns({
        "net_revenue": F.col("gross_revenue") - F.col("shipping_cost"),
        "shipping_pct": F.when(F.col("gross_revenue") > 0,
                               F.col("shipping_cost") / F.col("gross_revenue") * 100),
        "is_late": F.col("delivery_days") > L.SLA_DAYS,
        "sla_gap": F.col("delivery_days") - L.SLA_DAYS,
        "sale_age_days": F.datediff(F.col("_latest"), F.col("sale_date")),
        "reliable": ~(F.col("quantity_imputed") | F.col("shipping_cost_imputed")
                      | F.col("delivery_days_imputed") | F.col("city_invalid")),
    })
    return featured.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA.fields])


def sales_audit(raw: DataFrame, stage: DataFrame, clean: DataFrame) -> AuditLog:
    log = AuditLog()
    log.measure("raw", raw, raw_rows=F.count(F.lit(1)))
    log.measure("stage", stage,
                stage_rows=F.count(F.lit(1)),
                dates_given=F.count_if("_date_given"), dates_parsed=F.count("sale_date"),
                sku_before=F.count_distinct(F.coalesce("_sku_raw", "sku")), sku_after=F.count_distinct("sku"),
                city_before=F.count_distinct("_city_raw"), city_after=F.count_distinct("city"),
                city_invalid=F.count_if("city_invalid"), qty_filled=F.count_if(F.col("quantity").isNull()),
                ship_null=F.count_if("shipping_cost_imputed"), status_null=F.count_if("_status_null"),
                days_flagged=F.count_if("delivery_days_imputed"),
                days_filled=F.count_if(F.col("delivery_days").isNull()))
    log.measure("clean", clean, clean_rows=F.count(F.lit(1)), late=F.count_if("is_late"),
                unreliable=F.count_if(~F.col("reliable")))
    c = F.col
    log.add("cleaning", "txn_id", "drop duplicate rows, then repeated txn_id keeping the first by file position",
            c("raw_rows") - c("stage_rows"))
    log.add("cleaning", "sale_date", "parse d/m/yyyy, else yyyy-mm-dd; unparseable to null", c("dates_given") - c("dates_parsed"))
    log.add("features", "sale_year, sale_month, sale_quarter", "derive calendar labels", c("stage_rows"))
    log.add("cleaning", "sku", "trim and upper-case the key", c("sku_before") - c("sku_after"), "distinct values")
    log.add("cleaning", "city", "map spelling variants to canonical names", c("city_before") - c("city_after"), "distinct values")
    log.add("cleaning", "city", "channel names in the city column set to null and flagged", c("city_invalid"))
    log.add("cleaning", "quantity", "negative sentinel to null, impute with the median", c("qty_filled"))
    log.add("cleaning", "shipping_cost", "impute nulls with the channel median, then the overall median", c("ship_null"))
    log.add("cleaning", "ship_status", f"missing status labelled {L.STATUS_UNKNOWN}, then title case", c("status_null"))
    log.add("cleaning", "delivery_days", "negative and 999 sentinel values to null and flagged", c("days_flagged"))
    log.add("cleaning", "delivery_days", "impute with the city median, then the overall median", c("days_filled"))
    log.add("features", "gross_revenue", "quantity times unit price", c("clean_rows"))
    log.add("features", "net_revenue", "gross revenue minus shipping cost",
            c("clean_rows"))
    log.add("features", "shipping_pct", "shipping cost as percent of gross revenue",
            c("clean_rows"))
    log.add("features", "is_late, sla_gap", f"compare delivery days with the {L.SLA_DAYS}-day promise", c("late"))
    log.add("features", "sale_age_days", "days from each sale to the latest sale",
            c("clean_rows"))
    log.add("features", "reliable", "true when no repair flag is set",
            c("unreliable"))
    return log


def curate_sales(spark: SparkSession, raw: DataFrame, label_map: DataFrame, store: TableStore,
                 null_group: str = "keep", accuracy: int | None = None, order: list[str] = POSITION) -> Curated:
    """De-duplicate, repair, canonicalise and enrich the raw sales feed.

    Writes the staged and the clean table to ``store`` (overwriting) and returns the
    clean table read back, its audit log and its health before and after.
    """
    stage = store.write("stage/sales", stage_sales(raw, label_map, order))
    clean = store.write("sales", fill_sales(stage, null_group, accuracy))
    spec = sales_health_spec(label_map)
    log = sales_audit(raw, stage, clean).to_frame(spark)
    return Curated(clean, log, lambda: compare_health(health_score(raw.select(*DATA), spec), health_score(clean, spec)), stage)
