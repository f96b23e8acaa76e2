"""Entry points: one function per report, each taking a session and the folder that
holds the raw feed tables (``<folder>/<table>.parquet``).

Curated tables are built on first use and stored under the session's shared folder
(``spark.checkpoint.dir``); later reports in the same session read the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.plans import catalogue_gaps, demand, freight, late_risk, parcels, prices, satisfaction, snapshots
from tidyledger.plans import feedback_analysis as FA
from tidyledger.plans import master as master_plan
from tidyledger.plans import inventory_analysis as IA
from tidyledger.plans import quality as Q
from tidyledger.plans import questions as B
from tidyledger.plans import reports as R
from tidyledger.plans import sales_analysis as SA
from tidyledger.plans.arrivals import late_arrivals as late_arrivals_report
from tidyledger.plans.catalog import Catalog, catalog_for
from tidyledger.plans.file_quality import sales_quality_by_file
from tidyledger.plans.refresh import restated_sales
from tidyledger.sources import csv_io


def _cat(spark: SparkSession, source_dir: str) -> Catalog:
    return catalog_for(spark, source_dir)


def _feeds(cat: Catalog) -> dict[str, DataFrame]:
    return {name: cat.feed(feed) for name, feed in Q.FEEDS.items()}


def _curated(cat: Catalog) -> dict:
    return {"sales": cat.sales(), "inventory": cat.inventory(), "feedback": cat.feedback()}


def _clean(cat: Catalog) -> dict[str, DataFrame]:
    return {n: c.clean for n, c in _curated(cat).items()}


def _table(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """One clean table, without the log and the scores that its curation job stores."""
    return _cat(spark, source_dir).curated(dataset).clean


def _master(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cat(spark, source_dir).master().master


# --- curation and integration ----------------------------------------------------

def _curate(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """The clean table; its audit log and health comparison are stored with it."""
    cat = _cat(spark, source_dir)
    cat.log(dataset)
    cat.comparison(dataset)
    return cat.curated(dataset).clean


def curate_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _curate(spark, source_dir, "sales")


def curate_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return _curate(spark, source_dir, "inventory")


def curate_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    return _curate(spark, source_dir, "feedback")


def build_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master table; the log of its integration steps is stored with it."""
    _cat(spark, source_dir).master_log()
    return _master(spark, source_dir)


def integration_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The steps that built the master table and how many sales each one affected."""
    return _cat(spark, source_dir).master_log().select("step", "column_name", "action", "affected")


def ingest_landing_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the raw sales CSV lines; written with their quarantine."""
    return _cat(spark, source_dir).landing().rows


def landing_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw CSV lines that were not loaded, with file, line and reason."""
    return _cat(spark, source_dir).landing().quarantine


def feedback_per_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean feedback rolled up to one row per sale, as joined into the master."""
    return master_plan.feedback_per_sale(_table(spark, source_dir, "feedback"))


def preview_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows by key of each clean table and the master, as JSON text."""
    cat = _cat(spark, source_dir)
    tables = {**_clean(cat), "master": cat.master().master}
    keys = {"sales": "txn_id", "inventory": "sku", "feedback": "feedback_id", "master": "txn_id"}
    out = None
    for name, df in tables.items():
        part = df.orderBy(keys[name]).limit(n).select(
            F.lit(name).alias("dataset"), F.col(keys[name]).alias("key"),
            F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def export_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean tables, master, audit logs and health comparisons as CSV and read
    each back with its schema; one row per dataset says whether they are identical."""
    cat = _cat(spark, source_dir)
    datasets = dict(_clean(cat))
    datasets["master"] = cat.master().master
    for n in Q.DATASETS:
        datasets[f"{n}_log"] = cat.log(n)
    for n in Q.DATASETS:
        datasets[f"{n}_health"] = _scorecard(cat).filter(F.col("dataset") == n)
    return csv_io.export_and_verify(spark, datasets, cat.store.new_version("csv"))


def _scorecard(cat: Catalog) -> DataFrame:
    return Q.stack({n: cat.comparison(n) for n in Q.DATASETS}).select("dataset", "metric", "before", "after", "delta")


# --- data quality ----------------------------------------------------------------

def duplicate_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = _cat(spark, source_dir)
    return Q.duplicate_report(_feeds(cat), cat.label_map)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.null_report(_feeds(_cat(spark, source_dir)))


def consistency_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = _cat(spark, source_dir)
    return Q.consistency_report(_feeds(cat), cat.label_map)


def outlier_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = _cat(spark, source_dir)
    return Q.outlier_report(_feeds(cat), cat.label_map)


def outlier_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = _cat(spark, source_dir)
    return Q.outlier_report(_feeds(cat), cat.label_map, accuracy=Q.OUTLIER_APPROX_ACCURACY)


def sales_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = _cat(spark, source_dir)
    return Q.sales_rule_report(cat.feed("txn_feed"), cat.label_map)


def inventory_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.inventory_rule_report(_cat(spark, source_dir).feed("stock_feed"))


def feedback_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.feedback_rule_report(_cat(spark, source_dir).feed("feedback_feed"))


def health_score(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = _cat(spark, source_dir)
    return Q.health_report(_feeds(cat), cat.label_map)


def quality_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export file of the raw sales feed: copies, re-sent and rule-breaking lines."""
    cat = _cat(spark, source_dir)
    return sales_quality_by_file(cat.feed("txn_feed"), cat.label_map)


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scorecard(_cat(spark, source_dir))


def audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = _cat(spark, source_dir)
    return Q.classified_logs({n: cat.log(n) for n in Q.DATASETS})


def describe_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.describe_tables(_clean(_cat(spark, source_dir)))


def dataset_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = _cat(spark, source_dir)
    return Q.dataset_overview({**_clean(cat), "master": cat.master().master})


def repair_flag_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.repair_flag_summary(_clean(_cat(spark, source_dir)))


def table_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.table_fingerprints(_clean(_cat(spark, source_dir)))


# --- single-table analyses -------------------------------------------------------
#
# ``members`` restricts a report to chosen values of the clean table's columns, as in
# ``late_by_city(spark, folder, channel=["Online"])``, or by the selections of ``filter_members``.

def sales_kpis(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return SA.sales_kpis(R.keep_members(_table(spark, source_dir, "sales"), **members))


def late_by_city(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return SA.late_by_city(R.keep_members(_table(spark, source_dir, "sales"), **members))


def status_counts(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return SA.status_counts(R.keep_members(_table(spark, source_dir, "sales"), **members))


def revenue_by_channel(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return SA.revenue_by_channel(R.keep_members(_table(spark, source_dir, "sales"), **members))


def monthly_revenue(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return SA.monthly_revenue(R.keep_members(_table(spark, source_dir, "sales"), **members))


def late_arrivals(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Per sale month, sales and revenue whose record arrived more than ``days`` days late."""
    cat = _cat(spark, source_dir)
    return late_arrivals_report(cat.sales().clean, cat.feed("txn_feed"), days)


def reliable_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return SA.reliable_by_month(_cat(spark, source_dir).sales().clean)


def inventory_kpis(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return IA.inventory_kpis(R.keep_members(_table(spark, source_dir, "inventory"), **members))


def stock_by_category(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return IA.stock_by_category(R.keep_members(_table(spark, source_dir, "inventory"), **members))


def warehouse_staleness(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return IA.warehouse_staleness(R.keep_members(_table(spark, source_dir, "inventory"), **members))


def cost_distribution(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return IA.cost_distribution(R.keep_members(_table(spark, source_dir, "inventory"), **members))


def stock_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of sales each category's stock covers, against its mean lead time."""
    return IA.stock_cover(_table(spark, source_dir, "inventory"), _table(spark, source_dir, "sales"))


def feedback_kpis(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return FA.feedback_kpis(R.keep_members(_table(spark, source_dir, "feedback"), **members), _table(spark, source_dir, "sales"))


def nps_segment_counts(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return FA.nps_segment_counts(R.keep_members(_table(spark, source_dir, "feedback"), **members))


def rating_nps_correlation(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return FA.rating_nps_correlation(R.keep_members(_table(spark, source_dir, "feedback"), **members))


def rating_gap(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return FA.rating_gap(R.keep_members(_table(spark, source_dir, "feedback"), **members))


def recommendation_counts(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return FA.recommendation_counts(R.keep_members(_table(spark, source_dir, "feedback"), **members))


def tickets_by_segment(spark: SparkSession, source_dir: str, **members) -> DataFrame:
    return FA.tickets_by_segment(R.keep_members(_table(spark, source_dir, "feedback"), **members))


# --- management questions on the master table ------------------------------------

def loss_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.loss_summary(_master(spark, source_dir))


def loss_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.loss_channel_mix(_master(spark, source_dir))


def loss_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.loss_by_channel(_master(spark, source_dir))


def top_loss_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.top_loss_skus(_master(spark, source_dir))


def top_loss_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.top_loss_categories(_master(spark, source_dir))


def thinnest_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.thinnest_margins(_master(spark, source_dir))


def margin_median_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.margin_median_approx(_master(spark, source_dir))


def zone_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.zone_correlation(_master(spark, source_dir))


def worst_zone_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.worst_zone_trend(_master(spark, source_dir))


def late_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.late_by_warehouse(_master(spark, source_dir))


def worst_nps_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.worst_nps_zones(_master(spark, source_dir))


def risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.risk_summary(_master(spark, source_dir))


def risk_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.risk_by_channel(_master(spark, source_dir))


def risk_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.risk_by_month(_master(spark, source_dir))


def orphan_rate_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.orphan_rate_by_channel(_master(spark, source_dir))


def stock_nps_quadrant(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.stock_nps_quadrant(_master(spark, source_dir))


def paradox_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.paradox_cause(stock_nps_quadrant(spark, source_dir))


def paradox_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.paradox_detail(stock_nps_quadrant(spark, source_dir))


def warehouse_risk_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.warehouse_risk_index(_master(spark, source_dir))


def stalest_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.stalest_warehouse(_master(spark, source_dir))


# --- what follows from the tables: predictions, drivers and worklists ---------------

def refresh_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take landed sales exports into the clean sales; the sales that are new or whose figures changed."""
    cat = _cat(spark, source_dir)
    return restated_sales(cat.sales().clean, cat.refreshed().curated.clean)


def uncatalogued_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold products that the catalogue lacks, and the entry each may be a typing error of."""
    return catalogue_gaps.uncatalogued_skus(_master(spark, source_dir), _table(spark, source_dir, "inventory"))


def master_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures for every selection of channel, city, warehouse and category, from a stored table."""
    return _cat(spark, source_dir).cube()


def late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability of each recent order to miss the promised delivery time; the model is saved."""
    cat = _cat(spark, source_dir)
    return late_risk.late_delivery_risk(cat.master().master, cat.sales().stage, cat.store.new_version("models/late_delivery"), cat.store)


def nps_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.nps_drivers(_master(spark, source_dir))


def complaint_terms(spark: SparkSession, source_dir: str, min_opinions: int = 10) -> DataFrame:
    return satisfaction.complaint_terms(_table(spark, source_dir, "feedback"), min_opinions)


def price_slips(spark: SparkSession, source_dir: str, factor: float = 100) -> DataFrame:
    return prices.price_slips(_table(spark, source_dir, "sales"), factor)


def snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed from each stock snapshot to the next."""
    cat = _cat(spark, source_dir)
    return snapshots.snapshot_changes(cat.feed("stock_history"), cat.store)


def frozen_stock(spark: SparkSession, source_dir: str, min_days: int = 90) -> DataFrame:
    return snapshots.frozen_stock(_cat(spark, source_dir).feed("stock_history"), _table(spark, source_dir, "sales"), min_days)


def oversold_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshots.oversold_sales(_cat(spark, source_dir).feed("stock_history"), _table(spark, source_dir, "sales"))


def freight_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = _cat(spark, source_dir)
    return freight.freight_audit(cat.feed("carrier_feed"), cat.sales().clean, cat.store)


def match_carrier_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sale behind each parcel that carriers bill, whether the bill names it or not."""
    cat = _cat(spark, source_dir)
    return parcels.match_carrier_bills(cat.feed("carrier_feed"), cat.sales().clean, cat.store)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last three months as forecast from earlier ones; the next three months are written as a table."""
    cat = _cat(spark, source_dir)
    tried, following = demand.demand_forecast(cat.sales().clean)
    cat.store.write("demand/next_months", following)
    return tried


# --- report digests --------------------------------------------------------------

def executive_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The board report's findings, after rebuilding the master from the raw feeds."""
    return R.executive_report(_cat(spark, source_dir).master(rebuild=True).master)


def filter_master(spark: SparkSession, source_dir: str, **selections) -> DataFrame:
    return R.filter_master(_master(spark, source_dir), **selections)


def filter_members(spark: SparkSession, source_dir: str, **selections) -> DataFrame:
    """The rows of the clean sales, inventory and feedback tables that the given selections leave."""
    return R.filter_members(_clean(_cat(spark, source_dir)), **selections)


def facet_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.facet_values(_master(spark, source_dir))


def subset_digest(spark: SparkSession, source_dir: str, **selections) -> DataFrame:
    master = _master(spark, source_dir)
    return R.subset_digest(master, R.select_members(master, **selections))


def subset_top_lists(spark: SparkSession, source_dir: str, **selections) -> DataFrame:
    master = _master(spark, source_dir)
    return R.subset_top_lists(R.select_members(master, **selections))
