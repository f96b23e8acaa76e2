"""The curated tables of one folder of raw feeds, built once per session.

Analyses are functions of the stored master table and explicit parameters.  A
``Catalog`` builds each curated table on first use, writes it to its store and hands
the stored table to every later analysis in the same session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyledger.plans.cube import master_cube
from tidyledger.plans.curated import Curated
from tidyledger.plans.feedback import curate_feedback
from tidyledger.plans.inventory import curate_inventory
from tidyledger.plans.master import Integrated, build_master
from tidyledger.plans.refresh import Refreshed, refresh_sales
from tidyledger.plans.sales import curate_sales
from tidyledger.plans.store import TableStore, default_store, path_state
from tidyledger.sources.feeds import read_table, table_path
from tidyledger.sources.landing_csv import Ingested, parse_lines


SALES, INVENTORY, FEEDBACK = ("txn_feed", "label_map"), ("stock_feed", "label_map"), ("feedback_feed", "label_map")


class Catalog:
    """Each table is built on first use, and again once a feed it comes from has changed."""

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.store = store or default_store(spark, source_dir)
        self._built: dict[str, tuple[object, object]] = {}

    def feed(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def label_map(self) -> DataFrame:
        return self.feed("label_map")

    def sales(self, rebuild: bool = False) -> Curated:
        return self._get("sales", SALES, rebuild, lambda: curate_sales(
            self.spark, self.feed("txn_feed"), self.label_map, self.store))

    def inventory(self, rebuild: bool = False) -> Curated:
        return self._get("inventory", INVENTORY, rebuild, lambda: curate_inventory(
            self.spark, self.feed("stock_feed"), self.label_map, self.store))

    def feedback(self, rebuild: bool = False) -> Curated:
        return self._get("feedback", FEEDBACK, rebuild, lambda: curate_feedback(
            self.spark, self.feed("feedback_feed"), self.label_map, self.store))

    def master(self, rebuild: bool = False) -> Integrated:
        def build() -> Integrated:
            return build_master(self.spark, self.sales(rebuild).clean, self.inventory(rebuild).clean,
                                self.feedback(rebuild).clean, self.store)
        return self._get("master", SALES + INVENTORY + FEEDBACK, rebuild, build)

    def landing(self) -> Ingested:
        """Parsed landing lines and their quarantine."""
        return self._get("landing", ("landing_lines",), False, lambda: parse_lines(self.feed("landing_lines"), self.store))

    def refreshed(self) -> Refreshed:
        """Clean sales over the feed and the landed lines, with their log and health comparison stored."""
        def build() -> Refreshed:
            store = TableStore(self.spark, self.store.path("refreshed"))
            done = refresh_sales(self.spark, self.feed("txn_feed"), self.landing(), self.label_map, store)
            store.write("log", done.curated.log)
            store.write("health", done.curated.compare())
            return done
        return self._get("refreshed", (*SALES, "landing_lines"), False, build)

    def cube(self) -> DataFrame:
        """Headline figures for every selection, stored once per master table."""
        return self._beside("cube", self.master(), lambda m: master_cube(m.master))

    def curated(self, dataset: str) -> Curated:
        return {"sales": self.sales, "inventory": self.inventory, "feedback": self.feedback}[dataset]()

    def log(self, dataset: str) -> DataFrame:
        """The audit log of one curation job, stored once per clean table."""
        return self._beside(f"log/{dataset}", self.curated(dataset), lambda c: c.log)

    def comparison(self, dataset: str) -> DataFrame:
        """Health before and after cleaning for one dataset, stored once per clean table."""
        return self._beside(f"health/{dataset}", self.curated(dataset), lambda c: c.compare())

    def master_log(self) -> DataFrame:
        return self._beside("log/master", self.master(), lambda m: m.log)

    def _beside(self, name: str, owner: object, compute) -> DataFrame:
        """A table that belongs to ``owner`` and is computed anew once that is rebuilt."""
        if name not in self._built or self._built[name][0] is not owner:
            self._built[name] = (owner, self.store.write(name, compute(owner)))
        return self._built[name][1]

    def _get(self, name: str, feeds: tuple[str, ...], rebuild: bool, build):
        state = tuple(path_state(self.spark, table_path(self.source_dir, f)) for f in sorted(set(feeds)))
        if rebuild or name not in self._built or self._built[name][0] != state:
            self._built[name] = (state, build())
        return self._built[name][1]


_CATALOGS: dict[tuple[str, str], Catalog] = {}


def catalog_for(spark: SparkSession, source_dir: str) -> Catalog:
    """The session's catalog for ``source_dir`` (one per application and folder)."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    if key not in _CATALOGS:
        _CATALOGS[key] = Catalog(spark, source_dir)
    return _CATALOGS[key]
