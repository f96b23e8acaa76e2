"""Quality reports across the three feeds and their clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.numeric import count_true, ratio
from tidyledger.operators.quantiles import exact_quantiles
from tidyledger.operators.audit import classify_action
from tidyledger.operators.profile import (
    consistency_profile,
    duplicate_profile,
    health_score,
    null_profile,
    numeric_columns,
    outlier_profile,
    rule_profile,
)
from tidyledger.plans import feedback as FB
from tidyledger.plans import inventory as INV
from tidyledger.plans import sales as SA
from tidyledger.plans.curated import Curated
from tidyledger.operators.scalars import with_scalars

DATASETS = ["sales", "inventory", "feedback"]
FEEDS = {"sales": "txn_feed", "inventory": "stock_feed", "feedback": "feedback_feed"}
RAW_COLUMNS = {"sales": SA.DATA, "inventory": INV.DATA, "feedback": FB.DATA}
OUTLIER_APPROX_ACCURACY = 2_000


def health_specs(label_map: DataFrame) -> dict:
    return {"sales": SA.sales_health_spec(label_map), "inventory": INV.inventory_health_spec(label_map),
            "feedback": FB.feedback_health_spec(label_map)}


def stack(frames: dict[str, DataFrame]) -> DataFrame:
    """Frames with the same columns stacked under a leading ``dataset`` label."""
    return _union(frames)


def _union(frames: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in frames.items():
        part = df.select(F.lit(name).alias("dataset"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def raw_data(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The data columns of each raw feed (position and arrival columns left out)."""
    return {name: feeds[name].select(*RAW_COLUMNS[name]) for name in DATASETS}


def duplicate_report(feeds: dict[str, DataFrame], label_map: DataFrame) -> DataFrame:
    specs = health_specs(label_map)
    return _union({n: duplicate_profile(df, specs[n].key) for n, df in raw_data(feeds).items()})


def null_report(feeds: dict[str, DataFrame]) -> DataFrame:
    return _union({n: null_profile(df) for n, df in raw_data(feeds).items()}).drop("position")


def consistency_report(feeds: dict[str, DataFrame], label_map: DataFrame) -> DataFrame:
    specs = health_specs(label_map)
    return _union({n: consistency_profile(df, synonyms=specs[n].synonyms)
                   for n, df in raw_data(feeds).items()}).drop("position")


def outlier_report(feeds: dict[str, DataFrame], label_map: DataFrame, accuracy: int | None = None) -> DataFrame:
    specs = health_specs(label_map)
    return _union({n: outlier_profile(df, exclude=specs[n].exclude_outliers, accuracy=accuracy)
                   for n, df in raw_data(feeds).items()}).drop("position")


def sales_rule_report(txn_feed: DataFrame, label_map: DataFrame) -> DataFrame:
    spec = SA.sales_health_spec(label_map)
    rules = spec.rules
    base = spec.prepare(txn_feed)
    counted = rule_profile(base, rules)
    cities = txn_feed.agg(F.count_distinct("city").alias("distinct_cities"))
    return with_scalars(counted, cities).select("rows", *rules.keys(), "distinct_cities", "rows_breaking",
                                            "pct_breaking")


def inventory_rule_report(stock_feed: DataFrame) -> DataFrame:
    return rule_profile(stock_feed, INV.inventory_rules())


def feedback_rule_report(feedback_feed: DataFrame) -> DataFrame:
    return rule_profile(feedback_feed, FB.feedback_rules())


def health_report(feeds: dict[str, DataFrame], label_map: DataFrame) -> DataFrame:
    specs = health_specs(label_map)
    return _union({n: health_score(df, specs[n]) for n, df in raw_data(feeds).items()})


def classified_logs(logs: dict[str, DataFrame]) -> DataFrame:
    """The cleaning logs of the three jobs stacked under a dataset label, each step
    classed as removal, outlier or imputation (else transformation)."""
    return _union(logs).withColumn("class", classify_action(F.col("action")))


def describe(df: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max of every numeric
    column: moments from one aggregate, exact quartiles from the unpivoted columns."""
    cols = numeric_columns(df)
    agg = df.agg(*[x for i, c in enumerate(cols) for x in (
        F.count(c).alias(f"_n{i}"), F.avg(F.col(c).cast("double")).alias(f"_m{i}"),
        F.stddev_samp(F.col(c).cast("double")).alias(f"_s{i}"), F.min(F.col(c).cast("double")).alias(f"_lo{i}"),
        F.max(F.col(c).cast("double")).alias(f"_hi{i}"))])
    rows = F.array(*[F.struct(
        F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("count"),
        F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("stddev"), F.col(f"_lo{i}").alias("min"),
        F.col(f"_hi{i}").alias("max")) for i, c in enumerate(cols)])
    moments = agg.select(F.inline(rows))
    long = (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], cols, "column_name", "value").filter(F.col("value").isNotNull()))
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"])
    return moments.join(F.broadcast(q), "column_name", "left").orderBy("position").select(
        "column_name", "count", "mean", "stddev", "min", F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def describe_tables(clean: dict[str, DataFrame]) -> DataFrame:
    return _union({n: describe(df) for n, df in clean.items()})


def dataset_overview(tables: dict[str, DataFrame]) -> DataFrame:
    out = {}
    for name, df in tables.items():
        dup = duplicate_profile(df).select("rows", "duplicate_rows")
        out[name] = dup.select("rows", F.lit(len(df.columns)).cast("int").alias("n_columns"), "duplicate_rows")
    return _union(out)


FLAG_COLUMNS = {"sales": SA.FLAGS + ["reliable"], "inventory": INV.FLAGS + ["reliable"],
                "feedback": FB.FLAGS + ["reliable"]}


def repair_flag_summary(clean: dict[str, DataFrame]) -> DataFrame:
    parts = {}
    for name, df in clean.items():
        flags = FLAG_COLUMNS[name]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[count_true(F.col(f)).alias(f"_f{i}")
                                                         for i, f in enumerate(flags)])
        parts[name] = agg.select(F.inline(F.array(*[F.struct(
            F.lit(f).alias("flag"), F.col(f"_f{i}").alias("flagged"),
            ratio(F.col(f"_f{i}"), F.col("_rows")).alias("rate")) for i, f in enumerate(flags)])))
    return _union(parts)


def fingerprint(df: DataFrame) -> DataFrame:
    """Order-insensitive fingerprint: the row count and the decimal sum of a 60-bit
    slice of each row's MD5.  Partitioning and row order do not change it."""
    row_hash = F.conv(F.substring(F.md5(F.to_json(F.struct(*df.columns))), 1, 15), 16, 10)
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(row_hash.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("_sum"))
    return agg.select("rows", F.concat_ws(":", F.col("rows").cast("string"), F.col("_sum").cast("string"))
                      .alias("fingerprint"))


def table_fingerprints(clean: dict[str, DataFrame]) -> DataFrame:
    return _union({n: fingerprint(df) for n, df in clean.items()})
