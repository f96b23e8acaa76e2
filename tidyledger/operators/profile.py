"""Data-quality profiles of any DataFrame and the composite health score.

Each profile is a small frame computed with a fixed number of scans, whatever the
number of columns: every column's counters sit in the same aggregate, and distinct
values are counted after one ``unpivot`` rather than one job per column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyledger.functions.numeric import round_half_up
from tidyledger.functions.stats import quantiles
from tidyledger.functions.text import norm_key
from tidyledger.operators.quantiles import exact_quantiles
from tidyledger.operators.scalars import with_scalars

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def string_columns(df: DataFrame, columns: list[str] | None = None) -> list[str]:
    cols = columns or df.columns
    return [f.name for f in df.schema.fields if f.name in cols and isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame, columns: list[str] | None = None) -> list[str]:
    cols = columns or df.columns
    return [f.name for f in df.schema.fields if f.name in cols and isinstance(f.dataType, NUMERIC)]


def _non_empty(rows: Column) -> Column:
    return F.when(rows > 0, rows).otherwise(F.raise_error(F.lit("cannot profile an empty table")))


def duplicate_profile(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row: rows, duplicate_rows (rows minus distinct rows, nulls equal),
    duplicate_keys (rows minus distinct keys) and duplicate_pct (the larger of the two
    over rows, in percent).  Without a key both counts are the row duplicates."""
    # Keys and rows shuffle as 128-bit digests, so what a task holds does not depend on their length.
    def digest(columns: list[str], name: str) -> list[Column]:
        # Null flags tell (a, null) from (null, a).
        cells = [*columns, *[F.col(c).isNull() for c in columns]]
        return [F.xxhash64(*cells).alias(f"{name}_a"), F.xxhash64(F.lit(1), *cells).alias(f"{name}_b")]

    row, by_key = digest(df.columns, "_row"), ["_key_a", "_key_b"]
    if key:  # half a digest is enough to tell the few rows of one key apart
        by_row = df.select(*digest(key, "_key"), row[0]).groupBy(*by_key, "_row_a")
    else:
        by_row = df.select(*row).groupBy("_row_a", "_row_b")
    by_row = by_row.agg(F.count(F.lit(1)).alias("_copies"))
    if key:
        by_row = by_row.groupBy(*by_key).agg(F.sum("_copies").alias("_copies"), F.count(F.lit(1)).alias("_different"))
        different = F.sum("_different")
    else:
        different = F.count(F.lit(1))
    out = by_row.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
                     F.coalesce(different, F.lit(0)).alias("_distinct"), F.count(F.lit(1)).alias("_keys"))
    r = _non_empty(F.col("rows"))
    dup_rows = (F.col("rows") - F.col("_distinct")).alias("duplicate_rows")
    dup_keys = (F.col("rows") - F.col("_keys")).alias("duplicate_keys")
    pct = (F.greatest(F.col("rows") - F.col("_distinct"), F.col("rows") - F.col("_keys")) * 100.0 / r)
    return out.select(F.col("rows"), dup_rows, dup_keys, pct.alias("duplicate_pct"))


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows (column_name, nulls, null_pct) for every column; null_pct rounded half up."""
    cols = columns or df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *_null_counters(cols))
    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                              F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
    out = agg.select(F.col("_rows"), F.inline(rows))
    return out.select("position", "column_name", "nulls", _null_pct(F.col("nulls"), F.col("_rows")).alias("null_pct"))


def _null_counters(cols: list[str]) -> list[Column]:
    return [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]


def _null_pct(nulls: Column, rows: Column) -> Column:
    return round_half_up(nulls * 100.0 / _non_empty(rows))


def consistency_profile(df: DataFrame, columns: list[str] | None = None,
                        synonyms: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per string column with a non-null value: distinct_values, normalised_values
    (distinct after trimming, lower-casing and synonym mapping), collapsed and
    inconsistency_pct (rounded half up)."""
    cols = string_columns(df, columns)
    synonyms = synonyms or {}
    if not cols:
        return df.sparkSession.createDataFrame([], CONSISTENCY_SCHEMA)
    long = (df.select(*cols).unpivot([], cols, "column_name", "value")
            .filter(F.col("value").isNotNull()).distinct())
    norm = norm_key(F.col("value"))
    if synonyms:
        lookup = None
        for c, lk in synonyms.items():
            part = lk.filter(F.col("canonical").isNotNull()).select(
                F.lit(c).alias("_syn_column"), F.col("variant").alias("_syn_variant"),
                F.col("canonical").alias("_syn_canonical"))
            lookup = part if lookup is None else lookup.unionByName(part)
        long = long.join(F.broadcast(lookup), (F.col("column_name") == F.col("_syn_column"))
                         & (norm == F.col("_syn_variant")), "left")
        norm = F.coalesce(F.col("_syn_canonical"), norm)
    counted = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.count_distinct(norm).alias("normalised_values"))
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name")).cast("int")
    return counted.select(
        (order - 1).alias("position"), "column_name", "distinct_values", "normalised_values",
        (F.col("distinct_values") - F.col("normalised_values")).alias("collapsed"),
        round_half_up((F.col("distinct_values") - F.col("normalised_values")) * 100.0
                      / F.col("distinct_values")).alias("inconsistency_pct"))


CONSISTENCY_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType()),
    T.StructField("distinct_values", T.LongType()), T.StructField("normalised_values", T.LongType()),
    T.StructField("collapsed", T.LongType()), T.StructField("inconsistency_pct", T.DoubleType()),
])


def outlier_profile(df: DataFrame, columns: list[str] | None = None, exclude: tuple[str, ...] = (),
                    accuracy: int | None = None) -> DataFrame:
    """Per numeric column: p25, p75, fences at 1.5 IQR, values strictly outside and their
    share of non-null values (rounded half up).  All-null and zero-IQR columns get no row.

    The columns are unpivoted into (column_name, value) so that one set of jobs serves
    any number of columns.  Quartiles are exact (bounded-memory operator) by default;
    ``accuracy`` switches to approximate quartiles, and outliers are still counted
    exactly against the fences that follow from the returned quartiles."""
    cols = [c for c in numeric_columns(df, columns) if c not in exclude]
    if not cols:
        return df.sparkSession.createDataFrame([], OUTLIER_SCHEMA)
    long = (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], cols, "column_name", "value").filter(F.col("value").isNotNull()))
    if accuracy is None:
        q = exact_quantiles(long, "value", [0.25, 0.75], ["column_name"])
    else:
        q = long.groupBy("column_name").agg(quantiles("value", [0.25, 0.75], accuracy).alias("q"))
    # One pair of quartiles per column, so that a single pass counts the outliers of all columns.
    quartiles = {r["column_name"]: r["q"] for r in q.filter(F.col("q")[0] != F.col("q")[1]).collect()}
    if not quartiles:
        return df.sparkSession.createDataFrame([], OUTLIER_SCHEMA)
    counters, rows = [], []
    for i, c in enumerate(cols):
        if c not in quartiles:
            continue
        p25, p75 = [F.lit(v) for v in quartiles[c]]
        lower, upper, value = p25 - 1.5 * (p75 - p25), p75 + 1.5 * (p75 - p25), F.col(c).cast("double")
        counters += [F.count(value).alias(f"_nn{i}"), F.count_if((value < lower) | (value > upper)).alias(f"_out{i}")]
        rows.append(F.struct(
            F.lit(i).alias("position"), F.lit(c).alias("column_name"), p25.alias("p25"), p75.alias("p75"),
            lower.alias("lower_fence"), upper.alias("upper_fence"), F.col(f"_out{i}").alias("outliers"),
            round_half_up(F.col(f"_out{i}") * 100.0 / F.col(f"_nn{i}")).alias("outlier_pct")))
    return df.agg(*counters).select(F.inline(F.array(*rows)))


OUTLIER_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType()),
    T.StructField("p25", T.DoubleType()), T.StructField("p75", T.DoubleType()),
    T.StructField("lower_fence", T.DoubleType()), T.StructField("upper_fence", T.DoubleType()),
    T.StructField("outliers", T.LongType()), T.StructField("outlier_pct", T.DoubleType()),
])


def rule_profile(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row: rows, one count per rule, rows breaking any rule (each once) and their
    percent.  A rule whose predicate is null (a null value) is not broken."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), *_rule_counters(rules))
    return agg.withColumn("pct_breaking", F.col("rows_breaking") * 100.0 / _non_empty(F.col("rows")))


def _rule_counters(rules: dict[str, Column]) -> list[Column]:
    """One count per rule and ``rows_breaking``, the rows breaking any rule."""
    broken = {name: F.coalesce(pred, F.lit(False)) for name, pred in rules.items()}
    any_broken = F.lit(False)
    for pred in broken.values():
        any_broken = any_broken | pred
    return [*[F.count_if(p).alias(name) for name, p in broken.items()], F.count_if(any_broken).alias("rows_breaking")]


@dataclass
class HealthSpec:
    """How to score one table: its key, synonym tables per string column, numeric
    columns left out of the outlier profile, and its business rules.  ``prepare`` may
    add helper columns (a lookup, say) that the rules read; profiles never see them."""

    key: list[str] | None = None
    synonyms: dict[str, DataFrame] = field(default_factory=dict)
    exclude_outliers: tuple[str, ...] = ()
    rules: dict[str, Column] = field(default_factory=dict)
    outlier_accuracy: int | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None


GRADES = [(90, "Excelente"), (80, "Muy Bueno"), (70, "Bueno"), (60, "Aceptable")]
LOWEST_GRADE = "Requiere Mejora"


def grade(score: Column) -> Column:
    expr = None
    for bound, label in GRADES:
        expr = (F.when(score >= bound, F.lit(label)) if expr is None
                else expr.when(score >= bound, F.lit(label)))
    return expr.otherwise(F.lit(LOWEST_GRADE))


def health_score(df: DataFrame, spec: HealthSpec) -> DataFrame:
    """Composite 0-100 score with four sub-scores, row and column counts and a grade.

    completeness = 100 - mean null %; uniqueness = max(0, 100 - 2 * duplicate %);
    consistency = 100 - mean inconsistency %; validity = max(0, 100 - 0.4 * mean
    outlier % - 1.8 * rule-breaking %); health = 0.40, 0.25, 0.20 and 0.15 of them.
    Per-column percents are rounded before they are averaged; a mean over no columns
    is 0.  Scores are rounded half up to 2 places, the grade uses the unrounded score.
    """
    cols = df.columns
    ruled = spec.prepare(df) if spec.prepare else df
    rule_counts = _rule_counters(spec.rules) if spec.rules else [F.lit(0).alias("rows_breaking")]
    counted = ruled.agg(F.count(F.lit(1)).alias("_rows"), *_null_counters(cols), *rule_counts)
    null_pcts = [_null_pct(F.col(f"_n{i}"), F.col("_rows")) for i in range(len(cols))]
    null_mean = sum(null_pcts[1:], null_pcts[0]) / len(cols) if cols else F.lit(0.0)
    counters = counted.select(
        null_mean.cast("double").alias("_null_mean"),
        (F.col("rows_breaking") * 100.0 / _non_empty(F.col("_rows"))).alias("pct_breaking"))
    dups = duplicate_profile(df, spec.key).select("rows", "duplicate_pct")
    cons = consistency_profile(df, synonyms=spec.synonyms).agg(
        F.coalesce(F.avg("inconsistency_pct"), F.lit(0.0)).alias("_incons_mean"))
    outl = outlier_profile(df, exclude=spec.exclude_outliers, accuracy=spec.outlier_accuracy).agg(
        F.coalesce(F.avg("outlier_pct"), F.lit(0.0)).alias("_outlier_mean"))
    one = dups
    for part in (counters, cons, outl):
        one = with_scalars(one, part)
    completeness = 100 - F.col("_null_mean")
    uniqueness = F.greatest(F.lit(0.0), 100 - 2 * F.col("duplicate_pct"))
    consistency = 100 - F.col("_incons_mean")
    validity = F.greatest(F.lit(0.0), 100 - 0.4 * F.col("_outlier_mean") - 1.8 * F.col("pct_breaking"))
    scored = one.select(
        F.col("rows"), completeness.alias("c"), uniqueness.alias("u"),
        consistency.alias("k"), validity.alias("v"))
    health = 0.40 * F.col("c") + 0.25 * F.col("u") + 0.20 * F.col("k") + 0.15 * F.col("v")
    return scored.select(
        round_half_up(health).alias("health_score"), round_half_up("c").alias("completeness"),
        round_half_up("u").alias("uniqueness"), round_half_up("k").alias("consistency"),
        round_half_up("v").alias("validity"), F.col("rows").cast("bigint").alias("rows"),
        F.lit(len(df.columns)).cast("bigint").alias("columns"), grade(health).alias("grade"))


HEALTH_METRICS = ["health_score", "completeness", "uniqueness", "consistency", "validity", "rows", "columns"]


def compare_health(before: DataFrame, after: DataFrame) -> DataFrame:
    """Seven rows (metric, before, after, delta) from two health-score rows; the delta is
    taken between the rounded values."""
    def long(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(m).alias("metric"),
                     F.col(m).cast("double").alias(name)) for i, m in enumerate(HEALTH_METRICS)])))
    b, a = long(before, "before"), long(after, "after")
    return b.join(a, ["position", "metric"]).select(
        "position", "metric", "before", "after",
        round_half_up(F.col("after") - F.col("before")).alias("delta"))
