"""Curation of raw customer feedback into one clean row per opinion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyledger.functions import first_char, norm_key, strip_ws
from tidyledger.functions.stats import median
from tidyledger.operators.audit import AuditLog
from tidyledger.operators.canonical import canonicalize, lookup_join
from tidyledger.operators.dedup import keep_first
from tidyledger.operators.impute import attach
from tidyledger.operators.profile import HealthSpec, compare_health, health_score
from tidyledger.plans import labels as L
from tidyledger.plans.curated import Curated
from tidyledger.plans.store import TableStore
from tidyledger.sources.feeds import POSITION, data_columns

DATA = data_columns("feedback_feed")

CLEAN_SCHEMA = T.StructType([
    T.StructField("feedback_id", T.StringType()), T.StructField("txn_id", T.StringType()),
    T.StructField("product_rating", T.DoubleType()), T.StructField("logistics_rating", T.LongType()),
    T.StructField("nps", T.DoubleType()), T.StructField("customer_age", T.DoubleType()),
    T.StructField("recommends", T.StringType()), T.StructField("ticket_open", T.BooleanType()),
    T.StructField("comment_text", T.StringType()), T.StructField("product_rating_imputed", T.BooleanType()),
    T.StructField("customer_age_imputed", T.BooleanType()), T.StructField("nps_segment", T.StringType()),
    T.StructField("mean_rating", T.DoubleType()), T.StructField("reliable", T.BooleanType()),
])
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]
FLAGS = ["product_rating_imputed", "customer_age_imputed"]
TICKET_TRUE = ["s", "1"]
TICKET_KNOWN = ["s", "1", "0"]


def out_of_range(c) -> "F.Column":
    lo, hi = L.RATING_RANGE
    return ~F.coalesce(c.between(lo, hi), F.lit(False))


def feedback_rules() -> dict:
    return {
        "rating_out_of_range": out_of_range(F.col("product_rating")) | out_of_range(F.col("logistics_rating")),
        "age_over_100": F.col("customer_age") > L.MAX_AGE,
    }


def feedback_health_spec(label_map: DataFrame) -> HealthSpec:
    return HealthSpec(key=["feedback_id"], exclude_outliers=("nps",), rules=feedback_rules())


def stage_feedback(raw: DataFrame, label_map: DataFrame) -> DataFrame:
    first = keep_first(raw.select(*DATA, *POSITION), ["feedback_id"], POSITION)
    bad_rating = out_of_range(F.col("product_rating"))
    bad_age = F.coalesce(F.col("customer_age") > L.MAX_AGE, F.lit(False))
    ticket_key = first_char(norm_key(F.col("ticket_open")))
    staged = first.withColumns({
        "_ticket_unmapped": ~F.coalesce(ticket_key.isin(*TICKET_KNOWN), F.lit(False)),
        "product_rating_imputed": bad_rating,
        "product_rating": F.when(bad_rating, F.lit(None)).otherwise(F.col("product_rating")).cast("double"),
        "customer_age_imputed": bad_age,
        "customer_age": F.when(bad_age, F.lit(None)).otherwise(F.col("customer_age")).cast("double"),
        "ticket_open": F.coalesce(ticket_key.isin(*TICKET_TRUE), F.lit(False)),
    })
    staged = canonicalize(staged, "recommends", L.recommends_lookup(label_map), fallback="constant",
                          constant=L.NO_ANSWER, null_label=L.NO_ANSWER)
    placeholders = L.placeholder_lookup(label_map)
    staged = lookup_join(staged, norm_key(F.col("comment_text")), placeholders, "_ph")
    is_placeholder = F.col("comment_text").isNull() | F.coalesce(F.col("_ph_invalid"), F.lit(False))
    return staged.withColumns({
        "_comment_placeholder": is_placeholder,
        "comment_text": F.when(is_placeholder, F.lit(L.NO_COMMENT)).otherwise(strip_ws(F.col("comment_text"))),
    }).drop("_ph_canonical", "_ph_invalid")


def fill_feedback(stage: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Fill product rating and age with the median of their valid values; derive the
    NPS segment, the mean of the non-null ratings and the reliable flag."""
    stats = stage.agg(median("product_rating", accuracy).alias("_rating_median"),
                      median("customer_age", accuracy).alias("_age_median"))
    filled = attach(stage, stats).withColumns({
        "product_rating": F.coalesce(F.col("product_rating"), F.col("_rating_median")),
        "customer_age": F.coalesce(F.col("customer_age"), F.col("_age_median")),
    })
    pr, lr = F.col("product_rating"), F.col("logistics_rating").cast("double")
    n = pr.isNotNull().cast("int") + lr.isNotNull().cast("int")
    featured = filled.withColumns({
        "nps_segment": L.nps_segment(F.col("nps")),
        "mean_rating": F.try_divide(F.coalesce(pr, F.lit(0.0)) + F.coalesce(lr, F.lit(0.0)), n.cast("double")),
        "reliable": ~(F.col("product_rating_imputed") | F.col("customer_age_imputed")),
    })
    return featured.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA.fields])


def feedback_audit(raw: DataFrame, stage: DataFrame, clean: DataFrame) -> AuditLog:
    log = AuditLog()
    log.measure("raw", raw, raw_rows=F.count(F.lit(1)))
    log.measure("stage", stage, stage_rows=F.count(F.lit(1)),
                rating_flagged=F.count_if("product_rating_imputed"), age_filled=F.count_if(F.col("customer_age").isNull()),
                unanswered=F.count_if(F.col("recommends") == L.NO_ANSWER), ticket_unmapped=F.count_if("_ticket_unmapped"),
                placeholders=F.count_if("_comment_placeholder"))
    log.measure("clean", clean, clean_rows=F.count(F.lit(1)), unreliable=F.count_if(~F.col("reliable")))
    c = F.col
    log.add("cleaning", "feedback_id", "drop duplicate rows, then repeated feedback_id keeping the first by file position", c("raw_rows") - c("stage_rows"))
    log.add("cleaning", "product_rating", "out of range 1-5 or null rating imputed with the median", c("rating_flagged"))
    log.add("cleaning", "customer_age", "implausible ages above 100 to null, impute with the median", c("age_filled"))
    log.add("cleaning", "recommends", f"map to Si, No or Talvez; anything else labelled {L.NO_ANSWER}", c("unanswered"))
    log.add("cleaning", "ticket_open", "normalise mixed encodings to a boolean by the first character", c("ticket_unmapped"))
    log.add("cleaning", "comment_text", f"placeholders and nulls labelled {L.NO_COMMENT}", c("placeholders"))
    log.add("features", "nps_segment", "segment NPS: Promotor >= 50, Pasivo >= 0, else Detractor", c("clean_rows"))
    log.add("features", "mean_rating", "mean of the non-null product and logistics ratings", c("clean_rows"))
    log.add("features", "reliable", "true when no repair flag is set",
            c("unreliable"))
    return log


def curate_feedback(spark: SparkSession, raw: DataFrame, label_map: DataFrame, store: TableStore,
                    accuracy: int | None = None) -> Curated:
    """De-duplicate, repair and label customer feedback; one row per opinion."""
    stage = store.write("stage/feedback", stage_feedback(raw, label_map))
    clean = store.write("feedback", fill_feedback(stage, accuracy))
    spec = feedback_health_spec(label_map)
    log = feedback_audit(raw, stage, clean).to_frame(spark)
    return Curated(clean, log, lambda: compare_health(health_score(raw.select(*DATA), spec), health_score(clean, spec)))
