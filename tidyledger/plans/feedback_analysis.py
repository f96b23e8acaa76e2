"""Analyses of the clean feedback table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.numeric import count_true, ratio, rate
from tidyledger.functions.stats import safe_corr, safe_intercept, safe_slope
from tidyledger.plans import labels as L
from tidyledger.operators.scalars import with_scalars

STRONG, MODERATE, WEAK = "fuerte", "moderada", "débil"


def feedback_kpis(feedback: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean NPS, detractor, ticket and no-answer rates, and opinions per clean sale."""
    fb = feedback.agg(
        F.count(F.lit(1)).alias("opinions"), F.avg("nps").alias("mean_nps"),
        rate(F.col("nps_segment") == L.DETRACTOR).alias("detractor_rate"),
        rate(F.col("ticket_open")).alias("ticket_rate"),
        rate(F.col("recommends") == L.NO_ANSWER).alias("no_answer_rate"))
    n_sales = sales.agg(F.count(F.lit(1)).alias("_sales"))
    return with_scalars(fb, n_sales).select(
        "opinions", "mean_nps", "detractor_rate", "ticket_rate", "no_answer_rate",
        ratio(F.col("opinions"), F.col("_sales")).alias("coverage"))


def nps_segment_counts(feedback: DataFrame) -> DataFrame:
    order = F.array(*[F.lit(s) for s in L.SEGMENT_ORDER])
    return feedback.groupBy("nps_segment").agg(F.count(F.lit(1)).alias("opinions")).withColumn(
        "position", F.array_position(order, F.col("nps_segment")).cast("int"))


def rating_nps_correlation(feedback: DataFrame, min_rating: int = 1) -> DataFrame:
    """Pearson r of logistics rating and NPS with a strength label, and the least-squares
    line of NPS on the rating, overall and per NPS segment."""
    base = feedback.filter((F.col("logistics_rating") >= min_rating) & F.col("nps").isNotNull())
    y, x = F.col("nps"), F.col("logistics_rating").cast("double")
    stats = [F.count(F.lit(1)).alias("n"), safe_corr(y, x).alias("r"), safe_slope(y, x).alias("slope"),
             safe_intercept(y, x).alias("intercept")]
    overall = base.agg(*stats).withColumn("scope", F.lit("all"))
    r = F.abs(F.col("r"))
    overall = overall.withColumn("strength", F.when(F.col("r").isNull(), F.lit(None).cast("string"))
                                 .when(r >= 0.5, F.lit(STRONG)).when(r >= 0.3, F.lit(MODERATE))
                                 .otherwise(F.lit(WEAK)))
    per = base.groupBy(F.col("nps_segment").alias("scope")).agg(*stats).withColumn(
        "strength", F.lit(None).cast("string"))
    cols = ["scope", "n", "r", "slope", "intercept", "strength"]
    return overall.select(*cols).unionByName(per.select(*cols))


def rating_gap(feedback: DataFrame) -> DataFrame:
    agg = feedback.agg(F.avg("product_rating").alias("mean_product_rating"),
                       F.avg("logistics_rating").alias("mean_logistics_rating"))
    return agg.select(
        "mean_product_rating", "mean_logistics_rating",
        F.abs(F.col("mean_product_rating") - F.col("mean_logistics_rating")).alias("gap"),
        F.when(F.col("mean_logistics_rating") < F.col("mean_product_rating"), F.lit("logistics"))
        .otherwise(F.lit("product")).alias("worse"))


def recommendation_counts(feedback: DataFrame) -> DataFrame:
    counts = feedback.groupBy("recommends").agg(F.count(F.lit(1)).alias("opinions"))
    total = feedback.agg(F.count(F.lit(1)).alias("_total"))
    return with_scalars(counts, total).select(
        "recommends", "opinions", ratio(F.col("opinions"), F.col("_total")).alias("share"))


def tickets_by_segment(feedback: DataFrame) -> DataFrame:
    agg = feedback.groupBy("nps_segment").agg(
        F.count(F.lit(1)).alias("opinions"), count_true(F.col("ticket_open")).alias("tickets")
    ).withColumn("ticket_rate", ratio(F.col("tickets"), F.col("opinions")))
    rates = agg.agg(
        F.max(F.when(F.col("nps_segment") == L.DETRACTOR, F.col("ticket_rate"))).alias("_det"),
        F.max(F.when(F.col("nps_segment") == L.PROMOTER, F.col("ticket_rate"))).alias("_pro"))
    ratio_col = F.when(F.col("_pro") > 0, F.col("_det") / F.col("_pro"))
    return with_scalars(agg, rates).select(
        "nps_segment", "opinions", "tickets", "ticket_rate", ratio_col.alias("detractor_promoter_ratio"))
