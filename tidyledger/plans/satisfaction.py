"""What moves customer satisfaction, and what critics write about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.regression import least_squares
from tidyledger.operators.scalars import with_scalars
from tidyledger.functions.numeric import ratio
from tidyledger.plans import labels as L

NPS_FACTORS = ["delivery_days", "product_rating", "logistics_rating", "ticket_open"]
WORD = r"([\p{L}\p{M}]+)"


def nps_drivers(master: DataFrame) -> DataFrame:
    """How many NPS points each factor moves per unit, and per standard deviation, while the others stay fixed."""
    rated = master.filter("has_feedback").select("nps", *[F.col(c).cast("int").cast("double").alias(c) if c == "ticket_open" else F.col(c) for c in NPS_FACTORS])
    return least_squares(rated, "nps", NPS_FACTORS)


def distinct_words(text: Column) -> Column:
    """The different words of a text: runs of Unicode letters and combining marks, lower-cased."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), 1), F.lower))


def complaint_terms(feedback: DataFrame, min_opinions: int = 10) -> DataFrame:
    """For each word found in at least ``min_opinions`` comments, the share of detractors' and of promoters'
    comments that contain it, and how many times more often detractors use it."""
    critic, fan = F.col("nps_segment") == L.DETRACTOR, F.col("nps_segment") == L.PROMOTER
    opinions = feedback.filter((critic | fan) & (F.col("comment_text") != L.NO_COMMENT)).select("nps_segment", "comment_text")
    totals = opinions.agg(F.count_if(critic).alias("_critics"), F.count_if(fan).alias("_fans"))
    words = opinions.select("nps_segment", F.explode(distinct_words(F.col("comment_text"))).alias("word")).groupBy("word").agg(
        F.count_if(critic).alias("detractors"), F.count_if(fan).alias("promoters"))
    shares = with_scalars(words.filter(F.col("detractors") + F.col("promoters") >= min_opinions), totals).withColumns({
        "detractor_share": ratio(F.col("detractors"), F.col("_critics")), "promoter_share": ratio(F.col("promoters"), F.col("_fans"))})
    return shares.select("word", "detractors", "promoters", "detractor_share", "promoter_share",
                         ratio(F.col("detractor_share"), F.col("promoter_share")).alias("lift"))
