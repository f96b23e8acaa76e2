"""Predict which orders will miss the promised delivery time.

The model sees only what is known when an order is placed: where it goes, what is bought, through which channel and when.
It learns from earlier sales and is tried on later ones.  Values are hashed into a fixed number of features, so its
size does not grow with the cities or products, and a value never seen before simply has no weight.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.plans import labels as L
from tidyledger.plans.store import TableStore

FEATURES = 1 << 12
TRAIN_SHARE = 0.8
PENALTY = 0.002
PLACE = ["channel", "city", "warehouse", "category"]
KNOWN_AT_ORDER = [*PLACE, "route", "weekday", "season"]


def timed_orders(master: DataFrame, stage: DataFrame) -> DataFrame:
    """Orders with a stated delivery time and a valid date; ``stage`` holds delivery times before any were filled in."""
    stated = stage.filter(F.col("delivery_days").isNotNull() & F.col("sale_date").isNotNull()).select(
        "txn_id", "sale_date", (F.col("delivery_days") > L.SLA_DAYS).alias("is_late"))
    return master.select("txn_id", *PLACE).join(stated, "txn_id")


def with_features(orders: DataFrame) -> DataFrame:
    missing = orders.fillna(L.NO_DATA, subset=PLACE)
    return missing.withColumns({"route": F.concat_ws("|", "warehouse", "city"), "weekday": F.dayofweek("sale_date").cast("string"),
                                "season": F.month("sale_date").cast("string")})


def cutoff_date(orders: DataFrame, share: float = TRAIN_SHARE):
    """The earliest date by which at least ``share`` of the orders were placed (None without orders)."""
    days = orders.groupBy("sale_date").count()  # one row per day
    so_far = F.sum("count").over(Window.orderBy("sale_date"))
    total = F.sum("count").over(Window.partitionBy())
    return days.select("sale_date", (so_far >= F.lit(share) * total).alias("reached")).filter("reached").agg(F.min("sale_date")).first()[0]


def late_delivery_risk(master: DataFrame, stage: DataFrame, model_path: str, store: TableStore | None = None) -> DataFrame:
    """Every order after the cutoff date with its probability to arrive late, and whether it did.

    The fitted model is saved under ``model_path``; ``score_orders`` applies it to new orders.
    With a ``store`` the joined orders are written once, else each step joins them anew."""
    timed = timed_orders(master, stage)
    orders = with_features(store.write("models/orders", timed) if store else timed)
    cutoff = cutoff_date(orders)
    earlier = orders.filter(F.col("sale_date") <= F.lit(cutoff)).withColumn("label", F.col("is_late").cast("double"))
    later = orders.filter(F.col("sale_date") > F.lit(cutoff))
    if cutoff is None or later.isEmpty():
        return later.select("txn_id", "sale_date", F.lit(0.0).alias("late_probability"), "is_late")
    model = Pipeline(stages=[
        FeatureHasher(inputCols=KNOWN_AT_ORDER, outputCol="features", numFeatures=FEATURES),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=PENALTY, standardization=False, maxIter=50),
    ]).fit(earlier)
    model.write().save(model_path)
    return score_orders(model, later).select("txn_id", "sale_date", "late_probability", "is_late")


def score_orders(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """``orders`` with ``late_probability``; they need channel, city, warehouse, category and sale_date."""
    featured = orders if "route" in orders.columns else with_features(orders)
    return model.transform(featured).withColumn("late_probability", vector_to_array("probability")[1])
