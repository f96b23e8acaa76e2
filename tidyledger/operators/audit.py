"""Audit log of cleaning steps.

Steps declare the aggregate that counts the rows (or values) they touch.  Counts over
the same frame are evaluated together in one aggregate, and only when the log is read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyledger.operators.scalars import with_scalars

LOG_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType(), False),
    T.StructField("stage", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("action", T.StringType(), False),
    T.StructField("affected", T.LongType(), True),
    T.StructField("unit", T.StringType(), False),
])


@dataclass
class _Step:
    stage: str
    column: str
    action: str
    count: Column
    unit: str


@dataclass
class AuditLog:
    """Numbered list of cleaning steps with the count each one affected.

    ``measure`` names aggregates over a frame; a step's count is an expression over
    those names, so a step can compare two frames (rows before minus rows after).
    """

    measures: dict[str, tuple[DataFrame, dict[str, Column]]] = field(default_factory=dict)
    steps: list[_Step] = field(default_factory=list)

    def measure(self, source: str, df: DataFrame, **aggregates: Column) -> None:
        frame, known = self.measures.get(source, (df, {}))
        known.update(aggregates)
        self.measures[source] = (frame, known)

    def add(self, stage: str, column: str, action: str, count: Column,
            unit: str = "rows") -> None:
        self.steps.append(_Step(stage, column, action, count, unit))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        if not self.steps:
            return spark.createDataFrame([], LOG_SCHEMA)
        counts = None
        for frame, aggregates in self.measures.values():
            one = frame.agg(*[c.alias(n) for n, c in aggregates.items()])
            counts = one if counts is None else with_scalars(counts, one)
        if counts is None:
            counts = spark.range(1)
        rows = F.array(*[
            F.struct(
                F.lit(i + 1).alias("step"), F.lit(s.stage).alias("stage"),
                F.lit(s.column).alias("column_name"), F.lit(s.action).alias("action"),
                s.count.cast("bigint").alias("affected"),
                F.lit(s.unit).alias("unit"),
            ) for i, s in enumerate(self.steps)
        ])
        return counts.select(F.inline(rows)).select(*[f.name for f in LOG_SCHEMA.fields])


def classify_action(action: Column) -> Column:
    """Class a log step as removal, outlier or imputation by its action wording.

    Outlier wins over imputation; anything else is a transformation.
    """
    a = F.lower(action)
    return (F.when(a.rlike(r"drop|remove|dedup|duplicate"), F.lit("removal"))
            .when(a.rlike(r"clip|winsor|outlier|sentinel|out of range|implausible"), F.lit("outlier"))
            .when(a.rlike(r"imput|fill|median|most frequent|placeholder|labelled"), F.lit("imputation"))
            .otherwise(F.lit("transformation")))
